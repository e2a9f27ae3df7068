"""All HTML pages in this module, including the malformed ones, are synthetic test data."""

import re
from html import unescape
from math import e, log

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealmill.llm.html_tree import Node
from dealmill.llm.main_text import article_text, composite_density, extract_main_text
from dealmill.llm.queries import page_texts, read_table
from tests.llm.corpus import generate_text

FIRST = generate_text(1, 80)
SECOND = generate_text(2, 60)
THIRD = generate_text(3, 70)
STORY = f"<p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
STORY_TEXT = f"{FIRST} Short. {SECOND}"
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
MARKUP_PARTS = "< > </ /> <!-- = ' \" & a p li div article nav h1 script x <main> <div> </div> <h1> <a> comments"
CONTAINER_TAGS = "<div> </div> <article> </article> <header> </header> <h1> </h1> <h2> </h2> <p> <section> <td> </a>"
FOOTER_HTML = (
    "<div>Copyright 2020 Somebody. <a href=/a>Terms</a> <a href=/b>Privacy</a></div>"
)


def test_composite_density_matches_published_formula():
    node = Node("div", "", None, 0)
    node.chars, node.link_chars, node.tags, node.link_tags = 200, 20, 5, 2
    base = log(200 / 180 * 20 + 0.25 * 200 + e)
    assert composite_density(node, 0.25) == pytest.approx(
        200 / 5 * log(200 / 20 * 5 / 2, base)
    )


def test_density_finds_article_without_semantic_markup():
    page = f"""<div><div>Site</div>{NAV_LINKS_HTML}</div><div><div><h1>Title</h1><div>{STORY}</div></div>
        <div><h3>More</h3>{NAV_LINKS_HTML}</div></div><div><p>© 2020 <a href=/a>About</a> <a href=/b>Terms</a></div>"""
    assert article_text(page) == f"Title {STORY_TEXT}"


def test_excludes_low_density_unmarked_notices_and_comments():
    comments = "".join(
        f"<div><a href=/u>Reader</a><p>{generate_text(seed, 20)}</p></div>"
        for seed in range(5)
    )
    page = f"<div>{generate_text(9, 25)}</div>{NAV_LINKS_HTML}<h2>Site</h2><div><h1>Title</h1>{STORY}</div><div>{comments}</div>{NAV_LINKS_HTML}"
    assert article_text(page) == f"Title {STORY_TEXT}"


def test_keeps_article_text_around_long_list():
    page = f"{NAV_LINKS_HTML}<div><p>Steps:</p><ol><li>{FIRST}<li>{SECOND}<li>{THIRD}</ol><p>Done.</p></div>"
    assert article_text(page) == f"Steps: {FIRST} {SECOND} {THIRD} Done."


def test_density_finds_article_in_table_layout():
    page = f"<table><tr><td>{NAV_LINKS_HTML}<td><h2>Title</h2>{STORY}<tr><td><a href=/>Home</a> | Legal</table>"
    assert article_text(page) == f"Title {STORY_TEXT}"


def test_density_threshold_merges_sections_separated_by_links():
    page = f"{NAV_LINKS_HTML}<div>{STORY}</div><div>{NAV_LINKS_HTML}</div><div><h2>Part two</h2><p>{THIRD}</p><p>End.</p></div>{NAV_LINKS_HTML}"
    assert article_text(page) == f"{STORY_TEXT} Part two {THIRD} End."


@pytest.mark.parametrize(
    "furniture",
    [
        "<aside>{}</aside>",
        "<footer><p>{}</footer>",
        "<form><label>{}</label><input></form>",
        "<div class='top-ad'>{}</div>",
        '<section id="userComments"><article><p>{}</p></article></section>',
        "<div role=dialog>{}</div>",
        '<p style="display: none">{}</p>',
        "<span hidden><span>x</span>{}</span>",
        "<script>if (a < b) write('</p>{}')</script>",
        "<!-- <p>{}</p> -->",
        NAV_LINKS_HTML,
    ],
)
def test_removes_long_boilerplate_inside_and_outside_article(furniture):
    boilerplate = furniture.format(generate_text(4, 900))
    assert (
        article_text(
            f"<body>{boilerplate}<article>{STORY}{boilerplate}</article>{boilerplate}"
        )
        == STORY_TEXT
    )


def test_keeps_wrapped_article_and_its_header():
    article = f"<article><header><h1>Title</h1></header><div>{STORY}</div></article>"
    page = f"<form><div class=has-sidebar><header><h1>Site</h1></header>{article}</div></form>"
    assert article_text(page) == f"Title {STORY_TEXT}"


def make_thread_html(post_template: str, word_count: int) -> str:
    return "".join(
        post_template.format(reader=seed, text=generate_text(seed, word_count))
        for seed in range(10, 14)
    )


@pytest.mark.parametrize("words", [30, 400])
@pytest.mark.parametrize("box", ["div", "article"])
@pytest.mark.parametrize(
    "caption, post",
    [
        ("<h3>4 Comments</h3>", "<p>{text}</p>"),
        ("<div><b>Kommentare (4):</b></div>", "<div>{text}</div>"),
        (
            "",
            "<div><div><a href=/u>Reader {reader}</a> 2 days ago</div><p>{text}</p></div>",
        ),
        (
            "",
            "<article><b>Reader {reader}</b><p>{text}</p><a href=#r>Reply</a></article>",
        ),
    ],
)
def test_removes_unmarked_comments_regardless_of_length(caption, post, box, words):
    page = f"{NAV_LINKS_HTML}<{box}><h1>Title</h1>{STORY}</{box}><div>{caption}{make_thread_html(post, words)}</div>{FOOTER_HTML}"
    assert article_text(page) == f"Title {STORY_TEXT}"


def test_extracts_forum_posts_as_main_content():
    posts = make_thread_html(
        "<div><div><a href=/u>Reader {reader}</a> 12:30</div><p>{text}</p></div>", 60
    )
    text = article_text(
        f"{NAV_LINKS_HTML}<div><h1>Question</h1><div>{posts}</div></div>{FOOTER_HTML}"
    )
    assert all(generate_text(seed, 60) in text for seed in range(10, 14))


def test_comment_keywords_in_article_headings_do_not_remove_content():
    page = f"{NAV_LINKS_HTML}<div><h1>Comments</h1><p>{FIRST}</p><h2>Replies</h2><p>{SECOND}</p></div>"
    assert article_text(page) == f"Comments {FIRST} Replies {SECOND}"


def test_keeps_chapter_titled_comments_but_removes_trailing_comments():
    chapters = [("Comments", FIRST), ("Loops", SECOND), ("Comments", THIRD)]
    sections = "".join(
        f"<section><h2>{heading}</h2><p>{text}</p></section>"
        for heading, text in chapters
    )
    assert (
        article_text(f"<article><h1>Syntax</h1>{sections}</article>")
        == f"Syntax Comments {FIRST} Loops {SECOND}"
    )


@pytest.mark.parametrize(
    "wrapper",
    [
        '<article class="post category-social tag-ads comments-open">{}</article>',
        '<div class="layout has-sidebar"><div>{}</div><div class=sidebar>About us</div></div>',
        '<div class="sidebar-right"><div role=main>{}</div></div>',
        "<form><div>{}</div></form>",
    ],
)
def test_keeps_article_without_h1_in_boilerplate_like_wrapper(wrapper):
    assert (
        article_text(
            NAV_LINKS_HTML + wrapper.format(f"<h2>Title</h2>{STORY}") + FOOTER_HTML
        )
        == f"Title {STORY_TEXT}"
    )


@pytest.mark.parametrize("box", ["main", "article"])
def test_prefers_short_semantic_article_over_longer_unmarked_notice(box):
    page = f"{NAV_LINKS_HTML}<{box}><h1>Title</h1><p>Closed on Monday.</p></{box}><div><p>{generate_text(5, 40)}</p></div>"
    assert article_text(page) == "Title Closed on Monday."


@pytest.mark.parametrize(
    "advert",
    ["<a href=/x>Buy a hat today</a>", "<small>Advertisement</small><p>Buy a hat</p>"],
)
def test_removes_unmarked_ads_between_paragraphs(advert):
    page = f"{NAV_LINKS_HTML}<div><h1>Title</h1><p>{FIRST}</p><div>{advert}</div><p>{SECOND}</p></div>{FOOTER_HTML}"
    assert article_text(page) == f"Title {FIRST} {SECOND}"


@pytest.mark.parametrize(
    "furniture",
    [
        "<span class=ad>{}</span>",
        "<a class=sponsored href=/x>{}</a>",
        "<div class=adslot>{}</div>",
        "<div aria-label=Advertisement>{}</div>",
        "<p class=disclaimer>{}</p>",
        "<section><article><p>{0}</p><article>{0}</article></article></section>",
    ],
)
def test_removes_inline_ads_and_nested_articles(furniture):
    assert (
        article_text(
            f"<article><h1>Title</h1>{STORY}{furniture.format(THIRD)}</article>"
        )
        == f"Title {STORY_TEXT}"
    )


@pytest.mark.parametrize(
    "part, text",
    [
        ("<h2 id=social-life>Social life</h2>", "Social life"),
        (
            "<section id=market-share><h2>Market share</h2><p>Half.</p></section>",
            "Market share Half.",
        ),
        (
            "<pre><span class=comment># Add one.</span>\nn += 1</pre>",
            "# Add one. n += 1",
        ),
    ],
)
def test_keeps_content_with_boilerplate_like_id_or_class(part, text):
    assert article_text(f"<article>{STORY}{part}</article>") == f"{STORY_TEXT} {text}"


def test_keeps_nested_articles_that_form_the_main_content():
    page = f"<article><h1>Live</h1><article>{FIRST}</article><article>{SECOND}</article></article>"
    assert article_text(page) == f"Live {FIRST} {SECOND}"


@pytest.mark.parametrize(
    "inside, text",
    [
        ("<h1>Title</h1><p>Lead.</p><div>{}</div>", "Title Lead. {}"),
        (
            "<h1>Title</h1><div class=lead>Lead.</div><div><a href=/x>Buy</a></div><div>{}</div>",
            "Title Lead. {}",
        ),
        (
            "<h1>Title</h1><figure><img><figcaption>A hat</figcaption></figure><div>{}</div>",
            "Title A hat {}",
        ),
        (
            "<h1>Title</h1><p>Before.</p><table><tr><td>{}</table><p>After.</p>",
            "Title Before. {} After.",
        ),
        (
            "<h1>Title</h1><div><h2>One</h2>{}</div><div><h2>Two</h2><p>End.</p></div>",
            "Title One {} Two End.",
        ),
        ("<header><h1>Title</h1></header>{}", "Title {}"),
        (
            "<header class=entry-header><h1>Title</h1></header><div class=entry-content>{}</div>",
            "Title {}",
        ),
    ],
)
def test_keeps_low_density_parts_of_unmarked_article(inside, text):
    assert article_text(
        f"{NAV_LINKS_HTML}<div>{inside.format(STORY)}</div>{FOOTER_HTML}"
    ) == text.format(STORY_TEXT)


@pytest.mark.parametrize(
    "top",
    [
        "<h1><a href=/>Site</a></h1><p>Motto</p>",
        f"<h1>Site</h1><p>Motto</p>{NAV_LINKS_HTML}",
    ],
)
def test_excludes_site_title_and_tagline(top):
    assert (
        article_text(f"<div>{top}<div>{STORY}</div>{FOOTER_HTML}</div>") == STORY_TEXT
    )


@pytest.mark.parametrize(
    "name, joins",
    [("id=side", False), ("class=legal", False), ("class=story-more", True)],
)
def test_dense_sibling_inclusion_depends_on_id_or_class(name, joins):
    page = f"{NAV_LINKS_HTML}<div><h1>Title</h1>{STORY}</div><div {name}><div><p>{THIRD}</p></div></div>{FOOTER_HTML}"
    assert article_text(page) == f"Title {STORY_TEXT}" + f" {THIRD}" * joins


@pytest.mark.parametrize("anchor", ["", "<a name=top>"])
def test_removes_navigation_and_footer_around_unwrapped_article(anchor):
    assert (
        article_text(f"{NAV_LINKS_HTML}{anchor}<h1>Title</h1>{STORY}{FOOTER_HTML}")
        == f"Title {STORY_TEXT}"
    )


def test_removes_boilerplate_around_article_without_paragraph_tags():
    page = (
        f"{NAV_LINKS_HTML}<div><h1>Title</h1>{FIRST}<br><br>{SECOND}</div>{FOOTER_HTML}"
    )
    assert article_text(page) == f"Title {FIRST} {SECOND}"


@pytest.mark.parametrize(
    "page, text",
    [
        ("plain  text\n", "plain text"),
        ("<p>a &amp;lt; b&#33; &copy; &#x1F600;", "a &lt; b! © 😀"),
        (
            "<P>un<B>bro</B>ken<BR>line <a title='>'>link</a>, 1 < 2</P>",
            "unbroken line link, 1 < 2",
        ),
        ("<div>one<p><b>two<p>three</i></div></div>", "one two three"),
        ("<p>cut off <a href='x", "cut off"),
        ("<p>&#" + "9" * 5000 + "; &#00000000065;", "\ufffd A"),
        ("<head><title>Only a title</title></head><nav>Menu</nav>", ""),
    ],
)
def test_markup_parsing_matches_browser_rendering(page, text):
    assert article_text(page) == text


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert article_text("<div>" * 20_000 + "deep" + "</span>" * 20_000) == "deep"
    assert article_text(f"{NAV_LINKS_HTML}<div>{STORY * 2000}</div>") == " ".join(
        [STORY_TEXT] * 2000
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([*MARKUP_PARTS.split(), " "])))
def test_normalizes_whitespace_for_arbitrary_markup(parts):
    text = article_text("".join(parts))
    assert text == " ".join(text.split())


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *CONTAINER_TAGS.split(),
                "<a href=/>",
                "<div id=side>",
                " {} ",
                " {} {} {} ",
            ]
        ),
        min_size=12,
    )
)
def test_preserves_word_order_without_duplicates_for_arbitrary_layout(parts):
    numbers = list(
        map(int, article_text("".join(parts).format(*range(3 * len(parts)))).split())
    )
    assert numbers == sorted(set(numbers))


def test_page_texts_match_article_elements_in_crawl(spark, medium_dir):
    expected = []
    for page in read_table(spark, medium_dir, "pages").collect():
        article_html = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(page_texts(spark, medium_dir).collect()) == sorted(expected)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    pages = spark.createDataFrame(
        [(None, 1), ("", 2), ("<p>😀", 3), ("<p>😀", 3)], "html string, text int"
    )
    assert extract_main_text(pages).select("text", "n_chars").collect() == [
        ("", 0),
        ("", 0),
        ("😀", 1),
        ("😀", 1),
    ]
    assert extract_main_text(pages.limit(0)).collect() == []
