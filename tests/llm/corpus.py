"""Small test corpora. All text, including the insults, is synthetic."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
INSULTS = {
    "en": ["nitwit", "dunderhead", "blockhead"],
    "de": ["holzkopf", "dummbeutel", "nervensäge"],
}


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text with a heavy-tailed word distribution that mimics natural language."""
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.4)) % 5000}" for _ in range(num_words))


def generate_toxic_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS[lang]))
    return " ".join(words)


def documents(spark, texts, **column_fns):
    """Build a DataFrame from (doc_id, text) pairs. ``column_fns`` can derive ``lang`` or ``source`` from the ID."""
    get_lang = column_fns.get("lang", lambda _: "en")
    get_source = column_fns.get("source", lambda _: "web")
    rows = [
        (doc_id, text, get_lang(doc_id), get_source(doc_id), len(text or ""))
        for doc_id, text in texts
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
