"""Classify URLs with explicit host and path rules, falling back to a weighted vocabulary when no rule matches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    size,
    struct,
    translate,
    when,
)

from dealmill.llm.arrays import encode_utf8

# Terms that are sufficient on their own to flag an adult, gambling or pharma spam URL.
STRICT_TERMS = (
    "casino",
    "casinos",
    "cialis",
    "hentai",
    "porn",
    "porno",
    "pornography",
    "viagra",
    "xxx",
)
# Terms that are common in such URLs and in ad trackers, but are often harmless on their own.
SOFT_TERMS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "betting",
    "bonus",
    "cams",
    "cheap",
    "dating",
    "escort",
    "free",
    "jackpot",
    "loans",
    "lottery",
    "nude",
    "payday",
    "pharmacy",
    "pills",
    "poker",
    "sex",
    "slots",
    "track",
    "tracker",
    "win",
)
# Captures a URL's host (group 1) and path (group 2).
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
TERM_MATCHES_TYPE = pa.struct(
    [("strict", pa.list_(pa.string())), ("soft", pa.list_(pa.string()))]
)


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for a host and all its subdomains, limited to paths starting with ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class Vocabulary:
    """Weighted terms, each counted once: soft terms add 1, strict terms add ``reject_weight`` (the block threshold)."""

    strict: Sequence[str] = STRICT_TERMS
    soft: Sequence[str] = SOFT_TERMS
    reject_weight: int = 2

    def hits(self, url: Column | str) -> Column:
        """Return the sorted, distinct ``strict`` and ``soft`` terms in a URL, found in one Aho-Corasick pass.

        The whole URL is percent-decoded and lowercased. Matches adjacent to a letter are ignored, so
        ``casino777`` matches ``casino``, but ``sussex`` does not match ``sex``. A term in both lists is strict.
        """
        term_types = {
            term.lower(): kind
            for kind in ("soft", "strict")
            for term in getattr(self, kind)
            if term
        }

        def find_terms(
            automaton: ahocorasick.Automaton, raw_url: str
        ) -> dict[str, list[str]]:
            text = f" {unquote(raw_url).lower()} "
            matches = automaton.iter(text) if term_types else ()
            terms = {
                term
                for end, term in matches
                if not (text[end - len(term)].isalpha() or text[end + 1].isalpha())
            }
            return {
                kind: sorted(term for term in terms if term_types[term] == kind)
                for kind in ("strict", "soft")
            }

        @arrow_udf("struct<strict: array<string>, soft: array<string>>")
        def vocabulary_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            automaton = ahocorasick.Automaton()
            for term in term_types:
                automaton.add_word(term, term)
            automaton.make_automaton()
            for urls in batches:
                yield pa.array(
                    [
                        find_terms(automaton, raw_url.decode())
                        for raw_url in urls.to_pylist()
                    ],
                    TERM_MATCHES_TYPE,
                )

        return vocabulary_hits(encode_utf8(url))


def _longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule. Ties go to the longer host, then to block."""
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")
    rule_matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host.lower()}")
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        )
    ]
    return coalesce(
        *reversed(rule_matches), lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule] = (), vocabulary: Vocabulary = Vocabulary()
) -> DataFrame:
    """Add the matching ``rule`` and a ``verdict`` for each ``url``, falling back to the vocabulary if no rule matches.

    Also adds ``host`` (ASCII-lowercased, including any port), ``path``, the matched ``strict_terms`` and
    ``soft_terms``, and their ``weight``, replacing existing columns with these names. URLs that are null or lack
    ``://`` have an empty host and path, and null URLs are allowed. Preserves all rows and requires no shuffle.
    """
    url = coalesce("url", lit(""))
    host = translate(
        regexp_extract(url, HOST_AND_PATH, 1), UPPER_CASE, UPPER_CASE.lower()
    )
    url_cols = {
        "host": host,
        "path": regexp_extract(url, HOST_AND_PATH, 2),
        "soft_terms": vocabulary.hits("url"),
    }
    matches = col("soft_terms")
    rule = _longest_matching_rule(col("host"), col("path"), rules)
    weight = vocabulary.reject_weight * size(matches["strict"]) + size(matches["soft"])
    fallback_verdict = when(weight >= vocabulary.reject_weight, "block").otherwise(
        "allow"
    )
    return pages.withColumns(url_cols).withColumns(
        {
            "rule": rule["name"],
            "verdict": coalesce(rule["verdict"], fallback_verdict),
            "strict_terms": matches["strict"],
            "soft_terms": matches["soft"],
            "weight": weight,
        }
    )
