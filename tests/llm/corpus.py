"""Small test corpora. All texts, names and numbers are synthetic."""

import re
import string
from itertools import product
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
COMMON_WORDS = {
    "en": "the of and to a in is that it for".split(),
    "de": "der die und in den von zu das mit sich".split(),
}
RARE_WORDS = [
    "".join(parts)
    for parts in product(
        ["ka", "lor", "mi", "nu", "pes", "ri", "sol", "te", "vu", "zé"], repeat=3
    )
]
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """row doc_key kept size words count node group line position weight rank target copies serial
    copy place key word blocks whitened deviation common fit""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, length: int = 120, lang: str = "en") -> str:
    """Generate multiline text whose sentences mix synthetic words with the language's stop words."""
    rng = Random(str(seed))
    words = (
        rng.choice(COMMON_WORDS[lang] if rng.random() < 0.35 else RARE_WORDS)
        for _ in range(length)
    )
    return "".join(
        word + (".\n" if i % 40 == 0 else ". " if i % 10 == 0 else " ")
        for i, word in enumerate(words, 1)
    ).strip()


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = Random(str(seed)), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in every column, blank, tiny and very long texts, a duplicate row and a duplicate ID."""
    texts = [
        None,
        "",
        " \t\n\r\v\f",
        "one",
        "İ ß Σ 😀\xa0x\x85y\u2028z \x00 a\x00 \x1c",
        "x" * 300_000,
        prose(-1, 60_000),
    ]
    rows = [(-i, text, "en", "odd") for i, text in enumerate(texts, 1)]
    duplicate = (-20, prose(-2), "en", "odd")
    return [
        *rows,
        duplicate,
        duplicate,
        (-20, prose(-3), None, None),
        (None, prose(-4), "en", ""),
        (None, None, None, None),
    ]


def make_document_rows(texts: list[str | None]) -> list[tuple]:
    return [(i, text, "en", f"site{i}") for i, text in enumerate(texts)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns and must not affect results."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame coalesced to three partitions, with conflicting columns added."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(3)
    )


def words_of(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER) if lower else text or ""
    )


def alphanumerics_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def get_ngrams(words: list[str], n: int) -> list[tuple]:
    """Return all word n-grams. A non-empty input with fewer than ``n`` words yields one shorter n-gram."""
    return [
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, min(len(words), 1)))
    ]
