"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Spark regexes, whitespace is the space character and U+0009 to U+000D.
WORD_PATTERN = r"\S+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def extract_matches(
    text: Column | str, pattern: Column | str, group: int = 0
) -> Column:
    """Return all matches of a regex pattern, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def doc_key() -> Column:
    """Build a document's join key from its id and a hash of its text.

    The key is never null and distinguishes different texts even if their ids are null or equal.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_key")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; Spark would otherwise recompute it for each use in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def join_words(words: Column, start: Column, count: int) -> Column:
    """Join up to ``count`` words from ``start`` with spaces. Avoids ``slice``, which would copy all words inside a lambda."""
    return F.concat_ws(" ", *(F.get(words, start + offset) for offset in range(count)))


def total(values: Column, data_type: str = "long") -> Column:
    """Return the sum of an array's elements."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def is_held_out(folds: int) -> Column:
    """Return whether a document is in the one fold out of ``folds`` held out from training; true if its id is null."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(True))
