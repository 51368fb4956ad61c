"""Whitespace normalization, tokenization and missing-value handling for review text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starledger.schemas import MISSING_TEXT, DEFAULT_CUSTOMER

# With the (?U) flag, matches Unicode whitespace and U+001C to U+001F. Spark's trim only strips spaces.
SPACE = r"[\s\x1c-\x1f]"
NON_SPACE = r"[^\s\x1c-\x1f]"


def first_token(text: Column) -> Column:
    """Return the first whitespace-delimited token, or an empty string if there is none."""
    return F.regexp_extract(text, f"(?U){NON_SPACE}+", 0)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to one space and trim the result. The regex skips single spaces."""
    return F.trim(F.regexp_replace(text, f"(?U){SPACE}(?:{SPACE}+|(?<! ))", " "))


def or_placeholder(*texts: Column) -> Column:
    """Return the first non-null value, even if empty, or the missing-text placeholder if all are null."""
    return F.coalesce(*texts, F.lit(MISSING_TEXT))


def has_text(text: Column) -> Column:
    """Check that the text is not null, empty or the missing-text placeholder."""
    return text.isNotNull() & ~text.isin("", MISSING_TEXT)


def is_named(customer: Column) -> Column:
    """Check that the display name is present and is not the default customer name."""
    return has_text(customer) & (customer != DEFAULT_CUSTOMER)


def words(text: Column) -> Column:
    """Tokenize text into lowercase runs of letters. Null or placeholder text yields an empty array.

    Lowercasing before tokenizing is twice as fast and gives the same tokens except for two uppercase
    letters: dotted I expands to a letter plus a combining mark, and sigma is context-sensitive.
    """
    word_pattern = F.lit(r"\p{L}+")
    fallback_tokens = F.split(
        F.lower(F.array_join(F.regexp_extract_all(text, word_pattern, 0), " ")), " "
    )
    return (
        F.when(~has_text(text), F.array())
        .when(text.contains("İ") | text.contains("Σ"), fallback_tokens)
        .otherwise(F.regexp_extract_all(F.lower(text), word_pattern, 0))
    )


def wording(text: Column) -> Column:
    """Normalize case and whitespace so that duplicates differing only in those compare equal."""
    return normalize_whitespace(F.lower(text))


def fingerprint(*columns: Column | str) -> Column:
    """Return a SHA-256 digest to use as a compact shuffle key. Nulls and empty strings hash differently."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
