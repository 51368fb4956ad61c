"""Parse numbers and dates from pages and spreadsheets. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starledger.functions.text import (
    NON_SPACE,
    SPACE,
    normalize_whitespace,
    first_token,
)
from starledger.layout import BLOCKED_MARKER

_YEAR = r"(?!0000)[0-9]{4}"
_COUNT_PATTERN = rf"(?U)^{SPACE}*+(,*+[0-9][0-9,]*+)(?:{SPACE}|\z)"
_REVIEW_DATE_PATTERN = rf"(?U)on(?<!{NON_SPACE}on){SPACE}++([A-Za-z]++{SPACE}++[0-9]{{1,2}},{SPACE}++{_YEAR}){SPACE}*+\z"
_HEADER_DATE_PATTERN = rf"^({_YEAR}([/-])[0-9]{{1,2}}\2[0-9]{{1,2}})\z"


def parse_count(text: Column) -> Column:
    """The number in ``1,234 total ratings``: the first token without commas, if it is digits fitting a bigint."""
    return F.replace(F.regexp_extract(text, _COUNT_PATTERN, 1), F.lit(",")).try_cast(
        "bigint"
    )


def parse_review_count(text: Column) -> Column:
    """The 1204 in ``2,050 total ratings, 1,204 with reviews``: the number before those two closing tokens."""
    return parse_count(
        F.regexp_extract(
            normalize_whitespace(text), r"(?<![^ ])([^ ]++) with reviews\z", 1
        )
    )


def parse_review_date(text: Column) -> Column:
    """The date that ends ``Reviewed in Gabon on March 3, 2022``. Day-first dates are not read."""
    return F.try_to_date(
        normalize_whitespace(F.regexp_extract(text, _REVIEW_DATE_PATTERN, 1)),
        "MMMM d, yyyy",
    )


def parse_header_date(header: Column) -> Column:
    """Parse the date in a spreadsheet column header, such as ``2023/6/5`` or ``2023-06-05 00:00:00``."""
    return F.translate(
        F.regexp_extract(first_token(header), _HEADER_DATE_PATTERN, 1), "/", "-"
    ).try_cast("date")


def is_blocked(html: Column) -> Column:
    """Check whether the site returned its bot challenge page. A failed fetch does not count as blocked."""
    return html.isNotNull() & html.contains(BLOCKED_MARKER)


def is_usable(html: Column) -> Column:
    """Check whether the HTML is non-null, non-empty and not a bot challenge page."""
    return html.isNotNull() & (html != "") & ~is_blocked(html)
