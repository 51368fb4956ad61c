"""Parse storefront URLs and build request URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starledger.layout import URL_MARKER


def has_marker(url: Column) -> Column:
    return url.contains(URL_MARKER)


def stem(url: Column) -> Column:
    """Return the product prefix of a catalog URL: the text before the first marker, or the full URL if it has none."""
    return F.substring_index(url, URL_MARKER, 1)


def host(url: Column) -> Column:
    """Extract the storefront host between the first ``://`` and the next ``/``, or null if there is no ``://``."""
    return F.when(url.contains("://"), F.regexp_extract(url, "://([^/]*)", 1))


def build_request_url(product_stem: Column, query: Column) -> Column:
    """Build a request URL. No separator is added, so ``product_stem`` must end with one."""
    return F.concat(product_stem, F.lit(URL_MARKER), query)


def extract_request_query(url: Column) -> Column:
    """Extract the query after the last marker of a captured URL, or null if there is no marker."""
    return F.when(has_marker(url), F.substring_index(url, URL_MARKER, -1))


def request_stem(url: Column) -> Column:
    """Extract the URL prefix before the last marker. With ``extract_request_query``, inverts ``build_request_url``."""
    return F.left(
        url, F.length(url) - F.length(extract_request_query(url)) - len(URL_MARKER)
    )
