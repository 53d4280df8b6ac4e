"""Normalization of user-entered text and landing page URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.numbers import to_column

UNKNOWN = "unknown"
DIRECT = "direct"


def null_to_unknown(value: Column | str) -> Column:
    """Replace null with ``unknown`` so that missing values form their own labelled group."""
    return F.coalesce(to_column(value), F.lit(UNKNOWN))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.when(to_column(text) != "", to_column(text))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase a string."""
    return F.lower(F.trim(text))


def normalize_coupon_code(code: Column | str) -> Column:
    """Trim and uppercase a coupon code for comparison, returning null if it is blank."""
    return empty_to_null(F.upper(F.trim(code)))


def search_key(term: Column | str) -> Column:
    """Normalize the case and spacing of a search term, returning null if it is blank."""
    return empty_to_null(normalize_text(F.regexp_replace(term, " +", " ")))


def marketing_channel(url: Column | str) -> Column:
    """Extract a URL's first ``utm_source`` in lowercase, defaulting to ``direct``.

    Uses regular expressions because ``parse_url`` rejects many URLs that browsers accept.
    """
    query_string = F.regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1)
    utm_source = F.regexp_extract(query_string, r"(?:^|&)utm_source=([^&]*)", 1)
    return F.coalesce(empty_to_null(F.lower(utm_source)), F.lit(DIRECT))
