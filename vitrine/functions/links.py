"""URL parsing, canonicalization and shop identification."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.columns import ColumnOrName, empty_to_null, col
from vitrine.functions.text import extract_distinct_words
from vitrine.shops import Shop

UNKNOWN_SITE = "unknown"
TRACKING_PARAMETERS = ("ref", "busca", "rastro")

# A model or item code is a few letters and at least three digits, such as "Q2999" or "LV3385872".
CODE_PATTERN = r"(?<![A-Za-z0-9])[A-Za-z]{1,4}[0-9]{3,}[A-Za-z]?(?![A-Za-z0-9])"
_LISTING_NUMBER_PATTERN = r"(?:\A[A-Za-z]{1,4}-?)?[0-9]{6,}"


def link_contains(link: ColumnOrName, substring: Column | str) -> Column:
    """Check whether a link contains ``substring`` (case-sensitive, no wildcards)."""
    return col(link).contains(substring)


def strip_fragment(link: ColumnOrName) -> Column:
    """Remove the fragment from a link."""
    return F.substring_index(link, "#", 1)


def extract_host(link: ColumnOrName) -> Column:
    """Return a link's host, or an empty string if it has none."""
    return F.regexp_extract(link, r"\A[^/?#]*//([^/?#]*)", 1)


def extract_path(link: ColumnOrName) -> Column:
    """Return a link's path, excluding the query string and fragment."""
    return F.regexp_extract(link, r"\A(?:[^/?#]*//[^/?#]*)?([^?#]*)", 1)


def decode_url(link: ColumnOrName) -> Column:
    """Percent-decode a link, returning it unchanged if the encoding is malformed."""
    return F.coalesce(F.try_url_decode(link), col(link))


def extract_slug(link: ColumnOrName) -> Column:
    """Return a link's slug: its longest path segment, with listing numbers removed."""
    segments = F.split(decode_url(extract_path(link)), "/")
    longest_segment = F.array_max(
        F.transform(segments, lambda s: F.struct(F.length(s), s.alias("text")))
    )
    return F.regexp_replace(longest_segment["text"], _LISTING_NUMBER_PATTERN, "")


def extract_codes(link: ColumnOrName) -> Column:
    """Return the lowercased model and item codes in a link's path or a product name."""
    return F.filter(
        extract_distinct_words(decode_url(extract_path(link))),
        lambda word: word.rlike(CODE_PATTERN),
    )


def canonicalize_address(
    link: ColumnOrName, tracking_params: Sequence[str] = TRACKING_PARAMETERS
) -> Column:
    """Remove the fragment and any tracking or empty query parameters from a link."""
    url_parts = F.split(strip_fragment(link), re.escape("?"), 2)
    query_params = F.filter(
        F.split(F.get(url_parts, 1), "&"),
        lambda param: (param != "")
        & ~F.substring_index(param, "=", 1).isin(*tracking_params),
    )
    return F.concat_ws(
        "?", F.get(url_parts, 0), empty_to_null(F.array_join(query_params, "&"))
    )


def identify_site(url: ColumnOrName, shops: Sequence[Shop]) -> Column:
    """Return the name of the first shop whose domain appears in the URL, or null."""
    return F.coalesce(
        *(F.when(link_contains(url, shop.domain), shop.name) for shop in shops)
    )


def site_or_unknown(site: ColumnOrName = "site") -> Column:
    return F.coalesce(empty_to_null(site), F.lit(UNKNOWN_SITE))
