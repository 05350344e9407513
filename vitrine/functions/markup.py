"""HTML element extraction by CSS class.

Shop pages are not valid XML, so Spark's XPath functions cannot parse them. Selecting by class does
not require a DOM, and regular expressions keep the work inside the JVM. The patterns use possessive
quantifiers and stop matching a tag at the next unquoted ``<``. This avoids quadratic backtracking
and stack overflows, even on long pages of unclosed tags.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.columns import ColumnOrName, empty_to_null, col
from vitrine.functions.text import strip_whitespace
from vitrine.shops import HtmlBlock

_COMMENT_PATTERN = r"!--(?:[^-]++|-(?!->))*+(?:-->)?"
_SCRIPT_OR_STYLE_PATTERN = (
    r"(?i:(script|style))(?=[\s/>])(?:[^<]++|<(?!/(?i:\1)\s*>))*+(?:</(?i:\1)\s*>)?"
)
_NOT_RENDERED_PATTERN = f"<(?:{_COMMENT_PATTERN}|{_SCRIPT_OR_STYLE_PATTERN})"
_QUOTED_PATTERN = r""""[^"]*+"|'[^']*+'"""
_UP_TO_CLASS_PATTERN = rf"""<[A-Za-z](?:[^\s<>"']++|{_QUOTED_PATTERN}|\s(?!(?i:class)\s*=))*+\s(?i:class)\s*=\s*"""
_REST_OF_TAG_PATTERN = rf"""(?:[^<>"']++|{_QUOTED_PATTERN})*+"""
_TEXT_PATTERN = r"(?:[^<]++|<(?![A-Za-z/!?]|\z))*+"


def _build_opening_tag_pattern(token_patterns: Sequence[str]) -> str:
    """Build a regex for an opening tag, up to its ``>``, with a class token matching each pattern."""

    def build_value_pattern(quote: str) -> str:
        lookaheads = "".join(
            rf"(?=(?:[^{quote}]*?\s)??(?:{p})[\s{quote}])" for p in token_patterns
        )
        return f"{quote}{lookaheads}[^{quote}]*+{quote}"

    value_pattern = "|".join(build_value_pattern(quote) for quote in "\"'")
    return f"{_UP_TO_CLASS_PATTERN}(?:{value_pattern}){_REST_OF_TAG_PATTERN}"


def _extract_text_after(markup: ColumnOrName, tag_pattern: str) -> Column:
    # Capture the tag's ">" as well, to distinguish an empty element from a missing one.
    matched_text = F.regexp_extract(markup, f"{tag_pattern}(>{_TEXT_PATTERN})", 1)
    # Checking for an empty string instead would reference the regex twice and evaluate it twice.
    return F.get(F.split(matched_text, ">", 2), 1)


def extract_visible_markup(html: ColumnOrName) -> Column:
    """Strip comments, scripts and styles. The other extractors expect markup cleaned this way."""
    return F.regexp_replace(html, _NOT_RENDERED_PATTERN, "")


def extract_element_text(markup: ColumnOrName, classes: Sequence[str]) -> Column:
    """Return the text, up to the next tag, of the first element with all ``classes``, or null."""
    text = _extract_text_after(
        markup, _build_opening_tag_pattern([re.escape(token) for token in classes])
    )
    # A cheap substring check skips the regex scan on pages that cannot contain the element.
    return F.when(col(markup).contains(max(classes, key=len, default="")), text)


def extract_any_element_text(markup: ColumnOrName, classes: Sequence[str]) -> Column:
    """Like ``extract_element_text``, but match the first element with any of ``classes``."""
    return _extract_text_after(
        markup, _build_opening_tag_pattern(["|".join(map(re.escape, classes))])
    )


def extract_field_text(markup: ColumnOrName, classes: Sequence[str]) -> Column:
    """Like ``extract_element_text``, but trim whitespace and return null if the result is empty."""
    return empty_to_null(strip_whitespace(extract_element_text(markup, classes)))


def extract_block_markup(markup: ColumnOrName, block: HtmlBlock) -> Column:
    """Return the markup of ``block``, or null if its opening or closing tag is missing."""
    tag_pattern = f"{_build_opening_tag_pattern([re.escape(block.token)])}>"
    # Always stop at the first opening tag: if no closing tag follows it, none follows a later one.
    pattern = rf"(?s)(?={tag_pattern})({tag_pattern}.*?{re.escape(block.closing_tag)})?"
    return empty_to_null(F.regexp_extract(markup, pattern, 1))


def extract_elements_with_class(markup: ColumnOrName) -> tuple[Column, Column]:
    """Return parallel arrays of the class attribute and text of every element that has a class."""
    pattern = F.lit(
        f"{_UP_TO_CLASS_PATTERN}({_QUOTED_PATTERN}){_REST_OF_TAG_PATTERN}>({_TEXT_PATTERN})"
    )
    return F.regexp_extract_all(markup, pattern, 1), F.regexp_extract_all(
        markup, pattern, 2
    )


def normalize_class_tokens(attribute: ColumnOrName) -> Column:
    """Normalize an attribute from ``extract_elements_with_class`` to sorted, space-separated tokens."""
    tokens = F.regexp_extract_all(attribute, F.lit(r"""[^\s"']+"""), 0)
    return F.array_join(F.sort_array(tokens), " ")
