"""Text normalization and tokenization functions."""

import unicodedata
from functools import cache
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.columns import ColumnOrName

# No character after the Angstrom sign decomposes into an ASCII letter.
_LAST_LATIN_CODE_POINT = 0x212B


def strip_whitespace(text: ColumnOrName) -> Column:
    """Trim Unicode whitespace. Spark's ``trim`` leaves tabs, newlines and non-breaking spaces."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


@cache
def _build_ascii_folding_table() -> tuple[str, str]:
    """Build the ``translate`` arguments that map uppercase and accented letters to a-z."""
    replacements = {}
    for character in map(chr, range(_LAST_LATIN_CODE_POINT + 1)):
        base = unicodedata.normalize("NFD", character)[0]
        if base.isascii() and base.isalpha() and character != base.lower():
            replacements[character] = base.lower()
    return "".join(replacements), "".join(replacements.values())


def extract_distinct_words(text: ColumnOrName) -> Column:
    """Fold case and accents, then return the distinct ``[a-z0-9]+`` tokens in order of appearance."""
    normalized = F.translate(
        F.regexp_replace(text, r"\p{M}+", ""), *_build_ascii_folding_table()
    )
    return F.array_distinct(F.regexp_extract_all(normalized, F.lit("[a-z0-9]+"), 0))


def capitalise(word: ColumnOrName) -> Column:
    """Uppercase the first letter of a token from ``extract_distinct_words``."""
    initial = F.translate(F.substring(word, 1, 1), ascii_lowercase, ascii_uppercase)
    return F.concat(initial, F.substr(word, F.lit(2)))
