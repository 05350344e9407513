"""Parsing of raw CSV lines from the data lake.

Spark's CSV reader accepts a line truncated inside quotes, which would load ``"1249,9`` as a price,
and it cannot distinguish a missing last field from an empty one. The loader must reject truncated
lines and count missing fields, so it reads whole lines and splits them here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.columns import ColumnOrName, empty_to_null, col
from vitrine.schemas import LAKE_FIELDS, LAKE_RECORD

HEADER_LINE = ",".join(LAKE_FIELDS)

# A field is quoted only if it starts with a double quote; embedded quotes are escaped by doubling.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'


def split_raw_fields(line: ColumnOrName) -> Column:
    """Split a line into fields, preserving quotes. Return null if a quote is unterminated."""
    line = col(line)
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    is_well_formed = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, raw_fields
    )


def _unquote(field: Column) -> Column:
    quoted_text, suffix = (
        F.regexp_extract(field, rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"(.*)', group)
        for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def record_columns(fields: ColumnOrName) -> dict[str, Column]:
    """Map ``split_raw_fields`` output to the lake schema by position. Empty fields become null."""
    return {
        column.name: empty_to_null(_unquote(F.get(fields, position))).cast(
            column.dataType
        )
        for position, column in enumerate(LAKE_RECORD)
    }
