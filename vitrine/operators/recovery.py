"""Recover observations from malformed lines written by a collector that does not quote fields."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import empty_to_null, with_columns_no_pushdown
from vitrine.functions.prices import is_price
from vitrine.functions.stamps import repair_date, parse_epoch_seconds
from vitrine.operators.ingest import check_records
from vitrine.schemas import LAKE_FIELDS
from vitrine.shops import FEIRAZUL

FRAGMENT_KEY = ["file_name", "line_no", "piece_no"]


def recover_fragments(lines: DataFrame, site: str = FEIRAZUL.name) -> DataFrame:
    """Reparse the lines rejected by the loader using more lenient rules.

    Each line is split into numbered fragments wherever another ``site`` record begins. The first
    field and last three fields of a fragment are read by position, so links may contain commas.
    Day-first dates are accepted. A fragment (``piece``) that still fails validation, including
    timestamp parsing, gets a ``reason``. Lines with quotes cannot come from a collector that does
    not quote fields, so they are left unsplit and also get a ``reason``.
    """
    rejected_df = check_records(lines).where(F.col("reason").isNotNull())
    is_quoted = F.col("raw_line").contains('"')
    split_line = F.split("raw_line", rf"(?<!\A)(?={re.escape(site)},http)")
    fragment_array = F.when(is_quoted, F.array("raw_line")).otherwise(split_line)
    fragments = rejected_df.select(
        "file_name", "line_no", F.posexplode(fragment_array).alias("place", "piece")
    )
    fragments = with_columns_no_pushdown(
        fragments, piece_no=F.col("place") + 1, fields=F.split("piece", ",")
    )

    n_fields = F.size("fields")
    raw_date, raw_time, raw_price = (
        F.get("fields", n_fields - offset) for offset in (3, 2, 1)
    )
    record_cols = {
        "site": empty_to_null(F.get("fields", 0)),
        "link": F.array_join(
            F.slice("fields", 2, F.greatest(n_fields - 4, F.lit(0))), ","
        ),
        "data": repair_date(raw_date),
        "hora": raw_time,
        "valor": raw_price,
    }
    reason = (
        F.when(F.col("piece").contains('"'), "quoted")
        .when(n_fields < len(LAKE_FIELDS), "bad_record")
        .when(F.col("link") == "", "missing_key")
        .when(parse_epoch_seconds().isNull(), "bad_stamp")
        .when(~is_price("valor"), "bad_price")
    )
    return (
        fragments.withColumns(record_cols)
        .withColumn("reason", reason)
        .drop("place", "fields")
    )
