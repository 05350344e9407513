"""Parse raw data lake lines into new rows for the observation table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import with_columns_no_pushdown
from vitrine.functions.prices import decimal_point, is_price
from vitrine.functions.records import HEADER_LINE, split_raw_fields, record_columns
from vitrine.functions.stamps import has_timestamp_parts
from vitrine.operators.numbering import assign_ids
from vitrine.schemas import LAKE_FIELDS, OBSERVATION_KEY
from vitrine.sources.dates import DateCoverage
from vitrine.sources.scratch import materialize, materialize_with_metrics
from vitrine.sources.tables import Table

ID_ORDER = ["data", "hora", "link"]
_MAX_LISTED_DATES = 2_000

PriceNormalizer = Callable[[str], Column]


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union collector or shop feeds by column name, keeping duplicates."""
    return reduce(lambda acc, feed: acc.unionByName(feed), feeds)


def split_records(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into five columns and add ``n_fields`` (0 for an unclosed quote)."""
    split_df = with_columns_no_pushdown(lines, _fields=split_raw_fields("raw_line"))
    n_fields = F.coalesce(F.array_size("_fields"), F.lit(0))
    return with_columns_no_pushdown(
        split_df, **record_columns("_fields"), n_fields=n_fields
    ).drop("_fields")


def skip_first_record(lines: DataFrame, always: bool = False) -> DataFrame:
    """Drop all header lines or, if ``always`` is set, only the first line in the lake."""
    if not always:
        return lines.where(F.col("raw_line") != HEADER_LINE)
    lines = materialize(lines)
    return lines.where(F.col("position") > lines.select(F.min("position")).scalar())


def _has_key() -> Column:
    return reduce(and_, (F.col(name).isNotNull() for name in OBSERVATION_KEY))


def require_keys(records: DataFrame) -> DataFrame:
    """Keep records with a non-null link, date and time. Blank strings are allowed."""
    return records.where(_has_key())


def positional_records(lines: DataFrame) -> DataFrame:
    """Read the first five fields of each line without validating prices or timestamps.

    Skips the first line in the lake and any record with too few fields or a null key.
    """
    records = split_records(skip_first_record(lines, always=True))
    return (
        require_keys(records)
        .where(F.col("n_fields") >= len(LAKE_FIELDS))
        .select(LAKE_FIELDS)
    )


def check_records(
    lines: DataFrame, normalize_price: PriceNormalizer = decimal_point
) -> DataFrame:
    """Parse lines into records, normalize prices, and tag invalid records with a ``reason``.

    Empty lines and headers are dropped.
    """
    records = split_records(skip_first_record(lines).where(F.col("raw_line") != ""))
    reason = (
        F.when(F.col("n_fields") != len(LAKE_FIELDS), "bad_record")
        .when(~_has_key(), "missing_key")
        .when(~has_timestamp_parts(), "bad_stamp")
        .when(~is_price("valor"), "bad_price")
    )
    normalized_df = records.withColumn("valor", normalize_price("valor"))
    return with_columns_no_pushdown(normalized_df, reason=reason).drop("n_fields")


def dedup_first(
    records: DataFrame, order: Column | str, also: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the first record by ``order``.

    Partial aggregation reduces duplicates before the shuffle.
    """
    first_record = F.min_by(F.struct("site", "valor", *also), order).alias("first")
    deduped_df = (
        records.groupBy(*OBSERVATION_KEY)
        .agg(first_record)
        .select(*OBSERVATION_KEY, "first.*")
    )
    return deduped_df.select(*LAKE_FIELDS, *also)


def collect_distinct_dates(records: DataFrame) -> list[str] | None:
    """Return a batch's distinct dates for pruning a large input, or None if there are too many."""
    dates = records.select("data").distinct().take(_MAX_LISTED_DATES + 1)
    return [row.data for row in dates] if len(dates) <= _MAX_LISTED_DATES else None


def filter_by_dates(df: DataFrame, dates: list[str] | None) -> DataFrame:
    return df if dates is None else df.where(F.col("data").isin(dates))


def new_observations(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Drop incoming records whose key already exists, even if the price differs."""
    return incoming_df.join(
        existing_df.select(OBSERVATION_KEY).distinct(), OBSERVATION_KEY, "left_anti"
    )


def count_rejects(lines: DataFrame) -> DataFrame:
    """Count rejected lines by source file, text and ``reason``, which identify them across runs."""
    source_file = F.col("position.source_file").alias("source_file")
    return lines.groupBy(source_file, "raw_line", "reason").agg(
        F.count("*").alias("copies")
    )


@dataclass(frozen=True)
class LoadResult:
    """The output of a load: new observations with ids assigned, and rejected lines."""

    new: DataFrame
    rejects: DataFrame


def assign_ids_to_new_records(
    records: DataFrame,
    order: Column | str,
    dates: DateCoverage,
    table: Table,
    also: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate ``records``, drop keys already in ``table``, and assign the table's next ids.

    Ids are ordered by date, time and link. The scan for existing keys is pruned to ``dates``.
    """
    new_df = new_observations(dedup_first(records, order, also), dates.read(table))
    new_df, metrics = materialize_with_metrics(new_df, rows=F.count("*"))
    max_id = table.greatest("id") if metrics["rows"] else None
    return assign_ids(new_df, ID_ORDER, (max_id or 0) + 1, n_rows=metrics["rows"])


def load_observations(
    lines: DataFrame, table: Table, normalize_price: PriceNormalizer = decimal_point
) -> LoadResult:
    """Validate ``(raw_line, position)`` rows and return records new to ``table``, plus rejects."""
    is_rejected = F.col("reason").isNotNull()
    checked_df = check_records(lines, normalize_price)
    checked_df = checked_df.withColumn(
        "raw_line", F.when(is_rejected, F.col("raw_line"))
    )
    checked_df, dates = DateCoverage.store(checked_df, among=~is_rejected)
    new_df = assign_ids_to_new_records(
        checked_df.where(~is_rejected), "position", dates, table
    )
    return LoadResult(new_df, count_rejects(checked_df.where(is_rejected)))
