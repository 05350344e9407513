"""Data quality checks for the observation table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import empty_to_null
from vitrine.functions.folds import max_aggregate
from vitrine.functions.prices import parse_price_lenient, parse_price
from vitrine.functions.stamps import (
    has_timestamp_parts,
    parse_epoch_seconds,
    seconds_to_timestamp_ntz,
)
from vitrine.operators.ingest import (
    collect_distinct_dates,
    filter_by_dates,
    require_keys,
    split_records,
    union_feeds,
)
from vitrine.operators.observations import mart_rejects, timed
from vitrine.operators.repeats import key_counts, flag_duplicates
from vitrine.operators.series import Series, before, lead_measure
from vitrine.schemas import LAKE_FIELDS, OBSERVATION, OBSERVATION_KEY
from vitrine.sources.scratch import materialize


class InvalidObservationsError(ValueError):
    """Raised when the observation table fails validation for a mart run."""


def validate_schema(observations: DataFrame) -> None:
    """Raise ``InvalidObservationsError`` if an observation column is missing or has the wrong type."""
    actual_types = {field.name: field.dataType for field in observations.schema}
    if invalid_fields := [
        f.simpleString() for f in OBSERVATION if actual_types.get(f.name) != f.dataType
    ]:
        raise InvalidObservationsError(
            f"missing or mistyped columns: {', '.join(invalid_fields)}"
        )


def find_invalid_rows(observations: DataFrame, strict: bool = False) -> DataFrame:
    """Return the ids of rows that would fail or distort a mart, with one flag column per check.

    With ``strict``, an unparseable price or timestamp raises ``InvalidObservationsError`` instead.
    """
    validate_schema(observations)
    if strict and (row := mart_rejects(observations).first()):
        raise InvalidObservationsError(f"observation {row.id} is refused: {row.reason}")
    flags = {
        "no_site": empty_to_null("site").isNull(),
        "blank_link": F.trim("link") == "",
        "bad_price": F.isnull("cents"),
        "zero_price": F.col("cents").eqNullSafe(0),
        "bad_stamp": ~has_timestamp_parts(),
        "unreal_time": has_timestamp_parts() & parse_epoch_seconds().isNull(),
    }

    def add_quality_flags(df: DataFrame) -> DataFrame:
        return df.withColumn("cents", parse_price("valor")).withColumns(flags)

    return (
        flag_duplicates(observations, prepare=add_quality_flags)
        .where(F.greatest("repeated", *flags))
        .select("id", *flags, F.col("repeated").alias("repeated_key"))
    )


def find_duplicate_keys(observations: DataFrame) -> DataFrame:
    """Return the duplicate keys and whether their prices conflict."""
    return key_counts(flag_duplicates(observations).where("shared"))


def find_late_arriving_rows(observations: DataFrame) -> DataFrame:
    """Return rows that were stored after a more recent observation of the same link."""
    series = Series.over(observations, ["link"], ["id"], timed)
    scanned_df = series.scan(
        newest=before(max_aggregate("second")), next_id=lead_measure("id")
    ).rows
    return scanned_df.where(F.col("second") < F.col("newest")).select(
        "id",
        "link",
        seconds_to_timestamp_ntz("second").alias("observed_at"),
        seconds_to_timestamp_ntz("newest").alias("newest_before"),
        (F.col("newest") - F.col("second")).alias("seconds_late"),
        F.isnull("next_id").alias("is_last"),
    )


def reconcile_lake_with_table(lines: DataFrame, observations: DataFrame) -> DataFrame:
    """Count the keys per date that appear only in the lake, only in the table, or in both.

    A key in both counts as ``same_price`` if any of its lake prices equals any of its table prices.
    """
    in_lake = F.col("in_lake")
    in_table = F.col("in_table")
    has_same_price = F.col("same")
    cents = parse_price_lenient("valor").alias("cents")

    def tag_source(df: DataFrame, is_lake: bool) -> DataFrame:
        source_flags = {"in_lake": F.lit(is_lake), "in_table": F.lit(not is_lake)}
        return df.select(*OBSERVATION_KEY, cents).withColumns(source_flags)

    def any_of(*flags: str) -> list[Column]:
        return [F.max(flag).alias(flag) for flag in flags]

    records_df = require_keys(split_records(lines)).where(
        F.col("n_fields") == len(LAKE_FIELDS)
    )
    lake_df = materialize(tag_source(records_df.where(has_timestamp_parts()), True))
    table_df = tag_source(observations, False)
    # Compare prices only on dates present in the lake; on other dates, just count the table's keys.
    lake_dates = collect_distinct_dates(lake_df)
    comparison_df = (
        lake_df.unionByName(filter_by_dates(table_df, lake_dates))
        .groupBy(*OBSERVATION_KEY, "cents")
        .agg(*any_of("in_lake", "in_table"))
        .withColumn("same", in_lake & in_table & F.isnotnull("cents"))
    )
    if lake_dates is not None:
        other_dates_df = table_df.where(~F.col("data").isin(lake_dates))
        comparison_df = comparison_df.unionByName(
            other_dates_df.withColumn("same", F.lit(False))
        )
    return (
        comparison_df.groupBy(*OBSERVATION_KEY)
        .agg(*any_of("in_lake", "in_table", "same"))
        .groupBy("data")
        .agg(
            F.count_if(~in_table).alias("lake_only"),
            F.count_if(~in_lake).alias("table_only"),
            F.count_if(has_same_price).alias("same_price"),
            F.count_if(in_lake & in_table & ~has_same_price).alias("other_price"),
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the data type and the row, null and distinct counts of each column in ``tables``."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = (
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("n_rows"),
                F.count_if(F.isnull(name)).alias("n_null"),
                F.count_distinct(name).alias("n_distinct"),
            )
            for name, data_type in df.dtypes
        )
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_feeds(*(profile_table(name, df) for name, df in tables.items()))
