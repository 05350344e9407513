"""Views of the observation table for the four validation levels that jobs use.

The table stores raw collector text, so any price or timestamp may be malformed. These views add
the parsed ``cents`` and ``second`` columns and drop rows that fail their validation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import with_columns_no_pushdown
from vitrine.functions.prices import (
    valid_price_to_cents,
    is_price,
    cents_to_amount,
    parse_price,
)
from vitrine.functions.stamps import (
    format_history_timestamp,
    has_timestamp_parts,
    format_snapshot_timestamp,
    parse_epoch_seconds,
    seconds_to_timestamp_ntz,
)
from vitrine.operators.series import Series

TIME_ORDER = ("second", "id")


def filter_priced(observations: DataFrame) -> DataFrame:
    """Keep rows with a valid price, including zero, and add ``cents``."""
    return observations.where(is_price("valor")).withColumn(
        "cents", valid_price_to_cents("valor")
    )


def mart_rows(observations: DataFrame) -> DataFrame:
    """Keep rows that pass mart validation: a valid price and a timestamp with all its parts."""
    return filter_priced(observations.where(has_timestamp_parts()))


def with_mart_cents(observations: DataFrame) -> DataFrame:
    """Add ``cents`` to all rows, leaving it null for those that fail mart validation."""
    return with_columns_no_pushdown(
        observations, cents=F.when(has_timestamp_parts(), parse_price("valor"))
    )


def mart_rejects(observations: DataFrame) -> DataFrame:
    """Return the rows that fail mart validation, with a ``reason``."""
    reason = F.when(~has_timestamp_parts(), "bad_stamp").otherwise("bad_price")
    return observations.where(~has_timestamp_parts() | ~is_price("valor")).withColumn(
        "reason", reason
    )


def timed(observations: DataFrame) -> DataFrame:
    """Keep rows with a valid timestamp, regardless of price, and add ``second``."""
    return with_columns_no_pushdown(observations, second=parse_epoch_seconds()).where(
        F.col("second").isNotNull()
    )


def timed_prices(observations: DataFrame) -> DataFrame:
    """Keep rows with a positive price and a valid timestamp, for time series analysis."""
    parsed_df = with_columns_no_pushdown(
        observations, cents=parse_price("valor"), second=parse_epoch_seconds()
    )
    valid_df = parsed_df.where((F.col("cents") > 0) & F.col("second").isNotNull())
    return valid_df.drop("data", "hora", "valor")


def price_series(
    observations: DataFrame, *extra_cols: str, order: Sequence[str] = TIME_ORDER
) -> Series:
    """Return each link's ``timed_prices`` by event time, then id, so late arrivals sort correctly.

    The rows contain ``id``, ``link``, ``second``, ``cents`` and any ``extra_cols``.
    """
    df = observations.select("id", "link", "data", "hora", "valor", *extra_cols)
    return Series.over(df, ["link"], order, timed_prices)


def observed_price() -> list[Column]:
    """Return the ``observed_at`` and ``price`` report columns for ``timed_prices`` rows."""
    return [
        seconds_to_timestamp_ntz("second").alias("observed_at"),
        cents_to_amount("cents").alias("price"),
    ]


def parsed_values(observations: DataFrame) -> DataFrame:
    """Return each row's timestamp, price and both mart timestamp labels, each null if malformed."""
    parsed_df = observations.withColumns(
        {"cents": parse_price("valor"), "second": parse_epoch_seconds()}
    )
    return parsed_df.select(
        "id",
        *observed_price(),
        F.when(has_timestamp_parts(), format_snapshot_timestamp()).alias(
            "snapshot_label"
        ),
        F.when(has_timestamp_parts(), format_history_timestamp()).alias(
            "history_label"
        ),
    )


def latest_value(value_col: Column | str) -> Column:
    """Return an aggregate for the latest ``value_col`` by event time, breaking ties by highest id."""
    return F.max_by(value_col, F.struct(*TIME_ORDER))


def closing_prices(prices: DataFrame, period: Column) -> DataFrame:
    """Return each link's closing price, as ``cents``, for every period in which it has a price.

    A link has at most one closing price per day or week, regardless of polling frequency, so the
    result is small enough for a regular window or an array.
    """
    return prices.groupBy("link", period).agg(latest_value("cents").alias("cents"))
