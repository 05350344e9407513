"""Detect duplicate observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.series import Series, lead_measure, lag_measure
from vitrine.operators.slicing import Transform, unchanged
from vitrine.schemas import OBSERVATION_KEY


def flag_duplicates(
    observations: DataFrame,
    keys: Sequence[str] = OBSERVATION_KEY,
    prepare: Transform = unchanged,
) -> DataFrame:
    """Flag rows with duplicate keys.

    ``repeated`` is true if a row with a lower id has the same key, and ``shared`` is true if any
    other row does.
    """

    def prepare_with_hash(df: DataFrame) -> DataFrame:
        # Sorting by hash first avoids most string comparisons between long, similar links.
        return prepare(df).withColumn("_hash", F.xxhash64(*keys))

    series = Series.over(observations, ["_hash", *keys], ["id"], prepare_with_hash)
    windowed_df = series.scan(
        _earlier=lag_measure("id"), _later=lead_measure("id")
    ).rows
    is_duplicate = F.isnotnull("_earlier")
    return windowed_df.withColumns(
        {"repeated": is_duplicate, "shared": is_duplicate | F.isnotnull("_later")}
    )


def key_counts(observations: DataFrame) -> DataFrame:
    """Return the row count, distinct raw price count, id range and first price for each key."""
    price_counts = observations.groupBy(*OBSERVATION_KEY, "valor").agg(
        F.count("*").alias("n"), F.min("id").alias("low"), F.max("id").alias("high")
    )
    return price_counts.groupBy(*OBSERVATION_KEY).agg(
        F.sum("n").alias("n_rows"),
        F.count("*").alias("n_prices"),
        F.min("low").alias("first_id"),
        F.max("high").alias("last_id"),
        F.min_by("valor", "low").alias("first_valor"),
    )
