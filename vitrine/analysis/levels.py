"""Change point detection and linear trends for listing prices."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.prices import at_most_percent, cents_to_amount
from vitrine.functions.stamps import DAY, seconds_to_epoch_day
from vitrine.operators.observations import timed_prices
from vitrine.schemas import LONG, TEXT, schema_of

_SEGMENT_SCHEMA = schema_of(
    link=TEXT, first_day=LONG, last_day=LONG, n_points=LONG, total=LONG
)


def segment_price_levels(
    observations: DataFrame, min_points: int = 7, threshold_percent: int = 95
) -> DataFrame:
    """Split each link's daily lowest prices into constant-level segments by binary segmentation.

    A segment is split at the point that explains the most variance while leaving at least
    ``min_points`` dates on each side, provided the lower mean is at most ``threshold_percent``
    percent of the higher. A task receives one point per link and date, regardless of row count.
    """

    def segment_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            segments = [
                (
                    link,
                    days[start],
                    days[end - 1],
                    end - start,
                    daily_lows[start:end].sum(),
                )
                for link, days, daily_lows in batch.itertuples(index=False)
                for start, end in _iter_segments(
                    daily_lows, min_points, threshold_percent
                )
            ]
            yield pd.DataFrame(segments, columns=_SEGMENT_SCHEMA.names)

    link_prices = (
        timed_prices(observations)
        .groupBy("link", seconds_to_epoch_day("second").alias("day"))
        .agg(F.min("cents").alias("low"))
        .groupBy("link")
        .agg(F.sort_array(F.collect_list(F.struct("day", "low"))).alias("points"))
        .select("link", "points.day", "points.low")
    )
    # Links with too few points or too little price variation to be split stay in the JVM.
    has_variation = at_most_percent(
        F.array_min("low"), threshold_percent, F.array_max("low")
    )
    is_split_candidate = (F.size("low") >= 2 * min_points) & has_variation
    total = F.aggregate("low", F.lit(0).cast("long"), lambda acc, x: acc + x)
    single_segment_cols = (
        "link",
        F.array_min("day"),
        F.array_max("day"),
        F.size("low"),
        total,
    )
    return (
        link_prices.where(is_split_candidate)
        .mapInPandas(segment_links, _SEGMENT_SCHEMA)
        .union(link_prices.where(~is_split_candidate).select(*single_segment_cols))
        .select(
            "link",
            F.date_from_unix_date(F.col("first_day").cast("int")).alias("first_date"),
            F.date_from_unix_date(F.col("last_day").cast("int")).alias("last_date"),
            "n_points",
            (F.col("total") / (F.col("n_points") * 100)).alias("mean_price"),
        )
    )


def _iter_segments(
    points: np.ndarray, min_points: int, threshold_percent: int
) -> Iterator[tuple[int, int]]:
    pending = [(0, len(points))]
    while pending:
        start, end = pending.pop()
        if split := _find_best_split(points[start:end], min_points, threshold_percent):
            pending += [(start, start + split), (start + split, end)]
        else:
            yield start, end


def _find_best_split(
    points: np.ndarray, min_points: int, threshold_percent: int
) -> int | None:
    """Return the number of points before the best split, or None if there should be no split."""
    n = len(points)
    if n < 2 * min_points or points.min() * 100 > points.max() * threshold_percent:
        return None
    prefix_sums = np.cumsum(points).astype(object)
    left_sizes = np.arange(min_points, n - min_points + 1)
    # Splitting after k points reduces the squared error by imbalance^2 / (n * k * (n - k)).
    imbalance = prefix_sums[left_sizes - 1] * n - prefix_sums[-1] * left_sizes.astype(
        object
    )
    size_products = left_sizes * (n - left_sizes)
    gain = imbalance.astype(float) ** 2 / size_products
    candidates = np.flatnonzero(gain >= gain.max() * (1 - 1e-9))
    k = int(
        left_sizes[
            max(
                candidates,
                key=lambda i: Fraction(imbalance[i] ** 2, int(size_products[i])),
            )
        ]
    )
    lower, higher = sorted(
        [prefix_sums[k - 1] * (n - k), (prefix_sums[-1] - prefix_sums[k - 1]) * k]
    )
    return k if lower * 100 <= higher * threshold_percent else None


def fit_linear_trends(observations: DataFrame) -> DataFrame:
    """Fit a least-squares line to each link's prices over time.

    The sums are exact decimals, so the result is independent of row order and a constant price has
    a slope of exactly zero.
    """
    x = F.col("second").cast("decimal(12,0)")
    y = F.col("cents").cast("decimal(12,0)")
    terms = {"x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    link_stats = (
        timed_prices(observations)
        .groupBy("link")
        .agg(
            F.count("*").alias("n_obs"),
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            *(F.sum(term).alias(name) for name, term in terms.items()),
        )
        .where(F.col("first") < F.col("last"))
        .withColumns({f"s{a}{b}": _co_moment(a, b) for a, b in ("xx", "xy", "yy")})
    )
    slope = F.col("sxy") / F.col("sxx")
    return link_stats.select(
        "link",
        "n_obs",
        cents_to_amount(_mean("y") - slope * _mean("x", above=F.col("first"))).alias(
            "start_price"
        ),
        cents_to_amount(slope * DAY).alias("slope_per_day"),
        F.try_divide(slope * F.col("sxy"), F.col("syy")).alias("r_squared"),
    )


def _divmod_by_count(sum_col: str) -> tuple[Column, Column]:
    """Return the integer quotient and remainder of ``sum_col`` divided by the row count."""
    n = F.col("n_obs")
    return F.call_function("div", F.col(sum_col), n), F.col(sum_col) % n


def _mean(sum_col: str, above: Column | int = 0) -> Column:
    quotient, remainder = _divmod_by_count(sum_col)
    return (quotient - above) + remainder.cast("double") / F.col("n_obs")


def _co_moment(a: str, b: str) -> Column:
    """Return the sum of products of deviations from the means, centred before casting to double."""
    (quotient_a, remainder_a), (quotient_b, remainder_b) = _divmod_by_count(
        a
    ), _divmod_by_count(b)
    centred = F.col(a + b) - quotient_a * F.col(b) - quotient_b * remainder_a
    return centred.cast("double") - (remainder_a * remainder_b).cast("double") / F.col(
        "n_obs"
    )
