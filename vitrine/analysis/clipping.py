"""Per-link price statistics after iterative sigma clipping of outliers."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate, count
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from vitrine.functions.columns import alias_columns
from vitrine.functions.folds import mart_statistics
from vitrine.operators.medians import histogram
from vitrine.operators.observations import filter_priced
from vitrine.schemas import LONG, PRICE_TOTALS, TEXT, schema_of

_CLIP_SIGMAS = 3
_CLIPPED_SCHEMA = schema_of(link=TEXT, n_all=LONG, passes=LONG, **PRICE_TOTALS)


def compute_sigma_clipped_stats(observations: DataFrame) -> DataFrame:
    """Compute per-link price statistics after 3-sigma clipping, repeated until convergence.

    Clipping runs on each link's price histogram. Links with few enough distinct prices are clipped
    within one task, in a single pass over the data. The rest need one aggregation per iteration.
    """
    price_histogram = histogram(filter_priced(observations), ["link"], "cents")
    is_split_link = price_histogram.cuts.in_cut_group()
    clipped = _clip_in_partitions(price_histogram.rows.where(~is_split_link))
    if price_histogram.cuts:
        clipped = clipped.unionByName(
            _clip_by_aggregation(price_histogram.rows.where(is_split_link))
        )
    return clipped.select(
        "link",
        F.col("n_obs").alias("n_kept"),
        (F.col("n_all") - F.col("n_obs")).alias("n_dropped"),
        F.col("passes").cast("int").alias("n_rounds"),
        *alias_columns(mart_statistics()),
    )


def _compute_clip_bounds(n: int, total: int, sum_squares: int) -> tuple[int, int]:
    """Return the inclusive clipping bounds in cents, using exact integer arithmetic."""
    scaled_margin = (
        isqrt(_CLIP_SIGMAS**2 * n * (n * sum_squares - total**2) // (n - 1))
        if n > 1
        else 0
    )
    return -((scaled_margin - total) // n), (total + scaled_margin) // n


def _sigma_clip(cents: list[int], counts: list[int]) -> tuple[int, ...]:
    """Clip one link's sorted prices and return the ``_CLIPPED_SCHEMA`` fields after ``link``."""
    prefix_sums = [
        [0, *accumulate(n * x**power for x, n in zip(cents, counts))]
        for power in range(3)
    ]
    start, end = 0, len(cents)
    for iteration in count():
        n, total, sum_squares = (sums[end] - sums[start] for sums in prefix_sums)
        lower_bound, upper_bound = _compute_clip_bounds(n, total, sum_squares)
        inlier_range = bisect_left(cents, lower_bound, start, end), bisect_right(
            cents, upper_bound, start, end
        )
        if inlier_range == (start, end):
            return sum(counts), iteration, n, total, cents[start], cents[end - 1]
        start, end = inlier_range


def _clip_in_partitions(counts: DataFrame) -> DataFrame:
    arrow_schema = to_arrow_schema(_CLIPPED_SCHEMA)

    def clip_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, *histogram_cols = batch.to_pydict().values()
            yield pa.record_batch(
                [links, *zip(*map(_sigma_clip, *histogram_cols))], schema=arrow_schema
            )

    sorted_prices = F.sort_array(F.collect_list(F.struct("cents", "n"))).alias("prices")
    link_stats = counts.groupBy("link").agg(
        sorted_prices,
        F.sum("n").alias("n_obs"),
        F.sum(F.col("n") * F.col("cents")).alias("total"),
        F.min("cents").alias("low"),
        F.max("cents").alias("high"),
    )
    # Links whose min and max are safely within bounds need no exact arithmetic and stay in the JVM.
    mean = F.col("total") / F.col("n_obs")
    sum_sq_deviations = F.aggregate(
        "prices", F.lit(0.0), lambda acc, x: acc + x.n * (x.cents - mean) ** 2
    )
    max_deviation = F.greatest(F.col("high") - mean, mean - F.col("low"))
    is_within_bounds = (
        max_deviation**2 * (F.col("n_obs") - 1)
        <= 0.99 * _CLIP_SIGMAS**2 * sum_sq_deviations
    )
    unclipped = link_stats.where(is_within_bounds).select(
        "link", "n_obs", F.lit(0), *PRICE_TOTALS
    )
    clip_candidates = link_stats.where(~is_within_bounds).select(
        "link", "prices.cents", "prices.n"
    )
    return clip_candidates.mapInArrow(clip_links, _CLIPPED_SCHEMA).union(unclipped)


def _clip_by_aggregation(counts: DataFrame) -> DataFrame:
    """Clip links whose histograms were split, running one aggregation per iteration.

    Collecting one row per link is safe because there are never more split links than split points.
    """
    spark = counts.sparkSession
    cents = F.col("cents").cast("decimal(11,0)")
    n = F.col("n").cast("decimal(13,0)")
    agg_exprs = [
        F.sum(n),
        F.sum(n * cents),
        F.sum(n * cents * cents),
        F.min(cents),
        F.max(cents),
    ]
    remaining = counts
    initial_counts = {}
    converged_rows = []
    for iteration in count():
        bounds = []
        for link, *stats in remaining.groupBy("link").agg(*agg_exprs).collect():
            n_obs, total, sum_squares, min_cents, max_cents = map(int, stats)
            initial_counts.setdefault(link, n_obs)
            lower_bound, upper_bound = _compute_clip_bounds(n_obs, total, sum_squares)
            if lower_bound <= min_cents and max_cents <= upper_bound:
                converged_rows.append(
                    (
                        link,
                        initial_counts[link],
                        iteration,
                        n_obs,
                        total,
                        min_cents,
                        max_cents,
                    )
                )
            else:
                bounds.append(
                    (link, max(lower_bound, min_cents), min(upper_bound, max_cents))
                )
        if not bounds:
            return spark.createDataFrame(converged_rows, _CLIPPED_SCHEMA)
        broadcast_bounds = F.broadcast(
            spark.createDataFrame(bounds, "link string, low long, high long")
        )
        remaining = counts.join(broadcast_bounds, "link").where(
            "cents BETWEEN low AND high"
        )
