"""Cluster listings by pricing behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import sum_if
from vitrine.operators.medians import histogram, with_median
from vitrine.operators.observations import price_series
from vitrine.operators.series import lag_measure
from vitrine.sources.scratch import materialize, materialize_with_metrics

_FEATURE_COLUMNS = ("change_share", "low_share", "high_share")
_GRID_RESOLUTION = 500
_CELLS_PER_TASK = 200_000
_NUM_RANDOM_STARTS = 2


def pricing_styles(
    observations: DataFrame, n_styles: int = 4, min_rows: int = 20
) -> DataFrame:
    """Return each link's shares of changed, low and high prices, and its k-means cluster."""
    shares = materialize(compute_style_shares(observations, min_rows))
    return shares.withColumn(
        "cluster_no", _find_nearest_centroid(_fit_centroids(shares, n_styles))
    )


def compute_style_shares(observations: DataFrame, min_rows: int = 20) -> DataFrame:
    """Compute each link's shares of prices that changed or are 5% or more below/above its median."""
    lagged = price_series(observations).scan(was=lag_measure("cents")).rows
    changes = F.count_if(F.col("cents") != F.col("was")).alias("changes")
    scaled_price = 200 * F.col("cents")
    twice_median = F.col("twice_median")
    n_obs = F.col("n_obs")
    is_low = scaled_price <= 95 * twice_median
    is_high = scaled_price >= 105 * twice_median
    counts = (F.sum("changes"), sum_if(is_low, "n"), sum_if(is_high, "n"))
    return (
        with_median(histogram(lagged, ["link"], "cents", changes))
        .where(n_obs >= min_rows)
        .groupBy("link", n_obs)
        .agg(
            *(
                (count / n_obs).alias(name)
                for name, count in zip(_FEATURE_COLUMNS, counts)
            )
        )
        .drop("n_obs")
    )


def _fit_centroids(shares: DataFrame, n_styles: int) -> list[list[float]]:
    """Fit k-means and return the centroids in ascending order of price change frequency.

    Links are first binned on a fine grid to bound the cost of each iteration. Random initialisation
    depends on partitioning and row order, so both are made deterministic.
    """
    binned = (
        (F.rint(F.col(name) * _GRID_RESOLUTION) / _GRID_RESOLUTION).alias(name)
        for name in _FEATURE_COLUMNS
    )
    cells, metrics = materialize_with_metrics(
        shares.groupBy(*binned).count(), cells=F.count("*")
    )
    if not metrics["cells"]:
        return [[0.0] * len(_FEATURE_COLUMNS)]
    grid = (
        cells.repartition(metrics["cells"] // _CELLS_PER_TASK + 2, *_FEATURE_COLUMNS)
        .sortWithinPartitions(*_FEATURE_COLUMNS)
        .withColumn("features", array_to_vector(F.array(*_FEATURE_COLUMNS)))
    )
    k_means = KMeans(k=n_styles, weightCol="count", maxIter=200)
    models = (k_means.setSeed(seed).fit(grid) for seed in range(_NUM_RANDOM_STARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _find_nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum(
                (F.col(name) - coord) ** 2
                for name, coord in zip(_FEATURE_COLUMNS, centroid)
            )
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
