"""Weekly product and market price indexes, and price correlations between products."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.analysis.periods import compute_weekly_closes
from vitrine.functions.stamps import seconds_to_week_start
from vitrine.operators.catalog import Catalog
from vitrine.operators.effects import period_effects
from vitrine.operators.medians import histogram, medians
from vitrine.operators.observations import timed_prices
from vitrine.operators.series import Series
from vitrine.sources.scratch import materialize_with_metrics

_PRODUCTS_PER_BLOCK = 64


def compute_chained_index(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute a chained weekly price index per product from links observed in consecutive weeks.

    Each week's factor is the geometric mean of the matched links' price ratios, so added or removed
    links do not affect it. Ratios below 0.5 or above 2 are excluded as extraction errors.
    """
    price = F.col("cents")
    previous_price = F.col("week_before")
    log_ratio = F.when(
        (2 * price >= previous_price) & (price <= 2 * previous_price),
        F.ln(price / previous_price),
    )
    weekly_closes = Series.of_short_groups(
        compute_weekly_closes(observations), ["link"], ["week_start"]
    )
    weekly_changes = (
        catalog.label_series(weekly_closes)
        .groupBy("produto", "week_start")
        .agg(
            F.count(log_ratio).alias("n_matched"),
            F.coalesce(F.avg(log_ratio), F.lit(0.0)).alias("move"),
        )
    )
    cumulative_log_ratio = F.sum("move").over(
        Window.partitionBy("produto").orderBy("week_start")
    )
    index_cols = {
        "week_factor": F.exp("move"),
        "price_index": 100 * F.exp(cumulative_log_ratio),
    }
    return weekly_changes.withColumns(index_cols).drop("move")


def compute_fixed_effects_index(observations: DataFrame) -> DataFrame:
    """Compute a weekly market index from the model ``log price = link effect + week effect``.

    Weeks that are not connected to the first week through shared links have no index.
    """
    panel = (
        timed_prices(observations)
        .groupBy(
            F.col("link").alias("group"),
            F.unix_date(seconds_to_week_start("second")).alias("period"),
        )
        .agg(F.ln(F.sum("cents") / F.count("*")).alias("value"))
    )
    return observations.sparkSession.createDataFrame(period_effects(panel)).select(
        F.date_from_unix_date("period").alias("week_start"),
        F.col("n_groups").alias("n_links"),
        (100 * F.exp("effect")).alias("price_index"),
    )


def compute_product_correlations(
    observations: DataFrame, catalog: Catalog, min_weeks: int = 12
) -> DataFrame:
    """Correlate weekly median prices for product pairs with at least ``min_weeks`` weeks in common.

    Observations are first aggregated to one median per product and week, so the number of pairs
    depends only on the catalog. Products are hashed into blocks, and each pair of blocks is
    processed with matrix operations in a single task.
    """

    def correlate_block_pair(
        block_pair: tuple, medians_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        matrix = medians_pdf.pivot(
            index="week", columns="produto", values="twice_median"
        )
        matrix = matrix.sort_index(axis="columns")
        block_ids = (
            medians_pdf.groupby("produto")["block"].first()[matrix.columns].to_numpy()
        )
        observed_mask = matrix.notna().to_numpy(np.int64)
        n_weeks = observed_mask.T @ observed_mask
        pair_mask = (block_ids[:, None] != block_ids) | (block_pair[0] == block_pair[1])
        a, b = np.nonzero(np.triu(pair_mask & (n_weeks >= min_weeks), k=1))
        return pd.DataFrame(
            {
                "produto_a": matrix.columns[a],
                "produto_b": matrix.columns[b],
                "n_weeks": n_weeks[a, b],
                "correlation": matrix.corr().to_numpy()[a, b],
            }
        )

    prices = timed_prices(catalog.label(observations, default=None))
    prices = prices.withColumn("week", F.unix_date(seconds_to_week_start("second")))
    weekly_medians, metrics = materialize_with_metrics(
        medians(histogram(prices, ["produto", "week"], "cents")),
        products=F.approx_count_distinct("produto"),
    )
    n_blocks = metrics["products"] // _PRODUCTS_PER_BLOCK + 1
    return (
        weekly_medians.withColumn("block", F.pmod(F.hash("produto"), F.lit(n_blocks)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .groupBy(F.least("block", "other"), F.greatest("block", "other"))
        .applyInPandas(
            correlate_block_pair,
            "produto_a string, produto_b string, n_weeks long, correlation double",
        )
    )
