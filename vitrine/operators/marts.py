"""Build the snapshot mart (latest price per product) and the history mart (every price).

In both, latest values and running statistics are ordered by observation id, i.e. ingestion order.
Statistics are computed per exact link, never across a whole product.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import (
    with_columns_no_pushdown,
    alias_columns,
    zero_if_null,
)
from vitrine.functions.folds import (
    MergeableAggregate,
    build_agg_exprs,
    max_aggregate,
    min_aggregate,
    mart_statistics,
    price_totals,
)
from vitrine.functions.prices import cents_to_amount, parse_price
from vitrine.functions.stamps import format_history_timestamp, format_snapshot_timestamp
from vitrine.operators.catalog import OTHER_PRODUCT, Catalog
from vitrine.operators.lookup import join_lookup
from vitrine.operators.numbering import assign_ids
from vitrine.operators.observations import mart_rows, filter_priced
from vitrine.operators.series import Series, running
from vitrine.sources.scratch import materialize_with_metrics

_LAST_PRICE_FIELDS = ["ultimo_valor", "data_hora"]


def link_totals(observations: DataFrame) -> DataFrame:
    """Compute ``price_totals``, ``last_id`` and ``last_cents`` per link, ignoring timestamps."""
    return (
        filter_priced(observations)
        .groupBy("link")
        .agg(
            *build_agg_exprs(price_totals()),
            F.max("id").alias("last_id"),
            F.max_by("cents", "id").alias("last_cents"),
        )
    )


def link_stats(observations: DataFrame) -> DataFrame:
    """Return each link's all-time minimum, mean and maximum price, and its latest price."""
    last_price = cents_to_amount("last_cents").alias("ultimo_valor")
    return link_totals(observations).select(
        "link", "n_obs", *alias_columns(mart_statistics()), last_price
    )


def attach_link_stats(observations: DataFrame) -> DataFrame:
    """Enrich observations with all-time link statistics and the min-max scaled price (0 to 1)."""
    prices = with_columns_no_pushdown(observations, cents=parse_price("valor")).select(
        "id", "link", "cents"
    )
    totals = prices.groupBy("link").agg(
        *build_agg_exprs(price_totals()), F.count("*").alias("n_rows")
    )
    range_position = F.try_divide(
        F.col("cents") - F.col("low"), F.col("high") - F.col("low")
    )
    return join_lookup(prices, totals, ["link"], "left", counted_in="n_rows").select(
        "id",
        "link",
        cents_to_amount("cents").alias("price"),
        *alias_columns(mart_statistics()),
        range_position.alias("range_position"),
    )


def running_stats(
    series: Series,
    prior_state: DataFrame | None = None,
    **extra_aggs: MergeableAggregate
) -> Series:
    """Add running ``price_totals`` and ``extra_aggs``, resuming from ``prior_state`` if given."""
    return series.resume(prior_state, price_totals() | extra_aggs, running)


def _running_stats_with_product(
    series: Series, prior_state: DataFrame | None, products: DataFrame
) -> DataFrame:
    """Compute ``running_stats`` and forward-fill each link's ``produto`` in the same window."""
    seeds = (
        products
        if prior_state is None
        else products.unionByName(prior_state, allowMissingColumns=True)
    )
    stats_df = running_stats(
        series, seeds, produto=max_aggregate(F.lit(None).cast("string"))
    ).rows
    return stats_df.fillna({"produto": OTHER_PRODUCT})


def build_history(
    observations: DataFrame,
    catalog: Catalog,
    prior_state: DataFrame | None = None,
    lenient: bool = False,
    links: DataFrame | None = None,
) -> DataFrame:
    """Build one history row per observation, keyed by observation id.

    If ``lenient`` is set, rows with an invalid price or timestamp are kept. Rows without a valid
    price carry forward the previous statistics, which are 0 until the link has a price. Pass the
    distinct ``links``, if available, to avoid finding each link's first row for catalog matching.
    """

    def prepare(df: DataFrame) -> DataFrame:
        df = df.withColumn("cents", parse_price("valor")) if lenient else mart_rows(df)
        return df.select(
            "id", "link", "cents", format_history_timestamp().alias("data_hora")
        )

    series = Series.over(observations, ["link"], ["id"], prepare)
    if links is None:
        labelled_df = catalog.label_series(running_stats(series, prior_state))
    else:
        labelled_df = _running_stats_with_product(
            series, prior_state, catalog.label_links(links, default=None)
        )
    statistics = {
        name: zero_if_null(value) for name, value in mart_statistics().items()
    }
    return labelled_df.select(
        "id",
        "produto",
        cents_to_amount("cents").alias("valor_atual"),
        "data_hora",
        *alias_columns(statistics),
    )


def summary_folds() -> dict[str, MergeableAggregate]:
    """Return the per-link aggregates used by the marts. Rows with null ``cents`` are ignored."""
    has_price = F.col("cents").isNotNull()
    return {
        **price_totals(),
        "first_id": min_aggregate(F.when(has_price, F.col("id"))),
        "last": max_aggregate(
            F.when(has_price, F.struct("id", "cents", "data", "hora"))
        ),
    }


def link_summaries(observations: DataFrame) -> DataFrame:
    """Compute the ``summary_folds`` aggregates for each link."""
    return (
        mart_rows(observations).groupBy("link").agg(*build_agg_exprs(summary_folds()))
    )


def latest_per_product(summaries: DataFrame, catalog: Catalog) -> DataFrame:
    """Roll ``link_summaries`` up to per-product snapshot values, ``first_id`` and ``last_id``."""
    last_link = F.max_by(F.struct("last", *price_totals()), "last.id")
    products = (
        catalog.label_links(summaries.where(F.col("n_obs") > 0))
        .groupBy("produto")
        .agg(F.min("first_id").alias("first_id"), last_link.alias("link"))
        .select("produto", "first_id", "link.*")
    )
    return products.select(
        "produto",
        cents_to_amount("last.cents").alias("ultimo_valor"),
        format_snapshot_timestamp("last.data", "last.hora").alias("data_hora"),
        *alias_columns(mart_statistics()),
        "first_id",
        F.col("last.id").alias("last_id"),
    )


def snapshot_updates(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute ``latest_per_product`` over a full observation table."""
    return latest_per_product(link_summaries(observations), catalog)


def match_snapshot(updates: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Add ``stored_id`` and ``old_valor`` from each product's first snapshot row (null if new)."""
    first_rows = snapshot.groupBy("produto").agg(
        F.min("id").alias("stored_id"),
        F.min_by("ultimo_valor", "id").alias("old_valor"),
    )
    return updates.join(first_rows, "produto", "left")


def preview_changes(updates: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Preview each product's upsert action (insert or update) and price change direction."""
    old_price = F.col("old_valor")
    new_price = F.col("ultimo_valor")
    return match_snapshot(updates, snapshot).select(
        "produto",
        "stored_id",
        F.when(F.col("stored_id").isNull(), "insert")
        .otherwise("update")
        .alias("action"),
        "old_valor",
        new_price.alias("new_valor"),
        F.when(new_price > old_price, "up")
        .when(new_price < old_price, "down")
        .when(new_price == old_price, "same")
        .alias("direction"),
    )


def _apply_column_updates(
    snapshot: DataFrame, updates: DataFrame, conditions: dict[str, Column]
) -> DataFrame:
    """Overwrite each column in ``conditions`` from the product's update where its condition holds."""
    joined_df = snapshot.join(
        updates.select("produto", F.struct("*").alias("new")), "produto", "left"
    )
    updated_cols = {
        name: F.when(condition, F.col("new")[name]).otherwise(F.col(name))
        for name, condition in conditions.items()
    }
    return joined_df.withColumns(updated_cols).select(snapshot.columns)


def update_last_price(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Update only the latest price and its timestamp, on every row of each matched product."""
    return _apply_column_updates(
        snapshot, updates, dict.fromkeys(_LAST_PRICE_FIELDS, F.col("new").isNotNull())
    )


def upsert_snapshot(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the snapshot by product, keeping all existing rows and their ids.

    A product's first row is fully updated; any duplicates get only the latest price and timestamp.
    New products are assigned ids above the current maximum, in the order they were first observed.
    """
    is_new = F.col("stored_id").isNull()
    matched_df, metrics = materialize_with_metrics(
        match_snapshot(updates, snapshot), new=F.count_if(is_new)
    )
    is_match = F.col("new").isNotNull()
    is_first_match = F.col("id") == F.col("new.stored_id")
    conditions = {
        name: is_match if name in _LAST_PRICE_FIELDS else is_first_match
        for name in snapshot.columns
        if name not in ("id", "produto")
    }
    updated_df = _apply_column_updates(snapshot, matched_df, conditions)
    if not metrics["new"]:
        return updated_df
    last_row = snapshot.orderBy(F.desc("id")).first()
    next_id = last_row.id + 1 if last_row else 1
    inserted_df = assign_ids(
        matched_df.where(is_new), ["first_id"], next_id, n_rows=metrics["new"]
    )
    return updated_df.unionByName(inserted_df.select(snapshot.columns))


def union_marts(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    """Union both marts, tagging each row with its ``mart`` and renaming the price to ``valor``."""
    snapshot, history = (
        df.withColumnRenamed(price_col, "valor").select(
            F.lit(mart_name).alias("mart"), "*"
        )
        for df, mart_name, price_col in (
            (snapshot, "snapshot", "ultimo_valor"),
            (history, "history", "valor_atual"),
        )
    )
    return snapshot.unionByName(history, allowMissingColumns=True)


def compare_histories(history: DataFrame, previous_history: DataFrame) -> DataFrame:
    """Compare prices by id and set ``change`` to ``inserted``, ``updated`` or ``unchanged``."""
    prices = F.struct("valor_atual", *mart_statistics())
    change_type = (
        F.when(F.isnull("earlier"), "inserted")
        .when(F.col("earlier") != prices, "updated")
        .otherwise("unchanged")
    )
    joined_df = history.join(
        previous_history.select("id", prices.alias("earlier")), "id", "left"
    )
    return joined_df.withColumn("change", change_type).drop("earlier")
