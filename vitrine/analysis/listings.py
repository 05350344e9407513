"""Grouping of links into listings by URL canonicalization and redirect resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import alias_columns
from vitrine.functions.folds import build_merge_exprs, mart_statistics, price_totals
from vitrine.functions.links import strip_fragment, canonicalize_address
from vitrine.functions.prices import cents_to_amount
from vitrine.functions.stamps import interval_since_epoch
from vitrine.operators.graph import connected_components, resolve_pointer_chains
from vitrine.operators.lookup import join_lookup
from vitrine.operators.marts import link_totals
from vitrine.sources.scratch import materialize


def compute_address_stats(observations: DataFrame) -> DataFrame:
    """Compute price statistics per canonical URL, ignoring fragments and tracking parameters."""
    return (
        link_totals(observations)
        .groupBy(canonicalize_address("link").alias("address"))
        .agg(
            F.count("*").alias("n_links"),
            *build_merge_exprs(price_totals()),
            cents_to_amount(F.max_by("last_cents", "last_id")).alias("ultimo_valor"),
        )
        .select(
            "address",
            "n_links",
            "n_obs",
            *alias_columns(mart_statistics()),
            "ultimo_valor",
        )
    )


def resolve_final_addresses(redirects: DataFrame) -> DataFrame:
    """Resolve each redirected URL to its final URL, following the latest redirect at every hop."""
    latest_redirects = (
        redirects.where(F.isnotnull("to_url"))
        .groupBy(F.col("from_url").alias("node"))
        .agg(
            F.min(F.struct(-interval_since_epoch("seen_at"), "to_url"))["to_url"].alias(
                "target"
            )
        )
    )
    is_resolved = F.col("ends")
    return resolve_pointer_chains(latest_redirects).select(
        F.col("node").alias("from_url"),
        F.when(is_resolved, F.col("target")).alias("final_url"),
        F.when(is_resolved, F.col("steps")).alias("n_hops"),
        (~is_resolved).alias("loops"),
    )


def compute_redirect_group_stats(
    observations: DataFrame, redirects: DataFrame
) -> DataFrame:
    """Return each link with the statistics of its connected component in the full redirect graph."""
    edges = redirects.select(
        strip_fragment("from_url").alias("a"), strip_fragment("to_url").alias("b")
    )
    link_stats = link_totals(observations).withColumn("node", strip_fragment("link"))
    link_stats = materialize(
        join_lookup(
            materialize(link_stats), connected_components(edges), ["node"], "left"
        ).select(
            "link", F.coalesce("component", "node").alias("listing"), *price_totals()
        )
    )
    listing_stats = link_stats.groupBy("listing").agg(
        F.count("*").alias("n_links"), *build_merge_exprs(price_totals())
    )
    return join_lookup(
        link_stats.select("link", "listing"), listing_stats, ["listing"]
    ).select("link", "listing", "n_links", "n_obs", *alias_columns(mart_statistics()))
