"""Catalog coverage reports and fuzzy product matching."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import sum_if
from vitrine.functions.text import extract_distinct_words
from vitrine.operators.catalog import OTHER_PRODUCT, Catalog
from vitrine.operators.extract import extract_fields, tag_site
from vitrine.operators.similarity import match_by_containment, match_by_jaccard
from vitrine.shops import FEIRAZUL, LOJAVENTO, SHOPS, TITLE_CSS_CLASSES, Shop
from vitrine.sources.scratch import materialize

_MIN_SIMILARITY = Fraction(3, 5)


def match_links(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each distinct link with its row count (``n_rows``) and catalog ``matches``."""
    return catalog.with_matches(
        observations.groupBy("link").agg(F.count("*").alias("n_rows"))
    )


def assign_link_products(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Assign each link the product of its top-priority rule and count its matching products."""
    top_match = F.get("matches", 0)
    return match_links(observations, catalog).select(
        "link",
        F.coalesce(top_match["produto"], F.lit(OTHER_PRODUCT)).alias("produto"),
        top_match["priority"].alias("priority"),
        F.size(F.array_distinct("matches.produto")).cast("long").alias("n_products"),
        "n_rows",
    )


def audit_rules(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Report how many links each rule matches and wins, and the rule that most often shadows it."""
    is_top_match = F.col("priority") == F.col("winner")
    rule_pairs_df = (
        match_links(observations, catalog)
        .select(
            F.explode("matches.priority").alias("priority"),
            F.get("matches.priority", 0).alias("winner"),
            "n_rows",
        )
        .groupBy("priority", "winner")
        .agg(F.count("*").alias("links"), F.sum("n_rows").alias("rows"))
    )
    rule_stats_df = rule_pairs_df.groupBy("priority").agg(
        F.sum("links").alias("links_matched"),
        sum_if(is_top_match, "links").alias("links_won"),
        sum_if(is_top_match, "rows").alias("rows_won"),
        F.min_by(
            "winner", F.when(~is_top_match, F.struct(-F.col("links"), "winner"))
        ).alias("beaten_by"),
    )
    count_cols = ["links_matched", "links_won", "rows_won"]
    status = (
        F.when(F.col("links_matched") == 0, "dead")
        .when(F.col("links_won") == 0, "shadowed")
        .otherwise("active")
    )
    return (
        catalog.rules.join(rule_stats_df, "priority", "left")
        .fillna(0, count_cols)
        .select("priority", "produto", *count_cols, status.alias("status"), "beaten_by")
    )


def suggestions(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each unmatched link with the closest catalog product by token containment, if any."""
    unmatched_df = materialize(
        match_links(observations, catalog).where(F.size("matches") == 0).drop("matches")
    )
    product_names_df = catalog.rules.select(F.col("produto").alias("name")).distinct()
    best_matches_df = match_by_containment(
        unmatched_df.select(
            F.col("link").alias("key"), extract_distinct_words("link").alias("words")
        ),
        product_names_df.withColumn("words", extract_distinct_words("name")),
        _MIN_SIMILARITY,
    )
    return unmatched_df.join(
        best_matches_df.toDF("link", "suggestion", "score"), "link", "left"
    )


def match_titles(
    pages: DataFrame,
    site: str = LOJAVENTO.name,
    other_site: str = FEIRAZUL.name,
    shops: Sequence[Shop] = SHOPS,
) -> DataFrame:
    """Match each title at ``site`` to the closest title at ``other_site`` by Jaccard similarity.

    Titles are normalized to their sorted distinct words.
    """
    site_pages_df = tag_site(pages, shops).where(F.col("site").isin(site, other_site))
    titles_df = materialize(
        extract_fields(site_pages_df, {"title": TITLE_CSS_CLASSES})
        .select("site", "title")
        .distinct()
        .select(
            "site",
            F.array_join(F.sort_array(extract_distinct_words("title")), " ").alias(
                "key"
            ),
        )
        .distinct()
    )
    titles_df = titles_df.where(F.col("key") != "").withColumn(
        "words", F.split("key", " ")
    )
    source_df, candidates_df = (
        titles_df.where(F.col("site") == name).drop("site")
        for name in (site, other_site)
    )
    matches_df = match_by_jaccard(source_df, candidates_df, _MIN_SIMILARITY)
    return matches_df.toDF("title", "match_title", "similarity")
