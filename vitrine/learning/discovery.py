"""Discover products missing from the catalog among the links that no rule matches."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.analysis.products import match_links
from vitrine.functions.links import (
    CODE_PATTERN,
    extract_codes,
    link_contains,
    extract_path,
    extract_slug,
)
from vitrine.functions.text import capitalise, extract_distinct_words
from vitrine.operators.catalog import Catalog
from vitrine.operators.extract import extract_fields
from vitrine.operators.graph import connected_components
from vitrine.operators.lookup import join_lookup
from vitrine.operators.numbering import assign_ids
from vitrine.operators.similarity import match_by_containment
from vitrine.shops import TITLE_CSS_CLASSES
from vitrine.sources.scratch import materialize

# Minimum fraction of a proposed name that a link with no code must contain to be assigned to it.
_MIN_NAME_SHARE = Fraction(3, 4)


def new_products(
    observations: DataFrame, pages: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return one row for each unmatched link of a product that is missing from the catalog.

    Links are grouped across shops by shared model and item codes. Each group that is not in the
    catalog gets a name (``produto``) from its links' common words, spelled as in page titles, and a
    rule (``pattern``) that matches as many of its links as possible and none from other groups.
    ``covered`` indicates whether the rule matches this link, and ``n_links`` is the number of
    unmatched links in the group.
    """
    links = materialize(
        match_links(observations, catalog).select(
            "link",
            "n_rows",
            F.col("matches.produto").alias("products"),
            extract_codes("link").alias("codes"),
            extract_distinct_words(extract_slug("link")).alias("words"),
        )
    )
    components = connected_components(_build_code_edges(links))
    has_code = F.size("codes") > 0
    is_unmatched = F.size("products") == 0
    coded_links = materialize(
        _with_group_code(links.where(has_code), F.get("codes", 0), components)
    )
    name_words = materialize(_extract_name_words(coded_links))
    name_matches = _assign_groups_by_name(
        links.where(~has_code & is_unmatched), name_words
    )
    grouped_links = materialize(
        coded_links.unionByName(name_matches).drop("codes", "words")
    )

    catalog_name_groups = _with_group_code(
        catalog.rules, F.explode(extract_codes("produto")), components
    ).select("code")
    catalog_groups = (
        _find_catalog_groups(coded_links).union(catalog_name_groups).distinct()
    )
    new_product_links = materialize(
        join_lookup(
            grouped_links.where(is_unmatched), catalog_groups, ["code"], "left_anti"
        )
    )
    proposals = (
        new_product_links.groupBy("code")
        .agg(F.count("*").alias("n_links"))
        .join(_restore_name_spelling(name_words, pages), "code", "left")
        .join(_select_best_rules(new_product_links, grouped_links), "code", "left")
    )
    return join_lookup(new_product_links, proposals, ["code"]).select(
        "link",
        "n_rows",
        "code",
        F.coalesce("produto", "code").alias("produto"),
        "pattern",
        F.coalesce(link_contains("link", F.col("pattern")), F.lit(False)).alias(
            "covered"
        ),
        "n_links",
    )


def _build_code_edges(links: DataFrame) -> DataFrame:
    """Build graph edges between codes that identify the same product.

    Two codes are connected if they occur in the same link, or if one is the other without its last
    character and both are followed by the same word.
    """
    cooccurrence_edges = links.select(
        F.get("codes", 0).alias("a"), F.explode("codes").alias("b")
    )
    code_bigrams = (
        links.select("words", F.posexplode("words").alias("position", "a"))
        .where(F.col("a").rlike(CODE_PATTERN))
        .select("a", F.get("words", F.col("position") + 1).alias("next_word"))
        .distinct()
    )
    code_prefix = F.left("a", F.length("a") - 1).alias("a")
    completions = code_bigrams.groupBy(code_prefix, "next_word").agg(
        F.min("a").alias("b")
    )
    return cooccurrence_edges.union(
        code_bigrams.join(completions, ["a", "next_word"]).select("a", "b")
    )


def _with_group_code(
    df: DataFrame, member_code: Column, components: DataFrame
) -> DataFrame:
    """Add the group key ``code``: the smallest code in the connected component of ``member_code``."""
    with_component = join_lookup(
        df.withColumn("node", member_code), components, ["node"], "left"
    )
    return with_component.select(
        *df.columns, F.coalesce("component", "node").alias("code")
    )


def _assign_groups_by_name(links: DataFrame, name_words: DataFrame) -> DataFrame:
    """Match links that have no code to group names, and return the matches with the group's ``code``."""
    best_matches = match_by_containment(
        links.select(F.col("link").alias("key"), "words"),
        name_words.groupBy(F.col("code").alias("name")).agg(
            F.collect_list("word").alias("words")
        ),
        _MIN_NAME_SHARE,
    )
    return links.join(best_matches.drop("score").toDF("link", "code"), "link")


def _find_catalog_groups(coded_links: DataFrame) -> DataFrame:
    """Return the group that contains the majority of each catalog product's links.

    A catch-all product such as "used" has no majority group and yields null.
    """
    by_code_and_product = coded_links.select(
        "code", F.explode("products").alias("produto")
    ).groupBy("code", "produto")
    by_product = by_code_and_product.count().groupBy("produto")
    has_majority = 2 * F.max("count") > F.sum("count")
    return by_product.agg(
        F.when(has_majority, F.max_by("code", "count")).alias("code")
    ).select("code")


def _extract_name_words(coded_links: DataFrame) -> DataFrame:
    """Return ``(code, word, position)`` for words that occur in at least half of a group's links.

    Marketing terms such as "new" or "free shipping" are detected by their low recurrence across
    links of the same product. They are dropped as stop words, even if a small group's links happen
    to share them.
    """
    word_stats = (
        coded_links.select("code", F.posexplode("words").alias("position", "word"))
        .groupBy("code", "word")
        .agg(F.count("*").alias("n"), F.avg("position").alias("position"))
    )
    word_stats = materialize(
        join_lookup(word_stats, coded_links.groupBy("code").count(), ["code"])
    )
    freq, group_size = F.col("n"), F.col("count")
    recurrence_rate = F.try_divide(
        F.sum(freq * (freq - 1) / group_size),
        F.sum(freq * (group_size - 1) / group_size),
    )
    stop_words = (
        word_stats.groupBy("word")
        .agg(recurrence_rate.alias("repeats"))
        .where(F.col("repeats") < 0.5)
    )
    return join_lookup(
        word_stats.where(2 * freq >= group_size), stop_words, ["word"], "left_anti"
    )


def _restore_name_spelling(name_words: DataFrame, pages: DataFrame) -> DataFrame:
    """Build each group's name using the most frequent spelling of each word in page titles."""
    titles = (
        extract_fields(pages, {"title": TITLE_CSS_CLASSES}).select("title").distinct()
    )
    tokens = F.regexp_extract_all("title", F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    spellings = (
        titles.select(F.explode(tokens).alias("spelling"))
        .groupBy("spelling")
        .count()
        .groupBy(F.array_join(extract_distinct_words("spelling"), " ").alias("word"))
        .agg(F.max(F.struct("count", "spelling"))["spelling"].alias("spelling"))
    )
    spelling = F.coalesce("spelling", capitalise("word")).alias("spelling")
    ordered_words = F.sort_array(F.collect_list(F.struct("position", spelling)))[
        "spelling"
    ]
    with_spelling = join_lookup(name_words, spellings, ["word"], "left")
    return with_spelling.groupBy("code").agg(
        F.array_join(ordered_words, " ").alias("produto")
    )


def _select_best_rules(
    new_product_links: DataFrame, grouped_links: DataFrame
) -> DataFrame:
    """Select each group's highest-coverage rule that matches no links from other groups.

    The candidate patterns are the codes exactly as they appear in the links.
    """
    raw_codes = F.regexp_extract_all(extract_path("link"), F.lit(CODE_PATTERN), 0)
    candidates = new_product_links.select(
        F.col("code").alias("produto"), F.explode(raw_codes).alias("pattern")
    )
    candidate_rules = materialize(
        assign_ids(
            materialize(candidates.distinct()), ["produto", "pattern"], name="priority"
        )
    )
    is_same_group = F.col("produto") == F.col("code")
    return (
        Catalog(candidate_rules)
        .with_matches(grouped_links)
        .select("code", F.inline("matches"))
        .groupBy("priority")
        .agg(
            F.count_if(is_same_group).alias("covered"),
            F.count_if(~is_same_group).alias("strays"),
        )
        .where(F.col("strays") == 0)
        .join(candidate_rules, "priority")
        .groupBy(F.col("produto").alias("code"))
        .agg(F.max(F.struct("covered", "pattern"))["pattern"].alias("pattern"))
    )
