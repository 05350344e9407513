"""Learn where the price appears in a page, for shops and layouts with no configured CSS classes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.columns import with_columns_no_pushdown
from vitrine.functions.links import extract_codes, extract_host
from vitrine.functions.markup import normalize_class_tokens, extract_elements_with_class
from vitrine.functions.prices import valid_price_to_cents, is_price, format_price
from vitrine.functions.text import strip_whitespace
from vitrine.operators.extract import read_prices
from vitrine.operators.lookup import join_lookup
from vitrine.operators.marts import link_totals
from vitrine.shops import SHOPS, Shop
from vitrine.sources.scratch import materialize

# An integer with an optional currency sign, dot thousands separators and inline cents.
_WHOLE_PART_PATTERN = r"[0-9]{1,3}(?:[.][0-9]{3}){1,2}|[0-9]{1,9}"
_AMOUNT_PATTERN = (
    rf"(?U)\A\s*+(?:R?\$\s*+)?({_WHOLE_PART_PATTERN})(?:[.,]([0-9][0-9])?)?\s*+\z"
)
_CENTS_PATTERN = r"\A[0-9]{2}\z"
# Maximum absolute log ratio between a page's price and the expected price.
_TOLERANCE = 0.3
# Pseudo-count that smooths a location with few examples towards the hit rate of its context.
_PRIOR_EXAMPLES = 10


def recover_prices(
    pages: DataFrame,
    observations: DataFrame,
    shops: Sequence[Shop] = SHOPS,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Recover the price and its location for captures where the configured classes find none.

    Every number on a page is a candidate. Its location is identified by its CSS classes and, as
    context, those of the two preceding elements. Stored prices give an expected price per page,
    and each location is scored by how often it holds the closest number. The candidate with the
    highest confidence is selected. Renamed classes are thus learned from previously tracked links,
    and unknown shops from the prices of the same products elsewhere.
    """
    candidates = materialize(_extract_candidates(pages, shops))
    locations = _score_price_locations(
        candidates, _estimate_expected_prices(candidates, observations)
    )
    result_columns = ("context", "whole_class", "cents_class", "valor")
    # An empty element whose class holds the cents elsewhere means the price did not render.
    cents_classes = candidates.select(
        "whole_class", F.col("cents_class").alias("empty_class")
    )
    rendered_candidates = join_lookup(
        candidates.where("missed"),
        cents_classes.distinct(),
        cents_classes.columns,
        "left_anti",
    )
    return (
        join_lookup(rendered_candidates, locations, ["context", "whole_class"])
        .where(F.col("confidence") >= min_confidence)
        .groupBy("capture_id", "url")
        .agg(
            F.max(F.struct("confidence", -F.col("position"), *result_columns)).alias(
                "best"
            )
        )
        .select(
            "capture_id",
            "url",
            extract_host("url").alias("host"),
            *(f"best.{name}" for name in result_columns),
            "best.confidence",
        )
    )


def _extract_candidates(pages: DataFrame, shops: Sequence[Shop]) -> DataFrame:
    """Return one row per number on each page.

    ``missed`` flags pages where the configured classes found no price.
    """
    position = F.col("position")
    next_position = F.col("after")

    def get_classes_at(index: Column) -> Column:
        return normalize_class_tokens(F.get("attributes", index))

    attributes, texts = extract_elements_with_class("markup")
    parsed = with_columns_no_pushdown(
        read_prices(pages, shops),
        missed=~is_price("valor"),
        attributes=attributes,
        texts=texts,
    )
    elements = parsed.select("*", F.posexplode("texts").alias("position", "text"))
    # The cents follow directly, or after an element that holds only the decimal separator.
    has_separator = F.get("texts", position + 1).isin(",", ".")
    amounts = with_columns_no_pushdown(
        elements.where(F.col("text").rlike(_AMOUNT_PATTERN)).withColumn(
            "after", position + F.when(has_separator, 2).otherwise(1)
        ),
        whole=F.regexp_extract("text", _AMOUNT_PATTERN, 1),
        own_cents=F.regexp_extract("text", _AMOUNT_PATTERN, 2),
        next_text=strip_whitespace(F.get("texts", next_position)),
    )
    next_text = F.when(F.col("own_cents") == "", F.col("next_text"))
    cents = F.when(next_text.rlike(_CENTS_PATTERN), next_text)
    return amounts.select(
        "capture_id",
        "url",
        "missed",
        position,
        F.concat_ws(
            " > ", get_classes_at(position - 2), get_classes_at(position - 1)
        ).alias("context"),
        get_classes_at(position).alias("whole_class"),
        F.when(cents.isNotNull(), get_classes_at(next_position)).alias("cents_class"),
        F.when(next_text == "", get_classes_at(next_position)).alias("empty_class"),
        format_price("whole", F.coalesce(cents, "own_cents"), default_cents="00").alias(
            "valor"
        ),
    )


def _estimate_expected_prices(
    candidates: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return each URL's latest log price, falling back to the mean of links that share a code."""
    latest = link_totals(observations).where(F.col("last_cents") > 0)
    latest = materialize(
        latest.select(F.col("link").alias("url"), F.ln("last_cents").alias("own"))
    )
    code = F.explode(extract_codes("url")).alias("code")
    # Average integer thousandths so that the means do not depend on row order.
    mean_log_price = (F.avg(F.floor(1_000 * F.col("own"))) / 1_000).alias("level")
    by_code = (
        latest.select(code, "own")
        .groupBy("code")
        .agg(mean_log_price, F.count("*").alias("links"))
    )
    urls = materialize(candidates.select("url").distinct().join(latest, "url", "left"))
    fallback_prices = (
        join_lookup(urls.where(F.isnull("own")).select("url", code), by_code, ["code"])
        .groupBy("url")
        .agg(F.max(F.struct("links", "level"))["level"].alias("expected"))
    )
    return urls.dropna().toDF("url", "expected").unionByName(fallback_prices)


def _score_price_locations(
    candidates: DataFrame, expected_prices: DataFrame
) -> DataFrame:
    """Return each ``(context, whole_class)`` with the ``confidence`` that it holds the price."""
    location_keys = ["context", "whole_class"]
    log_error = F.abs(F.ln(valid_price_to_cents("valor")) - F.col("expected"))
    page_window = Window.partitionBy("capture_id")
    is_hit = (F.col("miss") == F.min("miss").over(page_window)) & (
        F.col("miss") <= _TOLERANCE
    )
    amounts = candidates.select("capture_id", "url", "valor", *location_keys)
    stats = materialize(
        join_lookup(amounts, expected_prices, ["url"], "left")
        .withColumn("miss", log_error)
        .withColumn("hit", is_hit)
        .groupBy(*location_keys)
        .agg(F.count("miss").alias("tries"), F.count_if("hit").alias("hits"))
    )
    priors = stats.groupBy("context").agg(
        (F.sum("hits") / (F.sum("tries") + 1)).alias("prior")
    )
    prior_hits = _PRIOR_EXAMPLES * F.col("prior")
    confidence = (F.col("hits") + prior_hits) / (F.col("tries") + _PRIOR_EXAMPLES)
    return join_lookup(stats, priors, ["context"]).select(
        *location_keys, confidence.alias("confidence")
    )
