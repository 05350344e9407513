"""Predict a URL's product from its words, using rule-labelled URLs as training data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.columns import zero_if_null
from vitrine.functions.links import strip_fragment, decode_url
from vitrine.functions.text import extract_distinct_words
from vitrine.operators.catalog import Catalog
from vitrine.operators.lookup import join_lookup
from vitrine.sources.scratch import materialize, materialize_with_metrics

# Hold out one in this many labelled URLs as a test set for measuring accuracy.
_TEST_ONE_IN = 5
# A word joins a product's profile only if it meets both the frequency and exclusivity thresholds.
# This keeps the model size proportional to the catalog and limits each word to twenty products.
_MIN_TYPICAL = 0.1
_MIN_EXCLUSIVE = 0.05


def predict_products(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each address with its dataset ``role``, rule-based product and predicted product.

    The pattern that labelled an address is masked to prevent label leakage. Each product has a
    profile of weighted words, and the prediction is the product with the highest total weight
    in the address. ``confidence`` is the fraction of that profile's weight that was matched.
    """
    is_training = F.col("role") == "train"
    addresses, metrics = materialize_with_metrics(
        _build_address_dataset(observations, catalog),
        any_product=F.min(F.when(is_training, F.col("produto"))),
    )
    words = addresses.select("address", F.explode("words").alias("word"))
    best_matches = (
        join_lookup(words, _build_word_profiles(addresses.where(is_training)), ["word"])
        .groupBy("address", "produto", "full_weight")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("address")
        .agg(F.max(F.struct("weight", "produto", "full_weight")).alias("best"))
    )
    predicted = F.coalesce("best.produto", F.lit(metrics["any_product"]))
    confidence = zero_if_null(F.col("best.weight") / F.col("best.full_weight"))
    return addresses.join(best_matches, "address", "left").select(
        "address",
        "role",
        F.col("produto").alias("rule_produto"),
        predicted.alias("predicted"),
        F.when(predicted.isNotNull(), confidence).alias("confidence"),
    )


def _build_address_dataset(observations: DataFrame, catalog: Catalog) -> DataFrame:
    addresses = observations.select(strip_fragment("link").alias("address")).distinct()
    top_matches = catalog.with_matches(addresses, "address").select(
        "address", F.get("matches.priority", 0).alias("priority")
    )
    labelled = join_lookup(
        materialize(top_matches), catalog.rules, ["priority"], "left"
    )
    masked = F.coalesce(F.replace("address", "pattern", F.lit(" ")), "address")
    is_test = F.crc32(F.col("address").cast("binary")) % _TEST_ONE_IN == 0
    role = (
        F.when(F.isnull("produto"), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )
    words = extract_distinct_words(decode_url(masked))
    return labelled.select(
        "address", "produto", role.alias("role"), words.alias("words")
    )


def _build_word_profiles(training: DataFrame) -> DataFrame:
    """Return ``(word, produto, weight, full_weight)``. Integer weights keep sums deterministic."""
    address_counts = training.groupBy("produto").agg(F.count("*").alias("size"))
    grouped = training.select("produto", F.explode("words").alias("word")).groupBy(
        "produto", "word"
    )
    # Smooth with a pseudo-count of two in the denominator to discount products with few addresses.
    per_mille = F.ceil(1_000 * F.col("count") / (F.col("size") + 2))
    exclusivity = F.col("typical") / F.sum("typical").over(Window.partitionBy("word"))
    return (
        join_lookup(materialize(grouped.count()), address_counts, ["produto"])
        .withColumn("typical", per_mille)
        .where(F.col("typical") >= 1_000 * _MIN_TYPICAL)
        .withColumn("exclusive", exclusivity)
        .where(F.col("exclusive") >= _MIN_EXCLUSIVE)
        .select(
            "word",
            "produto",
            F.ceil(F.col("typical") * F.col("exclusive")).alias("weight"),
        )
        .withColumn("full_weight", F.sum("weight").over(Window.partitionBy("produto")))
    )
