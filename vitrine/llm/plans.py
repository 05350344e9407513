"""Plans that run each operator with production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages`` and
``conversations`` as ``NAME.parquet``. Every plan processes its input tables in full.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.decontamination import find_contamination
from vitrine.llm.extraction import extract_main_text
from vitrine.llm.language_id import identify_languages, learn_profiles
from vitrine.llm.language_model import score_documents
from vitrine.llm.mixing import mix_sources, tempered_weights
from vitrine.llm.near_duplicates import near_duplicate_groups
from vitrine.llm.quality import train_quality_model, score_quality
from vitrine.llm.search import top_k
from vitrine.llm.url_filter import UrlRule, classify_urls, site_rules

# Per-site allow/block rules, as (verdict, host, path prefix).
SITE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# Fallback blocklist used when no site rule matches: gambling and adult hosts, and login pages.
BLOCKED_URL_GLOBS = (
    "*casino*/**",
    "*poker*/**",
    "*porn*/**",
    "*.xxx/**",
    "**/wp-login.php",
    "**/login",
)

MIXING_BLOCK_CHARS = 16_384


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``crc32(doc_id) % n_folds`` equals ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .where(F.col("quality") == 1)
        .select("doc_id")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page, and report the matching site ``rule`` or fallback ``pattern``."""
    rules = [
        *site_rules(SITE_RULES),
        *(UrlRule(glob, "block", (glob,)) for glob in BLOCKED_URL_GLOBS),
    ]
    is_glob_match = F.col("rule").isin(*BLOCKED_URL_GLOBS)
    return classify_urls(read_table(spark, data_dir, "pages"), rules).select(
        "page_id",
        "host",
        "path",
        F.when(~is_glob_match, F.col("rule")).alias("rule"),
        "verdict",
        F.when(is_glob_match, F.col("rule")).alias("pattern"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(1, 3)
    )
    profiles = learn_profiles(docs.where(~F.col("held_out")))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out 10% of documents from training."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", in_fold(0, 10).alias("held_out"), "text")
    return score_documents(docs, learn_from=~F.col("held_out")).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_symbol",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other vectors by fixed-point inner product for every 50th ``vec_id``."""

    def to_fixed_point(x: Column) -> Column:
        scaled = 256 * x.cast("double")
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", F.transform("embedding", to_fixed_point).alias("embedding")
    )
    return top_k(
        vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5, exclude_own_id=True
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the position of each document segment in a stream that rebalances the sources.

    A source's share of the characters is proportional to the square root of its size.
    """
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select(
        "doc_id", "source", F.length("text").cast("long").alias("n_chars")
    )
    size = F.col("n_chars")
    return mix_sources(docs, tempered_weights(docs, size), size, MIXING_BLOCK_CHARS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(0, 5)
    )
    model = train_quality_model(
        docs.where(~F.col("held_out")), trusted_documents(spark, data_dir)
    )
    return score_quality(docs, model).select("doc_id", "held_out", "score", "predicted")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
