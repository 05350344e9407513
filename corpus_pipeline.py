"""Build a training mixture from raw documents: filter, deduplicate, decontaminate and interleave.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last return a subset of ``docs``, preserving values and extra columns, and accept empty input.

    spark-submit corpus_pipeline.py TABLES_FOLDER NEW_OUTPUT_FOLDER
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm.decontamination import drop_contaminated
from vitrine.llm.language_id import filter_by_language, learn_profiles
from vitrine.llm.mixing import mix_sources, tempered_weights
from vitrine.llm.near_duplicates import drop_near_duplicates
from vitrine.llm.plans import read_table, trusted_documents
from vitrine.llm.quality import filter_by_quality, train_quality_model
from vitrine.sources.scratch import create_scratch_folder, scratch_scope


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as any language present in the ``lang`` column.

    Texts that are null or have no letters are dropped. If ``lang`` is all null, the rest are kept.
    """
    return filter_by_language(docs, learn_profiles(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents similar to those labelled high quality, or all if none has that label.

    Null text is scored as an empty string, and duplicate rows get the same result.
    """
    return filter_by_quality(
        docs, train_quality_model(docs, trusted_documents(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID.

    Documents with no words or a null ID are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave whole documents into a source-balanced stream, assigning each a ``position``.

    Each source is weighted by the square root of its document count. Every row appears at least
    once, regardless of content; small sources are upsampled by repeating in a later ``epoch``.
    """
    return mix_sources(docs, tempered_weights(docs))


STAGES = [
    ("language_id", filter_language),
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared scratch folder."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    tables_folder, output_folder = sys.argv[1:]
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run_pipeline(session, tables_folder).orderBy("position").write.parquet(
        output_folder
    )
