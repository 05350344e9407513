import pyarrow as pa
import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from vitrine.llm import language_model
from vitrine.llm.units import Units, UnitValues, partial_counts, sum_per_text
from vitrine.llm.words import Words

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def create_long_words_df(spark, n_rows: int) -> DataFrame:
    """Create a single-partition DataFrame where each text is "the" plus a unique 64 KB word."""
    word = F.repeat(F.sha2(F.col("id").cast("string"), 256), 1024)
    return spark.range(0, n_rows, 1, 1).select(
        F.concat(F.lit("the "), word).alias("text")
    )


def test_partial_counts_flushes_long_words_to_bound_task_memory(spark, configure):
    configure({BATCH_BYTES_KEY: 1 << 20})
    allocated_bytes = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))

    def tokenize(texts: pa.Array) -> pa.Array:
        allocated_bytes.add([pa.total_allocated_bytes()])
        return Words.of(texts).spellings()

    labelled_df = create_long_words_df(spark, 1200).withColumn("label", F.lit(True))
    grouped_counts = partial_counts(labelled_df, "binary", tokenize).groupBy(
        F.sha2("unit", 256)
    )
    totals_df = grouped_counts.agg(F.sum("n").alias("n")).groupBy("n").count()
    assert_same_rows(totals_df, [(1, 1200), (1200, 1)])
    assert max(allocated_bytes.value) < 40 << 20


def test_counting_and_scoring_limit_arrow_batch_size(spark, monkeypatch):
    batches = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))

    def create_spy_units(sql_type: str, cut) -> Units:
        def spy_tokenizer(texts: pa.Array) -> tuple:
            batches.add([(sql_type, len(texts), texts.get_total_buffer_size())])
            return cut(texts)

        return Units(sql_type, spy_tokenizer)

    def count_whole_batches(*args) -> DataFrame:
        return partial_counts(*args, chunk_bytes=1 << 30)

    monkeypatch.setattr(language_model, "Units", create_spy_units)
    monkeypatch.setattr(language_model, "partial_counts", count_whole_batches)
    scored_df = language_model.score_documents(
        create_long_words_df(spark, 160), F.lit(True), order=0
    )
    assert_same_rows(
        scored_df.select("n_tokens", "n_symbols"), [(3, 4 + 65_536 + 1)] * 160
    )
    for unit_type in ("binary", "long"):
        assert (
            sum(n_texts for name, n_texts, _ in batches.value if name == unit_type)
            == 2 * 160
        )
    assert max(n_bytes for *_, n_bytes in batches.value) < 5 << 20
    assert spark.conf.get(BATCH_BYTES_KEY, None) is None


def test_restores_session_batch_size_after_job_failure(spark, configure):
    def failing_tokenizer(texts: pa.Array) -> tuple:
        raise ValueError("cannot cut")

    configure({BATCH_BYTES_KEY: "32m"})
    lookup_df = spark.range(1).select(
        F.col("id").alias("unit"), F.lit(1).alias("seen"), "id"
    )
    with pytest.raises(Exception, match="cannot cut"):
        sum_per_text(
            create_long_words_df(spark, 1),
            [UnitValues(Units("long", failing_tokenizer), lookup_df)],
        )
    assert spark.conf.get(BATCH_BYTES_KEY) == "32m"
