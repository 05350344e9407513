"""Small test corpora. All texts are synthetic."""

import random
import string

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.made_up import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Vocabularies for two synthetic languages.
VOCABULARIES = {
    "aa": [
        a + b
        for a in ("the", "sho", "win", "tha", "or")
        for b in ("", "st", "ng", "n", "ly")
    ],
    "bb": [
        a + b
        for a in ("kü", "zum", "pfä", "ja", "qui")
        for b in ("", "ß", "keit", "ö", "ch")
    ],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 + 34!",
    "x",
    "É É é\x00 \U0001f50c\xa0z",
    "a" * 70_000,
]


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(rng.choices(VOCABULARIES[lang], k=n_words))


def generate_edge_case_documents(
    n_regular: int = 30, long_doc_words: int = 30_000
) -> list[tuple]:
    """Generate a bilingual corpus with edge-case and long texts, nulls per column and duplicates."""
    rng = random.Random(1)
    langs = rng.choices(list(VOCABULARIES), k=n_regular)
    rows = [
        (generate_text(rng, rng.randint(20, 60), lang), lang, f"s{len(lang)}")
        for lang in langs
    ]
    rows += [(text, None, None) for text in EDGE_CASE_TEXTS] + [
        (generate_text(rng, long_doc_words), "aa", "long")
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return [
        *rows_with_ids,
        rows_with_ids[0],
        (None, generate_text(rng, 30), "aa", "long"),
    ]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], *conflicting_columns: str
) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), *conflicting_columns
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a map column for each of ``names`` and for names that helpers might use internally."""
    placeholder = F.create_map(F.lit("extra"), F.lit(1))
    return df.withColumns(
        dict.fromkeys([*names, "row", "_computed", "odd.name"], placeholder)
    )


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "embeddings", "pages"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = connection.sql(sql)
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df, expected.fetchall())
