"""Check that skew-handling operators match naive implementations and keep tasks balanced."""

import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, rows_of
from tests.made_up import create_df
from vitrine.functions.folds import max_aggregate, min_aggregate, total
from vitrine.operators.catalog import Catalog
from vitrine.operators.graph import connected_components, resolve_pointer_chains
from vitrine.operators.lookup import join_lookup, join_many
from vitrine.operators.series import (
    Series,
    before,
    lead_measure,
    reverse_cumulative,
    over_group,
    lag_measure,
    running,
)
from vitrine.schemas import PRODUCT_RULE
from vitrine.settings import MAX_BROADCAST_BYTES, MAX_COMPILED_RULES
from vitrine.sources.scratch import get_checkpoint_dir

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 has half the rows, two thirds of them with the same time."""
    row_id = F.col("id")
    return spark.range(12_000, numPartitions=3).select(
        "id",
        F.when(row_id % 2 == 0, 0).otherwise(row_id % 501).alias("key"),
        F.when(row_id % 3 > 0, 77)
        .otherwise(F.pmod(F.hash(row_id), F.lit(500)))
        .alias("time"),
        F.when(row_id % 7 > 0, F.hash(row_id, F.lit(1)) % 100).alias("value"),
    )


def get_max_key_share(df, *keys) -> float:
    return df.groupBy(*keys).count().agg(F.max("count") / F.sum("count")).first()[0]


@pytest.mark.parametrize("partitions", [4, 300])
def test_sliced_scans_match_window_functions(skewed, configure, partitions):
    configure({"spark.sql.shuffle.partitions": partitions})
    series = Series.over(skewed, ["key"], ["time", "id"])
    assert len(series.cuts) > partitions
    window = Window.partitionBy("key").orderBy("time", "id")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    cases = {
        "a": (lag_measure("id"), F.lag("id").over(window)),
        "b": (lead_measure("time"), F.lead("time").over(window)),
        "c": (running(total("value")), F.sum("value").over(window)),
        "d": (
            before(min_aggregate("value")),
            F.min("value").over(window.rowsBetween(start, -1)),
        ),
        "e": (
            reverse_cumulative(total("value")),
            F.sum("value").over(window.rowsBetween(0, end)),
        ),
        "f": (
            over_group(max_aggregate("value")),
            F.max("value").over(window.rowsBetween(start, end)),
        ),
    }
    result_df = series.scan(
        **{name: measure for name, (measure, _) in cases.items()}
    ).rows
    expected_df = skewed.select("id", *(column for _, column in cases.values()))
    assert_same_rows(result_df.select("id", *cases), rows_of(expected_df))


def test_hot_key_is_split_within_a_single_timestamp(skewed):
    series = Series.over(skewed, ["key"], ["time", "id"])
    assert get_max_key_share(series.rows, *series.slice_keys) < 0.12


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    df = skewed.withColumn("key", F.nullif("key", F.lit(5)))
    lookup_df = spark.range(0, 400, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )
    expected_df = df.join(lookup_df, "key", how)
    assert_same_rows(join_lookup(df, lookup_df, ["key"], how), rows_of(expected_df))


def test_salted_lookup_distributes_hot_key(spark, skewed, configure):
    configure({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 16})
    joined_df = join_lookup(skewed, spark.range(501).toDF("key"), ["key"])
    assert get_max_key_share(joined_df, F.spark_partition_id()) < 0.15


def test_join_many_distributes_key_skewed_on_both_sides(spark, configure):
    configure({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 16})
    key = F.when(F.col("id") < 200, 0).otherwise(F.col("id") % 400).alias("key")
    left_df, right_df = (
        spark.range(600).select(key, F.col("id").alias(name)) for name in "ab"
    )
    joined_df = join_many(left_df, right_df, ["key"])
    assert_same_rows(joined_df, rows_of(left_df.join(right_df, "key")))
    assert get_max_key_share(joined_df, F.spark_partition_id()) < 0.2


def count_shuffled_rows(df) -> int:
    """Execute ``df`` and count the shuffle records written. Adaptive execution must be off."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_unmatched_rows_are_not_shuffled(spark, configure):
    configure({"spark.sql.adaptive.enabled": False, MAX_BROADCAST_BYTES.key: 1_000})
    left_df = spark.range(1_000).select(
        F.col("id").cast("int").alias("key"), F.col("id").alias("a")
    )
    right_df = spark.range(990, 2_000).select(
        F.col("id").alias("key"), F.col("id").alias("b")
    )
    joined_df = join_many(left_df, right_df, ["key"])
    assert count_shuffled_rows(joined_df) == 20
    assert_same_rows(joined_df, [(n, n, n) for n in range(990, 1_000)])


@pytest.mark.parametrize("broadcast_bytes", [0, 1_000])
def test_join_key_hash_collisions_do_not_match(spark, configure, broadcast_bytes):
    configure({MAX_BROADCAST_BYTES.key: broadcast_bytes})
    # Spark's hash function skips nulls, so all of these keys collide.
    left_df = create_df(spark, [([1, None], 1), ([1], 2)], "key array<long>, a long")
    right_df = create_df(spark, [([None, 1], 3), ([1], 4)], "key array<long>, b long")
    assert rows_of(join_many(left_df, right_df, ["key"])) == [([1], 2, 4)]


def test_labelling_distributes_hot_link(spark, skewed, configure):
    configure({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 16})
    catalog = Catalog(create_df(spark, [(1, "7", "seven")], PRODUCT_RULE))
    labelled_df = catalog.label(skewed.withColumn("link", F.col("key").cast("string")))
    assert get_max_key_share(labelled_df, F.spark_partition_id()) < 0.15


@pytest.mark.parametrize("compiled_rules", [0, 1_000])
@pytest.mark.parametrize("shortest", [0, 2])
def test_catalog_finds_every_matching_rule(spark, configure, compiled_rules, shortest):
    configure({MAX_COMPILED_RULES.key: compiled_rules})
    rng = random.Random(shortest)

    def generate_text(min_length: int, max_length: int) -> str:
        alphabet = rng.choice(["ab", "a.*\\[^-&]\n é\U0001f50c"])
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    rules = [
        (n * 37 % 151, generate_text(shortest, 8), f"product {n % 9}")
        for n in range(150)
    ]
    links = {generate_text(0, 30) for _ in range(300)}
    catalog = Catalog(create_df(spark, rules, PRODUCT_RULE))
    result_df = catalog.with_matches(
        create_df(spark, [(link,) for link in links], "link string")
    )
    expected = [
        (link, sorted(n for n, pattern, _ in rules if pattern in link))
        for link in links
    ]
    assert_same_rows(result_df.select("link", "matches.priority"), expected)


def test_pointer_chains_match_sequential_traversal_including_cycles(spark):
    rng = random.Random(2)
    targets = {n: n + 1 for n in range(200)} | {
        n: rng.randrange(500) for n in range(210, 500)
    }

    def traverse(node: int) -> tuple:
        for steps in range(len(targets) + 1):
            if node not in targets:
                return node, steps
            node = targets[node]
        return None, None

    resolved_df = resolve_pointer_chains(
        create_df(spark, list(targets.items()), "node long, target long")
    )
    result_df = resolved_df.select(
        "node", *(F.when(F.col("ends"), F.col(c)) for c in ("target", "steps"))
    )
    assert_same_rows(result_df, [(node, *traverse(node)) for node in targets])


def test_pointer_chains_distribute_hot_target_and_keep_only_final_checkpoint(
    spark, configure
):
    configure({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 16})
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    n_checkpoints = len(list(checkpoint_dir.iterdir()))
    pointers_df = (
        spark.range(1, 12_000)
        .select("id", F.lit(0).cast("long"))
        .toDF("node", "target")
    )
    resolved_df = resolve_pointer_chains(pointers_df)
    assert get_max_key_share(resolved_df, F.input_file_name()) < 0.15
    assert len(list(checkpoint_dir.iterdir())) == n_checkpoints + 1


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(300)] + [(n, 999) for n in range(400, 700)]
    edges += [tuple(rng.sample(range(1_000, 1_500), 2)) for _ in range(300)]
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        create_df(spark, [*edges, (-1, -1), (1, None)], "a long, b long")
    )
    assert_same_rows(
        result_df, [(node, min(members)) for node, members in components.items()]
    )
