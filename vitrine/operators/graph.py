"""Iterative graph algorithms. The number of passes is logarithmic in the longest path length.

Each pass is materialized to truncate the lineage, and releases the data of earlier passes. All
joins are skew-aware lookups, so rows for nodes with a high in-degree are spread over many tasks.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.lookup import Lookup, join_lookup, total_bytes
from vitrine.sources.scratch import materialize, materialize_with_metrics, scratch_scope

# Number of initial passes that rank nodes by ID, which contracts stars and cliques immediately.
_ORDERED_PASSES = 3


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve ``(node, target)`` pointers, one row per node, to their terminal nodes.

    Returns ``(node, target, steps, ends)``, where ``ends`` is false for paths that enter a cycle.
    Uses pointer jumping: each pass extends an unresolved path with its target's path, doubling its
    length. Paths of every length up to the longest exist, so once a pass resolves none, all
    remaining paths lead into cycles.
    """
    paths = pointers.withColumns({"steps": F.lit(1).cast("long"), "ends": F.lit(False)})
    n_unresolved = None
    with scratch_scope() as scope:
        while True:
            metric_exprs = {
                "open": F.count_if(~F.col("ends")),
                "bytes": total_bytes(paths),
            }
            paths, metrics = materialize_with_metrics(paths, **metric_exprs)
            if metrics["open"] in (0, n_unresolved):
                return scope.hand_on(paths)
            scope.free_all_but(paths)
            n_unresolved = metrics["open"]
            paths = paths.where("ends").unionByName(
                _jump_pointers(Lookup(paths, metrics["bytes"]))
            )


def _jump_pointers(paths: Lookup) -> DataFrame:
    suffix = F.struct("target", "steps", "ends").alias("rest")
    target_paths = paths.select(F.col("node").alias("target"), suffix)
    return target_paths.join(
        paths.table.where(~F.col("ends")), ["target"], "left"
    ).select(
        "node",
        F.coalesce("rest.target", "target").alias("target"),
        (F.col("steps") + F.coalesce("rest.steps", F.lit(0))).alias("steps"),
        F.coalesce("rest.ends", F.lit(True)).alias("ends"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return materialized ``(node, component)`` rows for edges ``(a, b)``.

    Each component is labelled by its smallest node. Nodes with only self-loops are excluded.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): in each pass, every node makes
    three hops to the minimum-hash neighbour and adopts that label, which shrinks the graph by a
    constant fraction regardless of its topology.
    """
    with scratch_scope() as scope:
        mappings = []
        for seed in count():
            edges = edges.where(F.col("a") != F.col("b"))
            edges = edges.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            )
            edges, metrics = materialize_with_metrics(
                edges.distinct(), edges=F.count("*")
            )
            scope.free_all_but(edges, *(mapping.table for mapping in mappings))
            if not metrics["edges"]:
                break
            one_hop = Lookup.store(_find_min_neighbours(edges, seed))
            three_hops = Lookup.store(
                _relabel_nodes(
                    _relabel_nodes(one_hop.table, "name", one_hop), "name", one_hop
                )
            )
            edges = _relabel_nodes(
                _relabel_nodes(edges, "a", three_hops), "b", three_hops
            )
            mappings.append(three_hops)
        if not mappings:
            return scope.hand_on(edges).toDF("node", "component")
        roots = mappings.pop()
        while mappings:
            roots = Lookup.store(_relabel_nodes(mappings.pop().table, "name", roots))
        labelled = roots.table.select("node", "name")
        if seed <= _ORDERED_PASSES:
            scope.hand_on(roots.table)
            return labelled.toDF("node", "component")
        min_nodes = labelled.groupBy("name").agg(F.min("node").alias("component"))
        return scope.hand_on(
            materialize(join_lookup(labelled, min_nodes, ["name"]).drop("name"))
        )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, name)``, where ``name`` has the minimum rank among a node and its neighbours."""
    is_random = seed >= _ORDERED_PASSES
    ranks = {
        endpoint: F.xxhash64(F.lit(seed), endpoint) if is_random else F.lit(0)
        for endpoint in "ab"
    }
    ranked = (
        F.struct(rank.alias("lot"), F.col(endpoint).alias("name"))
        for endpoint, rank in ranks.items()
    )
    endpoints = edges.withColumn("least", F.least(*ranked))
    endpoints = endpoints.select(F.explode(F.array("a", "b")).alias("node"), "least")
    return endpoints.groupBy("node").agg(F.min("least")["name"].alias("name"))


def _relabel_nodes(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    labels = mapping.select(F.col("node").alias(column), F.col("name").alias("_new"))
    relabelled = labels.join(df, [column], "left").withColumn(
        column, F.coalesce("_new", column)
    )
    return relabelled.drop("_new")
