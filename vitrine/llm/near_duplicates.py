"""Group near duplicates using MinHash LSH, Bayesian pruning and exact verification.

Documents with identical shingle sets are first deduplicated to one representative. Candidate pairs
are then generated from the LSH band buckets in two passes:

1. Compare every member with its bucket's pivot. This connects a cluster of near duplicates with a
   number of comparisons that is linear in its size.
2. In buckets that still contain several groups, compare members of different groups.

Every candidate pair is therefore either compared or already connected, regardless of bucket size.
Both passes partition documents into tiles of bounded size. Pairs are generated only inside a
tile's task, which emits only the edges that connect two groups.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.arrays import to_binary_array
from vitrine.llm.batches import sanitize_text, with_arrow_columns
from vitrine.llm.minhash import VALUE_BYTES, MinHash
from vitrine.llm.tiles import confirmed_links, plausible_rows
from vitrine.operators.graph import connected_components
from vitrine.operators.lookup import Lookup, join_lookup
from vitrine.sources.scratch import materialize, scratch_scope

# Per-document overhead added to the shingle count when sizing blocks, to bound the pairs per tile.
_DOCUMENT_WEIGHT = 2048


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = 1 << 20
) -> DataFrame:
    """Group near duplicates and return ``(doc_id, n_shingles, component_id, kept)`` for each row.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are ignored. ``component_id``
    is the smallest id in the connected component, and ``kept`` is true if it is the row's own id.
    Every edge is verified on the full shingle sets. Texts that are null or have no words never
    match. Neither do rows with a null id, which get a null component and are kept. Rows that share
    an id count as one document with the edges of all its texts. Empty input produces empty output.
    ``block_shingles``, about half the capacity of a tile, affects only the execution plan.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketch_schema = "n_shingles long, fingerprint binary, signature binary"
    sketches = with_arrow_columns(
        texts, sketch_schema, minhash.sketch, sanitize_text("text")
    )
    sketches = materialize(sketches.drop("text"))
    with scratch_scope() as scope:
        groups = _find_duplicate_groups(sketches, texts, minhash, block_shingles)
        groups = scope.hand_on(materialize(groups))
    component = F.coalesce("group", "id")
    return sketches.join(groups, "id", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, with all their columns.

    If several rows share a kept id, the one whose text sorts first is retained. Rows with a null
    id are always retained.
    """
    ids = near_duplicate_groups(docs, minhash).where(F.col("doc_id").isNotNull())
    ids = (
        ids.groupBy("doc_id", "kept")
        .count()
        .where(~F.col("kept") | (F.col("count") > 1))
    )
    ids = Lookup.store(ids)
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    unique_rows = ids.join(rows, ["doc_id"], "left_anti", counted_in="count").select(
        "row.*"
    )
    if ids.table.where("kept").isEmpty():
        return unique_rows
    duplicates = ids.join(rows, ["doc_id"], counted_in="count").where("kept")
    window = Window.partitionBy("doc_id").orderBy(
        F.asc_nulls_last("row.text"), F.to_json("row")
    )
    deduplicated = duplicates.withColumn("place", F.row_number().over(window)).where(
        F.col("place") == 1
    )
    return unique_rows.union(deduplicated.select("row.*"))


def _find_duplicate_groups(
    sketches: DataFrame, texts: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return ``(id, group)`` for the documents that have at least one match."""
    valid_sketches = sketches.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    representatives = materialize(
        valid_sketches.groupBy("fingerprint", "n_shingles", "signature").agg(
            F.min("id").alias("id"), F.count("*").alias("n")
        )
    )
    duplicated = representatives.where(F.col("n") > 1).select(
        "fingerprint", F.col("id").alias("a"), "n"
    )
    exact_edges = valid_sketches.select("fingerprint", F.col("id").alias("b"))
    exact_edges = join_lookup(
        exact_edges, duplicated, ["fingerprint"], counted_in="n"
    ).select("a", "b")

    members = _bucket_members(representatives, minhash, block_size)
    find_edges = partial(
        _links,
        described=_attach_signatures_and_shingles(members, texts, minhash),
        minhash=minhash,
    )
    groups = connected_components(exact_edges.union(find_edges(_pivot_tiles(members))))
    groups = groups.toDF("id", "group")
    if (tiles := _tiles_between_groups(members, groups)) is None:
        return groups
    group_mapping = connected_components(find_edges(tiles)).toDF("group", "merged")
    remapped = join_lookup(groups, group_mapping, ["group"], "left")
    remapped = remapped.select("id", F.coalesce("merged", "group").alias("group"))
    return remapped.union(group_mapping).distinct()


def _bucket_members(
    sketches: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return the members of each LSH ``bucket`` of size ``n > 1``, with its ``band`` and ``pivot``.

    ``weight`` is the fraction of a block that a member occupies, and ``load`` is the bucket total.
    """
    band_bytes = VALUE_BYTES * minhash.band_width
    band = F.explode(F.sequence(F.lit(0), F.lit(minhash.n_bands - 1)))
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    weight = F.least((F.col("n_shingles") + _DOCUMENT_WEIGHT) / block_size, F.lit(1))
    members = sketches.withColumn("band", band)
    members = members.select(
        "id", "band", bucket.alias("bucket"), weight.alias("weight")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("id").alias("pivot"),
        F.count("*").alias("n"),
        F.sum("weight").alias("load"),
    )
    candidate_buckets = buckets.where(F.col("n") > 1)
    return materialize(
        join_lookup(members, candidate_buckets, ["bucket"], counted_in="n")
    )


def _attach_signatures_and_shingles(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compute signatures and full shingle sets for the candidate documents only."""

    def compute_features(batch: pa.Array) -> list:
        shingles, offsets = minhash.shingle_sets(batch)
        return [
            np.diff(offsets),
            minhash.signatures(shingles, offsets),
            to_binary_array(shingles, offsets),
        ]

    candidates = join_lookup(
        texts, members.select("id").distinct(), ["id"], "left_semi"
    ).distinct()
    schema = "n_shingles long, signature binary, shingles binary"
    described = with_arrow_columns(
        candidates, schema, compute_features, sanitize_text("text")
    ).drop("text")
    return materialize(described.where(F.col("n_shingles") > 0))


def _block(load: Column) -> Column:
    return F.pmod(F.xxhash64("id"), F.ceil(load))


def _pivot_tiles(members: DataFrame) -> DataFrame:
    """Build tiles comparing a pivot with a block of members, deduplicating pairs across buckets."""
    tile = F.min_by(F.xxhash64("bucket", _block(F.col("load"))), "band").alias("tile")
    pairs = (
        members.where(F.col("id") != F.col("pivot")).groupBy("pivot", "id").agg(tile)
    )
    id_by_side = F.create_map(F.lit(-1), "pivot", F.lit(1), "id")
    rows = pairs.select("tile", F.explode(id_by_side).alias("side", "id")).distinct()
    return rows.withColumns({"group": F.col("id"), "band": F.lit(0)})


def _tiles_between_groups(members: DataFrame, groups: DataFrame) -> DataFrame | None:
    """Build tiles covering each bucket's cross-group pairs, or return None if there are none.

    A bucket's members are hash-partitioned into blocks, with the largest group's blocks last. Each
    pair of blocks forms a tile, unless both are from the largest group, which is already connected.
    """
    non_pivots = members.where((F.col("n") > 2) & (F.col("id") != F.col("pivot")))
    non_pivots = non_pivots.join(groups, "id", "left").withColumn(
        "group", F.coalesce("group", "id")
    )
    non_pivots = materialize(non_pivots.drop("pivot", "n", "load"))
    group_stats = non_pivots.groupBy("bucket", "group")
    group_stats = group_stats.agg(
        F.sum("weight").alias("load"), F.count("*").alias("n")
    )
    buckets = group_stats.groupBy("bucket").agg(
        F.max(F.struct("load", "group", "n")).alias("largest"),
        F.sum("load").alias("load"),
        F.sum("n").alias("n"),
    )
    mixed_buckets = Lookup.store(buckets.where(F.col("n") > F.col("largest.n")))
    if mixed_buckets.is_empty:
        return None
    n_largest_blocks = F.ceil("largest.load")
    n_other_blocks = F.ceil(F.col("load") - F.col("largest.load"))
    in_largest = F.col("group") == F.col("largest.group")
    n_partners = F.when(in_largest, n_other_blocks).otherwise(
        n_other_blocks + n_largest_blocks
    )
    block, partner = F.col("block"), F.col("partner")
    return (
        mixed_buckets.join(non_pivots, ["bucket"], counted_in="n")
        .withColumn(
            "block",
            F.when(in_largest, n_other_blocks + _block(n_largest_blocks)).otherwise(
                _block(n_other_blocks)
            ),
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumn(
            "tile", F.xxhash64("bucket", F.least(block, partner), block + partner)
        )
        .withColumn("side", F.signum(block - partner).cast("int"))
        .select("tile", "side", "id", "group", "band")
    )


def _links(tiles: DataFrame, described: DataFrame, minhash: MinHash) -> DataFrame:
    """Return verified edges ``(a, b)`` between groups.

    Full shingle sets are joined only to the rows that pass signature-based pruning.
    """

    def join_and_partition(rows: DataFrame, described: DataFrame) -> DataFrame:
        return (
            rows.join(described, "id")
            .repartition("tile")
            .sortWithinPartitions("tile", "side")
        )

    with_signatures = join_and_partition(tiles, described.drop("shingles"))
    candidates = with_signatures.mapInArrow(
        partial(plausible_rows, minhash, tiles.columns), tiles.schema
    )
    with_shingles = join_and_partition(candidates, described)
    return with_shingles.mapInArrow(partial(confirmed_links, minhash), "a long, b long")
