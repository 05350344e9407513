"""Interleave sources at target weights using Pfair scheduling (Baruah et al., 1996).

Each source's documents are shuffled, concatenated and split into fixed-size blocks. For a source
of weight ``w``, block ``j`` (zero-based) is released at slot ``floor(j / w)`` and has its deadline
at slot ``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest
deadline, so in any prefix of the stream every source is less than one block from its target share.

With integer weights the schedule is periodic, and the period is their sum. Only one period is
computed, and each block's slot is derived from it arithmetically, all with the DataFrame API.
"""

import json
from collections.abc import Mapping
from fractions import Fraction
from math import ceil, gcd, lcm

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators.slicing import rows_per_slice
from vitrine.sources.scratch import materialize

# Caps the number of sources and slots per period, which bounds the size of every broadcast table.
MAX_PERIOD = 10_000
_MIN_BUCKET_ROWS = 64
_PLACEMENT_COLUMNS = [
    "slot",
    "position",
    "block",
    "release",
    "deadline",
    "epoch",
    "offset",
    "units",
]

Weights = Mapping[str | None, float]


def tempered_weights(
    docs: DataFrame,
    size: Column | None = None,
    exponent: float = 0.5,
    parts: int = 1000,
) -> dict[str | None, int]:
    """Return integer weights proportional to each source's size raised to ``exponent``.

    Weights are scaled to sum to about ``parts``, with a minimum of 1 per source. An exponent below
    1 upweights small sources relative to large ones.
    """
    units = _row_units(size)
    sizes = (
        docs.where(units > 0).groupBy(F.col("source").cast("string")).agg(F.sum(units))
    )
    raw_weights = {
        source: total**exponent for source, total in sizes.take(MAX_PERIOD + 1)
    }
    if len(raw_weights) > MAX_PERIOD:
        raise ValueError(f"at most {MAX_PERIOD} sources can be mixed: group them first")
    scale = parts / (sum(raw_weights.values()) or 1)
    return {
        source: max(1, round(scale * weight)) for source, weight in raw_weights.items()
    }


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size: Column | None = None,
    block_size: int = 1,
    repeat: bool = True,
    seed: int = 0,
) -> DataFrame:
    """Interleave ``(doc_id, source)`` rows into one stream according to the source ``weights``.

    ``size`` is each row's size in units such as tokens, and defaults to 1. With ``repeat``,
    exhausted sources restart until every unit has been emitted at least once. Otherwise the stream
    ends when the first source is exhausted. Each row is returned once per block and epoch that it
    appears in, with these columns added or replaced:

    - ``slot``: the block's index in the stream;
    - ``position``: where the row's segment starts in the stream, in units;
    - ``block``: the block's index within its source, with its ``release`` and ``deadline`` slots;
    - ``epoch``: the number of previous passes over the source;
    - ``offset`` and ``units``: the start and length of the segment of the row in this block.

    Rows without a positive size and sources without a positive weight are excluded. Weights are
    normalized over the non-empty sources. A null source is a regular source with the key ``None``.
    Deadline ties are broken by source name. Duplicate rows are retained and placed next to those
    with the same id and size, and rows with a null id are shuffled by a hash of their content.
    Empty input produces empty output. Weights are rounded only if the period would exceed
    ``MAX_PERIOD`` slots.
    """
    spark = docs.sparkSession
    names = sorted(
        (name for name in weights if weights[name] > 0), key=lambda x: (x is None, x)
    )
    if len(names) > MAX_PERIOD:
        raise ValueError(f"at most {MAX_PERIOD} sources can be mixed: group them first")
    source_lookup = _build_source_lookup(spark, "string", name=names)
    rows = docs.select(
        F.struct(docs.drop(*_PLACEMENT_COLUMNS)["*"]).alias("row"),
        _row_units(size).alias("size"),
    )
    rows = rows.join(
        source_lookup, F.col("row.source").cast("string").eqNullSafe(F.col("name"))
    )
    rows = rows.where(F.col("size") > 0).drop("name")

    n_rows, n_ids, totals = ([0] * len(names) for _ in range(3))
    counts = rows.groupBy("number").agg(
        F.count("*"), F.count("row.doc_id"), F.sum("size")
    )
    for source_idx, *stats in counts.collect():
        n_rows[source_idx], n_ids[source_idx], totals[source_idx] = stats
    shares = _to_integer_shares(
        [weights[name] if total else 0 for name, total in zip(names, totals)]
    )
    rows_per_bucket = rows_per_slice(spark, sum(n_rows), at_least=_MIN_BUCKET_ROWS)
    schedule = materialize(_build_period_schedule(spark, shares))
    budgets = _compute_source_budgets(schedule, shares, totals, block_size, repeat)
    n_buckets = [ceil(n / rows_per_bucket) for n in n_rows]
    sources = _build_source_lookup(
        spark, "long", share=shares, total=totals, budget=budgets, n_buckets=n_buckets
    )
    shuffle_key = _shuffle_key(seed, all_have_ids=n_ids == n_rows)
    segments = _pieces(
        _with_start_offsets(rows.join(sources, "number"), shuffle_key), block_size
    )

    block = F.col("block")
    share = F.col("share")
    period = sum(shares)
    scheduled = segments.withColumn("turn", block % share).join(
        F.broadcast(schedule), ["number", "turn"]
    )
    slot = _div(block, share) * period + F.col("slot")
    placement = {
        "slot": slot,
        "position": slot * block_size + F.col("place"),
        "release": _release_slot(block, share, period),
        "deadline": _deadline_slot(block, share, period),
    }
    return scheduled.withColumns(placement).select("row.*", *_PLACEMENT_COLUMNS)


def _row_units(size: Column | None) -> Column:
    return (F.lit(1) if size is None else size).cast("long")


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _release_slot(block: Column, share: Column, period: int) -> Column:
    return _div(block * period, share)


def _deadline_slot(block: Column, share: Column, period: int) -> Column:
    return _div((block + 1) * period + share - 1, share)


def _array_literal(values: list, sql_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{sql_type}>")


def _build_source_lookup(
    spark: SparkSession, sql_type: str, **columns: list
) -> DataFrame:
    """Build a broadcast lookup table with one row per source, keyed by ``number``."""
    rows = F.arrays_zip(
        *(_array_literal(values, sql_type) for values in columns.values())
    )
    table = (
        spark.range(1, numPartitions=1)
        .select(F.posexplode(rows))
        .select("pos", "col.*")
    )
    return F.broadcast(table.toDF("number", *columns))


def _to_integer_shares(weights: list[float]) -> list[int]:
    """Reduce weights to the smallest integer ratio, rounding if its sum exceeds ``MAX_PERIOD``."""
    rationals = [Fraction(weight).limit_denominator(10**9) for weight in weights]
    scale = lcm(*(weight.denominator for weight in rationals))
    shares = [int(weight * scale) for weight in rationals]
    divisor, total = gcd(*shares) or 1, sum(shares)
    if total // divisor <= MAX_PERIOD:
        return [share // divisor for share in shares]
    return [max(round(MAX_PERIOD * share / total), int(share > 0)) for share in shares]


def _build_period_schedule(spark: SparkSession, shares: list[int]) -> DataFrame:
    """Assign each ``slot`` of one period a source ``number`` and its block index, ``turn``."""
    period = sum(shares)
    share_by_source = _array_literal(shares, "long")

    def assign_slot(state: Column, slot: Column) -> Column:
        def build_candidate(turn: Column, source_idx: Column) -> Column:
            share = F.nullif(share_by_source[source_idx], F.lit(0))
            deadline = _deadline_slot(turn, share, period)
            candidate = F.struct(
                deadline.alias("due"), source_idx.alias("number"), turn.alias("turn")
            )
            return F.when(_release_slot(turn, share, period) <= slot, candidate)

        def update_state(state: Column, selected: Column) -> Column:
            turns = F.transform(
                state.turns, lambda n, i: n + (i == selected.number).cast("long")
            )
            return F.struct(
                turns.alias("turns"), F.array_append(state.won, selected).alias("won")
            )

        return F.aggregate(
            F.array(F.array_min(F.transform(state.turns, build_candidate))),
            state,
            update_state,
        )

    initial_state = F.struct(
        F.array_repeat(F.lit(0).cast("long"), len(shares)).alias("turns"),
        F.array().cast("array<struct<due long, number int, turn long>>").alias("won"),
    )
    assignments = F.aggregate(
        F.slice(F.sequence(F.lit(0), F.lit(period)), 1, period),
        initial_state,
        assign_slot,
    ).won
    slots = spark.range(1, numPartitions=1).select(
        F.posexplode(assignments).alias("slot", "winner")
    )
    return slots.select("slot", "winner.number", "winner.turn")


def _compute_source_budgets(
    schedule: DataFrame,
    shares: list[int],
    totals: list[int],
    block_size: int,
    repeat: bool,
) -> list[int]:
    """Return the number of units that each source contributes to the stream."""
    slots_by_source = [[] for _ in shares]
    for slot, source_idx, _ in sorted(schedule.collect()):
        slots_by_source[source_idx].append(slot)
    period, last_slots = sum(shares), []
    for slots, total in zip(slots_by_source, totals):
        if slots:
            n_periods, turn = divmod((total - 1) // block_size, len(slots))
            last_slots.append(n_periods * period + slots[turn])
    n_periods, remainder = divmod(
        (max if repeat else min)(last_slots, default=-1) + 1, period or 1
    )
    block_counts = (
        n_periods * len(slots) + sum(slot < remainder for slot in slots)
        for slots in slots_by_source
    )
    units = [n * block_size for n in block_counts]
    return units if repeat else list(map(min, units, totals))


def _shuffle_key(seed: int, all_have_ids: bool) -> Column:
    """Hash a row's id and size. Content is read and hashed only if the id is null."""
    content = (
        F.lit(None)
        if all_have_ids
        else F.when(F.isnull("row.doc_id"), F.to_json("row"))
    )
    return F.xxhash64(F.lit(seed), "row.doc_id", "size", content)


def _with_start_offsets(rows: DataFrame, shuffle_key: Column) -> DataFrame:
    """Add ``start``: the total size of the source's preceding rows in ``shuffle_key`` order.

    The key is a hash, so equal-width ranges split any source into balanced buckets. One task
    computes each bucket's running sum, which is offset by the total of the preceding buckets. The
    bucket count is bounded by the number of sources and slices.
    """
    bucket = F.shiftright(
        (F.shiftright(shuffle_key, 32) + 2**31) * F.col("n_buckets"), 32
    )
    rows = rows.withColumns({"lot": shuffle_key, "bucket": bucket})
    cumulative_size = F.sum("size").over(Window.partitionBy("number").orderBy("bucket"))
    bucket_sizes = rows.groupBy("number", "bucket").agg(F.sum("size").alias("size"))
    bucket_offsets = bucket_sizes.select(
        "number", "bucket", (cumulative_size - F.col("size")).alias("base")
    )
    window = Window.partitionBy("number", "bucket").orderBy("lot")
    end = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = rows.join(F.broadcast(bucket_offsets), ["number", "bucket"])
    return rows.withColumn("start", F.col("base") + end - F.col("size"))


def _pieces(rows: DataFrame, block_size: int) -> DataFrame:
    """Repeat each row per epoch within its source's budget, and split it at block boundaries."""
    start = F.col("start")
    total = F.col("total")
    budget = F.col("budget")
    epochs = F.sequence(F.lit(0), _div(budget - 1 - start, total))
    rows = rows.where(start < budget).withColumn("epoch", F.explode(epochs))
    row_start = start + F.col("epoch") * total
    row_end = F.least(row_start + F.col("size"), budget)
    blocks = F.sequence(_div(row_start, block_size), _div(row_end - 1, block_size))
    block_start = F.col("block") * block_size
    low = F.greatest(row_start, block_start)
    high = F.least(row_end, block_start + block_size)
    segment_columns = {
        "offset": low - row_start,
        "units": high - low,
        "place": low - block_start,
    }
    return rows.withColumn("block", F.explode(blocks)).withColumns(segment_columns)
