"""Set similarity joins on word sets that avoid an all-pairs comparison."""

from fractions import Fraction
from functools import cache, reduce
from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import zero_if_null
from vitrine.operators.lookup import Lookup, join_lookup, join_many
from vitrine.settings import shuffle_partitions
from vitrine.sources.scratch import materialize

# Sets of up to _MAX_LOOKUP_WORDS words use at most _MAX_SUBSETS of their largest subsets as join
# keys. This covers every useful subset of a 12-word set, and always those omitting up to two words.
_MAX_LOOKUP_WORDS = 24
_MAX_SUBSETS = 1_024
_MIN_OMITTED_WORDS = 2
# Longer sets are joined on combinations of this many of their rarest words.
_PREFIX_WORDS = 8
# Set sizes are bucketed by this many leading bits.
_SIZE_BITS = 5


def _ceil_share(size: Column, share: Fraction) -> Column:
    return F.ceil(size * share.numerator / share.denominator).cast("int")


def _sort_words_by_rarity(sets: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Filter ``words`` to those in ``frequencies`` and sort them by ascending ``count``."""
    group_cols = [name for name in sets.columns if name != "words"]
    words = sets.select(*group_cols, F.explode("words").alias("word"))
    words = join_lookup(words, frequencies, ["word"])
    ranked = F.sort_array(F.collect_list(F.struct("count", "word")))
    return words.groupBy(*group_cols).agg(ranked["word"].alias("words"))


def match_by_containment(
    texts: DataFrame, names: DataFrame, at_least: Fraction
) -> DataFrame:
    """Match each text ``(key, words)`` to the name ``(name, words)`` with the highest containment.

    Containment is the fraction of a name's words found in the text. Returns ``(key, name, score)``
    for scores of ``at_least`` or more. Ties are broken by largest overlap, then by name ascending.
    A qualifying text must contain one of a name's rarest words, so only those are used as join
    keys (prefix filtering).
    """
    frequencies = names.select(F.explode("words").alias("word")).groupBy("word").count()
    size = F.size("name_words")
    prefix = F.slice("name_words", 1, size - _ceil_share(size, at_least) + 1)
    index = (
        _sort_words_by_rarity(names, frequencies)
        .withColumnRenamed("words", "name_words")
        .withColumn("word", F.explode(prefix))
    )
    shared = F.size(F.array_intersect("name_words", "words"))
    rank = F.struct((-F.col("shared") / size).alias("loss"), -F.col("shared"), "name")
    return (
        join_lookup(texts.withColumn("word", F.explode("words")), index, ["word"])
        .withColumn("shared", shared)
        .where(F.col("shared") >= _ceil_share(size, at_least))
        .groupBy("key")
        .agg(F.min(rank).alias("best"))
        .select("key", "best.name", (-F.col("best.loss")).alias("score"))
    )


def match_by_jaccard(
    sources: DataFrame, candidates: DataFrame, at_least: Fraction
) -> DataFrame:
    """Match each source ``(key, words)`` to the candidate with the highest Jaccard similarity.

    Returns ``(key, match, similarity)`` for sources whose best match scores ``at_least`` or more.
    Popular products have many near-duplicate titles, which makes a join on shared words quadratic.
    Sets are therefore joined on their subsets, at a fixed cost per set, which finds the best match
    among short sets. A rare-word search handles long sets and runs only for sources whose match
    could still improve.
    """
    sets = _prepare_word_sets(sources, candidates, at_least)
    sources = sets.where("is_source")
    candidates = sets.where(~F.col("is_source"))
    subset_matches = materialize(
        sources.join(_match_by_subsets(sources, candidates), "id", "left")
    )
    # Any candidate the lookup missed lacks at least three source words, or adds at least three.
    upper_bound = F.size("words") / (F.col("size") + _MIN_OMITTED_WORDS + 1)
    is_short = F.size("words") <= _MAX_LOOKUP_WORDS - _MIN_OMITTED_WORDS
    is_optimal = F.coalesce(
        is_short & (F.col("similarity") >= upper_bound), F.lit(False)
    )
    prefix_matches = _match_by_rare_words(
        subset_matches.where(~is_optimal), candidates, at_least
    )
    return (
        reduce(
            lambda a, b: a.union(b),
            prefix_matches,
            subset_matches.select("key", "match", "similarity"),
        )
        .where(F.col("similarity") >= float(at_least))
        .groupBy("key")
        .agg(F.max(F.struct("similarity", "match")).alias("best"))
        .select("key", "best.match", "best.similarity")
    )


@cache
def _omission_masks(n_words: int) -> list[int]:
    """Return a bitmask of the omitted words for each lookup subset, fewest omissions first."""
    masks = []
    for n in range(n_words + 1):
        if len(masks) + comb(n_words, n) > _MAX_SUBSETS:
            break
        masks += [
            sum(1 << i for i in indices) for indices in combinations(range(n_words), n)
        ]
    return masks


def _prepare_word_sets(
    sources: DataFrame, candidates: DataFrame, at_least: Fraction
) -> DataFrame:
    """Union sources and candidates, keeping only the ``words`` that occur on both sides.

    ``size`` is the original set size and ``needed`` is the minimum overlap for a match.
    ``exhausted`` is true if the lookup enumerates every subset of at least ``needed`` words.
    """
    sets = sources.withColumn("is_source", F.lit(True)).unionByName(
        candidates.withColumn("is_source", F.lit(False))
    )
    shared_vocab = (
        sets.select(F.explode("words").alias("word"), "is_source")
        .groupBy("word")
        .agg(
            F.count_if(~F.col("is_source")).alias("count"),
            F.max("is_source").alias("in_source"),
        )
        .where(F.col("in_source") & (F.col("count") > 0))
        .drop("in_source")
    )
    max_omitted = [
        _omission_masks(n)[-1].bit_count() for n in range(_MAX_LOOKUP_WORDS + 1)
    ]
    slack = F.size("words") - F.col("needed")
    is_exhaustive = F.coalesce(
        slack <= F.get(F.lit(max_omitted), F.size("words")), F.lit(False)
    )
    return materialize(
        _sort_words_by_rarity(sets.withColumn("size", F.size("words")), shared_vocab)
        .withColumn("needed", _ceil_share(F.col("size"), at_least))
        .where(slack >= 0)
        .withColumns(
            {
                "id": F.xxhash64("key"),
                "hashes": F.transform("words", lambda word: F.xxhash64(word)),
                "exhausted": is_exhaustive,
            }
        )
    )


def _subset_hash(mask: Column, n_words: int) -> Column:
    """XOR the hashes of the words selected by ``mask`` among a set's first ``n_words``."""
    hashes = (
        F.when(F.bit_get(mask, F.lit(i)) == 1, F.get("hashes", i))
        for i in range(n_words)
    )
    return reduce(lambda a, b: a.bitwiseXOR(b), map(zero_if_null, hashes))


def _explode_lookup_subsets(sets: DataFrame) -> DataFrame:
    """Explode each set into one row per lookup subset, with the subset's hash and size."""
    masks_json = str([_omission_masks(n) for n in range(_MAX_LOOKUP_WORDS + 1)])
    masks = F.get(F.from_json(F.lit(masks_json), "array<array<int>>"), F.size("hashes"))
    subset = _subset_hash(F.bitwise_not("omitted"), _MAX_LOOKUP_WORDS)
    return (
        sets.repartition(shuffle_partitions(sets.sparkSession), "id")
        .withColumn("omitted", F.explode(masks))
        .withColumn("shared", F.size("hashes") - F.bit_count("omitted"))
        .where(F.col("shared") >= F.col("needed"))
        .select("id", "size", "shared", subset.alias("subset"))
    )


def _jaccard(shared: Column, other_size: Column) -> Column:
    return (shared / (F.col("size") + other_size - shared)).alias("similarity")


def _compared(pairs: DataFrame, identity: str) -> DataFrame:
    shared = F.size(F.array_intersect("words", "other.words"))
    return pairs.select(
        identity,
        F.col("other.key").alias("match"),
        _jaccard(shared, F.col("other.size")),
    )


def _candidate_struct() -> Column:
    return F.struct("key", "size", "words").alias("other")


def _match_by_subsets(sources: DataFrame, candidates: DataFrame) -> DataFrame:
    """Match on subset hashes, indexing only the smallest (most similar) candidate per subset."""
    index = (
        _explode_lookup_subsets(candidates)
        .groupBy("subset")
        .agg(F.min(F.struct("size", "id")).alias("best"))
    )
    rank = F.struct(_jaccard(F.col("shared"), F.col("best.size")), "best.id")
    best = (
        join_lookup(_explode_lookup_subsets(sources), index, ["subset"])
        .groupBy("id")
        .agg(F.max(rank)["id"].alias("other_id"))
    )
    lookup = candidates.select(F.col("id").alias("other_id"), _candidate_struct())
    return _compared(
        join_lookup(materialize(sources.join(best, "id")), lookup, ["other_id"]), "id"
    )


def _match_by_rare_words(
    sources: DataFrame, candidates: DataFrame, at_least: Fraction
) -> list[DataFrame]:
    """Search for each source's best match, returning ``(key, match, similarity)`` for each pass.

    The first pass scores one candidate per combination of a source's rarest words, which almost
    always finds the best match. The second scores the few candidates that could still beat it.
    """
    low_bits = F.greatest(F.length(F.bin("size")) - _SIZE_BITS, F.lit(0))
    width = F.pow(2, low_bits).cast("int")
    min_size = F.col("size") - F.col("size") % width
    bucket = F.struct(
        min_size.alias("least"), (min_size + width - 1).alias("most"), "exhausted"
    )
    candidates = candidates.withColumn("kind", bucket)
    # Bucketing by leading bits yields fewer than 1,000 buckets, regardless of the candidate count.
    buckets = candidates.agg(F.collect_set("kind")).scalar()
    sources = sources.withColumn("kinds", buckets)
    sources = materialize(
        _compute_overlap_requirements(sources, at_least)
        .drop("kind")
        .dropDuplicates(["id"])
    )
    if sources.isEmpty():
        return []
    lookup = Lookup.store(
        candidates.select(F.col("id").alias("other_id"), _candidate_struct())
    )

    def score_pairs(pairs: DataFrame) -> DataFrame:
        pairs = materialize(pairs.select("id", "other_id").distinct()).join(
            sources, "id"
        )
        return _compared(lookup.join(pairs, ["other_id"]), "key")

    subsets = _explode_rare_word_subsets(candidates).select(
        "subset", "kind", "size", "id"
    )
    smallest = subsets.groupBy("subset").agg(
        F.min(F.struct("size", "id"))["id"].alias("other_id")
    )
    source_subsets = _explode_rare_word_subsets(sources).select("id", "subset")
    first_pass = materialize(
        score_pairs(join_lookup(source_subsets, smallest, ["subset"]))
    )
    best_scores = first_pass.groupBy("key").agg(F.max("similarity").alias("reached"))
    scored = sources.join(best_scores, "key", "left")
    requirements = _compute_overlap_requirements(
        scored.withColumn("similarity", F.greatest("similarity", "reached")), at_least
    )
    words = _explode_prefix_words(candidates, "needed").select("subset", "kind", "id")
    index = subsets.drop("size").union(words).withColumnRenamed("id", "other_id")
    return [
        first_pass,
        score_pairs(
            join_many(
                materialize(_build_probe_keys(requirements)), index, ["subset", "kind"]
            )
        ),
    ]


def _compute_overlap_requirements(sources: DataFrame, at_least: Fraction) -> DataFrame:
    """Return each bucket (``kind``) that could beat a source's match and the ``overlap`` needed."""

    def min_overlap_to_exceed(similarity: Column) -> Column:
        bound = similarity / (1 + similarity) * (F.col("size") + F.col("kind.least"))
        return F.floor(F.greatest(bound, similarity * F.col("size"))).cast("int") + 1

    threshold = F.greatest(F.lit(float(at_least) - 1e-12), F.col("similarity") + 1e-12)
    # The subset lookup already covered pairs where both sets were enumerated exhaustively.
    needs_search = ~(F.col("exhausted") & F.col("kind.exhausted"))
    return (
        sources.withColumn("kind", F.explode("kinds"))
        .withColumn("overlap", min_overlap_to_exceed(threshold))
        .where(
            needs_search
            & (F.col("overlap") <= F.least(F.size("words"), F.col("kind.most")))
        )
    )


def _explode_rare_word_subsets(sets: DataFrame) -> DataFrame:
    """Explode each set into one row per ``subset`` of its rarest words, with bitmask ``chosen``."""
    n_subsets = F.pow(2, F.least(F.size("hashes"), F.lit(_PREFIX_WORDS))).cast("int")
    exploded = sets.withColumn("chosen", F.explode(F.sequence(F.lit(1), n_subsets - 1)))
    return exploded.withColumn("subset", _subset_hash(F.col("chosen"), _PREFIX_WORDS))


def _explode_prefix_words(sets: DataFrame, overlap_col: str) -> DataFrame:
    """Explode each set's prefix words; any set with the required overlap contains one of them."""
    prefix = F.slice("hashes", 1, F.size("hashes") - F.col(overlap_col) + 1)
    return sets.withColumn("subset", F.explode(prefix))


def _build_probe_keys(requirements: DataFrame) -> DataFrame:
    """Build the join keys that find every candidate in a bucket with the required overlap.

    If two sets each have at most ``s`` unshared words, they share ``k`` of their rarest ``s + k``
    (Wang, Li and Feng, 2012). ``k`` is as large as the prefix length allows; very long sets fall
    back to single-word keys.
    """
    slack = F.size("words") - F.col("overlap")
    n_words = _PREFIX_WORDS - F.greatest(slack, F.col("kind.most") - F.col("overlap"))
    n_words = F.least(n_words, F.col("overlap"))
    is_probe = (F.bit_count("chosen") == n_words) & (
        F.col("chosen") < F.pow(2, slack + n_words)
    )
    subsets = _explode_rare_word_subsets(requirements.where(n_words > 1)).where(
        is_probe
    )
    words = _explode_prefix_words(requirements.where(n_words <= 1), "overlap")
    return subsets.select("subset", "kind", "id").union(
        words.select("subset", "kind", "id")
    )
