"""The product catalog: prioritized substring rules that map links to products."""

import json
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property
from hashlib import sha256
from itertools import accumulate, groupby
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from vitrine.functions.columns import with_columns_no_pushdown
from vitrine.functions.links import link_contains
from vitrine.operators.lookup import join_lookup
from vitrine.operators.series import Series
from vitrine.settings import MAX_COMPILED_RULES
from vitrine.sources.scratch import materialize_with_metrics

OTHER_PRODUCT = "Outro Produto"

_MATCHES = "array<struct<priority: long, produto: string>>"
_MAX_COMPILED_PATTERN = 400
_GUARD_WIDTH = 4
_ANCHOR_WIDTH = 6


class Catalog:
    """A set of product matching rules ``(priority, pattern, produto)``.

    A link is assigned to the rule with the smallest priority whose pattern it contains as a literal,
    case-sensitive substring. Links are never cross-joined with rules: a typical catalog is compiled
    into one expression, and a larger one is joined on character n-grams of its patterns.
    """

    def __init__(self, rules: DataFrame):
        self.rules = rules
        limit = MAX_COMPILED_RULES.read(rules.sparkSession)
        pattern = F.when(F.length("pattern") <= _MAX_COMPILED_PATTERN, F.col("pattern"))
        collected = rules.select("priority", pattern.alias("pattern"), "produto").take(
            limit + 1
        )
        can_compile = 0 < len(collected) <= limit and all(
            rule.pattern is not None for rule in collected
        )
        self._compiled = _CompiledRules(collected) if can_compile else None

    @cached_property
    def fingerprint(self) -> str:
        """A short hash that changes whenever the rules do."""
        if self._compiled:
            return self._compiled.fingerprint
        digest = F.bit_xor(F.xxhash64("priority", "pattern", "produto"))
        return self.rules.agg(F.hex(F.coalesce(digest, F.lit(0)))).first()[0]

    def with_matches(self, links: DataFrame, link_col: str = "link") -> DataFrame:
        """Add ``matches``: each matching rule's ``(priority, produto)``, in ascending order."""
        if self._compiled:
            return with_columns_no_pushdown(
                links, matches=self._compiled.matches(F.col(link_col))
            )
        matched_links = _join_rules(
            links.select(link_col).distinct(), link_col, self.rules
        )
        matches = F.coalesce("matches", F.array().cast(_MATCHES))
        return join_lookup(links, matched_links, [link_col], "left").withColumn(
            "matches", matches
        )

    def label_links(
        self, links: DataFrame, default: str | None = OTHER_PRODUCT
    ) -> DataFrame:
        """Add ``produto`` to rows whose links are mostly unique.

        Unmatched links get ``default``, or are dropped if it is None.
        """
        produto = _first_matching_product(F.col("matches"), default)
        labelled = (
            self.with_matches(links).withColumn("produto", produto).drop("matches")
        )
        return labelled.where(F.col("produto").isNotNull())

    def label(self, df: DataFrame, default: str | None = OTHER_PRODUCT) -> DataFrame:
        """Like ``label_links``, for repeated links: each distinct link is matched only once."""
        links = self.with_matches(df.groupBy("link").agg(F.count("*").alias("_rows")))
        products = links.withColumn(
            "produto", _first_matching_product(F.col("matches"), default)
        ).drop("matches")
        labelled = join_lookup(df, products, ["link"], counted_in="_rows").drop("_rows")
        return labelled.where(F.col("produto").isNotNull())

    def label_series(
        self, series: Series, default: str | None = OTHER_PRODUCT
    ) -> DataFrame:
        """Like ``label``, for a series of links.

        With compiled rules, only the first row of each slice is matched, which avoids a join.
        """
        if not self._compiled:
            return self.label(series.rows, default)
        window = series.slice_window
        produto = _first_matching_product(
            self._compiled.matches(F.col("link")), default
        )
        return (
            series.rows.withColumn("_first", F.row_number().over(window) == 1)
            .withColumn("produto", F.when(F.col("_first"), produto))
            .withColumn("produto", F.first("produto").over(window))
            .where(F.col("produto").isNotNull())
            .drop("_first")
        )


def _first_matching_product(matches: Column, default: str | None) -> Column:
    return F.coalesce(F.get(matches, 0)["produto"], F.lit(default))


class _CompiledRules:
    """A matcher that finds all patterns in one pass over a link.

    A trie-based regex captures the longest pattern starting at each position. A literal map then
    looks up the rules for that pattern and its prefixes.
    """

    def __init__(self, rules: Sequence[Row]):
        self.fingerprint = sha256(json.dumps(sorted(rules)).encode()).hexdigest()[:16]
        by_pattern = defaultdict(list)
        for rule in rules:
            by_pattern[rule.pattern].append(
                {"priority": rule.priority, "produto": rule.produto}
            )
        patterns = sorted(by_pattern)
        self._regex = (
            f"(?={_build_guard_regex(patterns)})(?=({_build_trie_regex(patterns)}))"
        )

        def get_prefix_rules(pattern: str) -> list[dict]:
            prefixes = accumulate(pattern, initial="")
            return [rule for prefix in prefixes for rule in by_pattern.get(prefix, ())]

        self._rules_json = json.dumps(
            {pattern: get_prefix_rules(pattern) for pattern in patterns}
        )

    def matches(self, link: Column) -> Column:
        rule_map = F.from_json(F.lit(self._rules_json), f"map<string, {_MATCHES}>")
        patterns = F.array_distinct(F.regexp_extract_all(link, F.lit(self._regex), 1))
        rules = F.flatten(
            F.transform(patterns, lambda pattern: F.element_at(rule_map, pattern))
        )
        return F.sort_array(F.array_distinct(rules))


def _build_guard_regex(patterns: Sequence[str]) -> str:
    """Build a cheap prefilter on leading characters, so most positions skip the trie traversal."""
    chars_by_position = list(zip(*patterns))[:_GUARD_WIDTH]
    return "".join(
        f"[{re.escape(''.join(sorted(set(chars))))}]" for chars in chars_by_position
    )


def _build_trie_regex(patterns: Sequence[str]) -> str:
    """Build a longest-match regex for ``patterns``, which must be sorted and distinct."""
    prefix = commonprefix(patterns)
    suffixes = [pattern[len(prefix) :] for pattern in patterns]
    by_first_char = groupby(filter(None, suffixes), key=lambda suffix: suffix[0])
    branches = [_build_trie_regex(list(group)) for _, group in by_first_char]
    if not branches:
        return re.escape(prefix)
    return f"{re.escape(prefix)}(?:{'|'.join(branches)}){'?' if '' in suffixes else ''}"


def _pieces(text_col: str, width: Column) -> Column:
    """Return the distinct character n-grams of length ``width`` in ``text_col``."""
    ngram_regex = F.format_string("(?s)(?=(.{%d}))", width)
    return F.array_distinct(F.regexp_extract_all(text_col, ngram_regex, 1))


def _join_rules(links: DataFrame, link_col: str, rules: DataFrame) -> DataFrame:
    """Match links to rules with an equi-join, using each pattern's rarest n-gram as the join key."""
    width = F.least(F.length("pattern"), F.lit(_ANCHOR_WIDTH))
    rule_ngrams = rules.withColumn("piece", F.explode(_pieces("pattern", width)))
    keyed_rules = (
        join_lookup(rule_ngrams, rule_ngrams.groupBy("piece").count(), ["piece"])
        .groupBy("priority", "pattern", "produto")
        .agg(F.min_by("piece", F.struct("count", "piece")).alias("piece"))
    )
    keyed_rules, metrics = materialize_with_metrics(
        keyed_rules, widths=F.collect_set(F.length("piece"))
    )
    widths = metrics["widths"] or [_ANCHOR_WIDTH]
    link_ngrams = F.concat(*(_pieces(link_col, F.lit(width)) for width in widths))
    return (
        links.withColumn("piece", F.explode(link_ngrams))
        .join(keyed_rules, "piece")
        .where(link_contains(link_col, F.col("pattern")))
        .groupBy(link_col)
        .agg(
            F.sort_array(F.collect_list(F.struct("priority", "produto"))).alias(
                "matches"
            )
        )
    )
