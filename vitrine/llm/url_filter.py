"""Allow or block pages using glob rules on their URLs, without a shuffle."""

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.arrays import bounded_slices
from vitrine.llm.batches import apply_in_passes, sanitize_text, with_arrow_columns
from vitrine.llm.globs import MAX_STATES, GlobAutomaton, escape

Verdict = Literal["allow", "block"]
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A rule that applies to URLs whose concatenated host and path match any of ``globs``."""

    name: str
    verdict: Verdict
    globs: tuple[str, ...]


def site_rules(sites: Iterable[tuple[Verdict, str, str]]) -> list[UrlRule]:
    """Build a rule per ``(verdict, host, path)`` matching that path prefix on a host or subdomain.

    Rules are sorted longest first, so the most specific takes precedence. Ties favour ``block``.
    """
    rules = []
    for verdict, host, path in sites:
        glob = f"{escape(host + path)}**" if path else escape(host)
        globs = [glob] if path else [glob, f"{glob}/**"]
        rules.append(
            UrlRule(host + path, verdict, (*globs, *(f"*.{glob}" for glob in globs)))
        )
    return sorted(rules, key=lambda rule: (-len(rule.name), rule.verdict != "block"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path that follow the first ``://``.

    The query string and fragment are excluded.
    """
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: Verdict = "allow",
    max_states: int = MAX_STATES,
) -> DataFrame:
    """Classify each ``url`` by the first matching rule, evaluating all ``rules`` at once.

    Every row is returned, including duplicates, with ``host``, ``path``, ``rule`` and ``verdict``
    added or replaced. If no rule matches, ``rule`` is null and the verdict is ``default``. A URL
    that is null or has no ``://`` gets an empty host and path. URLs are never truncated, and empty
    input produces empty output.

    The automaton is sent to every task, so it is limited to ``max_states`` pattern bytes. Longer
    rule lists are split across several automata, each costing one more pass over the pages.
    """
    host, path = host_and_path(sanitize_text("url"))
    null_string = F.lit(None).cast("string")
    rows = pages.withColumns(
        {"host": host, "path": path, "rule": null_string, "verdict": null_string}
    )
    sizes = np.array(
        [sum(len(glob.encode()) + 1 for glob in rule.globs) for rule in rules], int
    )
    passes = (
        partial(_apply_rules, rules[chunk])
        for chunk in bounded_slices(sizes, max_states)
    )
    return apply_in_passes(rows, passes).withColumn(
        "verdict", F.coalesce("verdict", F.lit(default))
    )


def _apply_rules(rules: Sequence[UrlRule], rows: DataFrame) -> DataFrame:
    """Fill in ``rule`` and ``verdict`` for rows that no earlier pass matched."""
    globs = [(glob, rule) for rule in rules for glob in rule.globs]
    automaton = GlobAutomaton([glob for glob, _ in globs])
    names = pa.array([rule.name for _, rule in globs], pa.string())
    verdicts = pa.array([rule.verdict for _, rule in globs], pa.string())

    def classify_batch(urls: pa.Array, *existing: pa.Array) -> list[pa.Array]:
        matches = automaton.first_match(urls)
        matches = pa.array(matches, mask=matches < 0)
        return [
            pc.coalesce(old, new.take(matches))
            for old, new in zip(existing, (names, verdicts))
        ]

    inputs = F.concat("host", "path"), F.col("rule"), F.col("verdict")
    return with_arrow_columns(
        rows, "rule string, verdict string", classify_batch, *inputs
    )
