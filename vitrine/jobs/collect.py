"""Incrementally extract prices from captured pages into a lake."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vitrine.functions.links import strip_fragment
from vitrine.operators.extract import collect_prices
from vitrine.operators.lookup import Lookup, join_lookup, total_bytes
from vitrine.schemas import LONG, TEXT, schema_of
from vitrine.shops import Shop
from vitrine.sources.lake import CsvLake
from vitrine.sources.scratch import materialize, scratch_scope
from vitrine.sources.tables import Table

_LABEL_PATTERN = re.compile(r"captures-(-?\d+)(?:-watched-(\d+))?")
_NO_CAPTURE = -(2**63)
# For each address, the run that wrote the row processed capture ids in (resumed_at, covered_to].
_COVERAGE_SCHEMA = schema_of(address=TEXT, resumed_at=LONG, covered_to=LONG)


@dataclass(frozen=True)
class _CollectionCheckpoint:
    """A lake's capture id high-water marks: a global one, plus per-address ones that may be ahead.

    Each append's commit label records its last capture id and its coverage table version. A version
    only takes effect once a label references it, so a run commits atomically.
    """

    all_to: int
    any_to: int
    coverage: Table
    version: int

    @classmethod
    def of(cls, lake: CsvLake) -> Self:
        label_matches = filter(
            None,
            (
                _LABEL_PATTERN.fullmatch(commit.label)
                for commit in lake.folder.commits()
            ),
        )
        runs = [(int(match[1]), int(match[2] or 0)) for match in label_matches]
        return cls(
            all_to=max(
                (last_id for last_id, version in runs if not version),
                default=_NO_CAPTURE,
            ),
            any_to=max((last_id for last_id, _ in runs), default=_NO_CAPTURE),
            coverage=Table(
                lake.spark, f"{lake.folder.path}/_coverage", _COVERAGE_SCHEMA
            ),
            version=max((version for _, version in runs), default=0),
        )

    @property
    def addresses(self) -> DataFrame:
        return self.coverage.read(as_of=self.version).drop("resumed_at")


@scratch_scope()
def collect_to_lake(
    pages: DataFrame,
    lake: CsvLake,
    shops: Sequence[Shop],
    watchlist: DataFrame | None = None,
) -> None:
    """Append an observation for every unprocessed capture that contains a price.

    Capture ids must increase in arrival order. An address added or re-added to the watchlist is
    backfilled with the captures it missed; no other old pages are parsed. Lines are written in
    capture order, so deduplication at load time keeps the first capture for each key.
    """
    lake.create_if_absent()
    checkpoint = _CollectionCheckpoint.of(lake)
    latest = (
        _filter_captures_after(pages, checkpoint.any_to)
        .select("capture_id")
        .orderBy(F.desc("capture_id"))
        .first()
    )
    last_id = latest.capture_id if latest else checkpoint.any_to
    if last_id <= checkpoint.all_to:
        return
    if watchlist is None:
        observations = _get_pending_for_all_addresses(pages, shops, checkpoint)
        label = f"captures-{last_id}"
    elif pending := _get_pending_for_watchlist(
        pages, shops, watchlist, checkpoint, last_id
    ):
        observations = pending[0]
        label = f"captures-{last_id}-watched-{pending[1]}"
    else:
        return
    lake.append(materialize(observations).orderBy("capture_id"), label)


def _filter_captures_after(pages: DataFrame, capture_id: int) -> DataFrame:
    return pages.where(F.col("capture_id") > capture_id)


def _get_pending_for_all_addresses(
    pages: DataFrame, shops: Sequence[Shop], checkpoint: _CollectionCheckpoint
) -> DataFrame:
    observations = collect_prices(
        _filter_captures_after(pages, checkpoint.all_to), shops
    )
    if checkpoint.all_to == checkpoint.any_to:
        return observations
    with_address = observations.withColumn("address", strip_fragment("link"))
    with_coverage = join_lookup(with_address, checkpoint.addresses, ["address"], "left")
    return with_coverage.where(
        F.isnull("covered_to") | (F.col("capture_id") > F.col("covered_to"))
    )


def _get_pending_for_watchlist(
    pages: DataFrame,
    shops: Sequence[Shop],
    watchlist: DataFrame,
    checkpoint: _CollectionCheckpoint,
    last_id: int,
) -> tuple[DataFrame, int] | None:
    """Update the coverage table and return ``(observations, version)``, or None if nothing is pending."""
    watched_addresses = watchlist.select(
        strip_fragment("url").alias("address"), F.lit(last_id).alias("goal")
    )
    resumed_at = F.greatest("covered_to", F.lit(checkpoint.all_to))
    coverage = (
        watched_addresses.distinct()
        .join(checkpoint.addresses, "address", "full")
        .withColumns(
            {"resumed_at": resumed_at, "covered_to": F.greatest(resumed_at, "goal")}
        )
    )
    is_pending = F.col("resumed_at") < F.col("covered_to")
    if last_id == checkpoint.any_to and coverage.where(is_pending).isEmpty():
        return None
    metrics = Observation()
    min_resume_id = F.min(F.when(is_pending, F.col("resumed_at"))).alias("earliest")
    commit = checkpoint.coverage.replace(
        coverage.observe(metrics, min_resume_id, total_bytes(coverage).alias("bytes"))
    )
    pending_lookup = Lookup(
        checkpoint.coverage.rows_of(commit).where(is_pending), metrics.get["bytes"]
    )

    def filter_pending(
        df: DataFrame, url_col: str, address_lookup: Lookup
    ) -> DataFrame:
        with_coverage = address_lookup.join(
            df.withColumn("address", strip_fragment(url_col)), ["address"]
        )
        return with_coverage.where(F.col("capture_id") > F.col("resumed_at")).select(
            df.columns
        )

    prices = collect_prices(_filter_captures_after(pages, checkpoint.any_to), shops)
    # A large lookup join scans its input twice, so materialize it to avoid parsing every page again.
    observations = filter_pending(
        prices if pending_lookup.is_small else materialize(prices),
        "link",
        pending_lookup,
    )
    if (
        min_resume_id := metrics.get["earliest"]
    ) is not None and min_resume_id < checkpoint.any_to:
        backfill_lookup = Lookup.store(
            pending_lookup.table.where(F.col("resumed_at") < checkpoint.any_to)
        )
        old_pages = _filter_captures_after(pages, min_resume_id).where(
            F.col("capture_id") <= checkpoint.any_to
        )
        observations = observations.union(
            collect_prices(filter_pending(old_pages, "url", backfill_lookup), shops)
        )
    return observations, commit.number
