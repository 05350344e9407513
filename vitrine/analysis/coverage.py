"""Coverage, extraction quality and crawl volume metrics for the collectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from vitrine.functions.columns import empty_to_null
from vitrine.functions.links import strip_fragment, site_or_unknown
from vitrine.functions.prices import strip_thousands
from vitrine.functions.stamps import DAY, seconds_to_epoch_day, seconds_to_timestamp_ntz
from vitrine.operators.extract import extract_fields, read_block_price, read_prices
from vitrine.operators.observations import timed
from vitrine.operators.series import Series, find_value_runs
from vitrine.shops import (
    BROWSER_SHOPS,
    CRAWLER_SHOPS,
    MAIN_PRICE_BLOCK,
    SHOPS,
    SOLD_OUT_TEXT,
    STOCK_CSS_CLASSES,
    Shop,
)
from vitrine.sources.scratch import materialize

# HyperLogLog sketches with 2^14 buckets estimate distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_watchlist_coverage(
    watchlist: DataFrame, pages: DataFrame, observations: DataFrame
) -> DataFrame:
    """Summarize captures and stored observations for each watchlist URL, ignoring fragments."""

    def group_by_address(df: DataFrame, url_col: str) -> GroupedData:
        return df.groupBy(strip_fragment(url_col).alias("address"))

    entry_counts = group_by_address(watchlist, "url").agg(
        F.count("*").alias("n_entries")
    )
    capture_stats = group_by_address(pages, "url").agg(
        F.count("*").alias("n_captures"), F.max("fetched_at").alias("last_fetched_at")
    )
    observation_stats = group_by_address(observations, "link").agg(
        F.count("*").alias("n_obs"), F.max("id").alias("last_id")
    )
    joined = entry_counts.join(capture_stats, "address", "left").join(
        observation_stats, "address", "left"
    )
    return joined.fillna(0, ["n_captures", "n_obs"])


def compute_daily_extraction_yield(
    pages: DataFrame, shops: Sequence[Shop] = SHOPS
) -> DataFrame:
    """Count successful price extractions and each type of failure, per shop and day."""
    outcomes = ["no_html", "no_price", "bad_price", "priced"]
    outcome = (
        F.when(empty_to_null("html").isNull(), "no_html")
        .when(empty_to_null("whole").isNull(), "no_price")
        .when(~strip_thousands("whole").rlike(r"\A[0-9]{1,9}\z"), "bad_price")
        .otherwise("priced")
    )
    outcome_counts = {name: F.count_if(F.col("outcome") == name) for name in outcomes}
    return (
        read_prices(pages, shops)
        .withColumns({"outcome": outcome, "site": site_or_unknown()})
        .groupBy("site", F.col("fetched_at").cast("date").alias("fetch_date"))
        .agg(
            *(count.alias(f"n_{name}") for name, count in outcome_counts.items()),
            (outcome_counts["priced"] / F.count("*")).alias("priced_share"),
        )
    )


def compare_extracted_prices(pages: DataFrame) -> DataFrame:
    """Return both collectors' raw prices and the main price per timestamped capture of a known shop.

    A mismatch means a collector extracted an instalment or a strikethrough price.
    """
    extracted = pages.where(F.isnotnull("fetched_at"))
    for price_col, shops in (
        ("crawler_valor", CRAWLER_SHOPS),
        ("browser_valor", BROWSER_SHOPS),
    ):
        extracted = read_prices(extracted, shops).withColumnRenamed("valor", price_col)
    return read_block_price(
        extracted.where(F.isnotnull("site")), MAIN_PRICE_BLOCK
    ).select(
        "capture_id",
        "site",
        "crawler_valor",
        "browser_valor",
        F.col("amount").alias("main_valor"),
    )


def find_sold_out_periods(pages: DataFrame) -> DataFrame:
    """Find each listing's runs of consecutive sold-out captures and when it was back in stock."""
    stock_fields = extract_fields(
        pages.where(F.isnotnull("fetched_at")), {"stock": STOCK_CSS_CLASSES}
    )
    stock_statuses = materialize(
        stock_fields.where(F.isnotnull("stock")).select(
            "capture_id",
            "url",
            "fetched_at",
            (F.col("stock") == SOLD_OUT_TEXT).alias("sold_out"),
        )
    )
    series = Series.over(stock_statuses, ["url"], ["fetched_at", "capture_id"])
    return (
        find_value_runs(series, "sold_out", "fetched_at")
        .where("sold_out")
        .select(
            F.col("capture_id").alias("first_capture_id"),
            "url",
            F.col("fetched_at").alias("sold_out_at"),
            F.col("last_time").alias("last_seen_at"),
            F.col("next_time").alias("back_at"),
            F.col("n_rows").alias("n_captures"),
        )
    )


def find_observation_gaps(
    observations: DataFrame, gap_threshold: int = 3 * DAY
) -> DataFrame:
    """Find gaps in each link's observations. A gap is open-ended if observations never resumed.

    A gap must exceed ``gap_threshold`` seconds, so none fits inside a time bucket of that width.
    Only each bucket's first and last timestamps matter, and a link has few buckets regardless of
    its row count.
    """
    timed_observations = timed(observations)
    time_buckets = timed_observations.groupBy(
        "link", F.floor(F.col("second") / gap_threshold)
    ).agg(F.min("second").alias("first"), F.max("second").alias("last"))
    resumed_at = F.lead("first").over(Window.partitionBy("link").orderBy("first"))
    latest_time = timed_observations.select(F.max("second")).scalar()
    return (
        time_buckets.withColumn("resumed", resumed_at)
        .select(
            "link",
            seconds_to_timestamp_ntz("last").alias("gap_from"),
            seconds_to_timestamp_ntz("resumed").alias("gap_to"),
            (F.coalesce("resumed", latest_time) - F.col("last")).alias("gap_seconds"),
        )
        .where(F.col("gap_seconds") > gap_threshold)
    )


def estimate_active_links(observations: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate the distinct links per shop and date over a rolling window of ``window_days`` days."""
    daily_sketches = (
        timed(observations)
        .groupBy(
            site_or_unknown().alias("site"), seconds_to_epoch_day("second").alias("day")
        )
        .agg(
            F.count("*").alias("n_obs"),
            F.hll_sketch_agg(F.xxhash64("link"), _SKETCH_BITS).alias("links"),
        )
    )
    rolling_window = (
        Window.partitionBy("site").orderBy("day").rangeBetween(1 - window_days, 0)
    )
    return daily_sketches.select(
        "site",
        F.date_from_unix_date("day").alias("obs_date"),
        "n_obs",
        F.hll_sketch_estimate(F.hll_union_agg("links").over(rolling_window)).alias(
            "active_links"
        ),
    )


def find_heavy_hitter_links(
    observations: DataFrame, share_denominator: int = 1_000
) -> DataFrame:
    """Find links that account for at least ``1 / share_denominator`` of all rows. Counts are exact."""
    return (
        observations.groupBy("link")
        .agg(F.count("*").alias("est_rows"))
        .withColumn("total_rows", observations.select(F.count("*")).scalar())
        .where(F.col("est_rows") * share_denominator >= F.col("total_rows"))
    )
