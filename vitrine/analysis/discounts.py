"""Promotion detection and validation of discounts against price history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.folds import min_aggregate, total
from vitrine.functions.prices import (
    at_most_percent,
    valid_price_to_cents,
    cents_to_amount,
)
from vitrine.functions.stamps import (
    WEEK,
    date_to_epoch_day,
    seconds_to_epoch_day,
    seconds_to_timestamp_ntz,
)
from vitrine.operators.extract import dated_block_prices
from vitrine.operators.lookup import join_lookup
from vitrine.operators.medians import histogram, median_to_price, medians
from vitrine.operators.observations import price_series, timed_prices
from vitrine.operators.series import Series, over_group, running, find_value_runs
from vitrine.shops import FORMER_PRICE_BLOCK
from vitrine.sources.scratch import materialize, materialize_with_metrics

# A price counts as a discount when it is at most this percentage of the reference price.
_DISCOUNTED_PRICE_PERCENT = 95


def find_promotions(observations: DataFrame, max_duration: int = WEEK) -> DataFrame:
    """Find price runs that are discounted relative to both the previous and the next price.

    Runs longer than ``max_duration`` seconds are excluded.
    """
    promotions = find_value_runs(price_series(observations), "cents", "second").where(
        at_most_percent("cents", _DISCOUNTED_PRICE_PERCENT, of="previous_value")
        & at_most_percent("cents", _DISCOUNTED_PRICE_PERCENT, of="next_value")
        & (F.col("next_time") - F.col("second") <= max_duration)
    )
    return promotions.select(
        F.col("id").alias("first_id"),
        "link",
        seconds_to_timestamp_ntz("second").alias("started_at"),
        seconds_to_timestamp_ntz("next_time").alias("ended_at"),
        cents_to_amount("previous_value").alias("price_before"),
        cents_to_amount("cents").alias("price"),
        cents_to_amount("next_value").alias("price_after"),
    )


def classify_sale_day_discounts(
    observations: DataFrame,
    sale_day: date,
    run_up_days: int = 14,
    lookback_days: int = 60,
) -> DataFrame:
    """Classify the discount of each link's lowest price on ``sale_day``.

    The verdict is ``real`` if the price is discounted relative to the median before the run-up
    period, ``inflated`` if only relative to the run-up median, and ``none`` otherwise.
    """
    days_before_sale = date_to_epoch_day(sale_day) - seconds_to_epoch_day("second")
    period = F.when(days_before_sale == 0, "sale").when(
        days_before_sale <= run_up_days, "run_up"
    )
    is_in_lookback = F.col("data").between(
        str(sale_day - timedelta(lookback_days)), str(sale_day)
    )
    prices = timed_prices(observations.where(is_in_lookback))
    prices = prices.withColumn("period", period.otherwise("usual"))
    period_price = F.when(F.col("period") == "sale", F.col("low")).otherwise(
        F.col("twice_median")
    )
    link_prices = (
        medians(
            histogram(prices, ["link", "period"], "cents"), low=min_aggregate("cents")
        )
        .groupBy("link")
        .pivot("period", ["usual", "run_up", "sale"])
        .agg(F.max(period_price))
        .dropna()
    )
    twice_sale_price = 2 * F.col("sale")
    return link_prices.select(
        "link",
        median_to_price("usual").alias("usual_price"),
        median_to_price("run_up").alias("run_up_price"),
        cents_to_amount("sale").alias("sale_price"),
        F.when(
            at_most_percent(twice_sale_price, _DISCOUNTED_PRICE_PERCENT, of="usual"),
            "real",
        )
        .when(
            at_most_percent(twice_sale_price, _DISCOUNTED_PRICE_PERCENT, of="run_up"),
            "inflated",
        )
        .otherwise("none")
        .alias("verdict"),
    )


def audit_former_prices(
    pages: DataFrame, observations: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """For each strikethrough price, count the link's prices at or above it in the preceding days.

    Joining claims to prices would pair every claim of a frequently polled link with all its rows.
    Instead, each claim is unioned with every preceding day's prices and ranked among them.
    """
    claim_key = ["link", "claim_day", "cents"]
    fetch_date = F.col("fetched_at").cast("date")
    claims, metrics = materialize_with_metrics(
        dated_block_prices(pages, FORMER_PRICE_BLOCK).select(
            "capture_id",
            F.col("url").alias("link"),
            F.unix_date(fetch_date).alias("claim_day"),
            valid_price_to_cents("amount").alias("cents"),
        ),
        since=F.date_from_unix_date(F.min("claim_day") - lookback_days).cast("string"),
    )
    price_counts = (
        timed_prices(observations.where(F.col("data") >= metrics["since"]))
        .groupBy("link", seconds_to_epoch_day("second").alias("day"), "cents")
        .agg(F.count("*").alias("n"))
    )
    preceding_days = F.explode(
        F.sequence(F.col("claim_day") - lookback_days, F.col("claim_day") - 1)
    )
    probes = (
        claims.select(claim_key)
        .distinct()
        .withColumns({"day": preceding_days, "n": F.lit(0)})
    )
    prices_and_probes = materialize(
        price_counts.unionByName(probes, allowMissingColumns=True)
    )
    ranked = Series.over(
        prices_and_probes, ["link", "day"], ["cents", "n", "claim_day"]
    ).scan(
        n_below=running(total("n")),
        n_day=over_group(total("n")),
        low=over_group(min_aggregate(F.when(F.col("n") > 0, F.col("cents")))),
    )
    claim_stats = (
        ranked.rows.where(F.isnotnull("claim_day"))
        .groupBy(*claim_key)
        .agg(
            F.sum("n_day").alias("n_obs"),
            F.sum(F.col("n_day") - F.col("n_below")).alias("n_at_claim"),
            cents_to_amount(F.min("low")).alias("low_price"),
        )
    )
    return join_lookup(claims, claim_stats, claim_key).select(
        "capture_id",
        cents_to_amount("cents").alias("claimed_price"),
        "n_obs",
        "n_at_claim",
        "low_price",
    )
