"""Price changes between consecutive observations of a listing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.folds import max_aggregate, min_aggregate
from vitrine.functions.links import site_or_unknown
from vitrine.functions.prices import cents_to_amount
from vitrine.functions.stamps import (
    DAY,
    HOUR,
    seconds_to_date,
    date_to_epoch_seconds,
    seconds_to_month_start,
    seconds_to_timestamp_ntz,
)
from vitrine.operators.observations import observed_price, price_series
from vitrine.operators.series import (
    before,
    lead_measure,
    lag_measure,
    running,
    find_value_runs,
)
from vitrine.schemas import DOUBLE, LONG, TEXT, TIMESTAMP_NTZ, schema_of

PRICE_INTERVAL_SCHEMA = schema_of(
    first_id=LONG,
    link=TEXT,
    price=DOUBLE,
    valid_from=TIMESTAMP_NTZ,
    valid_to=TIMESTAMP_NTZ,
    last_seen_at=TIMESTAMP_NTZ,
    n_obs=LONG,
)


def find_price_changes(observations: DataFrame) -> DataFrame:
    """Find observations whose price differs from the previous one, with the percentage change."""
    series = price_series(observations).scan(
        was=lag_measure("cents"), since=lag_measure("second")
    )
    return series.rows.where(F.col("cents") != F.col("was")).select(
        "id",
        "link",
        *observed_price(),
        cents_to_amount("was").alias("previous_price"),
        (F.col("second") - F.col("since")).alias("seconds_since"),
        (100 * (F.col("cents") - F.col("was")) / F.col("was")).alias("change_pct"),
    )


def find_record_lows(observations: DataFrame) -> DataFrame:
    """Find observations that set a new low for their link, with the time since the previous low."""
    series = price_series(observations).scan(
        record=before(min_aggregate(F.struct("cents", "second")))
    )
    return series.rows.where(F.col("cents") < F.col("record.cents")).select(
        "id",
        "link",
        *observed_price(),
        cents_to_amount("record.cents").alias("previous_low"),
        (F.col("second") - F.col("record.second")).alias("record_seconds"),
    )


def build_price_intervals(observations: DataFrame) -> DataFrame:
    """Build one validity interval per constant-price run. Each link's last one is open-ended."""
    return find_value_runs(price_series(observations), "cents", "second").select(
        F.col("id").alias("first_id"),
        "link",
        cents_to_amount("cents").alias("price"),
        seconds_to_timestamp_ntz("second").alias("valid_from"),
        seconds_to_timestamp_ntz("next_time").alias("valid_to"),
        seconds_to_timestamp_ntz("last_time").alias("last_seen_at"),
        F.col("n_rows").alias("n_obs"),
    )


def compute_volatility(observations: DataFrame) -> DataFrame:
    """Compute per-link rise and cut counts, standard deviation of log returns and max drawdown."""
    series = price_series(observations).scan(
        was=lag_measure("cents"), peak=running(max_aggregate("cents"))
    )
    cents = F.col("cents")
    previous_cents = F.col("was")
    return series.rows.groupBy("link").agg(
        F.count("*").alias("n_obs"),
        F.count_if(cents > previous_cents).alias("n_rises"),
        F.count_if(cents < previous_cents).alias("n_cuts"),
        F.stddev_samp(F.ln(cents / previous_cents)).alias("volatility"),
        F.max(1 - cents / F.col("peak")).alias("max_drawdown"),
    )


def compute_weekday_pattern(observations: DataFrame) -> DataFrame:
    """Compute the mean relative price and the cut and rise counts per shop, weekday and hour.

    Each price is taken relative to its link's mean price.
    """
    group_cols = ["site", "weekday_no", "hour_no"]
    prices = price_series(observations, "site").scan(was=lag_measure("cents")).rows
    hourly_link_stats = prices.groupBy(
        "link",
        site_or_unknown().alias("site"),
        (F.weekday(seconds_to_date("second")) + 1).alias("weekday_no"),
        (F.pmod("second", F.lit(DAY)) / HOUR).cast("int").alias("hour_no"),
    ).agg(
        F.count("*").alias("n"),
        F.sum("cents").alias("total"),
        F.count_if(F.col("cents") < F.col("was")).alias("cuts"),
        F.count_if(F.col("cents") > F.col("was")).alias("rises"),
    )
    # Window partitions stay small: after aggregation, a link has only one row per hour of the week.
    link_window = Window.partitionBy("link")
    link_mean = F.sum("total").over(link_window) / F.sum("n").over(link_window)
    return (
        hourly_link_stats.withColumn("relative", F.col("total") / link_mean)
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n_obs"),
            (F.sum("relative") / F.sum("n")).alias("mean_relative_price"),
            F.sum("cuts").alias("n_cuts"),
            F.sum("rises").alias("n_rises"),
        )
    )


def compute_time_weighted_means(observations: DataFrame) -> DataFrame:
    """Compute each link's monthly mean price, weighted by how long each price was in effect."""
    start, end = F.col("second"), F.col("until")
    intervals = (
        price_series(observations)
        .scan(until=lead_measure("second"))
        .rows.where(end > start)
    )
    first_month = seconds_to_month_start(start)
    last_month = seconds_to_month_start(end - 1)
    max_month_offset = (
        12 * (F.year(last_month) - F.year(first_month))
        + F.month(last_month)
        - F.month(first_month)
    )
    month_start = date_to_epoch_seconds("month_start")
    next_month_start = date_to_epoch_seconds(F.add_months("month_start", 1))
    return (
        intervals.withColumn(
            "month_no", F.explode(F.sequence(F.lit(0), max_month_offset))
        )
        .withColumn("month_start", F.add_months(first_month, F.col("month_no")))
        .withColumn(
            "held", F.least(end, next_month_start) - F.greatest(start, month_start)
        )
        .groupBy("link", "month_start")
        .agg(
            F.sum("held").alias("held_seconds"),
            cents_to_amount(
                F.sum(F.col("held") * F.col("cents")) / F.sum("held")
            ).alias("weighted_price"),
        )
    )
