"""Daily, weekly and monthly price reports. Rows are aggregated by period before further processing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.columns import alias_columns
from vitrine.functions.folds import (
    build_merge_exprs,
    build_agg_exprs,
    mart_statistics,
    report_statistics,
    price_totals,
)
from vitrine.functions.links import site_or_unknown
from vitrine.functions.prices import cents_to_amount
from vitrine.functions.stamps import (
    seconds_to_date,
    seconds_to_epoch_day,
    seconds_to_month_start,
    seconds_to_week_start,
)
from vitrine.operators.catalog import Catalog
from vitrine.operators.observations import (
    TIME_ORDER,
    closing_prices,
    latest_value,
    timed_prices,
)

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def compute_daily_bars(observations: DataFrame) -> DataFrame:
    """Compute the open, low, mean, high and close price per link and observed date."""
    daily_df = (
        timed_prices(observations)
        .groupBy("link", seconds_to_date("second").alias("price_date"))
        .agg(
            cents_to_amount(F.min_by("cents", F.struct(*TIME_ORDER))).alias(
                "open_price"
            ),
            cents_to_amount(latest_value("cents")).alias("close_price"),
            *build_agg_exprs(price_totals()),
        )
    )
    return daily_df.select(
        "link",
        "price_date",
        "open_price",
        *alias_columns(report_statistics()),
        "close_price",
        "n_obs",
    )


def forward_fill_daily_prices(observations: DataFrame) -> DataFrame:
    """Return each link's daily close from its first to its last date, forward-filling gaps."""
    day = F.col("day")
    next_day = F.lead(day).over(Window.partitionBy("link").orderBy(day))
    return (
        timed_prices(observations)
        .groupBy("link", seconds_to_epoch_day("second").alias("day"))
        .agg(latest_value(F.struct("id", "cents")).alias("close"))
        .withColumn("gap", F.coalesce(next_day - day - 1, F.lit(0)))
        .withColumn("age_days", F.explode(F.sequence(F.lit(0), "gap")))
        .select(
            "link",
            F.date_from_unix_date(day + F.col("age_days")).alias("price_date"),
            cents_to_amount("close.cents").alias("price"),
            F.col("close.id").alias("source_id"),
            "age_days",
        )
    )


def compute_weekly_closes(observations: DataFrame) -> DataFrame:
    """Compute each link's weekly close, with the previous week's close, if any, in ``week_before``."""
    weekly_df = closing_prices(
        timed_prices(observations), seconds_to_week_start("second").alias("week_start")
    )
    window = Window.partitionBy("link").orderBy("week_start")
    is_consecutive = F.datediff("week_start", F.lag("week_start").over(window)) == 7
    return weekly_df.withColumn(
        "week_before", F.when(is_consecutive, F.lag("cents").over(window))
    )


def find_top_weekly_drops(observations: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` largest percentage price drops per week.

    Drops of more than 50% are treated as misread prices and excluded.
    """
    close = F.col("cents")
    previous_close = F.col("week_before")
    # Use enough decimal places that distinct price ratios never tie.
    ratio = close.cast("decimal(24,12)") / previous_close.cast("decimal(12,0)")
    rank = F.row_number().over(Window.partitionBy("week_start").orderBy(ratio, "link"))
    return (
        compute_weekly_closes(observations)
        .where((close < previous_close) & (2 * close >= previous_close))
        .withColumn("place", rank)
        .where(F.col("place") <= top_n)
        .select(
            "week_start",
            "place",
            "link",
            cents_to_amount(previous_close).alias("previous_close"),
            cents_to_amount(close).alias("close_price"),
            (100 * (previous_close - close) / previous_close).alias("drop_pct"),
        )
    )


def build_monthly_cube(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Build a cube of price statistics by shop, product and month. Rolled-up dimensions are null."""
    dimensions = ["site", "produto", "month_start"]
    link_monthly_df = (
        timed_prices(catalog.label(observations))
        .withColumns(
            {"site": site_or_unknown(), "month_start": seconds_to_month_start("second")}
        )
        .groupBy("link", *dimensions)
        .agg(*build_agg_exprs(price_totals()))
    )
    return (
        link_monthly_df.cube(*dimensions)
        .agg(
            *build_merge_exprs(price_totals()),
            F.count_distinct("link").alias("n_links"),
        )
        .select(*dimensions, "n_obs", "n_links", *alias_columns(mart_statistics()))
    )


def compute_monthly_quantiles(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Estimate the p10, p50 and p90 price per product and month using mergeable sketches."""
    percentiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    quantiles = F.percentile_approx(
        "cents", list(percentiles.values()), _QUANTILE_ACCURACY
    )
    return (
        timed_prices(catalog.label(observations))
        .groupBy("produto", seconds_to_month_start("second").alias("month_start"))
        .agg(F.count("*").alias("n_obs"), quantiles.alias("quantiles"))
        .withColumns(
            {
                name: cents_to_amount(F.get("quantiles", i))
                for i, name in enumerate(percentiles)
            }
        )
        .drop("quantiles")
    )
