"""Forecast each listing's daily closing price.

Shop prices stay flat for weeks, apart from short promotions and occasional extraction errors. The
forecast is therefore the latest close within a tolerance of the median of recent closes. The
median's window size and the tolerance are selected by backtesting on earlier periods.
"""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import with_columns_no_pushdown, array_median_high
from vitrine.functions.prices import cents_to_amount
from vitrine.functions.stamps import date_to_epoch_day, seconds_to_epoch_day
from vitrine.operators.observations import closing_prices, timed_prices
from vitrine.sources.scratch import materialize

# Pairs of (median window size, maximum log distance from the median). The first is the default
# when there is no data to backtest on.
_PARAM_GRID = list(product((9, 5, 15), (0.1, 0.05)))
_NUM_BACKTESTS = 3


def forecasts(
    observations: DataFrame, start_date: date, horizon: int = 14
) -> DataFrame:
    """Forecast ``horizon`` days from ``start_date`` for links observed in the prior ``horizon`` days.

    Forecasts use only data from before ``start_date``. The ``actual`` close and the ``last_close``
    before ``start_date`` are included so that forecast error can be measured.
    """
    origin = date_to_epoch_day(start_date)
    price_series = materialize(
        closing_prices(
            timed_prices(observations), seconds_to_epoch_day("second").alias("day")
        )
        .groupBy("link")
        .agg(
            F.sort_array(F.collect_list(F.struct("day", "cents")), asc=False).alias(
                "closes"
            )
        )
    )
    model_index = _select_best_model(price_series, origin, horizon)
    split_series = _split_at_origin(
        price_series.withColumn("origin", F.lit(origin)), horizon
    )
    return (
        _with_forecast(split_series.withColumn("model", F.lit(model_index)))
        .withColumn(
            "day", F.explode(F.sequence(F.lit(origin), F.lit(origin + horizon - 1)))
        )
        .select(
            "link",
            F.date_from_unix_date("day").alias("price_date"),
            cents_to_amount("forecast").alias("forecast"),
            cents_to_amount(F.try_element_at("future", "day")).alias("actual"),
            cents_to_amount(F.get("past", 0)).alias("last_close"),
        )
    )


def _split_at_origin(price_series: DataFrame, horizon: int) -> DataFrame:
    """Split the closes of each link active at ``origin`` into ``past`` (latest first) and ``future``."""
    origin = F.col("origin")

    def within_horizon(start_day: Column):
        return lambda close: close["day"].between(start_day, start_day + horizon - 1)

    past_prices = F.filter("closes", lambda close: close["day"] < origin)["cents"]
    return price_series.where(
        F.exists("closes", within_horizon(origin - horizon))
    ).select(
        "link",
        F.slice(
            past_prices, 1, max(window_size for window_size, _ in _PARAM_GRID)
        ).alias("past"),
        F.map_from_entries(F.filter("closes", within_horizon(origin))).alias("future"),
    )


def _with_forecast(split_series: DataFrame) -> DataFrame:
    """Add a ``forecast`` column using each row's ``model``, an index into ``_PARAM_GRID``."""
    window_size, tolerance = (
        F.get(F.lit(list(values)), "model") for values in zip(*_PARAM_GRID)
    )
    recent_prices = F.slice("past", 1, window_size)
    with_median = with_columns_no_pushdown(
        split_series, median=array_median_high(recent_prices)
    )
    inliers = F.filter(
        recent_prices, lambda cents: F.abs(F.ln(cents / F.col("median"))) <= tolerance
    )
    return with_columns_no_pushdown(with_median, forecast=F.get(inliers, 0))


def _select_best_model(price_series: DataFrame, origin: int, horizon: int) -> int:
    backtest_origins = [origin - horizon * n for n in range(1, _NUM_BACKTESTS + 1)]
    split_series = _split_at_origin(
        price_series.withColumn("origin", F.explode(F.lit(backtest_origins))), horizon
    )
    backtests = _with_forecast(
        split_series.withColumn(
            "model", F.explode(F.lit(list(range(len(_PARAM_GRID)))))
        )
    )
    # Sum errors as integer millionths so that model selection does not depend on row order.
    error = F.floor(1e6 * F.abs(F.ln(F.col("forecast") / F.col("actual"))))
    model_errors = (
        backtests.withColumn("actual", F.explode(F.map_values("future")))
        .groupBy("model")
        .agg(F.sum(error).alias("error"))
        .collect()
    )
    return min(((row.error, row.model) for row in model_errors), default=(0, 0))[1]
