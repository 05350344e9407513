"""Predict the probability that a listing's price drops within a week."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.columns import array_median_high
from vitrine.functions.prices import at_most_percent
from vitrine.functions.stamps import date_to_epoch_day, seconds_to_epoch_day
from vitrine.operators.observations import closing_prices, timed_prices
from vitrine.sources.scratch import materialize

_DAYS_AHEAD = 7
_DROPPED_TO_PERCENT = 95

# Bucket boundaries for each feature.
_FEATURE_BUCKETS = {
    "above_usual": (-0.08, -0.03, -0.005, 0.005, 0.025, 0.05, 0.1),
    "cheaper_share": (0, 0.07, 0.15, 0.3, 0.5, 0.8),
    "fall_rate": (0.01, 0.025, 0.05, 0.08, 0.12),
    "change_rate": (0.1, 0.3, 0.6),
    "recent_days": (2, 4, 8, 12),
}


def predict_drop_probabilities(
    observations: DataFrame, train_until: date, start_date: date, end_date: date
) -> DataFrame:
    """Return the probability of a 5% drop and the actual outcome for each daily close in a date range.

    A logistic regression is trained on closing prices up to ``train_until``. Features are bucketized,
    so the training examples aggregate to a small table of counts and fitting never rescans them.
    """
    examples = materialize(_build_examples(observations))
    probability = _fit(examples.where(F.col("day") <= date_to_epoch_day(train_until)))
    scoring_set = examples.where(
        F.col("day").between(date_to_epoch_day(start_date), date_to_epoch_day(end_date))
    )
    return scoring_set.select(
        "link",
        F.date_from_unix_date("day").alias("price_date"),
        "dropped",
        probability.alias("probability"),
    )


def _build_examples(observations: DataFrame) -> DataFrame:
    """Build a labeled example for each daily close that is followed by another within a week.

    Features use only current and earlier prices to avoid data leakage.
    """
    link_window = Window.partitionBy("link").orderBy("day")
    cumulative_window = link_window.rowsBetween(Window.unboundedPreceding, 0)

    def smoothed_rate(event: Column) -> Column:
        return (F.count_if(event).over(cumulative_window) + 0.2) / (
            F.count("*").over(cumulative_window) + 5
        )

    lower_prices = F.filter(
        "recent", lambda price: at_most_percent(price, _DROPPED_TO_PERCENT, of="cents")
    )
    features = {
        "above_usual": F.ln(
            F.col("cents") / array_median_high(F.slice(F.reverse("recent"), 1, 9))
        ),
        "cheaper_share": F.size(lower_prices) / F.size("recent"),
        "fall_rate": smoothed_rate(
            at_most_percent("cents", _DROPPED_TO_PERCENT, of="was")
        ),
        "change_rate": smoothed_rate(F.col("cents") != F.col("was")),
        "recent_days": F.count("*").over(link_window.rangeBetween(-13, 0)),
    }
    window_cols = {
        "was": F.lag("cents").over(link_window),
        "recent": F.collect_list("cents").over(link_window.rowsBetween(-29, 0)),
        "low_ahead": F.min("cents").over(link_window.rangeBetween(1, _DAYS_AHEAD)),
    }
    bucket_cols = (
        sum((F.col(name) > boundary).cast("int") for boundary in boundaries).alias(name)
        for name, boundaries in _FEATURE_BUCKETS.items()
    )
    label = at_most_percent("low_ahead", _DROPPED_TO_PERCENT, of="cents").alias(
        "dropped"
    )
    daily_closes = closing_prices(
        timed_prices(observations), seconds_to_epoch_day("second").alias("day")
    )
    with_features = daily_closes.withColumns(window_cols).withColumns(features)
    return with_features.where(F.isnotnull("low_ahead")).select(
        "link", "day", label, *bucket_cols
    )


def _fit(examples: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression over the bucket columns."""
    # One row per combination of buckets. Sorting makes the fit independent of input partitioning.
    bucket_counts = (
        examples.groupBy(*_FEATURE_BUCKETS)
        .agg(F.count("*").alias("n"), F.count_if("dropped").alias("drops"))
        .toArrow()
        .sort_by([(name, "ascending") for name in _FEATURE_BUCKETS])
    )
    n_examples, n_drops = (
        sum(bucket_counts[name].to_pylist()) for name in ("n", "drops")
    )
    if len(bucket_counts) < 2 or n_drops in (0, n_examples):
        return F.lit((n_drops + 1) / (n_examples + 2))
    indicators = [
        (F.col(name) > bucket).cast("double")
        for name, boundaries in _FEATURE_BUCKETS.items()
        for bucket in range(len(boundaries))
    ]
    training_set = examples.sparkSession.createDataFrame(bucket_counts).coalesce(1)
    training_set = training_set.withColumns(
        {
            "features": array_to_vector(F.array(*indicators)),
            "label": F.col("drops") / F.col("n"),
        }
    )
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="n", regParam=1e-3
    )
    model = regression.fit(training_set)
    terms = (
        indicator * float(weight)
        for indicator, weight in zip(indicators, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
