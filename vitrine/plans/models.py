"""Price forecasts and machine learning models for products and pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vitrine.learning.discovery import new_products
from vitrine.learning.drops import predict_drop_probabilities
from vitrine.learning.forecast import forecasts
from vitrine.learning.link_products import predict_products
from vitrine.learning.price_markup import recover_prices
from vitrine.learning.styles import pricing_styles
from vitrine.operators.catalog import Catalog
from vitrine.sources.dataset import Dataset


def forecast_prices(
    spark: SparkSession, data_dir: str, first_date: date = date(2024, 3, 17)
) -> DataFrame:
    """Forecast each active listing's price for two weeks from ``first_date``, alongside actuals."""
    return forecasts(Dataset(spark, data_dir).observations, first_date)


def predict_price_drops(
    spark: SparkSession,
    data_dir: str,
    train_until: date = date(2024, 2, 22),
    first_date: date = date(2024, 3, 1),
    last_date: date = date(2024, 3, 24),
) -> DataFrame:
    """Predict the probability that a listing's price drops by at least 5% within a week."""
    observations = Dataset(spark, data_dir).observations
    return predict_drop_probabilities(observations, train_until, first_date, last_date)


def cluster_pricing_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into four pricing styles, from fixed to constantly repriced."""
    return pricing_styles(Dataset(spark, data_dir).observations)


def learn_product_from_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each URL's product with a model trained on rule-labelled URLs."""
    dataset = Dataset(spark, data_dir)
    return predict_products(dataset.observations, Catalog(dataset.rules))


def discover_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links to products missing from the catalog and propose a name and rule for each."""
    dataset = Dataset(spark, data_dir)
    return new_products(dataset.observations, dataset.pages, Catalog(dataset.rules))


def learn_price_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover prices that the hardcoded CSS classes miss at unknown shops or after a redesign."""
    dataset = Dataset(spark, data_dir)
    return recover_prices(dataset.pages, dataset.observations)
