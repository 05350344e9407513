"""Reports on the catalog, on products across shops, and on the market as a whole."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.analysis import comparison, indexes, periods, products
from vitrine.operators.catalog import Catalog
from vitrine.sources.dataset import Dataset


def _load_observations_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Catalog]:
    dataset = Dataset(spark, data_dir)
    return dataset.observations, Catalog(dataset.rules)


def classify_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each link a product by the first matching rule, and count all matching products."""
    return products.assign_link_products(
        *_load_observations_and_catalog(spark, data_dir)
    )


def audit_product_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rule's coverage and flag rules that never match or are shadowed by others."""
    return products.audit_rules(*_load_observations_and_catalog(spark, data_dir))


def suggest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a catalog product for each link that no rule matches, based on its URL tokens."""
    return products.suggestions(*_load_observations_and_catalog(spark, data_dir))


def match_titles_across_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each title from one shop to the most similar title from the other."""
    return products.match_titles(Dataset(spark, data_dir).pages)


def best_current_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three cheapest current offers for each product across shops and sellers."""
    return comparison.find_best_offers(*_load_observations_and_catalog(spark, data_dir))


def cross_site_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each price at one shop with the other shop's most recent price for the product."""
    return comparison.compute_competitor_price_gaps(
        *_load_observations_and_catalog(spark, data_dir)
    )


def price_cut_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how quickly one shop's price cut is followed by a cut at the other."""
    return comparison.compute_price_cut_responses(
        *_load_observations_and_catalog(spark, data_dir)
    )


def daily_cheapest_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both shops' minimum price per product and day, and identify the cheaper shop."""
    return comparison.find_cheapest_shops(
        *_load_observations_and_catalog(spark, data_dir)
    )


def daily_basket_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily cost of one unit of every tracked product at its cheapest offer."""
    return comparison.compute_basket_costs(
        *_load_observations_and_catalog(spark, data_dir)
    )


def monthly_price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of price statistics by shop, product and month for dashboards."""
    return periods.build_monthly_cube(*_load_observations_and_catalog(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lower, middle and upper price quantiles per product and month."""
    return periods.compute_monthly_quantiles(
        *_load_observations_and_catalog(spark, data_dir)
    )


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained weekly price index per product that is unaffected by listing churn."""
    return indexes.compute_chained_index(
        *_load_observations_and_catalog(spark, data_dir)
    )


def fixed_effects_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly market price index, controlling for listing fixed effects."""
    return indexes.compute_fixed_effects_index(Dataset(spark, data_dir).observations)


def product_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of weekly price movements for each pair of products."""
    return indexes.compute_product_correlations(
        *_load_observations_and_catalog(spark, data_dir)
    )
