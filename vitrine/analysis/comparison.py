"""Product price comparisons across sellers and shops. Links with no product label are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.columns import sum_if
from vitrine.functions.folds import max_aggregate
from vitrine.functions.prices import at_most_percent, cents_to_amount
from vitrine.functions.stamps import DAY, WEEK, seconds_to_date, seconds_to_epoch_day
from vitrine.operators.catalog import Catalog
from vitrine.operators.observations import (
    latest_value,
    observed_price,
    price_series,
    timed_prices,
)
from vitrine.operators.series import Series, lag_measure, running
from vitrine.shops import FEIRAZUL, LOJAVENTO, SHOP_NAMES
from vitrine.sources.scratch import materialize, materialize_with_metrics


def _get_product_prices(observations: DataFrame, catalog: Catalog) -> DataFrame:
    return timed_prices(catalog.label(observations, default=None))


def find_best_offers(
    observations: DataFrame, catalog: Catalog, top_n: int = 3, max_age: int = WEEK
) -> DataFrame:
    """Return the ``top_n`` cheapest offers for each product.

    An offer is a link's latest price, if within ``max_age`` seconds of the latest price overall.
    """
    latest_prices = (
        timed_prices(observations)
        .groupBy("link")
        .agg(latest_value(F.struct("site", "second", "cents")).alias("offer"))
        .select("link", "offer.*")
    )
    offers, metrics = materialize_with_metrics(latest_prices, now=F.max("second"))
    current_offers = offers.where(F.lit(metrics["now"]) - F.col("second") <= max_age)
    current_offers = catalog.label_links(current_offers, default=None)
    # Count separately from the ranking so each task only needs to keep its top N rows per product.
    offer_counts = current_offers.groupBy("produto").agg(F.count("*").alias("n_offers"))
    price_rank = F.row_number().over(
        Window.partitionBy("produto").orderBy("cents", "link")
    )
    return (
        current_offers.withColumn("place", price_rank)
        .where(F.col("place") <= top_n)
        .join(offer_counts, "produto")
        .select("produto", "place", "link", "site", *observed_price(), "n_offers")
    )


def compute_competitor_price_gaps(
    observations: DataFrame,
    catalog: Catalog,
    site: str = LOJAVENTO.name,
    competitor: str = FEIRAZUL.name,
    max_age: int = DAY,
) -> DataFrame:
    """Compare each price at ``site`` with the product's most recent price at ``competitor``.

    This is an as-of join: both shops' rows form one series per product, and the competitor's
    latest row is forward-filled along it. This avoids generating row pairs.
    """
    prices = _get_product_prices(
        observations.where(F.col("site").isin(site, competitor)), catalog
    )
    is_own_site = (F.col("site") == site).alias("own")
    tagged_prices = materialize(
        prices.select("id", "produto", "second", "cents", is_own_site)
    )
    competitor_row = F.when(~F.col("own"), F.struct("second", "id", "cents"))
    series = Series.over(tagged_prices, ["produto"], ["second", "own", "id"])
    recent_competitor_row = F.when(
        F.col("second") - F.col("rival.second") <= max_age, F.col("rival")
    )
    return (
        series.scan(rival=running(max_aggregate(competitor_row)))
        .rows.where("own")
        .withColumn("rival", recent_competitor_row)
        .select(
            "id",
            "produto",
            *observed_price(),
            F.col("rival.id").alias("rival_id"),
            cents_to_amount("rival.cents").alias("rival_price"),
            (F.col("cents") - F.col("rival.cents")).alias("gap_cents"),
        )
    )


def compute_price_cut_responses(
    observations: DataFrame,
    catalog: Catalog,
    sites: tuple[str, str] = SHOP_NAMES,
    max_lag: int = 2 * DAY,
) -> DataFrame:
    """Summarize price cuts of 5% or more and the other shop's responses, per product and shop."""
    site, second = F.col("site"), F.col("second")
    is_price_cut = site.isin(*sites) & at_most_percent("cents", 95, of="was")
    price_cuts = (
        price_series(observations, "site")
        .scan(was=lag_measure("cents"))
        .where(is_price_cut)
    )
    cut_counts = (
        catalog.label_series(price_cuts, default=None)
        .groupBy("produto", site, second)
        .count()
    )

    # A response falls in the price cut's time bucket or the next, so each bucket also gets a copy
    # of the next one's rows. A window then has at most one row per shop and second of two buckets.
    time_bucket = F.floor(second / max_lag)
    lookahead_window = (
        Window.partitionBy("produto", "block")
        .orderBy(second.desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    next_cut_times = [
        F.min(F.when(site == name, second)).over(lookahead_window) for name in sites
    ]
    response_lag = (
        F.when(site == sites[0], next_cut_times[1]).otherwise(next_cut_times[0])
        - second
    )
    has_response = F.col("lag") <= max_lag
    n_followed = sum_if(has_response, "count")
    return (
        cut_counts.withColumn("block", F.explode(F.array(time_bucket, time_bucket - 1)))
        .withColumn("lag", response_lag)
        .where(F.col("block") == time_bucket)
        .groupBy("produto", "site")
        .agg(
            F.sum("count").alias("n_cuts"),
            n_followed.alias("n_followed"),
            F.try_divide(
                sum_if(has_response, F.col("lag") * F.col("count")), n_followed
            ).alias("mean_lag_seconds"),
        )
    )


def find_cheapest_shops(
    observations: DataFrame, catalog: Catalog, sites: tuple[str, str] = SHOP_NAMES
) -> DataFrame:
    """Return each shop's lowest price, the cheaper shop and the cheapest link per product and date."""
    min_price_a, min_price_b = (
        F.min(F.when(F.col("site") == name, F.col("cents"))) for name in sites
    )
    cheaper_site = F.when(min_price_a < min_price_b, sites[0]).when(
        min_price_b < min_price_a, sites[1]
    )
    return (
        _get_product_prices(observations.where(F.col("site").isin(*sites)), catalog)
        .groupBy("produto", seconds_to_date("second").alias("price_date"))
        .agg(
            cents_to_amount(min_price_a).alias(f"{sites[0].lower()}_price"),
            cents_to_amount(min_price_b).alias(f"{sites[1].lower()}_price"),
            cheaper_site.when(min_price_a == min_price_b, "tie").alias("cheaper_site"),
            F.min(F.struct("cents", "link"))["link"].alias("best_link"),
        )
    )


def compute_basket_costs(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Sum all products' lowest prices per date, forward-filling days with no observations."""
    daily_lows, metrics = materialize_with_metrics(
        _get_product_prices(observations, catalog)
        .groupBy("produto", seconds_to_epoch_day("second").alias("day"))
        .agg(F.min("cents").alias("cents")),
        last_day=F.max("day"),
    )
    next_day = F.lead("day").over(Window.partitionBy("produto").orderBy("day"))
    return (
        daily_lows.withColumn(
            "until", F.coalesce(next_day - 1, F.lit(metrics["last_day"]))
        )
        .withColumn("holds_on", F.explode(F.sequence("day", "until")))
        .groupBy(F.date_from_unix_date("holds_on").alias("price_date"))
        .agg(
            F.count("*").alias("n_products"),
            F.count_if(F.col("holds_on") == F.col("day")).alias("n_fresh"),
            cents_to_amount(F.sum("cents")).alias("basket_cost"),
        )
    )
