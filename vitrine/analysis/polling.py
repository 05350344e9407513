"""Watchlist resolution and polling intervals for the collectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.analysis.listings import resolve_final_addresses
from vitrine.functions.columns import sum_if
from vitrine.functions.links import canonicalize_address
from vitrine.functions.stamps import DAY, HOUR, WEEK
from vitrine.functions.text import strip_whitespace
from vitrine.operators.observations import price_series
from vitrine.operators.series import lag_measure


def resolve_watchlist(watchlist: DataFrame, redirects: DataFrame) -> DataFrame:
    """Resolve watchlist entries to their final URLs and deduplicate them.

    Entry and redirect URLs are trimmed and canonicalized before redirect chains are followed.
    ``n_entries`` counts the entries that resolve to a ``url`` and ``n_redirected`` those that were
    redirected. A URL that leads into a redirect loop is left unresolved and flagged with ``loops``.
    """

    def normalize_url(column: str) -> Column:
        return canonicalize_address(strip_whitespace(column))

    redirects = redirects.where(F.isnotnull("to_url")).withColumns(
        {name: normalize_url(name) for name in ("from_url", "to_url")}
    )
    final_urls_df = resolve_final_addresses(
        redirects.where(F.col("from_url") != F.col("to_url"))
    )
    entry_counts_df = watchlist.groupBy(normalize_url("url").alias("url")).count()
    return (
        entry_counts_df.join(final_urls_df, F.col("url") == F.col("from_url"), "left")
        .groupBy(F.coalesce("final_url", "url").alias("url"))
        .agg(
            F.sum("count").alias("n_entries"),
            sum_if(F.isnotnull("final_url"), "count").alias("n_redirected"),
            F.max(F.col("loops").eqNullSafe(True)).alias("loops"),
        )
    )


def estimate_polling_intervals(
    observations: DataFrame,
    polls_per_change: int = 4,
    min_interval: int = HOUR,
    max_interval: int = WEEK,
) -> DataFrame:
    """Estimate each link's price change rate and suggest a polling interval in seconds.

    Multiple changes between two polls are observed as one, so a raw count underestimates the rate
    of a frequently changing link. The Cho and Garcia-Molina (2003) estimator corrects this bias.
    """
    lagged_df = (
        price_series(observations)
        .scan(was=lag_measure("cents"), since=lag_measure("second"))
        .rows
    )
    link_stats_df = (
        lagged_df.where(F.col("second") > F.col("since"))
        .groupBy("link")
        .agg(
            F.count("*").alias("n_polls"),
            F.count_if(F.col("cents") != F.col("was")).alias("n_changes"),
            F.avg(F.col("second") - F.col("since")).alias("mean_interval"),
        )
    )
    adjusted_polls = F.col("n_polls") + 0.5
    changes_per_second = F.ln(
        adjusted_polls / (adjusted_polls - F.col("n_changes"))
    ) / F.col("mean_interval")
    target_interval = F.try_divide(F.lit(1), changes_per_second * polls_per_change)
    return link_stats_df.withColumns(
        {
            "changes_per_day": changes_per_second * DAY,
            "suggested_interval": F.greatest(
                F.lit(min_interval), F.least(target_interval, F.lit(max_interval))
            ),
        }
    )
