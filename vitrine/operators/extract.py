"""Extract observations from captured pages. Pages are parsed map-side and never shuffled."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import with_columns_no_pushdown
from vitrine.functions.links import strip_fragment, identify_site
from vitrine.functions.markup import (
    extract_any_element_text,
    extract_block_markup,
    extract_element_text,
    extract_field_text,
    extract_visible_markup,
)
from vitrine.functions.prices import is_price, format_price
from vitrine.functions.stamps import format_capture_timestamp
from vitrine.functions.text import strip_whitespace
from vitrine.operators.lookup import join_lookup
from vitrine.shops import SHOPS, HtmlBlock, Shop


def tag_site(pages: DataFrame, shops: Sequence[Shop] = SHOPS) -> DataFrame:
    """Add ``site``: the shop that a page's ``url`` belongs to, or null."""
    return pages.withColumn("site", identify_site("url", shops))


def filter_watched_pages(
    pages: DataFrame, watchlist: DataFrame, url_col: str = "url"
) -> DataFrame:
    """Keep rows whose ``url_col`` is on the watchlist, ignoring URL fragments."""
    watched_urls = watchlist.select(strip_fragment("url").alias("_address")).distinct()
    keyed_pages = pages.withColumn("_address", strip_fragment(url_col))
    return join_lookup(keyed_pages, watched_urls, ["_address"], "left_semi").drop(
        "_address"
    )


def extract_fields(pages: DataFrame, fields: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add a column per field: the trimmed text of the first element with all its CSS classes."""
    with_markup = pages.withColumn("_markup", extract_visible_markup("html"))
    field_columns = {
        name: extract_field_text("_markup", classes) for name, classes in fields.items()
    }
    return with_columns_no_pushdown(with_markup, **field_columns).drop("_markup")


def _by_shop(shops: Sequence[Shop], build_expr: Callable[[Shop], Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("site") == shop.name, build_expr(shop)) for shop in shops)
    )


def read_prices(pages: DataFrame, shops: Sequence[Shop] = SHOPS) -> DataFrame:
    """Add ``site``, visible ``markup``, the price's ``whole`` part, and an unvalidated ``valor``.

    The whole and cents parts each come from their first match on the page, so they can belong to
    different prices. Use ``read_block_price`` to extract one specific price.
    """

    def extract_text(shop: Shop, classes: Sequence[str]) -> Column:
        text = extract_element_text("markup", classes)
        return strip_whitespace(text) if shop.trim else text

    parsed = with_columns_no_pushdown(
        tag_site(pages, shops).withColumn("markup", extract_visible_markup("html")),
        whole=_by_shop(shops, lambda shop: extract_text(shop, shop.whole)),
        _cents=_by_shop(shops, lambda shop: extract_text(shop, shop.cents)),
    )
    valor = _by_shop(
        shops,
        lambda shop: format_price(
            "whole", "_cents", shop.separator, shop.default_cents
        ),
    )
    return parsed.withColumn("valor", valor).drop("_cents")


def read_block_price(
    pages: DataFrame, block: HtmlBlock, shops: Sequence[Shop] = SHOPS
) -> DataFrame:
    """Add ``amount``: the well-formed price inside ``block``, or null.

    CSS classes from any shop are accepted. A missing cents element defaults to zero, but an empty
    one means that the page did not render, so the amount is null.
    """
    with_block = pages.withColumn(
        "_block", extract_block_markup(extract_visible_markup("html"), block)
    )
    whole = strip_whitespace(
        extract_any_element_text("_block", [shop.whole[0] for shop in shops])
    )
    cents = strip_whitespace(
        extract_any_element_text("_block", [shop.cents[0] for shop in shops])
    )
    parsed = with_columns_no_pushdown(
        with_block, _whole=whole, _cents=F.coalesce(cents, F.lit("00"))
    )
    amount = format_price("_whole", "_cents")
    parsed = with_columns_no_pushdown(parsed, amount=F.when(is_price(amount), amount))
    return parsed.drop("_block", "_whole", "_cents")


def dated_block_prices(pages: DataFrame, block: HtmlBlock) -> DataFrame:
    """Return the captures that have a fetch timestamp and an ``amount`` in ``block``."""
    return read_block_price(pages, block).where(
        F.isnotnull("fetched_at") & F.isnotnull("amount")
    )


def filter_priced_pages(pages: DataFrame) -> DataFrame:
    """Filter ``read_prices`` output to pages with a known shop, price and fetch timestamp."""
    has_site_and_timestamp = F.col("site").isNotNull() & F.col("fetched_at").isNotNull()
    return pages.where(has_site_and_timestamp & F.col("valor").isNotNull())


def to_observations(pages: DataFrame) -> DataFrame:
    """Project priced pages to the lake schema, keeping each record's source ``capture_id``."""
    link = F.col("url").alias("link")
    return pages.select(
        "capture_id", "site", link, *format_capture_timestamp("fetched_at"), "valor"
    )


def collect_prices(pages: DataFrame, shops: Sequence[Shop] = SHOPS) -> DataFrame:
    """Return one observation per capture that has a price, covering all shops in a single scan.

    To keep only watched links, apply ``filter_watched_pages`` to the result, which is far smaller
    than the input. ``pages`` may be a streaming DataFrame.
    """
    return to_observations(filter_priced_pages(read_prices(pages, shops)))
