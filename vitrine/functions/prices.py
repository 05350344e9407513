"""Price parsing, formatting and conversion to and from integer cents.

Jobs compute in cents, so sums and comparisons are exact and results do not depend on aggregation
order. Amounts are converted to doubles only in the final projection.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.columns import ColumnOrName, empty_to_null, col

_PRICE_PATTERN = r"\A[0-9]{1,9}(?:[.][0-9]{1,2})?\z"
_PRICE_WITH_THOUSANDS_PATTERN = r"\A[0-9]{1,3}(?:[.][0-9]{3})++[.,][0-9]{2}\z"


def is_price(text: ColumnOrName) -> Column:
    """Check whether ``text`` is up to nine digits with up to two decimals. Never returns null."""
    return col(text).isNotNull() & col(text).rlike(_PRICE_PATTERN)


def valid_price_to_cents(text: ColumnOrName) -> Column:
    """Convert text that passed ``is_price`` to cents. Its eleven digits fit safely in a double."""
    return F.rint(col(text).try_cast("double") * 100).try_cast("long")


def parse_price(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse a price into cents. Invalid text yields null, or fails the job if ``strict``."""
    cents = F.when(is_price(text), valid_price_to_cents(text))
    if not strict:
        return cents
    return cents.otherwise(
        F.raise_error(F.format_string("unreadable price: %s", col(text)))
    )


def cents_to_amount(cents: ColumnOrName) -> Column:
    return col(cents) / 100


def rounded_mean_amount(total_cents: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the mean amount, rounded to cents in integer arithmetic (half away from zero)."""
    abs_total = F.abs(col(total_cents))
    count = col(count)
    cents = F.call_function("div", abs_total, count) + (
        (abs_total % count) * 2 >= count
    ).cast("long")
    return F.when(
        count > 0,
        cents_to_amount(cents * F.when(col(total_cents) < 0, -1).otherwise(1)),
    )


def at_most_percent(price: ColumnOrName, percent: int, of: ColumnOrName) -> Column:
    """Check whether ``price`` is at most ``percent`` percent of another, using integer arithmetic."""
    return col(price) * 100 <= col(of) * percent


def strip_thousands(text: ColumnOrName) -> Column:
    return F.replace(col(text), F.lit("."), F.lit(""))


def format_price(
    integer_part: ColumnOrName,
    cents: ColumnOrName,
    separator: str = ".",
    default_cents: str | None = None,
) -> Column:
    """Format a price from its scraped integer and cents parts; null if a required part is empty."""
    cents = F.coalesce(empty_to_null(cents), F.lit(default_cents))
    return F.concat(
        strip_thousands(empty_to_null(integer_part)), F.lit(separator), cents
    )


def decimal_point(text: ColumnOrName) -> Column:
    """Replace a decimal comma with a point, so ``1249,90`` becomes ``1249.90``."""
    return F.replace(col(text), F.lit(","), F.lit("."))


def repair_price(text: ColumnOrName) -> Column:
    """Normalize ``1249,90``, ``1.249,90`` and ``1.249.90`` to ``1249.90``."""
    text = col(text)
    ungrouped = F.regexp_replace(text, r"[.](?=[0-9]{3})", "")
    return decimal_point(
        F.when(text.rlike(_PRICE_WITH_THOUSANDS_PATTERN), ungrouped).otherwise(text)
    )


def parse_price_lenient(text: ColumnOrName) -> Column:
    """Like ``parse_price``, but also accept the formats handled by ``repair_price``."""
    return F.coalesce(parse_price(text), parse_price(repair_price(text)))
