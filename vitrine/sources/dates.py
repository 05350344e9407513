"""Date coverage of a batch, used for partition pruning when reading date-partitioned tables."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.stamps import PARTITION_DATE_PATTERN, month_sql
from vitrine.sources.scratch import materialize_with_metrics
from vitrine.sources.tables import Table


@dataclass(frozen=True)
class DateCoverage:
    """The distinct ``months`` and well-formed ``days`` in the ``data`` column.

    Both lists are bounded by the date range, regardless of the row count.
    """

    months: list[str]
    days: list[str]
    has_malformed: bool

    @classmethod
    def measures(cls, among: Column | None = None) -> dict[str, Column]:
        """Return an aggregate expression for each field, over the rows matching ``among``."""
        among = F.lit(True) if among is None else among
        return {
            "months": F.collect_set(F.when(among, F.expr(month_sql("data")))),
            "days": F.collect_set(
                F.when(among & _is_well_formed_date(), F.col("data"))
            ),
            "has_malformed": F.count_if(among & ~_is_well_formed_date()) > 0,
        }

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        return cls(*df.agg(*cls.measures().values()).first())

    @classmethod
    def store(
        cls, df: DataFrame, among: Column | None = None
    ) -> tuple[DataFrame, Self]:
        """Materialize ``df`` and compute its date coverage in the same pass."""
        df, metrics = materialize_with_metrics(df, **cls.measures(among))
        return df, cls(**metrics)

    def read(self, table: Table, as_of: int | None = None) -> DataFrame:
        """Read the table's rows for the covered dates, pruning other month partitions."""
        is_covered_day = F.col("data").isin(list(self.days))
        df = table.read(self.months, as_of)
        return df.where(
            is_covered_day | ~_is_well_formed_date()
            if self.has_malformed
            else is_covered_day
        )


def _is_well_formed_date() -> Column:
    return F.col("data").rlike(rf"\A{PARTITION_DATE_PATTERN}\z")
