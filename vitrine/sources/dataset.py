"""A price tracker's input tables, stored in a single folder as ``NAME.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitrine import schemas

TABLE_SCHEMAS = {
    "produtos": schemas.OBSERVATION,
    "crawler_lake": schemas.LAKE_LINE,
    "browser_lake": schemas.LAKE_LINE,
    "page_captures": schemas.PAGE_CAPTURE,
    "watchlist": schemas.WATCHLIST,
    "redirect_hops": schemas.REDIRECT_HOP,
    "product_rules": schemas.PRODUCT_RULE,
    "stored_snapshot": schemas.SNAPSHOT,
}

# HTML compresses so well that a file too small to split can still be expensive to process.
# Repartitioning is worth the shuffle when at most 1 / _IDLE_FACTOR of the cores would be busy.
_IDLE_FACTOR = 4


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE FALSE")


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in ``folder`` with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder.rstrip('/')}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    @property
    def observations(self) -> DataFrame:
        return self.read("produtos")

    @property
    def pages(self) -> DataFrame:
        """Page captures for HTML parsing, repartitioned across all cores if parallelism is low."""
        pages_df = self.read("page_captures")
        num_cores = self.spark.sparkContext.defaultParallelism
        needs_repartition = pages_df.rdd.getNumPartitions() * _IDLE_FACTOR <= num_cores
        return (
            pages_df.repartition(num_cores, "capture_id")
            if needs_repartition
            else pages_df
        )

    @property
    def rules(self) -> DataFrame:
        return self.read("product_rules")
