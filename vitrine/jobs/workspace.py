"""Storage layout for a tracker's lakes and tables."""

import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from vitrine import schemas
from vitrine.sources.folders import ProgressMarker
from vitrine.sources.lake import CsvLake
from vitrine.sources.names import to_location_literal, register_view
from vitrine.sources.tables import Table

# SQL names of the three main tables, used in both the Spark catalog and external databases.
SQL_NAMES = {
    "observations": "produtos",
    "snapshot": "warehouse",
    "history": "segundo_warehouse",
}


@dataclass(frozen=True)
class Workspace:
    """The lakes and tables stored under ``root``.

    ``observations_from`` and ``snapshot_from`` point to existing Parquet data that seeds those
    tables. The two lake paths override the default lake locations. If ``namespace`` is set, the
    observation table and both marts are registered in the Spark catalog.
    """

    spark: SparkSession
    root: str
    observations_from: str | None = None
    snapshot_from: str | None = None
    crawler_lake_path: str | None = None
    browser_lake_path: str | None = None
    namespace: str | None = None

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str, schema: StructType, **options) -> Table:
        return Table(self.spark, self.path(name), schema, **options)

    def checkpoint(self, stream_name: str) -> str:
        return self.path(f"checkpoints/{stream_name}")

    def progress(self, job_name: str) -> ProgressMarker:
        return ProgressMarker(self.spark, self.path(f"progress/{job_name}"))

    @property
    def crawler_lake(self) -> CsvLake:
        return CsvLake(self.spark, self.crawler_lake_path or self.path("crawler_lake"))

    @property
    def browser_lake(self) -> CsvLake:
        return CsvLake(
            self.spark, self.browser_lake_path or self.path("browser_lake"), header=True
        )

    @property
    def observations(self) -> Table:
        options = {"starts_as": self.observations_from, "dated_by": "data"}
        return self._named_table("observations", schemas.OBSERVATION, **options)

    @property
    def snapshot(self) -> Table:
        return self._named_table(
            "snapshot", schemas.SNAPSHOT, starts_as=self.snapshot_from
        )

    @property
    def history(self) -> Table:
        return self._named_table("history", schemas.HISTORY, dated_by="data_hora")

    @property
    def rejected_lines(self) -> Table:
        """Lake lines rejected during loading."""
        return self.table("rejected_lines", schemas.REJECTED_LINE)

    @property
    def rejected_observations(self) -> Table:
        """Stored observations that the marts cannot use."""
        return self.table("rejected_observations", schemas.REJECTED_OBSERVATION)

    def ensure_tables(self) -> None:
        """Create the lakes, the observation table and both marts if they do not exist."""
        lakes = (self.crawler_lake, self.browser_lake)
        for dataset in (*lakes, self.observations, self.snapshot, self.history):
            dataset.create_if_absent()
        for name in SQL_NAMES:
            self._register(name, getattr(self, name))

    def create_views(self) -> None:
        """Register the current state of the three main tables as temporary views for ``spark.sql``."""
        self.observations.read().createOrReplaceTempView("observations")
        self.snapshot.read().createOrReplaceTempView("snapshot")
        self.history.read().createOrReplaceTempView("history")

    def _named_table(self, name: str, schema: StructType, **options) -> Table:
        return self.table(
            name, schema, after_write=partial(self._register, name), **options
        )

    def _register(self, name: str, table: Table) -> None:
        if self.namespace is None:
            return
        if not re.fullmatch(r"\w+", self.namespace, re.ASCII):
            raise ValueError("a namespace may hold only letters, digits and '_'")
        location = to_location_literal(self.spark, self.path("namespace"))
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION {location}"
        )
        register_view(table, f"{self.namespace}.{SQL_NAMES[name]}")
