"""Register tables in the Spark catalog so that SQL queries see their current snapshot."""

import re
from zlib import crc32

from pyspark.sql import SparkSession

from vitrine.sources.folders import HadoopFolder
from vitrine.sources.tables import Table


def register_view(table: Table, view_name: str) -> None:
    """Register the current snapshot as the view ``namespace.table``. Call again after each write.

    The view selects the live partitions of an external table over all commits, and is replaced
    atomically. No data is copied, and dropping the catalog entries does not delete the files.
    """
    spark = table.spark
    columns = ", ".join(table.schema.names)
    schema_ddl = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in table.schema
    )
    partition_ddl = ", ".join(f"{column} string" for column in table.folder_columns)
    initial_predicate, commit_predicate = table.live_conditions(table.live_commits())

    def register_external_table(
        suffix: str, partition_clause: str, path: str, predicate: str
    ) -> str:
        table_name = f"{view_name}_{suffix}_{crc32(path.encode()):08x}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}) USING parquet {partition_clause}"
            f" LOCATION {to_location_literal(spark, path)}"
        )
        if partition_clause:
            spark.catalog.recoverPartitions(table_name)
        return f"SELECT {columns} FROM {table_name} WHERE {predicate}"

    table.create_if_absent()
    queries = [
        register_external_table(
            "writes",
            f"PARTITIONED BY ({partition_ddl})",
            table.folder.path,
            commit_predicate,
        )
    ]
    if initial_predicate is not None:
        queries.append(
            register_external_table("start", "", table.starts_as, initial_predicate)
        )
    ddl_command = "ALTER" if spark.catalog.tableExists(view_name) else "CREATE"
    spark.sql(f"{ddl_command} VIEW {view_name} AS {' UNION ALL '.join(queries)}")


def to_location_literal(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an escaped SQL literal, fully qualified so it is session-independent."""
    return "'{}'".format(
        re.sub(r"['\\]", r"\\\g<0>", HadoopFolder(spark, path).qualified_path)
    )
