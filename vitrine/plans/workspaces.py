"""Workspaces seeded from the tables in an input directory."""

from vitrine.jobs.overlap import meanwhile
from vitrine.jobs.workspace import Workspace
from vitrine.sources.database import configured_connection, embedded_connection
from vitrine.sources.dataset import Dataset
from vitrine.sources.scratch import create_scratch_folder


def open_workspace(dataset: Dataset, work_dir: str, *seed_tables: str) -> Workspace:
    """Open a workspace whose observation table is seeded from ``produtos``.

    ``seed_tables`` names additional input tables to load: ``stored_snapshot`` seeds the snapshot,
    and the lines in ``crawler_lake`` and ``browser_lake`` are restored as files in those lakes.
    """
    workspace = Workspace(
        dataset.spark,
        work_dir or create_scratch_folder(dataset.spark),
        observations_from=dataset.path("produtos"),
        snapshot_from=(
            dataset.path("stored_snapshot")
            if "stored_snapshot" in seed_tables
            else None
        ),
    )

    def restore_lake(lake_name: str) -> None:
        if lake_name in seed_tables:
            getattr(workspace, lake_name).restore(dataset.read(lake_name))

    with meanwhile(dataset.spark, restore_lake, "browser_lake"):
        restore_lake("crawler_lake")
    return workspace


def database_of(workspace: Workspace) -> dict[str, str]:
    """Return the ``spark.vitrine.jdbc.`` options, defaulting to an embedded workspace database."""
    spark = workspace.spark
    return configured_connection(spark) or embedded_connection(spark, workspace.root)
