"""Command-line interface: ``python -m vitrine list``, ``run`` and ``track``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from vitrine import schemas
from vitrine.jobs.publish import publish_marts, publish_observations
from vitrine.jobs.tracker import build_mart_overview, run_tracker
from vitrine.jobs.workspace import Workspace
from vitrine.operators.catalog import Catalog
from vitrine.plans.index import all_plans
from vitrine.shops import BROWSER_SHOPS
from vitrine.sources.database import configured_connection


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("vitrine").getOrCreate()


def _list_command(_: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(plan).splitlines()[0] for name, plan in all_plans().items()
    }
    print("\n".join(f"{name:35}{summary}" for name, summary in summaries.items()))


def _run(options: argparse.Namespace) -> None:
    plan = all_plans()[options.plan]
    needs_work_dir = "work_dir" in inspect.signature(plan).parameters
    result_df = plan(
        _get_spark_session(),
        options.data,
        **({"work_dir": options.work} if needs_work_dir else {}),
    )
    if options.out:
        result_df.write.parquet(options.out)
    else:
        result_df.show(truncate=60)


def _track_command(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    workspace = Workspace(
        spark,
        options.work,
        observations_from=options.observations,
        snapshot_from=options.snapshot,
        crawler_lake_path=options.crawler_lake,
        browser_lake_path=options.browser_lake,
        namespace=options.namespace,
    )
    run_tracker(
        spark.read.schema(schemas.PAGE_CAPTURE).parquet(options.pages),
        spark.read.schema(schemas.WATCHLIST).parquet(options.watchlist),
        Catalog(spark.read.schema(schemas.PRODUCT_RULE).parquet(options.rules)),
        workspace,
        browser_shops=BROWSER_SHOPS if options.with_browser else (),
    )
    if connection := configured_connection(spark):
        publish_observations(workspace, connection)
        publish_marts(workspace, connection)
    build_mart_overview(workspace).orderBy("id").show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "vitrine", description="Retail price tracking on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the plans").set_defaults(
        command=_list_command
    )

    run_parser = subparsers.add_parser(
        "run", help="run one plan over a folder of input tables"
    )
    run_parser.add_argument("plan", choices=list(all_plans()), metavar="PLAN")
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument(
        "--work", default="", help="where a plan that writes keeps its tables"
    )
    run_parser.add_argument(
        "--out", help="a new folder for the result as Parquet; else it is shown"
    )
    run_parser.set_defaults(command=_run)

    track_parser = subparsers.add_parser(
        "track", help="take new pages and lake files through to the marts"
    )
    track_parser.add_argument(
        "--pages", required=True, help="Parquet table of captured pages"
    )
    track_parser.add_argument(
        "--watchlist", required=True, help="Parquet table of watched addresses"
    )
    track_parser.add_argument(
        "--rules", required=True, help="Parquet table of catalog rules"
    )
    track_parser.add_argument(
        "--work", required=True, help="the folder of the tracker's own tables"
    )
    track_parser.add_argument(
        "--crawler-lake", help="a folder of CSV files without headers"
    )
    track_parser.add_argument(
        "--browser-lake", help="a folder of CSV files with headers"
    )
    track_parser.add_argument(
        "--observations", help="Parquet data that the observation table starts as"
    )
    track_parser.add_argument(
        "--snapshot", help="Parquet data that the snapshot starts as"
    )
    track_parser.add_argument(
        "--with-browser", action="store_true", help="also collect for the browser"
    )
    track_parser.add_argument(
        "--namespace", help="keep the tables under names in Spark's catalog"
    )
    track_parser.set_defaults(command=_track_command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)
