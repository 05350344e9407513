from datetime import datetime

from tests.comparing import rows_of
from tests.made_up import make_price_html, write_tables
from vitrine.cli import main
from vitrine.plans.index import all_plans
from vitrine.shops import LOJAVENTO

INPUTS = {"pages": "page_captures", "watchlist": "watchlist", "rules": "product_rules"}


def test_list_describes_every_plan(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_plans()
    )


def test_track_initializes_empty_workspace(awkward_dir, workspace):
    options = [
        f"--{option}={awkward_dir}/{table}.parquet" for option, table in INPUTS.items()
    ]
    main(["track", *options, "--work", workspace.root])
    assert workspace.observations.greatest("id") == workspace.history.read().count() > 0


def test_track_with_browser_loads_both_marts_idempotently(spark, workspace, tmp_path):
    page = (
        1,
        LOJAVENTO.domain,
        make_price_html(LOJAVENTO, "1.899", "90"),
        datetime(2024, 5, 1),
    )
    data_dir = write_tables(tmp_path / "data", page_captures=[page])
    options = [
        f"--{option}={data_dir}/{table}.parquet" for option, table in INPUTS.items()
    ]
    for _ in range(2):
        main(
            [
                "track",
                *options,
                "--work",
                workspace.root,
                "--with-browser",
                "--namespace=both",
            ]
        )
        assert rows_of(spark.sql("SELECT ultimo_valor FROM both.warehouse")) == [
            (1899.90,)
        ]
        assert rows_of(spark.sql("SELECT valor_atual FROM both.segundo_warehouse")) == [
            (1899.90,)
        ]
