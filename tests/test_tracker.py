"""Tests for the tracker jobs on worked examples, including reruns and interruptions."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, rows_of
from tests.made_up import make_daily_observations, create_df, make_price_html
from vitrine.analysis.quality import InvalidObservationsError, find_invalid_rows
from vitrine.jobs.collect import collect_to_lake
from vitrine.jobs.load import load_crawler_lake, load_recovered
from vitrine.jobs.workspace import Workspace
from vitrine.operators.catalog import Catalog
from vitrine.operators.extract import collect_prices
from vitrine.operators.marts import build_history
from vitrine.schemas import (
    HISTORY,
    LAKE_LINE,
    PAGE_CAPTURE,
    PRODUCT_RULE,
    SNAPSHOT,
    WATCHLIST,
)
from vitrine.shops import BROWSER_SHOPS, CRAWLER_SHOPS, FEIRAZUL, LOJAVENTO, SHOPS

NOON = datetime(2024, 5, 1, 12)
OBSERVATIONS = [
    (1, "A", "/cpu?seller=1", "2023-05-01", "10:00:00", "1899.90"),
    (2, "A", "/case", "2023-05-01", "10:00:01", "10.00"),
    (3, "A", "/cpu?seller=1", "2023-05-02", "10:00:00", "1799.00"),
    (4, "A", "/x", "2023-05-02", "11:00:00", "5.00"),
    (5, "A", "/cpu?seller=2", "2023-05-03", "10:00:00", "2000.00"),
    (6, "A", "/y", "2023-05-03", "11:00:00", "7.50"),
    (7, "A", "/case", "2023-04-30", "09:00:00", "10.25"),
    (8, "A", "/cpu?seller=1", "2023-05-04", "10:00:00", "1850.50"),
    (9, "A", "/case", "2023-05-05", "10:00", "1.00"),
    (10, "A", "/case", "2023-05-05", "10:00:00", "abc"),
]
CPU_SNAPSHOT = (
    "Processador",
    1850.50,
    "10:00:00 - 04/05/2023",
    1799.00,
    1849.80,
    1899.90,
)
CASE_SNAPSHOT = ("Gabinete", 10.25, "09:00:00 - 30/04/2023", 10.00, 10.13, 10.25)
OTHER_SNAPSHOT = ("Outro Produto", 7.50, "11:00:00 - 03/05/2023", 7.50, 7.50, 7.50)
STALE_VALUES = (1.0, "old", 1.0, 1.0, 1.0)


@pytest.fixture
def catalog(spark) -> Catalog:
    rules = [(1, "/cpu", "Processador"), (2, "/case", "Gabinete")]
    return Catalog(create_df(spark, rules, PRODUCT_RULE))


@pytest.mark.parametrize(
    ("shops", "expected"),
    [
        (CRAWLER_SHOPS, {0: "1899.90", 1: "749.00", 2: "2100.90", 3: " 5 . 10 "}),
        (BROWSER_SHOPS, {0: "1899,90", 2: "2100,90", 3: "5,10", 4: "1899.90"}),
        (SHOPS, {0: "1899.90", 1: "749.00", 2: "2100.90", 3: "5.10", 4: "1899.90"}),
    ],
)
def test_each_collector_uses_its_own_price_format(spark, shops, expected):
    former_price = make_price_html(FEIRAZUL, "2.100", None)
    pages = [
        (FEIRAZUL.domain, make_price_html(FEIRAZUL, "1.899", "90")),
        (FEIRAZUL.domain, make_price_html(FEIRAZUL, "749", None)),
        (FEIRAZUL.domain, former_price + make_price_html(FEIRAZUL, "1", "90")),
        (FEIRAZUL.domain, make_price_html(FEIRAZUL, " 5 ", " 10 ")),
        (LOJAVENTO.domain, make_price_html(LOJAVENTO, "1.899", "90")),
        (LOJAVENTO.domain, make_price_html(LOJAVENTO, "1.899", None)),
        ("outra.example", make_price_html(FEIRAZUL, "10", "00")),
        (FEIRAZUL.domain, None),
    ]
    captures_df = create_df(
        spark, [(n, *page, NOON) for n, page in enumerate(pages)], PAGE_CAPTURE
    )
    assert (
        dict(rows_of(collect_prices(captures_df, shops).select("capture_id", "valor")))
        == expected
    )


def test_collection_rerun_processes_only_new_captures(spark, workspace):
    pages = [
        (n, FEIRAZUL.domain, make_price_html(FEIRAZUL, str(n), None), NOON)
        for n in (1, 2, 3)
    ]
    for count in (2, 2, 3):
        collect_to_lake(
            create_df(spark, pages[:count], PAGE_CAPTURE), workspace.crawler_lake, SHOPS
        )
    prices_df = workspace.crawler_lake.read().select("valor")
    assert_same_rows(prices_df, [("1.00",), ("2.00",), ("3.00",)])


def test_adding_url_to_watchlist_backfills_its_captures(spark, workspace):
    urls = [f"{FEIRAZUL.domain}/{name}" for name in "abc"]
    pages = [
        (n, urls[n % 3], make_price_html(FEIRAZUL, str(n), None), NOON)
        for n in range(9)
    ]

    def run_collection(n_pages: int, watched_urls: list[str] | None) -> list[int]:
        watchlist = watched_urls and create_df(
            spark, [(url,) for url in watched_urls], WATCHLIST
        )
        lake = workspace.crawler_lake
        collect_to_lake(
            create_df(spark, pages[:n_pages], PAGE_CAPTURE), lake, SHOPS, watchlist
        )
        return sorted(
            int(float(price)) for (price,) in rows_of(lake.read().select("valor"))
        )

    assert run_collection(3, urls[:1]) == [0]
    assert run_collection(3, urls[:2]) == run_collection(3, urls[:2]) == [0, 1]
    assert run_collection(6, urls[1:2]) == [0, 1, 4]
    assert run_collection(7, urls[:2]) == [0, 1, 3, 4, 6]
    assert run_collection(9, None) == run_collection(9, urls) == list(range(9))


@pytest.mark.usefixtures("as_if_large")
def test_pages_are_parsed_once_regardless_of_watchlist_size(spark, workspace):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf
    def count_reads(html):
        read_count.add(1)
        return html

    rows = [
        (n, FEIRAZUL.domain, make_price_html(FEIRAZUL, str(n), None), NOON)
        for n in (1, 2, 3)
    ]
    pages_df = create_df(spark, rows, PAGE_CAPTURE).withColumn(
        "html", count_reads("html")
    )
    lake = workspace.crawler_lake
    collect_to_lake(
        pages_df, lake, SHOPS, create_df(spark, [(FEIRAZUL.domain,)], WATCHLIST)
    )
    assert read_count.value == 3
    assert_same_rows(lake.read().select("valor"), [("1.00",), ("2.00",), ("3.00",)])


def test_load_keeps_first_line_per_new_key(spark, tmp_path):
    # Synthetic lake file with one data quality issue per line.
    lines = [
        "A,u1,2023-05-01,10:00:00,10.00",
        "A,u1,2023-05-02,10:00:00,11.00",
        "A,u1,2023-05-02,10:00:00,99.00",
        "A,u2,2023-05-01,10:00:00,21.00",
        "A,,2023-05-02,10:00:00,5.00",
        ",u3,2023-04-30,09:00:00,7.00",
        'A,u4,2023-05-03,10:00:00,"1899,90"',
        "A,u5,2023-05-03,10:00:00,abc",
        "A,u6,2023-05-03,10:00,1.00",
        'A,u7,2023-05-03,10:00:00,"18',
        "site,link,data,hora,valor",
    ]
    (tmp_path / "lake").mkdir()
    (tmp_path / "lake" / "prices.csv").write_text("\n".join(lines))
    workspace = Workspace(
        spark, str(tmp_path / "work"), crawler_lake_path=str(tmp_path / "lake")
    )
    workspace.observations.append(
        create_df(spark, [(1, "A", "u2", "2023-05-01", "10:00:00", "20.00")])
    )
    expected = [
        (2, None, "u3", "2023-04-30", "09:00:00", "7.00"),
        (3, "A", "u1", "2023-05-01", "10:00:00", "10.00"),
        (4, "A", "u1", "2023-05-02", "10:00:00", "11.00"),
        (5, "A", "u4", "2023-05-03", "10:00:00", "1899.90"),
    ]
    assert_same_rows(load_crawler_lake(workspace), expected)
    assert load_crawler_lake(workspace).isEmpty()
    reasons = {4: "missing_key", 7: "bad_price", 8: "bad_stamp", 9: "bad_record"}
    rejected_df = workspace.rejected_lines.read().select("raw_line", "reason")
    assert_same_rows(rejected_df, [(lines[n], reason) for n, reason in reasons.items()])

    (tmp_path / "lake" / "prices.csv").write_text(
        "\n".join([*lines, "A,u8,1-1-1,1:1:1,8"])
    )
    (tmp_path / "lake" / "more [50%] é.csv").write_text("A,u9,1-1-1,1:1:1,9")
    assert_same_rows(
        load_crawler_lake(workspace).select("id", "link"), [(6, "u8"), (7, "u9")]
    )


def test_malformed_lines_are_recovered_once(spark, workspace):
    # Synthetic lines: concatenated records with an unquoted comma and a day-first date,
    # then three unrecoverable lines.
    concatenated = "Feirazul,http://a?x=1,2,2024-01-01,10:00:00,1Feirazul,http://b,02/01/2024,10:00:00,2"
    raw_lines = [
        concatenated,
        concatenated,
        "A,x,y,2024-02-30,10:00:00,3",
        'A,"x,2024-01-01,10:00:00,4',
        "A,x",
    ]
    lines_df = create_df(
        spark, [("f", n, line) for n, line in enumerate(raw_lines)], LAKE_LINE
    )
    first = ("http://a?x=1,2", "2024-01-01")
    second = ("http://b", "2024-01-02")
    recovered_df = load_recovered(lines_df, workspace).select(
        "line_no", "piece_no", "id", "link", "data"
    )
    expected = [
        (0, 1, 1, *first),
        (0, 2, 2, *second),
        (1, 1, None, *first),
        (1, 2, None, *second),
    ]
    assert_same_rows(recovered_df, expected)
    assert load_recovered(lines_df, workspace).where("id IS NOT NULL").isEmpty()
    reasons_df = spark.read.parquet(workspace.path("unrecovered_pieces")).select(
        "line_no", "reason"
    )
    assert_same_rows(reasons_df, [(2, "bad_stamp"), (3, "quoted"), (4, "bad_record")])


def test_missing_or_empty_lake_loads_no_rows(workspace):
    assert load_crawler_lake(workspace).isEmpty()
    workspace.ensure_tables()
    assert load_crawler_lake(workspace).isEmpty()


def assert_history_is_fresh(catalog: Catalog, workspace: Workspace) -> None:
    expected_df = build_history(workspace.observations.read(), catalog)
    assert_same_rows(workspace.history.read(), rows_of(expected_df))


def test_registered_tables_exclude_uncommitted_writes_and_can_be_reregistered(
    spark, workspace, fail_once_at
):
    table = replace(workspace, namespace="first").observations
    table.append(create_df(spark, OBSERVATIONS[:2]))
    fail_once_at("observations", midway=True)
    with pytest.raises(InterruptedError):
        table.append(create_df(spark, OBSERVATIONS[2:]))
    replace(workspace, namespace="second").ensure_tables()
    for namespace in ("first", "second"):
        assert_same_rows(
            spark.newSession().table(f"{namespace}.produtos"), OBSERVATIONS[:2]
        )
    assert spark.table("second.segundo_warehouse").schema == HISTORY


def test_strict_validation_raises_on_invalid_rows_or_schema(spark):
    assert find_invalid_rows(
        create_df(spark, make_daily_observations("a", [1, 2])), strict=True
    ).isEmpty()
    with pytest.raises(InvalidObservationsError, match="bad_price"):
        find_invalid_rows(
            create_df(spark, make_daily_observations("a", [1, "abc"])), strict=True
        )
    with pytest.raises(InvalidObservationsError, match="id:bigint, hora:string"):
        find_invalid_rows(
            create_df(
                spark, [], "id int, site string, link string, data string, valor string"
            )
        )
