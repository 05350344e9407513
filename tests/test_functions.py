"""Tests for column expressions, using hand-picked and generated synthetic values."""

import csv
import time
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import rows_of
from tests.made_up import (
    INVALID_PRICES,
    INVALID_TIMESTAMPS,
    EDGE_CASE_TIMESTAMPS,
    create_df,
    format_date_time,
)
from vitrine.functions import links, markup, prices, records, stamps, text
from vitrine.shops import FORMER_PRICE_BLOCK


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on column ``x`` gives the expected values."""

    def check_cases(expression, cases: dict) -> None:
        df = create_df(spark, [(value,) for value in cases], "x string")
        assert dict(rows_of(df.select("x", expression))) == cases

    return check_cases


def test_prices_are_parsed_as_cents(check):
    valid_prices = {
        "0": 0,
        "5.9": 590,
        "005.90": 590,
        "0.29": 29,
        "999999999.99": 99_999_999_999,
    }
    check(prices.parse_price("x"), valid_prices | dict.fromkeys(INVALID_PRICES))


def test_strict_parsing_raises_on_invalid_price(check):
    check(prices.parse_price("x", strict=True), {"1.50": 150})
    with pytest.raises(PySparkException, match="unreadable price: abc"):
        check(prices.parse_price("x", strict=True), {"abc": None})


def test_price_formats_are_normalized(check):
    repaired = dict.fromkeys(["1249,90", "1.249,90", "1.249.90", "1249.90"], "1249.90")
    check(
        prices.repair_price("x"), repaired | {"1.249": "1.249", "12.34.56": "12.34.56"}
    )


def test_means_are_rounded_half_up(spark):
    cases = [
        (2025, 2, 10.13),
        (535, 2, 2.68),
        (100, 3, 0.33),
        (2**62 + 2**61, 2**62, 0.02),
    ]
    cases += [(-5, 2, -0.03), (-4, 3, -0.01)]
    df = create_df(spark, [*cases, (None, 0, None)], "total long, n long, mean double")
    assert all(
        a == b
        for a, b in rows_of(df.select(prices.rounded_mean_amount("total", "n"), "mean"))
    )


@pytest.mark.usefixtures("as_if_large")
def test_timestamps_round_trip_in_any_session_time_zone(spark):
    timestamps = [
        *EDGE_CASE_TIMESTAMPS,
        datetime(1, 1, 1),
        datetime(1969, 12, 31, 1),
        datetime(9999, 12, 31),
    ]
    df = create_df(
        spark,
        [format_date_time(ts) for ts in timestamps[:-3]],
        "data string, hora string",
    )
    df = df.union(
        create_df(spark, [tuple(str(ts).split()) for ts in timestamps[-3:]], df.schema)
    )
    epoch_seconds = stamps.parse_epoch_seconds()
    parsed_df = df.select(
        stamps.seconds_to_timestamp_ntz(epoch_seconds).alias("at"),
        stamps.seconds_to_date(epoch_seconds),
    )
    assert rows_of(parsed_df) == [(ts, ts.date()) for ts in timestamps]
    assert rows_of(parsed_df.select(*stamps.format_capture_timestamp("at"))) == rows_of(
        df
    )


def test_invalid_timestamps_parse_to_null(spark):
    df = create_df(spark, INVALID_TIMESTAMPS, "data string, hora string")
    assert df.where(stamps.parse_epoch_seconds().isNotNull()).isEmpty()


def test_snapshot_timestamps_skip_calendar_validation(check):
    check(
        stamps.format_snapshot_timestamp("x", F.lit("25:00:00")),
        {"2023-02-30": "25:00:00 - 30/02/2023"},
    )
    has_three_parts = {"a-b-c": True, "a-b": False, "---": False, None: False}
    check(stamps.has_timestamp_parts("x", F.lit("::")), has_three_parts)
    check(stamps.parse_date("x"), {"2024-02-29": date(2024, 2, 29), "2023-02-29": None})


def test_urls_are_canonicalized(check):
    cases = {
        "p?ref=1&a=2&&busca&refil=3#x?y": "p?a=2&refil=3",
        "p?rastro=1": "p",
        "p?a=?&Ref=1": "p?a=?&Ref=1",
        "?a": "?a",
        "#": "",
    }
    check(links.canonicalize_address("x"), cases)


def test_words_are_lowercased_and_stripped_of_accents(check):
    cases = {
        "Memória MEMÓRIA 8GB": ["memoria", "8gb"],
        "İÅ søn_%C3": ["ia", "s", "n", "c3"],
        "?!": [],
    }
    check(text.extract_distinct_words("x"), cases)


def test_unicode_whitespace_is_stripped(check):
    check(text.strip_whitespace("x"), {"\xa0\t a \n b \n": "a \n b", " ": ""})


def test_elements_are_matched_by_whole_class_tokens(check):
    cases = {
        '<i class="b x a">1</i>': "1",
        "<i id='>' CLASS = 'a\n b'>2<b>3</b></i>": "2",
        '<i class="a">0</i><i class="a b-old">0</i><i class="A B">0</i><i class="a b">4': "4",
        '<i data-class="a b">0</i><i title=\' class="a b"\'>0</i>': None,
        '<!-- <i class="a b">0 --><Script>"<i class="a b">0"</SCRIPT ><i class="a b">5</i>': "5",
        '<style><i class="a b">0': None,
        '<i class="a b">6<!-- x -->7 < 8 &amp;</i>': "67 < 8 &amp;",
        '<i class="a b"></i><i class="a b">0</i>': "",
        '<i class="a b"': None,
    }
    check(
        markup.extract_element_text(markup.extract_visible_markup("x"), ["a", "b"]),
        cases,
    )


def test_block_requires_opening_and_closing_tags(check):
    closed_block = '<s class="antes">1</span></s>'
    check(
        markup.extract_block_markup("x", FORMER_PRICE_BLOCK),
        {f"0{closed_block}2</s>": closed_block, closed_block[:-4]: None},
    )


def test_very_long_pages_are_fully_parsed(check):
    filler = (
        "<p "
        + 'a="b" ' * 50_000
        + ">"
        + "x < " * 200_000
        + "<!--"
        + "-" * 500_000
        + "->"
    )
    page = f'{filler}<i class="{"z " * 50_000}a">{" " * 100_000}1</i>'
    check(
        markup.extract_field_text(markup.extract_visible_markup("x"), ["a"]),
        {page: "1"},
    )


def test_unclosed_tags_are_parsed_in_linear_time(check):
    fillers = ["<a ", '<a "<a" ', "<a '", '<i class="a" ']
    pages = [f'{filler * (300_000 // len(filler))}<i class="a">1' for filler in fillers]
    start = time.monotonic()
    check(
        markup.extract_element_text(markup.extract_visible_markup("x"), ["a"]),
        dict.fromkeys(pages, "1"),
    )
    check(
        markup.extract_block_markup("x", FORMER_PRICE_BLOCK),
        {'<s class="antes">' * 100_000: None},
    )
    assert time.monotonic() - start < 30


@settings(max_examples=5, deadline=None)
@given(
    lines=st.lists(
        st.text('a" ,\\é', min_size=1, max_size=12), min_size=100, unique=True
    )
)
def test_field_splitting_matches_csv_reader(spark, lines):
    def parse_with_csv_reader(line: str) -> tuple:
        fields, *rest = csv.reader([line + "\n", "next"])
        values = fields if rest else []
        return len(values) or None, *(
            value or None for value in (values + [""] * 5)[:5]
        )

    split_df = create_df(spark, [(line,) for line in lines], "x string").select(
        records.split_raw_fields("x")
    )
    result_df = split_df.toDF("fields").select(
        F.array_size("fields"), *records.record_columns("fields").values()
    )
    assert rows_of(result_df) == list(map(parse_with_csv_reader, lines))
