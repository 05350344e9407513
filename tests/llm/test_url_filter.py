import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpus import assert_matches_sql, with_conflicting_columns
from tests.made_up import create_df
from vitrine.llm import plans, plans_sql
from vitrine.llm.globs import GlobAutomaton, escape
from vitrine.llm.url_filter import classify_urls, site_rules

WILDCARDS = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
RESULT_COLUMNS = ["host", "path", "rule", "verdict"]


def find_first_regex_match(patterns: list[str], text: str) -> int:
    for index, pattern in enumerate(patterns):
        tokens = re.findall(r"\*\*|\\.|.", pattern, re.DOTALL)
        if re.fullmatch(
            "".join(WILDCARDS.get(t) or re.escape(t[-1]) for t in tokens), text, re.S
        ):
            return index
    return -1


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.text("aé/*?\\", max_size=7), max_size=40),
    st.lists(st.text("aéü/*\\", max_size=8)),
)
def test_glob_automaton_matches_regex_reference(patterns, texts):
    actual = GlobAutomaton(patterns).first_match(pa.array(texts, pa.string()))
    assert list(actual) == [find_first_regex_match(patterns, text) for text in texts]


def test_patterns_can_span_multiple_machine_words():
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab*?\\/", k=rng.randint(50, 200))) for _ in range(60)]
    automaton = GlobAutomaton([escape(text) for text in texts])
    assert list(automaton.first_match(pa.array(texts))) == list(range(60))
    assert set(automaton.first_match(pa.array([text[:-1] for text in texts]))) == {-1}


@pytest.mark.parametrize("max_states", [10_000, 90])
def test_longest_site_rule_takes_precedence(spark, max_states):
    long_path = "/en/" + "x" * 200_000
    # Synthetic URLs.
    cases = [
        (
            "http://A.Example.NET/en/É?q#f",
            "a.example.net",
            "/en/É",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://a.com/b.net/", "a.com", "/b.net/", None, "allow"),
        (
            "x://org/fr/://example.com/de/",
            "org",
            "/fr/://example.com/de/",
            "org/fr/",
            "allow",
        ),
        ("http://É.test", "É.test", "", "test", "block"),
        ("http://a.test/\n", "a.test", "/\n", "test", "block"),
        ("http://a.tester/", "a.tester", "/", None, "allow"),
        (
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        *[(url, "", "", None, "allow") for url in ("example.net/en/", "", None, None)],
    ]
    rules = site_rules(
        [*plans.SITE_RULES, ("allow", "test", ""), ("block", "test", "")]
    )
    pages_df = with_conflicting_columns(
        create_df(spark, cases, "url string"), *RESULT_COLUMNS
    )
    assert_same_rows(
        classify_urls(pages_df, rules, max_states=max_states).select(
            "url", *RESULT_COLUMNS
        ),
        cases,
    )


def test_handles_empty_rules_or_pages(spark):
    pages_df = create_df(spark, [("http://a.net/",)], "url string")
    assert classify_urls(pages_df, [], default="block").first().verdict == "block"
    assert classify_urls(pages_df.limit(0), site_rules(plans.SITE_RULES)).isEmpty()


def test_plan_matches_sql(spark, sample_dir):
    data_dir = sample_dir("0.01")
    assert_matches_sql(
        plans.url_verdicts(spark, data_dir), data_dir, plans_sql.URL_VERDICTS
    )
