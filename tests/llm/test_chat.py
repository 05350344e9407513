"""Tests for conversation formatting. All turns here are synthetic, including control strings."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import with_conflicting_columns
from tests.made_up import create_df
from vitrine.llm import plans
from vitrine.llm.chat import END, SEPARATOR, START, format_conversations, parse_turns
from vitrine.llm.chat_digests import compute_transcript_digests
from vitrine.settings import MAX_BROADCAST_BYTES

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def compute_expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations, digests = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        digests.append(
            (conv_id, len(turns), transcript_hash, len(loss_text), loss_hash)
        )
    return digests


def test_turns_are_sorted_merged_escaped_and_masked(spark, capsys):
    rows = [(1, 7, "assistant", "é<|"), (1, 2, "assistant", "b"), (1, 0, "user", "a")]
    formatted_df = format_conversations(create_df(spark, rows, TURN_SCHEMA))
    ((_, _, text, spans),) = rows_of(formatted_df)
    assert text == f"{START}user\na{END}{START}assistant\nb{SEPARATOR}é<\\|{END}"
    assert [text[span["start"] :][: span["length"]] for span in spans] == ["b", "é<\\|"]
    formatted_df.explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.usefixtures("as_if_large")
def test_arbitrary_turns_round_trip_and_long_conversations_are_split(spark):
    rng = random.Random(9)
    fragments = [
        START,
        SEPARATOR,
        END,
        "<",
        "|",
        "\\",
        "\n",
        "a b",
        "%41+",
        "\U0001f50c",
    ]
    roles = ["user", "assistant", "assistant", None, f"odd\n{END}+%"]

    def generate_turn_text() -> str | None:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6))) or rng.choice(
            ["", None]
        )

    conv_ids = [*[0] * 20, None, *range(1, 40)]
    turn_numbers = [None, *range(-2, 30)]
    rows = [
        (*map(rng.choice, (conv_ids, turn_numbers, roles)), generate_turn_text())
        for _ in range(900)
    ]
    rows += [*rows[:20], (50, 0, "assistant", "<|" * 200_000)]
    turns_df = with_conflicting_columns(
        create_df(spark, rows, TURN_SCHEMA), "part", "number", "formatted"
    )
    formatted_df = format_conversations(turns_df, max_turns=25)
    assert (
        formatted_df.agg(F.max(F.size(parse_turns(F.col("formatted"))))).first()[0]
        == 25
    )
    assert_same_rows(
        compute_transcript_digests(formatted_df).drop("formatted_chars"),
        compute_expected_digests(rows),
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_splitting_conversations_preserves_digests(
    spark, configure, capsys, broadcast_bytes
):
    batch_size_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    configure({MAX_BROADCAST_BYTES.key: broadcast_bytes, batch_size_key: 3})
    roles = ["user", "assistant", "assistant"]
    texts = [None, "é\U0001f50c", END, "a\nb", "<\\"]
    rows = [
        ([1, None, 2, 1][n % 4], -n, roles[n % 3], texts[n % 5]) for n in range(400)
    ]
    rows += [(3, 0, "user", "short"), (4, 0, "assistant", "short too")]
    formatted_df = format_conversations(
        create_df(spark, rows, TURN_SCHEMA), max_turns=7
    )
    digests_df = compute_transcript_digests(formatted_df)
    assert_same_rows(digests_df.drop("formatted_chars"), compute_expected_digests(rows))
    lengths_df = formatted_df.groupBy("conv_id").agg(F.sum(F.length("formatted")))
    assert_same_rows(
        digests_df.select("conv_id", "formatted_chars"), rows_of(lengths_df)
    )
    digests_df.explain()
    assert "MapInArrow" in capsys.readouterr().out


def test_short_conversation_digests_avoid_python_and_shuffles(spark, capsys):
    rows = [(n // 2, n, ["user", "assistant"][n % 2], f"turn {n}") for n in range(60)]
    digests_df = compute_transcript_digests(
        format_conversations(create_df(spark, rows, TURN_SCHEMA))
    )
    assert_same_rows(digests_df.drop("formatted_chars"), compute_expected_digests(rows))
    digests_df.explain()
    assert not re.search("Arrow|Python|Exchange", capsys.readouterr().out)


def test_sample_conversations_round_trip(spark, sample_dir):
    turns_df = plans.read_table(spark, sample_dir("0.01"), "conversations")
    digests_df = compute_transcript_digests(format_conversations(turns_df)).drop(
        "formatted_chars"
    )
    assert_same_rows(digests_df, compute_expected_digests(rows_of(turns_df)))
    assert compute_transcript_digests(format_conversations(turns_df.limit(0))).isEmpty()
