"""Format conversations as ChatML transcripts with a loss mask, using only Spark expressions.

A conversation's turns are collected as structs and sorted. An array aggregation merges consecutive
turns with the same role into a message, and the messages are concatenated:

    <|im_start|>user
    first turn<|im_sep|>second turn of the same role<|im_end|>

Text is escaped by inserting a backslash after each ``<`` that precedes ``|`` or a backslash, and
roles are percent-encoded. Input therefore cannot inject control tokens, and can be parsed back.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.folds import total
from vitrine.llm.batches import sanitize_text
from vitrine.operators.series import Series, running

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
_MESSAGES_TYPE = "array<struct<role string, texts array<string>>>"
_SPANS_TYPE = "array<struct<start int, length int>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=[|\\])", r"<\\")


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", max_turns: int = 512
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, formatted, loss_spans)``.

    ``loss_spans`` holds the zero-based ``start`` and the ``length`` in characters of each text from
    ``trained_role``. Conversations longer than ``max_turns`` are split into parts numbered from 0,
    so that no task holds a huge conversation in memory and no turn is dropped.

    Null roles and texts become empty strings. Null turn numbers sort last, and ties are broken by
    role and text. Duplicate rows are kept, and rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """

    def with_sort_keys(df: DataFrame) -> DataFrame:
        role = sanitize_text("role").alias("role")
        text = sanitize_text("text").alias("text")
        return df.select(
            F.struct("conv_id").alias("conversation"),
            F.struct(F.isnull("turn").alias("is_last"), "turn", role).alias("place"),
            text,
            F.substring(text, 1, 64).alias("opening"),
            F.xxhash64(text).alias("digest"),
        )

    series = Series.over(
        turns, ["conversation"], ["place", "opening", "digest"], with_sort_keys
    )
    numbered = series.scan(number=running(total(F.lit(1)))).rows
    part = F.floor((F.col("number") - 1) / max_turns).alias("part")
    sorted_turns = F.sort_array(F.collect_list(F.struct("place", "text")))
    parts = numbered.groupBy("conversation", part).agg(
        _merge_turns(sorted_turns).alias("messages")
    )
    return parts.select(
        "conversation.conv_id",
        "part",
        F.array_join(F.transform("messages", _render_message), "").alias("formatted"),
        _compute_loss_spans(F.col("messages"), trained_role).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a transcript back into the original ``(role, text)`` of each turn."""

    def parse_message(message: Column) -> Column:
        header = F.substring_index(message, "\n", 1)
        body = F.substr(message, F.length(header) + 2)
        role = F.url_decode(F.substr(header, F.lit(len(START) + 1))).alias("role")
        texts = _split(body, SEPARATOR)
        return F.transform(
            texts, lambda text: F.struct(role, unescape(text).alias("text"))
        )

    return F.flatten(
        F.transform(F.array_remove(_split(formatted, END), ""), parse_message)
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Unescape and concatenate all text covered by the loss mask."""
    texts = F.transform(
        loss_spans, lambda x: F.substr(formatted, x.start + 1, x["length"])
    )
    return F.array_join(F.transform(texts, unescape), "")


def _split(text: Column, delimiter: str) -> Column:
    return F.split(text, rf"\Q{delimiter}\E")


def _merge_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into escaped ``(role, texts)`` messages."""

    def add_turn(messages: Column, turn: Column) -> Column:
        role = F.url_encode(turn.place.role).alias("role")
        texts = F.array(escape(turn.text))
        last = F.try_element_at(messages, F.lit(-1))
        extended = F.struct(role, F.concat(last.texts, texts).alias("texts"))
        merged = F.array_append(F.slice(messages, 1, F.size(messages) - 1), extended)
        appended = F.array_append(messages, F.struct(role, texts.alias("texts")))
        return F.when(last.role == role, merged).otherwise(appended)

    return F.aggregate(turns, F.array().cast(_MESSAGES_TYPE), add_turn)


def _render_message(message: Column) -> Column:
    body = F.array_join(message.texts, SEPARATOR)
    return F.concat(F.lit(START), message.role, F.lit("\n"), body, F.lit(END))


def _compute_loss_spans(messages: Column, trained_role: str) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("at"), spans.alias("spans"))

    def scan_message(acc: Column, message: Column) -> Column:
        def scan_text(state: Column, text: Column) -> Column:
            span = F.struct(state.at.alias("start"), F.length(text).alias("length"))
            is_trained = message.role == F.url_encode(F.lit(trained_role))
            spans = F.when(is_trained, F.array_append(state.spans, span)).otherwise(
                state.spans
            )
            return make_state(state.at + F.length(text) + len(SEPARATOR), spans)

        def finish_message(state: Column) -> Column:
            return make_state(state.at - len(SEPARATOR) + len(END), state.spans)

        initial_state = make_state(
            acc.at + len(START) + F.length(message.role) + 1, acc.spans
        )
        return F.aggregate(message.texts, initial_state, scan_text, finish_message)

    return F.aggregate(
        messages, make_state(F.lit(0), F.array().cast(_SPANS_TYPE)), scan_message
    ).spans
