"""Formats the best paths of reply trees as training texts with a loss mask, and parses them back.

Each turn is serialized as ``### role: text</turn>`` followed by a newline. Control strings in roles
and texts are escaped as a backslash and a letter, so that a message cannot inject a turn.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    ceil,
    col,
    collect_list,
    concat,
    decode,
    encode,
    floor,
    lag,
    lit,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from playweave.llm.columns import let, coalesce_to_empty
from playweave.llm.reply_trees import select_best_paths, node
from playweave.llm.tables import broadcast_if_small
from playweave.operators.ranking import collect_in_rank_order

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
TEXT_ESCAPES = {"\\": r"\b", "###": r"\h", "</turn>": r"\e"}
ROLE_ESCAPES = TEXT_ESCAPES | {":": r"\c"}
TURNS_PER_PART = 4096
UTF32_BYTES = 4


def format_conversations(
    messages: DataFrame,
    per_tree: int = 1,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return one row per path chosen by :func:`select_best_paths`. Scans ``messages`` twice.

    Each row has ``conv_id``, ``branch``, ``path_score``, the ``formatted`` text and its
    ``loss_mask``: the ``start`` and ``end`` offsets of each text from a trained role. A path with
    more than ``turns_per_part`` turns is split into ``parts`` rows, numbered from 0 by ``part``,
    so that no task collects an unbounded conversation. Texts are never truncated. A null ``role``
    or ``text`` is treated as empty. Messages are deduplicated by id, keeping the first by role and
    text. Other columns are ignored, and empty input produces no rows.
    """
    role = _escape(coalesce_to_empty("role"), ROLE_ESCAPES)
    text = _escape(coalesce_to_empty(), TEXT_ESCAPES)
    escaped_messages = messages.select(
        node().alias("node"),
        concat(lit(TURN_START), role, lit(ROLE_END)).alias("header"),
        text.alias("body"),
        coalesce_to_empty("role").isin(*trained_roles).alias("trained"),
    )
    path_nodes = select_best_paths(messages, per_tree).select(
        node().alias("node"), "branch", "path_score", "depth", "position"
    )
    path_messages = escaped_messages.join(
        broadcast_if_small(path_nodes), "node"
    ).withColumns(
        {
            "conv_id": col("node.conv_id"),
            "part": floor(col("position") / turns_per_part),
            "parts": ceil(col("depth") / turns_per_part),
        }
    )

    window = Window.partitionBy("conv_id", "branch", "part").orderBy(
        "position", "header", "body"
    )
    is_duplicate = lag("position").over(window).eqNullSafe(col("position"))
    turn = concat("header", "body", lit(TURN_END))
    end = F.sum(F.length(turn)).over(window.rowsBetween(Window.unboundedPreceding, 0))
    turns = path_messages.withColumn("is_repeat", is_duplicate).filter("NOT is_repeat")
    turns = turns.withColumn("end", end - len(TURN_END))
    span = struct((col("end") - F.length("body")).alias("start"), "end")
    return turns.groupBy("conv_id", "branch", "path_score", "part", "parts").agg(
        array_join(collect_in_rank_order(turn, rank="position"), "").alias("formatted"),
        sort_array(collect_list(when(col("trained"), span))).alias("loss_mask"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the unescaped ``role`` and ``text`` of each turn."""

    def parse_turn(fields: Column) -> Column:
        role = _unescape(substr(fields[0], lit(len(TURN_START) + 1)), ROLE_ESCAPES)
        return struct(
            role.alias("role"), _unescape(fields[1], TEXT_ESCAPES).alias("text")
        )

    turns = array_remove(split(formatted, TURN_END), "")
    return transform(turns, lambda turn: let(split(turn, ROLE_END, 2), parse_turn))


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped text of each span in the loss mask.

    Spans are sliced from a fixed-width encoding, so seeking to an offset needs no scan. Each slice
    starts one character early, because decoding would drop a leading byte order mark.
    """

    def extract_span(encoded: Column, span: Column) -> Column:
        start = span["start"] - 1
        length = span["end"] - span["start"] + 1
        span_bytes = substr(encoded, UTF32_BYTES * start + 1, UTF32_BYTES * length)
        return _unescape(substr(decode(span_bytes, "UTF-32"), lit(2)), TEXT_ESCAPES)

    utf32_text = encode(formatted, "UTF-32")
    return let(
        utf32_text,
        lambda encoded: transform(loss_mask, lambda span: extract_span(encoded, span)),
    )


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    for control, escaped in escapes.items():
        text = replace(text, lit(control), lit(escaped))
    return text


def _unescape(text: Column, escapes: dict[str, str]) -> Column:
    for control, escaped in reversed(escapes.items()):
        text = replace(text, lit(escaped), lit(control))
    return text
