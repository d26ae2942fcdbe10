"""Tests for reply tree path selection and chat template formatting. All turns are synthetic."""

import random
from statistics import mean

from pyspark.sql.functions import col

from playweave.llm.chat import format_conversations, extract_masked_texts, parse_turns
from playweave.llm.reply_trees import select_best_paths, build_linear_threads
from playweave.llm.tables import CONVERSATIONS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    table,
    add_extra_columns,
)
from tests.support import assert_same_rows, collect_tuples

MESSAGE_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, score double, role string, text string"
CONTROL_SEQUENCES = [
    *"\\#\n",
    r"\h",
    r"\b",
    r"\e",
    r"\c",
    "###",
    "### user: ",
    "</turn>",
    "</turn",
    ": ",
]


def reference_conversation_paths(
    conv_id, messages: dict[int, tuple], top_k: int
) -> list[tuple]:
    paths = []
    for leaf in messages.keys() - {parent for parent, _ in messages.values()}:
        path = [leaf]
        while messages[path[0]][0] in messages and len(path) <= len(messages):
            path.insert(0, messages[path[0]][0])
        if len(path) <= len(messages):
            paths.append(
                (
                    -mean(messages[node][1] or 0.0 for node in path),
                    -len(path),
                    leaf,
                    path,
                )
            )
    return [
        (conv_id, branch, -neg_score, len(path), position, node)
        for branch, (neg_score, _, _, path) in enumerate(sorted(paths)[:top_k], 1)
        for position, node in enumerate(path)
    ]


def test_best_paths_match_brute_force(spark):
    rng = random.Random(6)

    def generate_tree(size: int, max_gap: int) -> dict[int, tuple]:
        parents = [
            None,
            *(rng.randrange(max(0, node - max_gap), node) for node in range(1, size)),
        ]
        return {
            node: (parent, rng.choice([0.0, 1.0, 2.0, None]))
            for node, parent in enumerate(parents)
        }

    trees = {
        conv_id: generate_tree(1 + 3 * conv_id, 1 + conv_id % 4)
        for conv_id in range(10)
    }
    trees[None] = generate_tree(12, 5)
    trees[20] = {0: (None, 1.0)} | {
        node: (0, float(node % 5)) for node in range(1, 300)
    }
    trees[21] = {
        1: (2, 9.0),
        2: (1, 9.0),
        3: (2, 9.0),
        4: (4, 9.0),
        5: (99, 0.0),
        6: (5, 1.0),
    }
    rows = [
        (conv_id, node, *rest)
        for conv_id, tree in trees.items()
        for node, rest in tree.items()
    ]
    messages = add_extra_columns(
        table(spark, rows + rows[:50], MESSAGE_SCHEMA), "node", "up", "position"
    )
    expected = [
        row
        for conv_id, tree in trees.items()
        for row in reference_conversation_paths(conv_id, tree, 3)
    ]
    assert_same_rows(collect_tuples(select_best_paths(messages, per_tree=3)), expected)


def test_formats_one_conversation_per_selected_branch(spark):
    rows = [(1, 1, None, 0.0, "user", "Hi"), (1, 2, 1, 1.0, "assistant", "Go ###")]
    rows += [(1, 3, 1, 5.0, "assistant", "Hello")] * 2 + [
        (1, 4, 1, -1.0, "assistant", "No")
    ]
    chats = (
        format_conversations(table(spark, rows, MESSAGE_SCHEMA), per_tree=2)
        .sort("branch")
        .collect()
    )
    assert [chat.formatted for chat in chats] == [
        "### user: Hi</turn>\n### assistant: Hello</turn>\n",
        "### user: Hi</turn>\n### assistant: Go \\h</turn>\n",
    ]
    assert [tuple(span) for span in chats[0].loss_mask] == [(35, 40)]
    assert format_conversations(table(spark, [], MESSAGE_SCHEMA)).count() == 0


def test_arbitrary_turns_round_trip_through_template(spark):
    rng = random.Random(7)
    injection_texts = ["".join(rng.choices(CONTROL_SEQUENCES, k=6)) for _ in range(150)]
    texts = [*EDGE_CASE_TEXTS, "\ufeffmarked", *injection_texts]
    roles = ["user", "assistant", "assistant", None, "a: b</turn>\n### ", "\\"]
    rows = [
        (i % 25 or None, rng.choice([0, 1, 2, None]), rng.choice(roles), text)
        for i, text in enumerate(texts)
    ]
    rows += rows[:20] + [
        (30, turn, "assistant", text) for turn, text in enumerate(texts[:11])
    ]
    chats = format_conversations(
        build_linear_threads(table(spark, rows, CONVERSATIONS.ddl))
    )
    assert_no_python_udfs(chats)
    formatted = col("formatted")
    parsed_rows = chats.select(
        "conv_id",
        formatted,
        parse_turns(formatted),
        extract_masked_texts(formatted, col("loss_mask")),
    ).collect()

    def nulls_last_key(row: tuple) -> list:
        return [(value is None, value) for value in row[1:]]

    assert len(parsed_rows) == 26
    for conv_id, text, turns, masked_texts in parsed_rows:
        conv_rows = sorted(
            (row for row in rows if row[0] == conv_id), key=nulls_last_key
        )
        assert [*map(tuple, turns)] == [
            (role or "", content or "") for _, _, role, content in conv_rows
        ]
        assert masked_texts == [
            content or "" for _, _, role, content in conv_rows if role == "assistant"
        ]
        assert text.count("###") == text.count("</turn>") == len(conv_rows)


def test_splits_long_conversation_into_parts(spark, large_data_paths):
    rows = [(1, turn, "assistant", str(turn)) for turn in range(7)]
    messages = build_linear_threads(table(spark, rows, CONVERSATIONS.ddl))
    parts = format_conversations(messages, turns_per_part=3).sort("part")
    texts = extract_masked_texts(col("formatted"), col("loss_mask"))
    assert collect_tuples(parts.select("parts", texts)) == [
        (3, [*"012"]),
        (3, [*"345"]),
        (3, ["6"]),
    ]
