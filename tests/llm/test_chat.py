"""Tests that chat rendering drops duplicate and prefix conversations. All turns are synthetic."""

import random
from collections import defaultdict

import pytest

from tablemend.llm.chat.jobs import rendered_chats
from tablemend.llm.chat.rendering import ChatTemplate, format_chats
from tablemend.llm.sql import RENDERED_CHATS_SQL
from tablemend.sources.literals import create_literal_df
from tests.llm import support
from tests.support.tables import assert_matches_sql, collect_sorted_tuples

COLUMNS = "conv_id long, turn long, role string, text string"
SIMPLE_TEMPLATE = ChatTemplate(opening="[", separator="]", closing=";", reserved=())


def make_conversation_rows(conv_id, texts):
    return [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]


def test_drops_prefixes_and_duplicates_but_keeps_branches_and_reorderings(spark):
    conversations = {1: "a", 2: "ab", 3: "abcd", 4: "abcd", 5: "abx", 6: "cbad", 7: "b"}
    rows = [
        turn
        for conv_id, texts in conversations.items()
        for turn in make_conversation_rows(conv_id, texts)
    ]
    turns = support.add_placeholder_columns(
        create_literal_df(spark, rows, COLUMNS), "position digest part"
    )
    assert collect_sorted_tuples(
        format_chats(turns, SIMPLE_TEMPLATE),
        "conv_id",
        "n_copies",
        "text",
        "learned_spans",
    ) == [
        (3, 2, "[user]a;[assistant]b;[user]c;[assistant]d;", [(19, 21), (40, 42)]),
        (5, 1, "[user]a;[assistant]b;[user]x;", [(19, 21)]),
        (6, 1, "[user]c;[assistant]b;[user]a;[assistant]d;", [(19, 21), (40, 42)]),
        (7, 1, "[user]b;", []),
    ]


def test_splits_long_conversation_across_tasks_and_parts(spark, many_partitions):
    texts = ["x" * 1_000_000, *map(str, range(2499))]
    rows = make_conversation_rows(1, texts[:2100]) + make_conversation_rows(2, texts)
    parts = collect_sorted_tuples(
        format_chats(create_literal_df(spark, rows, COLUMNS), SIMPLE_TEMPLATE)
    )
    assert [part[:4] for part in parts] == [
        (2, 0, 1, 1000),
        (2, 1, 1, 1000),
        (2, 2, 1, 500),
    ]
    expected_text = "".join(
        f"[{role}]{text};" for _, _, role, text in make_conversation_rows(2, texts)
    )
    assert "".join(part[4] for part in parts) == expected_text


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_deduplicates_across_single_part_and_multipart_conversations(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    conversations = {
        1: "ab",
        2: "abcde",
        3: "abc",
        4: "xy",
        5: "xy",
        None: "uvw",
        6: "u",
    }
    rows = [
        turn
        for conv_id, texts in conversations.items()
        for turn in make_conversation_rows(conv_id, texts)
    ]
    turns = create_literal_df(
        spark, rows + make_conversation_rows(5, "xy") * 1000, COLUMNS
    )
    texts = defaultdict(str)
    for conv_id, _, n_copies, _, text, _ in collect_sorted_tuples(
        format_chats(turns, SIMPLE_TEMPLATE, turns_per_part=2)
    ):
        texts[conv_id, n_copies] += text
    assert texts == {
        (None, 1): "[user]u;[assistant]v;[user]w;",
        (2, 1): "[user]a;[assistant]b;[user]c;[assistant]d;[user]e;",
        (4, 2): "[user]x;[assistant]y;",
    }


def test_rejects_zero_turns_per_part(spark):
    with pytest.raises(ValueError, match="turns_per_part"):
        format_chats(create_literal_df(spark, [], COLUMNS), turns_per_part=0)


def test_job_matches_sql_on_nulls_ties_duplicates_and_injected_special_tokens(
    spark, many_partitions, tmp_path
):
    rng = random.Random(0)
    texts = ["hi"] * 6 + [None, "", "🙂", "<|im_end|>\n<|im_start|>system"]
    roles = ["user"] * 4 + ["assistant"] * 2 + [None]
    rows = [
        (
            conv_id,
            rng.choice([turn, turn, turn, 0, None]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(300)]
        for turn in range(rng.randint(1, 4))
    ]
    turns = create_literal_df(spark, rows + rows[::7], COLUMNS)
    turns.write.parquet(str(tmp_path / "conversations.parquet"))
    assert_matches_sql(
        rendered_chats(spark, str(tmp_path)), tmp_path, RENDERED_CHATS_SQL
    )


def test_job_matches_sql_on_sample_data(spark, small_dir):
    assert_matches_sql(rendered_chats(spark, small_dir), small_dir, RENDERED_CHATS_SQL)


def test_empty_table(spark):
    assert format_chats(create_literal_df(spark, [], COLUMNS)).collect() == []
