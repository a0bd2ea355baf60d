"""Tests for linking replies and reconstructing conversations from quoted text. All messages are synthetic."""

import re

from pyspark.sql.functions import lit, spark_partition_id

from tests.comparing import get_physical_plan, rows
from tests.llm.made_up import (
    PYTHON_OPERATORS,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tripmart.llm.quotations import (
    build_conversations,
    link_replies,
    split_quote_blocks,
)
from tripmart.session import session_settings

MESSAGES_SCHEMA = "message_id long, sent long, role string, text string"

CLUSTER_LIKE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

THREAD = [
    (50, 1, "user", "Which train goes north? I have a very\nheavy bag."),
    (
        40,
        2,
        "assistant",
        "Ann wrote:\r\n> i have a\r\n> very heavy BAG\r\n\r\nTake the lift.",
    ),
    (
        30,
        3,
        "user",
        "Where is it?\n\nBo wrote:\n> Ann wrote:\n> > I have a very heavy bag.\n>\n> Take the lift.",
    ),
    (20, 4, "assistant", "Two things.\n> Which train goes north?\nThe red one."),
    (10, 5, None, ">> Where is it?\n> A mail that was lost.\nBehind you."),
]


def collect_conversations(df):
    return {
        row[:3]: row[3]
        for row in rows(df, "conversation_id", "branches_from", "part", "turns.text")
    }


def test_parses_quote_levels_regardless_of_spacing(spark):
    text = "  own > text\nAnn wrote:\n\n> one\n>two\n > > three\n>>> four\nShe wrote:\nthis"
    [(blocks,)] = spark.range(1).select(split_quote_blocks(lit(text))).collect()
    expected = [
        (0, "  own > text\n\n"),
        (1, "one\ntwo"),
        (2, "three"),
        (3, "four"),
        (0, "She wrote:\nthis"),
    ]
    assert list(map(tuple, blocks)) == expected


def test_links_partial_rewrapped_and_nested_quotes_to_parents(spark):
    linked_df = link_replies(create_df(spark, THREAD, MESSAGES_SCHEMA))
    expected = [(10, 30, 2), (20, 50, 1), (30, 40, 1), (40, 50, 1), (50, None, None)]
    assert rows(linked_df, "message_id", "parent_id", "quote_level") == expected


def test_conversations_follow_reply_order_strip_quotes_and_isolate_unlinked_messages(
    spark,
):
    long_text = generate_text(1, 20_000).strip()
    edge_cases = [
        (1, None, None, None),
        (2, 0, "user", ""),
        (None, 9, "user", ">" * 50_000),
        (3, 0, "user", long_text),
    ]
    reply = (3, 1, "assistant", "> " + long_text.replace("\n", "\n> ") + "\nToo long.")
    result = build_conversations(
        with_conflicting_columns(
            create_df(spark, [*THREAD, THREAD[1], *edge_cases, reply], MESSAGES_SCHEMA)
        )
    )
    assert collect_conversations(result) == {
        (50, None, 0): [THREAD[0][3], "Take the lift.", "Where is it?", "Behind you."],
        (20, 50, 0): ["Two things.\n\nThe red one."],
        (1, None, 0): [""],
        (2, None, 0): [""],
        (None, None, 0): [""],
        (3, None, 0): [long_text, "Too long."],
    }
    chat = result.filter("conversation_id = 50").first().chat
    assert chat.endswith(
        "<|im_start|>user\nWhere is it?<|im_end|>\n<|im_start|>unknown\nBehind you.<|im_end|>\n"
    )


def test_shared_passage_links_to_latest_prior_message_across_partitions(spark):
    messages_df = create_df(
        spark,
        [(i, 7, "user", "> Me too.\nMe too.") for i in range(70)],
        MESSAGES_SCHEMA,
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = build_conversations(messages_df, turns_per_row=32)
    expected = [(0, part, list(range(70))[32 * part :][:32]) for part in range(3)]
    assert rows(result, "conversation_id", "part", "turns.message_id") == expected


def test_long_conversation_parts_are_distributed_across_partitions(spark):
    messages_df = create_df(
        spark,
        [(i, 7, "user", "> Me too.\nMe too.") for i in range(30)],
        MESSAGES_SCHEMA,
    )
    with session_settings(spark, CLUSTER_LIKE_CONFIG):
        result = build_conversations(messages_df, turns_per_row=2).withColumn(
            "task", spark_partition_id()
        )
        actual = rows(result, "conversation_id", "part", "turns.message_id", "task")
    assert [row[:3] for row in actual] == [
        (0, part, [2 * part, 2 * part + 1]) for part in range(15)
    ]
    assert len({partition_id for *_, partition_id in actual}) >= 4


def test_heavily_duplicated_and_quoted_message_does_not_cause_skew(
    spark, written_plans
):
    duplicate_notices = [(0, 0, "user", "The list is moving.")] * 200
    replies = [
        (i, i, "user", f"> The list is moving.\nNoted by {i}.") for i in range(1, 201)
    ]
    with session_settings(spark, CLUSTER_LIKE_CONFIG):
        linked_df = link_replies(
            create_df(spark, duplicate_notices + replies, MESSAGES_SCHEMA)
        )
        assert rows(linked_df, "message_id", "parent_id") == [
            (0, None),
            *((i, 0) for i in range(1, 201)),
        ]
        plan = get_physical_plan(linked_df)
    assert "HashAggregate" in written_plans[0].rpartition("Exchange")[2]
    assert re.search(r"SortMergeJoin \[parent#\w+, _salt#\w+\]", plan)
    assert not [
        name
        for name in PYTHON_OPERATORS
        for plan_text in (plan, *written_plans)
        if name in plan_text
    ]


def test_messages_link_only_within_their_scope(spark):
    messages = [
        (1, 1, "a", "Hello.", "x"),
        (2, 2, "a", "Hello.", None),
        (3, 3, "b", "> Hello.", "x"),
    ]
    messages += [(4, 4, "b", "> Hello.", None), (5, 5, "b", "> Hello.", "y")]
    linked_df = link_replies(
        create_df(spark, messages, f"{MESSAGES_SCHEMA}, list string"), scope="list"
    )
    assert rows(linked_df, "message_id", "parent_id") == [
        (1, None),
        (2, None),
        (3, 1),
        (4, 2),
        (5, None),
    ]


def test_empty_input_returns_no_conversations(spark):
    assert build_conversations(create_df(spark, [], MESSAGES_SCHEMA)).isEmpty()
