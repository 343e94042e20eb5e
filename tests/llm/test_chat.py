"""Tests for conversation snapshot deduplication and rendering, validated by pairwise comparison. All turns are synthetic."""

import random

import pytest

from metropanel.llm import queries
from metropanel.llm.chat import ChatTemplate, format_conversations
from tests.builders import make_df, largest_partition_share, collect_sorted
from tests.llm.corpus import with_extra_columns, get_executed_plan

CHATML = "<|im_start|>{}\n{}<|im_end|>\n"
PLAIN_TEMPLATE = ChatTemplate("[", "]", ";")


def make_turns(rows):
    return make_df("conv_id long, turn long, role string, text string", rows)


def brute_force(rows):
    conversations = {}
    for conv_id, _, role, text in sorted(rows):
        conversations.setdefault(conv_id, []).append((role, text))
    return {
        conv_id: (
            list(conversations.values()).count(turns),
            "".join(CHATML.format(*turn) for turn in turns),
        )
        for conv_id, turns in conversations.items()
        if not any(
            other[: len(turns)] == turns and (other != turns or other_id < conv_id)
            for other_id, other in conversations.items()
        )
    }


def join_parts(df):
    conversations = {}
    for conv_id, _, n_copies, text in collect_sorted(
        df, "conv_id", "part", "n_copies", "text"
    ):
        conversations[conv_id] = n_copies, conversations.get(conv_id, (0, ""))[1] + text
    return conversations


@pytest.mark.parametrize("turns_per_part", [4096, 3])
def test_drops_prefix_and_duplicate_conversations_regardless_of_turn_numbering(
    turns_per_part,
):
    rng, rows = random.Random(1), []
    for conv_id in range(150):
        turn_numbers = sorted(rng.sample(range(-4, 14), rng.randint(1, 5)))
        rows += [
            (
                conv_id,
                turn,
                *rng.choice([("user", "a"), ("user", "b"), ("assistant", "a")]),
            )
            for turn in turn_numbers
        ]
    expected = brute_force(rows)
    assert (
        join_parts(
            format_conversations(make_turns(rows), turns_per_part=turns_per_part)
        )
        == expected
    )
    assert (
        10 < len(expected) < 100
        and max(n_copies for n_copies, _ in expected.values()) > 1
    )


def test_renders_edge_case_turns_with_training_spans():
    rows = [
        (1, 0, "user", "hé😀"),
        (1, 1, "assistant", "ok"),
        (1, 1, "assistant", "ok"),
        (1, None, None, "last"),
    ]
    rows += [
        (1, 2, "user", "tie"),
        (1, 2, "assistant", None),
        (None, 0, "user", "lost"),
    ]
    rows.append((2, 0, "user", "x" * 3_000_000))
    first, second = collect_sorted(
        format_conversations(with_extra_columns(make_turns(rows)), PLAIN_TEMPLATE)
    )
    assert first[:5] == (
        1,
        0,
        5,
        1,
        "[user]hé😀;[assistant]ok;[assistant];[user]tie;[unknown]last;",
    )
    assert [first[4][start:end] for start, end in first[5]] == ["ok;", ";"]
    assert second == (2, 0, 1, 1, f"[user]{'x' * 3_000_000};", [])


def test_splits_large_conversation_across_partitions_without_python_udfs(
    large_data_plans,
):
    rows = [
        (conv_id, turn, "user", str(turn))
        for conv_id, n_turns in ((1, 3999), (2, 4000))
        for turn in range(n_turns)
    ]
    result_df = format_conversations(make_turns(rows), turns_per_part=50)
    assert collect_sorted(result_df, "conv_id", "part", "n_turns") == [
        (2, part, 50) for part in range(80)
    ]
    assert largest_partition_share(result_df) < 0.3
    assert (
        "Python" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("Exchange") == 2
    )


def test_empty_input_returns_no_rows():
    assert collect_sorted(format_conversations(make_turns([]))) == []


def test_query_matches_brute_force(spark, medium_data):
    turns = collect_sorted(spark.read.parquet(f"{medium_data}/conversations.parquet"))
    assert join_parts(queries.chat_texts(spark, medium_data)) == brute_force(turns)
