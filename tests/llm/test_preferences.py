"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
import re
from collections import defaultdict

import pytest

from spokeflow.llm.preferences import ChatTemplate, format_preferences
from spokeflow.sources.tables import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import force_large_table_paths, get_physical_plan, to_sorted_tuples

TURN_SCHEMA = "pair_id long, turn int, role string, text string"


def rendered(turns: list[tuple]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def trained(turns: list[tuple]) -> list[str]:
    return [f"{text}<|im_end|>" for role, text in turns if role == "assistant"]


def build_expected_example(chosen: list[tuple], rejected: list[tuple]) -> list:
    prefix_len = 0
    while (
        chosen[prefix_len : prefix_len + 1]
        == rejected[prefix_len : prefix_len + 1]
        != []
    ):
        prefix_len += 1
    completions = chosen[prefix_len:], rejected[prefix_len:]
    return [
        prefix_len,
        rendered(chosen[:prefix_len]),
        *map(rendered, completions),
        *map(trained, completions),
    ]


@pytest.mark.parametrize("turns_per_part", [1_024, 3])
def test_random_pairs_match_reference_rendering(spark, turns_per_part):
    rng = random.Random(0)

    def generate_turns() -> list[tuple]:
        texts = ["", "Yes.", "😀 naïve\n", "<|im_end|>"]
        count = rng.randrange(5)
        return [
            (rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(count)
        ]

    prompts = [[("system", "Be brief."), *generate_turns()] for _ in range(300)]
    pairs = [
        (prompt + generate_turns(), prompt + generate_turns()) for prompt in prompts
    ]
    chosen, rejected = (
        [
            (pair_id, i, *turn)
            for pair_id, pair in enumerate(pairs)
            for i, turn in enumerate(pair[side])
        ][::-1]
        for side in (0, 1)
    )
    input_dfs = (
        create_local_df(spark, rows, TURN_SCHEMA) for rows in (chosen, rejected)
    )
    examples = format_preferences(*input_dfs, turns_per_part=turns_per_part)

    actual = defaultdict(lambda: [0, "", "", "", [], []])
    for row in examples.orderBy("pair_id", "part").collect():
        loss_spans = [
            [row[side][start:end] for start, end in row[f"{side}_mask"]]
            for side in ("chosen", "rejected")
        ]
        actual[row.pair_id] = [
            acc + x for acc, x in zip(actual[row.pair_id], [*row[2:6], *loss_spans])
        ]
    assert actual == {
        pair_id: build_expected_example(*pair) for pair_id, pair in enumerate(pairs)
    }
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_physical_plan(examples)
    )


@pytest.mark.parametrize("large", [False, True])
def test_deduplicates_repeated_turns(spark, large):
    base_df = (force_large_table_paths(spark) if large else spark).range(20_000)
    turn_exprs = "1L AS pair_id", "least(id, 1) AS turn", "'a' AS role"
    chosen = base_df.selectExpr(*turn_exprs, "string(id) AS text")
    rejected = base_df.selectExpr(*turn_exprs, "repeat('x', int(least(id, 3))) AS text")
    examples = format_preferences(
        chosen, rejected, ChatTemplate("[", "]", ".", "", ("a",))
    )
    assert to_sorted_tuples(examples, "prompt", "chosen", "rejected") == [
        ("", "[a]0.[a]1.", "[a].[a]x.")
    ]


def test_handles_edge_case_turns(spark):
    long_text = "x" * 3_000_000
    shared_turns = [
        (1, 0, None, None),
        (1, 5, "a", long_text),
        (None, 0, "u", "lost"),
        (2, None, "u", "lost"),
    ]
    chosen = [
        *shared_turns,
        *shared_turns,
        (2, 0, "a", "z"),
        (2, 0, "a", "y"),
        (3, 0, "u", "q"),
        (3, 1, "a", "r"),
    ]
    rejected = [*shared_turns, (3, 1, "a", "r")]
    input_dfs = (
        create_local_df(spark, rows, TURN_SCHEMA) for rows in (chosen, rejected)
    )
    input_dfs = [with_conflicting_columns(df, "chosen", "part") for df in input_dfs]
    template = ChatTemplate("[", "]", ".", "", ("a",))

    examples = format_preferences(*input_dfs, template)
    assert to_sorted_tuples(examples, "pair_id", "prompt", "chosen", "rejected") == [
        (1, f"[].[a]{long_text}.", "", ""),
        (2, "", "[a]y.", ""),
        (3, "", "[u]q.[a]r.", "[a]r."),
    ]
    assert format_preferences(*(df.limit(0) for df in input_dfs)).isEmpty()
