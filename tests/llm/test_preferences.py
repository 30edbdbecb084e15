"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from itertools import takewhile

import pytest
from tokenizers import Tokenizer

from tests.helpers import get_physical_plan
from tests.llm.corpus import generate_text, with_conflicting_columns
from tiercast.llm.preferences import (
    ChatTemplate,
    format_grouped_pairs,
    format_preferences,
    group_turns,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
END, END_ID = "<|endoftext|>", 50256


def render_turns(turns):
    return "".join(f"<|{role}|>\n{text}{END}" for role, text in turns)


def to_turn_rows(conversations):
    return [
        (conv_id, turn_no, *turn)
        for conv_id, turns in enumerate(conversations)
        for turn_no, turn in enumerate(turns)
    ]


@pytest.fixture(scope="module")
def formatted(table, byte_bpe):
    def format_and_collect(chosen, rejected, **options):
        input_dfs = (
            with_conflicting_columns(table(rows, TURN_SCHEMA))
            for rows in (chosen, rejected)
        )
        return (
            format_preferences(*input_dfs, byte_bpe, **options)
            .orderBy("conv_id", "part")
            .collect()
        )

    return format_and_collect


@pytest.mark.parametrize("turns_per_row", [2, 1024])
def test_pairs_split_after_longest_common_prefix(formatted, byte_bpe, turns_per_row):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(byte_bpe)

    def generate_turns(max_turns):
        roles = ["user", "assistant"]
        texts = ["Yes.", "Nö\n", " two words"]
        return [
            (rng.choice(roles), rng.choice(texts))
            for _ in range(rng.randint(0, max_turns))
        ]

    prefixes = [[("system", "Be brief."), *generate_turns(4)] for _ in range(150)]
    sides = {
        name: [prefix + generate_turns(3) for prefix in prefixes]
        for name in ("chosen", "rejected")
    }
    rows = formatted(
        to_turn_rows(sides["chosen"])[::-1],
        to_turn_rows(sides["rejected"]),
        turns_per_row=turns_per_row,
    )
    for conv_id, pair in enumerate(zip(*sides.values(), strict=True)):
        parts = [row for row in rows if row.conv_id == conv_id]
        prefix_len = len(
            list(
                takewhile(
                    lambda turn_pair: turn_pair[0] == turn_pair[1],
                    zip(*pair, strict=False),
                )
            )
        )
        assert sum(part.n_prompt_turns for part in parts) == prefix_len
        assert "".join(part.prompt for part in parts) == render_turns(
            pair[0][:prefix_len]
        )
        answers = [
            "".join(
                text + END for role, text in turns[prefix_len:] if role == "assistant"
            )
            for turns in pair
        ]
        assert {part.trainable for part in parts} == {all(answers)}
        for name, turns, answer in zip(sides, pair, answers, strict=True):
            assert "".join(part[name] for part in parts) == render_turns(
                turns[prefix_len:]
            )
            ids_with_mask = [
                zip(part[f"{name}_ids"], part[f"{name}_mask"], strict=True)
                for part in parts
            ]
            assert (
                tokenizer.decode(
                    [
                        token
                        for part in ids_with_mask
                        for token, in_loss in part
                        if in_loss
                    ],
                    False,
                )
                == answer
            )
    for row in rows:
        assert all(
            tokenizer.decode(row[f"{name}_ids"], False) == row[name]
            for name in ("prompt", *sides)
        )


def test_handles_edge_case_turns(formatted):
    long_answer = generate_text(200_000, "answer")
    shared_rows = [
        (None, None, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (3, 0, "user", f"x{END}y"),
    ]
    chosen = [
        *shared_rows,
        *shared_rows,
        (None, 5, "assistant", long_answer),
        (2, 0, "assistant", "alone"),
    ]
    null_key, tied, chosen_only, injected_end = formatted(
        chosen, [*shared_rows, (None, 5, "assistant", "")]
    )
    assert (null_key.conv_id, null_key.prompt, null_key.trainable) == (
        None,
        render_turns([("unknown", "")]),
        True,
    )
    assert (
        null_key.chosen == render_turns([("assistant", long_answer)])
        and sum(null_key.rejected_mask) == 1
    )
    assert (tied.prompt, tied.chosen, tied.rejected_ids) == (
        render_turns([("user", "a"), ("user", "b")]),
        "",
        [],
    )
    assert (chosen_only.prompt, chosen_only.rejected, chosen_only.trainable) == (
        "",
        "",
        False,
    )
    assert injected_end.prompt_ids.count(END_ID) == 1


def test_pairs_derived_from_grouped_turns_shuffle_once(table, byte_bpe):
    turns = [("user", "Hi"), ("assistant", "Hello"), ("user", "Bye")]
    grouped_df = group_turns(
        with_conflicting_columns(
            table(to_turn_rows([turns, turns]), TURN_SCHEMA)
        ).repartition(2)
    )
    pair_exprs = [
        "turns AS chosen",
        "if(conv_id = 0, slice(turns, 1, 1), NULL) AS rejected",
    ]
    result_df = format_grouped_pairs(
        grouped_df.selectExpr("conv_id", "part", *pair_exprs), byte_bpe
    )
    assert get_physical_plan(result_df).count("Exchange hash") == 1
    truncated, chosen_only = result_df.orderBy("conv_id").collect()
    assert (truncated.prompt, truncated.chosen, truncated.rejected) == (
        render_turns(turns[:1]),
        render_turns(turns[1:]),
        "",
    )
    assert (chosen_only.prompt, chosen_only.chosen, chosen_only.rejected_ids) == (
        "",
        render_turns(turns),
        [],
    )


def test_accepts_empty_input_and_rejects_unknown_end_token(formatted):
    assert formatted([], []) == []
    with pytest.raises(ValueError, match="no token"):
        formatted([], [], template=ChatTemplate(end_token="<|nowhere|>"))
