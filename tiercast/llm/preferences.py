"""Format preference pairs for training: two conversations' common prefix is the prompt, the rest are completions."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tiercast.functions.values import column
from tiercast.llm.arrays import balanced_slices, lengths_to_offsets, to_list_array
from tiercast.llm.encoders import ENCODING_BATCH_BYTES, Encoder, load_encoder
from tiercast.llm.frames import (
    WorkerBroadcast,
    limit_arrow_batches,
    checkpoint_and_release,
    text_or_empty,
)
from tiercast.operators.joins import LookupTable

UNKNOWN_ROLE = "unknown"
TURNS_PER_ROW = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``role_prefix``, its role, ``role_suffix``, its text and the special ``end_token``."""

    role_prefix: str = "<|"
    role_suffix: str = "|>\n"
    end_token: str = "<|endoftext|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def segments(self, turns: Column) -> Column:
        """Split each turn into a header and a text segment, each flagged with whether it counts towards the loss."""

        def make_segment(text: Column, trained: Column) -> Column:
            return struct(text.alias("text"), trained.alias("trained"))

        def split_turn(turn: Column) -> Column:
            body = make_segment(turn.text, turn.role.isin(*self.trained_roles))
            return array(make_segment(self._header(turn), lit(False)), body)

        return flatten(transform(turns, split_turn))

    def render(self, turns: Column) -> Column:
        rendered = transform(
            turns,
            lambda turn: concat(self._header(turn), turn.text, lit(self.end_token)),
        )
        return array_join(rendered, "")

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.role_prefix), turn.role, lit(self.role_suffix))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
    key: str = "conv_id",
) -> DataFrame:
    """Pair two tables of turns (``key``, ``turn``, ``role``, ``text``) and split each pair at its first differing turn.

    Each output row has ``key``, ``part``, ``n_prompt_turns``, the rendered ``prompt``, ``chosen`` and ``rejected``,
    their token ids, and a loss mask per completion that is 1 on the text and end token of turns with a trained role.
    ``trainable`` is true if both completions contain such a turn. An end token string that appears inside a text is
    encoded as plain text and does not end the turn.

    Turns numbered ``turns_per_row`` or higher go into additional parts, so no task collects an unbounded conversation.
    Identical conversations go entirely into the prompt; an unmatched one has no prompt and an empty other side. Null
    keys match each other, null turn numbers sort first, null roles become ``unknown`` and null texts become empty.
    Rows are deduplicated, and ties on turn number are broken by role and text. Other columns are ignored.
    """
    turns = _select_turns(chosen, key, turns_per_row, "chosen").unionByName(
        _select_turns(rejected, key, turns_per_row, "rejected"),
        allowMissingColumns=True,
    )
    pairs = turns.groupBy(column(key), "part").agg(
        _collect_sorted_set("chosen"), _collect_sorted_set("rejected")
    )
    return format_grouped_pairs(pairs, tokenizer_path, template, key)


def group_turns(
    turns: DataFrame, turns_per_row: int = TURNS_PER_ROW, key: str = "conv_id"
) -> DataFrame:
    """Group turns into rows of ``key``, ``part`` and ``turns``, a sorted array of ``(number, role, text)``.

    Parts, nulls, duplicate rows and ties are handled as in ``format_preferences``.
    """
    return (
        _select_turns(turns, key, turns_per_row, "turns")
        .groupBy(column(key), "part")
        .agg(_collect_sorted_set("turns"))
    )


def format_grouped_pairs(
    pairs: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    key: str = "conv_id",
) -> DataFrame:
    """Like ``format_preferences``, for ``key``, ``part``, ``chosen`` and ``rejected`` rows in ``group_turns`` format.

    A null side is treated as empty, and duplicate rows are kept. Each row is split within its partition. If any pair
    has multiple parts, a preliminary pass finds the turn at which those pairs diverge.
    """
    encoder = load_encoder(tokenizer_path, special_strings=False)
    end_id = encoder.token_id(template.end_token)
    if end_id is None:
        raise ValueError(f"The tokenizer has no token {template.end_token!r}")
    limit_arrow_batches(pairs.sparkSession)
    broadcast_encoder = WorkerBroadcast(pairs.sparkSession, encoder)

    @arrow_udf("struct<ids: array<int>, mask: array<tinyint>>")
    def encode(segments: pa.Array) -> pa.Array:
        return _encode_segments(segments, broadcast_encoder.value, end_id)

    def is_prompt_turn(turn: Column) -> Column:
        return col("fork").isNull() | (turn.number < col("fork"))

    col_names = ("prompt", "chosen", "rejected")
    side_cols = (coalesce(name, array()).alias(name) for name in col_names[1:])
    parts = _with_divergence_turn(
        pairs.select(column(key).alias("pair"), "part", *side_cols), template
    ).withColumns(
        {
            "prompt": F.filter("chosen", is_prompt_turn),
            "chosen": F.filter("chosen", lambda turn: ~is_prompt_turn(turn)),
            "rejected": F.filter("rejected", lambda turn: ~is_prompt_turn(turn)),
        }
    )
    encoded = parts.withColumns(
        {f"{name}_tokens": encode(template.segments(col(name))) for name in col_names}
    )
    return encoded.select(
        col("pair").alias(key),
        "part",
        size("prompt").alias("n_prompt_turns"),
        "trainable",
        *(template.render(col(name)).alias(name) for name in col_names),
        *(col(f"{name}_tokens.ids").alias(f"{name}_ids") for name in col_names),
        *(col(f"{name}_tokens.mask").alias(f"{name}_mask") for name in col_names[1:]),
    )


def _select_turns(
    df: DataFrame, key: str, turns_per_row: int, output_col: str
) -> DataFrame:
    turn_number = coalesce(col("turn").cast("long"), lit(-(2**63)))
    role = when(col("role").isNull(), UNKNOWN_ROLE).otherwise(text_or_empty("role"))
    return df.select(
        column(key),
        floor(greatest(turn_number, lit(0)) / turns_per_row).alias("part"),
        struct(
            turn_number.alias("number"),
            role.alias("role"),
            text_or_empty("text").alias("text"),
        ).alias(output_col),
    )


def _collect_sorted_set(col_name: str) -> Column:
    return sort_array(collect_set(col_name)).alias(col_name)


def _with_divergence_turn(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add ``fork``, the first turn number at which a pair differs across all of its parts, and ``trainable``."""

    def number_if_different(left: Column, right: Column) -> Column:
        return when(~left.eqNullSafe(right), least(left.number, right.number))

    def last_trained_turn(side: str) -> Column:
        return array_max(
            F.filter(side, lambda turn: turn.role.isin(*template.trained_roles)).number
        )

    stat_cols = {
        "fork": array_min(zip_with("chosen", "rejected", number_if_different)),
        "good": last_trained_turn("chosen"),
        "bad": last_trained_turn("rejected"),
    }
    annotated = parts.withColumns(stat_cols)
    multipart_keys = checkpoint_and_release(
        parts.filter("part > 0").select("pair").distinct()
    )
    if not multipart_keys.isEmpty():
        multipart_rows = (
            LookupTable(multipart_keys, ["pair"])
            .attach(parts, "semi")
            .withColumns(stat_cols)
        )
        aggregates = struct(
            F.min("fork").alias("fork"),
            F.max("good").alias("good"),
            F.max("bad").alias("bad"),
        )
        pair_stats = LookupTable(
            checkpoint_and_release(
                multipart_rows.groupBy("pair").agg(aggregates.alias("whole"))
            ),
            ["pair"],
        )
        annotated = pair_stats.attach(annotated, "left").withColumns(
            {name: coalesce(f"whole.{name}", name) for name in stat_cols}
        )
    return annotated.withColumn(
        "trainable", expr("coalesce(good >= fork AND bad >= fork, false)")
    )


def _encode_segments(
    rows: pa.ListArray, encoder: Encoder, end_id: int
) -> pa.StructArray:
    """Return each row's token ids and loss mask. Segments are encoded separately so no token spans a mask boundary."""
    segments = rows.flatten()
    row_offsets = lengths_to_offsets(rows.value_lengths().to_numpy())
    texts = segments.field("text")
    trained = segments.field("trained").to_numpy(zero_copy_only=False)
    row_byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[
        row_offsets
    ]
    results = []
    for start, stop in balanced_slices(row_byte_offsets, ENCODING_BATCH_BYTES):
        batch = slice(row_offsets[start], row_offsets[stop])
        ids, offsets = encoder.encode(texts[batch])
        ids = np.insert(ids, offsets[2::2], end_id)
        offsets = offsets + np.arange(len(offsets)) // 2
        mask = np.repeat(trained[batch].view(np.int8), np.diff(offsets))
        list_offsets = offsets[row_offsets[start : stop + 1] - batch.start]
        results.append(
            pa.StructArray.from_arrays(
                [to_list_array(ids, list_offsets), to_list_array(mask, list_offsets)],
                ["ids", "mask"],
            )
        )
    return pa.concat_arrays(results)
