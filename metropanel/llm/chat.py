"""Format logged conversations as training text, dropping snapshots that are prefixes of longer conversations.

A service that logs every request stores a new snapshot of the conversation after each turn. A rolling hash
identifies every prefix, and an anti-join keeps the conversations that are not a proper prefix of another. Only
digests are shuffled for deduplication; the text is shuffled once, for rendering. No Python runs on executors.

Turns are grouped into blocks by turn number, so long conversations are distributed across tasks.
"""

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    floor,
    inline,
    length,
    lit,
    max_by,
    md5,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from metropanel.scratch import materialize

UNKNOWN_ROLE = "unknown"
MAX_TURN = (1 << 63) - 1
BLOCK_KEY = ["conv_id", "block"]
TURN_ORDER = ["turn", "role", "digest"]
# The two 64-bit halves of a prefix hash.
HASH_HALVES = ["high", "low"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the role whose turns the model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 4096,
) -> DataFrame:
    """Deduplicate and render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies``, ``text`` and ``trained_spans``. The spans are zero-based,
    end-exclusive code point offsets of the trained role's messages, including their end delimiters. A conversation
    has one part, numbered from 0, per non-empty block of ``turns_per_part`` turn numbers; nearly all have just one.

    Conversations are compared by their sequence of roles and texts, ignoring turn numbers. Proper prefixes are
    dropped, and among ``n_copies`` duplicates the smallest id is kept. A null role becomes ``unknown``, null text
    becomes empty, and text is not escaped. A null turn number sorts last in block 0; ties on turn number are broken
    by role and the MD5 of the text. Duplicate rows count once, rows with a null ``conv_id`` are dropped, and no
    other columns are read.
    """
    text = coalesce("text", lit(""))
    cleaned = turns.where(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(floor(col("turn") / turns_per_part), lit(0)).alias("block"),
        coalesce("turn", lit(MAX_TURN)).alias("turn"),
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        md5(text).alias("digest"),
        text.alias("text"),
    )
    prefixes = materialize(_with_prefix_hashes(cleaned.drop("text").distinct()))
    blocks = (
        prefixes.select(*BLOCK_KEY)
        .distinct()
        .join(_find_maximal_conversations(prefixes), "conv_id")
    )
    parts = blocks.withColumn(
        "part", row_number().over(Window.partitionBy("conv_id").orderBy("block")) - 1
    )
    # Duplicate rows are removed map-side, and the join and the rendering reuse this shuffle's partitioning.
    turns_by_block = cleaned.groupBy(*BLOCK_KEY).agg(
        collect_set(struct(*TURN_ORDER, "text")).alias("turns")
    )
    deduplicated = turns_by_block.join(materialize(parts), BLOCK_KEY)
    return _render_conversations(
        deduplicated.select(*BLOCK_KEY, "part", "n_copies", inline("turns")), template
    )


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add each turn's 1-based ``position`` and its exclusive (``before``) and inclusive (``through``) prefix hashes.

    A prefix hash is the XOR of one position-dependent hash per turn.
    """
    numbered = materialize(
        _with_running_totals(turns, {"position": lit(1)}, F.sum, operator.add)
    )
    turn_hashes = {
        half: xxhash64(lit(half), "position", "role", "digest") for half in HASH_HALVES
    }
    hashed = _with_running_totals(
        numbered, turn_hashes, bit_xor, lambda acc, value: acc.bitwiseXOR(value)
    )
    previous_hash = struct(
        *(col(half).bitwiseXOR(turn_hashes[half]).alias(half) for half in HASH_HALVES)
    )
    return hashed.select(
        *BLOCK_KEY,
        "position",
        previous_hash.alias("before"),
        struct(*HASH_HALVES).alias("through")
    )


def _with_running_totals(
    turns: DataFrame, exprs: Mapping[str, Column], agg_func: Callable, combine: Callable
) -> DataFrame:
    """Add running totals per conversation by combining within-block totals with those of all preceding blocks."""
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = (
        Window.partitionBy(*BLOCK_KEY)
        .orderBy(*TURN_ORDER)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    block_totals = turns.groupBy(*BLOCK_KEY).agg(
        *(agg_func(expr).alias(name) for name, expr in exprs.items())
    )
    preceding_totals = struct(
        *(
            coalesce(agg_func(name).over(preceding_window), lit(0)).alias(name)
            for name in exprs
        )
    )
    joined = turns.join(
        block_totals.select(*BLOCK_KEY, preceding_totals.alias("carried")), BLOCK_KEY
    )
    totals = {
        name: combine(col("carried")[name], agg_func(expr).over(block_window))
        for name, expr in exprs.items()
    }
    return joined.withColumns(totals).drop("carried")


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Deduplicate conversations and drop proper prefixes of others. The join key is unique on both sides."""
    full_hashes = prefixes.groupBy("conv_id").agg(
        max_by("through", "position").alias("hash")
    )
    deduplicated = full_hashes.groupBy("hash").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    proper_prefixes = (
        prefixes.where(col("position") > 1)
        .select(col("before").alias("hash"))
        .distinct()
    )
    return deduplicated.join(proper_prefixes, "hash", "left_anti").drop("hash")


def _render_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    body = concat("text", lit(template.after_text))
    rendered = concat(lit(template.before_role), "role", lit(template.after_role), body)
    block_window = (
        Window.partitionBy(*BLOCK_KEY)
        .orderBy(*TURN_ORDER)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = turns.withColumn("end", F.sum(length(rendered)).over(block_window))
    span = struct((col("end") - length(body)).alias("start"), "end")
    parts = with_offsets.groupBy(*BLOCK_KEY, "part", "n_copies").agg(
        count("*").alias("n_turns"),
        array_join(
            sort_array(collect_list(struct("end", rendered.alias("text"))))["text"], ""
        ).alias("text"),
        sort_array(
            collect_list(when(col("role") == template.trained_role, span))
        ).alias("trained_spans"),
    )
    return parts.select(
        "conv_id", "part", "n_turns", "n_copies", "text", "trained_spans"
    )
