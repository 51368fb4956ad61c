"""Deduplicate chat logs and format them as training texts.

A service that logs the full history with every request stores many snapshots of each conversation,
each one turn longer than the previous. Only the last snapshot is worth training on.

All functions take turns (conv_id, turn, role, text) and ignore other columns. Rows with a null conv_id
are dropped. A null role defaults to ``unknown`` and a null text to the empty string. Duplicate rows
count once. Turns are ordered by turn number, nulls first, with ties broken by content hash.
Empty input yields empty output.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.columns import bind, text_or_empty
from starledger.llm.tables import with_group_index
from starledger.operators.skew import broadcast_if_small, skew_aware_join
from starledger.sources.scratch import materialize

_PART_KEYS = ["conv_id", "part"]
_TURN_COLUMNS = ["conv_id", "turn", "content"]
_CONVERSATION_COLUMNS = ["n_parts", "conversation_turns"]
_HASH_TYPE = "decimal(38,0)"


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a turn: ``opening``, role, newline, text, ``closing``, newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def escape(self, content: Column) -> Column:
        """Insert a zero-width space into each marker in ``content``, so that text cannot inject a fake turn."""
        markers = filter(None, (self.opening, self.closing))
        patterns = [
            f"(?<={re.escape(marker[0])})(?={re.escape(marker[1:])})"
            for marker in markers
        ]
        return (
            F.regexp_replace(content, "|".join(patterns), "\N{ZERO WIDTH SPACE}")
            if patterns
            else content
        )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render conversations that are not a prefix of a longer one, keeping the lowest id among duplicates.

    Returns conv_id, part, n_turns, n_copies (the number of identical conversations), text and
    trained_spans: the zero-based ``start`` and ``end`` character offsets of each trained role's text, including
    the closing marker. To bound task memory, a row holds at most ``turns_per_part`` turns, regardless of their
    numbering, and longer conversations are split across rows with a zero-based ``part`` index.
    ``n_parts`` and ``conversation_turns`` describe the full conversation and show whether it was split.
    Individual turns are never split, so a row's length is the total length of its turns.
    """
    if turns_per_part < 1:
        raise ValueError("a part must hold at least one turn")
    role = F.coalesce(F.col("role"), F.lit("unknown")).alias("role")
    normalized = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role, text_or_empty().alias("text")
    )
    turns_with_parts = _with_parts(normalized, turns_per_part)
    prefixes = _compute_prefix_hashes(turns_with_parts, turns_per_part)
    deduped = materialize(
        skew_aware_join(
            prefixes.select(*_PART_KEYS),
            _drop_prefix_conversations(prefixes),
            ["conv_id"],
        )
    )
    turns_agg = F.collect_set(F.struct("turn", "role", "text")).alias("turns")
    return _render_parts(
        turns_with_parts.join(deduped, _PART_KEYS)
        .groupBy(*deduped.columns)
        .agg(turns_agg),
        template,
    )


def _wide_hash(*cols: Column | str) -> Column:
    """Return a 96-bit hash as a decimal that can be summed without overflow."""
    return (F.xxhash64(*cols).cast("decimal(19,0)") * (1 << 32) + F.hash(*cols)).cast(
        _HASH_TYPE
    )


def _prefix_sums(values: Column, data_type: str) -> Column:
    """Return the cumulative sums of an array, with a leading zero."""
    initial = F.array(F.lit(0).cast(data_type))
    return F.aggregate(
        values, initial, lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x)
    )


def _with_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's ``part`` index. Only conversations with more than ``turns_per_part`` rows need row numbering."""
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = materialize(
        turn_counts.filter(F.col("count") > turns_per_part).select("conv_id")
    )
    single_part = turns.withColumn("part", F.lit(0))
    if long_conv_ids.isEmpty():
        return single_part

    long_conv_ids = broadcast_if_small(long_conv_ids)
    to_split = skew_aware_join(
        turns, long_conv_ids, ["conv_id"], "left_semi"
    ).withColumn("content", _wide_hash("role", "text"))
    numbered = with_group_index(
        to_split.select(*_TURN_COLUMNS).distinct(), ["conv_id"], ["turn", "content"]
    )
    parts = materialize(
        numbered.select(
            *_TURN_COLUMNS,
            F.floor(F.col("place") / turns_per_part).cast("int").alias("part"),
        )
    )
    multi_part = skew_aware_join(to_split.distinct(), parts, _TURN_COLUMNS).drop(
        "content"
    )
    return skew_aware_join(
        single_part, long_conv_ids, ["conv_id"], "left_anti"
    ).unionByName(multi_part)


def _compute_prefix_hashes(
    turns_with_parts: DataFrame, turns_per_part: int
) -> DataFrame:
    """For each part, compute the conversation's rolling ``hashes`` before every turn and after the last one.

    The hash is a sum of one term per turn and position, so parts can be summed in parallel and then
    offset by the running total of the preceding parts. No text is shuffled.
    """

    def hash_turn(turn: Column, index: Column) -> Column:
        return _wide_hash(
            F.col("part").cast("long") * turns_per_part + index, turn["content"]
        )

    sorted_turns = F.sort_array(
        F.collect_set(F.struct("turn", _wide_hash("role", "text").alias("content")))
    )
    sums = _prefix_sums(F.transform("turns", hash_turn), _HASH_TYPE).alias("sums")
    parts = materialize(
        turns_with_parts.groupBy(*_PART_KEYS)
        .agg(sorted_turns.alias("turns"))
        .select(*_PART_KEYS, sums)
    )

    running_total = F.sum(F.element_at("sums", -1)).over(
        Window.partitionBy("conv_id").orderBy("part")
    )
    full_parts = parts.filter(F.size("sums") > turns_per_part)
    offsets = full_parts.select(
        "conv_id", (F.col("part") + 1).alias("next_part"), running_total
    ).toDF(*_PART_KEYS, "carried")
    hashes = F.transform(
        "sums", lambda local_sum: local_sum + F.coalesce("carried", F.lit(0))
    )
    return parts.join(materialize(offsets), _PART_KEYS, "left").select(
        *_PART_KEYS, hashes.alias("hashes")
    )


def _drop_prefix_conversations(prefixes: DataFrame) -> DataFrame:
    """Deduplicate conversations and drop those that are a prefix of a longer one.

    Both sides of the anti-join are aggregated first, so a common prefix or conversation cannot skew it.
    """
    conversations = prefixes.groupBy("conv_id").agg(
        F.max_by(F.element_at("hashes", -1), "part").alias("hash"),
        F.count("*").alias("n_parts"),
        F.sum(F.size("hashes") - 1).alias("conversation_turns"),
    )
    min_aggs = (F.min(name).alias(name) for name in ("conv_id", *_CONVERSATION_COLUMNS))
    deduped = conversations.groupBy("hash").agg(
        *min_aggs, F.count("*").alias("n_copies")
    )
    proper_prefixes = prefixes.select(
        F.explode(F.slice("hashes", 1, F.size("hashes") - 1)).alias("hash")
    ).distinct()
    return deduped.join(proper_prefixes, "hash", "left_anti").drop("hash")


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        return F.struct(
            turn["turn"].alias("turn"),
            _wide_hash(turn["role"], turn["text"]).alias("content"),
            F.concat(
                F.lit(template.opening), template.escape(turn["role"]), F.lit("\n")
            ).alias("header"),
            F.concat(
                template.escape(turn["text"]), F.lit(template.closing + "\n")
            ).alias("body"),
            turn["role"].isin(*template.trained_roles).alias("trained"),
        )

    def build_trained_spans(offsets: Column) -> Column:
        def build_span(turn: Column, index: Column) -> Column:
            start = offsets[index] + F.length(turn["header"])
            end = offsets[index + 1] - 1
            return F.when(
                turn["trained"], F.struct(start.alias("start"), end.alias("end"))
            )

        return F.array_compact(F.transform("turns", build_span))

    lengths = F.transform(
        "turns", lambda turn: F.length(turn["header"]) + F.length(turn["body"])
    )
    return parts.withColumn(
        "turns", F.sort_array(F.transform("turns", render_turn))
    ).select(
        *_PART_KEYS,
        F.size("turns").cast("long").alias("n_turns"),
        "n_copies",
        F.array_join(
            F.transform("turns", lambda turn: F.concat(turn["header"], turn["body"])),
            "",
        ).alias("text"),
        bind(_prefix_sums(lengths, "int"), build_trained_spans).alias("trained_spans"),
        *_CONVERSATION_COLUMNS,
    )
