"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its size contributes two full copies of every document, plus a sample
containing 0.4 of its words. For that sample, each document gets an inclusion probability and a rank:
the odds of a uniform draw divided by the odds of inclusion. The lowest ranks are selected. Targets are in
words, so the sample size is fixed in words too, with an error of at most half a document. Duplicate rows
share a rank, so they are treated as a single document of their combined size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starledger.llm.columns import WORD_PATTERN, text_or_empty, row_struct
from starledger.llm.tables import with_group_index
from starledger.operators.skew import skew_aware_join
from starledger.sources.scratch import materialize

_RANK_BANDS = 1 << 14
_DRAW_RANGE = 1 << 52


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``volume`` times the corpus word count, with at most ``max_copies`` of each document.

    Inclusion probabilities are proportional to ``size ** length_bias``, capped at 1. With a bias of 0, all
    documents in a source are equally likely. A higher bias pushes long documents towards probability 1, so
    randomness mostly affects short documents and therefore fewer words.
    """

    volume: float = 1.0
    max_copies: int = 3
    length_bias: float = 0.5
    seed: int = 0


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0)
) -> DataFrame:
    """Return (source, weight) rows, assigning the weights in ``cycle`` round-robin to sorted sources, nulls last."""
    sources = with_group_index(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")]
    )
    return sources.select(
        "source",
        F.lit(list(cycle))[(F.col("place") % len(cycle)).cast("int")].alias("weight"),
    )


def allocate_copies(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return doc_id, source, size, source_size, target, inclusion and copies per row of docs (doc_id, text, source).

    Sizes and targets are word counts. The volume is split by ``weights``, one (source, weight) row per source;
    any shortfall caused by ``max_copies`` is redistributed to the other sources by weight. Null is treated as
    a regular source, and sources without a weight contribute nothing. Null or blank text has size 0 and gets
    no copies. Sampling hashes the id and text, so reruns are deterministic and duplicate rows get the same result.
    Long text is never truncated. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    doc_sizes = materialize(docs.select("doc_id", *_sampling_columns(config)))
    allocated = _with_copies(
        doc_sizes, _build_sampling_plan(doc_sizes, weights, config), config
    )
    return allocated.select(
        "doc_id", "source", "size", "source_size", "target", "inclusion", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each document as allocated by ``allocate_copies``, with all its columns and a 0-based ``copy`` index.

    If that column name is taken, the existing column is preserved and the new name is suffixed with underscores.
    Documents are only joined to one row per source, so their text does not need to be shuffled.
    """
    copy_col = "copy"
    while copy_col in map(str.lower, docs.columns):
        copy_col += "_"
    plan = _build_sampling_plan(
        materialize(docs.select(*_sampling_columns(config))), weights, config
    )
    allocated = _with_copies(
        docs.select(row_struct(), *_sampling_columns(config)), plan, config
    )
    copies = allocated.select(
        "row",
        F.posexplode(F.array_repeat(F.lit(True), "copies")).alias("copy", "taken"),
    )
    return copies.select(
        F.col("row").withField(copy_col, F.col("copy")).alias("row")
    ).select("row.*")


def _sampling_columns(config: MixConfig) -> list[Column]:
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    uniform_draw = (
        F.pmod(F.xxhash64(F.lit(config.seed), "doc_id", "text"), F.lit(_DRAW_RANGE))
        + 0.5
    ) / _DRAW_RANGE
    return [F.col("source"), word_count.alias("size"), uniform_draw.alias("draw")]


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one row per source with its target, full copy count (``whole``), and sampling ``scale`` and ``cutoff``."""
    words_by_size = materialize(
        doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    source_size = F.col("source_size")
    target = F.col("target")
    targets = (
        _with_targets(
            words_by_size.groupBy("source").agg(F.sum("words").alias("source_size")),
            weights,
            config,
        )
        .withColumn("whole", F.floor(target / F.greatest(source_size, F.lit(1))))
        .select(
            "source",
            "source_size",
            "target",
            "whole",
            (target - F.col("whole") * source_size).alias("rest"),
        )
    )

    word_count = F.col("words")
    scale = _water_filling_level(
        word_count,
        word_count * _sampling_weight(config),
        F.col("rest"),
        Window.partitionBy("source"),
    )
    candidates = skew_aware_join(words_by_size, targets, ["source"]).withColumn(
        "scale", scale
    )
    max_scale = F.greatest(F.max("scale"), F.lit(0.0)).alias("scale")
    scales = materialize(candidates.groupBy(*targets.columns).agg(max_scale))
    return materialize(
        skew_aware_join(
            scales,
            _compute_rank_cutoffs(_with_sampling_ranks(doc_sizes, scales, config)),
            ["source"],
            "left",
        )
    )


def _with_targets(
    source_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Add each source's ``target``: its weight times a shared water-filling level, capped at its capacity.

    Each iteration redistributes the volume left over by capped sources, until no more reach their cap. An iteration
    is a single aggregation that returns four numbers, so this scales to one source per host in a web crawl.
    """
    weight = F.col("weight")
    capacity = F.col("source_size") * config.max_copies
    weighted = skew_aware_join(
        source_sizes, weights.select("source", "weight"), ["source"], "left"
    )
    sources = materialize(
        weighted.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
    )
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = capacity <= level * weight
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(capacity, level * weight))
        level = (total_words * config.volume - (capped_words or 0)) / uncapped_weight
        prev_num_capped = num_capped


def _water_filling_level(
    capacity: Column, slope: Column, volume: Column, window: WindowSpec
) -> Column:
    """Return the level where ``min(capacity, level * slope)`` sums to ``volume``, if this is the first uncapped row.

    Rows where that assumption is false underestimate the level, so the maximum over the partition is the true value.
    """
    uncapped_window = window.orderBy(F.desc_nulls_first(F.try_divide(capacity, slope)))
    capped_volume = F.sum(capacity).over(window) - F.sum(capacity).over(uncapped_window)
    return F.try_divide(volume - capped_volume, F.sum(slope).over(uncapped_window))


def _sampling_weight(config: MixConfig) -> Column:
    return F.when(F.col("size") > 0, F.pow("size", config.length_bias)).otherwise(0.0)


def _with_sampling_ranks(
    doc_sizes: DataFrame, plan: DataFrame, config: MixConfig
) -> DataFrame:
    """Add ``inclusion`` and ``rank``. The odds ratio q is stored as q / (1 + q), which preserves its sort order."""
    uniform_draw = F.col("draw")
    inclusion = F.col("inclusion")
    odds_numerator = uniform_draw * (1 - inclusion)
    odds_denominator = (1 - uniform_draw) * inclusion
    with_plan = skew_aware_join(doc_sizes, plan, ["source"])
    with_inclusion = with_plan.withColumn(
        "inclusion", F.least(F.col("scale") * _sampling_weight(config), F.lit(1.0))
    )
    return with_inclusion.withColumn(
        "rank", odds_numerator / (odds_numerator + odds_denominator)
    )


def _compute_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Return the lowest rank excluded from each source's sample.

    A histogram of the ranks locates the band that contains the cutoff, so only that band is sorted.
    """

    def sum_preceding_words(order_col: str) -> Column:
        return F.sum("words").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - F.col("words")

    remaining_words = F.col("missing")
    word_count = F.sum("size").alias("words")
    banded = ranked.select(
        "source",
        "rest",
        "size",
        "rank",
        F.floor(F.col("rank") * _RANK_BANDS).alias("band"),
    )
    histogram = banded.groupBy("source", "rest", "band").agg(word_count)
    histogram = histogram.withColumn(
        "missing", F.col("rest") - sum_preceding_words("band")
    )
    cutoff_bands = histogram.filter(
        (remaining_words >= 0) & (remaining_words < F.col("words"))
    ).select("source", "band", "missing")
    ranks = (
        skew_aware_join(banded, cutoff_bands, ["source", "band"])
        .groupBy("source", "band", "missing", "rank")
        .agg(word_count)
    )
    exceeds_target = sum_preceding_words("rank") + F.col("words") / 2 > remaining_words
    cutoff = F.when(exceeds_target, F.col("rank")).otherwise(
        (F.col("band") + 1) / _RANK_BANDS
    )
    return (
        ranks.withColumn("cutoff", cutoff)
        .groupBy("source")
        .agg(F.min("cutoff").alias("cutoff"))
    )


def _with_copies(doc_sizes: DataFrame, plan: DataFrame, config: MixConfig) -> DataFrame:
    extra_copy = F.when(F.col("rank") < F.col("cutoff"), 1).otherwise(0)
    num_copies = F.when(F.col("size") > 0, F.col("whole") + extra_copy).otherwise(0)
    return _with_sampling_ranks(doc_sizes, plan, config).withColumn(
        "copies", num_copies.cast("int")
    )
