"""Score texts with a class-based n-gram model (Brown et al., 1992) trained on the corpus.

A token's probability is P(class | preceding classes) * P(word | class). The lexicon holds every
training word with its count and class, and remains a distributed table. Rare and frequent words
alike are clustered by the exchange algorithm in ``word_classes``.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starledger.llm.batches import (
    Columns,
    to_binary,
    to_list_array,
    from_binary,
    map_batches,
    map_texts,
    offsets_to_run_ids,
    coalesce_arrays,
    slice_batches,
)
from starledger.llm.exchange import END, FIXED_CLASSES, RARE
from starledger.llm.ranks import rank_by_frequency
from starledger.llm.word_classes import cluster_words
from starledger.llm.words import TokenizedTexts
from starledger.operators.skew import skew_aware_join
from starledger.sources.scratch import materialize

_PENDING = 255


@dataclass(frozen=True)
class ClassModel:
    """Hyperparameters for an n-gram model of the given ``order`` over ``n_classes`` word classes.

    Words seen fewer than ``min_count`` times share a class with the unknown word. ``smoothing`` is added to
    every word's count. Clustering has converged when a pass gains less than ``tolerance`` nats per token.
    The top ``cached_words`` words by frequency are broadcast for scoring, and the classes of the top
    ``cached_classes`` for clustering. The rest are looked up with a join, so neither limit affects results.
    """

    order: int = 3
    n_classes: int = 64
    min_count: int = 2
    smoothing: float = 0.1
    tolerance: float = 0.01
    cached_words: int = 1 << 18
    cached_classes: int = 1 << 24

    def __post_init__(self) -> None:
        if not (
            FIXED_CLASSES < self.n_classes <= _PENDING
            and 1 < self.n_classes**self.order <= 1 << 24
        ):
            raise ValueError(
                "n_classes must lie between 3 and 255, with at most 2 ** 24 class n-grams"
            )


def score_texts(
    docs: DataFrame, training: Column, model: ClassModel = ClassModel()
) -> DataFrame:
    """Score each row of docs (doc_id, text) with a model trained on the rows where ``training`` is true.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Tokens are identified
    by a 64-bit hash. Returns doc_id, trained_on, n_tokens, n_known (seen in training), train_tokens,
    score (the log10 probability), perplexity, and base_score (the score under a smoothed unigram model).
    Both models are normalized over the training vocabulary plus one unknown word. A null text has only the end
    token, and long texts are scored in full. Duplicate rows are each used for training and scored, and other
    columns are ignored. Frequency ties are broken by word hash and class ties by class id, so results are
    deterministic. Without training rows every token is unknown. Empty input yields empty output.
    """
    texts = docs.select(
        "doc_id", F.coalesce(training, F.lit(False)).alias("trained_on"), "text"
    )
    lexicon = learn_lexicon(texts.where("trained_on"), model)
    encoded = _encode_texts(texts, lexicon, model)
    ngram_counts = _count_cells(
        encoded.where("trained_on").select("classes"),
        lambda batches: (
            _compute_ngram_indices(batch["classes"], model)[1]
            for batch in slice_batches(batches, "classes")
        ),
        model.n_classes**model.order,
    ).reshape([model.n_classes] * model.order)

    token_counts = ngram_counts.reshape(-1, model.n_classes).sum(axis=0)
    type_counts = np.zeros(model.n_classes)
    for word_class, count in lexicon.groupBy("word_class").count().collect():
        type_counts[word_class] = count
    type_counts[END], type_counts[RARE] = 1, type_counts[RARE] + 1
    class_totals = token_counts + model.smoothing * type_counts
    prob_per_count = np.divide(
        _estimate_transition_probs(ngram_counts, type_counts > 0),
        class_totals,
        out=np.ones_like(ngram_counts),
        where=type_counts > 0,
    )
    scored = _sum_over_ngrams(encoded, np.log10(prob_per_count).ravel(), model)

    n_tokens = F.col("n_words") + 1
    has_end = int(token_counts[END] > 0)
    log_counts = F.col("log_counts") + math.log10(token_counts[END] + model.smoothing)
    unigram_total = token_counts.sum() + model.smoothing * (
        type_counts.sum() - 1 + has_end
    )
    score = log_counts + F.col("log_classes")
    return scored.select(
        "doc_id",
        "trained_on",
        n_tokens.alias("n_tokens"),
        (F.col("n_known") + has_end).alias("n_known"),
        F.lit(int(token_counts.sum())).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * math.log10(unigram_total)).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def learn_lexicon(docs: DataFrame, model: ClassModel = ClassModel()) -> DataFrame:
    """Build the lexicon: each distinct word's hash (``word``), frequency (``uses``) and ``word_class``."""
    texts = docs.select("text")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        hashes = (
            [TokenizedTexts(batch["text"]).hashes().view(np.int64)]
            for batch in slice_batches(batches)
        )
        return (
            np.unique(words, return_counts=True) for (words,) in coalesce_arrays(hashes)
        )

    grouped = map_batches(texts, count_words, "key long, uses long").groupBy("key")
    counts = materialize(grouped.agg(F.sum("uses").alias("uses")))
    is_rare = F.col("uses") < model.min_count
    ranked = rank_by_frequency(counts.where(~is_rare))
    classes = cluster_words(
        texts, ranked, model.n_classes, model.tolerance, model.cached_classes
    )
    clustered = ranked.join(classes, "rank").select("key", "uses", "word_class")
    return materialize(
        clustered.union(
            counts.where(is_rare).select("*", F.lit(RARE))
        ).withColumnRenamed("key", "word")
    )


def _collect_top_words(lexicon: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent words. The cutoff comes from a count histogram to avoid sorting words."""
    histogram = lexicon.groupBy("uses").count()
    ranked = histogram.withColumn(
        "rank", F.sum("count").over(Window.orderBy(F.desc("uses")))
    )
    (cutoff,) = ranked.where(F.col("rank") > limit).agg(F.max("uses")).first()
    return lexicon.where(F.col("uses") > (cutoff or 0)).toArrow()


def _count_cells(
    df: DataFrame,
    index_func: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Count the indices yielded by ``index_func`` into a dense array of length ``size``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(size, np.int64)
        for indices in index_func(batches):
            np.add.at(counts, indices, 1)
        yield np.flatnonzero(counts), counts[counts > 0]

    table = (
        map_batches(df, count_partition, "cell long, hits long")
        .groupBy("cell")
        .agg(F.sum("hits").alias("hits"))
        .toArrow()
    )
    return np.bincount(table["cell"].to_numpy(), table["hits"].to_numpy(), size).astype(
        float
    )


def _encode_texts(texts: DataFrame, lexicon: DataFrame, model: ClassModel) -> DataFrame:
    """Replace each text with n_words, n_known, log_counts (from smoothed word counts) and ``classes`` (one byte per word)."""
    top_words = _collect_top_words(lexicon, model.cached_words)
    # A cache miss returns index -1, which selects the sentinel appended here.
    cache = texts.sparkSession.sparkContext.broadcast(
        (
            pd.Index(top_words["word"].to_numpy()),
            np.append(np.log10(top_words["uses"].to_numpy() + model.smoothing), 0),
            np.append(top_words["word_class"].to_numpy(), _PENDING).astype(np.uint8),
        )
    )

    def encode_from_cache(text_array: pa.Array) -> Columns:
        index, log_counts, classes = cache.value
        words = TokenizedTexts(text_array)
        hashes = words.hashes().view(np.int64)
        cache_indices = index.get_indexer(hashes)
        pending = np.flatnonzero(cache_indices < 0)
        return (
            words.counts,
            np.bincount(
                offsets_to_run_ids(words.offsets),
                log_counts[cache_indices],
                len(text_array),
            ),
            to_binary(words.offsets, classes[cache_indices]),
            to_list_array(np.searchsorted(pending, words.offsets), hashes[pending]),
        )

    added_schema = (
        "n_words long, log_counts double, classes binary, pending array<long>"
    )
    partial = materialize(
        map_texts(texts, encode_from_cache, added_schema).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    cache_misses = partial.select(
        "serial", F.posexplode("pending").alias("place", "word")
    )
    position_and_class = F.col("place").cast("long") * 256 + F.coalesce(
        "word_class", F.lit(RARE)
    )
    resolved_misses = (
        skew_aware_join(cache_misses, lexicon, ["word"], "left")
        .select(
            "serial",
            position_and_class.alias("answer"),
            F.coalesce("uses", F.lit(0)).alias("uses"),
        )
        .repartition("serial")
        .groupBy("serial")
        .agg(
            F.sort_array(F.collect_list("answer")).alias("answers"),
            F.sum(F.log10(F.col("uses") + model.smoothing)).alias("more_log_counts"),
            F.count_if(F.col("uses") == 0).alias("n_unknown"),
        )
    )
    joined = partial.join(resolved_misses, "serial", "left").select(
        "doc_id",
        "trained_on",
        "n_words",
        (F.col("n_words") - F.coalesce("n_unknown", F.lit(0))).alias("n_known"),
        (F.col("log_counts") + F.coalesce("more_log_counts", F.lit(0.0))).alias(
            "log_counts"
        ),
        "classes",
        "answers",
    )

    def fill_pending_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            offsets, classes = from_binary(batch["classes"], np.uint8)
            classes = classes.copy()
            classes[classes == _PENDING] = batch["answers"].flatten().to_numpy() % 256
            yield *batch.drop_columns(["classes", "answers"]).columns, to_binary(
                offsets, classes
            )

    return materialize(
        map_batches(joined, fill_pending_classes, joined.drop("answers").schema)
    )


def _compute_ngram_indices(
    encoded_texts: pa.Array, model: ClassModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return token offsets and the flat index of the class n-gram ending at each token. Texts are left-padded with END."""
    word_offsets, classes = from_binary(encoded_texts, np.uint8)
    offsets = word_offsets + np.arange(len(word_offsets))
    tokens = np.insert(classes, word_offsets[1:], END).astype(np.int64)
    indices = tokens.copy()
    for lag in range(1, model.order):
        tokens = np.roll(tokens, 1)
        tokens[offsets[:-1]] = END
        indices += tokens * model.n_classes**lag
    return offsets, indices


def _estimate_transition_probs(
    ngram_counts: np.ndarray, in_use: np.ndarray
) -> np.ndarray:
    """Estimate P(class | history) using Witten-Bell interpolation with lower-order models."""
    lower_order_probs = (
        _estimate_transition_probs(ngram_counts.sum(axis=0), in_use)
        if ngram_counts.ndim > 1
        else in_use / in_use.sum()
    )
    n_successors = np.maximum(np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1)
    return (ngram_counts + n_successors * lower_order_probs) / (
        ngram_counts.sum(axis=-1, keepdims=True) + n_successors
    )


def _sum_over_ngrams(
    encoded: DataFrame, values: np.ndarray, model: ClassModel
) -> DataFrame:
    """Replace ``classes`` with log_classes, the sum of ``values`` over the text's class n-grams."""
    broadcast_values = encoded.sparkSession.sparkContext.broadcast(values)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "classes"):
            offsets, indices = _compute_ngram_indices(batch["classes"], model)
            yield *batch.drop_columns("classes").columns, np.add.reduceat(
                broadcast_values.value[indices], offsets[:-1]
            )

    return map_batches(
        encoded,
        process_partition,
        StructType(list(encoded.drop("classes").schema)).add("log_classes", "double"),
    )
