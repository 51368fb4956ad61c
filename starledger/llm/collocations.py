"""Mine collocations: phrases of strongly associated words, such as names and fixed expressions.

Frequent words are ranked by frequency, and the corpus is encoded as sequences of ranks. Adjacent rank pairs
are counted in tiles. The frequent pairs are then ranked and replace their first word, so the same counting
step finds phrases of three words, and then of four. An n-gram can only be frequent if both of its
(n-1)-grams are (Apriori pruning), so each level re-encodes a smaller part of the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.batches import (
    Columns,
    iter_block_rows,
    map_batches,
    offsets_to_run_ids,
    find_run_starts,
    slice_batches,
    unpack_ints,
)
from starledger.llm.ranks import rank_by_frequency, to_ranks
from starledger.llm.tables import with_group_index
from starledger.llm.tiles import aggregate_pair_counts
from starledger.llm.words import TokenizedTexts, combine_hashes, mix64
from starledger.operators.skew import skew_aware_join
from starledger.sources.scratch import materialize, release

SCORE_SCALE = 2_000_000
_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_IS_SEGMENT_DELIMITER = bytes(byte in _SEGMENT_DELIMITERS for byte in range(256))
_IS_WORD_BYTE = bytes(byte not in _SEGMENT_DELIMITERS + b" \t" for byte in range(256))
_PAIRS_PER_SHARD = 1 << 18
_COUNTING_SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class CollocationConfig:
    """Collocation mining settings. Candidates have two to ``max_words`` words and occur at least ``min_count`` times.

    A candidate is dropped if a longer one accounts for ``subsumed_percent`` of its occurrences. At each level the
    top ``cached_ranks`` words or phrases by frequency are broadcast and the rest joined; this does not affect results.
    """

    max_words: int = 4
    min_count: int = 30
    subsumed_percent: int = 80
    cached_ranks: int = 1 << 20

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError(
                "a phrase has at least two words and must occur at least once"
            )


def mine_collocations(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return all collocations in docs (text, lang) per language, as lang, rank, phrase, a, l, r, n and score.

    Texts are ASCII-lowercased, split into segments at ``.,;:!?`` and line breaks, and tokenized on spaces and
    tabs. ``n`` is the language's word count, and ``a`` counts the phrase's occurrences within segments, including
    overlaps. Each two-way split of a phrase gives parts that occur ``l`` and ``r`` times, and the Dice score
    ``2000000 * a // (l + r)``. The lowest score is used, with ties broken by the earliest split. Phrases are
    ranked by score descending, then ``a`` descending, then bytewise by phrase.

    A null text is treated as empty and a null lang as ``und``. Duplicate rows each count, and other columns are ignored.
    Long texts are read in full by a single task. The result is empty if there are no rows or no frequent phrases.
    """
    lang_totals, phrases = find_frequent_phrases(docs, config)
    words, phrase_count = F.col("words"), F.col("a")
    tokenized = phrases.select(
        "lang",
        "phrase",
        F.col("uses").alias("a"),
        F.split("phrase", " ").alias("words"),
    )
    candidates = tokenized.where(F.size(words) > 1)

    def slice_phrase(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice(words, start, length), " ")

    def to_decimal(count: Column) -> Column:
        return count.cast("decimal(20,0)")

    # Checking one-word extensions is enough: any longer candidate containing the phrase includes one at least as frequent.
    subphrase = F.explode(
        F.array(slice_phrase(1, F.size(words) - 1), slice_phrase(2, F.size(words) - 1))
    ).alias("phrase")
    extension_counts = candidates.where(F.size(words) > 2).select(
        "lang", subphrase, phrase_count
    )
    max_extension_counts = extension_counts.groupBy("lang", "phrase").agg(
        F.max(phrase_count).alias("longer")
    )
    not_subsumed = F.col("longer").isNull() | (
        to_decimal(F.col("longer")) * 100
        < to_decimal(phrase_count) * config.subsumed_percent
    )
    collocations = candidates.join(
        max_extension_counts, ["lang", "phrase"], "left"
    ).where(not_subsumed)

    split_pos = F.col("cut")
    splits = collocations.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1))
    )
    for count_col, part in (
        ("l", slice_phrase(1, split_pos)),
        ("r", slice_phrase(split_pos + 1, F.size(words))),
    ):
        splits = skew_aware_join(
            splits.withColumn("part", part),
            phrases.toDF("lang", "part", count_col),
            ["lang", "part"],
        )
    score = F.call_function(
        "div",
        to_decimal(phrase_count) * SCORE_SCALE,
        to_decimal(F.col("l")) + F.col("r"),
    ).alias("score")
    min_scores = splits.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score, split_pos, "l", "r")).alias("weakest")
    )
    scored = materialize(min_scores.select("lang", "phrase", "a", "weakest.*"))
    ranked = skew_aware_join(
        with_group_index(scored, ["lang"], [F.desc("score"), F.desc("a"), "phrase"]),
        lang_totals,
        ["lang"],
    )
    return ranked.select(
        "lang",
        (F.col("place") + 1).alias("rank"),
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    )


def find_frequent_phrases(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return each language's total word count (lang, n) and its frequent words and phrases (lang, phrase, uses)."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"), "text")
    word_counts = materialize(
        _count_words(texts).where(
            F.col("phrase").isNull() | (F.col("uses") >= config.min_count)
        )
    )
    lang_totals = word_counts.where(F.col("phrase").isNull()).select(
        "lang", F.col("uses").alias("n")
    )
    vocabulary = rank_by_frequency(word_counts.where(F.col("phrase").isNotNull()))

    shift = vocabulary.count().bit_length()
    levels = [vocabulary]
    blocks = to_ranks(
        texts.drop("lang"), _iter_word_sequences, vocabulary, config.cached_ranks
    )
    for length in range(2, config.max_words + 1):
        next_level = _join_phrase_text(
            _find_frequent_pairs(blocks, levels[-1], shift, config),
            levels[-1],
            vocabulary,
        )
        if length == config.max_words or next_level.isEmpty():
            levels.append(next_level)
            break
        levels.append(rank_by_frequency(next_level))
        previous_blocks = blocks
        blocks = _reencode_blocks(blocks, levels[-1], shift, config)
        release(previous_blocks)
    release(blocks)
    return lang_totals, reduce(
        DataFrame.union, (level.select("lang", "phrase", "uses") for level in levels)
    )


def _hash_words_with_lang(batch: pa.RecordBatch) -> tuple[TokenizedTexts, np.ndarray]:
    """Tokenize the texts and hash each word with its language, so that pairs never mix languages."""
    words = TokenizedTexts(batch["text"], _IS_WORD_BYTE)
    lang_hashes = np.repeat(batch["lang_hash"].to_numpy().view(np.uint64), words.counts)
    return words, combine_hashes(lang_hashes, words.hashes()).view(np.int64)


def _count_words(texts: DataFrame) -> DataFrame:
    """Count ``uses`` per lang, key and single-word ``phrase``. Rows with a null phrase hold each language's total."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, size=_COUNTING_SLICE_BYTES):
            words, keys = _hash_words_with_lang(batch)
            codes, unique_keys = pd.factorize(keys)
            word_indices = np.empty(len(unique_keys), np.int64)
            word_indices[codes] = np.arange(len(codes))
            languages = batch["lang"].take(
                offsets_to_run_ids(words.offsets)[word_indices]
            )
            yield languages, words.strings().take(
                word_indices
            ), unique_keys, np.bincount(codes)
            yield batch["lang"], pa.nulls(len(batch)), pa.nulls(
                len(batch)
            ), words.counts

    partial_counts = map_batches(
        texts, count_partition, "lang string, phrase string, key long, uses long"
    )
    return partial_counts.groupBy("lang", "phrase", "key").agg(
        F.sum("uses").alias("uses")
    )


def _iter_word_sequences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word keys in order, with a 0 separator after each segment."""
    for batch in slice_batches(batches):
        words, keys = _hash_words_with_lang(batch)
        segment_ends = np.flatnonzero(
            np.frombuffer(words.data.tobytes().translate(_IS_SEGMENT_DELIMITER), bool)
        )
        boundaries = np.searchsorted(words.starts, segment_ends)
        yield np.insert(keys, boundaries[find_run_starts(boundaries)], 0), np.zeros(
            0, np.int64
        )


def _build_candidate_pairs(block: dict[str, pa.Scalar], shift: int) -> np.ndarray:
    """Pack each phrase in a block with the next word, or 0 unless it and the phrase at the next position are frequent.

    Phrase blocks store each phrase's last word in ``carried``. Word blocks use the words themselves.
    """
    phrases = unpack_ints(block["ranks"].as_py())
    payload = unpack_ints(block["carried"].as_py())
    last_words = payload if len(payload) else phrases
    return np.where(
        (phrases[:-1] > 0) & (phrases[1:] > 0),
        phrases[:-1] << shift | last_words[1:],
        0,
    )


def _hash_pairs(pairs: np.ndarray) -> np.ndarray:
    """Hash pairs bijectively to distribute them evenly. Zero maps to zero."""
    return mix64(pairs.view(np.uint64)).view(np.int64)


def _find_frequent_pairs(
    blocks: DataFrame, phrases: DataFrame, shift: int, config: CollocationConfig
) -> DataFrame:
    """Return the key and count (``uses``) of each frequent pair of a ``head`` phrase and a ``last`` word in the blocks."""
    n_phrases, n_occurrences = phrases.agg(F.count("*"), F.sum("uses")).first()
    if n_phrases.bit_length() + shift > 63:
        raise ValueError(
            "there are too many frequent words and phrases to number their pairs; raise min_count"
        )
    n_shards = (n_occurrences or 0) // _PAIRS_PER_SHARD + 1

    def iter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            pairs[pairs > 0]
            for pairs in (
                _build_candidate_pairs(block, shift)
                for block in iter_block_rows(batches)
            )
        )

    def filter_frequent(pairs: np.ndarray, counts: np.ndarray) -> Columns:
        is_frequent = counts >= config.min_count
        return (
            _hash_pairs(pairs[is_frequent]),
            *np.divmod(pairs[is_frequent], 1 << shift),
            counts[is_frequent],
        )

    packed = blocks.select("ranks", "carried")
    schema = "key long, head long, last long, uses long"
    return aggregate_pair_counts(
        packed,
        iter_pairs,
        shift,
        lambda pairs: _hash_pairs(pairs) % n_shards,
        filter_frequent,
        schema,
    )


def _join_phrase_text(
    pairs: DataFrame, heads: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    with_head = skew_aware_join(
        pairs, heads.select(F.col("rank").alias("head"), "lang", "phrase"), ["head"]
    )
    with_last_word = skew_aware_join(
        with_head, vocabulary.select("rank", "phrase").toDF("last", "word"), ["last"]
    )
    return materialize(
        with_last_word.select(
            "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "key", "uses"
        )
    )


def _reencode_blocks(
    blocks: DataFrame, ranked_phrases: DataFrame, shift: int, config: CollocationConfig
) -> DataFrame:
    """Re-encode blocks as ranks of phrases one word longer. Each run without candidates collapses to a single 0."""

    def iter_sequences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for block in iter_block_rows(batches):
            pairs = _build_candidate_pairs(block, shift)
            pairs = pairs[(pairs > 0) | (np.roll(pairs, 1) > 0)]
            yield _hash_pairs(pairs), pairs & ((1 << shift) - 1)

    return to_ranks(
        blocks.select("ranks", "carried"),
        iter_sequences,
        ranked_phrases,
        config.cached_ranks,
    )
