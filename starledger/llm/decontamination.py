"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of positional shingles. Any document span that matches enough
of them must contain one of the window's rarest shingles, its prefix; an exact match must contain the
rarest one. Only prefixes are therefore joined with the corpus, so common phrases generate no candidates.

An *excerpt* is a prefix shingle found in a document, together with its surrounding words. Each distinct
excerpt is verified once, regardless of how many documents contain it.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.text import fingerprint
from starledger.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    map_texts,
    sizes_to_offsets,
    coalesce_arrays,
    concat_ranges,
    slice_batches,
)
from starledger.llm.columns import doc_key, join_words, extract_matches
from starledger.llm.hash_filter import BloomFilter
from starledger.llm.tables import exclude_keys
from starledger.llm.words import ALPHANUMERIC, TokenizedTexts
from starledger.operators.skew import skew_aware_join, join_salted
from starledger.sources.scratch import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_EXCERPT_KEYS = ["shingle", "lead", "context"]
_PROBES_TYPE = (
    "array<struct<shingle: long, lead: int, context_start: long, context: string>>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Matching settings. A window is ``window_words`` consecutive words of an item, or the whole item if shorter.

    A window matches a document span of equal length if at least a ``containment`` fraction of its shingles
    (``shingle_words`` words each) match by position. 1 requires an exact match; lower values allow substitutions.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "a shingle must fit into a window, and the containment must lie in (0, 1]"
            )


class _SearchResult(NamedTuple):
    """Document word counts (``sizes``), benchmark ``windows``, ``matched`` excerpt-window pairs, and ``hits``.

    A hit is an occurrence of a matched excerpt in a document, with the spans (``stretches``) its windows cover.
    """

    sizes: DataFrame
    windows: DataFrame
    matched: DataFrame
    hits: DataFrame


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Match docs (doc_id, text) against benchmark (item_id, text) and return doc_id, n_words, spans and item_ids.

    Words are runs of ASCII letters (lowercased), digits and non-ASCII characters. ``spans`` are the disjoint
    word ranges covered by matching windows, zero-based, with ``start`` inclusive and ``end`` exclusive.
    Both arrays are sorted, and empty for a clean document. Null texts in either input are treated as empty.
    Items with a null id contribute to ``spans`` but not ``item_ids``, and duplicate items count once. The output
    has one row per row of docs, including duplicates. Long texts are not truncated, and other columns are ignored.
    """
    result = _search_overlaps(docs, benchmark, config)
    spans = _merge_spans(result.hits.select("doc_key", F.inline("stretches")))
    contamination = spans.join(_collect_matched_items(result), "doc_key", "left")
    return skew_aware_join(result.sizes, contamination, ["doc_key"], "left").select(
        "doc_key.doc_id",
        "n_words",
        *(F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no matches, preserving all columns."""
    hits = _search_overlaps(docs, benchmark, config).hits
    return exclude_keys(docs, doc_key(), materialize(hits.select("doc_key").distinct()))


def _search_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> _SearchResult:
    windows = materialize(_build_windows(benchmark, config))
    shingles = materialize(_build_window_shingles(windows, config))
    widths = [row.width for row in shingles.select("width").distinct().collect()] or [
        config.shingle_words
    ]
    prefixes = materialize(
        _select_prefix_shingles(
            shingles, _count_corpus_shingles(docs, shingles, widths), config
        )
    )

    bloom_filter = BloomFilter(prefixes.select("shingle"))
    probe_schema = f"n_words long, probes {_PROBES_TYPE}"
    with_probes = map_texts(
        docs.select(doc_key(), "text"),
        lambda texts: _extract_probes(texts, bloom_filter, widths, config),
        probe_schema,
    )
    scanned = materialize(with_probes)
    probes = scanned.select("doc_key", F.inline("probes")).withColumn(
        "excerpt", fingerprint(*_EXCERPT_KEYS)
    )
    matched = materialize(
        _verify_candidates(
            materialize(probes.select("excerpt", *_EXCERPT_KEYS).distinct()), prefixes
        )
    )

    # Excerpts are short, so the set of distinct spans stays small no matter how many windows match.
    excerpt_spans = matched.groupBy("excerpt").agg(
        F.collect_set(F.struct("start", "end")).alias("stretches")
    )

    def to_document_span(span: Column) -> Column:
        return F.struct(
            *(
                (F.col("context_start") + span[bound]).alias(bound)
                for bound in ("start", "end")
            )
        )

    hits = skew_aware_join(probes, excerpt_spans, ["excerpt"]).withColumn(
        "stretches", F.transform("stretches", to_document_span)
    )
    hits = materialize(hits.select("doc_key", "excerpt", "stretches"))
    return _SearchResult(scanned.drop("probes"), windows, matched, hits)


def _verify_candidates(excerpts: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each matching ``excerpt`` and ``window``, with the match's ``start`` and ``end`` word offsets.

    Words are compared only if the aligned window lies within the bounds of the excerpt.
    """
    words = F.col("words")
    start = F.col("lead") - F.col("offset")
    length = F.col("length")
    in_bounds = (length <= F.size(words)) & start.between(0, F.size(words) - length)
    n_shared = _count_shared_shingles(
        F.slice(words, start + 1, length), F.split("window", " "), F.col("width")
    )
    candidates = join_salted(excerpts, prefixes, ["shingle"]).withColumn(
        "words", F.split("context", " ")
    )
    matches = candidates.filter(F.when(in_bounds, n_shared >= F.col("needed")))
    return matches.select(
        "excerpt", "window", start.alias("start"), (start + length).alias("end")
    )


def _collect_matched_items(result: _SearchResult) -> DataFrame:
    """Return the matched ``item_ids`` for each ``doc_key`` that has any.

    Windows are keyed by ``owners``, a 128-bit digest of the items that contain them. A long passage shared by
    many items therefore joins each item to a document once rather than once per window.
    """
    item_windows = result.windows.dropna(subset="item_id")
    digest = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "item_id")) for seed in range(2))
    )
    window_digests = (
        item_windows.join(result.matched, "window", "left_semi")
        .groupBy("window")
        .agg(digest.alias("owners"))
    )
    window_digests = materialize(window_digests)
    representatives = window_digests.groupBy("owners").agg(
        F.min("window").alias("window")
    )
    digest_items = skew_aware_join(item_windows, representatives, ["window"]).select(
        "owners", "item_id"
    )
    excerpt_digests = (
        skew_aware_join(result.matched, window_digests, ["window"])
        .select("excerpt", "owners")
        .distinct()
    )
    doc_digests = join_salted(
        result.hits.select("doc_key", "excerpt"), excerpt_digests, ["excerpt"]
    )
    doc_items = join_salted(
        materialize(doc_digests.select("doc_key", "owners").distinct()),
        digest_items,
        ["owners"],
    )
    return doc_items.groupBy("doc_key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )


def _build_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    words = extract_matches(
        F.translate("text", string.ascii_uppercase, string.ascii_lowercase),
        _WORD_PATTERN,
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - config.window_words, F.lit(0))
    )
    window_texts = F.transform(
        starts, lambda start: join_words(F.col("words"), start, config.window_words)
    )
    items = benchmark.select("item_id", words.alias("words")).filter(
        F.size("words") > 0
    )
    return items.select("item_id", F.explode(window_texts).alias("window")).distinct()


def _build_window_shingles(windows: DataFrame, config: OverlapConfig) -> DataFrame:
    """Explode distinct windows into ``shingle`` rows with their ``offset``, ``width`` and window ``length``."""

    def hash_shingles(texts: pa.Array) -> Columns:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        offsets, hashes = words.shingles(config.shingle_words)
        return (
            words.counts,
            np.minimum(words.counts, config.shingle_words),
            to_list_array(offsets, hashes.view(np.int64)),
        )

    distinct_windows = (
        windows.select("window").distinct().withColumn("text", F.col("window"))
    )
    hashed = map_texts(
        distinct_windows, hash_shingles, "length int, width int, shingles array<long>"
    )
    return hashed.select(
        "window", "length", "width", F.posexplode("shingles").alias("offset", "shingle")
    )


def _find_candidate_shingles(
    words: TokenizedTexts, bloom_filter: BloomFilter, widths: Sequence[int]
) -> list[np.ndarray]:
    """Return the start positions, widths and hashes of the shingles that pass the Bloom filter."""
    hashes_by_width = words.sequence_hashes(max(widths))
    remaining = words.remaining()
    candidates = []
    for width in widths:
        positions = np.flatnonzero(
            bloom_filter.may_hold(hashes_by_width[width - 1]) & (remaining >= width)
        )
        candidates.append(
            (
                positions,
                np.full(len(positions), width),
                hashes_by_width[width - 1][positions].view(np.int64),
            )
        )
    return list(map(np.concatenate, zip(*candidates)))


def _count_corpus_shingles(
    docs: DataFrame, shingles: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Count the occurrences of each benchmark shingle across the corpus."""
    bloom_filter = BloomFilter(shingles.select("shingle"))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        candidates = (
            _find_candidate_shingles(
                TokenizedTexts(batch["text"], ALPHANUMERIC), bloom_filter, widths
            )[2:]
            for batch in slice_batches(batches)
        )
        return (
            np.unique(hashes, return_counts=True)
            for (hashes,) in coalesce_arrays(candidates)
        )

    partial_counts = map_batches(
        docs.select("text"), count_partition, "shingle long, uses long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))


def _select_prefix_shingles(
    shingles: DataFrame, counts: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Select the m - ``needed`` + 1 rarest of each window's m shingles, then drop those absent from the corpus."""
    n_shingles = F.col("length") - F.col("width") + 1
    rarity_rank = F.row_number().over(
        Window.partitionBy("window").orderBy(
            F.asc_nulls_first("uses"), "shingle", "offset"
        )
    )
    min_matches = F.ceil(F.round(n_shingles * config.containment, 9))
    ranked = skew_aware_join(shingles, counts, ["shingle"], "left").withColumns(
        {"rarity": rarity_rank, "needed": min_matches}
    )
    return ranked.filter(
        (F.col("rarity") <= n_shingles - F.col("needed") + 1) & (F.col("uses") > 0)
    ).drop("rarity", "uses")


def _extract_probes(
    texts: pa.Array,
    bloom_filter: BloomFilter,
    widths: Sequence[int],
    config: OverlapConfig,
) -> Columns:
    """Return each text's word count and its prefix shingles, with enough context to cover any enclosing window.

    The ``context`` starts at word offset ``context_start`` in the text, ``lead`` words before the shingle.
    """
    words = TokenizedTexts(texts, ALPHANUMERIC)
    candidates = _find_candidate_shingles(words, bloom_filter, widths)
    order = np.argsort(candidates[0])
    positions, width, shingles = (column[order] for column in candidates)
    text_indices = np.searchsorted(words.offsets, positions, side="right") - 1
    radius = np.where(width == config.shingle_words, config.window_words - width, 0)
    starts = np.maximum(positions - radius, words.offsets[text_indices])
    sizes = (
        np.minimum(positions + width + radius, words.offsets[text_indices + 1]) - starts
    )
    context_words = words.strings().take(concat_ranges(starts, sizes)).cast(pa.string())
    fields = {
        "shingle": shingles,
        "lead": positions - starts,
        "context_start": starts - words.offsets[text_indices],
        "context": pc.binary_join(
            to_list_array(sizes_to_offsets(sizes), context_words), " "
        ),
    }
    probes = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return words.counts, to_list_array(
        np.searchsorted(positions, words.offsets), probes
    )


def _count_shared_shingles(stretch: Column, window: Column, width: Column) -> Column:
    """Count the positions where ``width`` consecutive words match, comparing strings rather than hashes."""

    def accumulate(acc: Column, is_match: Column) -> Column:
        run_length = F.when(is_match, acc["run"] + 1).otherwise(0)
        return F.struct(
            run_length.alias("run"),
            (acc["shared"] + (run_length >= width).cast("int")).alias("shared"),
        )

    word_matches = F.zip_with(stretch, window, lambda left, right: left == right)
    return F.aggregate(
        word_matches,
        F.struct(F.lit(0).alias("run"), F.lit(0).alias("shared")),
        accumulate,
    )["shared"]


def _merge_spans(matches: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = matches.withColumn(
        "opens", F.when(F.col("start") <= prev_max_end, 0).otherwise(1)
    )
    with_span_ids = with_start_flags.withColumn(
        "span", F.sum("opens").over(window_spec)
    )
    spans = with_span_ids.groupBy("doc_key", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("doc_key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
