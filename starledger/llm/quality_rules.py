"""Filter out texts that do not resemble any language in the corpus.

Two base rules reject texts that are too short or too repetitive. The rest are compared with their language's
reference profile using two histograms: character classes and the language's most common words.
Only divergent texts are rescanned, and their nearest language is found by joining on their words,
so neither the cost nor the result depends on the number of languages.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.columns import (
    WORD_PATTERN,
    bind,
    join_words,
    extract_matches,
    text_or_empty,
    total,
    row_struct,
)
from starledger.operators.skew import (
    broadcast_if_small,
    skew_aware_join,
    top_n_per_group,
)
from starledger.sources.places import row_id_column, ensure_row_ids, rows_at
from starledger.sources.scratch import materialize, release

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

# Character classes other than lowercase letters, whitespace and the catch-all class.
_RARER_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{Lo}\p{Lm}\p{M}",
    r"\p{N}",
    ".,;:。、，",
    "!?¡¿",
    r"""'"()\p{Pd}\p{Pi}\p{Pf}""",
)
_PLAIN_WORD_PATTERN = r"(?<!\S)[\p{L}\p{M}]+(?!\S)"
_MAX_COMMON_WORD_CHARS = 32
_CLASS_COUNT = len(_RARER_CLASSES) + 3
# Histogram bin indices for lowercase letters and caseless letters.
_LOWER_CASE, _CASELESS = 0, 4
_BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@dataclass(frozen=True)
class DivergenceConfig:
    """Jensen-Shannon distance thresholds (0 to 1) and the minimum text lengths at which they apply.

    A language gets a reference profile of ``common_words`` words if at least ``min_reference_docs`` of its
    documents pass the base rules.
    """

    max_char_distance: float = 0.2
    max_word_distance: float = 0.3
    min_chars: int = 200
    min_words: int = 50
    common_words: int = 24
    min_reference_docs: int = 10


def evaluate_quality(
    docs: DataFrame,
    config: DivergenceConfig = DivergenceConfig(),
    row: Column | None = None,
) -> DataFrame:
    """Return a quality result per row of docs (doc_id, text, lang), with ``row`` (default: a struct of all columns).

    Words are delimited by ASCII whitespace. The text metrics are n_words, word_chars, n_symbols, n_dup_lines
    (non-blank lines that duplicate an earlier line) and n_repeat_words (words covered by a repeated 5-gram).
    base_failed flags texts with under 10 words or over 20% repeated words. ``kept`` requires the base rules to
    pass, and char_distance and word_distance to be within their thresholds for one of these, tried in order:

    1. The reference profile of the text's own lang.
    2. The reference with the smallest word distance among those sharing a word with the text, with ties broken
       by the smallest lang. This tolerates mislabeled documents.
    3. Only if its own lang has no reference: a generic profile derived from the largest language. It compares
       the repeat counts of the text's own most common words, and treats all non-uppercase letters as one class.

    The distances refer to the first matching reference, or the first one tried if none matches. ``nearest_lang``
    names it and is null for the generic profile. A histogram built from too little text never rejects a document,
    and if there are no references only the base rules apply. Null text is treated as empty and fails them, and
    long texts are not truncated. A null lang is treated as ``und``. Duplicate rows each get a result, and empty
    input gives empty output.
    """
    docs = ensure_row_ids(docs)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    row = row_struct() if row is None else row.alias("row")
    texts = docs.select(
        row, row_id_column(docs), lang.alias("lang"), text_or_empty().alias("text")
    )
    common_words = materialize(_find_common_words(texts, config))
    profiles = materialize(
        _profile_texts(
            skew_aware_join(texts, broadcast_if_small(common_words), ["lang"], "left")
        )
    )
    references = materialize(_build_reference_profiles(profiles, common_words, config))

    word_counts = F.transform(
        "shares", lambda _, index: F.try_element_at("word_counts", index + 1)
    )
    labeled_fit = _evaluate_fit(
        config,
        F.col("lang"),
        F.col("char_counts"),
        F.col("chars"),
        word_counts,
        F.col("shares"),
    )
    compared = skew_aware_join(profiles, references, ["lang"], "left").select(
        *profiles.drop("lang", "word_counts").columns,
        F.when(F.col("chars").isNotNull() & (F.col("n_words") > 0), labeled_fit).alias(
            "fit"
        ),
    )
    first_pass = materialize(compared)
    release(profiles)
    needs_refit = ~F.col("base_failed") & F.coalesce("fit.diverges", F.lit(True))
    evaluated = first_pass.filter(~needs_refit).unionByName(
        _refit_with_fallback_references(
            texts, first_pass.filter(needs_refit), references, config
        )
    )
    passed = ~F.col("base_failed") & ~F.coalesce("fit.diverges", F.lit(False))
    fit_columns = ["fit.nearest_lang", "fit.char_distance", "fit.word_distance"]
    return evaluated.select("row", *_BASE_COLUMNS, passed.alias("kept"), *fit_columns)


def filter_by_quality(
    docs: DataFrame, config: DivergenceConfig = DivergenceConfig()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns. Rows are fetched without a shuffle."""
    docs = ensure_row_ids(docs)
    return rows_at(
        docs,
        evaluate_quality(docs, config, row_id_column(docs))
        .filter("kept")
        .select(F.col("row").alias("place")),
    )


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Return the square root of the Jensen-Shannon divergence, in bits, between two probability arrays."""
    return F.sqrt(
        F.greatest(total(F.zip_with(p, q, _divergence_term), "double") / 2, F.lit(0.0))
    )


def _divergence_term(p: Column, q: Column) -> Column:
    return F.when(
        p * q > 0, p * F.log2(2 * p / (p + q)) + q * F.log2(2 * q / (p + q))
    ).otherwise(p + q)


def _refit_with_fallback_references(
    texts: DataFrame,
    unmatched: DataFrame,
    references: DataFrame,
    config: DivergenceConfig,
) -> DataFrame:
    """Update the ``fit`` of unmatched profiles, falling back to the nearest language or the generic profile."""
    largest_reference = references.orderBy(F.desc("docs"), "lang").first()
    if largest_reference is None:
        return unmatched
    all_word_counts = bind(
        F.sort_array(extract_matches(F.lower("text"), WORD_PATTERN)), _run_lengths
    ).alias("uses")
    rescanned = rows_at(texts.select("place", "text"), unmatched).select(
        "place", all_word_counts
    )
    doc_word_counts = materialize(
        rescanned.withColumn("length", total(F.map_values("uses")))
    )
    nearest_references = skew_aware_join(
        _find_nearest_languages(doc_word_counts, references), references, ["lang"]
    )

    def merge_letter_classes(histogram: Column) -> Column:
        letter_bins = {
            _LOWER_CASE: histogram[_LOWER_CASE] + histogram[_CASELESS],
            _CASELESS: F.lit(0),
        }
        return F.array(
            *(letter_bins.get(index, histogram[index]) for index in range(_CLASS_COUNT))
        )

    def get_top_repeat_counts(counts_desc: Column) -> Column:
        return F.array(
            *(
                F.get(counts_desc, index) - 1
                for index in range(len(largest_reference.shares))
            )
        )

    labeled_fit = F.col("fit")
    char_counts = F.col("char_counts")
    nearest_word_counts = F.transform(
        F.split("common", ","), lambda word: F.try_element_at("uses", word)
    )
    nearest_fit = _evaluate_fit(
        config,
        F.col("lang"),
        char_counts,
        F.col("chars"),
        nearest_word_counts,
        F.col("shares"),
    )
    generic_fit = _evaluate_fit(
        config,
        F.lit(None).cast("string"),
        merge_letter_classes(char_counts),
        merge_letter_classes(F.lit(largest_reference.chars)),
        bind(F.sort_array(F.map_values("uses"), asc=False), get_top_repeat_counts),
        F.lit(sorted(largest_reference.shares, reverse=True)),
    )
    candidate_fits = F.array_compact(
        F.array(
            labeled_fit,
            F.when(F.col("lang").isNotNull(), nearest_fit),
            F.when(labeled_fit.isNull(), generic_fit),
        )
    )
    selected_fit = bind(
        candidate_fits,
        lambda fits: F.concat(F.filter(fits, lambda fit: ~fit["diverges"]), fits)[0],
    )
    joined = unmatched.join(nearest_references, "place", "left").join(
        doc_word_counts, "place"
    )
    return materialize(
        joined.withColumn("fit", selected_fit).select(*unmatched.columns)
    )


def _find_nearest_languages(
    doc_word_counts: DataFrame, references: DataFrame
) -> DataFrame:
    """Return the lang with the smallest word distance per row ID. Absent words contribute via a precomputed sum."""
    word_frequencies = F.explode(
        F.map_from_arrays(F.split("common", ","), "shares")
    ).alias("word", "share")
    vocabulary = references.select(
        "lang", total(F.col("shares"), "double").alias("covered"), word_frequencies
    )
    doc_words = doc_word_counts.select(
        "place", "length", F.explode("uses").alias("word", "count")
    )
    observed_freq = F.col("count") / F.col("length")
    ref_freq = F.col("share")
    coverage = F.col("covered")
    residual_term = _divergence_term(
        F.greatest(1 - F.sum(observed_freq), F.lit(0.0)),
        F.greatest(1 - coverage, F.lit(0.0)),
    )
    divergence = F.round(
        F.sum(_divergence_term(observed_freq, ref_freq) - ref_freq)
        + coverage
        + residual_term,
        9,
    ).alias("divergence")
    doc_lang_pairs = skew_aware_join(
        doc_words, broadcast_if_small(vocabulary), ["word"]
    ).groupBy("place", "lang", "covered")
    return (
        doc_lang_pairs.agg(divergence)
        .groupBy("place")
        .agg(F.min(F.struct("divergence", "lang"))["lang"].alias("lang"))
    )


def _find_common_words(texts: DataFrame, config: DivergenceConfig) -> DataFrame:
    """Return each language's comma-separated ``common`` words, by document frequency so repetition has no effect."""
    doc_words = texts.select(
        "lang",
        F.explode(
            F.array_distinct(extract_matches(F.lower("text"), _PLAIN_WORD_PATTERN))
        ).alias("word"),
    )
    doc_frequencies = doc_words.groupBy("lang", "word").count()
    eligible = doc_frequencies.filter(
        (F.col("count") > 1) & (F.length("word") <= _MAX_COMMON_WORD_CHARS)
    )
    top_words = top_n_per_group(
        eligible, ["lang"], [F.desc("count"), "word"], config.common_words
    )
    return top_words.groupBy("lang").agg(
        F.array_join(F.sort_array(F.collect_list("word")), ",").alias("common")
    )


def _profile_texts(texts: DataFrame) -> DataFrame:
    """Replace each text with its base metrics and two histograms. Words are keyed by their position in ``common``."""

    def count_rare_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace("rarer", f"[^{char_class}]+", ""))

    # A literal character set matches much faster than a Unicode class, so use one first to strip most of the text.
    stripped = F.regexp_replace("text", f"[{string.ascii_lowercase} ]+", "")
    tokenized = texts.withColumns(
        {
            "words": extract_matches("text", WORD_PATTERN),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S")),
            "rarer": F.regexp_replace(stripped, r"[\p{Ll}\s]+", ""),
        }
    )
    common_word_ids = F.array_remove(
        F.transform(
            "words", lambda word: F.find_in_set(F.lower(word), F.col("common"))
        ),
        0,
    )
    metrics = tokenized.fillna("", "common").select(
        "row",
        "place",
        "lang",
        F.length("text").alias("n_chars"),
        F.length("rarer").alias("n_rarer"),
        F.array(*map(count_rare_chars, _RARER_CLASSES)).alias("rarer_counts"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_rare_chars(SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        _count_repeated_words(F.col("words")).alias("n_repeat_words"),
        bind(F.sort_array(common_word_ids), _run_lengths).alias("word_counts"),
    )
    n_words = F.col("n_words")
    word_chars = F.col("word_chars")
    n_rarer = F.col("n_rarer")
    main_counts = F.array(
        word_chars - n_rarer,
        F.col("n_chars") - word_chars,
        n_rarer - total(F.col("rarer_counts")),
    )
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    profiles = metrics.withColumns(
        {
            "char_counts": F.concat(main_counts, "rarer_counts"),
            "base_failed": base_failed,
        }
    )
    return profiles.drop("n_rarer", "rarer_counts")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Only n-grams with duplicate hashes are compared by text."""
    ngram_count = F.size(words) - REPEAT_WINDOW + 1

    def hash_ngrams(checksums: Column, length: int) -> Column:
        """Hash the ``length`` words at each position by recursive doubling. N-grams that overrun the end are null."""

        def combine_hashes(
            left_hashes: Column, right_hashes: Column, offset: int
        ) -> Column:
            shifted = F.slice(right_hashes, offset + 1, F.size(words))
            return F.zip_with(
                left_hashes,
                shifted,
                lambda left, right: left.bitwiseXOR(F.shiftleft(right, offset)),
            )

        if length == 1:
            return checksums
        if length % 2:
            return combine_hashes(
                hash_ngrams(checksums, length - 1), checksums, length - 1
            )
        return bind(
            hash_ngrams(checksums, length // 2),
            lambda halves: combine_hashes(halves, halves, length // 2),
        )

    def find_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
        def keep_adjacent_duplicates(ordered: Column) -> Column:
            def is_duplicate(entry: Column, index: Column) -> Column:
                return key(entry).isin(
                    key(F.get(ordered, index - 1)), key(F.get(ordered, index + 1))
                )

            return F.filter(ordered, is_duplicate)

        return bind(F.sort_array(entries), keep_adjacent_duplicates)

    def resolve_ngram(hash_and_start: Column) -> Column:
        start = hash_and_start.bitwiseAND(0xFFFFFFFF).cast("int")
        ngram = join_words(words, start, REPEAT_WINDOW)
        return F.struct(ngram.alias("wording"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return total(increments)

    def count_from_hashes(hashes: Column) -> Column:
        packed = F.transform(
            hashes,
            lambda ngram_hash, start: F.shiftleft(ngram_hash, 32).bitwiseOR(start),
        )
        candidates = find_duplicates(packed, lambda entry: F.shiftright(entry, 32))
        duplicates = find_duplicates(
            F.transform(candidates, resolve_ngram), lambda entry: entry["wording"]
        )
        all_distinct = F.size(F.array_distinct(hashes)) == ngram_count
        return F.when(all_distinct, 0).otherwise(
            bind(F.sort_array(duplicates["start"]), count_covered_words)
        )

    ngram_hashes = bind(
        F.transform(words, lambda word: F.crc32(word)),
        lambda checksums: hash_ngrams(checksums, REPEAT_WINDOW),
    )
    return F.when(ngram_count < 2, 0).otherwise(
        bind(F.slice(ngram_hashes, 1, ngram_count), count_from_hashes)
    )


def _run_lengths(ordered: Column) -> Column:
    """Map each value of a sorted array to its number of occurrences."""

    def build_count_map(run_ends: Column) -> Column:
        lengths = F.transform(
            run_ends,
            lambda end, index: end - F.coalesce(F.get(run_ends, index - 1), F.lit(-1)),
        )
        return F.map_from_arrays(
            F.transform(run_ends, lambda end: ordered[end]), lengths
        )

    last_indices = F.transform(
        ordered,
        lambda value, index: F.when(
            ~value.eqNullSafe(F.get(ordered, index + 1)), index
        ),
    )
    return bind(F.array_compact(last_indices), build_count_map)


def _build_reference_profiles(
    profiles: DataFrame, common_words: DataFrame, config: DivergenceConfig
) -> DataFrame:
    """Build each language's ``chars`` and ``shares`` histograms from its documents that pass the base rules.

    Character frequencies are medians, which are robust to junk in the corpus. They are rounded to
    three decimals to bound the size of the count table needed for an exact median.
    """
    medians = [
        F.median(F.round(F.col("char_counts")[index] / F.col("n_chars"), 3))
        for index in range(_CLASS_COUNT)
    ]
    word_totals = [
        F.sum(F.try_element_at("word_counts", F.lit(index + 1)))
        for index in range(config.common_words)
    ]
    language_stats = (
        profiles.filter(~F.col("base_failed"))
        .groupBy("lang")
        .agg(
            F.count("*").alias("docs"),
            F.sum("n_words").alias("n_words"),
            F.array(*medians).alias("medians"),
            F.array(*word_totals).alias("uses"),
        )
    )
    return (
        language_stats.filter(F.col("docs") >= config.min_reference_docs)
        .join(common_words, "lang")
        .select(
            "lang",
            "docs",
            "common",
            _normalize_counts(
                F.col("medians"), total(F.col("medians"), "double")
            ).alias("chars"),
            _normalize_counts(
                F.slice("uses", 1, F.size(F.split("common", ","))), F.col("n_words")
            ).alias("shares"),
        )
    )


def _normalize_counts(counts: Column, denominator: Column) -> Column:
    return F.transform(
        counts, lambda count: F.coalesce(F.try_divide(count, denominator), F.lit(0.0))
    )


def _evaluate_fit(
    config: DivergenceConfig,
    lang: Column,
    char_counts: Column,
    ref_char_freqs: Column,
    word_counts: Column,
    ref_word_freqs: Column,
) -> Column:
    """Compare a profile's character and word counts with a reference's relative frequencies."""
    n_chars = F.col("n_chars")
    n_words = F.col("n_words")

    def append_other_bin(freqs: Column) -> Column:
        return F.array_append(freqs, F.greatest(1 - total(freqs, "double"), F.lit(0.0)))

    def exceeds_threshold(
        distance: Column, threshold: float, bins: int, size: Column
    ) -> Column:
        # Sampling noise alone gives a divergence of about (bins - 1) / (8 * ln(2) * size); allow twice that.
        return distance * distance > threshold**2 + (bins - 1) / (
            4 * math.log(2) * size
        )

    def build_result(distances: Column) -> Column:
        chars_diverge = exceeds_threshold(
            distances[0], config.max_char_distance, _CLASS_COUNT, n_chars
        )
        words_diverge = exceeds_threshold(
            distances[1], config.max_word_distance, config.common_words + 1, n_words
        )
        return F.struct(
            (
                (chars_diverge & (n_chars >= config.min_chars))
                | (words_diverge & (n_words >= config.min_words))
            ).alias("diverges"),
            lang.alias("nearest_lang"),
            distances[0].alias("char_distance"),
            distances[1].alias("word_distance"),
        )

    word_freqs = bind(_normalize_counts(word_counts, n_words), append_other_bin)
    char_distance = jensen_shannon_distance(
        _normalize_counts(char_counts, n_chars), ref_char_freqs
    )
    return bind(
        F.array(
            char_distance,
            jensen_shannon_distance(word_freqs, append_other_bin(ref_word_freqs)),
        ),
        build_result,
    )
