import math
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from starledger.llm.quality_rules import jensen_shannon_distance, evaluate_quality
from starledger.llm.queries import quality_verdicts
from starledger.llm.tables import read_table
from tests.llm.corpus import (
    COMMON_WORDS,
    RARE_WORDS,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    prose,
    words_of,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def compute_expected_counts(doc_id: int, text: str | None, *_) -> tuple:
    words = words_of(text, lower=False)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def translate_common_words(text: str, prefix: str) -> str:
    """Prefix the common English words in the text to simulate another language."""
    return regex.sub(
        rf"\b(?:{'|'.join(COMMON_WORDS['en'])})\b", rf"{prefix}\g<0>", text
    )


def distance(left: list[float], right: list[float]) -> float:
    terms = (
        p * math.log2(2 * p / (p + q))
        for pair in zip(left, right)
        for p, q in (pair, pair[::-1])
        if p > 0
    )
    return math.sqrt(max(sum(terms) / 2, 0))


def character_shares(text: str) -> list[float]:
    classes = [
        r"\p{Ll}",
        r"\p{Lo}\p{Lm}\p{M}",
        r" \t-\r",
        r"\p{Lu}\p{Lt}",
        r"\p{N}",
        ".,;:。、，",
        "!?¡¿",
    ]
    counts = [
        len(regex.findall(f"[{char_class}]", text))
        for char_class in (*classes, r"""'"()\p{Pd}\p{Pi}\p{Pf}""")
    ]
    return [count / len(text) for count in (*counts, len(text) - sum(counts))]


def compute_expected_profiles(rows: list[tuple]) -> dict[str, tuple]:
    """Return character-class and word frequencies per language, ordered by descending valid document count."""
    profiles = []
    for lang in {row[2] or "und" for row in rows}:
        texts = [
            text or "" for _, text, doc_lang, _ in rows if (doc_lang or "und") == lang
        ]
        doc_freqs = Counter(
            word for text in texts for word in set(words_of(text.lower()))
        )
        candidate_words = (
            word
            for word, count in doc_freqs.items()
            if count > 1 and regex.fullmatch(r"[\p{L}\p{M}]{1,32}", word)
        )
        top_words = sorted(candidate_words, key=lambda word: (-doc_freqs[word], word))[
            :24
        ]
        valid_texts = [
            text for text in texts if not compute_expected_counts(0, text)[-1]
        ]
        if len(valid_texts) >= 10 and top_words:
            round_half_up = np.vectorize(
                lambda freq: float(
                    Decimal(str(freq)).quantize(Decimal("0.001"), ROUND_HALF_UP)
                )
            )
            medians = np.median(
                round_half_up(list(map(character_shares, valid_texts))), axis=0
            )
            word_counts = Counter(words_of(" ".join(valid_texts).lower()))
            word_freqs = {
                word: word_counts[word] / word_counts.total() for word in top_words
            }
            profiles.append(
                (-len(valid_texts), lang, (list(medians / medians.sum()), word_freqs))
            )
    return {lang: profile for _, lang, profile in sorted(profiles)}


def compute_expected_verdict(text: str, lang: str, profiles: dict[str, tuple]) -> tuple:
    word_counts = Counter(words_of(text.lower()))
    doc_char_freqs = character_shares(text)

    def score_profile(
        name: str | None,
        char_freqs: list[float],
        ref_char_freqs: list[float],
        counts: list[int],
        ref_word_freqs: list[float],
    ):
        word_freqs = [count / word_counts.total() for count in counts]
        char_distance = distance(char_freqs, ref_char_freqs)
        word_distance = distance(
            [*word_freqs, 1 - sum(word_freqs)],
            [*ref_word_freqs, 1 - sum(ref_word_freqs)],
        )
        is_char_outlier = len(text) >= 200 and char_distance**2 > 0.04 + 2 / math.log(
            2
        ) / len(text)
        is_word_outlier = (
            word_counts.total() >= 50
            and word_distance**2 > 0.09 + 6 / math.log(2) / word_counts.total()
        )
        return (
            not (is_char_outlier or is_word_outlier),
            name,
            char_distance,
            word_distance,
        )

    scores = {
        name: score_profile(
            name,
            doc_char_freqs,
            ref_char_freqs,
            [word_counts[word] for word in ref_word_freqs],
            list(ref_word_freqs.values()),
        )
        for name, (ref_char_freqs, ref_word_freqs) in profiles.items()
    }
    overlapping = [
        scores[name]
        for name, (_, ref_word_freqs) in profiles.items()
        if ref_word_freqs.keys() & word_counts.keys()
    ]
    candidates = sorted(overlapping, key=lambda score: (round(score[3], 9), score[1]))[
        :1
    ]
    if lang in profiles:
        candidates.insert(0, scores[lang])
    else:
        ref_char_freqs, ref_word_freqs = next(iter(profiles.values()))
        repeat_counts = [
            *sorted((count - 1 for count in word_counts.values()), reverse=True),
            *[0] * 24,
        ][: len(ref_word_freqs)]
        script_agnostic_freqs = (
            [sum(freqs[:2]), *freqs[2:]] for freqs in (doc_char_freqs, ref_char_freqs)
        )
        candidates.append(
            score_profile(
                None,
                *script_agnostic_freqs,
                repeat_counts,
                sorted(ref_word_freqs.values(), reverse=True),
            )
        )
    return next((score for score in candidates if score[0]), candidates[0])


def test_counts_distances_and_verdicts_match_brute_force(
    spark, corpus_dir, generated_rows
):
    rng = Random(0)
    noise = [
        "".join(
            rng.choices(["a ", "a ", "A ", "b\n", "\n", " \n", "#|\r", "😀"], k=length)
        )
        for length in range(120)
    ]
    boundary_texts = [
        "a b c d e " * 2 + " ".join(RARE_WORDS[:count]) for count in (39, 40)
    ]
    relabelled = [
        (*row[:2], ["en", "fr", f"rare{i}"][i % 3], "")
        for i, row in enumerate(generated_rows[:90])
    ]
    rows = [
        *generated_rows,
        *relabelled,
        *make_edge_case_rows(),
        *make_document_rows(noise + boundary_texts),
    ]
    result = quality_verdicts(spark, corpus_dir(rows))
    assert [compute_expected_counts(*row)[-1] for row in rows[-2:]] == [True, False]
    assert_rows_equal(
        result.select(result.columns[:7]),
        [compute_expected_counts(*row) for row in rows],
    )
    assert result.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()

    profiles = compute_expected_profiles(rows)
    valid_rows = [row for row in rows if not compute_expected_counts(*row)[-1]]
    expected = [
        (doc_id, *compute_expected_verdict(text, lang or "und", profiles))
        for doc_id, text, lang, _ in valid_rows
    ]
    assert_rows_equal(
        result.filter("NOT base_failed").select("doc_id", *result.columns[7:]), expected
    )


def test_jensen_shannon_distance_is_square_root_of_divergence(spark):
    def entropy(probs: np.ndarray) -> float:
        return -(probs[probs > 0] * np.log2(probs[probs > 0])).sum()

    pairs = np.array(
        [
            [[1, 0, 0], [0, 0.5, 0.5]],
            [[0.2, 0.8, 0], [0.2, 0.8, 0]],
            [[0.1, 0.6, 0.3], [0.5, 0, 0.5]],
        ]
    )
    actual = (
        spark.range(1)
        .select(
            *(jensen_shannon_distance(*map(F.lit, pair)) for pair in pairs.tolist())
        )
        .first()
    )
    assert list(actual) == pytest.approx(
        [
            np.sqrt(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2)
            for p, q in pairs
        ]
    )


def test_histogram_rules_reject_low_quality_text_and_keep_ambiguous_cases(spark):
    # The low-quality samples are intentionally corrupted.
    cases = {
        "shouted": (prose(1).upper(), "en", False),
        "symbols": (prose(2).replace(" ", "$$ "), "en", False),
        "keywords": (" ".join(RARE_WORDS[:400]), "en", False),
        "few keywords": (" ".join(RARE_WORDS[:40]), "en", True),
        "short shout": (prose(3, 15).upper(), "en", True),
        "mislabelled": (prose(4, 400, "de"), "en", True),
        "unlabelled": (prose(5, 400, "de"), None, True),
        "rare language": (translate_common_words(prose(6, 400), "q"), "eo", True),
        "rare script": (
            prose(7, 400).translate({code: code + 0x56F for code in range(97, 123)}),
            "he",
            True,
        ),
        "keywords in a rare language": (" ".join(RARE_WORDS[:400]), "eo", False),
        "shouted in a rare language": (
            translate_common_words(prose(8, 400), "q").upper(),
            "eo",
            False,
        ),
    }
    clean_rows = [
        (i, prose(i, 150, lang), lang, "clean")
        for i, lang in enumerate(["en", "de"] * 30)
    ]
    verdicts_df = evaluate_quality(
        make_documents_df(
            spark,
            clean_rows
            + [(0, text, lang, name) for name, (text, lang, _) in cases.items()],
        )
    )
    assert set(collect_sorted_rows(verdicts_df, "row.source", "kept")) == {
        ("clean", True),
        *((name, case[2]) for name, case in cases.items()),
    }
    assert collect_sorted_rows(
        verdicts_df.filter("row.source LIKE '%labelled'"), "nearest_lang"
    ) == [("de",), ("de",)]


def test_verdicts_are_identical_with_2_and_501_languages(spark):
    rows = [
        (i, prose(i, 150, lang), lang, "judged")
        for i, lang in enumerate(["en", "de"] * 30)
    ]
    # The uppercase text is intentionally corrupted.
    rows += [
        (60, prose(60, 400, "de"), "en", "judged"),
        (61, prose(61).upper(), "de", "judged"),
    ]
    prefixes = RARE_WORDS[:499]
    extra_language_rows = [
        (0, translate_common_words(prose(i, 30), prefix), prefix, "crowd")
        for prefix in prefixes
        for i in range(10)
    ]

    def collect_verdicts(corpus: list[tuple]) -> list[tuple]:
        verdicts_df = evaluate_quality(make_documents_df(spark, corpus)).filter(
            "row.source = 'judged'"
        )
        return collect_sorted_rows(
            verdicts_df, "row.doc_id", "kept", "nearest_lang", "word_distance"
        )

    baseline = collect_verdicts(rows)
    assert [row[1] for row in baseline] == [True] * 61 + [False]
    assert collect_verdicts(rows + extra_language_rows) == baseline


def test_only_base_rules_apply_without_language_profiles(spark):
    verdicts_df = evaluate_quality(
        make_documents_df(spark, make_document_rows([prose(0).upper(), "too short"]))
    )
    assert collect_sorted_rows(verdicts_df, "row.doc_id", "kept", "word_distance") == [
        (0, True, None),
        (1, False, None),
    ]


def test_verdicts_agree_with_labels(spark, generated_dir):
    labelled_df = quality_verdicts(spark, generated_dir).join(
        read_table(spark, generated_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.2
