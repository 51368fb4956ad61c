from collections import Counter, defaultdict
from dataclasses import replace
from math import fsum, log10
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starledger.llm.class_ngrams import ClassModel, learn_lexicon, score_texts
from starledger.llm.exchange import END, FIXED_CLASSES, RARE, find_best_classes
from starledger.llm.queries import language_model_scores
from starledger.llm.word_classes import _WordGraph
from starledger.llm.words import TokenizedTexts
from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    words_of,
)
from tests.support import assert_rows_equal, collect_sorted_rows

SMALL_MODEL = ClassModel(n_classes=5, cached_words=20)


@pytest.fixture(scope="module")
def sentences() -> list[str]:
    """Return texts whose words cycle through the categories a, b and c."""
    rng = Random(0)
    return [
        " ".join(
            f"{category}{int(rng.expovariate(0.2))}"
            for category in "abc" * rng.randrange(12)
        )
        for _ in range(200)
    ]


def get_word_classes(
    spark, texts: list[str], model: ClassModel = SMALL_MODEL
) -> dict[str, int]:
    lexicon = dict(
        collect_sorted_rows(
            learn_lexicon(make_documents_df(spark, make_document_rows(texts)), model),
            "word",
            "word_class",
        )
    )
    words = TokenizedTexts(pa.array(texts))
    return dict(
        zip(
            words.strings().to_pylist(),
            map(lexicon.get, words.hashes().view(np.int64).tolist()),
        )
    )


def test_counts_and_unigram_scores_match_brute_force_and_class_model_beats_baseline(
    spark, corpus_dir, generated_rows
):
    rows = [*generated_rows, *make_edge_case_rows()]
    tokenized_docs = [
        (
            doc_id,
            doc_id is None or crc32(str(doc_id).encode()) % 10 == 0,
            [*words_of(text), None],
        )
        for doc_id, text, *_ in rows
    ]
    token_counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    n_training = token_counts.total()
    smoothed_total = n_training + 0.1 * (len(token_counts) + 1)
    expected = [
        (*keys, len(tokens), sum(token in token_counts for token in tokens), n_training)
        + (
            fsum(
                log10((token_counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
        )
        for *keys, tokens in tokenized_docs
    ]
    result_df = language_model_scores(spark, corpus_dir(rows))
    assert_rows_equal(result_df.select(result_df.columns[:6]), expected)
    gain = (F.sum("score") - F.sum("base_score")) / F.sum("n_tokens")
    assert result_df.filter("held_out AND doc_id >= 0").agg(gain).first()[0] > 0.1


def test_find_best_classes_maximizes_likelihood_for_each_word():
    bigrams = np.random.default_rng(0).geometric(0.2, (16, 16)) - 1.0
    bigrams += bigrams.T + np.roll(np.eye(16), 1, axis=1) * 9
    words = range(FIXED_CLASSES, 16)
    off_diagonal = bigrams * (1 - np.eye(16))
    classes = np.array([END, RARE, *(FIXED_CLASSES + word % 4 for word in words)])

    def log_likelihood(word: int, target: int) -> float:
        membership = np.eye(6)[np.where(np.arange(16) == word, target, classes)]
        pairs = membership.T @ bigrams @ membership
        sizes = membership.T @ bigrams.sum(axis=1)
        return (pairs * np.log(np.maximum(pairs, 1))).sum() - 2 * (
            sizes * np.log(np.maximum(sizes, 1))
        ).sum()

    for _ in range(100):
        membership = np.eye(6)[classes]
        contexts = np.hstack(
            [
                off_diagonal.T @ membership,
                off_diagonal @ membership,
                np.diag(bigrams)[:, None],
            ]
        )
        best_classes = find_best_classes(
            membership.T @ bigrams @ membership, classes[words], contexts[words]
        )
        assert best_classes.tolist() == [
            max(
                range(FIXED_CLASSES, 6), key=lambda target: log_likelihood(word, target)
            )
            for word in words
        ]
        if not len(changed_indices := np.flatnonzero(best_classes != classes[words])):
            return
        classes[words[changed_indices[0]]] = best_classes[changed_indices[0]]
    pytest.fail("the classes did not settle")


def test_words_cluster_by_category_regardless_of_sharding(
    spark, sentences, settings, monkeypatch
):
    classes = get_word_classes(spark, sentences)
    word_counts = Counter(" ".join(sentences).split())
    frequent_words = {
        word: word_class
        for word, word_class in classes.items()
        if word_counts[word] >= 5
    }
    assert len(frequent_words) > 36
    assert (
        len({(word[0], word_class) for word, word_class in frequent_words.items()})
        == len(set(frequent_words.values()))
        == 3
    )
    assert all(
        (word_class == RARE) == (word_counts[word] == 1)
        for word, word_class in classes.items()
    )

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    for name, size in {
        "_TOKENS_PER_SHARD": 500,
        "_EDGES_AT_ONCE": 50,
        "_WORDS_AT_ONCE": 4,
    }.items():
        monkeypatch.setattr(f"starledger.llm.word_classes.{name}", size)
    assert (
        get_word_classes(spark, sentences, replace(SMALL_MODEL, cached_classes=24))
        == classes
    )


def test_sweep_task_count_does_not_exceed_shard_count(
    spark, sentences, settings, monkeypatch
):
    expected = get_word_classes(spark, sentences)
    original_settle = _WordGraph.settle
    sc = spark.sparkContext

    def settle_in_job_group(*args):
        sc.setLocalProperty("spark.jobGroup.id", "sweeps")
        try:
            return original_settle(*args)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)

    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.minPartitionNum": "1",
        }
    )
    monkeypatch.setattr(_WordGraph, "settle", settle_in_job_group)
    assert get_word_classes(spark, sentences) == expected
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("sweeps")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert {
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    } == {1}


def test_sweeps_converge_with_nearly_empty_class(spark, monkeypatch):
    rng = Random(0)
    original_moves = _WordGraph._moves
    sweep_counts = Counter()
    texts = [
        " ".join(f"{category}{rng.randrange(300)}" for category in "abc" * 20)
        for _ in range(600)
    ]

    def split_with_skew(classes_df, n_classes):
        rarest_node = classes_df.agg(F.max("node")).first()[0]
        bucket = F.pmod(F.xxhash64("node"), F.lit(6))
        perturbed_class = (
            F.when(bucket < 3, FIXED_CLASSES + bucket)
            .otherwise(F.col("word_class"))
            .cast("int")
        )
        return classes_df.withColumn(
            "word_class",
            F.when(F.col("node") == rarest_node, n_classes - 1).otherwise(
                perturbed_class
            ),
        )

    def moves_spy(graph, contexts, pairs, *args):
        sweep_counts[len(pairs)] += 1
        assert sweep_counts[6] <= 12
        return original_moves(graph, contexts, pairs, *args)

    monkeypatch.setattr("starledger.llm.word_classes._COARSE_CLASSES", 5)
    monkeypatch.setattr("starledger.llm.word_classes._split", split_with_skew)
    monkeypatch.setattr(_WordGraph, "_moves", moves_spy)
    classes = get_word_classes(
        spark, [*texts, "x", "x"], replace(SMALL_MODEL, n_classes=6)
    )
    largest_clusters = dict(
        Counter(
            (word[0], word_class) for word, word_class in classes.items()
        ).most_common(3)
    )
    assert (
        len({category for category, _ in largest_clusters})
        == len({word_class for _, word_class in largest_clusters})
        == 3
    )
    assert sum(largest_clusters.values()) == 900


def test_move_fraction_recovers_after_successful_sweep(spark, sentences, monkeypatch):
    original_moves = _WordGraph._moves
    move_fractions = []

    def corrupt_early_moves(graph, contexts, pairs, move_fraction, sweep, *args):
        move_fractions.append(move_fraction)
        moves_df = original_moves(graph, contexts, pairs, 0.8, sweep, *args)
        return (
            moves_df.withColumn("word_class", F.lit(int(pairs.sum(axis=1).argmax())))
            if sweep < 4
            else moves_df
        )

    monkeypatch.setattr(_WordGraph, "_moves", corrupt_early_moves)
    get_word_classes(spark, sentences)
    assert move_fractions[:7] == [0.8, 0.4, 0.2, 0.1, 0.05, 0.1, 0.2]


def test_minority_language_categories_get_separate_classes(spark):
    rng = Random(0)
    languages = [("abc", 400, 1500), ("xyz", 100, 150)]
    texts = [
        " ".join(f"{category}{rng.randrange(n_words)}" for category in categories * 40)
        for categories, n_words, n_texts in languages
        for _ in range(n_texts)
    ]
    minority_pairs = {
        (word_class, word[0])
        for word, word_class in get_word_classes(spark, texts).items()
        if word[0] in "xyz"
    }
    assert len(minority_pairs) == len(dict(minority_pairs))


def test_scores_match_reference_class_trigram_model(spark, sentences):
    training_texts = sentences[:150]
    texts = [*sentences, "c1 b1 a1 unseen"]
    class_by_token = defaultdict(
        lambda: RARE,
        {None: END, "unknown word": RARE, **get_word_classes(spark, training_texts)},
    )
    token_counts = Counter(
        token for text in training_texts for token in [*text.split(), None]
    )
    class_totals = Counter()
    transition_counts = defaultdict(Counter)
    for token, word_class in class_by_token.items():
        class_totals[word_class] += token_counts[token] + 0.1

    def get_trigrams(text: str) -> list[tuple]:
        tokens = [None, None, *text.split(), None]
        return [
            ((class_by_token[first], class_by_token[second]), token)
            for first, second, token in zip(tokens, tokens[1:], tokens[2:])
        ]

    for history, token in (
        trigram for text in training_texts for trigram in get_trigrams(text)
    ):
        for start in range(3):
            transition_counts[history[start:]][class_by_token[token]] += 1

    def transition_prob(history: tuple, next_class: int) -> float:
        lower_order_prob = (
            transition_prob(history[1:], next_class)
            if history
            else 1 / len(class_totals)
        )
        counts = transition_counts[history]
        return (
            (counts[next_class] + len(counts) * lower_order_prob)
            / (counts.total() + len(counts))
            if counts
            else lower_order_prob
        )

    def token_prob(history: tuple, token: str | None) -> float:
        return (
            transition_prob(history, class_by_token[token])
            * (token_counts[token] + 0.1)
            / class_totals[class_by_token[token]]
        )

    assert sum(
        token_prob((END, class_by_token["a1"]), token) for token in list(class_by_token)
    ) == pytest.approx(1)
    scored_df = score_texts(
        make_documents_df(spark, make_document_rows(texts)),
        F.col("doc_id") < 150,
        SMALL_MODEL,
    )
    expected = [
        (i, fsum(log10(token_prob(*trigram)) for trigram in get_trigrams(text)))
        for i, text in enumerate(texts)
    ]
    assert_rows_equal(scored_df.select("doc_id", "score"), expected)


def test_all_tokens_are_unknown_without_training_rows(spark):
    scored_df = score_texts(
        make_documents_df(spark, make_document_rows(["a b", None])),
        F.lit(None).cast("boolean"),
    )
    assert_rows_equal(
        scored_df,
        [
            (0, False, 3, 0, 0, 0.0, 3 * log10(0.5), 2.0),
            (1, False, 1, 0, 0, 0.0, log10(0.5), 2.0),
        ],
    )
