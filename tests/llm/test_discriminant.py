import re
from zlib import crc32

import numpy as np
import pytest

from starledger.llm.discriminant import (
    STATISTICS,
    compute_document_statistics,
    fit_discriminant,
)
from starledger.llm.queries import quality_scores
from starledger.llm.tables import read_table
from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    prose,
    words_of,
)
from tests.support import collect_sorted_rows


def held_out(doc_id: int | None) -> bool:
    return doc_id is None or crc32(str(doc_id).encode()) % 5 == 0


def plain_statistics(text: str | None) -> list[float]:
    data = (text or "").encode()
    words = words_of(text)
    lines = re.findall(b"[^\n]+", data.lower())
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words))]
    char_classes = [b"[A-Z]", b"[0-9]", b"[.,;:]", b"[!?]", rb"[#$%&*<>\[\\\]^_`{|}~]"]
    ratio_terms = [(len(re.findall(pattern, data)), data) for pattern in char_classes]
    ratio_terms += [
        (sum(len(word.encode()) <= 3 for word in words), words),
        (sum(map(str.__eq__, words, words[1:])), words),
    ]
    ratio_terms += [
        (len(items) - len(set(items)), items) for items in (words, trigrams, lines)
    ]
    sizes = [
        len(words) + 1,
        (len(data) + 1) / (len(words) + 1),
        (len(words) + 1) / (len(lines) + 1),
    ]
    return [
        *np.log(sizes),
        *(np.arcsin(np.sqrt(count / (len(items) + 1))) for count, items in ratio_terms),
    ]


def test_statistics_match_reference_implementation(spark, generated_rows):
    texts = [text for _, text, *_ in (*generated_rows, *make_edge_case_rows())]
    actual = collect_sorted_rows(
        compute_document_statistics(
            make_documents_df(spark, make_document_rows(texts))
        ),
        "doc_id",
        "statistics",
    )
    assert np.allclose(
        [statistics for _, statistics in actual], list(map(plain_statistics, texts))
    )


def test_log_odds_match_gaussians_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(0)
    n_features = len(STATISTICS)
    classes = [
        rng.normal(size=(count, n_features)) @ rng.normal(size=(n_features, n_features))
        + 1
        for count in (6, 90)
    ]
    points = np.vstack(classes)
    rows = [(i, point, float(i >= 6)) for i, point in enumerate(points.tolist())]
    examples_df = spark.createDataFrame(
        rows, "no int, statistics array<double>, label double"
    )
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in classes
    ) / len(points)

    def log_density(samples: np.ndarray) -> np.ndarray:
        blended_cov = 0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_cov
        covariance = 0.8 * blended_cov + np.diag(0.2 * np.diag(blended_cov) + 1e-4)
        centered = points - samples.mean(axis=0)
        return (
            -(
                np.linalg.slogdet(covariance)[1]
                + (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
            )
            / 2
        )

    actual = collect_sorted_rows(
        fit_discriminant(examples_df, pooling=0.3, shrinkage=0.2).score(examples_df),
        "no",
        "log_odds",
    )
    assert [log_odds for _, log_odds in actual] == pytest.approx(
        np.log(91 / 7) + log_density(classes[1]) - log_density(classes[0])
    )


def test_held_out_labels_are_predicted_from_text_only(
    spark, corpus_dir, generated_dir, generated_rows
):
    labels = dict(
        collect_sorted_rows(
            read_table(spark, generated_dir, "labels"), "doc_id", "quality"
        )
    )
    scores = {row.doc_id: row for row in quality_scores(spark, generated_dir).collect()}
    assert all(
        row.held_out == held_out(doc_id) and row.predicted == (row.score >= 0.3)
        for doc_id, row in scores.items()
    )
    for quality in (0, 1):
        held_out_ids = [
            doc_id
            for doc_id in labels
            if held_out(doc_id) and labels[doc_id] == quality
        ]
        assert (
            np.mean([scores[doc_id].predicted == quality for doc_id in held_out_ids])
            >= 0.9
        )

    flipped_labels = [
        (doc_id, 1 - quality if held_out(doc_id) else quality)
        for doc_id, quality in labels.items()
    ]
    invalid_labels = [
        (None, 0),
        (-4, None),
        (-5, 7),
        (-6, 0),
        (-6, 1),
        flipped_labels[0],
    ]
    rows = [
        (doc_id, text, None, None) for doc_id, text, *_ in generated_rows
    ] + make_edge_case_rows()
    rescored = quality_scores(
        spark, corpus_dir(rows, labels=flipped_labels + invalid_labels)
    ).collect()
    assert len(rescored) == len(rows) and all(0 <= row.score <= 1 for row in rescored)
    assert all(
        row.log_odds == pytest.approx(scores[row.doc_id].log_odds)
        for row in rescored
        if row.doc_id in scores
    )


@pytest.mark.parametrize(
    ("qualities", "expected"),
    [([], [0.5, 0.5]), ([1, 1], [0.75, 0.75]), ([1, 0], [1, 0])],
)
def test_scores_are_defined_with_few_or_no_labels(
    spark, corpus_dir, qualities, expected
):
    data_dir = corpus_dir(
        make_document_rows([prose(0), "$$$ " * 50]), labels=list(enumerate(qualities))
    )
    assert [
        score
        for _, score in collect_sorted_rows(
            quality_scores(spark, data_dir), "doc_id", "score"
        )
    ] == pytest.approx(expected)
