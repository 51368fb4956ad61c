import pytest

import corpus_pipeline
from starledger.llm import queries
from starledger.llm.tables import read_table
from starledger.sources.scratch import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_documents_df,
    make_edge_case_rows,
    prose,
)
from tests.support import collect_sorted_rows

DOCUMENT_QUERIES = [
    queries.boilerplate_removal,
    queries.personal_data_surrogates,
    queries.quality_verdicts,
    queries.source_mix,
    queries.quality_scores,
    queries.language_model_scores,
    queries.benchmark_contamination,
    queries.near_duplicate_groups,
    queries.license_findings,
    queries.phrase_collocations,
]
BUILT_IN_ONLY_QUERIES = [
    queries.chat_transcripts,
    queries.boilerplate_removal,
    queries.personal_data_surrogates,
    queries.quality_verdicts,
]


def test_each_stage_drops_only_expected_documents(spark, corpus_dir):
    footer = "\nAccept all cookies to go on."
    question = prose(900, 25)
    texts = [prose(i) + footer for i in range(40)]
    texts += [
        prose(40).upper(),
        prose(3),
        prose(4) + " indeed",
        f"{prose(43)}\n{question}",
        "",
    ]
    rows = [(i, text, "en", f"site{i % 12}") for i, text in enumerate(texts)]
    data_dir = corpus_dir(rows + make_edge_case_rows(), benchmark=[(1, question)])
    dropped_ids = {
        "quality_rules": [None, -6, -5, -4, -3, -2, -1, 40, 44],
        "near_dedup": [-20, 41, 42],
        "decontamination": [43],
    }

    docs = read_table(spark, data_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, data_dir))
        assert output_df.dtypes == docs.dtypes
        assert collect_sorted_rows(
            docs.select("doc_id").exceptAll(output_df.select("doc_id"))
        ) == [(doc_id,) for doc_id in dropped_ids.get(name, [])]
        docs = output_df
    assert collect_sorted_rows(docs.filter("doc_id >= 0"), "doc_id", "text") == [
        (i, prose(i)) for i in range(40)
    ]

    mixed_df = corpus_pipeline.run(spark, data_dir)
    assert collect_sorted_rows(mixed_df) == collect_sorted_rows(
        corpus_pipeline.mixing(spark, docs, data_dir)
    )
    assert collect_sorted_rows(
        mixed_df.select(*CONFLICTING_COLUMN_NAMES).distinct()
    ) == [("extra",) * len(CONFLICTING_COLUMN_NAMES)]


def test_keeps_one_copy_of_mirrored_text_and_removes_shared_footers(spark):
    footer = "\nAccept all cookies to go on."
    unique_rows = [(i, prose(i) + footer, "en", f"site{i}") for i in range(25)]
    mirrored_rows = [
        (100 + i, prose(100, 400) + footer, "en", f"site{i}") for i in range(25)
    ]
    attributed_rows = [
        (200 + i, f"{prose(200, 400)}\nfrom site {i}", "en", f"site{i}")
        for i in range(25)
    ]
    docs = make_documents_df(
        spark,
        [
            *unique_rows,
            *mirrored_rows,
            mirrored_rows[0],
            *attributed_rows,
            (-1, footer, "en", "site0"),
        ],
    )
    for stage in (corpus_pipeline.line_dedup, corpus_pipeline.near_dedup):
        docs = materialize(stage(spark, docs, ""))
    assert collect_sorted_rows(docs, "doc_id", "text") == [
        *((i, prose(i)) for i in range(25)),
        (100, prose(100, 400)),
        attributed_rows[0][:2],
        *((200 + i, f"from site {i}") for i in range(1, 25)),
    ]


@pytest.mark.parametrize(
    "query", [*DOCUMENT_QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_corpus_returns_no_rows(spark, corpus_dir, query):
    assert (
        query(
            spark, corpus_dir([], benchmark=[(1, "a b c")], labels=[(1, 1)])
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "query", BUILT_IN_ONLY_QUERIES, ids=lambda query: query.__name__
)
def test_built_in_operators_start_no_python_worker(
    spark, data_root, monkeypatch, query
):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-python")
    assert query(spark, str(data_root / "sf0.001")).collect()
