from collections import defaultdict

from pyspark.sql import functions as F

from starledger.llm.boilerplate import find_cross_site_lines, remove_boilerplate
from starledger.llm.queries import boilerplate_removal
from tests.llm.corpus import make_documents_df, make_edge_case_rows
from tests.support import assert_rows_equal, collect_sorted_rows


def test_boilerplate_removal_matches_brute_force(spark, corpus_dir, generated_rows):
    injected_rows = [
        (
            10**6 + i,
            f" Ten sites\t\n\nown {i}\n{'Nine sites' * (i > 0)}\nTen sites",
            "en",
            f"s{i}",
        )
        for i in range(10)
    ]
    rows = [
        *generated_rows,
        *injected_rows,
        *make_edge_case_rows(),
        (None, "Nine sites\r\nTen sites\r\n", None, None),
        injected_rows[0],
    ]
    sites_by_line = defaultdict(set)
    for _, text, _, source in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(" \t\v\f\r")] |= {source} - {None}
    sites_by_line[""] = set()

    def get_expected_row(doc_id: int, text: str | None, *_) -> tuple:
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line for line in lines if len(sites_by_line[line.strip(" \t\v\f\r")]) < 10
        ]
        return (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )

    assert get_expected_row(*injected_rows[1])[1] == "\nown 1\nNine sites"
    assert_rows_equal(
        boilerplate_removal(spark, corpus_dir(rows)),
        [get_expected_row(*row) for row in rows],
    )


def test_falls_back_to_exact_counts_when_sketch_is_inconclusive(spark):
    site = F.explode(F.sequence(F.col("id") * 1000 + 1, F.col("id") * 1001))
    lines = spark.range(1, 501).select(
        F.col("id").alias("line_hash"), site.alias("source")
    )
    actual = collect_sorted_rows(
        find_cross_site_lines(lines.union(lines), min_sites=200, sketch_bits=7)
    )
    assert [line_hash for line_hash, _, _ in actual] == list(range(200, 501))
    assert all(
        line_hash == n_sites for line_hash, n_sites, is_exact in actual if is_exact
    )
    assert any(
        line_hash != n_sites for line_hash, n_sites, is_exact in actual if not is_exact
    )


def test_drops_boilerplate_only_documents_and_preserves_schema(spark):
    rows = [
        (1, "menu\nnews", "en", "a"),
        (2, "menu\n", "en", "b"),
        (3, "", "en", "b"),
        (4, None, None, None),
    ]
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    result = remove_boilerplate(docs, min_sites=2)
    assert result.dtypes == docs.dtypes
    assert collect_sorted_rows(result, "doc_id", "text", "n_chars") == [
        (1, "news", 4),
        (3, "", 0),
        (4, None, None),
    ]
