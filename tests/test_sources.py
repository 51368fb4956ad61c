from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starledger.sources.delimited import read_delimited, write_delimited
from starledger.sources.inputs import CatalogError, InputTables, read_catalog
from starledger.sources.scratch import materialize, get_checkpoint_dir
from starledger.sources.versioned import UpsertTable, VersionedTable, deduplicate_by_max
from tests.support import collect_sorted_rows


def test_csv_catalog_is_read_as_untrimmed_strings(spark, tmp_path):
    path = tmp_path / "product_catalog.csv"
    path.write_text(
        'url,merchandise\nu1,007\nu2,Fan \n"u3","Drill, 12"""\n,""\nu4,\n',
        encoding="utf-8",
    )
    assert collect_sorted_rows(InputTables(spark, tmp_path).catalog()) == [
        (None, "u4"),
        ("", None),
        ("007", "u1"),
        ('Drill, 12"', "u3"),
        ("Fan ", "u2"),
    ]


def test_numeric_names_in_parquet_catalog_are_cast_to_string(spark, tmp_path):
    pq.write_table(pa.table({"merchandise": [7], "url": ["u"]}), tmp_path / "c.parquet")
    assert collect_sorted_rows(read_catalog(spark, str(tmp_path / "c.parquet"))) == [
        ("7", "u")
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("merchandise\nA\n", "two columns"),
        ("merchandise,url,note\nA,u,n\n", "two columns"),
        ("merchandise,url\nA,u\nDrill, cordless,u\n", "two columns"),
        ("Merchandise,url\nA,u\n", "needs the columns"),
        ("merchandise,url\n", "no rows"),
        ("", "two columns"),
    ],
)
def test_invalid_catalogs_are_rejected(spark, tmp_path, content, complaint):
    (tmp_path / "catalog.csv").write_text(content)
    with pytest.raises(CatalogError, match=complaint):
        InputTables(
            spark, tmp_path, product_catalog=str(tmp_path / "catalog.csv")
        ).filled_catalog()


def test_delimited_files_round_trip_exactly(spark, tmp_path):
    texts = ["a\r\nb", "a\rb", "a\nb", "\n", None, "", " ", '"', '""', "\\", 'a\\"']
    texts += ["a,b", "#x", " x ", "é😡", "\0", "null"]
    df = spark.createDataFrame(
        pa.table({"first": texts, "no": range(len(texts)), "last": texts})
    )
    write_delimited(df, str(tmp_path / "out"))
    round_trip_df = read_delimited(
        spark, str(tmp_path / "out"), "first string, no bigint, last string"
    )
    assert collect_sorted_rows(round_trip_df) == collect_sorted_rows(df)


def test_versions_stay_readable_and_can_be_restored(spark, tmp_path):
    def read_ids(version=None):
        return [value for (value,) in collect_sorted_rows(table.read(version))]

    table = VersionedTable(
        spark, str(tmp_path / "t"), "id bigint", seed=lambda: spark.range(1)
    )
    table.append(spark.range(1, 2), "first")
    table.replace(spark.range(5, 6))
    table.append(spark.range(6, 7), "last")
    assert [read_ids(0), read_ids(1), read_ids(2), read_ids()] == [
        [0],
        [0, 1],
        [5],
        [5, 6],
    ]

    table.restore(1)
    assert (read_ids(), table.has("first"), table.has("last")) == ([0, 1], True, False)
    table.compact()
    assert collect_sorted_rows(spark.read.parquet(*table.folders())) == [(0,), (1,)]
    table.restore(3)
    assert read_ids() == [5, 6]
    with pytest.raises(ValueError, match="no version"):
        table.restore(99)


def test_failed_write_is_not_visible_and_does_not_block_later_writes(spark, tmp_path):
    def write_then_fail(path):
        spark.range(3).write.parquet(path)
        raise InterruptedError

    table = VersionedTable(spark, str(tmp_path / "t"), "id bigint")
    with pytest.raises(InterruptedError):
        table.replace_files(write_then_fail)
    with pytest.raises(PySparkException):
        table.append(spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()))
    assert collect_sorted_rows(table.read()) == []
    table.append(spark.range(1))
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_upserts_deduplicate_by_rank_then_commit_order_and_are_compacted(
    spark, tmp_path
):
    schema = "key string, rank int, value string"
    table = UpsertTable(
        spark,
        str(tmp_path / "t"),
        schema,
        deduplicate_by_max(["key"], ["rank"]),
        max_parts=3,
    )
    for rows in (
        [("a", 2, "kept"), (None, 1, "old")],
        [("a", 1, "late")],
        [("b", 1, "old")],
        [(None, 1, "new")],
    ):
        table.upsert(spark.createDataFrame(rows, schema))
    table.upsert(spark.createDataFrame([("b", 1, "new")], schema), once="batch")
    table.upsert(spark.createDataFrame([("b", 9, "replayed")], schema), once="batch")
    assert collect_sorted_rows(table.read()) == [
        (None, 1, "new"),
        ("a", 2, "kept"),
        ("b", 1, "new"),
    ]
    assert len(table.folders()) == 1


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
