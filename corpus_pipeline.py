"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
preserve their input columns, including extra ones; the last adds ``copy``, or ``copy_`` if that name
is taken. Texts are evaluated without truncation. See the operators' docstrings for the handling of
nulls, empty texts, ties and duplicate rows. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starledger.llm.boilerplate import remove_boilerplate
from starledger.llm.decontamination import drop_contaminated
from starledger.llm.mixing import assign_cyclic_weights, mix_sources
from starledger.llm.near_duplicates import drop_near_duplicates
from starledger.llm.quality_rules import filter_by_quality
from starledger.llm.tables import read_table
from starledger.sources.scratch import materialize_with_cleanup, release


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or match none of the corpus languages."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources and drop documents left empty. Keep one copy of a mirrored text."""
    return remove_boilerplate(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity of at least 0.8)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match cyclic source weights of 1, 2, 3, targeting the same total word count."""
    return mix_sources(docs, assign_cyclic_weights(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix.

    Each stage is materialized as Parquet under ``spark.checkpoint.dir``, after which its input and
    intermediate tables are released.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return docs
