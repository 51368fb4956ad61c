"""Queries that run each corpus operator on full tables with standard parameters, given a session and data directory."""

import warnings
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.boilerplate import strip_boilerplate
from starledger.llm.chat import format_chats
from starledger.llm.class_ngrams import score_texts
from starledger.llm.collocations import mine_collocations
from starledger.llm.columns import is_held_out, total
from starledger.llm.decontamination import find_contamination
from starledger.llm.discriminant import classify_quality
from starledger.llm.license_templates import NAME_TEMPLATES
from starledger.llm.licenses import scan_licenses
from starledger.llm.main_text import train_extractor
from starledger.llm.mixing import allocate_copies, assign_cyclic_weights
from starledger.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from starledger.llm.quality_rules import evaluate_quality
from starledger.llm.surrogates import pseudonymize_pii
from starledger.llm.tables import read_table
from starledger.llm.whitening import (
    filter_finite_vectors,
    fit_whitening,
    scaled_squared_distance,
)
from starledger.sources.scratch import materialize

SURROGATE_KEY_SETTING = "spark.starledger.surrogates.secret"
GOOD_SCORE = 0.3
GRID_STEPS = 256


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with their training spans, dropping duplicates and snapshots of others."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip lines shared by ten or more sources from each document, and count the removed lines."""
    stripped = strip_boilerplate(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    )
    return stripped.select("row.doc_id", "text", "n_lines", "n_removed")


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and credentials in each document with synthetic values.

    The key is read from ``spark.starledger.surrogates.secret``. If unset, a publicly known key is used. That is
    only suitable for testing, since anyone could then check a guessed original against its surrogate.
    """
    secret_key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not secret_key:
        warnings.warn(
            f"{SURROGATE_KEY_SETTING} is not set, so the surrogates come from a public key",
            stacklevel=2,
        )
    pseudonymized = pseudonymize_pii(
        read_table(spark, data_dir, "documents"), secret_key or "public trial key"
    )
    return pseudonymized.withColumn("kinds", F.array_join("kinds", ","))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, language distances and pass/fail result."""
    results = evaluate_quality(
        read_table(spark, data_dir, "documents"), row=F.col("doc_id")
    )
    return results.withColumnRenamed("row", "doc_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words ``taken`` from each document for a corpus-sized mix with source weights cycling 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    allocated = allocate_copies(docs, assign_cyclic_weights(docs))
    return allocated.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
        "inclusion",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a fifth of the labels from training."""
    held_out = is_held_out(folds=5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scores = classify_quality(read_table(spark, data_dir, "documents"), labels)
    predicted = (F.col("score") >= GOOD_SCORE).cast("int")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "log_odds",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under class trigram and unigram models trained with a 10% holdout."""
    scores = score_texts(
        read_table(spark, data_dir, "documents"), training=~is_held_out(folds=10)
    )
    return scores.withColumn("trained_on", ~F.col("trained_on")).withColumnRenamed(
        "trained_on", "held_out"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and return a digest of the matched item IDs."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        total(F.transform("spans", lambda span: span["end"] - span["start"])).alias(
            "n_hit"
        ),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            _join_sorted_distinct(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and ``kept`` flag, linking texts that share 80% of their bigrams."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )
    return groups.select("doc_key.doc_id", "n_shingles", "component_id", "kept")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license name positions, all matched licenses and the best match score."""
    name_matches = F.filter(
        "matches", lambda match: match["template"] < len(NAME_TEMPLATES)
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["start"]).alias("first_word"),
        F.array_max(name_matches["start"]).alias("last_word"),
        _join_sorted_distinct(name_matches["label"]).alias("base_labels"),
        _join_sorted_distinct(F.col("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.strength"), F.lit(0.0)).alias("score"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as a single line, without menus, notices, ads, comments or markup."""
    pages = read_table(spark, data_dir, "pages")
    texts = (
        train_extractor(pages)
        .extract(pages)
        .select("page_id", "url", F.array_join("blocks", " ").alias("text"))
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize finite embeddings to steps of 1/256 and whiten them along the top four principal components.

    The components are fitted on the distinct vectors. Each row holds one ``whitened`` coordinate, its component's
    ``explained`` variance ratio, the vector's exact ``scaled_squared_distance``, and the deviation of the
    whitened covariance from the identity matrix.
    """
    quantized = F.transform(
        "embedding", lambda value: F.floor(value.cast("double") * GRID_STEPS)
    ).alias("embedding")
    vectors = filter_finite_vectors(read_table(spark, data_dir, "embeddings")).select(
        "vec_id", quantized
    )
    distinct_vectors = materialize(vectors.select("embedding").distinct())
    whitening = fit_whitening(distinct_vectors, n_components=4)
    whitened = whitening.apply(
        vectors.withColumn(
            "deviation", scaled_squared_distance(distinct_vectors, whitening.count)
        )
    )
    return whitened.select(
        "*", F.posexplode("embedding").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(whitening.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(whitening.explained.tolist())
        .cast("array<double>")[F.col("place")]
        .alias("explained"),
        F.lit(whitening.identity_error(distinct_vectors)).alias("identity_error"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2,000 strongest collocations of two to four words that occur at least 30 times."""
    return mine_collocations(read_table(spark, data_dir, "documents")).filter(
        F.col("rank") <= 2000
    )


def get_reference_sql(query_name: str) -> str:
    """Load the DuckDB SQL that independently computes a query's result. It assumes unique document IDs."""
    return (files(__package__) / f"sql/{query_name}.sql").read_text("utf-8")


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")
