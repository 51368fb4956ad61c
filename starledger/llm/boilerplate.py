"""Remove boilerplate lines that appear on many different sites, such as cookie notices and share buttons.

Sites are identified by ``source``. Lines are split on ``\\n``, trimmed and compared by a 64-bit hash.
A line repeated only within a single site is kept, however often it occurs.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.columns import WORD_PATTERN, bind, doc_key, row_struct
from starledger.operators.skew import broadcast_if_small, skew_aware_join
from starledger.sources.scratch import materialize

_STANDARD_ERRORS = 6


def find_cross_site_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Find lines on at least ``min_sites`` sites. Takes (line_hash, source) and returns (line_hash, n_sites, exact).

    Each task builds a HyperLogLog sketch of a line's sites with ``2 ** sketch_bits`` registers, and the
    aggregation merges the sketches, so a line on a million sites costs a few kilobytes. Lines whose
    estimate is within six standard errors of the threshold are counted exactly. Null sources are ignored.
    """
    error_margin = math.ceil(
        min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(1 << sketch_bits)
    )
    occurrences = lines.filter(F.col("source").isNotNull()).select(
        "line_hash", "source"
    )
    sketch = F.hll_sketch_agg(F.xxhash64("source"), sketch_bits)
    estimates = occurrences.groupBy("line_hash").agg(
        F.hll_sketch_estimate(sketch).alias("n_sites")
    )
    candidates = materialize(
        estimates.filter(F.col("n_sites") >= min_sites - error_margin)
    )

    above_margin = F.col("n_sites") > min_sites + error_margin
    borderline = skew_aware_join(
        occurrences,
        candidates.filter(~above_margin).select("line_hash"),
        ["line_hash"],
        "left_semi",
    )
    exact_counts = borderline.groupBy("line_hash").agg(
        F.count_distinct("source").alias("n_sites")
    )
    confirmed = exact_counts.filter(F.col("n_sites") >= min_sites).withColumn(
        "exact", F.lit(True)
    )
    return confirmed.unionByName(
        candidates.filter(above_margin).withColumn("exact", F.lit(False))
    )


def strip_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    sketch_bits: int = 12,
    mirror_chars: int | None = None,
) -> DataFrame:
    """Strip cross-site lines from docs (doc_id, text, source), returning the original ``row``, cleaned ``text`` and counts.

    n_lines counts all lines and n_removed the removed ones. Blank lines and line order are preserved. Null text
    stays null and has zero lines, and long texts are processed in full. Duplicate rows and null ids get no special
    handling, and empty input yields empty output. Only hashes are shuffled to count sites. Texts are shuffled
    once if the removed line positions are too large to broadcast, and otherwise not at all.

    If ``mirror_chars`` is set, a text that would lose most of its characters, and at least that many, is a *mirror*.
    A line that is cross-site only because of mirrors is treated as content and kept in the mirror with the lowest id.
    """
    trimmed_line = F.btrim(F.col("line"), F.lit(" \t\v\f\r"))
    length_cols = (
        []
        if mirror_chars is None
        else ["text_chars", F.length("line").alias("line_chars")]
    )
    lines = materialize(
        docs.select(doc_key(), "source", "text", F.length("text").alias("text_chars"))
        .select(
            "doc_key",
            "source",
            "text_chars",
            F.posexplode(F.split("text", "\n")).alias("position", "line"),
        )
        .filter(trimmed_line != "")
        .select(
            "doc_key",
            "source",
            "position",
            F.xxhash64(trimmed_line).alias("line_hash"),
            *length_cols
        )
    )
    boilerplate = find_cross_site_lines(lines, min_sites, sketch_bits).select(
        "line_hash"
    )
    matches = skew_aware_join(lines, boilerplate, ["line_hash"], "left_semi")
    if mirror_chars is not None:
        matches = _exclude_first_mirror(
            materialize(matches), min_sites, sketch_bits, mirror_chars
        )
    removals = materialize(
        matches.groupBy("doc_key").agg(F.collect_set("position").alias("removed"))
    )

    def rebuild_text(all_lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(kept_positions, lambda position: all_lines[position]), "\n"
        )

    text = F.col("row.text")
    text_lines = F.split("row.text", "\n")
    return skew_aware_join(
        docs.select(doc_key(), row_struct()),
        broadcast_if_small(removals),
        ["doc_key"],
        "left",
    ).select(
        "row",
        F.when(F.col("removed").isNull(), text)
        .otherwise(bind(text_lines, rebuild_text))
        .alias("text"),
        F.coalesce(F.array_size(text_lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("removed"), F.lit(0)).cast("long").alias("n_removed"),
    )


def remove_boilerplate(
    docs: DataFrame, min_sites: int = 10, mirror_chars: int | None = 200
) -> DataFrame:
    """Remove cross-site lines and drop documents that contained only boilerplate, preserving all columns.

    A text mirrored on many sites is kept once, without the footers it shares with other texts.
    If present, ``n_chars`` is recomputed for rows whose text changed.
    """
    is_modified = F.col("n_removed") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_modified, length).otherwise(F.col("row.n_chars"))
        )
    stripped = strip_boilerplate(docs, min_sites, mirror_chars=mirror_chars)
    return (
        stripped.filter(~is_modified | F.col("text").rlike(WORD_PATTERN))
        .select(row.alias("row"))
        .select("row.*")
    )


def _exclude_first_mirror(
    matches: DataFrame, min_sites: int, sketch_bits: int, mirror_chars: int
) -> DataFrame:
    """Filter the cross-site line matches so that mirrored content is kept in the first mirror that contains it."""
    removed_chars = F.col("lost")
    distinct_matches = matches.select(
        "doc_key", "text_chars", "position", "line_chars"
    ).distinct()
    doc_totals = distinct_matches.groupBy("doc_key", "text_chars").agg(
        F.sum("line_chars").alias("lost")
    )
    mirrors = materialize(
        doc_totals.filter(
            (removed_chars >= mirror_chars) & (2 * removed_chars > F.col("text_chars"))
        ).select("doc_key")
    )
    boilerplate = find_cross_site_lines(
        matches.join(mirrors, "doc_key", "left_anti"), min_sites, sketch_bits
    )
    first_mirrors = (
        matches.join(mirrors, "doc_key", "left_semi")
        .groupBy("line_hash")
        .agg(F.min("doc_key").alias("doc_key"))
    )
    return matches.join(
        first_mirrors.join(boilerplate, "line_hash", "left_anti"),
        ["line_hash", "doc_key"],
        "left_anti",
    )
