"""Detect licenses in text by exact match on their required wording, in a single pass with no shuffle."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starledger.llm.automata import BOUNDARY, OTHER, TokenAutomaton
from starledger.llm.batches import Columns, to_list_array, map_texts
from starledger.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from starledger.llm.words import ALPHANUMERIC, TokenizedTexts

_MATCHES_TYPE = "array<struct<template: int, label: string, strength: double, start: long, end: long>>"


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES
) -> DataFrame:
    """Return doc_id, n_words and all license ``matches``, sorted by start, for each row of docs (doc_id, text).

    Words are runs of lowercased ASCII letters, digits and non-ASCII characters. Each match holds its
    ``template`` index, that template's label and strength, and the zero-based word range from ``start``
    up to ``end``. Matches of different templates may overlap. Null or empty text has no matches, and
    long text is never truncated. Duplicate rows each produce a result, other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    if not templates:
        raise ValueError("at least one template is needed")
    vocabulary: dict[str, int] = {}
    automata = [TokenAutomaton(template.markup, vocabulary) for template in templates]
    labels = pa.array([template.label for template in templates])
    strengths = np.array([template.strength for template in templates])
    known_words = pa.array(list(vocabulary), pa.large_string())

    def scan_batch(texts: pa.Array) -> Columns:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        word_ids = pc.index_in(words.strings(), known_words).fill_null(OTHER).to_numpy()
        tokens = np.insert(word_ids, words.offsets[1:], BOUNDARY)
        text_starts = words.offsets + np.arange(len(words.offsets))

        spans = [automaton.find(tokens) for automaton in automata]
        starts, ends = map(np.concatenate, zip(*spans))
        order = np.argsort(starts, kind="stable")
        template_ids = np.repeat(
            np.arange(len(spans)), [len(span_starts) for span_starts, _ in spans]
        )[order]
        offsets = np.searchsorted(starts[order], text_starts)
        base = np.repeat(text_starts[:-1], np.diff(offsets))
        fields = [
            template_ids,
            labels.take(template_ids),
            strengths[template_ids],
            starts[order] - base,
            ends[order] - base,
        ]
        field_names = ["template", "label", "strength", "start", "end"]
        return words.counts, to_list_array(
            offsets, pa.StructArray.from_arrays(fields, field_names)
        )

    return map_texts(
        docs.select("doc_id", "text"),
        scan_batch,
        f"n_words long, matches {_MATCHES_TYPE}",
    )
