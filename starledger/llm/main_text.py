"""Extract the main text of web pages using a random field over the DOM tree, trained on labelled pages.

Labels come from manual ``data-main-text="yes"`` or ``"no"`` attributes, or else from the page's own markup when a
single ``<article>`` holds most of its text. The model is trained on a sample of the corpus's labelled pages plus
synthetic layouts. Inference on all pages uses only the model and runs in the scan tasks, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starledger.llm import dom
from starledger.llm.batches import (
    Columns,
    to_binary,
    to_list_array,
    from_binary,
    map_batches,
    offsets_to_run_ids,
    slice_batches,
)
from starledger.llm.dom import Forest
from starledger.llm.dom_features import find_declared_clutter, extract_node_features
from starledger.llm.page_layouts import compose_page
from starledger.llm.tree_field import (
    CLUTTER,
    CONTENT,
    FRAME,
    Trees,
    compute_content_marginals,
    fit_weights,
)


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on up to ``sampled_pages`` corpus pages and ``composed_pages`` synthetic layouts.

    Pages with more than ``max_nodes`` nodes are excluded to bound the data collected to the driver (about 400
    bytes per node). ``penalty`` is the regularization strength, and ``tolerance`` is the convergence threshold.
    """

    sampled_pages: int = 200
    composed_pages: int = 1200
    max_nodes: int = 1000
    penalty: float = 1.0
    tolerance: float = 5e-4


@dataclass(frozen=True)
class MainTextExtractor:
    weights: np.ndarray

    def extract(self, pages: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return page_id, url, main text ``blocks`` and their ``marginals`` for each row of pages (page_id, url, html).

        A block is a run of text between block-level tags or line breaks, with character references decoded and
        whitespace collapsed to single spaces. It is kept if its content probability is at least ``threshold``.
        HTML that is null, empty or has no text yields no blocks. Each page is parsed in full by one task, in time
        and memory linear in its length. Duplicate rows and rows with null ids each produce a result, other
        columns are ignored, and empty input returns an empty DataFrame.
        """

        def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in slice_batches(batches, "html"):
                forest = Forest(batch["html"].to_pylist())
                marginals = compute_content_marginals(
                    Trees(forest.parent, forest.depth, extract_node_features(forest)),
                    self.weights,
                )
                text_nodes = np.flatnonzero(forest.kind == dom.TEXT)
                is_content = marginals[text_nodes] >= threshold
                offsets = np.searchsorted(text_nodes[is_content], forest.offsets)
                blocks = to_list_array(
                    offsets, pa.array(forest.texts, pa.string()).filter(is_content)
                )
                yield batch["page_id"], batch["url"], blocks, to_list_array(
                    offsets, marginals[text_nodes[is_content]]
                )

        result_fields = StructType.fromDDL(
            "blocks array<string>, marginals array<double>"
        )
        schema = StructType([*pages.select("page_id", "url").schema, *result_fields])
        return map_batches(
            pages.select("page_id", "url", "html"), extract_blocks, schema
        )


def train_extractor(
    pages: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MainTextExtractor:
    """Train an extractor on the labelled rows in a sample of pages (page_id, url, html), plus synthetic layouts.

    Sampling is hash-based, so reruns are deterministic, and the sample is deduplicated, so frequently copied
    pages carry no extra weight. Raises ``ValueError`` if there are no labelled examples at all.
    """
    sample_interval = pages.count() // max(config.sampled_pages, 1) + 1
    sampled_pages = (
        pages.filter(
            F.pmod(F.xxhash64("page_id", "url", "html"), F.lit(sample_interval)) == 0
        )
        .select("html")
        .distinct()
    )
    sampled_examples = (
        _build_training_examples(sampled_pages, config)
        .orderBy(F.xxhash64("features"), "states")
        .limit(config.sampled_pages)
    )

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return ([list(map(compose_page, batch["id"].to_pylist()))] for batch in batches)

    synthetic_pages = map_batches(
        pages.sparkSession.range(config.composed_pages), generate_pages, "html string"
    )
    examples = pa.concat_tables(
        [
            sampled_examples.toArrow(),
            _build_training_examples(synthetic_pages, config).toArrow(),
        ]
    )
    if not len(examples):
        raise ValueError("no page is labelled, and no layouts are to be composed")

    def decode_column(name: str, dtype: type = np.int64) -> np.ndarray:
        return from_binary(examples[name].combine_chunks(), dtype)[1]

    depth = decode_column("depth")
    offsets = np.append(np.flatnonzero(depth == 0), len(depth))
    features = decode_column("features", np.float32).reshape(len(depth), -1)
    trees = Trees(
        decode_column("parent") + offsets[offsets_to_run_ids(offsets)], depth, features
    )
    return MainTextExtractor(
        fit_weights(trees, decode_column("states"), config.penalty, config.tolerance)
    )


def get_ground_truth_states(forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the labelled pages and the ground-truth state of each node."""
    is_text = forest.kind == dom.TEXT
    in_clutter = forest.within(find_declared_clutter(forest))
    has_manual_labels = forest.below(forest.label != dom.UNLABELLED)[forest.root] > 0
    is_article = forest.has(dom.ARTICLE) & ~in_clutter
    in_byline = forest.within(forest.has(dom.BYLINE) & (forest.below(is_article) == 0))
    in_article_body = forest.within(is_article) & ~in_clutter & ~in_byline
    content_counts = forest.below(
        is_text & np.where(has_manual_labels, forest.label == 1, in_article_body)
    )

    has_all_content = (content_counts > 0) & (
        content_counts == content_counts[forest.root]
    )
    content_root = forest.best((forest.depth + 1) * (has_all_content & ~is_text))
    states = np.where(
        content_counts == 0,
        CLUTTER,
        np.where(forest.within(content_root), CONTENT, FRAME),
    )
    # A single article that holds little of the page's text may only be a teaser.
    non_link_chars = (forest.chars - forest.linked) * ~in_clutter
    has_main_article = (forest.below(is_article) == 1) & (
        2 * forest.below(non_link_chars * in_article_body)
        > forest.below(non_link_chars)
    )
    return (has_manual_labels | has_main_article)[forest.offsets[:-1]], states


def _build_training_examples(pages: DataFrame, config: TrainingConfig) -> DataFrame:
    """Return one row per labelled page within ``max_nodes``, with its node arrays serialized as binary."""

    def encode_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "html"):
            forest = Forest(batch["html"].to_pylist())
            (is_labelled, states), features = get_ground_truth_states(
                forest
            ), extract_node_features(forest)
            is_usable = is_labelled & (np.diff(forest.offsets) <= config.max_nodes)
            arrays = (forest.parent - forest.root, forest.depth, states, features)
            yield [
                to_binary(forest.offsets * array[0].size, array.ravel()).filter(
                    is_usable
                )
                for array in arrays
            ]

    return map_batches(
        pages,
        encode_examples,
        "parent binary, depth binary, states binary, features binary",
    )
