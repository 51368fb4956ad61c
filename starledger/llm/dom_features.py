"""DOM node features: tag, markup cues, text statistics and position relative to the likely article.

No feature depends on the text's vocabulary, so one model works for all languages.
"""

from collections.abc import Iterator

import numpy as np

from starledger.llm import dom
from starledger.llm.batches import sizes_to_offsets
from starledger.llm.dom import Forest

# Text length thresholds: the maximum for a label or name, and the minimum for a paragraph.
_SHORT_CHARS, _LONG_CHARS = 40, 80
# Scale factor for the most reliable features. Larger values need smaller weights, so training favours them.
_TELLING = 8


def extract_node_features(forest: Forest) -> np.ndarray:
    """Return a feature matrix with one row per node and values mostly between 0 and 1."""
    structure = _PageStructure(forest)
    return np.array(
        [
            *structure.markup(),
            *structure.text(),
            *structure.position(),
            *structure.form(),
        ],
        np.float32,
    ).T


class _PageStructure:
    """Per-node metrics and structural anchors, such as the headline. Each anchor marks at most one node per page.

    *Prose* is text outside links, headings and declared boilerplate (*clutter*). A *box* is a container with
    multiple text nodes. Its *mass* is its own prose length plus a third of that of its direct child boxes.
    """

    def __init__(self, forest: Forest):
        self.forest, kind = forest, forest.kind
        self.clutter = find_declared_clutter(forest)
        self.in_clutter = forest.within(self.clutter)
        self.in_heading = forest.within((kind == dom.TITLE) | (kind == dom.HEADING))
        self.own_prose = (forest.chars - forest.linked) * ~(
            self.in_clutter | self.in_heading
        )
        self.chars, self.runs, self.prose = map(
            forest.below, (forest.chars, kind == dom.TEXT, self.own_prose)
        )

        self.is_box = (forest.depth == 0) | (
            ((kind == dom.BOX) | (kind == dom.CELL)) & (self.runs > 1)
        )
        self.box = _find_nearest_marked_ancestor(forest, self.is_box)
        mass = np.bincount(self.box, self.own_prose, len(forest))
        mass += (
            np.bincount(self.box[forest.parent], mass * (forest.depth > 0), len(forest))
            / 3
        )
        self.most_mass = np.maximum.reduceat(mass, forest.offsets[:-1])[forest.page]
        self.mass_share = _safe_ratio(mass[self.box], self.most_mass)

        self.heaviest = forest.best(mass)
        self.headline = self._headline()
        self.holds_headline = forest.below(self.headline) > 0
        self.first_paragraph = self._first_paragraph()
        self.lead = np.isin(np.arange(len(forest)), self.box[self.first_paragraph])
        self.article = self._article()

    def markup(self) -> Iterator[np.ndarray]:
        """Yield features from the tags and attributes of each node and its surrounding elements."""
        forest = self.forest
        yield np.ones(len(forest))
        yield from (forest.kind == kind for kind in range(dom.BOX + 1))
        for cue in (dom.BODY_NAME, dom.HEADER, dom.BYLINE):
            yield from (forest.has(cue), forest.within(forest.has(cue)))
        yield from (
            forest.has(dom.NAMED),
            self.clutter,
            self.in_clutter,
            self._share_in(self.in_clutter),
        )
        yield forest.below(forest.has(dom.HAS_INPUT)) > 0
        yield forest.within(
            forest.has(dom.HAS_INPUT) & (forest.below(self.headline | self.lead) == 0)
        )

        # If a page marks up its boilerplate explicitly, the remaining text is likely to be content.
        clutter_count = forest.below(self.clutter & ~forest.has(dom.CONTROL))[
            forest.root
        ]
        in_byline_or_header = forest.within(
            forest.has(dom.BYLINE) | (forest.has(dom.HEADER) & ~self.holds_headline)
        )
        likely_content = (clutter_count > 0) & (
            forest.below(forest.chars * ~(self.in_clutter | in_byline_or_header)) > 0
        )
        for feature in (
            self.in_clutter,
            likely_content,
            likely_content & (clutter_count > 2),
            likely_content & forest.within(self.article),
        ):
            yield _TELLING * feature

    def text(self) -> Iterator[np.ndarray]:
        """Yield text length and link density features."""
        forest = self.forest
        yield from (
            _log_scale_length(self.chars),
            _log_scale_length(_safe_ratio(self.chars, self.runs)),
        )
        yield from (_safe_ratio(self.prose, self.prose[forest.root]), self.mass_share)
        link_density = _safe_ratio(forest.below(forest.linked), self.chars)
        yield from (
            link_density,
            link_density > 0.7,
            link_density[forest.parent],
            link_density[self.box],
            link_density[self.box] > 0.15,
        )

    def position(self) -> Iterator[np.ndarray]:
        """Yield whether each node is an anchor, contains one, or is inside, outside or after one."""
        forest = self.forest
        has_prose = self.prose >= np.minimum(self.most_mass / 2, _SHORT_CHARS)
        headline_container = forest.best(
            (forest.depth + 1) * (self.holds_headline & has_prose)
        )
        for anchor in (
            self.heaviest,
            headline_container,
            self.lead,
            self.article,
            forest.has(dom.MAIN) & ~self.in_clutter,
        ):
            in_anchor = forest.within(anchor)
            contains_anchor = forest.below(anchor) > 0
            yield from (
                anchor,
                in_anchor,
                contains_anchor,
                contains_anchor[forest.root] & ~in_anchor & ~contains_anchor,
            )
        yield from (
            _is_after_anchor(forest, self.headline),
            _is_after_anchor(forest, self.lead),
            self.lead[self.box],
        )
        yield from (self.holds_headline, ~self.holds_headline[forest.root])

    def form(self) -> Iterator[np.ndarray]:
        """Yield sibling similarity features. Comments are repeated blocks with bylines, while ads are isolated."""
        forest = self.forest
        is_named = self.forest.has(dom.NAMED)
        _, sibling_group = np.unique(
            forest.parent * len(forest) + forest.style, return_inverse=True
        )
        is_repeated = np.bincount(sibling_group)[sibling_group] > 1
        yield from (
            is_repeated[self.box],
            _safe_ratio(
                np.bincount(sibling_group, self.chars)[sibling_group],
                self.chars[forest.parent],
            ),
        )

        text_indices = np.where(
            forest.kind == dom.TEXT, np.arange(len(forest)), len(forest) - 1
        )
        first_text = np.minimum.accumulate(text_indices[::-1])[::-1]
        has_heading = self.in_heading[first_text]
        yield from (
            self.is_box,
            self.in_heading,
            self.is_box & has_heading,
            has_heading[self.box],
        )
        has_byline = (
            self.is_box
            & (forest.chars[first_text] <= _SHORT_CHARS)
            & ~has_heading
            & ~self.holds_headline
        )
        in_comment = forest.within(has_byline & is_repeated)
        yield from (
            has_byline,
            has_byline[self.box],
            has_byline & is_repeated,
            in_comment,
            self._share_in(in_comment),
        )

        in_lead_group = np.isin(
            sibling_group, sibling_group[forest.below(self.first_paragraph) > 0]
        )
        wraps_single_text = (forest.kind == dom.BOX) & ~self.is_box
        is_outlier = wraps_single_text & ~forest.within(
            in_lead_group & (self.runs == 1)
        )
        yield from (
            in_lead_group,
            in_lead_group & is_named,
            *map(forest.within, (wraps_single_text, is_outlier, is_outlier & is_named)),
        )

    def _headline(self) -> np.ndarray:
        """Find the headline. Favour longer text in the main content, as the title or h1 may be the site name."""
        forest = self.forest
        in_body = forest.within(
            forest.has(dom.ARTICLE | dom.MAIN | dom.BODY_NAME)
            & ~forest.has(dom.WRAPPER_NAME)
        )
        title_match_score = forest.echoes / 20 * (forest.echoes > 30)
        base_score = (
            3 * forest.within(forest.kind == dom.TITLE)
            + title_match_score
            + (self.in_heading & in_body)
        )
        return forest.best(
            base_score
            * (1 + 2 * in_body + 2 * self.mass_share)
            * _log_scale_length(forest.chars)
            * ~self.in_clutter
        )

    def _first_paragraph(self) -> np.ndarray:
        """Find where cumulative prose after the headline (or else in the highest-mass box) reaches ``_SHORT_CHARS``."""
        forest = self.forest
        is_candidate = _is_after_anchor(forest, self.headline) | (
            ~self.holds_headline[forest.root] & forest.within(self.heaviest)
        )
        cumulative_chars = np.cumsum(self.own_prose * is_candidate)
        return forest.best(
            np.minimum(cumulative_chars - cumulative_chars[forest.root], _SHORT_CHARS)
        )

    def _article(self) -> np.ndarray:
        """Find the main article. Teasers and comments also use the article tag, but contain none of the anchors."""
        contains_anchor = (
            self.forest.below(self.headline | self.first_paragraph | self.heaviest) > 0
        )
        candidates = self.forest.has(dom.ARTICLE) & ~self.in_clutter & contains_anchor
        return self.forest.best(
            candidates * (self.prose + 1) * (1 + 9 * self.holds_headline)
        )

    def _share_in(self, mask: np.ndarray) -> np.ndarray:
        return _safe_ratio(self.forest.below(self.forest.chars * mask), self.chars)


def find_declared_clutter(forest: Forest) -> np.ndarray:
    """Return a mask of elements marked up as boilerplate, excluding page wrappers (often forms)."""
    non_link_chars = forest.chars - forest.linked
    subtree_chars = forest.below(non_link_chars)
    preceding_chars = sizes_to_offsets(non_link_chars)[:-1]
    has_title_or_main = (
        forest.below((forest.kind == dom.TITLE) | forest.has(dom.MAIN)) > 0
    )
    is_near_start = ~has_title_or_main[forest.root] & (
        preceding_chars - preceding_chars[forest.root] < _LONG_CHARS
    )
    is_wrapper_candidate = forest.has(dom.FORM) | (
        forest.has(dom.BODY_NAME) & forest.has(dom.WRAPPER_NAME)
    )
    is_wrapper = (2 * subtree_chars >= subtree_chars[forest.root]) & (
        has_title_or_main | (is_near_start & is_wrapper_candidate)
    )
    return forest.has(dom.LANDMARK | dom.CONTROL) | (
        forest.has(dom.CLUTTER_NAME | dom.FORM) & ~is_wrapper
    )


def _find_nearest_marked_ancestor(forest: Forest, mask: np.ndarray) -> np.ndarray:
    """Return the index of each node's nearest ancestor-or-self in ``mask``, which must include all roots."""
    nearest = np.where(mask, np.arange(len(forest)), forest.parent)
    for _ in range(dom.MAX_DEPTH.bit_length()):
        nearest = nearest[nearest]
    return nearest


def _is_after_anchor(forest: Forest, anchor: np.ndarray) -> np.ndarray:
    """Return whether each node starts after the end of its page's single anchor node."""
    ends = np.full(len(forest), len(forest))
    ends[forest.root[anchor]] = forest.end[anchor]
    return np.arange(len(forest)) >= ends[forest.root]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _log_scale_length(chars: np.ndarray) -> np.ndarray:
    return np.minimum(np.log1p(chars) / 8, 1)
