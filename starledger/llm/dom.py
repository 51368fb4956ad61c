"""Parse HTML into trees of block elements with text nodes as leaves, stored in flat arrays.

Like a browser, the parser tolerates missing or unmatched end tags and truncated pages.
"""

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape

import numpy as np

from starledger.llm.batches import sizes_to_offsets, offsets_to_run_ids

# Node kinds.
TEXT, PARAGRAPH, TITLE, HEADING, LIST, ITEM, TABLE, CELL, FIGURE, BOX = range(10)
_TAGS_BY_KIND = {
    PARAGRAPH: "p pre blockquote address summary",
    TITLE: "h1",
    HEADING: "h2 h3 h4 h5 h6",
    LIST: "ul ol dl menu",
    ITEM: "li dt dd",
    TABLE: "table thead tbody tfoot tr",
    CELL: "td th",
    FIGURE: "figure figcaption caption",
    BOX: "article aside button center details dialog div fieldset footer form header hgroup main nav search section "
    "select svg audio video canvas object",
}
# Void elements, and elements represented by the root node.
_NON_NODE_TAGS = (
    "br",
    "hr",
    "img",
    "input",
    "meta",
    "link",
    "source",
    "embed",
    "html",
    "body",
)
_KIND_BY_TAG = {
    tag: kind for kind, tags in _TAGS_BY_KIND.items() for tag in tags.split()
}

# Bit flags for cues in an element's markup. These are model inputs, not final classifications.
ARTICLE, MAIN, LANDMARK, CONTROL, FORM, HEADER, BYLINE, HAS_INPUT = (
    1 << bit for bit in range(8)
)
NAMED, BODY_NAME, CLUTTER_NAME, WRAPPER_NAME = (1 << bit for bit in range(8, 12))
_TAGS_BY_CUE = {
    ARTICLE: "article",
    MAIN: "main",
    LANDMARK: "nav menu aside footer dialog search",
    CONTROL: "button select svg audio video canvas object",
    FORM: "form",
    HEADER: "header",
}
_ADVERT_WORDS = "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored"
# Keywords commonly found in class, id, role and itemprop attributes.
_WORDS_BY_CUE = {
    BODY_NAME: "article body content entry main post prose story text",
    CLUTTER_NAME: f"""{_ADVERT_WORDS} banner nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pager
        pagination footer foot contentinfo copyright legal sidebar side aside rail widget complementary related
        recommended popular trending tags share sharing social cookie cookies consent gdpr notice alert popup modal
        dialog comment comments reply replies respond responses discussion newsletter subscribe signup login search""",
    WRAPPER_NAME: "container layout page wrap wrapper",
    HEADER: "header head masthead topbar logo",
    BYLINE: "author byline dateline meta",
}
_CUE_BY_TAG = {tag: cue for cue, tags in _TAGS_BY_CUE.items() for tag in tags.split()}
_CUE_BY_WORD = {
    word: cue for cue, words in _WORDS_BY_CUE.items() for word in words.split()
}

# On labelled pages, this attribute labels all descendant text of its element as "yes" or "no".
LABEL_ATTRIBUTE = "data-main-text"
UNLABELLED = -1
# As in browsers, elements beyond this depth are flattened. Their text is preserved.
MAX_DEPTH = 255

_TOKEN_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(script|style|title|textarea|noscript|noframes|iframe|template)(?![^\s/>])[^>]*+>?"
    r"(.*?)(?:</\1(?![^\s/>])[^>]*+>?|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|([^<]++|<)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_STATE_NAME_PATTERN = re.compile(r"(?<!\S)(?:has|is|no|with|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Forest:
    """DOM trees for a batch of pages. Nodes are in document order, so node ``i``'s subtree is ``i:end[i]``.

    Every page has a root; other elements are kept only if they contain text. Text nodes store their length
    (``chars``), link text length (``linked``), percentage of the page title matched (``echoes``) and ``label``.
    """

    def __init__(self, pages: Iterable[str | None]):
        trees = [_Tree(html or "") for html in pages]
        self.offsets = sizes_to_offsets([len(tree.nodes) for tree in trees])
        self.page = offsets_to_run_ids(self.offsets)
        self.root = self.offsets[self.page]
        self.texts = [text for tree in trees for text in tree.texts]
        columns = np.array([node for tree in trees for node in tree.nodes], np.int64).T
        self.parent, self.end = columns[:2] + self.root
        (
            self.cues,
            self.depth,
            self.kind,
            self.style,
            self.label,
            self.chars,
            self.linked,
            self.echoes,
        ) = columns[2:]

    def __len__(self) -> int:
        return len(self.parent)

    def has(self, cues: int) -> np.ndarray:
        return self.cues & cues > 0

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is in ``mask``."""
        return (
            np.cumsum(mask - np.bincount(self.end[mask], minlength=len(self) + 1)[:-1])
            > 0
        )

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask selecting each page's first highest-scoring node, if its score is positive."""
        max_scores = np.maximum.reduceat(scores, self.offsets[:-1])[self.page]
        candidates = np.flatnonzero((scores == max_scores) & (scores > 0))
        mask = np.zeros(len(self), bool)
        mask[candidates[np.unique(self.page[candidates], return_index=True)[1]]] = True
        return mask


class _Tree:
    """A parsed page: one list of ``Forest`` column values per node, and the text of each leaf."""

    _END, _CUES, _KIND, _LABEL = 1, 2, 4, 6

    def __init__(self, html: str):
        self.nodes = [[0, 0, 0, 0, BOX, 0, UNLABELLED, 0, 0, 0]]
        self.texts = []
        self._open = [("", 0)]
        self._open_tags = Counter()
        self._styles = {}
        self._run = []
        self._linked = 0
        self._link_depth = 0
        self._title = ""
        for (
            raw_tag,
            raw_text,
            closing_slash,
            tag,
            attributes,
            text,
        ) in _TOKEN_PATTERN.findall(html):
            if text:
                self._run.append(unescape(text))
                self._linked += len(text) if self._link_depth else 0
            elif closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            elif not self._title and raw_tag.lower() == "title":
                self._title = " ".join(unescape(raw_text).split())
        self._end_run()
        while len(self._open) > 1:
            self._close()
        self.nodes[0][self._END] = len(self.nodes)

    def _start_tag(self, tag: str, attributes: str) -> None:
        kind = _KIND_BY_TAG.get(tag)
        cues, class_names, label, force_node = (
            _parse_attributes(attributes) if attributes else (0, "", UNLABELLED, False)
        )
        if tag == "body":
            self.nodes[0][self._LABEL] = label
        if tag in ("br", "hr"):
            self._end_run()
        if tag in _NON_NODE_TAGS:
            self.nodes[self._open[-1][1]][self._CUES] |= HAS_INPUT * (tag == "input")
            return
        if kind is not None or force_node or "-" in tag or self._open_tags[tag]:
            self._end_run()
            while self._ends_by_itself(tag, kind):
                self._close()
            if len(self._open) < MAX_DEPTH and not (
                tag == "svg" and attributes.endswith("/")
            ):
                style = self._styles.setdefault(
                    (tag, class_names), len(self._styles) + 1
                )
                self._add(
                    cues | _CUE_BY_TAG.get(tag, 0), kind or BOX, style, label, 0, 0, 0
                )
                self._open.append((tag, len(self.nodes) - 1))
                self._open_tags[tag] += 1
        if tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)

    def _ends_by_itself(self, tag: str, kind: int | None) -> bool:
        """Return whether this start tag implicitly closes the innermost open element."""
        open_tag, index = self._open[-1]
        open_kind = self.nodes[index][self._KIND]
        if open_tag == "p" or open_kind in (TITLE, HEADING):
            return kind is not None and tag not in ("button", "select", "svg")
        return kind == open_kind in (ITEM, CELL) or (
            tag == "tr" and (open_kind == CELL or open_tag == "tr")
        )

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if tag in _KIND_BY_TAG or self._open_tags[tag]:
            self._end_run()
            while self._open_tags[tag] and self._close() != tag:
                pass

    def _close(self) -> str:
        tag, index = self._open.pop()
        self._open_tags[tag] -= 1
        self._link_depth *= self._link_depth <= len(self._open)
        self.nodes[index][self._END] = len(self.nodes)
        if index == len(self.nodes) - 1:
            self.nodes[self._open[-1][1]][self._CUES] |= (
                self.nodes.pop()[self._CUES] & HAS_INPUT
            )
        return tag

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            title_match_pct = (
                100 * len(text) // len(self._title) if text in self._title[:1000] else 0
            )
            self._add(
                0,
                TEXT,
                0,
                UNLABELLED,
                len(text),
                min(self._linked, len(text)),
                title_match_pct,
            )
            self.texts.append(text)
        self._run, self._linked = [], 0

    def _add(
        self, cues: int, kind: int, style: int, label: int, *text_metrics: int
    ) -> None:
        parent = self._open[-1][1]
        label = self.nodes[parent][self._LABEL] if label == UNLABELLED else label
        self.nodes.append(
            [
                parent,
                len(self.nodes) + 1,
                cues,
                len(self._open),
                kind,
                style,
                label,
                *text_metrics,
            ]
        )


def _parse_attributes(attributes: str) -> tuple[int, str, int, bool]:
    """Return an element's cues, class and label, and whether it needs its own node even when inline."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        values[name] for name in ("class", "id", "role", "itemprop") if name in values
    )
    words = [
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_STATE_NAME_PATTERN.sub("", names))
    ]
    hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    cues = (
        sum({_CUE_BY_WORD.get(word, 0) for word in words})
        | NAMED * bool(names)
        | CLUTTER_NAME * hidden
    )
    cues |= MAIN * (
        values.get("role") == "main" or values.get("itemprop") == "articleBody"
    )
    label = {"yes": 1, "no": 0}.get(values.get(LABEL_ATTRIBUTE), UNLABELLED)
    return (
        cues,
        values.get("class", ""),
        label,
        hidden or any(word in _ADVERT_WORDS.split() for word in words),
    )
