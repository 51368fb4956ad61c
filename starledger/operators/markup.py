"""Vectorised extraction of HTML elements and their text from an Arrow batch of pages.

Where an element ends depends on the enclosing open elements, which neither regular expressions
nor Spark's XML functions can resolve on real-world markup, so this step runs in the Python
workers. The batch is processed as a single buffer with tags represented by array indices; only
irregular markup is handled token by token. The extracted text is parsed downstream in Spark.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# HTML elements that never have content.
_VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Patterns for a tag guaranteed to end at its first ">", and for the two raw text elements.
_PLAIN_TAG = r"""^</?[a-zA-Z][^=]*(?:=\s*(?:"[^"]*"|'[^']*'|[^\s\v"'=])[^=]*)*>$"""
_RAW_TEXT_TAG = r"(?i)^<(?:script|style)[\s\v/>]"

# Fallback for anything else starting with "<". Truncated markup extends to the end of the page.
_IRREGULAR_MARKUP = re.compile(
    rb"""<(script|style)(?=[\s/>])(?:[^<]++|<(?!/\1\s*>))*+[^>]*>?
       | (?P<tag></?[a-z][^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+'|(?!["']))[^>=]*+)*+>)
       | <!--.*?(?:-->|\Z)
       | <[!?/][^>]*+>
       | <[a-z!?/].*
       | """,
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

_IGNORED, _OPEN, _CLOSE, _SELF_CLOSING, _PAGE_END = range(5)


class Selector(NamedTuple):
    """A selector that matches elements by tag name and one attribute.

    The value must match exactly. For ``class`` that means the same classes in the same order,
    unless ``among`` is set, in which case the value may match any one of the element's classes.
    """

    tag: str
    attribute: str
    value: str
    among: bool = False

    def select(self, tags: pa.Array, names: pa.Array) -> np.ndarray:
        """Return a mask of matching tags. Attributes are parsed only for tags containing the value or an entity."""
        value_pattern = re.escape(self.value.split()[0])
        attribute_pattern = re.escape(self.attribute)
        prefilter = rf"""{value_pattern}|(?i:{attribute_pattern})\s*=\s*(?:"[^"]*|'[^']*|\S*)&"""
        mask = _to_numpy_mask(pc.equal(names, self.tag))
        mask[mask] = _to_numpy_mask(
            pc.match_substring_regex(tags.filter(mask), prefilter)
        )
        mask[mask] = [self._accepts(tag) for tag in tags.filter(mask).to_pylist()]
        return mask

    def _accepts(self, start_tag: str) -> bool:
        attributes = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE.findall(start_tag[:-1])
        }
        actual_value = unescape(attributes.get(self.attribute, ""))
        if self.among:
            return self.value in actual_value.split()
        return (
            " ".join(actual_value.split())
            if self.attribute == "class"
            else actual_value
        ) == self.value


class TokenSpans(NamedTuple):
    """Spans within a batch, each defined by the indices of its opening and closing tokens."""

    opens: np.ndarray
    closes: np.ndarray


class PageBatch:
    """Non-null pages split into tokens: tags, comments, scripts, styles and a sentinel at the end of each page."""

    def __init__(self, html: pa.Array, selectors: Mapping[str, Selector]):
        html = html.cast(pa.large_string())
        _, offsets, data = html.buffers()
        page_offsets = np.frombuffer(offsets, np.int64)[
            html.offset : html.offset + len(html) + 1
        ]
        self._pieces, tag_codes, tags, is_page_end = _tokenize(data, page_offsets)
        names, kinds = _classify_tags(tags)
        match_masks = {
            field: selector.select(tags, names) & (kinds != _CLOSE)
            for field, selector in selectors.items()
        }
        is_selected = np.any(list(match_masks.values()), axis=0)[tag_codes]
        selected_tokens = np.flatnonzero(is_selected)
        self._opens = {
            field: selected_tokens[mask[tag_codes[selected_tokens]]]
            for field, mask in match_masks.items()
        }
        name_codes = names.dictionary_encode().indices.to_numpy()
        self._closes = _match_tags(
            np.where(is_page_end, _PAGE_END, kinds[tag_codes]),
            name_codes[tag_codes],
            is_selected,
        )
        page_ends = np.flatnonzero(is_page_end)
        self.pages = TokenSpans(np.r_[-1, page_ends[:-1]], page_ends)

    def find(self, field: str) -> TokenSpans:
        """Return the spans of all elements matching the field's selector, in document order."""
        return TokenSpans(self._opens[field], self._closes[self._opens[field]])

    def first_text(self, field: str, parent_spans: TokenSpans) -> pa.Array:
        """Return the text of the first matching element in each span, or null if there is no match."""
        opens, closes = self.find(field)
        first_match = np.searchsorted(opens, parent_spans.opens, side="right")
        has_match = np.r_[opens, len(self._closes)][first_match] < parent_spans.closes
        texts = self._texts(
            opens[first_match[has_match]], closes[first_match[has_match]]
        )
        return texts.take(pa.array(np.cumsum(has_match) - 1, mask=~has_match))

    def _texts(self, opens: np.ndarray, closes: np.ndarray) -> pa.Array:
        """Concatenate the text between each pair of tokens, decoding entities and trimming whitespace."""
        offsets = np.r_[0, np.cumsum(closes - opens)]
        tokens = np.repeat(opens - offsets[:-1], closes - opens) + np.arange(
            offsets[-1]
        )
        fragments = self._pieces.take(2 * tokens + 1)
        has_entity = pc.match_substring_regex(fragments, "&")
        # Python rejects integers with thousands of digits. Strip leading zeros, then replace any reference
        # that is still too long, since it cannot be a valid code point.
        unpadded = pc.replace_substring_regex(
            fragments.filter(has_entity), "&#0+", "&#0"
        )
        sanitised = pc.replace_substring_regex(unpadded, "&#[0-9]{100,};?", "&#xfffd;")
        decoded = pa.array(map(unescape, sanitised.to_pylist()), fragments.type)
        grouped = pa.LargeListArray.from_arrays(
            offsets, pc.replace_with_mask(fragments, has_entity, decoded)
        )
        return pc.utf8_trim_whitespace(
            pc.binary_join(grouped, pa.scalar("", fragments.type))
        )


def slice_page_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices of at most ``size`` bytes of ``html``. A larger page gets its own slice."""
    for batch in batches:
        offsets = np.r_[
            0,
            np.cumsum(
                pc.binary_length(batch["html"]).fill_null(0).to_numpy(), dtype=np.int64
            ),
        ]
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + size, side="right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def _to_numpy_mask(condition: pa.Array) -> np.ndarray:
    return condition.to_numpy(zero_copy_only=False)


def _split_buffer(data: pa.Buffer, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return a zero-copy view of the buffer as tokens (even indices) and the text after each (odd indices)."""
    offsets = np.column_stack([starts, ends]).ravel()
    return pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), data]
    )


def _find_candidate_tokens(
    data: pa.Buffer, page_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return byte ranges from each "<" to the next ">" or token, and a mask of the empty end-of-page sentinels."""
    content = np.frombuffer(data, np.uint8)[page_offsets[0] : page_offsets[-1]]
    brackets = np.flatnonzero((content == ord("<")) | (content == ord(">")))
    open_brackets = np.flatnonzero(content[brackets] == ord("<"))
    brackets = np.r_[brackets + page_offsets[0], page_offsets[-1]]
    page_breaks = np.searchsorted(brackets[open_brackets], page_offsets[1:])
    is_page_end = np.insert(np.zeros(len(open_brackets), bool), page_breaks, True)
    starts = np.insert(brackets[open_brackets], page_breaks, page_offsets[1:])
    ends = np.minimum(
        np.insert(brackets[open_brackets + 1] + 1, page_breaks, page_offsets[1:]),
        np.r_[starts[1:], page_offsets[-1]],
    )
    return starts, ends, is_page_end


def _tokenize(
    data: pa.Buffer, page_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, pa.Array, np.ndarray]:
    """Return the split buffer, each token's dictionary code, the tag dictionary and the end-of-page mask.

    A candidate that is not a plain tag is matched with the fallback regex, and candidates inside it are dropped.
    """
    starts, ends, is_page_end = _find_candidate_tokens(data, page_offsets)
    encoded = (
        _split_buffer(data, starts, ends)
        .take(2 * np.arange(len(starts)))
        .dictionary_encode()
    )
    tags = encoded.dictionary
    tag_codes = encoded.indices.to_numpy().astype(np.intp)
    is_plain = pc.and_not(
        pc.match_substring_regex(tags, _PLAIN_TAG),
        pc.match_substring_regex(tags, _RAW_TEXT_TAG),
    )
    irregular_tokens = np.flatnonzero(
        ~_to_numpy_mask(is_plain)[tag_codes] & ~is_page_end
    )
    page_limits = page_offsets[
        np.searchsorted(page_offsets, starts[irregular_tokens], side="right")
    ]

    extra_tags = [""]
    last_match_end = 0
    view = memoryview(data)
    tag_codes[irregular_tokens] = len(tags)
    for token, start, page_limit in zip(
        irregular_tokens.tolist(),
        starts[irregular_tokens].tolist(),
        page_limits.tolist(),
    ):
        if start >= last_match_end:
            match = _IRREGULAR_MARKUP.match(view, start, page_limit)
            ends[token] = last_match_end = match.end()
            if match["tag"]:
                tag_codes[token] += len(extra_tags)
                extra_tags.append(match["tag"].decode())

    is_outermost = starts >= np.r_[0, np.maximum.accumulate(ends)[:-1]]
    tags = pa.concat_arrays([tags, pa.array(extra_tags, tags.type)])
    return (
        _split_buffer(data, starts[is_outermost], ends[is_outermost]),
        tag_codes[is_outermost],
        tags,
        is_page_end[is_outermost],
    )


def _classify_tags(tags: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return each tag's lower-case name and its kind: ignored, opening, closing or self-closing."""

    def matches_pattern(pattern: str) -> np.ndarray:
        return _to_numpy_mask(pc.match_substring_regex(tags, pattern))

    names = pc.ascii_lower(
        pc.extract_regex(tags, r"^<?/?(?P<name>[^\s/>]*)").field("name")
    )
    conditions = [
        _to_numpy_mask(pc.is_in(names, pa.array(["", *_VOID_TAGS], names.type))),
        matches_pattern("^</"),
        matches_pattern("/>$") & ~matches_pattern(r"""=\s*[^\s"']*/>$"""),
    ]
    return names, np.select(
        conditions, [_IGNORED, _CLOSE, _SELF_CLOSING], _OPEN
    ).astype(np.int8)


def _match_tags(
    kinds: np.ndarray, names: np.ndarray, is_selected: np.ndarray
) -> np.ndarray:
    """Return the index of the closing token for each selected start tag.

    An end tag closes the nearest open element with the same name and everything nested in it, or is
    ignored if there is none. Well-nested pairs are matched and removed in vectorised passes. Pages
    that still have an unmatched selected element fall back to stack-based matching.
    """
    closes = np.arange(len(kinds))
    unmatched = np.flatnonzero((kinds != _IGNORED) & (kinds != _SELF_CLOSING))
    while True:
        unmatched_kinds = kinds[unmatched]
        unmatched_names = names[unmatched]
        pair_starts = np.flatnonzero(
            (unmatched_kinds[:-1] == _OPEN)
            & (unmatched_kinds[1:] == _CLOSE)
            & (unmatched_names[:-1] == unmatched_names[1:])
        )
        if 50 * len(pair_starts) <= len(unmatched):
            break
        closes[unmatched[pair_starts]] = unmatched[pair_starts + 1]
        unmatched = np.delete(unmatched, np.r_[pair_starts, pair_starts + 1])

    page_ids = np.r_[0, np.cumsum(unmatched_kinds == _PAGE_END)[:-1]]
    unmatched = unmatched[np.isin(page_ids, page_ids[is_selected[unmatched]])]
    stack, depths = [], [0] * (int(names.max()) + 1)
    for token, token_kind, token_name in zip(
        unmatched.tolist(), kinds[unmatched].tolist(), names[unmatched].tolist()
    ):
        if token_kind == _OPEN:
            stack.append((token, token_name))
            depths[token_name] += 1
        elif token_kind == _PAGE_END or depths[token_name]:
            while stack:
                open_token, open_name = stack.pop()
                closes[open_token] = token
                depths[open_name] -= 1
                if open_name == token_name:
                    break
    return closes
