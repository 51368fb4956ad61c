"""The copyright holders in these tests are fictional."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starledger.llm.automata import BOUNDARY, OTHER, TokenAutomaton
from starledger.llm.license_templates import FULL_TEXT, STANDARD_TEMPLATES
from starledger.llm.licenses import scan_licenses
from starledger.llm.queries import license_findings
from tests.llm.corpus import (
    alphanumerics_of,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
)
from tests.support import assert_rows_equal, collect_sorted_rows

LICENSE_NAMES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}
# Maps each markup fragment to an equivalent regex in which one letter represents one word.
TEMPLATE_FRAGMENTS = {
    "a": "a",
    "B,": "b",
    "<<beginOptional>>a <<beginOptional>>c<<endOptional>><<endOptional>>": "(ac?)?",
    '<<var;name="gap";words="0-2">>': ".{0,2}",
    '<<var;name="holder";words="1-3">>': ".{1,3}",
    '<<var;match="a b|c">>': "(ab|c)",
}


@given(
    st.lists(st.sampled_from(list(TEMPLATE_FRAGMENTS)), max_size=4),
    st.integers(0, 4),
    st.text("abcd", max_size=14),
)
@settings(deadline=None, max_examples=300)
def test_automaton_matches_equivalent_regex(fragments, insert_index, letters):
    fragments = [*fragments[:insert_index], "B,", *fragments[insert_index:]]
    vocabulary = {}
    automaton = TokenAutomaton(" ".join(fragments), vocabulary)
    pattern = "".join(map(TEMPLATE_FRAGMENTS.get, fragments))
    positions = range(len(letters) + 1)
    max_end_by_start = {
        start: end
        for start in positions
        for end in positions[start:]
        if re.fullmatch(pattern, letters[start:end])
    }
    min_start_by_end = {end: start for start, end in reversed(max_end_by_start.items())}
    tokens = np.array(
        [*(vocabulary.get(letter, OTHER) for letter in letters), BOUNDARY]
    )
    assert {
        end: start for start, end in zip(*automaton.find(tokens))
    } == min_start_by_end


@pytest.mark.parametrize(
    "markup",
    [
        "<<beginOptional>>a<<endOptional>>",
        "a <<beginOptional>>b",
        "a <<endOptional>>",
        'a <<var;name="x">>',
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TokenAutomaton(markup, {})


def test_license_mentions_match_brute_force(spark, corpus_dir, generated_rows):
    texts = [
        "MIT-License, mit\nlicense; Apache_license",
        "permit license mit licenses",
        "the MIT",
        "license",
        "émit license",
    ]
    rows = [
        *generated_rows,
        *make_edge_case_rows(),
        *make_document_rows([*texts, "x " * 100_000 + "General Public License"]),
    ]

    def build_expected_row(doc_id: int, text: str | None, *_) -> tuple:
        words = alphanumerics_of(text)
        matches = {
            i: label
            for label, name in LICENSE_NAMES.items()
            for i in range(len(words))
            if words[i : i + len(name)] == name
        }
        labels = ",".join(sorted(set(matches.values())))
        return (
            doc_id,
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            labels,
        )

    result_df = license_findings(spark, corpus_dir(rows))
    assert_rows_equal(
        result_df.select(result_df.columns[:6]),
        [build_expected_row(*row) for row in rows],
    )
    for base_labels, labels, score in collect_sorted_rows(
        result_df.select("base_labels", "labels", "score").distinct()
    ):
        assert set(base_labels.split(",")) - {""} <= set(labels.split(",")) and (
            0 < score <= 1 if labels else score == 0
        )


def test_license_notices_add_specific_labels(spark, corpus_dir):
    notices = {
        "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
        "Available under a Creative Commons Attribution licence": "cc-by",
        "Distributed under the terms of the Apache Licence v2": "apache-2.0",
        "under the GNU Lesser General Public License, version 2.1": "gpl,lgpl-2.1",
        "Licensed under CC BY-XY 4.0.": "",
    }
    assert collect_sorted_rows(
        license_findings(spark, corpus_dir(make_document_rows(list(notices)))),
        "doc_id",
        "labels",
    ) == list(enumerate(notices.values()))


def test_full_text_matches_any_holder_but_not_modified_wording(spark):
    def render_template(markup: str, include_optional: bool) -> str:
        text = re.sub(
            r"<<beginOptional>>(.*?)<<endOptional>>",
            r"\1" if include_optional else "",
            markup,
        )
        return re.sub(
            r"<<var;name=.*?>>",
            "Example Works Ltd",
            re.sub(r'<<var;match="([^|"]*).*?>>', r"\1", text),
        )

    full_templates = [
        template for template in STANDARD_TEMPLATES if template.strength == FULL_TEXT
    ]
    texts = [
        render_template(template.markup, include_optional)
        for template in full_templates
        for include_optional in (True, False)
    ]
    modified_texts = [text.replace('"AS IS"', '"AS IT IS"') for text in texts]
    matches_df = scan_licenses(
        make_documents_df(spark, make_document_rows(texts + modified_texts))
    ).selectExpr("doc_id", "n_words", "inline(matches)")
    full_matches_df = matches_df.filter(f"strength = {FULL_TEXT}").selectExpr(
        "doc_id", "label", "start", "n_words - end"
    )
    assert collect_sorted_rows(full_matches_df) == [
        (i, full_templates[i // 2].label, 0, 0) for i in range(len(texts))
    ]
