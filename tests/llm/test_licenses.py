"""Tests for license scanning: winnowing, alignment and match reporting."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lendscope.llm.alignment import GAP, MATCH, MISMATCH, align_banded
from lendscope.llm.license_templates import GRANTS, Template, build_standard_templates
from lendscope.llm.licenses import TemplateIndex, scan_licenses, winnow
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    make_documents_with_edge_cases,
)
from tests.support import collect_by_key

sequences = st.lists(st.integers(0, 3), min_size=1, max_size=25).map(np.array)


@pytest.fixture(scope="module")
def matches_in():
    index = TemplateIndex(build_standard_templates(), 0.8, 16)
    return lambda *texts: index.scan(pa.array(texts))[2]


@given(sequences, st.integers(1, 5))
def test_winnowing_selects_exactly_the_window_minima(hashes, window):
    windows = [range(pos, pos + window) for pos in range(len(hashes) - window + 1)]
    assert set(winnow(hashes, window)) == {
        pos
        for positions in windows
        for pos in positions
        if hashes[pos] == hashes[positions].min()
    }


@given(sequences, sequences, st.integers(-25, 5), st.integers(0, 50))
def test_banded_alignment_is_optimal_within_band(template, text, min_diagonal, width):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for row, column in np.ndindex(len(template), len(text)):
        if min_diagonal <= column - row <= min_diagonal + width:
            diagonal = scores[row, column] + (
                MATCH if template[row] == text[column] else MISMATCH
            )
            scores[row + 1, column + 1] = max(
                0,
                diagonal,
                scores[row, column + 1] + GAP,
                scores[row + 1, column] + GAP,
            )
    alignment = align_banded(template, text, min_diagonal, min_diagonal + width)
    assert alignment.score == scores.max() <= MATCH * len(alignment.matched)
    remaining = iter(template)
    assert all(word in remaining for word in text[alignment.matched])


def test_detects_every_template_standalone_and_embedded(matches_in):
    for i, template in enumerate(build_standard_templates()):
        for matches in matches_in(
            template.text,
            f"{random_text(i, 1)} {template.text.upper()} {random_text(9, 2)}",
        ):
            assert [(match["license"], match["coverage"]) for match in matches] == [
                (template.license, 1)
            ]


def test_detects_edited_grants_with_partial_coverage(matches_in):
    rng = random.Random(0)
    for _ in range(100):
        edited = GRANTS["MIT"].split()
        for _ in range(8):
            pos = rng.randrange(len(edited))
            edited[pos : pos + 1] = ["other"] * rng.randint(0, 2)
        ((match,),) = matches_in(" ".join(edited))
        assert match["license"] == "MIT" and 0.85 < match["coverage"] < 1
        assert not any(
            "other" in " ".join(edited)[span["start"] : span["end"]]
            for span in match["spans"]
        )


def test_ignores_fragments_and_unknown_licenses(matches_in):
    texts = (
        GRANTS["MIT"][:250],
        "Released under the Example License.",
        "All rights",
        "reserved",
        "CC BY-XY",
    )
    assert matches_in(*texts) == [[]] * len(texts)


def test_reports_spans_and_handles_repeated_matches_edge_cases_and_long_text(spark):
    texts = [
        "Zo\xeb \N{HOUSE BUILDING}: Apache License, Version (x) 2.0; CC BY-NC 4.0",
        "All rights reserved. " * 50,
        f"{random_text(150_000, 1)} {GRANTS['BSD-3-Clause']}",
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_by_key(
        scan_licenses(
            make_documents_with_edge_cases(spark, texts), carry=["n_words", "rank"]
        ),
        "doc_id",
    )
    spans = [
        [texts[0][span.start : span.end] for span in match.spans]
        for match in rows[0].matches
    ]
    assert spans == [["Apache License, Version", "2.0"], ["CC BY-NC 4.0"]]
    assert rows[0].licenses == ["Apache-2.0", "CC-BY-NC-4.0"]
    assert [match.start for match in rows[1].matches] == list(range(0, 1050, 21))
    assert (rows[2].licenses, rows[2].matches[0].end) == (
        ["BSD-3-Clause"],
        len(texts[2]) - 1,
    )
    assert [rows[doc_id].matches for doc_id in range(3, len(rows))] == [[]] * len(
        EDGE_CASE_TEXTS
    )


def test_handles_empty_inputs_and_enforces_template_word_limit(spark, monkeypatch):
    docs_df = documents(spark, ["Copyleft"])
    assert scan_licenses(documents(spark, [])).collect() == []
    assert scan_licenses(docs_df, []).first().matches == []
    assert scan_licenses(
        docs_df, [Template("a", "?"), Template("b", "copyleft")]
    ).first().licenses == ["b"]
    monkeypatch.setattr("lendscope.llm.licenses.MAX_TEMPLATE_WORDS", 10)
    with pytest.raises(ValueError, match="in parts"):
        scan_licenses(docs_df)
