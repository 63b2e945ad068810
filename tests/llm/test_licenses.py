import math
import re
from itertools import product

import pytest

from daybook.llm import licenses
from daybook.llm.license_notices import NOTICES, Template
from tests.comparison import assert_same_rows
from tests.llm.rows import (
    TEXT_SCHEMA,
    get_executed_plan,
    generate_text,
    table,
    with_conflicting_columns,
)


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:]))


def reference_quoted_spans(doc_shingles, notice):
    """Yield the containment score and word positions of each span that matches the notice."""
    notice_shingles = set(shingles(notice.text))
    length = len(shingles(notice.text))
    max_length = length + 2 * math.ceil((length + 2) / 4)
    for start in (
        index
        for index, shingle in enumerate(doc_shingles)
        if shingle in notice_shingles
    ):
        window = doc_shingles[start : start + max_length]
        shared = notice_shingles.intersection(window)
        last = max(map(window.index, shared))
        if (
            len(shared) / len(notice_shingles) >= 0.8
            and window[0] not in window[1 : last + 1]
        ):
            yield len(shared) / len(notice_shingles), set(
                range(start, start + last + 3)
            )


def reference_matches(doc_id, text):
    doc_shingles, best_scores = shingles(text), {}
    quotes = [
        (notice, *quote)
        for notice in NOTICES
        for quote in reference_quoted_spans(doc_shingles, notice)
    ]
    for notice, score, span in quotes:
        overlapping_scores = (
            other_score
            for other, other_score, other_span in quotes
            if other.family == notice.family and other_span & span
        )
        if score == max(overlapping_scores):
            best_scores[notice.license] = max(score, best_scores.get(notice.license, 0))
    return [(doc_id, *match) for match in best_scores.items()]


def test_scan_matches_brute_force(spark):
    # Synthetic documents that quote a notice at every window alignment, some with edits.
    quotes = [notice.text for notice in NOTICES] + [
        NOTICES[2].text.replace("person", "party"),
        NOTICES[2].text.replace("person", "natural person").upper(),
        NOTICES[2].text[:60],
    ]
    texts = [
        f"{generate_text(n, n)} {quote} {generate_text(1, n % 3)}"
        for quote in quotes
        for n in range(7)
    ]
    rows = [
        *enumerate(texts),
        (900, None),
        (901, ""),
        (902, "all rights"),
        (903, generate_text(3, 500)),
    ]
    rows += [
        (
            904,
            f"{generate_text(4, 30_000)} Released under the MIT License. All rights reserved.",
        )
    ]
    rows += [(905, "CC BY 4.0, or CC BY-SA 4.0")] * 2 + [(None, "All rights reserved.")]

    matches_df = licenses.scan(
        with_conflicting_columns(
            table(spark, TEXT_SCHEMA, rows), "words", "key", "license"
        )
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(matches_df)
    )
    expected = {match for row in rows for match in reference_matches(*row)}
    assert any(score < 1 for *_, score in expected)
    assert_same_rows([row[:3] for row in matches_df.collect()], list(expected))


def test_same_family_matches_are_suppressed_only_when_spans_overlap(spark):
    # Synthetic documents. The full LGPL notice also contains 11 of the GPL notice's 12 shingles.
    gpl = "GNU General Public License, version 2"
    affero = "Affero General Public License, version 3"
    suffix = (
        "Public License as published by the Free Software Foundation, either version 3"
    )
    lesser = f"GNU Lesser General {suffix}"
    general = f"General {suffix}"
    both_licenses = {"GPL-2.0": 1.0, "AGPL-3.0": 0.8}
    cases = [
        ([f"{gpl} {generate_text(1, 200)} {affero}"], both_licenses),
        ([f"{affero} {generate_text(1, 12)} {gpl}"], both_licenses),
        ([gpl, affero], both_licenses),
        ([f"{lesser} {lesser} {generate_text(1, 200)} {lesser}"], {"LGPL-3.0": 1.0}),
        (
            [f"{lesser} {generate_text(1, 200)} {general}"],
            {"LGPL-3.0": 1.0, "GPL-3.0": 11 / 12},
        ),
    ]
    rows, expected = [], []
    for doc_id, (offset, (texts, scores)) in enumerate(product(range(7), cases)):
        rows += [(doc_id, f"{generate_text(2, offset)} {text}") for text in texts]
        expected += [(doc_id, *match) for match in scores.items()]

    actual = licenses.scan(table(spark, TEXT_SCHEMA, rows)).collect()
    assert_same_rows([row[:3] for row in actual], expected)
    assert all(
        ("lesser" in row.passage) == (row.license == "LGPL-3.0") for row in actual
    )


def test_band_count_meets_target_recall_for_shortest_template():
    bands = licenses.SearchConfig(recall=0.999).bands(fewest_shingles=1)
    miss_probability = 1 - 1 / licenses.WINDOW_SHINGLES
    assert miss_probability**bands <= 0.001 < miss_probability ** (bands - 1)
    assert licenses.SearchConfig(band_rows=2).bands(20) > licenses.SearchConfig().bands(
        20
    )


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        licenses.scan(table(spark, TEXT_SCHEMA), [Template("X", "X", "too short")])


def test_empty_input_returns_no_rows(spark):
    assert licenses.scan(table(spark, TEXT_SCHEMA)).collect() == []
