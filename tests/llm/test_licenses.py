import random
import textwrap

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillwatch.llm.license_templates import COMMON_TEMPLATES, Template
from tillwatch.llm.licenses import GRAM_BYTES, WINDOW, align, scan_licenses, winnow

MIT = next(
    template.text
    for template in COMMON_TEMPLATES
    if template.text.startswith("Permission is hereby")
)


def collect_license_matches(spark, texts) -> list[tuple]:
    matches = (
        scan_licenses(documents(spark, texts)).orderBy("doc_id", "span_start").collect()
    )
    return [
        (
            row.doc_id,
            row.license,
            row.coverage,
            texts[row.doc_id][row.span_start : row.span_end],
        )
        for row in matches
    ]


def test_distinguishes_each_template_from_similar_ones(spark):
    texts = [
        f"Füñf 𝄞 {generate_text(1)}\n{template.text}\n{generate_text(2)}"
        for template in COMMON_TEMPLATES
    ]
    expected = [
        (doc_id, template.license, 1, template.text.rstrip("./"))
        for doc_id, template in enumerate(COMMON_TEMPLATES)
    ]
    assert collect_license_matches(spark, texts) == expected


def test_reworded_and_rewrapped_license_matches_partially(spark):
    # Synthetic edits to the license: delete six words, replace one and insert four.
    edited_text = MIT.replace("sublicense, and/or sell copies of", "").replace(
        "charge", "cost"
    )
    edited_text = textwrap.fill(
        edited_text.replace("any person", "any person or firm at all").upper(), 50
    )
    edited_text = edited_text.replace("\n", "\n * ")
    full_match, partial_match = scan_licenses(
        documents(spark, [MIT, f"/* {edited_text} */", MIT[: len(MIT) // 3]])
    ).collect()
    assert (full_match.license, full_match.coverage, partial_match.license) == (
        "MIT",
        1,
        "MIT",
    )
    assert partial_match.matched_words == full_match.matched_words - 7
    assert (
        partial_match.coverage == partial_match.matched_words / full_match.matched_words
    )
    assert (partial_match.span_start, partial_match.span_end) == (
        3,
        len(edited_text) + 2,
    )


def test_notice_matches_with_word_inserted_at_any_position(spark):
    # The modified notices are synthetic.
    cases = [("MIT", "Licensed under the terms of the MIT License")]
    for notice in (
        template for template in COMMON_TEMPLATES if template.min_coverage == 1
    ):
        words = notice.text.split()
        cases += [
            (notice.license, " ".join([*words[:pos], "hereby", *words[pos:]]))
            for pos in range(1, len(words))
        ]
    matches = collect_license_matches(
        spark, [f"{generate_text(1)} {text}. {generate_text(2)}" for _, text in cases]
    )
    assert matches == [
        (doc_id, name, 1, text) for doc_id, (name, text) in enumerate(cases)
    ]


def test_notice_with_inserted_qualifier_does_not_match(spark):
    # These notices are synthetic.
    texts = [
        "Released under the GNU Lesser General Public License, version 2.1",
        "All rights not reserved",
    ]
    texts += [
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"
    ]
    assert collect_license_matches(spark, texts) == []


def test_reports_every_occurrence_in_long_text(spark):
    text = (
        "All rights reserved. " * 300
        + generate_text(1, 40_000)
        + " “Released” under the MIT license"
    )
    expected = [(0, "All-Rights-Reserved", 1, "All rights reserved")] * 300
    assert collect_license_matches(spark, [text]) == [
        *expected,
        (0, "MIT", 1, "Released” under the MIT license"),
    ]


def test_reports_adjacent_duplicate_notices(spark):
    matches = collect_license_matches(
        spark, [f"{template.text} {template.text}" for template in COMMON_TEMPLATES]
    )
    assert [row[1:3] for row in matches] == [
        (template.license, 1) for template in COMMON_TEMPLATES for _ in range(2)
    ]


def test_texts_without_known_license_have_no_matches(spark):
    near_misses = [
        "Licensed under the Acme License.",
        "All rights",
        "reserved",
        "Small rights reserved",
    ]
    assert (
        collect_license_matches(
            spark, [*EDGE_CASE_TEXTS, generate_text(1, 2000), *near_misses]
        )
        == []
    )
    assert collect_license_matches(spark, []) == []


def test_reports_each_duplicate_row_with_null_id(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, [(None, "all rights reserved", None, None)] * 2),
        "license",
        "coverage",
    )
    assert (
        scan_licenses(docs).collect()
        == [(None, "All-Rights-Reserved", 1, 3, 0, 19)] * 2
    )


def test_rejects_template_too_short_to_fingerprint(spark):
    with pytest.raises(ValueError, match="letters and digits"):
        scan_licenses(documents(spark, []), [Template("Tiny", "MIT")])


def test_common_substring_of_minimum_length_yields_shared_fingerprint():
    rng = random.Random(0)
    for seed in range(200):
        substring = "".join(rng.choices("abcdefgh", k=GRAM_BYTES + WINDOW - 1))
        fingerprints, text_indices, _ = winnow(
            pa.array(
                [
                    generate_text(seed, 3) + substring + generate_text(seed, seed % 3),
                    substring,
                ]
            )
        )
        assert set(fingerprints[text_indices == 0]) & set(
            fingerprints[text_indices == 1]
        )


def test_wide_band_alignment_matches_full_smith_waterman_score():
    rng = random.Random(0)
    for _ in range(100):
        template = rng.choices("abcd", k=12)
        words = rng.choices("abcd", k=20)
        scores = {}
        for i, template_word in enumerate(template):
            for j, word in enumerate(words):
                diagonal_score = scores.get((i - 1, j - 1), 0) + (
                    2 if word == template_word else -1
                )
                scores[i, j] = max(
                    0,
                    diagonal_score,
                    scores.get((i - 1, j), 0) - 1,
                    scores.get((i, j - 1), 0) - 1,
                )
        assert align(template, words, -12, 20).score == max(scores.values())
    assert align("abc", "xxxxabc", 0, 3).matched == 0
