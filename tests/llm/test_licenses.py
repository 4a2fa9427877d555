"""Test the license scan on synthetic documents with embedded license notices."""

import re

import pytest

from orderlake.llm.license_templates import TEMPLATES
from orderlake.llm.licenses import bands_needed, scan_licenses
from tests.comparison import collect_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, by_id, documents


def test_band_count_bounds_worst_case_false_negative_rate():
    num_bands = bands_needed(1, containment=0.8, miss=1e-4)
    assert (3 / 4) ** num_bands <= 1e-4 < (3 / 4) ** (num_bands - 1)


def test_detects_all_templates_at_any_offset_without_false_positives(spark):
    template_cases = [
        (
            f"{'filler ' * words_before}{text.upper()}{' tail' * words_after}",
            name,
            words_before,
            len(re.findall(r"[^\W_]+", text)),
        )
        for name, texts in TEMPLATES.items()
        for text in texts
        for words_before, words_after in ((0, 0), (1, 9), (20, 0), (21, 1), (22, 9))
    ]
    mit_grant = TEMPLATES["MIT"][-1]
    expected_by_text = {
        mit_grant.replace("any person", "anybody"): ["MIT"],
        f"{LONG_TEXT} All rights\nreserved. {LONG_TEXT} {mit_grant} {mit_grant}": [
            "All-Rights-Reserved",
            "MIT",
        ],
        mit_grant[:60]: [],
        " ".join(reversed(mit_grant.split())): [],
        f"Released under the sea {LONG_TEXT} under the MIT dome {LONG_TEXT} the MIT License": [],
        "All rights are reserved": [],
    }
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*(case[0] for case in template_cases), *expected_by_text], 100),
    ]
    actual = {
        doc_id: scan_result
        for doc_id, *scan_result in collect_rows(scan_licenses(documents(spark, rows)))
    }

    assert actual.keys() == by_id(rows).keys() and all(
        actual[doc_id] == [[], []] for doc_id in by_id(EDGE_CASE_ROWS)
    )
    for doc_id, (_, name, first_word, word_count) in enumerate(template_cases, 100):
        expected_match = {
            "license": name,
            "containment": 1,
            "first_word": first_word,
            "last_word": first_word + word_count - 1,
        }
        assert actual[doc_id] == [[name], [expected_match]]
    assert [
        actual[100 + len(template_cases) + index][0]
        for index in range(len(expected_by_text))
    ] == list(expected_by_text.values())


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents(spark, []), {"MIT": ["MIT License"]})
