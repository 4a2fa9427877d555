"""Test radix-partitioned exact deduplication against grouping by the full text."""

import re
from collections import defaultdict

from orderlake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparison import assert_same_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, by_id, documents


def test_distinguishes_texts_with_long_common_prefixes(spark):
    # These prefixes end at, just before and just after a radix digit boundary, which can split a multi-byte character.
    prefixes = [
        "x" * length for length in (127, 128, 129, 2_047, 2_048, 2_048 + 32_768)
    ]
    texts = [
        prefix + suffix
        for prefix in prefixes
        for suffix in ("", " ", "é", "è", "\né", "\x00")
    ]
    texts += [
        LONG_TEXT.replace(" ", "\n"),
        LONG_TEXT + "!",
        " ",
        "the cat sat on the mat.",
        *["hot"] * 40,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]

    groups = defaultdict(list)
    for doc_id, text in by_id(rows).items():
        groups[re.sub(r"[\x20\x09-\x0d]", "", text)].append((-len(text), doc_id))
    expected = [
        (member[1], min(group)[1], len(group), member == min(group))
        for group in groups.values()
        for member in group
    ]
    assert_same_rows(find_exact_duplicates(documents(spark, rows)), expected)


def test_keeps_one_complete_row_per_duplicate_group(spark):
    rows = [
        (1, "a b"),
        (2, "a  b"),
        (2, "a  b"),
        (3, "ab  "),
        (4, None),
        (5, ""),
        (None, "c"),
    ]
    assert_same_rows(
        drop_exact_duplicates(documents(spark, rows)),
        documents(spark, [(2, "a  b"), (4, None)]),
    )
