"""Test language identification: the forward algorithm against brute force, and predictions on edge cases."""

import math

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import language
from orderlake.llm.piece_model import load_model, text_pieces
from tests.comparison import assert_same_rows, collect_rows
from tests.frames import create_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, documents

# Synthetic sentences.
TRAINING_ROWS = [
    (1, "the cat sat on the mat and the dog was with them", "en"),
    (1, "the cat sat on the mat and the dog was with them", "en"),
    (2, "die Katze schläft auf der Matte und der Hund ist nicht müde", "de"),
    (3, None, "de"),
    (None, "le chat dort", None),
]
UNDETERMINED_RESULT = {"lang": "und", "score": 0, "familiarity": 0}


def train_model(spark, rows):
    return language.train(
        create_dataframe(spark, rows, "doc_id long, text string, lang string"),
        text_pieces(load_model()),
    )


@pytest.fixture(scope="module")
def profiles(spark):
    return train_model(spark, TRAINING_ROWS)


def test_forward_and_backward_path_sums_match_brute_force():
    pieces = ["a", "b", "ab", "ba", "aba", "éb", "abab"]
    words = ["a", "ababab", "aébx", "x", "bbb"]
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(pieces) + 1), 2).T

    def sum_segmentation_probs(word: str) -> np.ndarray:
        prefix_matches = [
            (index, len(piece))
            for index, piece in enumerate(pieces)
            if word.startswith(piece)
        ]
        prefix_matches += [(len(pieces), 1)] * (word[:1] not in pieces)
        return (
            sum(
                probabilities[index] * sum_segmentation_probs(word[length:])
                for index, length in prefix_matches
            )
            if word
            else np.ones(2)
        )

    ((_, lattice),) = language.Vocabulary(pieces).lattices(pa.array(words))
    weights = np.log(probabilities)[lattice.pieces]
    expected = np.log([sum_segmentation_probs(word) for word in words])
    np.testing.assert_allclose(
        lattice.path_sums(weights)[lattice.offsets[1:] - 1], expected
    )
    np.testing.assert_allclose(
        lattice.path_sums(weights, backwards=True)[lattice.offsets[:-1]], expected
    )


def test_predicts_language_unless_text_has_no_letters(spark, profiles):
    rows = [
        *EDGE_CASE_ROWS,
        (11, "12 + 3 = 15 \U0001f600"),
        (12, "DER HUND\nSCHLÄFT"),
        (13, "the dog " + "und der " * 9_000),
    ]
    actual = collect_rows(
        documents(spark, rows).select(
            "text", language.identify_language("text", profiles)
        )
    )
    assert len(actual) == len(rows)
    for text, prediction in actual:
        if any(map(str.isalpha, text or "")):
            assert (
                prediction["lang"] in ("de", "en") and 0.5 <= prediction["score"] <= 1
            )
        else:
            assert prediction == UNDETERMINED_RESULT
    assert [dict(actual)[rows[index][1]]["lang"] for index in (4, -2, -1)] == [
        "en",
        "de",
        "de",
    ]
    assert math.isclose(np.exp(profiles.piece_weights).sum(), 2)


def test_filter_returns_only_target_language_rows_unchanged(spark, profiles):
    german_rows = [(1, "der Hund"), (1, "der Hund"), (None, "die Katze")]
    docs_df = documents(spark, [*german_rows, (2, "the dog"), (3, None), (4, "123")])
    assert_same_rows(
        language.filter_by_language(docs_df, profiles, ["de"]),
        documents(spark, german_rows),
    )


def test_filter_drops_unknown_languages_but_tolerates_some_unknown_words(
    spark, profiles
):
    # The random string simulates a key or encoded data. Like the sentences, it is synthetic.
    gibberish = "".join(np.random.default_rng(2).choice(list("aeinrst"), 400))
    unknown_language_texts = [
        "кошка спит на ковре",
        "猫はマットの上で寝ている",
        "kissa nukkuu pehmeällä tyynyllä",
        gibberish,
    ]
    known_language_texts = [
        f"the cat sat on the mat {gibberish}",
        "the dog was with кошка and the cat",
        "der Hund ist müde",
    ]
    filtered_df = language.filter_by_language(
        documents(
            spark, list(enumerate([*known_language_texts, *unknown_language_texts]))
        ),
        profiles,
    )
    assert_same_rows(
        filtered_df.select("doc_id", "text"), list(enumerate(known_language_texts))
    )


def test_language_is_undetermined_without_training_labels(spark):
    prediction_col = language.identify_language(
        "text", train_model(spark, TRAINING_ROWS[-1:])
    )
    assert collect_rows(documents(spark, [(1, "the dog")]).select(prediction_col)) == [
        (UNDETERMINED_RESULT,)
    ]
