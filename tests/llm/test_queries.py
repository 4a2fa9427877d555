"""Test the built-in queries and the corpus pipeline on sample and empty tables."""

import hashlib
import html
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from orderlake.concurrency import run_for_each
from orderlake.llm import queries
from orderlake.workspace import materialize
from tests.comparison import assert_same_result, assert_same_rows, collect_rows, run_sql
from tests.frames import create_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.llm.test_embedding_dedup import deduplicate_brute_force

QUERIES = [
    queries.language_model_scores,
    queries.exact_duplicate_groups,
    queries.page_main_texts,
    queries.near_duplicate_groups,
    queries.packed_sequences,
    queries.document_languages,
    queries.document_licenses,
    queries.embedding_duplicate_groups,
    queries.sentence_piece_round_trips,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def results(spark, small_dir):
    return run_for_each(spark, lambda query: query(spark, small_dir).toArrow(), QUERIES)


@pytest.fixture(scope="module")
def beside_documents(results, small_dir):
    docs_pdf = pq.read_table(f"{small_dir}/documents.parquet").to_pandas()
    return lambda query: docs_pdf.merge(results[query].to_pandas(), "left", "doc_id")


def test_empty_input_returns_empty_results_with_same_columns(
    spark, small_dir, tmp_path, results
):
    for name in ("documents", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    for query, actual in run_for_each(
        spark, lambda query: query(spark, str(tmp_path)).toArrow(), QUERIES
    ).items():
        assert (actual.num_rows, actual.column_names) == (
            0,
            results[query].column_names,
        )


def test_duplicate_groups_match_reference_sql(results, small_dir):
    assert_same_result(
        results[queries.exact_duplicate_groups],
        run_sql(queries.EXACT_DUPLICATE_GROUPS_SQL, small_dir),
    )
    assert_same_result(
        results[queries.near_duplicate_groups],
        run_sql(queries.NEAR_DUPLICATE_GROUPS_SQL, small_dir),
    )


def test_duplicate_id_yields_one_row_with_group_digest(spark, tmp_path):
    docs_table = pa.table(
        {"doc_id": [1, 1, 2, 2, 3], "text": ["b", "a", " a", " a", None]}
    )
    pq.write_table(docs_table, tmp_path / "documents.parquet")
    a_digest, empty_digest = (hashlib.sha256(text).hexdigest() for text in (b"a", b""))
    expected = [
        (1, 2, 2, False, a_digest),
        (2, 2, 2, True, a_digest),
        (3, 3, 1, True, empty_digest),
    ]
    assert_same_rows(queries.exact_duplicate_groups(spark, str(tmp_path)), expected)


def test_embedding_groups_match_brute_force(results, small_dir):
    vectors = collect_rows(
        run_sql("SELECT vec_id, embedding, label FROM embeddings", small_dir)
    )
    assert_same_rows(
        results[queries.embedding_duplicate_groups], deduplicate_brute_force(vectors)
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(beside_documents):
    scored_pdf = beside_documents(queries.language_model_scores)
    assert list(scored_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in scored_pdf.doc_id
    ]
    assert set(scored_pdf.train_tokens) == {
        scored_pdf.n_tokens[~scored_pdf.held_out].sum()
    }
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert (
        held_out_pdf.score - held_out_pdf.base_score
    ).sum() / held_out_pdf.n_tokens.sum() > 0.1


def test_identifies_language_of_held_out_documents(beside_documents):
    held_out_pdf = beside_documents(queries.document_languages).query("held_out")
    assert (
        len(held_out_pdf) > 0
        and (held_out_pdf.lang == held_out_pdf.lang_pred).mean() > 0.97
    )


def test_license_detection_matches_presence_of_notice(beside_documents):
    scanned_pdf = beside_documents(queries.document_licenses)
    assert list(scanned_pdf.licenses.map(len) > 0) == list(
        scanned_pdf.text.str.contains("[Ll]icense|rights reserved")
    )


def test_encode_decode_round_trip_preserves_text(beside_documents):
    decoded_pdf = beside_documents(queries.sentence_piece_round_trips)
    assert list(decoded_pdf.decoded_text) == list(decoded_pdf.text)


def test_sequences_have_little_padding(results):
    chunks_pdf = results[queries.packed_sequences].to_pandas()
    assert chunks_pdf["length"].sum() / (2048 * chunks_pdf.sequence_id.nunique()) > 0.97


def test_main_text_matches_article_content(results, small_dir):
    expected = []
    for page_id, url, page_html in collect_rows(
        run_sql("SELECT page_id, url, html FROM pages", small_dir)
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(results[queries.page_main_texts], expected)


def test_each_pipeline_stage_drops_expected_rows(spark):
    base_text = " ".join(f"the {i}th cat sat on a mat" for i in range(40))
    rows = {
        1: (1, base_text, "en"),
        2: (2, f" {base_text} ", None),
        3: (3, base_text + " again", "en"),
        4: (4, "der Hund ist nicht müde", "de"),
        5: (5, "12345", "en"),
        6: (6, None, None),
        7: (None, "the dog", "en"),
        8: (8, "кошка спит на ковре", None),
    }

    def create_docs_df(*row_keys: int):
        return with_conflicting_columns(
            create_dataframe(
                spark,
                [rows[key] for key in row_keys],
                "doc_id long, text string, lang string",
            )
        )

    docs_df = create_docs_df(*rows, 4)
    for (_, stage), expected_keys in zip(
        corpus_pipeline.STAGES, [(1, 2, 3, 4, 4, 7), (2, 3, 4), (2, 4)]
    ):
        docs_df = materialize(stage(spark, docs_df, ""))
        assert_same_rows(docs_df, create_docs_df(*expected_keys))
    assert_same_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, "").select(
            "doc_id", "sequence_id"
        ),
        [(2, 0), (4, 0)],
    )
