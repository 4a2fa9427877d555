"""Test the helpers that process each distinct word once, and their serialization to executors."""

import subprocess
import sys

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from orderlake.llm import word_blocks, words
from orderlake.llm.words import WordCache, split_words
from orderlake.session import temporary_settings
from tests.frames import create_dataframe
from tests.llm.corpus import documents, generate_random_texts


def test_cache_returns_correct_values_when_full(monkeypatch):
    monkeypatch.setattr(words, "_CACHE_BYTES", 200)
    cached_upper = WordCache(pc.utf8_upper)
    for text in generate_random_texts([*"abc "], 50, longest=60):
        distinct_words = split_words(pa.array([text])).distinct
        assert cached_upper(distinct_words).equals(pc.utf8_upper(distinct_words))


def test_join_words_maps_values_to_documents_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(word_blocks, "_BLOCK_BYTES", 200)
    texts = dict(enumerate(generate_random_texts(["a ", "b ", "ab ", "\n", "zz "], 80)))
    word_values = {"a": 1, "b": 2, "ab": 3}
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        blocks = word_blocks.store_blocks(
            documents(spark, list(texts.items())).coalesce(2), split_words
        )
    joined = word_blocks.join_words(
        blocks,
        create_dataframe(spark, list(word_values.items()), "word string, value long"),
    ).toArrow()

    actual = {}
    for block in word_blocks.read_blocks(joined.to_batches()):
        for doc_id, start, end in zip(
            block.doc_ids.to_pylist(), block.offsets, block.offsets[1:]
        ):
            actual[doc_id] = (
                block.entries["value"].take(block.slots[start:end]).to_pylist()
            )
    assert len(joined) > 8 and actual == {
        doc_id: [*map(word_values.get, text.split())] for doc_id, text in texts.items()
    }


def test_pickled_task_runs_without_library_installed():
    script = """import pickle, sys, pyarrow
sys.modules["orderlake"] = None
print(*pickle.load(sys.stdin.buffer)(pyarrow.array(["A b a"])).slots)"""
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=cloudpickle.dumps(split_words)
        )
        == b"0 1 0\n"
    )
