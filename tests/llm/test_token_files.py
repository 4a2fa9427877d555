"""Test the document separator scan against a sequential read of each file."""

import numpy as np
import pytest
from pyspark.sql.functions import substring_index

from orderlake.llm.token_files import to_arrow_uri, count_tokens
from tests.comparison import assert_same_rows

END = 0x0101


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), (">i4", 7), ("<u2", 1 << 22)]
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, id_type, block_tokens
):
    # Adjacent ids 0x0100 and 0x0001 contain the end id's bytes at an unaligned offset, which must not match.
    ids_by_file = {
        "mixed": np.random.default_rng(1)
        .choice([END, 0x0100, 0x0001, 9], 200)
        .tolist(),
        "long 100%": [END, *[9] * 2_100, END, 9, END],
        "only ends": [END] * 3,
        "unterminated": [9] * 14,
        "empty": [],
    }
    expected = []
    for name, ids in ids_by_file.items():
        (tmp_path / name).write_bytes(
            np.array(ids, id_type).tobytes() + b"\x01" * (name == "only ends")
        )
        end_offsets = [offset for offset, token in enumerate(ids) if token == END] + [
            len(ids)
        ] * (ids[-1:] not in ([], [END]))
        for index, (prev_end, end) in enumerate(zip([-1, *end_offsets], end_offsets)):
            expected.append(
                (name, index, prev_end + 1, end - prev_end - 1, end < len(ids))
            )
    actual_df = count_tokens(spark, str(tmp_path), END, id_type, block_tokens)
    assert_same_rows(
        actual_df.withColumn("file", substring_index("file", "/", -1)), expected
    )


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert_same_rows(count_tokens(spark, str(tmp_path), END), [])


def test_rejects_out_of_range_end_id(spark, tmp_path):
    with pytest.raises(ValueError, match="not an id"):
        count_tokens(spark, str(tmp_path), 70_000)


def test_converts_spark_paths_to_arrow_uris():
    assert (
        to_arrow_uri("s3a://example/run 1/100%.bin")
        == "s3://example/run%201/100%25.bin"
    )
    assert (
        to_arrow_uri("hdfs://example:8020/s3a/0.bin") == "hdfs://example:8020/s3a/0.bin"
    )
