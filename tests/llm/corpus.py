"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.frames import create_dataframe

LONG_TEXT = " ".join(f"w{i * i % 1009}." for i in range(30_000))

# Covers null, empty and very long texts, ties, a duplicate row, an id with conflicting texts, and boundary and null ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r"),
    (4, "One"),
    (5, "The cat sat on the mat."),
    (5, "The cat sat on the mat."),
    (6, "The cat sat on the mat."),
    (7, "b version"),
    (7, "a version"),
    (8, "Ünï çödé 漢字 \U0001f600 \x00 it's\r\n\r\n  end "),
    (9, LONG_TEXT),
    (10, "a" * 5_000),
    (-(2**63), "least id"),
    (2**63 - 1, "greatest id"),
    (None, "no id"),
]

# Column names the operators use themselves, added to test inputs to catch name collisions.
_CONFLICTING_COLUMN_NAMES = """bits block bytes component component_id count doc_tokens found group host ids keep_id kept length
    n_chars node offset paths rest row score shard size start word words""".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in _CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(
        create_dataframe(spark, rows, "doc_id long, text string")
    )


def by_id(rows: list[tuple]) -> dict[int, str]:
    """Map each non-null id to the text that operators keep when they deduplicate by id."""
    sorted_rows = sorted(
        rows, key=lambda row: (row[1] is None, (row[1] or "").encode()), reverse=True
    )
    return {doc_id: text or "" for doc_id, text in sorted_rows if doc_id is not None}


def generate_random_texts(
    fragments: list[str], count: int, longest: int = 30
) -> list[str]:
    rng = random.Random(5)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(longest))) for _ in range(count)
    ]


def find_connected_components(nodes, edges) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
