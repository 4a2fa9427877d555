"""Build training sequences from raw documents: language filtering, exact and near deduplication, packing.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but
the last return a subset of the rows of `docs`, and none of them reads any other table from `sf_dir`.
"""

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm import language
from orderlake.llm.exact_dedup import drop_exact_duplicates
from orderlake.llm.near_dedup import Similarity, drop_near_duplicates
from orderlake.llm.piece_model import load_model, text_pieces
from orderlake.llm.queries import packed_pieces, read_table
from orderlake.llm.tables import store
from orderlake.session import configure
from orderlake.workspace import release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled rows and keep documents likely to be in a known language.

    Drops text that is null, empty, has no letters, or scores no better than chance in every known language.
    Unlabelled rows are classified by their text like any other, but the result is empty if no row has a label.
    """
    configure(spark)
    return language.filter_by_language(
        docs, language.train(docs, text_pieces(load_model()))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest. Output ids are unique and non-null."""
    configure(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates, linked by 80% overlap of five-word shingles."""
    configure(spark)
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, in id order, into sequences of 2,048 tokens."""
    configure(spark)
    return packed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the `documents` table. Each result is written as Parquet and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs
