"""Predefined queries over a directory containing the `documents`, `pages` and `embeddings` Parquet tables.

Each query takes `(spark, data_dir)` and applies one operator to a whole table. The `*_SQL` constants are
independent reference implementations in DuckDB SQL, which the tests compare the query results against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha2, size

from orderlake.llm import hidden_markov, language, sentence_pieces
from orderlake.llm.byte_bpe import ByteBpe
from orderlake.llm.embedding_dedup import find_embedding_duplicates
from orderlake.llm.exact_dedup import find_exact_duplicates, without_white_space
from orderlake.llm.licenses import scan_licenses
from orderlake.llm.main_text import extract_main_text
from orderlake.llm.near_dedup import Similarity, find_near_duplicates
from orderlake.llm.packing import PackingConfig, pack
from orderlake.llm.piece_model import load_model, text_pieces
from orderlake.llm.tables import deduplicate_by_id
from orderlake.session import configure, tune_shuffle_partitions
from orderlake.sources.files import FileStore

# The minimum split size Spark uses when reading a file.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 512 << 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and tune shuffle partitions to its size. Repartition it if it has too few splits to use the cores."""
    path = f"{data_dir}/{name}.parquet"
    size_bytes = FileStore(spark, path).size(path)
    num_cores = spark.sparkContext.defaultParallelism
    tune_shuffle_partitions(configure(spark), size_bytes)
    df = spark.read.parquet(path)
    num_partitions = min(size_bytes // _MIN_TASK_BYTES, num_cores)
    return (
        df.repartition(num_partitions)
        if num_partitions > max(size_bytes // _MIN_SPLIT_BYTES, 1)
        else df
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a hidden Markov model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    model = hidden_markov.train(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return hidden_markov.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, with a SHA-256 digest as a lookup key.

    Rows are first deduplicated by id, so the digest is computed from the same text that was used for grouping.
    """
    docs = deduplicate_by_id(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        "doc_id",
        "text",
    )
    digests = docs.select(
        "doc_id", sha2(without_white_space(col("text")), 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY bare ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size, doc_id = keep_id AS kept, sha256(bare) AS text_sha256
FROM texts
"""


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking texts with Jaccard similarity >= 85% on 3-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        Similarity(shingle_words=3, percent=85),
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2])
                   FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), pairs AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks = pack(docs, ByteBpe(), PackingConfig(window=2048, end_id=1))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the layout."""
    return packed_pieces(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on two of three folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    profiles = language.train(docs.filter(~held_out), text_pieces(load_model()))
    predictions = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        language.identify_language("text", profiles).alias("found"),
    )
    return predictions.select("doc_id", "held_out", "found.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document and their positions."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component, linking same-label vectors with cosine similarity >= 0.98."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), cosine=0.98
    )


def sentence_piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and return the ids along with their decoded text."""
    model = load_model()
    encoded = sentence_pieces.encode(read_table(spark, data_dir, "documents"), model)
    decoded = sentence_pieces.decode("ids", model).alias("decoded_text")
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_pieces"), "ids", decoded
    )
