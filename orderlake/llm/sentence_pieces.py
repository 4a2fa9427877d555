"""SentencePiece encoding and decoding, with the segmentation lattice built from DataFrame operations.

The substrings of each distinct word are joined to the vocabulary, the resulting edges are grouped by
word, and Spark's `aggregate` reduces them to the minimum-cost path. Path cost depends on the model type:

- Unigram: the sum of the negated piece scores.
- BPE: scores are merge ranks, so summing them would not reproduce SentencePiece's segmentation. BPE
  always applies the lowest-ranked available merge, so its result is the path whose sorted list of
  (rank, position) merges is lexicographically smallest. Viterbi over these lists finds exactly that path.
"""

import base64
import json
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    element_at,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)

from orderlake.llm.arrays import concatenate_lists, frees_memory, chunk_by_size
from orderlake.llm.piece_model import SPACE_MARK, text_pieces, find_boundary_byte_pairs
from orderlake.llm.tables import store, sanitize_text
from orderlake.llm.word_blocks import join_words, read_blocks, store_blocks
from orderlake.llm.words import Words, cut_words
from orderlake.workspace import release

# Each merge or piece is packed into one code: (rank or id) * _PLACES + position in the word.
_PLACES = 256
# Each character expands into a few wide edge rows, which a single task has to sort.
_CHARACTERS_PER_TASK = 300_000
_WORDS_PER_BATCH = 1 << 17
# Extra cost of an unknown character over the rarest piece in SentencePiece's unigram model.
_UNKNOWN_PENALTY = 10


class _PathEncoding(NamedTuple):
    """Encodes lattice paths as flat numeric arrays that sort by cost and contain a code for each of their `pieces`.

    `of_piece` and `of_unknown` are single-edge paths at the start of a word. `extend` appends an edge at an offset.
    """

    type: str
    empty: list
    of_piece: dict[str, list]
    of_unknown: list
    extend: Callable[[Column, Column, Column], Column]
    pieces: Callable[[Column], Column]


def encode(docs: DataFrame, model: ModelProto) -> DataFrame:
    """Return `doc_id` and piece `ids` for every row, even if `doc_id` is null or duplicated. Empty text has no ids.

    Texts are normalised according to the model and split at boundaries that no piece can span. The Viterbi step is
    quadratic, so rare runs of 256 or more characters without a boundary fall back to the SentencePiece library.
    """
    piece_types = {entry.type for entry in model.pieces}
    if not model.trainer_spec.byte_fallback or piece_types & {
        model.SentencePiece.USER_DEFINED,
        model.SentencePiece.UNUSED,
    }:
        raise ValueError(
            "expected a model with byte fallback and without user-defined or unused pieces"
        )
    build_encoding = {
        TrainerSpec.UNIGRAM: _unigram_paths,
        TrainerSpec.BPE: _bpe_paths,
    }.get(model.trainer_spec.model_type)
    if build_encoding is None:
        raise ValueError("expected a unigram or BPE model")
    encoding = build_encoding(model)
    boundary_pairs = find_boundary_byte_pairs(text_pieces(model))
    processor = SentencePieceProcessor(model_proto=model.SerializeToString())

    def pretokenize(texts: pa.Array) -> Words:
        normalised = [
            processor.normalize(text).replace(SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        return cut_words(pa.array(normalised, pa.large_string()), boundary_pairs)

    blocks = store_blocks(docs, pretokenize)
    words = store(blocks.select(explode("words").alias("word")).distinct(), "words")
    is_short = length("word") < _PLACES
    viterbi_encoded = _viterbi(
        _build_lattices(words.filter(is_short), encoding), model, encoding
    )
    encoded = viterbi_encoded.union(
        _encode_unbroken_runs(words.filter(~is_short), model)
    )
    compact_ids = col("ids").cast(
        "array<short>" if len(model.pieces) <= 1 << 15 else "array<int>"
    )
    lexicon = store(encoded.withColumn("ids", compact_ids), "lexicon")
    release(words)
    joined = join_words(blocks, lexicon)
    release(lexicon)
    return joined.mapInArrow(_assemble_token_ids, "doc_id long, ids array<int>")


def decode(ids: Column | str, model: ModelProto) -> Column:
    """Decode an array of piece ids to the normalised input text, with any `SPACE_MARK` replaced by a space.

    A null array decodes to an empty string and control pieces are dropped. Null and out-of-vocabulary ids
    decode as the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    # One literal holds the bytes of all pieces. Validate UTF-8 after concatenation, as a character may span pieces.
    surfaces = [
        base64.b64encode(_surface_bytes(entry, model)).decode()
        for entry in model.pieces
    ]
    vocab = _array_literal(surfaces, "array<binary>").cast("array<string>")
    unk_surface = model.trainer_spec.unk_surface
    text = array_join(
        transform(ids, lambda piece_id: get(vocab, piece_id)), "", unk_surface
    )
    if model.normalizer_spec.add_dummy_prefix:
        text = substr(
            text.cast("binary"),
            when(_starts_with_space_mark(ids, model), 2).otherwise(1),
        ).cast("string")
    return sanitize_text(text)


def _starts_with_space_mark(ids: Column | str, model: ModelProto) -> Column:
    """Check if the first non-control piece starts with `SPACE_MARK`. Scan only if `ids` begins with a control piece."""
    control_ids = [
        piece_id
        for piece_id, entry in enumerate(model.pieces)
        if entry.type == entry.CONTROL
    ]
    first_non_control = get(
        F.filter(ids, lambda piece_id: isnull(piece_id) | ~piece_id.isin(control_ids)),
        0,
    )
    first_id = when(get(ids, 0).isin(control_ids), first_non_control).otherwise(
        get(ids, 0)
    )
    return get(
        _array_literal(
            [entry.piece.startswith(SPACE_MARK) for entry in model.pieces],
            "array<boolean>",
        ),
        first_id,
    )


def _array_literal(values: list, array_type: str) -> Column:
    """Build a large array as a single literal, since `lit` would create one expression per element."""
    return from_json(lit(json.dumps(values)), array_type)


def _surface_bytes(entry: ModelProto.SentencePiece, model: ModelProto) -> bytes:
    if entry.type == entry.BYTE:
        return bytes([int(entry.piece.strip("<>"), 16)])
    if entry.type == entry.UNKNOWN:
        return model.trainer_spec.unk_surface.encode()
    return (
        b""
        if entry.type == entry.CONTROL
        else entry.piece.replace(SPACE_MARK, " ").encode()
    )


def _unigram_paths(model: ModelProto) -> _PathEncoding:
    """Build the unigram path encoding: the total cost, followed by the piece codes."""

    def get_pieces(path: Column) -> Column:
        return F.slice(path, 2, _PLACES)

    def extend(path: Column, edge: Column, start: Column) -> Column:
        return concat(array(path[0] + edge[0], edge[1] + start), get_pieces(path))

    piece_paths = {
        piece: [-model.pieces[piece_id].score, piece_id * _PLACES]
        for piece, piece_id in text_pieces(model).items()
    }
    unk_path = [
        max(piece_paths.values())[0] + _UNKNOWN_PENALTY,
        len(model.pieces) * _PLACES,
    ]
    return _PathEncoding(
        "array<double>",
        [0],
        piece_paths,
        unk_path,
        extend,
        lambda path: get_pieces(path).cast("array<int>"),
    )


def _bpe_paths(model: ModelProto) -> _PathEncoding:
    """Build the BPE path encoding: sorted merge codes, then larger piece codes, so an extra merge sorts a path earlier."""
    piece_ids = text_pieces(model)
    scores = sorted(
        {model.pieces[piece_id].score for piece_id in piece_ids.values()}, reverse=True
    )
    rank_by_score = {score: rank for rank, score in enumerate(scores)}
    piece_offset = len(scores) * _PLACES
    ranks = {
        piece: rank_by_score[model.pieces[piece_id].score]
        for piece, piece_id in piece_ids.items()
    }

    def get_pieces(path: Column) -> Column:
        return transform(
            F.filter(path, lambda code: code >= piece_offset),
            lambda code: code - piece_offset,
        )

    def extend(path: Column, edge: Column, start: Column) -> Column:
        merged = sort_array(concat(path, transform(edge, lambda code: code + start)))
        return when(size(edge) == 1, array_append(path, edge[0] + start)).otherwise(
            merged
        )

    piece_paths = {
        piece: [*_merges(piece, ranks), piece_offset + piece_id * _PLACES]
        for piece, piece_id in piece_ids.items()
    }
    reachable = {
        piece: path for piece, path in piece_paths.items() if len(path) == len(piece)
    }
    return _PathEncoding(
        "array<int>",
        [],
        reachable,
        [piece_offset + len(model.pieces) * _PLACES],
        extend,
        get_pieces,
    )


def _merges(piece: str, ranks: dict[str, int]) -> list[int]:
    """Return the codes of the merges that BPE applies within a single vocabulary piece."""
    boundaries = list(range(len(piece) + 1))
    merges = []
    while True:
        spans = zip(boundaries, boundaries[1:], boundaries[2:])
        candidates = [
            (ranks[piece[a:c]] * _PLACES + c, b)
            for a, b, c in spans
            if piece[a:c] in ranks
        ]
        if not candidates:
            return merges
        merge, boundary = min(candidates)
        merges.append(merge)
        boundaries.remove(boundary)


def _build_lattices(words: DataFrame, encoding: _PathEncoding) -> DataFrame:
    """Build the `edges` of each `word`, sorted by end position. Every character gets an edge, even if out of vocabulary."""
    spark = words.sparkSession
    vocab = spark.createDataFrame(
        pa.table(
            {"piece": list(encoding.of_piece), "path": list(encoding.of_piece.values())}
        )
    )
    vocab = vocab.withColumn("path", col("path").cast(encoding.type))
    total_chars = words.agg(F.sum(length("word"))).first()[0] or 0
    num_partitions = max(
        total_chars // _CHARACTERS_PER_TASK, spark.sparkContext.defaultParallelism
    )

    start, end = col("start"), col("end")
    min_start = greatest(lit(0), end - max(map(len, encoding.of_piece)))
    substrings = (
        words.repartition(num_partitions, "word")
        .withColumn("end", explode(sequence(lit(1), length("word"))))
        .withColumn("start", explode(sequence(min_start, end - 1)))
        .withColumn("substring", substr("word", start + 1, end - start))
    )
    # Spark probes numeric join keys faster than strings, so join on the hash and compare strings only on a match.
    candidates = substrings.join(
        broadcast(vocab), xxhash64("substring") == xxhash64("piece"), "left"
    )
    matched = candidates.withColumn(
        "path", when(col("piece") == col("substring"), col("path"))
    )
    edge = struct(
        end,
        start,
        coalesce("path", lit(encoding.of_unknown).cast(encoding.type)).alias("path"),
    )
    edges = matched.filter(isnotnull("path") | (end == start + 1))
    return edges.groupBy("word").agg(sort_array(collect_list(edge)).alias("edges"))


def _viterbi(
    lattices: DataFrame, model: ModelProto, encoding: _PathEncoding
) -> DataFrame:
    """Run Viterbi over each word's edges. The accumulator holds the best path found so far to each position."""
    unk_id = len(model.pieces)
    first_byte_id = [entry.type for entry in model.pieces].index(
        model.SentencePiece.BYTE
    )

    def relax_edge(best_paths: Column, edge: Column) -> Column:
        candidate = encoding.extend(
            best_paths[edge["start"]], edge["path"], edge["start"]
        )
        return array_append(
            F.slice(best_paths, 1, edge["end"]),
            least(get(best_paths, edge["end"]), candidate),
        )

    def to_piece_ids(code: Column) -> Column:
        piece_id = (code / _PLACES).cast("int")
        hex_bytes = regexp_extract_all(
            F.hex(substr("word", code % _PLACES + 1, lit(1))), lit(".."), 0
        )
        byte_ids = transform(
            hex_bytes,
            lambda hex_byte: first_byte_id + conv(hex_byte, 16, 10).cast("int"),
        )
        return when(piece_id == unk_id, byte_ids).otherwise(array(piece_id))

    initial_paths = lit([encoding.empty]).cast(f"array<{encoding.type}>")
    best_paths = aggregate("edges", initial_paths, relax_edge)
    sorted_pieces = array_sort(
        encoding.pieces(element_at(best_paths, -1)),
        lambda a, b: a % _PLACES - b % _PLACES,
    )
    return lattices.select(
        "word", flatten(transform(sorted_pieces, to_piece_ids)).alias("ids")
    )


def _encode_unbroken_runs(words: DataFrame, model: ModelProto) -> DataFrame:
    model_without_normaliser = ModelProto(
        pieces=model.pieces, trainer_spec=model.trainer_spec
    )
    model_without_normaliser.normalizer_spec.CopyFrom(
        NormalizerSpec(add_dummy_prefix=False, remove_extra_whitespaces=False)
    )
    serialised = model_without_normaliser.SerializeToString()

    def encode_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = SentencePieceProcessor(model_proto=serialised).encode(
                batch["word"].to_pylist(), num_threads=1
            )
            yield batch.append_column("ids", pa.array(ids, pa.list_(pa.int32())))

    return words.mapInArrow(encode_runs, "word string, ids array<int>")


@frees_memory
def _assemble_token_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in read_blocks(batches):
        ids = block.entries["ids"].combine_chunks().cast(pa.list_(pa.int32()))
        for row_slice in chunk_by_size(np.diff(block.offsets), _WORDS_PER_BATCH):
            offsets = block.offsets[row_slice.start : row_slice.stop + 1]
            token_ids = concatenate_lists(
                ids, block.slots[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            yield pa.record_batch(
                {"doc_id": block.doc_ids[row_slice], "ids": token_ids}
            )
