"""License notice detection using only built-in Spark functions.

A notice is a tiny fraction of its document, so MinHash is computed over small sliding windows. A document
window that shares an LSH band with a template window yields a candidate match at that position. Each
candidate passage is then verified by its exact containment of the template's shingles.
"""

import math
import re
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from orderlake.llm.license_templates import TEMPLATES
from orderlake.llm.tables import deduplicate_by_id, store
from orderlake.operators.joins import semi_join_ids

SHINGLE_WORDS, WINDOW_SHINGLES, STRIDE = 3, 4, 3

_WORD = r"[\p{L}\p{N}]+"
# Candidate positions are rounded down to a multiple of this to avoid verifying the same notice once per window.
_GRID = 8


def bands_needed(template_shingles: int, containment: float, miss: float) -> int:
    """Return the number of single-row bands needed to keep the false negative probability within `miss`.

    Even with shingles missing, a matching passage retains a run of consecutive ones, and some window covers
    a known part of that run. This gives a lower bound on that window's similarity to a template window.
    """
    max_missing = math.floor(template_shingles * (1 - containment) + 1e-9)
    run_length = math.ceil((template_shingles - max_missing) / (max_missing + 1))
    overlap = min(
        run_length, WINDOW_SHINGLES, (run_length + WINDOW_SHINGLES - STRIDE + 1) // 2
    )
    similarity = overlap / (
        WINDOW_SHINGLES + min(template_shingles, WINDOW_SHINGLES) - overlap
    )
    return (
        1 if similarity == 1 else math.ceil(math.log(miss) / math.log(1 - similarity))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    containment: float = 0.8,
    miss: float = 1e-4,
) -> DataFrame:
    """Return the sorted `licenses` detected for each `doc_id`, and its best match per template in `matches`.

    A match holds the `license`, the `containment` of its template, and the zero-based `first_word` and
    `last_word`. Words are case-insensitive runs of letters and digits. When matches overlap by at least half
    (e.g. two versions of one license), only the best are kept. Documents with no notice or no text get
    empty arrays. Null and duplicate ids are handled by `deduplicate_by_id`.
    """
    template_rows = [
        (name, text) for name, texts in templates.items() for text in texts
    ]
    shingle_counts = [
        len(re.findall(r"[^\W_]+", text)) - SHINGLE_WORDS + 1
        for _, text in template_rows
    ]
    if min(shingle_counts, default=0) < 1 or not 0 < containment <= 1:
        raise ValueError(
            f"expected templates of at least {SHINGLE_WORDS} words and a containment in (0, 1]"
        )
    num_bands = max(bands_needed(count, containment, miss) for count in shingle_counts)

    table = pa.table(
        [range(len(template_rows)), *map(list, zip(*template_rows))],
        names=["template", "license", "text"],
    )
    templates_df = docs.sparkSession.createDataFrame(table).select(
        "template", "license", _words().alias("words")
    )
    index = _band_keys(
        templates_df.select("template", size("words").alias("length"), "words"),
        1,
        num_bands,
    )
    index = broadcast(
        store(index.withColumnRenamed("place", "within").coalesce(1), "license_bands")
    )

    docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    hits = _band_keys(
        docs.select("doc_id", _words().alias("words")), STRIDE, num_bands
    ).join(index, "key")
    # The margin allows for unknown window alignment and for inserted words.
    margin = WINDOW_SHINGLES + ceil(col("length") * (1 - containment))
    start = (
        floor(greatest(col("place") - col("within") - margin, lit(0)) / _GRID) * _GRID
    )
    span = col("length") + 2 * margin + _GRID
    hit_spans = hits.select(
        "doc_id", "template", start.alias("start"), span.alias("span")
    )
    candidates = store(hit_spans.distinct(), "license_proposals")

    matches = _verify_candidates(
        semi_join_ids(docs, candidates, "doc_id"), candidates, templates_df, containment
    )
    by_document = matches.groupBy("doc_id").agg(
        sort_array(collect_list("match")).alias("all")
    )
    best_matches = by_document.select(
        "doc_id", _filter_best_matches(col("all")).alias("matches")
    )
    result = (
        docs.select("doc_id")
        .join(best_matches, "doc_id", "left")
        .withColumn("matches", coalesce("matches", array()))
    )
    return result.select(
        "doc_id", array_distinct("matches.license").alias("licenses"), "matches"
    )


def _words() -> Column:
    return regexp_extract_all(lower(coalesce("text", lit(""))), lit(_WORD), 0)


def _shingles(words_col: str) -> Column:
    starts = sequence(lit(1), greatest(size(words_col) - SHINGLE_WORDS + 1, lit(1)))
    return transform(
        starts, lambda start: array_join(F.slice(words_col, start, SHINGLE_WORDS), " ")
    )


def _band_keys(df: DataFrame, stride: int, num_bands: int) -> DataFrame:
    """Explode `words` into one row per window and band, with the window position (`place`) and band `key`.

    Only the slicing runs in interpreted mode. Windows and bands are produced in the same codegen stage
    that probes the index, so they are never materialised or shuffled.
    """
    other_cols = [name for name in df.columns if name != "words"]
    window_words = WINDOW_SHINGLES + SHINGLE_WORDS - 1
    starts = sequence(
        lit(1), greatest(size("words") - window_words + stride, lit(1)), lit(stride)
    )
    sliced = transform(starts, lambda start: F.slice("words", start, window_words))
    windows = df.select(*other_cols, posexplode(sliced).alias("number", "window"))

    def hash_shingle(offset: int) -> Column:
        # A short window repeats its last shingle, which does not change its shingle set.
        start = least(lit(offset), size("window") - SHINGLE_WORDS)
        return xxhash64(*(get("window", start + i) for i in range(SHINGLE_WORDS)))

    hashes = {
        f"shingle_{offset}": hash_shingle(offset) for offset in range(WINDOW_SHINGLES)
    }
    hashed = windows.withColumns({"place": col("number") * stride, **hashes})
    banded = hashed.withColumn(
        "salt", explode(array(*(xxhash64(lit(band)) for band in range(num_bands))))
    )
    min_hash = least(*(xxhash64(col(name).bitwiseXOR(col("salt"))) for name in hashes))
    return banded.select(*other_cols, "place", min_hash.alias("key"))


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, templates_df: DataFrame, containment: float
) -> DataFrame:
    """Return the best `match` per document and template among candidates that meet the `containment` threshold."""

    def extract_passage(span: Column) -> Column:
        words = F.slice(
            "words", (span["start"] + 1).cast("int"), span["span"].cast("int")
        )
        return struct(
            span["template"].alias("template"),
            span["start"].alias("start"),
            words.alias("passage"),
        )

    spans = candidates.groupBy("doc_id").agg(
        collect_list(struct("template", "start", "span")).alias("places")
    )
    candidate_docs = docs.select("doc_id", _words().alias("words")).join(
        spans, "doc_id"
    )
    passages = candidate_docs.select(
        "doc_id", inline(transform("places", extract_passage))
    )
    template_shingles = templates_df.select(
        "template", "license", array_distinct(_shingles("words")).alias("wanted")
    )
    pairs = passages.withColumn("shingles", _shingles("passage")).join(
        broadcast(template_shingles), "template"
    )

    intersection = array_intersect("shingles", "wanted")
    first, last = (
        array_position("shingles", try_element_at(intersection, lit(end)))
        for end in (1, -1)
    )
    scored = pairs.select(
        "doc_id",
        "template",
        "license",
        (size(intersection) / size("wanted")).alias("containment"),
        (col("start") + first - 1).alias("first_word"),
        (col("start") + last + SHINGLE_WORDS - 2).alias("last_word"),
    )
    match = struct("license", "containment", "first_word", "last_word")
    best = max_by(match, struct("containment", -col("first_word"), -col("last_word")))
    return (
        scored.filter(col("containment") >= containment)
        .groupBy("doc_id", "template")
        .agg(best.alias("match"))
    )


def _filter_best_matches(matches: Column) -> Column:
    def supersedes(other: Column, match: Column) -> Column:
        overlap = least(other["last_word"], match["last_word"]) - greatest(
            other["first_word"], match["first_word"]
        )
        return (other["containment"] > match["containment"]) & (
            2 * overlap >= match["last_word"] - match["first_word"]
        )

    return F.filter(
        matches, lambda match: ~exists(matches, lambda other: supersedes(other, match))
    )
