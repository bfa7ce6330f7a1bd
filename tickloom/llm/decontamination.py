"""Detect benchmark contamination in training documents, and remove the matching spans or the documents."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import (
    ascii_lower,
    select_id_and_text,
    let,
    skew_join,
    row_key,
    document_join_condition,
    materialize,
    num_splits,
    text_or_empty,
    exclude_documents,
)
from tickloom.runtime import temporary_snapshots, union_all

WINDOW_WORDS = 10
# Maximum 64-bit hashes per broadcast. Each corpus scan uses up to two broadcasts; larger benchmarks need more scans.
MAX_BROADCAST_HASHES = 4_000_000
MAX_BROADCAST_WINDOW_BYTES = 32 * 1024**2
_BYTES_PER_ROW = 48
# Non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
# Sentinel start and hash. Besides candidate windows, the scan emits one such row per document to carry its word count.
_WHOLE_TEXT_MARKER = -1
# In the salted join, each item list is replicated once per this many matching documents.
_DOCUMENTS_PER_COPY = 10_000


class _ScanResult(NamedTuple):
    """``n_words`` per document, ``spans`` and ``item_sets`` per contaminated document, and ``item_ids`` per set."""

    lengths: DataFrame
    hits: DataFrame
    item_sets: DataFrame


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, item_ids, spans, contaminated`` for each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is an n-gram of
    ``window_words`` words from a benchmark item (``item_id, text``), or the entire item if it is shorter. A document
    word is a hit if it falls within any occurrence of a window. ``spans`` holds the runs of hits as word offsets
    (``start`` and exclusive ``end``), and ``item_ids`` holds the ids of the matching items as sorted strings.

    Null and empty texts have no words in either input. Duplicate items count once, and items with a null id produce
    hits but are omitted from ``item_ids``. Duplicate document rows each get a result. Texts are never truncated.
    """
    with temporary_snapshots() as retain:
        scan = _scan(docs, benchmark, window_words, id_col, text_col)
        word_counts, hits = (
            retain(materialize(df)).toDF(*df.columns)
            for df in (scan.lengths, _with_item_ids(scan))
        )
    join_condition = word_counts.doc_id.eqNullSafe(hits.doc_id) & (
        word_counts.row_key == hits.row_key
    )
    spans = F.coalesce("spans", F.array())
    return word_counts.join(hits, join_condition, "left").select(
        word_counts.doc_id,
        "n_words",
        F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda total, span: total + span.end - span.start,
        ).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        spans.alias("spans"),
        (F.size(spans) > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags, preserving all columns."""
    return exclude_documents(
        docs,
        _find_contaminated_spans(docs, benchmark, window_words, id_col, text_col),
        id_col,
        text_col,
    )


def cut_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove contaminated words and their trailing separators. All rows are kept; clean or null texts are unchanged."""
    hits = _find_contaminated_spans(docs, benchmark, window_words, id_col, text_col)
    text, spans = docs[text_col], hits.spans
    gap_starts = F.concat(F.array(F.lit(0)), spans.end)

    def remove_spans(tokens: Column) -> Column:
        gap_ends = F.concat(spans.start, F.array(F.size(tokens)))
        gaps = F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.slice(tokens, start + 1, end - start),
        )
        return F.concat_ws(
            "", F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0), F.flatten(gaps)
        )

    cleaned_text = let(
        F.regexp_extract_all(text, F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0),
        remove_spans,
    )
    row = F.struct(docs["*"]).withField(
        text_col, F.when(spans.isNull(), text).otherwise(cleaned_text)
    )
    return docs.join(
        hits, document_join_condition(docs, hits, id_col, text_col), "left"
    ).select(F.inline(F.array(row)))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(_WORD_PATTERN), 0)


def _split_words(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with a ``words`` array."""
    # Exploding a single-element array stops the optimizer from re-tokenizing the text in each pushed-down filter.
    return df.withColumn("words", F.explode(F.array(_words(F.col("text"))))).drop(
        "text"
    )


def _explode_window_starts(tokenized_df: DataFrame, width: Column) -> DataFrame:
    """Return one row per ``start`` offset of a sliding window of ``width`` words."""
    eligible_df = tokenized_df.filter(width.between(1, F.size("words")))
    return eligible_df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.size("words") - width))
    )


def _slice_words(width: Column) -> Column:
    return F.slice("words", F.col("start") + 1, width)


def _hash_windows(positions: DataFrame) -> DataFrame:
    """Replace ``words`` with the ``window`` of ``width`` words at ``start`` and its ``hash``."""
    window = _slice_words(F.col("width"))
    return positions.withColumns(
        {"hash": F.xxhash64(window), "window": F.concat_ws(" ", window)}
    ).drop("words")


def _find_candidate_windows(
    texts: DataFrame, item_windows: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the windows that match a benchmark window by hash, plus one ``_WHOLE_TEXT_MARKER`` row per text.

    All rows include ``n_words``. Each position is scanned once regardless of the number of widths, because a join on
    the prefix hash selects which widths to check.
    """
    min_width = F.lit(min(widths, default=1))
    start = F.col("start")

    def hash_window(width: Column) -> Column:
        return F.when(start == _WHOLE_TEXT_MARKER, _WHOLE_TEXT_MARKER).otherwise(
            F.xxhash64(_slice_words(width))
        )

    marker_df = texts.sparkSession.range(
        _WHOLE_TEXT_MARKER, _WHOLE_TEXT_MARKER + 1, numPartitions=1
    )
    positions = _split_words(texts).withColumn("n_words", F.size("words"))
    last_start = F.greatest(F.col("n_words") - min_width, F.lit(_WHOLE_TEXT_MARKER))
    positions = positions.withColumn(
        "start", F.explode(F.sequence(F.lit(_WHOLE_TEXT_MARKER), last_start))
    )
    if len(widths) > 1:
        prefix_hash = F.xxhash64(F.slice(F.split("window", " "), 1, min_width)).alias(
            "opening"
        )
        prefixes = F.broadcast(
            item_windows.select(prefix_hash, "width")
            .distinct()
            .union(marker_df.withColumn("width", F.lit(0)))
        )
        positions = positions.join(prefixes, hash_window(min_width) == F.col("opening"))
        positions = positions.filter(start + F.col("width") <= F.col("n_words"))
    else:
        positions = positions.withColumn("width", min_width)
    hashes = F.broadcast(item_windows.select("hash").union(marker_df))
    candidates = positions.withColumn("hash", hash_window(F.col("width"))).join(
        hashes, "hash", "left_semi"
    )
    window = F.when(
        start != _WHOLE_TEXT_MARKER, F.concat_ws(" ", _slice_words(F.col("width")))
    ).alias("window")
    return candidates.select("doc_id", "row_key", "n_words", "start", "width", window)


def _scan(
    docs: DataFrame, benchmark: DataFrame, window_words: int, id_col: str, text_col: str
) -> _ScanResult:
    """Find candidate windows by hash, then verify their text against the deduplicated benchmark windows."""
    items = _split_words(
        benchmark.select(
            F.col("item_id").cast("string"), text_or_empty(F.col("text")).alias("text")
        )
    )
    items = items.withColumn("width", F.least(F.size("words"), F.lit(window_words)))
    item_windows = _hash_windows(_explode_window_starts(items, F.col("width"))).groupBy(
        "window", "hash", "width"
    )
    item_windows = item_windows.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    item_windows = materialize(
        item_windows.withColumn("item_set", F.xxhash64("item_ids"))
    )
    row_bytes = F.octet_length("window") + _BYTES_PER_ROW
    n_windows, widths, total_bytes = item_windows.agg(
        F.count("*"), F.collect_set("width"), F.sum(row_bytes)
    ).first()
    texts = select_id_and_text(docs, id_col, text_col).withColumn("row_key", row_key())

    n_scans = max(math.ceil(n_windows / MAX_BROADCAST_HASHES), 1)
    hash_buckets = (
        item_windows.filter(F.pmod("hash", F.lit(n_scans)) == i) for i in range(n_scans)
    )
    scans = [
        materialize(_find_candidate_windows(texts, bucket, widths))
        for bucket in hash_buckets
    ]
    lengths = (
        scans[0]
        .filter(F.col("start") == _WHOLE_TEXT_MARKER)
        .select("doc_id", "row_key", F.col("n_words").cast("long"))
    )

    candidates = union_all(scans).filter(F.col("start") != _WHOLE_TEXT_MARKER)
    lookup_df = item_windows.select("window", "item_set")
    if (total_bytes or 0) <= MAX_BROADCAST_WINDOW_BYTES:
        verified = candidates.join(F.broadcast(lookup_df), "window")
    else:
        verified = skew_join(
            candidates, lookup_df, "window", F.struct("row_key", "start")
        ).dropna(subset="item_set")
    hits = verified.groupBy("doc_id", "row_key").agg(
        F.collect_set("item_set").alias("item_sets"),
        F.collect_set(F.struct("start", "width")).alias("windows"),
    )
    hits = materialize(
        hits.withColumn("spans", _merged(F.col("windows"))).drop("windows")
    )
    return _ScanResult(
        lengths,
        hits,
        item_windows.select("item_set", "item_ids").dropDuplicates(["item_set"]),
    )


def _find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int, id_col: str, text_col: str
) -> DataFrame:
    """Return ``doc_id, row_key, spans`` for each contaminated document."""
    with temporary_snapshots() as retain:
        hits = retain(_scan(docs, benchmark, window_words, id_col, text_col).hits).drop(
            "item_sets"
        )
    return hits.toDF(*hits.columns)


def _with_item_ids(scan: _ScanResult) -> DataFrame:
    """Add ``item_ids`` to the hits, joining once per document and item set. Frequent sets are salted to avoid skew."""
    matches = scan.hits.select(
        "doc_id", "row_key", "spans", F.explode("item_sets").alias("item_set")
    )
    match_counts = materialize(
        matches.groupBy("item_set").agg(F.count("*").alias("n_rows"))
    )
    n_salts = num_splits(F.col("n_rows"), _DOCUMENTS_PER_COPY)
    matches = skew_join(
        matches, match_counts, "item_set", F.col("row_key"), "n_rows"
    ).withColumn("copy", F.pmod("row_key", n_salts))
    salted_sets = scan.item_sets.join(match_counts, "item_set").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    item_ids = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("item_ids")))
    ).alias("item_ids")
    return (
        matches.join(salted_sets, ["item_set", "copy"])
        .groupBy("doc_id", "row_key", "spans")
        .agg(item_ids)
    )


def _merged(windows: Column) -> Column:
    """Merge overlapping or adjacent windows into contiguous spans."""

    def to_spans(positions: Column) -> Column:
        starts = F.filter(
            positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
        )
        ends = F.filter(
            positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
        )
        return F.zip_with(
            starts,
            ends,
            lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
        )

    covered = F.flatten(
        F.transform(
            windows,
            lambda window: F.sequence(window.start, window.start + window.width - 1),
        )
    )
    return let(F.sort_array(F.array_distinct(covered)), to_spans)
