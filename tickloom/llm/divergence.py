"""Measure vocabulary divergence between the sources of each language, and find their overrepresented terms.

The first scan selects each language's terms by minimum document frequency. These are sorted and compiled into a minimal
finite-state transducer, and a second scan streams the texts through it. After that, terms are represented by their
ordinals, which also break ties alphabetically. Only the reported terms are decoded back to strings.

All arithmetic is on integers, so the result does not depend on partitioning. Given ``V`` vocabulary terms with ``N``
total occurrences, a term that occurs ``count`` times has smoothed probability ``p`` and divergence ``f`` from ``q``::

    p = 1 + floor(SCALE * (count + 1) / (N + V))        f = floor((p - q)^2 / q)
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.frames import materialize, num_splits, text_or_empty
from tickloom.llm.lexicon import Lexicon, KeyCounts
from tickloom.llm.ragged import factorize, row_indices, find_runs
from tickloom.llm.tasks import BATCH_BYTES, Columns, map_chunks, map_groups
from tickloom.llm.words import split_words
from tickloom.runtime import (
    broadcast_if_small,
    snapshot_with_metrics,
    temporary_snapshots,
    union_all,
)

MIN_DOCUMENTS, TOP_TERMS = 3, 200
SCALE = 10**9
# Each task compares two bands of about BAND_SOURCES sources over a block of BLOCK_TERMS terms.
BAND_SOURCES, BLOCK_TERMS = 64, 8192
_GROUP_COLUMNS = ["lang", "source"]
_NON_LETTER_BYTES = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters
)
# Separates language and term in a lexicon key. It never occurs in UTF-8, so each language's ordinals are contiguous.
_DELIMITER = b"\xff"


def audit_sources(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Return two rankings for each language and source, as ``lang, source, part, item, value, rank``.

    Where ``part`` is ``pair``, the items are the language's other sources, and the value is the divergence from that
    source, summed over the vocabulary. Where it is ``term``, the items are the ``top_terms`` terms most overrepresented
    in the source relative to the language. Ranks start at 1, ordered by descending value, then the item's UTF-8 bytes.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. Texts and terms are never truncated.
    A null text, language or source is treated as empty. Every row counts as a document, including duplicates, and other
    columns are ignored. Sources without terms are still compared, all pairs in a language with an empty vocabulary have
    the value 0, and an empty input returns no rows.
    """
    columns = {"lang": lang_col, "source": source_col, "text": text_col}
    texts = docs.select(
        *(
            F.make_valid_utf8(text_or_empty(docs[column])).alias(name)
            for name, column in columns.items()
        )
    )
    with temporary_snapshots() as retain:
        lexicon = Lexicon.build(_select_frequent_terms(texts, min_documents))
        counts = materialize(lexicon.recount(texts, _count_terms))
        groups, (n_groups,) = snapshot_with_metrics(
            _group_totals(texts, counts), F.count("*")
        )
        term_probs = counts.join(
            broadcast_if_small(groups, n_groups), _GROUP_COLUMNS
        ).withColumn("p", _smoothed_probability("count", "total"))
        rankings = _pairwise_divergences(term_probs, groups), _rank_typical_terms(
            term_probs, lexicon, top_terms
        )
        return retain(
            materialize(
                union_all(
                    df.select(*_GROUP_COLUMNS, "part", "item", "value", "rank")
                    for df in rankings
                )
            )
        )


def _select_frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    partial_counts = map_chunks(
        texts.drop("source"),
        _count_documents,
        "key binary, n_documents long",
        max_bytes=BATCH_BYTES,
    )
    totals = partial_counts.groupBy("key").agg(
        F.sum("n_documents").alias("n_documents")
    )
    return materialize(
        totals.filter(F.col("n_documents") >= min_documents).select("key")
    )


def _group_totals(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each source's in-vocabulary ``total``, with its language's total, ordinal range and source count."""
    groups = union_all([counts, texts.select(_GROUP_COLUMNS)]).groupBy(_GROUP_COLUMNS)
    groups = groups.agg(
        F.sum("count").alias("total"),
        F.min("ordinal").alias("low"),
        F.max("ordinal").alias("high"),
    )
    lang_window = Window.partitionBy("lang")
    first_ordinal = F.min("low").over(lang_window)
    return groups.select(
        *_GROUP_COLUMNS,
        "total",
        F.sum("total").over(lang_window).alias("lang_total"),
        first_ordinal.alias("first_ordinal"),
        (F.max("high").over(lang_window) - first_ordinal + 1).alias("n_terms"),
        F.count("*").over(lang_window).alias("n_sources"),
    ).fillna(0)


def _smoothed_probability(count: str, total: str) -> Column:
    return F.expr(
        f"1 + CAST({count} + 1 AS decimal(19)) * {SCALE} div greatest({total} + n_terms, 1)"
    )


def _rank(tiebreaker_col: str) -> Column:
    return F.row_number().over(
        Window.partitionBy(_GROUP_COLUMNS).orderBy(F.desc("value"), tiebreaker_col)
    )


def _rank_typical_terms(
    term_probs: DataFrame, lexicon: Lexicon, top_terms: int
) -> DataFrame:
    """Rank each source's most overrepresented terms.

    Spark also applies the rank limit before the shuffle, so a large source shuffles only its top terms.
    """
    terms = term_probs.withColumn(
        "lang_count", F.sum("count").over(Window.partitionBy("ordinal"))
    )
    terms = terms.withColumn(
        "q", _smoothed_probability("lang_count", "lang_total")
    ).filter("p > q")
    scored_df = terms.select(
        *_GROUP_COLUMNS, "ordinal", F.expr("(p - q) * (p - q) div q").alias("value")
    )
    top_df = scored_df.withColumn("rank", _rank("ordinal")).filter(
        F.col("rank") <= top_terms
    )
    term = F.substr("key", F.octet_length("lang") + len(_DELIMITER) + 1).cast("string")
    return lexicon.spell(top_df).withColumns({"part": F.lit("term"), "item": term})


def _pairwise_divergences(term_probs: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum pairwise divergences in bounded-size tiles, to avoid generating a row per term and source pair.

    For each source and block, a row with a null ``column`` carries the default probability of unseen terms.
    """
    offset_sql = "(ordinal - first_ordinal)"
    cell_columns = {
        "block": F.expr(f"{offset_sql} div {BLOCK_TERMS}"),
        "column": F.expr(f"int({offset_sql} % {BLOCK_TERMS})"),
    }
    blocks = F.explode(
        F.sequence(F.lit(0), num_splits(F.col("n_terms"), BLOCK_TERMS) - 1)
    )
    width = F.least(F.col("n_terms") - F.col("block") * BLOCK_TERMS, F.lit(BLOCK_TERMS))
    defaults = groups.withColumn("block", blocks).withColumns(
        {"p": _smoothed_probability("0", "total"), "width": width}
    )

    n_bands = num_splits(F.col("n_sources"), BAND_SOURCES)
    cells = union_all([term_probs.withColumns(cell_columns), defaults]).withColumn(
        "band", F.pmod(F.xxhash64("source"), n_bands)
    )
    cells = cells.withColumn("facing", F.explode(F.sequence(F.lit(0), n_bands - 1)))
    tile = (F.least("band", "facing") * n_bands + F.greatest("band", "facing")).alias(
        "tile"
    )
    tiles = cells.select(
        *_GROUP_COLUMNS, "block", tile, "band", "facing", "column", "width", "p"
    )
    schema = "lang string, source string, item string, value long"
    partial_sums = map_groups(
        tiles, ["lang", "block", "tile"], _compute_tile_divergences, schema
    )
    pairs = partial_sums.groupBy(*_GROUP_COLUMNS, "item").agg(
        F.sum("value").alias("value")
    )
    return pairs.withColumns({"part": F.lit("pair"), "rank": _rank("item")})


def _compute_tile_divergences(tile: pa.RecordBatch) -> Columns:
    """Compute each source's divergence from the sources in its ``facing`` band, over one block of terms."""
    sources = tile.filter(tile["column"].is_null())
    observed = tile.filter(tile["column"].is_valid())
    columns, column_codes = factorize(observed["column"].to_numpy().astype(np.int64))
    # An extra column represents all terms that occur in none of these sources.
    weights = np.append(
        np.ones_like(columns), sources["width"][0].as_py() - len(columns)
    )
    matrix = np.repeat(sources["p"].to_numpy()[:, None], len(weights), axis=1)
    matrix[
        pc.index_in(observed["source"], sources["source"]).to_numpy(), column_codes
    ] = observed["p"].to_numpy()
    pair_mask = sources["facing"].to_numpy()[:, None] == sources["band"].to_numpy()
    np.fill_diagonal(pair_mask, False)
    values = [
        ((p - matrix[mask]) ** 2 // matrix[mask]) @ weights
        for p, mask in zip(matrix, pair_mask)
    ]
    left, right = (sources.take(indices) for indices in np.nonzero(pair_mask))
    return {
        "lang": left["lang"],
        "source": left["source"],
        "item": right["source"],
        "value": np.concatenate(values),
    }


def _count_term_occurrences(
    chunk: pa.RecordBatch, group_rows: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Count terms per group, where ``group_rows`` maps each text to a representative row of the same language.

    Returns the distinct keys, followed by the key index, representative row and count of each (key, group) pair.
    """
    words = split_words(pc.ascii_lower(chunk["text"]), _NON_LETTER_BYTES)
    languages = chunk["lang"].dictionary_encode().indices.to_numpy()
    order = np.argsort(languages, kind="stable")
    pairs = np.sort(
        words.codes.astype(np.int64) << 32
        | np.repeat(np.argsort(order)[group_rows], words.per_text)
    )
    run_starts, counts = find_runs(pairs)
    word_codes = pairs[run_starts] >> 32
    rows = order[pairs[run_starts] & (2**32 - 1)]
    run_starts, groups_per_key = find_runs(word_codes, languages[rows])
    key_parts = chunk["lang"].take(rows[run_starts]), words.distinct.take(
        word_codes[run_starts]
    )
    keys = pc.binary_join_element_wise(
        *(part.cast(pa.binary()) for part in key_parts), _DELIMITER
    )
    return keys, row_indices(groups_per_key), rows, counts


def _count_documents(chunk: pa.RecordBatch) -> Columns:
    keys, codes, _, _ = _count_term_occurrences(chunk, np.arange(len(chunk)))
    return {"key": keys, "n_documents": np.bincount(codes)}


def _count_terms(chunk: pa.RecordBatch) -> KeyCounts:
    lang, source = (
        chunk[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in _GROUP_COLUMNS
    )
    _, first_rows, group_ids = np.unique(
        lang << 32 | source, return_index=True, return_inverse=True
    )
    return KeyCounts(*_count_term_occurrences(chunk, first_rows[group_ids]))
