"""DataFrame utilities shared by the corpus operators."""

import string
import threading
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.runtime import broadcast_if_small, snapshot

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# ``skew_join`` broadcasts at most this many keys. A key beyond the limit has at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
MIN_HOT_ROWS = 100
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33

# Stack of config values overwritten by active ``materialize`` calls. The last call to finish restores the original.
_saved_settings: dict[SparkSession, list[str]] = defaultdict(list)
_setting_lock = threading.Lock()


def text_or_empty(column: Column) -> Column:
    return F.coalesce(column.cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        text_or_empty(docs[text_col]).alias("text"),
    )


def select_utf8_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Apply ``select_id_and_text`` and replace invalid UTF-8 bytes with U+FFFD."""
    return select_id_and_text(docs, id_col, text_col).withColumn(
        "text", F.make_valid_utf8("text")
    )


def row_key(doc_id: Column | str = "doc_id", text: Column | str = "text") -> Column:
    """Return a non-null hash that, combined with the ID, distinguishes rows even when IDs are null or duplicated."""
    return F.xxhash64(doc_id, text).alias("row_key")


def document_join_condition(
    docs: DataFrame, results: DataFrame, id_col: str, text_col: str
) -> Column:
    """Build the condition for joining documents to an operator's results on ``doc_id`` and ``row_key``."""
    doc_id = docs[id_col].cast("long")
    return doc_id.eqNullSafe(results["doc_id"]) & (
        row_key(doc_id, text_or_empty(docs[text_col])) == results["row_key"]
    )


def exclude_documents(
    docs: DataFrame, rejected: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Anti-join the documents against ``rejected`` on ``doc_id`` and ``row_key``, keeping all their columns."""
    keys = materialize(rejected.select("doc_id", "row_key").distinct()).toDF(
        "doc_id", "row_key"
    )
    keys = broadcast_if_small(keys, keys.count())
    return docs.join(
        keys, document_join_condition(docs, keys, id_col, text_col), "left_anti"
    )


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined into a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def num_splits(total: Column, split_size: int) -> Column:
    """Return the number of splits of at most ``split_size`` needed to cover ``total``, with a minimum of 1."""
    return F.greatest(F.ceil(total / split_size), F.lit(1))


def materialize(df: DataFrame) -> DataFrame:
    """Take a ``snapshot`` and immediately clean up its upstream shuffle files, since they will not be read again."""
    conf = df.sparkSession.conf
    saved_values = _saved_settings[df.sparkSession]
    with _setting_lock:
        saved_values.append(conf.get(_DROP_SHUFFLE_FILES))
        conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        return snapshot(df.select("*"))
    finally:
        with _setting_lock:
            conf.set(_DROP_SHUFFLE_FILES, saved_values.pop())


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread: Column,
    n_rows: str | None = None,
) -> DataFrame:
    """Left-join ``df`` to a narrow lookup table with one row per key, handling skew in the join key.

    Hot keys are resolved by a broadcast join of bounded size. Rows with hot or null keys are salted with ``spread`` to
    distribute them across shuffle partitions. Rows per key are counted first, unless ``n_rows`` names a column of
    ``lookup_df`` that holds those counts. ``lookup_df`` is read twice, so it should be materialized.
    """
    entries = lookup_df.select(
        key,
        F.struct(*(name for name in lookup_df.columns if name != key)).alias("_found"),
    )
    if n_rows:
        key_counts = entries.withColumn("_rows", F.col("_found")[n_rows])
    else:
        key_counts = (
            df.groupBy(key).agg(F.count("*").alias("_rows")).join(entries, key, "left")
        )
    hot_keys = (
        key_counts.filter(F.col("_rows") >= MIN_HOT_ROWS)
        .orderBy(F.desc("_rows"), key)
        .limit(MAX_HOT_KEYS)
    )
    hot_joined = df.join(
        F.broadcast(hot_keys.withColumnRenamed("_found", "_answer")), key, "left"
    )
    needs_salt = F.col("_rows").isNotNull() | F.col(key).isNull()
    salted = hot_joined.withColumn(
        "_salt", F.when(needs_salt, F.xxhash64(spread)).otherwise(0)
    )
    # This salt is always 0, but a literal would be folded into a filter and dropped from the shuffle key.
    unsalted = entries.withColumn(
        "_salt", F.shiftright(F.xxhash64(key).bitwiseAND(1), 1)
    )
    joined = salted.join(unsalted, [key, "_salt"], "left")
    return joined.withColumn("_found", F.coalesce("_answer", "_found")).select(
        *df.columns, "_found.*"
    )


def numbered(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 0-based row number in the given order, using a range sort and per-partition offsets."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    partition_offset = F.split(F.lit(",".join(map(str, offsets))), ",").cast(
        "array<long>"
    )[partition_id]
    return sorted_df.withColumn(
        output_col,
        partition_offset + F.col(output_col).bitwiseAND((1 << _ROW_BITS) - 1),
    )
