"""SHA-256 digests of texts that are split into parts because they may be too large for a single row."""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.tasks import Columns, map_batches


def digest_parts(
    parts: DataFrame, key: str, texts: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Aggregate parts by integer key into a hex digest per ``texts`` column and a sum per ``counts`` column.

    Each key has either one row with a null ``part``, which is hashed without a shuffle, or rows ordered by ``part``.
    SHA-256 is sequential, so those rows stream through a single task, one batch at a time. Text and count values must
    not be null.
    """
    digests = (F.sha2(name, 256).alias(name) for name in texts)
    unsplit_df = parts.filter("part IS NULL").select(key, *digests, *counts)
    split_df = (
        parts.filter("part IS NOT NULL")
        .repartition(key)
        .sortWithinPartitions(key, "part")
    )
    schema = ", ".join(
        f"{name} {'string' if name in texts else 'long'}" for name in unsplit_df.columns
    )
    return unsplit_df.union(
        map_batches(split_df, partial(_digest_sorted_parts, key, texts, counts), schema)
    )


def _digest_sorted_parts(
    key: str,
    texts: Sequence[str],
    counts: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    rows = (row for batch in batches for row in batch.to_struct_array())
    for key_value, group in groupby(rows, lambda row: row[key].as_py()):
        hashers, sums = {name: hashlib.sha256() for name in texts}, dict.fromkeys(
            counts, 0
        )
        for row in group:
            for name in texts:
                hashers[name].update(row[name].as_buffer())
            for name in counts:
                sums[name] += row[name].as_py()
        result = {
            key: key_value,
            **{name: hasher.hexdigest() for name, hasher in hashers.items()},
            **sums,
        }
        yield {name: [value] for name, value in result.items()}
