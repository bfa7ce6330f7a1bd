"""Fingerprints of texts as multisets of paragraphs, which can be added to and subtracted from one another.

Each paragraph, a non-empty line, is hashed into a wide vector, and a text's fingerprint is the sum of those vectors
modulo 2^32 in every lane. Texts with the same paragraphs, as often each, therefore have the same fingerprint in any
order. Inserting or deleting a paragraph adds or subtracts its vector, and the fingerprint of a shard or a corpus is the
sum over its documents.

A paragraph puts 16 hashed bits into the upper half of a lane, and a hashed +1 or -1 into the lower. The lower halves
thus form a random projection of the multiset, from which ``likeness`` tells how much two texts share. The width guards
against accidental collisions, not against someone who searches for them.

A fingerprint is an ``array<bigint>``. All functions here are built-in expressions and need no Python on executors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import let, text_or_empty
from tickloom.runtime import union_all

LANES = 64
MODULUS = 2**32
_HALF = 2**16
# The upper half of a lane, and the bit that makes the lower half 0 or 2.
_HASHED_BITS = MODULUS - _HALF + 2
_HEX_DIGITS = 8


def fingerprint(text: Column, lanes: int = LANES) -> Column:
    """The fingerprint of a whole text of any length. It is all zeros for a null text or one without paragraphs."""
    paragraphs = F.array_remove(F.split(text_or_empty(text), "\n"), "")
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))

    def with_paragraph(sums: Column, digest: Column) -> Column:
        return F.transform(
            sums,
            lambda total, lane: total
            + F.xxhash64(lane, digest).bitwiseAND(_HASHED_BITS)
            - 1,
        )

    zeros = F.array_repeat(F.lit(0).cast("long"), lanes)
    return F.transform(
        F.aggregate(digests, zeros, with_paragraph), lambda total: _wrap_lane(total)
    )


def with_fingerprints(
    docs: DataFrame, lanes: int = LANES, text_col: str = "text"
) -> DataFrame:
    """Add each row's ``fingerprint``, without a shuffle. Ids play no part, so repeated rows get equal fingerprints.

    All other columns stay as they are, except that one named ``fingerprint`` is replaced.
    """
    return docs.withColumn("fingerprint", fingerprint(docs[text_col], lanes))


def add(left: Column, right: Column) -> Column:
    """The fingerprint of the paragraphs of both."""
    return F.zip_with(left, right, lambda ours, theirs: _wrap_lane(ours + theirs))


def subtract_fingerprint(whole: Column, part: Column) -> Column:
    """The fingerprint of what remains when the paragraphs of ``part`` are deleted."""
    return F.zip_with(whole, part, lambda ours, theirs: _wrap_lane(ours - theirs))


def update_fingerprint(
    known: Column,
    text: Column,
    start: Column,
    length: Column,
    replacement: Column,
    lanes: int = LANES,
) -> Column:
    """Update a text's ``known`` fingerprint for replacing ``length`` code points that follow the first ``start``.

    Only the paragraphs that the edit touches are hashed. A null text or replacement is the empty one.
    """
    text = text_or_empty(text)
    opening = F.substring_index(F.left(text, start), "\n", -1)
    closing = F.substring_index(F.substr(text, start + length + 1), "\n", 1)
    deleted, inserted = (
        fingerprint(F.concat(opening, middle, closing), lanes)
        for middle in (F.substr(text, start + 1, length), text_or_empty(replacement))
    )
    return add(subtract_fingerprint(known, deleted), inserted)


def estimate_similarity(left: Column, right: Column) -> Column:
    """An estimate, from 0 to 1, of the share of two texts' paragraphs that both have; exactly 1 if they are equal.

    This is the Tanimoto coefficient of the projections. Its standard error is below ``0.7 / sqrt(lanes)``, as long as
    no paragraph is repeated tens of thousands of times.
    """

    def signed(lane: Column) -> Column:
        return F.pmod(lane + _HALF // 2, F.lit(_HALF)) - _HALF // 2

    def estimate(pairs: Column) -> Column:
        zero = F.lit(0).cast("long")
        shared = F.aggregate(pairs, zero, lambda total, pair: total + pair.x * pair.y)
        either = F.aggregate(
            pairs,
            zero,
            lambda total, pair: total + pair.x * (pair.x - pair.y) + pair.y * pair.y,
        )
        return F.greatest(F.try_divide(shared, either), F.lit(0.0))

    projections = F.zip_with(
        left, right, lambda x, y: F.struct(signed(x).alias("x"), signed(y).alias("y"))
    )
    return F.when(left == right, 1.0).when(left != right, let(projections, estimate))


def sum_fingerprints(
    rows: DataFrame, by: Sequence[str] = (), lanes: int = LANES
) -> DataFrame:
    """The ``fingerprint`` of each group of fingerprinted rows, or of the whole table; all zeros for an empty one.

    Each task sends one vector per group, however large the group. Null fingerprints add nothing.
    """
    totals = (
        F.sum(F.col("fingerprint")[lane].cast("decimal(20)")) for lane in range(lanes)
    )
    sums = F.array(
        *(_wrap_lane(F.coalesce(total, F.lit(0))).cast("long") for total in totals)
    )
    return rows.groupBy(*by).agg(sums.alias("fingerprint"))


def update_sums(
    sums: DataFrame,
    inserted: DataFrame,
    deleted: DataFrame,
    by: Sequence[str] = (),
    lanes: int = LANES,
) -> DataFrame:
    """Bring the result of ``sum_fingerprints`` up to date from just the fingerprinted rows that came and went.

    An edited row is deleted and inserted. A group that has lost all its rows stays, with all zeros.
    """
    parts = (
        rows.select(*by, "fingerprint")
        for rows in (sums, inserted, _negate_fingerprints(deleted))
    )
    return sum_fingerprints(union_all(parts), by, lanes)


def find_mismatched_groups(
    left: DataFrame, right: DataFrame, by: Sequence[str] = (), lanes: int = LANES
) -> DataFrame:
    """The groups whose paragraphs differ between two tables of fingerprinted rows, or of their sums.

    No rows means that a copy is faithful, however it was shuffled, split or merged within groups. A group's
    ``fingerprint`` is the left one less the right, so if the right lacks a single row, it is that row's. Null is a
    group like any other, and a missing group equals an empty one.
    """
    parts = (
        rows.select(*by, "fingerprint") for rows in (left, _negate_fingerprints(right))
    )
    return sum_fingerprints(union_all(parts), by, lanes).filter(
        F.array_max("fingerprint") > 0
    )


def to_hex(lanes: Column) -> Column:
    """A fingerprint as text, with eight digits a lane."""
    return F.lower(
        F.array_join(
            F.transform(lanes, lambda lane: F.lpad(F.hex(lane), _HEX_DIGITS, "0")), ""
        )
    )


def from_hex(text: Column) -> Column:
    """The fingerprint that ``to_hex`` was given."""
    lanes = F.regexp_extract_all(text, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(lanes, lambda digits: F.conv(digits, 16, 10).cast("long"))


def _negate_fingerprints(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "fingerprint", F.transform("fingerprint", lambda lane: _wrap_lane(-lane))
    )


def _wrap_lane(lane: Column) -> Column:
    return F.pmod(lane, F.lit(MODULUS))
