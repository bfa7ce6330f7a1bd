"""Render conversations as training text with a loss mask, assembling each batch's bytes in one Arrow buffer."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import let, materialize, text_or_empty
from tickloom.llm.ragged import (
    from_binary,
    row_offsets,
    concat_ranges,
    row_sums,
    find_runs,
    to_list,
)
from tickloom.llm.tasks import CHUNK_BYTES, Columns, iter_chunks, map_batches
from tickloom.llm.words import code_points_before
from tickloom.runtime import broadcast_if_small

ESCAPE = "\\"
TURNS_PER_PART = 10_000
_SPANS_TYPE = "array<struct<start long, end long, byte_start long, byte_end long>>"


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that start a conversation and delimit each role's turns.

    A role missing from ``roles`` is rendered by name between the first two strings of ``other_role``. Texts and role
    names are escaped so that content cannot be mistaken for a marker: backslashes are doubled, and a backslash is
    inserted after the first character of each control string.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = self.controls
        first_chars = {control[:1] for control in controls}
        headers = [
            self.begin,
            self.other_role[0],
            *(header for header, _ in self.roles.values()),
        ]
        if any(
            len(control) < 2 or ESCAPE in control or first_chars & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "No control string may hold a backslash, or any one's first character later on."
            )
        if len(set(headers)) < len(headers) or any(
            a != b and b.startswith(a) for a in controls for b in controls
        ):
            raise ValueError(
                "Headers must differ, and no control string may begin with another."
            )

    @property
    def controls(self) -> list[str]:
        return sorted({self.begin, *chain(*self.roles.values()), *self.other_role})

    def escape(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, ESCAPE, 2 * ESCAPE)
        for control in self.controls:
            texts = pc.replace_substring(
                texts, control, control[0] + ESCAPE + control[1:]
            )
        return texts

    def markers(self, role: str) -> tuple[str, str]:
        """Return the header and footer for a turn with the given role."""
        opening, separator, closing = self.other_role
        return self.roles.get(role) or (
            opening + self.escape(pa.array([role]))[0].as_py() + separator,
            closing,
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``role, text`` structs."""
        opening, separator, closing = map(re.escape, self.other_role)
        patterns = [
            f"{re.escape(header)}.*?{re.escape(footer)}"
            for header, footer in self.roles.values()
        ]
        fallback = f"(?s){opening}(.*?){separator}(.*?){closing}"

        def parse_turn(turn: Column) -> Column:
            role, text = (
                unescape(F.regexp_extract(turn, fallback, group)) for group in (1, 2)
            )
            for name, (header, footer) in self.roles.items():
                content = F.substring(
                    turn, len(header) + 1, F.length(turn) - len(header + footer)
                )
                role = F.when(turn.startswith(header), name).otherwise(role)
                text = F.when(turn.startswith(header), unescape(content)).otherwise(
                    text
                )
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.regexp_extract_all(formatted, F.lit("|".join([fallback, *patterns])), 0),
            parse_turn,
        )


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, f"(?s){re.escape(ESCAPE)}(.)", "$1")


def masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text covered by each loss span."""

    def extract_span(data: Column, span: Column) -> Column:
        start = span.byte_start.cast("int")
        length = (span.byte_end - span.byte_start).cast("int")
        return unescape(F.substring(data, start + 1, length).cast("string"))

    return let(
        formatted.cast("binary"),
        lambda data: F.transform(loss_spans, lambda span: extract_span(data, span)),
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as ``conv_id, part, n_turns, formatted, loss_spans``.

    ``loss_spans`` cover only the text of the template's loss roles, as end-exclusive code point and byte offsets. Each
    conversation produces one row with a null ``part``, unless it has more than ``turns_per_part`` turns. In that case
    it is split across tasks into parts of at most that many turns, regardless of turn numbering. Part numbers increase
    in turn order, but have gaps and may differ between runs. Use ``join_parts`` to concatenate the parts.

    Null texts and roles are treated as empty, and null ids form one conversation. Null turns sort last, ties are broken
    by role and text, and duplicate rows are kept as separate turns. Other columns are ignored. A turn is never split,
    so a task needs about 20 bytes of memory per byte of the longest part.
    """
    turns_df = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        *(
            F.make_valid_utf8(text_or_empty(F.col(name))).alias(name)
            for name in ("role", "text")
        ),
    )
    sort_keys = "conv_id", F.asc_nulls_last("turn"), "role", "text"
    long_ids = materialize(
        turns_df.groupBy(F.col("conv_id").alias("long_id"))
        .count()
        .filter(F.col("count") > turns_per_part)
    )
    long_ids, is_long = broadcast_if_small(long_ids, n_long := long_ids.count()), F.col(
        "conv_id"
    ).eqNullSafe(F.col("long_id"))

    def format_sorted(sorted_df: DataFrame) -> DataFrame:
        schema = f"conv_id long, part long, n_turns long, formatted string, loss_spans {_SPANS_TYPE}"
        return map_batches(
            sorted_df,
            lambda batches: map(
                partial(_format_turns, template), _rebatch_by_part(batches)
            ),
            schema,
        )

    # Make the nullability of ``part`` explicit in each branch, so the optimizer can prune one when filtering on it.
    null_part = F.lit(None).cast("long")
    unsplit_df = (
        turns_df.join(long_ids, is_long, "left_anti")
        .repartition("conv_id")
        .sortWithinPartitions(*sort_keys)
    )
    unsplit_df = format_sorted(unsplit_df.withColumn("part", null_part)).withColumn(
        "part", null_part
    )
    if not n_long:
        return unsplit_df
    part = F.expr(f"monotonically_increasing_id() div {turns_per_part}")
    split_df = format_sorted(
        turns_df.join(long_ids, is_long, "left_semi")
        .orderBy(*sort_keys)
        .withColumn("part", part)
    )
    return unsplit_df.union(split_df.withColumn("part", F.coalesce("part", F.lit(0))))


def join_parts(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Concatenate parts into one row per conversation, regardless of length. Only split conversations are shuffled."""
    unsplit_df, split_df = (
        formatted.filter(F.col("part").isNull() == is_unsplit)
        for is_unsplit in (True, False)
    )
    parts = F.sort_array(F.collect_list(F.struct("part", "formatted", "loss_spans")))

    def append_part(acc: Column, part: Column) -> Column:
        n_chars = F.length(acc.formatted)
        n_bytes = F.octet_length(acc.formatted)
        offsets = {
            "start": n_chars,
            "end": n_chars,
            "byte_start": n_bytes,
            "byte_end": n_bytes,
        }
        spans = F.transform(
            part.loss_spans,
            lambda span: F.struct(
                *((span[k] + v).alias(k) for k, v in offsets.items())
            ),
        )
        text = F.concat(acc.formatted, part.formatted)
        return F.struct(
            text.alias("formatted"), F.concat(acc.loss_spans, spans).alias("loss_spans")
        )

    initial = F.struct(F.lit(template.begin), F.array()).cast(
        f"struct<formatted string, loss_spans {_SPANS_TYPE}>"
    )
    n_turns = F.sum("n_turns").alias("n_turns")
    merged_df = split_df.groupBy("conv_id").agg(
        n_turns, F.aggregate(parts, initial, append_part).alias("all")
    )
    return unsplit_df.drop("part").unionByName(
        merged_df.select("conv_id", "n_turns", "all.*")
    )


def _part_runs(turns: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    keys = (turns["conv_id"], turns["part"])
    columns = (column for key in keys for column in (key.is_null(), key.fill_null(0)))
    return find_runs(*(column.to_numpy(zero_copy_only=False) for column in columns))


def _rebatch_by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted turns so that every batch ends on a conversation or part boundary."""
    pending: list[pa.RecordBatch] = []
    for chunk in iter_chunks(batches, "text", CHUNK_BYTES):
        boundary = _part_runs(chunk)[0][-1]
        if boundary or (
            pending
            and len(_part_runs(pa.concat_batches([pending[-1][-1:], chunk[:1]]))[0]) > 1
        ):
            yield pa.concat_batches([*pending, chunk[:boundary]])
            pending = []
        pending.append(chunk[boundary:])
    if pending:
        yield pa.concat_batches(pending)


def _format_turns(template: ChatTemplate, turns: pa.RecordBatch) -> Columns:
    """Render each turn as four segments: an optional begin marker, a header, the content and a footer."""
    part_starts, n_turns = _part_runs(turns)
    begin_flags = np.zeros(len(turns), np.intp)
    begin_flags[part_starts] = (
        turns["part"].take(part_starts).is_null().to_numpy(zero_copy_only=False)
    )
    roles = turns["role"].dictionary_encode()
    headers, footers = zip(*map(template.markers, roles.dictionary.to_pylist()))
    role_codes = roles.indices.to_numpy()
    segments = [
        (*from_binary(pa.array(["", template.begin])), begin_flags),
        (*from_binary(pa.array(headers)), role_codes),
        (*from_binary(template.escape(turns["text"])), np.arange(len(turns))),
        (*from_binary(pa.array(footers)), role_codes),
    ]
    offsets = row_offsets(
        np.column_stack([sizes[indices] for _, sizes, indices in segments]).ravel()
    )
    buffer = pa.allocate_buffer(offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for i, (source, sizes, indices) in enumerate(segments):
        lengths = sizes[indices]
        output[concat_ranges(offsets[i:-1:4], lengths)] = source[
            concat_ranges(row_offsets(sizes)[indices], lengths)
        ]

    is_loss_turn = pc.is_in(
        turns["role"], pa.array(template.loss_roles, pa.string())
    ).to_numpy(zero_copy_only=False)
    byte_pos = np.stack(
        [np.repeat(offsets[4 * part_starts], n_turns), offsets[2::4], offsets[3::4]]
    )[:, is_loss_turn]
    char_pos = code_points_before(output, byte_pos)
    spans = pa.StructArray.from_arrays(
        [*(char_pos[1:] - char_pos[0]), *(byte_pos[1:] - byte_pos[0])],
        ["start", "end", "byte_start", "byte_end"],
    )
    part_offsets = pa.py_buffer(offsets[4 * row_offsets(n_turns)])
    return {
        "conv_id": turns["conv_id"].take(part_starts),
        "part": turns["part"].take(part_starts),
        "n_turns": n_turns,
        "formatted": pa.Array.from_buffers(
            pa.large_string(), len(part_starts), [None, part_offsets, buffer]
        ),
        "loss_spans": to_list(spans, row_sums(is_loss_turn, n_turns)),
    }
