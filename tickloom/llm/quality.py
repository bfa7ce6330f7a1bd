"""Filter documents by quality rules, and block hosts with a high failure rate."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import (
    WORD_PATTERN,
    let,
    skew_join,
    row_key,
    materialize,
    text_or_empty,
    exclude_documents,
)
from tickloom.runtime import temporary_snapshots

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
# The prior's weight, in documents, is estimated from the variance between hosts and clamped to this range.
MIN_PRIOR_WEIGHT, MAX_PRIOR_WEIGHT = 2.0, 10_000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Short or repetitive documents are rejected, and failing any rule counts against the host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (3.0, 10.0)
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def any_failed(self) -> Column:
        n_words, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        return (
            self.base_failed()
            | (F.col("n_symbols") > self.max_symbols_per_word * n_words)
            | (F.col("n_dup_lines") > self.max_duplicate_line_share * F.col("n_lines"))
            | ~F.col("word_chars").between(min_length * n_words, max_length * n_words)
        )


class BetaPrior(NamedTuple):
    """Beta prior on host failure rates, parameterized by its mean and weight (alpha + beta)."""

    mean: float
    weight: float

    @classmethod
    def fit(cls, hosts: DataFrame) -> "BetaPrior":
        """Fit a beta-binomial to ``host_failures`` out of ``host_docs`` by the method of moments."""
        docs = F.col("host_docs").cast("double")
        failures = F.col("host_failures").cast("double")
        n_hosts, total_docs, total_failures, squared_docs, squared_failures = hosts.agg(
            F.count("*"),
            F.sum(docs),
            F.sum(failures),
            F.sum(docs * docs),
            F.sum(failures * failures / docs),
        ).first()
        if not n_hosts:
            return cls(0.0, MAX_PRIOR_WEIGHT)
        mean = total_failures / total_docs
        sampling_var = mean * (1 - mean)
        excess_var = (
            squared_failures - total_docs * mean**2 - sampling_var * (n_hosts - 1)
        )
        max_excess_var = sampling_var * (
            total_docs - squared_docs / total_docs - (n_hosts - 1)
        )
        weight = (
            max_excess_var / excess_var - 1
            if excess_var > 0 and max_excess_var > 0
            else MAX_PRIOR_WEIGHT
        )
        return cls(mean, min(max(weight, MIN_PRIOR_WEIGHT), MAX_PRIOR_WEIGHT))

    def shrunk_rate(self) -> Column:
        return (F.col("host_failures") + self.mean * self.weight) / (
            F.col("host_docs") + self.weight
        )


def text_statistics(text: Column) -> Column:
    """Return a struct of ``n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words``.

    Only lines containing a word are counted. A word is repeated if it is part of a trigram that occurs more than once.
    """

    def build_stats(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_stats(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sorts packed (hash, start) values to find candidates, then verifies by text."""

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("window"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    hashed = F.transform(
        starts, lambda start: F.shiftleft(F.xxhash64(*ngram_at(start)), 32) + start
    )
    candidates = _keep_duplicates(hashed, lambda packed: F.shiftright(packed, 32))
    repeats = _keep_duplicates(
        F.transform(candidates, unpack_ngram), lambda candidate: candidate.window
    )
    positions = F.transform(
        repeats,
        lambda repeat: F.sequence(repeat.start, repeat.start + (REPEAT_WINDOW - 1)),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _keep_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The key must be the items' leading sort key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return let(F.sort_array(items), filter_duplicates)


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Return each document's ``text_statistics``, failure flags, host statistics, and ``kept``.

    Failures are counted per host. A beta prior fitted to all hosts shrinks each rate towards the global mean, so a few
    bad documents are not enough to block a host. A document is kept unless it fails the base rules or its
    ``host_failure_rate`` is too high.

    A null or empty text has no words and fails. A document with a null host is evaluated on its own and excluded from
    host statistics. Duplicate rows are each counted and evaluated. Long texts are measured in full, by sorting n-grams.
    """
    doc_id = docs[id_col].cast("long")
    text = text_or_empty(docs[text_col])
    host = docs[host_col].cast("string")
    doc_stats = docs.select(
        doc_id.alias("doc_id"),
        row_key(doc_id, text),
        F.unhex(F.md5(host)).alias("host"),
        F.inline(F.array(text_statistics(text))),
    )
    with temporary_snapshots() as keep:
        doc_stats = materialize(
            doc_stats.withColumns(
                {"base_failed": rules.base_failed(), "any_failed": rules.any_failed()}
            )
        )
        by_host = doc_stats.filter(F.col("host").isNotNull()).groupBy("host")
        hosts = materialize(
            by_host.agg(
                F.count("*").alias("host_docs"),
                F.count_if("any_failed").alias("host_failures"),
            )
        )
        hosts = hosts.withColumn(
            "host_failure_rate", BetaPrior.fit(hosts).shrunk_rate()
        )
        joined = skew_join(
            doc_stats, hosts, "host", F.col("row_key"), n_rows="host_docs"
        ).drop("host")
        blocked = F.coalesce(
            F.col("host_failure_rate") > rules.max_host_failure_rate, F.lit(False)
        )
        return keep(
            materialize(
                joined.withColumns(
                    {"host_blocked": blocked, "kept": ~F.col("base_failed") & ~blocked}
                )
            )
        )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Return the documents that ``evaluate_quality`` keeps, with all their columns."""
    return exclude_documents(
        docs,
        evaluate_quality(docs, rules, id_col, text_col, host_col).filter("NOT kept"),
        id_col,
        text_col,
    )
