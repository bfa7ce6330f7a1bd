"""Direction labels that compare a minute's closing mid with the last quote within a horizon.

With the default anchor, ``bucket_start``, the horizon begins at the start of the minute, so the label describes a
move that has already happened by the minute's close. Only ``bucket_end`` gives a label suitable for prediction.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import MINUTE_MS, SECOND_MS
from tickloom.functions.market import direction_label, midpoint
from tickloom.operators.minutes import closing_columns, last_quote
from tickloom.operators.series import MINUTE_KEY

HORIZON_S = 30
BUCKET_START = "bucket_start"
BUCKET_END = "bucket_end"
ANCHOR_OFFSETS_MS = {BUCKET_START: 0, BUCKET_END: MINUTE_MS}

# Millisecond offsets from the start of a minute: start exclusive, end inclusive.
Span = tuple[int, int]


def label_name(horizon_s: int = HORIZON_S) -> str:
    return f"direction_next_{horizon_s}s"


def horizon_span(horizon_s: int, anchor: str) -> Span:
    if anchor not in ANCHOR_OFFSETS_MS:
        raise ValueError(
            f"The anchor must be one of {sorted(ANCHOR_OFFSETS_MS)}, not {anchor!r}."
        )
    if horizon_s <= 0:
        raise ValueError(f"The horizon must be positive, not {horizon_s}.")
    return ANCHOR_OFFSETS_MS[anchor], ANCHOR_OFFSETS_MS[anchor] + horizon_s * SECOND_MS


def last_quotes_within(quotes: DataFrame, spans: dict[str, Span]) -> DataFrame:
    """Return each minute's closing quote and a struct of the last quote in each named span (null if none).

    This implements a bounded as-of join with aggregations. A span's last quote is either a minute's closing quote
    or the last quote up to the span's end in its final minute. One aggregation over the quotes finds these
    candidates, which are then replicated to the few earlier minutes whose spans could include them.
    """
    fields = ("ts_ms", "order_book_update_id", "best_bid", "best_ask")
    offset_ms = F.col("ts_ms") - F.col("bucket_ms")
    span_end_aggs = [
        F.max(F.when(offset_ms <= end % MINUTE_MS, F.struct(*fields))).alias(name)
        for name, (_, end) in spans.items()
    ]
    minute_df = quotes.groupBy(*MINUTE_KEY).agg(last_quote(), *span_end_aggs)

    def pick_latest_candidate(name: str) -> Column:
        start, end = spans[name]
        candidates = F.col(name), F.struct(
            *(F.col("close")[field].alias(field) for field in fields)
        )
        in_span = (
            F.when((quote["ts_ms"] - F.col("bucket_ms")).between(start + 1, end), quote)
            for quote in candidates
        )
        return F.greatest(*in_span)

    lookahead_minutes = max(end for _, end in spans.values()) // MINUTE_MS
    if lookahead_minutes == 0:
        return minute_df.select(
            *MINUTE_KEY,
            *closing_columns(),
            *(pick_latest_candidate(name).alias(name) for name in spans),
        )
    return (
        minute_df.withColumn(
            "back",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(lookahead_minutes))),
        )
        .withColumn("bucket_ms", F.col("bucket_ms") - F.col("back") * MINUTE_MS)
        .groupBy(*MINUTE_KEY)
        .agg(
            F.max(F.when(F.col("back") == 0, F.col("close"))).alias("close"),
            *(F.max(pick_latest_candidate(name)).alias(name) for name in spans),
        )
        .filter(F.col("close").isNotNull())
        .select(*MINUTE_KEY, *closing_columns(), *spans)
    )


def _mid_of(quote_col: str) -> Column:
    return midpoint(F.col(quote_col)["best_bid"], F.col(quote_col)["best_ask"])


def horizon_mid(
    quotes: DataFrame, horizon_s: int = HORIZON_S, anchor: str = BUCKET_START
) -> DataFrame:
    """Return each minute's closing quote and ``horizon_mid``, the mid of the horizon's last quote, even if crossed."""
    minute_df = last_quotes_within(quotes, {"ahead": horizon_span(horizon_s, anchor)})
    return minute_df.withColumn("horizon_mid", _mid_of("ahead")).drop("ahead")


def is_labelled() -> Column:
    """Return a predicate that is true when both ``mid`` and ``horizon_mid`` are non-null."""
    return F.col("mid").isNotNull() & F.col("horizon_mid").isNotNull()


def direction_labels(
    quotes: DataFrame, horizon_s: int = HORIZON_S, anchor: str = BUCKET_START
) -> DataFrame:
    """Return the closing mid, horizon mid and direction label for each minute that has both mids."""
    return (
        horizon_mid(quotes, horizon_s, anchor)
        .filter(is_labelled())
        .select(
            *MINUTE_KEY,
            "mid",
            F.col("horizon_mid").alias(f"mid_plus_{horizon_s}s"),
            direction_label(F.col("horizon_mid"), F.col("mid")).alias(
                label_name(horizon_s)
            ),
        )
    )


def forward_labels(
    quotes: DataFrame, horizons_s: Sequence[int] = (10, 30, 60, 300)
) -> DataFrame:
    """Compute one label per minute and horizon in a single pass, measuring horizons from the end of the minute."""
    horizon_cols = {horizon: f"ahead_{horizon}" for horizon in horizons_s}
    minute_df = last_quotes_within(
        quotes,
        {
            name: horizon_span(horizon, BUCKET_END)
            for horizon, name in horizon_cols.items()
        },
    )
    horizon_structs = [
        F.struct(
            F.lit(horizon).alias("horizon_s"),
            F.col("mid"),
            _mid_of(name).alias("future_mid"),
            F.col(name)["ts_ms"].alias("future_ts_ms"),
        )
        for horizon, name in horizon_cols.items()
    ]
    return (
        minute_df.select(*MINUTE_KEY, F.inline(F.array(*horizon_structs)))
        .withColumn("direction", direction_label(F.col("future_mid"), F.col("mid")))
        .filter(F.col("direction").isNotNull())
    )


def next_minute_labels(minute_df: DataFrame) -> DataFrame:
    """Derive 30-second forward labels from default ``horizon_mid`` output, using the next minute's horizon mid."""
    next_minute_df = minute_df.select(
        "symbol",
        (F.col("bucket_ms") - MINUTE_MS).alias("bucket_ms"),
        F.col("horizon_mid").alias("future_mid"),
    )
    return (
        minute_df.select(*MINUTE_KEY, "mid")
        .join(next_minute_df, MINUTE_KEY)
        .withColumn("direction", direction_label(F.col("future_mid"), F.col("mid")))
        .filter(F.col("direction").isNotNull())
    )


def label_leakage(quotes: DataFrame, horizon_s: int = HORIZON_S) -> DataFrame:
    """Count minutes by symbol, default label, forward label and whether the close falls within the default horizon."""
    spans = {
        "behind": horizon_span(horizon_s, BUCKET_START),
        "ahead": horizon_span(horizon_s, BUCKET_END),
    }
    labels_df = last_quotes_within(quotes, spans).select(
        "symbol",
        (F.col("src_ts_ms") <= F.col("bucket_ms") + horizon_s * SECOND_MS).alias(
            "stale"
        ),
        direction_label(_mid_of("behind"), F.col("mid")).alias("default_label"),
        direction_label(_mid_of("ahead"), F.col("mid")).alias("forward_label"),
    )
    return (
        labels_df.dropna()
        .groupBy(*labels_df.columns)
        .agg(F.count("*").alias("n_minutes"))
    )
