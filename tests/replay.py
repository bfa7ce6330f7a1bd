"""Row-by-row Python reference implementations of the queries, independent of the Spark plans and SQL definitions."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise
from types import SimpleNamespace

import pyarrow.parquet as pq

from tickloom.feeds import (
    AGG_TRADE,
    BOOK_TICKER,
    DEPTH,
    FEEDS,
    KLINE_FEEDS,
    KLINES1,
    TICKER,
    TRADE,
)

MINUTE_MS = 60_000


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def group_by_symbol(rows):
    return group_by(rows, lambda row: row.symbol)


def group_by_minute(rows):
    return group_by(rows, lambda row: (row.symbol, row.minute))


def to_utc_date(time_ms):
    return date(1970, 1, 1) + timedelta(milliseconds=time_ms)


def sign(value):
    return (value > 0) - (value < 0)


def staged(data_dir, feed):
    rows = []
    for record in pq.read_table(f"{data_dir}/stage_{feed.name}.parquet").to_pylist():
        record = {
            name: None if isinstance(v, float) and not math.isfinite(v) else v
            for name, v in record.items()
        }
        ts = int(record["recv_unix"] * 1000)
        key, payload = (
            tuple(record[name] for name in columns)
            for columns in (feed.key, feed.columns[:-2])
        )
        rows.append(
            SimpleNamespace(
                **record, ts=ts, minute=ts - ts % MINUTE_MS, key=key, payload=payload
            )
        )
    return rows


def read_deduplicated_rows(data_dir, feed):
    """Return the earliest received row for each non-null key, sorted by timestamp and then ID."""
    rows_by_key = group_by(
        (row for row in staged(data_dir, feed) if None not in row.key),
        lambda row: row.key,
    )
    earliest_rows = [
        min(
            rows,
            key=lambda row: (
                row.recv_unix,
                row.recv_iso,
                [(value is None, value) for value in row.payload],
            ),
        )
        for rows in rows_by_key.values()
    ]
    return sorted(earliest_rows, key=lambda row: (row.ts, row.key[1]))


def filter_positive(rows, *columns):
    return [
        row
        for row in rows
        if all((getattr(row, column) or 0) > 0 for column in columns)
    ]


def trades(data_dir):
    rows = filter_positive(read_deduplicated_rows(data_dir, TRADE), "price", "quantity")
    for row in rows:
        row.sign = {False: 1, True: -1, None: 0}[row.is_the_buyer_the_market_maker]
    return rows


def read_quotes(data_dir, crossed_too=True):
    rows = filter_positive(
        read_deduplicated_rows(data_dir, BOOK_TICKER),
        "best_bid_price",
        "best_ask_price",
    )
    for row in rows:
        row.bid, row.ask = row.best_bid_price, row.best_ask_price
        row.mid, row.crossed = (row.bid + row.ask) / 2, row.ask < row.bid
        row.spread_bp = 10_000 * (row.ask - row.bid) / row.mid
    return [row for row in rows if crossed_too or not row.crossed]


def get_closing_quotes(all_quotes):
    return {
        key: rows[-1]
        for key, rows in group_by_minute(all_quotes).items()
        if not rows[-1].crossed
    }


def get_last_in_window(rows, start_ms, end_ms):
    return next((row for row in reversed(rows) if start_ms < row.ts <= end_ms), None)


def read_candle_updates(data_dir, feed):
    """Group updates by candle, sorted by closed flag and then event time so the final version comes last."""
    updates = [
        row
        for row in read_deduplicated_rows(data_dir, feed)
        if row.kline_start_time is not None
    ]
    updates.sort(key=lambda row: (bool(row.is_this_kline_closed), row.event_time))
    return group_by(updates, lambda row: (row.symbol, row.kline_start_time))


def read_closed_candles(data_dir, feed):
    return {
        key: rows[-1]
        for key, rows in read_candle_updates(data_dir, feed).items()
        if rows[-1].is_this_kline_closed
    }


def get_ohlc(candle):
    return candle.open_price, candle.high_price, candle.low_price, candle.close_price


def first_matching_status(**predicates):
    return next(
        (status for status, predicate in predicates.items() if predicate()), "match"
    )


def redelivery_report(data_dir):
    for feed in FEEDS:
        for symbol, rows in group_by_symbol(
            row for row in staged(data_dir, feed) if None not in row.key
        ).items():
            key_groups = group_by(rows, lambda row: row.key).values()
            n_conflicting = sum(
                len({row.payload for row in group}) > 1 for group in key_groups
            )
            max_delay_ms = max(
                a.ts - b.ts for group in key_groups for a in group for b in group
            )
            yield feed.name, symbol, len(rows), len(key_groups), sum(
                len(group) > 1 for group in key_groups
            ), n_conflicting, max_delay_ms


def depth_sequence_gaps(data_dir):
    levels = staged(data_dir, DEPTH)
    valid_levels = (
        row
        for row in levels
        if None not in (row.symbol, row.first_update_id, row.final_update_id)
    )
    for symbol, rows in group_by_symbol(valid_levels).items():
        updates = group_by(rows, lambda row: row.final_update_id)
        for previous_id, final_id in pairwise(sorted(updates)):
            first_id = min(row.first_update_id for row in updates[final_id])
            if n_missing := first_id - previous_id - 1:
                kind = "gap" if n_missing > 0 else "overlap"
                yield symbol, final_id, first_id, previous_id, n_missing, kind, min(
                    row.ts for row in updates[final_id]
                )


def capture_sessions(data_dir):
    sessions = []
    for row in sorted(
        (row for feed in FEEDS for row in staged(data_dir, feed)),
        key=lambda row: row.ts,
    ):
        if not sessions or row.ts - sessions[-1][-1].ts >= 3000:
            sessions.append([])
        sessions[-1].append(row)
    for session_id, (previous_rows, rows) in enumerate(pairwise([None, *sessions]), 1):
        n_symbols = len({row.symbol for row in rows} - {None})
        yield session_id, rows[0].ts, rows[-1].ts, len(
            rows
        ), n_symbols, previous_rows and rows[0].ts - previous_rows[-1].ts


def minute_coverage(data_dir):
    levels = [
        row
        for row in filter_positive(read_deduplicated_rows(data_dir, DEPTH), "qty")
        if row.side in ("bid", "ask")
    ]
    tickers = filter_positive(read_deduplicated_rows(data_dir, TICKER), "last_price")
    trade_keys, quote_keys, ticker_keys, depth_keys = (
        set(group_by_minute(rows))
        for rows in (trades(data_dir), read_quotes(data_dir), tickers, levels)
    )
    early_quote_keys = set(
        group_by_minute(
            row for row in read_quotes(data_dir) if 0 < row.ts - row.minute <= 30_000
        )
    )
    metric_keys = trade_keys | quote_keys | ticker_keys
    key_sets = (
        trade_keys,
        quote_keys,
        ticker_keys,
        depth_keys,
        metric_keys,
        depth_keys - metric_keys,
        early_quote_keys & set(get_closing_quotes(read_quotes(data_dir))),
    )
    daily_counts = [
        Counter((symbol, to_utc_date(minute)) for symbol, minute in keys)
        for keys in key_sets
    ]
    for key in set().union(*daily_counts):
        yield *key, *(counts[key] for counts in daily_counts)


def final_candles(data_dir):
    for interval, feed in KLINE_FEEDS.items():
        for (symbol, start), (*superseded, final) in read_candle_updates(
            data_dir, feed
        ).items():
            totals = (
                final.base_asset_volume,
                final.quote_asset_volume,
                final.number_of_trades,
            )
            state = bool(final.is_this_kline_closed), len(superseded) + 1
            yield symbol, interval, start, final.event_time, *get_ohlc(
                final
            ), *totals, *state


def reconcile_candle_intervals(data_dir):
    def read_complete_candles(feed):
        closed_candles = read_closed_candles(data_dir, feed).items()
        values_by_key = {
            key: (*get_ohlc(row), row.base_asset_volume, row.number_of_trades)
            for key, row in closed_candles
        }
        return sorted(
            (*key, values)
            for key, values in values_by_key.items()
            if None not in values
        )

    minute_candles = read_complete_candles(KLINES1)
    for interval in (3, 5):
        for symbol, start, reported in read_complete_candles(KLINE_FEEDS[interval]):
            candles = [
                values
                for candle_symbol, minute, values in minute_candles
                if candle_symbol == symbol
                and start <= minute < start + interval * MINUTE_MS
            ]
            rollup, status = (None,) * 6, "incomplete"
            if candles:
                opens, highs, lows, closes, *_ = zip(
                    *[candle for candle in candles if candle[5] > 0] or candles
                )
                rollup = (
                    opens[0],
                    max(highs),
                    min(lows),
                    closes[-1],
                    *(sum(candle[i] for candle in candles) for i in (4, 5)),
                )
            if len(candles) == interval:
                is_match = (
                    rollup[:4] == reported[:4]
                    and math.isclose(rollup[4], reported[4])
                    and rollup[5] == reported[5]
                )
                status = "match" if is_match else "differs"
            yield symbol, interval, start, len(candles), *rollup, status


def reconcile_candles_with_trades(data_dir):
    trades_by_symbol = group_by_symbol(
        row for row in trades(data_dir) if row.trade_time is not None
    )
    for (symbol, start), candle in read_closed_candles(data_dir, KLINES1).items():
        quantities = [
            row.quantity
            for row in trades_by_symbol[symbol]
            if start <= row.trade_time < start + MINUTE_MS
        ]
        n_trades, volume = candle.number_of_trades, candle.base_asset_volume
        status = first_matching_status(
            unknown=lambda: None in (n_trades, volume),
            missing_trades=lambda: len(quantities) < n_trades,
            extra_trades=lambda: len(quantities) > n_trades,
            volume_differs=lambda: abs(sum(quantities) - volume) > 1e-9 * abs(volume),
        )
        yield symbol, start, n_trades, volume, len(quantities), sum(quantities), status


def reconcile_agg_trades(data_dir):
    trades_by_symbol = group_by_symbol(trades(data_dir))
    for agg_trade in read_deduplicated_rows(data_dir, AGG_TRADE):
        first_id, last_id = agg_trade.first_trade_id, agg_trade.last_trade_id
        if None not in (first_id, last_id) and first_id <= last_id:
            fills = [
                row
                for row in trades_by_symbol[agg_trade.symbol]
                if first_id <= row.trade_id <= last_id
            ]
            filled_quantity = sum(row.quantity for row in fills)
            status = first_matching_status(
                missing_trades=lambda: len(fills) <= last_id - first_id,
                unknown=lambda: None in (agg_trade.price, agg_trade.quantity),
                price_differs=lambda: any(
                    row.price != agg_trade.price for row in fills
                ),
                quantity_differs=lambda: abs(agg_trade.quantity - filled_quantity)
                > 1e-9 * filled_quantity,
            )
            yield *agg_trade.key, last_id - first_id + 1, len(
                fills
            ), filled_quantity, status


def reconcile_book_with_quotes(data_dir):
    levels = [
        row
        for row in filter_positive(read_deduplicated_rows(data_dir, DEPTH), "price")
        if row.side in ("bid", "ask")
    ]
    closing_quotes = get_closing_quotes(read_quotes(data_dir))
    books = defaultdict(dict)
    daily_checks = defaultdict(list)
    for (symbol, minute), rows in group_by_minute(
        row for row in levels if row.qty is not None and row.qty >= 0
    ).items():
        book = books[symbol]
        for update in group_by(
            rows, lambda row: (row.ts, row.final_update_id)
        ).values():
            for row in filter_positive(update, "qty"):
                side_sign = 1 if row.side == "bid" else -1
                for crossed_level in [
                    (side, price)
                    for side, price in book
                    if side != row.side and side_sign * (row.price - price) >= 0
                ]:
                    del book[crossed_level]
            book.update({(row.side, row.price): row.qty for row in update})
        bid, ask = (
            select_best(
                (
                    price
                    for (level_side, price), qty in book.items()
                    if qty and level_side == side
                ),
                default=None,
            )
            for side, select_best in (("bid", max), ("ask", min))
        )
        if (bid or ask) and (quote := closing_quotes.get((symbol, minute))):
            error_bp = (
                10_000 * abs((bid + ask) / 2 - quote.mid) / quote.mid
                if bid and ask
                else None
            )
            daily_checks[symbol, to_utc_date(minute)].append(
                ((bid, ask) == (quote.bid, quote.ask), error_bp)
            )
    for key, checks in daily_checks.items():
        errors = [error_bp for _, error_bp in checks if error_bp is not None]
        mean_error = statistics.fmean(errors) if errors else None
        yield *key, len(checks), sum(is_match for is_match, _ in checks), len(
            checks
        ) - len(errors), mean_error


def trade_bars(data_dir):
    for interval in (1, 3, 5, 60, 1440):
        bars = group_by(
            trades(data_dir),
            lambda row: (
                row.symbol,
                interval,
                row.ts - row.ts % (interval * MINUTE_MS),
            ),
        )
        for key, rows in bars.items():
            prices = [row.price for row in rows]
            quantities = [row.quantity for row in rows]
            totals = len(rows), sum(quantities), statistics.fmean(prices, quantities)
            yield *key, prices[0], max(prices), min(prices), prices[-1], *totals


def dense_minute_grid(data_dir):
    closing_quotes = get_closing_quotes(read_quotes(data_dir))
    for symbol, rows in group_by_symbol(closing_quotes.values()).items():
        mids, latest_quote = [], None
        for minute in range(rows[0].minute, rows[-1].minute + 1, MINUTE_MS):
            latest_quote = closing_quotes.get((symbol, minute), latest_quote)
            mids.append(latest_quote.mid)
            log_returns = (
                math.log(mids[-1] / mids[-1 - lag]) if len(mids) > lag else None
                for lag in (1, 5)
            )
            yield symbol, minute, latest_quote.mid, (
                minute - latest_quote.minute
            ) // MINUTE_MS, *log_returns


def time_weighted_spread(data_dir):
    segments_by_minute = defaultdict(list)
    for symbol, rows in group_by_symbol(
        read_quotes(data_dir, crossed_too=False)
    ).items():
        for quote, next_quote in pairwise(rows):
            for minute in range(quote.minute, next_quote.ts, MINUTE_MS):
                if duration_ms := min(next_quote.ts, minute + MINUTE_MS) - max(
                    quote.ts, minute
                ):
                    segments_by_minute[symbol, minute].append(
                        (duration_ms, quote.mid, quote.spread_bp)
                    )
    for key, segments in segments_by_minute.items():
        durations, mids, spreads = zip(*segments)
        yield *key, sum(durations), statistics.fmean(mids, durations), statistics.fmean(
            spreads, durations
        )


def daily_symbol_summary(data_dir):
    daily_trades, daily_quotes = (
        group_by(rows, lambda row: (to_utc_date(row.ts), row.symbol))
        for rows in (trades(data_dir), read_quotes(data_dir, False))
    )
    for key in {*daily_trades, *daily_quotes}:
        rows, spreads, totals = (
            daily_trades[key],
            [row.spread_bp for row in daily_quotes[key]],
            (None,) * 5,
        )
        if rows:
            prices = [row.price for row in rows]
            volume = sum(row.quantity for row in rows)
            buy_volume = sum(row.quantity for row in rows if row.sign == 1)
            totals = (
                volume,
                sum(row.price * row.quantity for row in rows),
                max(prices),
                min(prices),
                buy_volume / volume,
            )
        rank = 1 + sum(
            day == key[0] and len(other_rows) > len(rows)
            for (day, _), other_rows in daily_trades.items()
        )
        yield *key, len(rows), len(spreads), *totals, (
            statistics.median(spreads) if spreads else None
        ), rank


def trades_with_quotes(data_dir):
    quotes_by_symbol = group_by_symbol(read_quotes(data_dir))
    for row in trades(data_dir):
        quote_fields = (None,) * 5
        if quote := get_last_in_window(quotes_by_symbol[row.symbol], -math.inf, row.ts):
            effective_spread_bp = (
                None
                if quote.crossed
                else 20_000 * abs(row.price - quote.mid) / quote.mid
            )
            quote_fields = (
                quote.order_book_update_id,
                quote.bid,
                quote.ask,
                row.ts - quote.ts,
                effective_spread_bp,
            )
        yield *row.key, row.ts, row.price, row.quantity, *quote_fields


def trade_markouts(data_dir):
    quotes_by_symbol = group_by_symbol(read_quotes(data_dir, crossed_too=False))
    markouts = defaultdict(list)
    for row in trades(data_dir):
        if row.sign and (
            start_quote := get_last_in_window(
                quotes_by_symbol[row.symbol], -math.inf, row.ts
            )
        ):
            for horizon_s in (1, 30, 300):
                end_quote = get_last_in_window(
                    quotes_by_symbol[row.symbol], -math.inf, row.ts + 1000 * horizon_s
                )
                moves_bp = (
                    10_000 * row.sign * (price - start_quote.mid) / start_quote.mid
                    for price in (row.price, end_quote.mid)
                )
                markouts[row.symbol, horizon_s].append((row.quantity, *moves_bp))
    for key, rows in markouts.items():
        quantities, costs, impacts = zip(*rows)
        yield *key, len(rows), statistics.fmean(costs, quantities), statistics.fmean(
            impacts, quantities
        )


def order_flow_imbalance(data_dir):
    previous_quotes, changes = {}, defaultdict(list)
    for quote in read_quotes(data_dir, crossed_too=False):
        quantities = quote.best_bid_qty, quote.best_ask_qty
        if None in quantities or min(quantities) < 0:
            continue
        if previous := previous_quotes.get(quote.symbol):
            bid_flow = (quote.bid >= previous.bid) * quote.best_bid_qty - (
                quote.bid <= previous.bid
            ) * previous.best_bid_qty
            ask_flow = (quote.ask <= previous.ask) * quote.best_ask_qty - (
                quote.ask >= previous.ask
            ) * previous.best_ask_qty
            changes[quote.symbol, quote.minute].append(
                (bid_flow - ask_flow, sum(quantities) / 2)
            )
        previous_quotes[quote.symbol] = quote
    for key, rows in changes.items():
        flows, depths = zip(*rows)
        yield *key, len(rows), sum(flows), statistics.fmean(depths)


def flow_price_impact(data_dir):
    closing_quotes = get_closing_quotes(read_quotes(data_dir))
    trades_by_minute = group_by_minute(trades(data_dir))
    observations = defaultdict(list)
    for (symbol, minute), close in closing_quotes.items():
        if previous_close := closing_quotes.get((symbol, minute - MINUTE_MS)):
            signed_volume = sum(
                row.sign * row.quantity for row in trades_by_minute[symbol, minute]
            )
            observations[symbol].append(
                (signed_volume, 10_000 * math.log(close.mid / previous_close.mid))
            )
    for symbol, rows in observations.items():
        if len(rows) >= 5:
            x, y = zip(*rows)
            has_variance = len(set(x)) > 1 and len(set(y)) > 1
            fit = (
                (*statistics.linear_regression(x, y), statistics.correlation(x, y) ** 2)
                if has_variance
                else (None,) * 3
            )
            yield symbol, len(rows), *fit


def forward_labels(data_dir):
    quotes_by_symbol = group_by_symbol(read_quotes(data_dir))
    for (symbol, minute), close in get_closing_quotes(read_quotes(data_dir)).items():
        for horizon_s in (10, 30, 60, 300):
            if future_quote := get_last_in_window(
                quotes_by_symbol[symbol],
                minute + MINUTE_MS,
                minute + MINUTE_MS + 1000 * horizon_s,
            ):
                yield symbol, minute, horizon_s, close.mid, future_quote.mid, future_quote.ts, sign(
                    future_quote.mid - close.mid
                )


def label_leakage_audit(data_dir):
    quotes_by_symbol = group_by_symbol(read_quotes(data_dir))
    counts = Counter()
    for (symbol, minute), close in get_closing_quotes(read_quotes(data_dir)).items():
        early_quote, future_quote = (
            get_last_in_window(quotes_by_symbol[symbol], start, start + 30_000)
            for start in (minute, minute + MINUTE_MS)
        )
        if early_quote and future_quote:
            counts[
                symbol,
                close.ts <= minute + 30_000,
                sign(early_quote.mid - close.mid),
                sign(future_quote.mid - close.mid),
            ] += 1
    return [(*key, count) for key, count in counts.items()]


REPLAYS = {
    replay.__name__: replay
    for replay in (
        redelivery_report,
        depth_sequence_gaps,
        capture_sessions,
        minute_coverage,
        final_candles,
        reconcile_candle_intervals,
        reconcile_candles_with_trades,
        reconcile_agg_trades,
        reconcile_book_with_quotes,
        trade_bars,
        dense_minute_grid,
        time_weighted_spread,
        daily_symbol_summary,
        trades_with_quotes,
        trade_markouts,
        order_flow_imbalance,
        flow_price_impact,
        forward_labels,
        label_leakage_audit,
    )
}
