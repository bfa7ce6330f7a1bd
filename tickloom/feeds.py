"""Registry of the eight exchange feeds, shared by the JSON decoder, CSV reader and table loader."""

from dataclasses import dataclass
from typing import NamedTuple


class Field(NamedTuple):
    """A column's name, Spark type and JSON key in a frame's ``data`` (``k.x`` is a field of the nested candle)."""

    name: str
    type: str
    wire_key: str | None = None


@dataclass(frozen=True)
class Feed:
    """Schema and routing metadata for one exchange message type.

    ``stream_tag`` identifies the feed in a frame's stream name and ``logs`` lists its CSV log names. ``key`` is the
    unique key of a message (or of a price level, for depth). It starts with the symbol and a per-symbol sequence ID.
    """

    name: str
    stream_tag: str
    logs: tuple[str, ...]
    key: tuple[str, ...]
    payload: tuple[Field, ...]

    @property
    def id_column(self) -> str:
        return self.key[1]

    @property
    def fields(self) -> tuple[Field, ...]:
        return self.payload + RECEIVE_TIMESTAMP_FIELDS

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


SIDES = ("bid", "ask")

# Collector receive time, as epoch seconds and as a UTC string. These are the last columns of every feed table.
RECEIVE_TIMESTAMP_FIELDS = (Field("recv_unix", "double"), Field("recv_iso", "string"))

# Exchange message schemas: columns in CSV order, each with its JSON key.
_HEADER_FIELDS = (
    Field("event_type", "string", "e"),
    Field("event_time", "bigint", "E"),
    Field("symbol", "string", "s"),
)
_AGG_TRADE_FIELDS = (
    *_HEADER_FIELDS,
    Field("aggregate_trade_id", "bigint", "a"),
    Field("price", "double", "p"),
    Field("quantity", "double", "q"),
    Field("first_trade_id", "bigint", "f"),
    Field("last_trade_id", "bigint", "l"),
    Field("trade_time", "bigint", "T"),
    Field("is_the_buyer_the_market_maker", "boolean", "m"),
)
_TRADE_FIELDS = (
    *_HEADER_FIELDS,
    Field("trade_id", "bigint", "t"),
    Field("price", "double", "p"),
    Field("quantity", "double", "q"),
    Field("buyer_order_id", "bigint", "b"),
    Field("seller_order_id", "bigint", "a"),
    Field("trade_time", "bigint", "T"),
    Field("is_the_buyer_the_market_maker", "boolean", "m"),
)
_KLINE_FIELDS = (
    *_HEADER_FIELDS,
    Field("kline_start_time", "bigint", "k.t"),
    Field("kline_close_time", "bigint", "k.T"),
    Field("symbol2", "string", "k.s"),
    Field("kline_interval", "string", "k.i"),
    Field("first_trade_id", "bigint", "k.f"),
    Field("last_trade_id", "bigint", "k.L"),
    Field("open_price", "double", "k.o"),
    Field("close_price", "double", "k.c"),
    Field("high_price", "double", "k.h"),
    Field("low_price", "double", "k.l"),
    Field("base_asset_volume", "double", "k.v"),
    Field("number_of_trades", "bigint", "k.n"),
    Field("is_this_kline_closed", "boolean", "k.x"),
    Field("quote_asset_volume", "double", "k.q"),
    Field("taker_buy_base_asset_volume", "double", "k.V"),
    Field("taker_buy_quote_asset_volume", "double", "k.Q"),
)
_TICKER_FIELDS = (
    *_HEADER_FIELDS,
    Field("price_change", "double", "p"),
    Field("price_change_percent", "double", "P"),
    Field("weighted_average_price", "double", "w"),
    Field("prev_close_price", "double", "x"),
    Field("last_price", "double", "c"),
    Field("last_quantity", "double", "Q"),
    Field("best_bid_price", "double", "b"),
    Field("best_bid_quantity", "double", "B"),
    Field("best_ask_price", "double", "a"),
    Field("best_ask_quantity", "double", "A"),
    Field("open_price", "double", "o"),
    Field("high_price", "double", "h"),
    Field("low_price", "double", "l"),
    Field("total_traded_base_asset_volume", "double", "v"),
    Field("total_traded_quote_asset_volume", "double", "q"),
    Field("statistics_open_time", "bigint", "O"),
    Field("statistics_close_time", "bigint", "C"),
    Field("first_trade_id", "bigint", "F"),
    Field("last_trade_id", "bigint", "L"),
    Field("total_number_of_trades", "bigint", "n"),
)
_BOOK_TICKER_FIELDS = (
    Field("order_book_update_id", "bigint", "u"),
    Field("symbol", "string", "s"),
    Field("best_bid_price", "double", "b"),
    Field("best_bid_qty", "double", "B"),
    Field("best_ask_price", "double", "a"),
    Field("best_ask_qty", "double", "A"),
)
_DEPTH_FIELDS = (
    *_HEADER_FIELDS,
    Field("first_update_id", "bigint", "U"),
    Field("final_update_id", "bigint", "u"),
    Field("price", "double"),
    Field("qty", "double"),
    Field("side", "string"),
)
# JSON keys for the nested candle and for each side's list of [price, qty] levels in a depth frame.
CANDLE_KEY = "k"
LEVEL_KEYS = {"bid": "b", "ask": "a"}

AGG_TRADE = Feed(
    "agg_trade",
    "@aggTrade",
    ("aggTrade",),
    ("symbol", "aggregate_trade_id"),
    _AGG_TRADE_FIELDS,
)
TRADE = Feed("trade", "@trade", ("trade",), ("symbol", "trade_id"), _TRADE_FIELDS)
KLINES1 = Feed(
    "klines1", "@kline_1", ("kline1m",), ("symbol", "event_time"), _KLINE_FIELDS
)
KLINES3 = Feed(
    "klines3", "@kline_3", ("kline3m",), ("symbol", "event_time"), _KLINE_FIELDS
)
KLINES5 = Feed(
    "klines5", "@kline_5", ("kline5m",), ("symbol", "event_time"), _KLINE_FIELDS
)
TICKER = Feed(
    "ticker", "@ticker", ("ticker",), ("symbol", "event_time"), _TICKER_FIELDS
)
BOOK_TICKER = Feed(
    "book_ticker",
    "@bookTicker",
    ("bookTicker",),
    ("symbol", "order_book_update_id"),
    _BOOK_TICKER_FIELDS,
)
DEPTH = Feed(
    "depth",
    "@depth",
    ("events_bids", "events_asks"),
    ("symbol", "final_update_id", "price", "side"),
    _DEPTH_FIELDS,
)

# Order matters: a frame is routed to the first feed whose tag appears in its stream name.
FEEDS = (AGG_TRADE, TRADE, KLINES1, KLINES3, KLINES5, TICKER, BOOK_TICKER, DEPTH)
METRIC_FEEDS = (TRADE, BOOK_TICKER, DEPTH, TICKER)
KLINE_FEEDS = {1: KLINES1, 3: KLINES3, 5: KLINES5}
