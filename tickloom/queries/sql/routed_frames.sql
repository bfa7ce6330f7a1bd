WITH objects AS (
    SELECT *, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value::JSON END END AS message
    FROM raw_frames
)
SELECT
    value,
    recv_ts,
    message -> '$.data' AS data,
    message ->> '$.stream' AS stream,
    CASE
        WHEN message IS NULL THEN 'not_json_object'
        WHEN json_type(message, '$.stream') IS DISTINCT FROM 'VARCHAR' THEN 'bad_envelope'
        WHEN json_type(message, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'bad_envelope'
        WHEN contains(stream, '@aggTrade') THEN 'agg_trade'
        WHEN contains(stream, '@trade') THEN 'trade'
        WHEN contains(stream, '@kline_1') THEN 'klines1'
        WHEN contains(stream, '@kline_3') THEN 'klines3'
        WHEN contains(stream, '@kline_5') THEN 'klines5'
        WHEN contains(stream, '@ticker') THEN 'ticker'
        WHEN contains(stream, '@bookTicker') THEN 'book_ticker'
        WHEN contains(stream, '@depth') THEN 'depth'
        ELSE 'unknown_stream'
    END AS outcome
FROM objects
