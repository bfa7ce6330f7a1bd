-- uses: {messages}
SELECT
    {from_json},
    ((epoch_us(recv_ts) + 500) // 1000)::DOUBLE / 1000 AS recv_unix,
    strftime(make_timestamp(epoch_us(recv_ts)), '%Y-%m-%dT%H:%M:%S.%fZ') AS recv_iso
FROM {messages}
WHERE outcome = '{feed}'
