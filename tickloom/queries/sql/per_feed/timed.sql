-- uses: keyed_{feed}
SELECT *, trunc(recv_unix * 1000)::BIGINT AS ts_ms, ts_ms // 60000 * 60000 AS bucket_ms FROM keyed_{feed}
