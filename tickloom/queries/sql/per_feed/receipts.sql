SELECT symbol, trunc(recv_unix * 1000)::BIGINT AS ts_ms FROM stage_{feed}
