-- uses: labelled_minutes
SELECT symbol, bucket_ms, mid, future_mid AS mid_plus_30s, direction AS direction_next_30s FROM labelled_minutes
