-- uses: forward_labelled_minutes
SELECT symbol, bucket_ms, mid, future_mid, direction FROM forward_labelled_minutes
