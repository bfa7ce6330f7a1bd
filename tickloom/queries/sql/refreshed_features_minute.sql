-- uses: features_minute, merged_features_minute
SELECT merged.*, earlier.symbol IS NULL AS is_new
FROM merged_features_minute merged
LEFT JOIN features_minute earlier ON earlier.symbol = merged.symbol AND earlier.bucket_ms = merged.bucket_ms
