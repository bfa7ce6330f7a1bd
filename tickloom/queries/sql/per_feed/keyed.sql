-- uses: arrived_{feed}
FROM arrived_{feed}
WHERE {has_key} AND {has_side}
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY recv_unix, recv_iso, {payload}) = 1
