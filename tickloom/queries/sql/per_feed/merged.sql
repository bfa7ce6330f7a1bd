-- uses: staged_{feed}, landed_{feed}
FROM staged_{feed}
UNION ALL
SELECT {payload}, recv_unix, recv_iso FROM landed_{feed} ANTI JOIN staged_{feed} USING ({key})
