-- uses: log_records
SELECT
    *,
    CASE
        WHEN len(fields) <> {n_columns} THEN 'field_count'
        WHEN recv_unix IS NULL THEN 'bad_stamp'
        WHEN NOT {has_side} THEN 'bad_side'
        WHEN NOT ({has_key}) THEN 'null_key'
    END AS reason
FROM (SELECT *, {from_csv} FROM log_records WHERE log_name IN {logs})
