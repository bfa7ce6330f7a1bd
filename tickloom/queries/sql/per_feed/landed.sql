-- uses: checked_lines_{feed}
SELECT file_id, line_no, {payload}, recv_unix, recv_iso
FROM checked_lines_{feed}
WHERE reason IS NULL OR reason = 'null_key'
