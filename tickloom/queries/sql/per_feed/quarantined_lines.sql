-- uses: checked_lines_{feed}
SELECT file_id, line_no, log_name, reason, line_text FROM checked_lines_{feed} WHERE reason IS NOT NULL
