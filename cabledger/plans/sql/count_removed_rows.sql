SELECT file, file_number::INTEGER AS month, rows_removed FROM file_audit
