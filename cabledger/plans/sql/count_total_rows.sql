SELECT file, file_number::INTEGER AS month, total_rows FROM file_audit
