SELECT file_name, kind, file_date, data_lines, bad_lines, accepted FROM extract_audit
