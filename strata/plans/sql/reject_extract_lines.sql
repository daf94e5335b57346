SELECT v.file_name, v.line_no, v.line, NOT a.accepted AS file_failed
FROM extract_verdicts v JOIN extract_audit a ON a.file_name = v.file_name
WHERE v.bad
