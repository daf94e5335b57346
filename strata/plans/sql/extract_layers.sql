-- Extract lines parsed as DuckDB common table expressions over extract_lines.
-- kind: file name part after the folder and before the first _yyyymmdd.
-- A data line (line_no > 1) is bad when its comma-separated field count is not
-- the kind's, or a non-empty field does not convert (integers, decimal(18,2),
-- yyyy-mm-dd dates) or exceeds its text length (50, product name 100).
-- A file with more than 10 bad lines is not accepted.
extract_files AS (
  SELECT file_name, line_no, line,
         regexp_extract(file_name, '^(?:.*/)?(.+?)_([0-9]{8})(?:[_.].*)?$', 1) AS kind,
         TRY_CAST(strptime(regexp_extract(file_name, '^(?:.*/)?(.+?)_([0-9]{8})(?:[_.].*)?$', 2), '%Y%m%d') AS DATE) AS file_date,
         string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM extract_lines
),
extract_verdicts AS (
  SELECT file_name, line_no, line, kind, f,
    CASE kind
      WHEN 'cust_info' THEN NOT (len(f) = 7 AND (nullif(f[1], '') IS NULL OR (regexp_full_match(nullif(f[1], ''), '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim(nullif(f[1], '')) AS BIGINT) IS NOT NULL)) AND (nullif(f[2], '') IS NULL OR length(nullif(f[2], '')) <= 50) AND (nullif(f[3], '') IS NULL OR length(nullif(f[3], '')) <= 50) AND (nullif(f[4], '') IS NULL OR length(nullif(f[4], '')) <= 50) AND (nullif(f[5], '') IS NULL OR length(nullif(f[5], '')) <= 50) AND (nullif(f[6], '') IS NULL OR length(nullif(f[6], '')) <= 50) AND (nullif(f[7], '') IS NULL OR (regexp_full_match(nullif(f[7], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(nullif(f[7], '') AS DATE) IS NOT NULL)))
      WHEN 'prd_info' THEN NOT (len(f) = 7 AND (nullif(f[1], '') IS NULL OR (regexp_full_match(nullif(f[1], ''), '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim(nullif(f[1], '')) AS BIGINT) IS NOT NULL)) AND (nullif(f[2], '') IS NULL OR length(nullif(f[2], '')) <= 50) AND (nullif(f[3], '') IS NULL OR length(nullif(f[3], '')) <= 100) AND (nullif(f[4], '') IS NULL OR (regexp_full_match(nullif(f[4], ''), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') AND TRY_CAST(trim(nullif(f[4], '')) AS DECIMAL(18,2)) IS NOT NULL)) AND (nullif(f[5], '') IS NULL OR length(nullif(f[5], '')) <= 50) AND (nullif(f[6], '') IS NULL OR (regexp_full_match(nullif(f[6], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(nullif(f[6], '') AS DATE) IS NOT NULL)) AND (nullif(f[7], '') IS NULL OR (regexp_full_match(nullif(f[7], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(nullif(f[7], '') AS DATE) IS NOT NULL)))
      WHEN 'sales_details' THEN NOT (len(f) = 9 AND (nullif(f[1], '') IS NULL OR length(nullif(f[1], '')) <= 50) AND (nullif(f[2], '') IS NULL OR length(nullif(f[2], '')) <= 50) AND (nullif(f[3], '') IS NULL OR (regexp_full_match(nullif(f[3], ''), '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim(nullif(f[3], '')) AS BIGINT) IS NOT NULL)) AND (nullif(f[4], '') IS NULL OR (regexp_full_match(nullif(f[4], ''), '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim(nullif(f[4], '')) AS INTEGER) IS NOT NULL)) AND (nullif(f[5], '') IS NULL OR (regexp_full_match(nullif(f[5], ''), '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim(nullif(f[5], '')) AS INTEGER) IS NOT NULL)) AND (nullif(f[6], '') IS NULL OR (regexp_full_match(nullif(f[6], ''), '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim(nullif(f[6], '')) AS INTEGER) IS NOT NULL)) AND (nullif(f[7], '') IS NULL OR (regexp_full_match(nullif(f[7], ''), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') AND TRY_CAST(trim(nullif(f[7], '')) AS DECIMAL(18,2)) IS NOT NULL)) AND (nullif(f[8], '') IS NULL OR (regexp_full_match(nullif(f[8], ''), '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim(nullif(f[8], '')) AS INTEGER) IS NOT NULL)) AND (nullif(f[9], '') IS NULL OR (regexp_full_match(nullif(f[9], ''), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') AND TRY_CAST(trim(nullif(f[9], '')) AS DECIMAL(18,2)) IS NOT NULL)))
      WHEN 'cust_az12' THEN NOT (len(f) = 3 AND (nullif(f[1], '') IS NULL OR length(nullif(f[1], '')) <= 50) AND (nullif(f[2], '') IS NULL OR (regexp_full_match(nullif(f[2], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(nullif(f[2], '') AS DATE) IS NOT NULL)) AND (nullif(f[3], '') IS NULL OR length(nullif(f[3], '')) <= 50))
      WHEN 'loc_a101' THEN NOT (len(f) = 2 AND (nullif(f[1], '') IS NULL OR length(nullif(f[1], '')) <= 50) AND (nullif(f[2], '') IS NULL OR length(nullif(f[2], '')) <= 50))
      WHEN 'px_cat_g1v2' THEN NOT (len(f) = 4 AND (nullif(f[1], '') IS NULL OR length(nullif(f[1], '')) <= 50) AND (nullif(f[2], '') IS NULL OR length(nullif(f[2], '')) <= 50) AND (nullif(f[3], '') IS NULL OR length(nullif(f[3], '')) <= 50) AND (nullif(f[4], '') IS NULL OR length(nullif(f[4], '')) <= 50))
      ELSE TRUE END AS bad
  FROM extract_files WHERE line_no > 1
),
extract_audit AS (
  SELECT a.file_name, a.kind, a.file_date, a.data_lines,
         coalesce(b.bad_lines, 0) AS bad_lines, coalesce(b.bad_lines, 0) <= 10 AS accepted
  FROM (SELECT file_name, min(kind) AS kind, min(file_date) AS file_date,
               count(*) FILTER (WHERE line_no > 1) AS data_lines
        FROM extract_files GROUP BY file_name) a
  LEFT JOIN (SELECT file_name, count(*) AS bad_lines FROM extract_verdicts WHERE bad GROUP BY file_name) b
         ON a.file_name = b.file_name
)
