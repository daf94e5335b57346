WITH loaded AS (
  SELECT v.file_name, a.file_date,
         CASE WHEN CAST(trim(nullif(v.f[4], '')) AS INTEGER) >= 10000101
              THEN CAST(try_strptime(CAST(CAST(trim(nullif(v.f[4], '')) AS INTEGER) AS VARCHAR), '%Y%m%d') AS DATE)
         END AS order_date
  FROM extract_verdicts v JOIN extract_audit a ON a.file_name = v.file_name
  WHERE v.kind = 'sales_details' AND NOT v.bad AND a.accepted)
SELECT file_name, file_date, count(*) AS lines,
       count(*) FILTER (WHERE datediff('day', order_date, file_date) > 14) AS late_lines,
       CAST(max(datediff('day', order_date, file_date)) AS INTEGER) AS max_days_late
FROM loaded GROUP BY file_name, file_date
