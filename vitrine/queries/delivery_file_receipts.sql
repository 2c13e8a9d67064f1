WITH l AS (
  SELECT file_key, line_no, line,
         trim(regexp_replace(line, '^' || chr(65279), ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS t
  FROM record_lines WHERE ends_with(file_key, '.txt')
),
k AS (
  SELECT *, CASE WHEN t = '' THEN 'blank'
                 WHEN json_valid(t) AND json_type(t::JSON) = 'OBJECT' THEN 'record'
                 ELSE 'malformed' END AS kind
  FROM l
)
SELECT file_key, count(*) AS lines, count(*) FILTER (WHERE kind = 'record') AS records,
       count(*) FILTER (WHERE kind = 'malformed') AS malformed,
       count(*) FILTER (WHERE kind = 'blank') AS blank
FROM k GROUP BY file_key
