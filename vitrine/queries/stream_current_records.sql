WITH l AS (
  SELECT file_key, line_no,
         trim(regexp_replace(line, '^' || chr(65279), ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS t
  FROM record_lines WHERE ends_with(file_key, '.txt')
),
d AS (
  SELECT file_key, line_no, json_extract_string(t, '$.id') AS id,
         json_extract_string(t, '$.hash') AS hash,
         TRY_CAST(json_extract_string(t, '$.lastTimeUpdated') AS BIGINT) AS ltu
  FROM l
  WHERE t <> '' AND json_valid(t) AND json_type(t::JSON) = 'OBJECT'
)
SELECT id, first(hash ORDER BY ltu DESC NULLS LAST, file_key DESC, line_no DESC) AS hash, max(ltu) AS lasttimeupdated,
       first(file_key ORDER BY ltu DESC NULLS LAST, file_key DESC, line_no DESC) AS file_key,
       first(line_no ORDER BY ltu DESC NULLS LAST, file_key DESC, line_no DESC) AS line_no, count(*) AS deliveries
FROM d WHERE id IS NOT NULL GROUP BY id
