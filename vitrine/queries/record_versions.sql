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
),
v AS (
  SELECT id, hash, min(ltu) AS valid_from, bool_or(s) AS in_snapshot, bool_or(NOT s) AS in_delivery
  FROM (SELECT id, hash, ltu, false AS s FROM d
        UNION ALL SELECT id, hash, lastTimeUpdated, true FROM catalog_records)
  WHERE id IS NOT NULL AND hash IS NOT NULL AND ltu IS NOT NULL GROUP BY id, hash
)
SELECT id, hash, row_number() OVER w AS version, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(valid_from) OVER w IS NULL AS current, in_snapshot, in_delivery
FROM v WINDOW w AS (PARTITION BY id ORDER BY valid_from, hash)
