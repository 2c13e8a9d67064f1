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
dv AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ltu DESC NULLS LAST,
                                 file_key DESC, line_no DESC) AS rk
    FROM d WHERE id IS NOT NULL) WHERE rk = 1
),
r AS (SELECT id, hash, lastTimeUpdated AS ltu, row_number() OVER () - 1 AS main_id
      FROM catalog_records),
sv AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ltu DESC NULLS LAST, main_id DESC) AS rk
    FROM r WHERE id IS NOT NULL) WHERE rk = 1
)
SELECT dv.id,
       CASE WHEN sv.id IS NULL THEN 'new'
            WHEN dv.hash IS NOT DISTINCT FROM sv.hash THEN 'unchanged'
            WHEN sv.ltu IS NULL OR (dv.ltu IS NOT NULL AND dv.ltu >= sv.ltu) THEN 'newer'
            ELSE 'late' END AS change,
       sv.ltu AS snapshot_updated, dv.ltu AS delivery_updated
FROM dv LEFT JOIN sv ON sv.id = dv.id
