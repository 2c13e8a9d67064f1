WITH m AS (
  SELECT key, size_bytes, etag, 'metadata/' || list_extract(string_split(key, '/'), -1) AS target_key
  FROM source_objects
  WHERE starts_with(key, 'openaccess/metadata/cdm/avsp')
    AND list_extract(string_split(key, '/'), -2) = 'avsp'
    AND list_extract(string_split(key, '/'), -1) <> 'index.txt'
),
after AS (
  SELECT target_key AS key, size_bytes FROM m
  UNION ALL
  SELECT key, size_bytes FROM landing_objects WHERE key NOT IN (SELECT target_key FROM m)
)
SELECT key, size_bytes FROM after WHERE ends_with(key, '.txt')
