SELECT key, size_bytes, 'metadata/' || split_part(key, '/', -1) AS target_key
FROM source_objects
WHERE starts_with(key, 'openaccess/metadata/cdm/avsp')
  AND list_extract(string_split(key, '/'), -2) = 'avsp'
  AND list_extract(string_split(key, '/'), -1) <> 'index.txt'
