SELECT id, content.indexedStructured.geoLocation[1].L2.type AS location_type,
       content.indexedStructured.geoLocation[1].L2.content AS location
FROM catalog_records
WHERE id IS NOT NULL
  AND content.indexedStructured.geoLocation[1].L2.type IS NOT NULL
  AND content.indexedStructured.geoLocation[1].L2.content IS NOT NULL
