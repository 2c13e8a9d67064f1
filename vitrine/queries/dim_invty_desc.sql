WITH r AS MATERIALIZED (
  SELECT *, row_number() OVER () - 1 AS main_id FROM catalog_records
)
SELECT main_id AS invty_desc_id, main_id, title,
       content.indexedStructured.object_type[1] AS object_type,
       content.indexedStructured.place[1] AS place,
       content.indexedStructured.usage_flag[1] AS usage_flag
FROM r
WHERE title IS NOT NULL AND content.indexedStructured.object_type[1] IS NOT NULL
  AND content.indexedStructured.place[1] IS NOT NULL
  AND content.indexedStructured.usage_flag[1] IS NOT NULL
