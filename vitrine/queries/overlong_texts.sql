WITH r AS MATERIALIZED (
  SELECT *, row_number() OVER () - 1 AS main_id FROM catalog_records
),
phys_s AS (
  SELECT main_id, content.freetext.physicalDescription AS l, greatest(coalesce(len(content.freetext.physicalDescription), 0), 1) AS n
  FROM r
),
phys_o AS (SELECT *, sum(n) OVER (ORDER BY main_id) - n AS st FROM phys_s),
phys_e AS (SELECT phys_o.*, st + j AS slot, l[j + 1] AS el
             FROM phys_o, unnest(range(n)) AS t(j)),
notes_s AS (
  SELECT main_id, content.freetext.notes AS l, greatest(coalesce(len(content.freetext.notes), 0), 1) AS n
  FROM r
),
notes_o AS (SELECT *, sum(n) OVER (ORDER BY main_id) - n AS st FROM notes_s),
notes_e AS (SELECT notes_o.*, st + j AS slot, l[j + 1] AS el
             FROM notes_o, unnest(range(n)) AS t(j))
SELECT 'dim_physical_desc' AS table_name, slot AS row_id, main_id, CAST(length(el.content) AS INTEGER) AS chars
FROM phys_e WHERE el.label IS NOT NULL AND length(el.content) > 10000
UNION ALL
SELECT 'dim_notes', slot, main_id, CAST(length(el.content) AS INTEGER)
FROM notes_e WHERE el.label IS NOT NULL AND length(el.content) > 10000
