WITH r AS MATERIALIZED (
  SELECT *, row_number() OVER () - 1 AS main_id FROM catalog_records
),
notes_s AS (
  SELECT main_id, content.freetext.identifier[1].content AS identifier, content.freetext.notes AS l, greatest(coalesce(len(content.freetext.notes), 0), 1) AS n
  FROM r
),
notes_o AS (SELECT *, sum(n) OVER (ORDER BY main_id) - n AS st FROM notes_s),
notes_e AS (SELECT notes_o.*, st + j AS slot, l[j + 1] AS el
             FROM notes_o, unnest(range(n)) AS t(j)),
phys_s AS (
  SELECT main_id, content.freetext.identifier[1].content AS identifier, content.freetext.physicalDescription AS l, greatest(coalesce(len(content.freetext.physicalDescription), 0), 1) AS n
  FROM r
),
phys_o AS (SELECT *, sum(n) OVER (ORDER BY main_id) - n AS st FROM phys_s),
phys_e AS (SELECT phys_o.*, st + j AS slot, l[j + 1] AS el
             FROM phys_o, unnest(range(n)) AS t(j)),
names_s AS (
  SELECT main_id, content.freetext.identifier[1].content AS identifier, content.freetext.name AS l, greatest(coalesce(len(content.freetext.name), 0), 1) AS n
  FROM r
),
names_o AS (SELECT *, sum(n) OVER (ORDER BY main_id) - n AS st FROM names_s),
names_e AS (SELECT names_o.*, st + j AS slot, l[j + 1] AS el
             FROM names_o, unnest(range(n)) AS t(j)),
media_s AS (
  SELECT main_id, id, content.descriptiveNonRepeating.online_media.media AS l, greatest(coalesce(len(content.descriptiveNonRepeating.online_media.media), 0), 1) AS n
  FROM r
),
media_o AS (SELECT *, sum(n) OVER (ORDER BY main_id) - n AS st FROM media_s),
media_e AS (SELECT media_o.*, st + j AS slot, l[j + 1] AS el
             FROM media_o, unnest(range(n)) AS t(j)),
ms AS (SELECT main_id, slot AS media_id, el AS m,
              greatest(coalesce(len(el.resources), 0), 1) AS rn FROM media_e),
mo AS (SELECT *, sum(rn) OVER (ORDER BY media_id) - rn AS rst FROM ms),
re AS (SELECT mo.*, rst + k AS resource_id, m.resources[k + 1] AS res
       FROM mo, unnest(range(rn)) AS t(k)),
t_main AS (SELECT id, unitCode AS unitcode, type, url, hash, docSignature AS docsignature,
                  "timestamp", lastTimeUpdated AS lasttimeupdated FROM r),
t_desc AS (SELECT content.freetext.identifier[1].content AS identifier, id,
                  coalesce(content.freetext.creditLine[1].content, ' ') AS credit_line,
                  content.freetext.dataSource[1].content AS data_source,
                  content.freetext.objectRights[1].content AS restriction_rights FROM r),
t_obj AS (SELECT slot AS obj_id, identifier, el.label AS object_description_type,
                 el.content AS object_description FROM notes_e
          WHERE identifier IS NOT NULL AND el.label IS NOT NULL AND el.content IS NOT NULL),
t_pd AS (SELECT slot AS pd_id, identifier, el.label AS description_type, el.content AS description
         FROM phys_e),
t_hist AS (SELECT slot AS history_id, identifier, el.label AS type, el.content AS description
           FROM names_e
           WHERE identifier IS NOT NULL AND el.label IS NOT NULL AND el.content IS NOT NULL),
t_media AS (SELECT slot AS media_id, id, el.type AS type, el.guid AS guid, el.idsId AS idsid,
                   el.thumbnail AS thumbnail, el.content AS content FROM media_e
            WHERE id IS NOT NULL AND el.type IS NOT NULL AND el.guid IS NOT NULL
              AND el.idsId IS NOT NULL AND el.thumbnail IS NOT NULL AND el.content IS NOT NULL),
t_res AS (SELECT resource_id, media_id, res.label AS label, res.width AS width,
                 res.height AS height, res.url AS url FROM re
          WHERE res.label IS NOT NULL AND res.width IS NOT NULL AND res.height IS NOT NULL
            AND res.url IS NOT NULL),
t_origin AS (SELECT id, content.indexedStructured.geoLocation[1].L2.type AS location_type,
                    content.indexedStructured.geoLocation[1].L2.content AS location FROM r
             WHERE id IS NOT NULL AND content.indexedStructured.geoLocation[1].L2.type IS NOT NULL
               AND content.indexedStructured.geoLocation[1].L2.content IS NOT NULL),
s_main_table AS MATERIALIZED (SELECT *, CASE WHEN id IS NULL OR id IN (SELECT id FROM t_main GROUP BY id HAVING count(*) > 1) THEN 'primary_key' WHEN unitcode IS NULL OR type IS NULL OR url IS NULL OR hash IS NULL OR docsignature IS NULL OR "timestamp" IS NULL OR lasttimeupdated IS NULL THEN 'not_null' END AS _reason FROM t_main),
l_main_table AS (SELECT * FROM s_main_table WHERE _reason IS NULL),
s_item_description AS MATERIALIZED (SELECT *, CASE WHEN identifier IS NULL OR identifier IN (SELECT identifier FROM t_desc GROUP BY identifier HAVING count(*) > 1) THEN 'primary_key' WHEN data_source IS NULL OR restriction_rights IS NULL THEN 'not_null' WHEN id IS NOT NULL AND id NOT IN (SELECT id FROM l_main_table) THEN 'foreign_key' END AS _reason FROM t_desc),
l_item_description AS (SELECT * FROM s_item_description WHERE _reason IS NULL),
s_obj_type AS MATERIALIZED (SELECT *, CASE WHEN obj_id IS NULL OR obj_id IN (SELECT obj_id FROM t_obj GROUP BY obj_id HAVING count(*) > 1) THEN 'primary_key' WHEN object_description IS NULL THEN 'not_null' WHEN identifier IS NOT NULL AND identifier NOT IN (SELECT identifier FROM l_item_description) THEN 'foreign_key' END AS _reason FROM t_obj),
l_obj_type AS (SELECT * FROM s_obj_type WHERE _reason IS NULL),
s_physical_description AS MATERIALIZED (SELECT *, CASE WHEN pd_id IS NULL OR pd_id IN (SELECT pd_id FROM t_pd GROUP BY pd_id HAVING count(*) > 1) THEN 'primary_key' WHEN description_type IS NULL OR description IS NULL THEN 'not_null' WHEN identifier IS NOT NULL AND identifier NOT IN (SELECT identifier FROM l_item_description) THEN 'foreign_key' END AS _reason FROM t_pd),
l_physical_description AS (SELECT * FROM s_physical_description WHERE _reason IS NULL),
s_history AS MATERIALIZED (SELECT *, CASE WHEN history_id IS NULL OR history_id IN (SELECT history_id FROM t_hist GROUP BY history_id HAVING count(*) > 1) THEN 'primary_key' WHEN type IS NULL OR description IS NULL THEN 'not_null' WHEN identifier IS NOT NULL AND identifier NOT IN (SELECT identifier FROM l_item_description) THEN 'foreign_key' END AS _reason FROM t_hist),
l_history AS (SELECT * FROM s_history WHERE _reason IS NULL),
s_media AS MATERIALIZED (SELECT *, CASE WHEN media_id IS NULL OR media_id IN (SELECT media_id FROM t_media GROUP BY media_id HAVING count(*) > 1) THEN 'primary_key' WHEN type IS NULL OR guid IS NULL OR idsid IS NULL OR thumbnail IS NULL OR content IS NULL THEN 'not_null' WHEN id IS NOT NULL AND id NOT IN (SELECT id FROM l_main_table) THEN 'foreign_key' END AS _reason FROM t_media),
l_media AS (SELECT * FROM s_media WHERE _reason IS NULL),
s_media_resource AS MATERIALIZED (SELECT *, CASE WHEN resource_id IS NULL OR resource_id IN (SELECT resource_id FROM t_res GROUP BY resource_id HAVING count(*) > 1) THEN 'primary_key' WHEN label IS NULL OR width IS NULL OR height IS NULL OR url IS NULL THEN 'not_null' WHEN media_id IS NOT NULL AND media_id NOT IN (SELECT media_id FROM l_media) THEN 'foreign_key' END AS _reason FROM t_res),
l_media_resource AS (SELECT * FROM s_media_resource WHERE _reason IS NULL),
s_origin AS MATERIALIZED (SELECT *, CASE WHEN location_type IS NULL OR location IS NULL THEN 'not_null' WHEN id IS NOT NULL AND id NOT IN (SELECT id FROM l_main_table) THEN 'foreign_key' END AS _reason FROM t_origin),
l_origin AS (SELECT * FROM s_origin WHERE _reason IS NULL)
SELECT 'main_table' AS table_name, CAST(id AS VARCHAR) AS key_value, _reason AS reason, count(*) AS "rows" FROM s_main_table WHERE _reason IS NOT NULL GROUP BY id, _reason
UNION ALL
SELECT 'item_description' AS table_name, CAST(identifier AS VARCHAR) AS key_value, _reason AS reason, count(*) AS "rows" FROM s_item_description WHERE _reason IS NOT NULL GROUP BY identifier, _reason
UNION ALL
SELECT 'obj_type' AS table_name, CAST(obj_id AS VARCHAR) AS key_value, _reason AS reason, count(*) AS "rows" FROM s_obj_type WHERE _reason IS NOT NULL GROUP BY obj_id, _reason
UNION ALL
SELECT 'physical_description' AS table_name, CAST(pd_id AS VARCHAR) AS key_value, _reason AS reason, count(*) AS "rows" FROM s_physical_description WHERE _reason IS NOT NULL GROUP BY pd_id, _reason
UNION ALL
SELECT 'history' AS table_name, CAST(history_id AS VARCHAR) AS key_value, _reason AS reason, count(*) AS "rows" FROM s_history WHERE _reason IS NOT NULL GROUP BY history_id, _reason
UNION ALL
SELECT 'media' AS table_name, CAST(media_id AS VARCHAR) AS key_value, _reason AS reason, count(*) AS "rows" FROM s_media WHERE _reason IS NOT NULL GROUP BY media_id, _reason
UNION ALL
SELECT 'media_resource' AS table_name, CAST(resource_id AS VARCHAR) AS key_value, _reason AS reason, count(*) AS "rows" FROM s_media_resource WHERE _reason IS NOT NULL GROUP BY resource_id, _reason
UNION ALL
SELECT 'origin' AS table_name, CAST(id AS VARCHAR) AS key_value, _reason AS reason, count(*) AS "rows" FROM s_origin WHERE _reason IS NOT NULL GROUP BY id, _reason
