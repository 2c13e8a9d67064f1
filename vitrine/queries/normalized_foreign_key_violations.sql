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
               AND content.indexedStructured.geoLocation[1].L2.content IS NOT NULL)
SELECT 'item_description' AS child_table, 'id' AS fk_column, CAST(id AS VARCHAR) AS fk_value, count(*) AS "rows" FROM t_desc WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM t_main WHERE id IS NOT NULL) GROUP BY id
UNION ALL
SELECT 'obj_type' AS child_table, 'identifier' AS fk_column, CAST(identifier AS VARCHAR) AS fk_value, count(*) AS "rows" FROM t_obj WHERE identifier IS NOT NULL AND identifier NOT IN (SELECT identifier FROM t_desc WHERE identifier IS NOT NULL) GROUP BY identifier
UNION ALL
SELECT 'physical_description' AS child_table, 'identifier' AS fk_column, CAST(identifier AS VARCHAR) AS fk_value, count(*) AS "rows" FROM t_pd WHERE identifier IS NOT NULL AND identifier NOT IN (SELECT identifier FROM t_desc WHERE identifier IS NOT NULL) GROUP BY identifier
UNION ALL
SELECT 'history' AS child_table, 'identifier' AS fk_column, CAST(identifier AS VARCHAR) AS fk_value, count(*) AS "rows" FROM t_hist WHERE identifier IS NOT NULL AND identifier NOT IN (SELECT identifier FROM t_desc WHERE identifier IS NOT NULL) GROUP BY identifier
UNION ALL
SELECT 'media' AS child_table, 'id' AS fk_column, CAST(id AS VARCHAR) AS fk_value, count(*) AS "rows" FROM t_media WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM t_main WHERE id IS NOT NULL) GROUP BY id
UNION ALL
SELECT 'media_resource' AS child_table, 'media_id' AS fk_column, CAST(media_id AS VARCHAR) AS fk_value, count(*) AS "rows" FROM t_res WHERE media_id IS NOT NULL AND media_id NOT IN (SELECT media_id FROM t_media WHERE media_id IS NOT NULL) GROUP BY media_id
UNION ALL
SELECT 'origin' AS child_table, 'id' AS fk_column, CAST(id AS VARCHAR) AS fk_value, count(*) AS "rows" FROM t_origin WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM t_main WHERE id IS NOT NULL) GROUP BY id
