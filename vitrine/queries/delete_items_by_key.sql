WITH r AS MATERIALIZED (
  SELECT *, row_number() OVER () - 1 AS main_id FROM catalog_records
),
media_s AS (
  SELECT main_id, id, content.descriptiveNonRepeating.online_media.media AS l, greatest(coalesce(len(content.descriptiveNonRepeating.online_media.media), 0), 1) AS n
  FROM r
),
media_o AS (SELECT *, sum(n) OVER (ORDER BY main_id) - n AS st FROM media_s),
media_e AS (SELECT media_o.*, st + j AS slot, l[j + 1] AS el
             FROM media_o, unnest(range(n)) AS t(j)),
ms AS (SELECT main_id, id, slot AS media_id, el AS m,
              greatest(coalesce(len(el.resources), 0), 1) AS rn FROM media_e),
mo AS (SELECT *, sum(rn) OVER (ORDER BY media_id) - rn AS rst FROM ms),
re AS (SELECT mo.*, rst + k AS resource_id, m.resources[k + 1] AS res
       FROM mo, unnest(range(rn)) AS t(k)),
rend AS (
  SELECT resource_id, media_id, id, m.guid AS guid, m.idsId AS idsid, m.thumbnail AS thumbnail,
         m.content AS content, res.label AS label, res.width AS width, res.height AS height,
         res.url AS media_url
  FROM re
  WHERE id IS NOT NULL AND m.type IS NOT NULL AND m.guid IS NOT NULL AND m.idsId IS NOT NULL
    AND m.thumbnail IS NOT NULL AND m.content IS NOT NULL
    AND res.label IS NOT NULL AND res.width IS NOT NULL AND res.height IS NOT NULL
    AND res.url IS NOT NULL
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
rec AS (
  SELECT main_id, id, unitCode AS unitcode, type AS type_x, url, hash,
         docSignature AS docsignature, lastTimeUpdated AS lasttimeupdated,
         replace(title, '''', '') AS title, content.freetext.identifier[1].content AS identifier,
         replace(coalesce(content.freetext.creditLine[1].content, ' '), '''', '') AS credit_line,
         content.freetext.dataSource[1].content AS data_source,
         content.freetext.objectRights[1].content AS restriction_rights
  FROM r
),
firstrec AS (
  SELECT rec.* FROM rec
  JOIN (SELECT identifier, min(main_id) AS m FROM rec WHERE identifier IS NOT NULL
        GROUP BY identifier) f ON rec.main_id = f.m
),
ot AS (
  SELECT slot AS obj_id, identifier, el.label AS object_description_type FROM notes_e
  WHERE identifier IS NOT NULL AND el.label IS NOT NULL AND el.content IS NOT NULL
),
firstnote AS (
  SELECT ot.* FROM ot
  JOIN (SELECT identifier, min(obj_id) AS m FROM ot GROUP BY identifier) f ON ot.obj_id = f.m
),
pd AS (SELECT slot AS pd_id, identifier, el.label AS description_type FROM phys_e
       WHERE identifier IS NOT NULL),
hi AS (
  SELECT slot AS history_id, identifier, el.label AS type_y,
         replace(el.content, '''', '') AS description_y
  FROM names_e
  WHERE identifier IS NOT NULL AND el.label IS NOT NULL AND el.content IS NOT NULL
),
prof AS (
  SELECT fr.id, fr.unitcode, fr.type_x, fr.url, fr.hash, fr.docsignature, fr.lasttimeupdated,
         fr.title, fr.identifier, fr.credit_line, fr.data_source, fr.restriction_rights,
         fn.obj_id, fn.object_description_type, pd.pd_id, pd.description_type,
         hi.history_id, hi.type_y, hi.description_y
  FROM firstrec fr
  JOIN firstnote fn ON fn.identifier = fr.identifier
  JOIN pd ON pd.identifier = fr.identifier
  JOIN hi ON hi.identifier = fr.identifier
),
j AS (
  SELECT rend.resource_id, rend.guid, rend.idsid, rend.thumbnail, rend.content, rend.label,
         rend.width, rend.height, rend.media_url, prof.*
  FROM rend JOIN prof ON rend.id = prof.id
),
m1 AS (SELECT media_url, min(resource_id) AS v FROM j GROUP BY media_url),
j1 AS (SELECT j.* FROM j JOIN m1 ON j.media_url = m1.media_url AND j.resource_id = m1.v),
m2 AS (SELECT media_url, min(pd_id) AS v FROM j1 GROUP BY media_url),
j2 AS (SELECT j1.* FROM j1 JOIN m2 ON j1.media_url = m2.media_url AND j1.pd_id = m2.v),
m3 AS (SELECT media_url, min(history_id) AS v FROM j2 GROUP BY media_url),
items AS (
  SELECT guid, idsid, thumbnail, content, label, width, height, j2.media_url, id, title,
         unitcode, type_x, url, hash, docsignature, lasttimeupdated, identifier, credit_line,
         data_source, restriction_rights, obj_id, object_description_type, pd_id,
         description_type, history_id, type_y, description_y
  FROM j2 JOIN m3 ON j2.media_url = m3.media_url AND j2.history_id = m3.v
)
SELECT identifier, media_url, id FROM items i
WHERE NOT EXISTS (SELECT 1 FROM item_deletes d
                  WHERE d.identifier = i.identifier AND d.media_url = i.media_url)
