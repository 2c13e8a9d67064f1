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
)
SELECT * FROM prof
