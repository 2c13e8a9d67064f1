WITH r AS MATERIALIZED (
  SELECT *, row_number() OVER () - 1 AS main_id FROM catalog_records
),
media_s AS (
  SELECT main_id, content.descriptiveNonRepeating.online_media.media AS l, greatest(coalesce(len(content.descriptiveNonRepeating.online_media.media), 0), 1) AS n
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
d_media AS (SELECT main_id, slot AS media_id FROM media_e
            WHERE el.thumbnail IS NOT NULL AND el.idsId IS NOT NULL AND el.guid IS NOT NULL
              AND el.type IS NOT NULL),
d_res AS (SELECT main_id, resource_id AS resources_id FROM re
          WHERE m.thumbnail IS NOT NULL AND m.idsId IS NOT NULL AND m.guid IS NOT NULL
            AND m.type IS NOT NULL AND res.width IS NOT NULL AND res.height IS NOT NULL
            AND res.label IS NOT NULL AND res.url IS NOT NULL AND res.dimensions IS NOT NULL),
phys_s AS (
  SELECT main_id, content.freetext.physicalDescription AS l, greatest(coalesce(len(content.freetext.physicalDescription), 0), 1) AS n
  FROM r
),
phys_o AS (SELECT *, sum(n) OVER (ORDER BY main_id) - n AS st FROM phys_s),
phys_e AS (SELECT phys_o.*, st + j AS slot, l[j + 1] AS el
             FROM phys_o, unnest(range(n)) AS t(j)),
d_phys AS (SELECT main_id, slot AS phys_desc_id FROM phys_e
              WHERE el.label IS NOT NULL AND el.content IS NOT NULL),
mfg_s AS (
  SELECT main_id, content.freetext.name AS l, greatest(coalesce(len(content.freetext.name), 0), 1) AS n
  FROM r
),
mfg_o AS (SELECT *, sum(n) OVER (ORDER BY main_id) - n AS st FROM mfg_s),
mfg_e AS (SELECT mfg_o.*, st + j AS slot, l[j + 1] AS el
             FROM mfg_o, unnest(range(n)) AS t(j)),
d_mfg AS (SELECT main_id, slot AS manufacturer_id FROM mfg_e
              WHERE el.label IS NOT NULL AND el.content IS NOT NULL),
sn_s AS (
  SELECT main_id, content.freetext.setName AS l, greatest(coalesce(len(content.freetext.setName), 0), 1) AS n
  FROM r
),
sn_o AS (SELECT *, sum(n) OVER (ORDER BY main_id) - n AS st FROM sn_s),
sn_e AS (SELECT sn_o.*, st + j AS slot, l[j + 1] AS el
             FROM sn_o, unnest(range(n)) AS t(j)),
d_sn AS (SELECT main_id, slot AS setname_id FROM sn_e
              WHERE el.label IS NOT NULL AND el.content IS NOT NULL),
cl_s AS (
  SELECT main_id, content.freetext.creditLine AS l, greatest(coalesce(len(content.freetext.creditLine), 0), 1) AS n
  FROM r
),
cl_o AS (SELECT *, sum(n) OVER (ORDER BY main_id) - n AS st FROM cl_s),
cl_e AS (SELECT cl_o.*, st + j AS slot, l[j + 1] AS el
             FROM cl_o, unnest(range(n)) AS t(j)),
d_cl AS (SELECT main_id, slot AS creditline_id FROM cl_e
              WHERE el.label IS NOT NULL AND el.content IS NOT NULL),
nt_s AS (
  SELECT main_id, content.freetext.notes AS l, greatest(coalesce(len(content.freetext.notes), 0), 1) AS n
  FROM r
),
nt_o AS (SELECT *, sum(n) OVER (ORDER BY main_id) - n AS st FROM nt_s),
nt_e AS (SELECT nt_o.*, st + j AS slot, l[j + 1] AS el
             FROM nt_o, unnest(range(n)) AS t(j)),
d_nt AS (SELECT main_id, slot AS notes_id FROM nt_e
              WHERE el.label IS NOT NULL AND el.content IS NOT NULL),
d_inv AS (SELECT main_id, main_id AS invty_desc_id FROM r
          WHERE title IS NOT NULL AND content.indexedStructured.object_type[1] IS NOT NULL
            AND content.indexedStructured.place[1] IS NOT NULL
            AND content.indexedStructured.usage_flag[1] IS NOT NULL)
SELECT r.id, r.main_id, r.url, r.hash, r.docSignature AS docsignature,
       CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(r."timestamp") AS TIMESTAMP) AS "timestamp",
       CAST(r.lastTimeUpdated AS DOUBLE) AS lasttimeupdated, r.title,
       d_media.media_id, d_res.resources_id, d_phys.phys_desc_id, d_mfg.manufacturer_id,
       d_sn.setname_id, d_cl.creditline_id, d_nt.notes_id, d_inv.invty_desc_id
FROM r
JOIN d_media USING (main_id) JOIN d_res USING (main_id) JOIN d_phys USING (main_id)
JOIN d_mfg USING (main_id) JOIN d_sn USING (main_id) JOIN d_cl USING (main_id)
JOIN d_nt USING (main_id) JOIN d_inv USING (main_id)
