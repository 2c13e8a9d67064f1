SELECT 'main_table' AS table_name,
  (SELECT count(*) FROM (
    SELECT id, unitCode AS unitcode, type, url, hash, docSignature AS docsignature,
           CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds("timestamp") AS TIMESTAMP) AS "timestamp",
           lastTimeUpdated AS lasttimeupdated
    FROM catalog_records
  )) AS "rows",
  CAST(8 AS INTEGER) AS columns
UNION ALL
SELECT 'item_description' AS table_name,
  (SELECT count(*) FROM (
    SELECT content.freetext.identifier[1].content AS identifier, id,
           coalesce(content.freetext.creditLine[1].content, ' ') AS credit_line,
           content.freetext.dataSource[1].content AS data_source,
           content.freetext.objectRights[1].content AS restriction_rights
    FROM catalog_records
  )) AS "rows",
  CAST(5 AS INTEGER) AS columns
UNION ALL
SELECT 'obj_type' AS table_name,
  (SELECT count(*) FROM (
    WITH r AS MATERIALIZED (
      SELECT *, row_number() OVER () - 1 AS main_id FROM catalog_records
    ),
    s AS (
      SELECT main_id, r.content.freetext.identifier[1].content AS identifier, r.content.freetext.notes AS l,
             greatest(coalesce(len(r.content.freetext.notes), 0), 1) AS n
      FROM r
    ),
    o AS (SELECT *, sum(n) OVER (ORDER BY main_id) - n AS st FROM s),
    e AS (SELECT o.*, st + j AS slot, l[j + 1] AS el FROM o, unnest(range(n)) AS t(j))
    SELECT slot AS obj_id, identifier, el.label AS object_description_type, el.content AS object_description
    FROM e
    WHERE identifier IS NOT NULL AND el.label IS NOT NULL AND el.content IS NOT NULL
  )) AS "rows",
  CAST(4 AS INTEGER) AS columns
UNION ALL
SELECT 'physical_description' AS table_name,
  (SELECT count(*) FROM (
    WITH r AS MATERIALIZED (
      SELECT *, row_number() OVER () - 1 AS main_id FROM catalog_records
    ),
    s AS (
      SELECT main_id, r.content.freetext.identifier[1].content AS identifier, r.content.freetext.physicalDescription AS l,
             greatest(coalesce(len(r.content.freetext.physicalDescription), 0), 1) AS n
      FROM r
    ),
    o AS (SELECT *, sum(n) OVER (ORDER BY main_id) - n AS st FROM s),
    e AS (SELECT o.*, st + j AS slot, l[j + 1] AS el FROM o, unnest(range(n)) AS t(j))
    SELECT slot AS pd_id, identifier, el.label AS description_type, el.content AS description
    FROM e
  )) AS "rows",
  CAST(4 AS INTEGER) AS columns
UNION ALL
SELECT 'history' AS table_name,
  (SELECT count(*) FROM (
    WITH r AS MATERIALIZED (
      SELECT *, row_number() OVER () - 1 AS main_id FROM catalog_records
    ),
    s AS (
      SELECT main_id, r.content.freetext.identifier[1].content AS identifier, r.content.freetext.name AS l,
             greatest(coalesce(len(r.content.freetext.name), 0), 1) AS n
      FROM r
    ),
    o AS (SELECT *, sum(n) OVER (ORDER BY main_id) - n AS st FROM s),
    e AS (SELECT o.*, st + j AS slot, l[j + 1] AS el FROM o, unnest(range(n)) AS t(j))
    SELECT slot AS history_id, identifier, el.label AS "type", el.content AS description
    FROM e
    WHERE identifier IS NOT NULL AND el.label IS NOT NULL AND el.content IS NOT NULL
  )) AS "rows",
  CAST(4 AS INTEGER) AS columns
UNION ALL
SELECT 'media' AS table_name,
  (SELECT count(*) FROM (
    WITH r AS MATERIALIZED (
      SELECT *, row_number() OVER () - 1 AS main_id FROM catalog_records
    ),
    s AS (
      SELECT main_id, r.id, r.content.descriptiveNonRepeating.online_media.media AS l,
             greatest(coalesce(len(r.content.descriptiveNonRepeating.online_media.media), 0), 1) AS n
      FROM r
    ),
    o AS (SELECT *, sum(n) OVER (ORDER BY main_id) - n AS st FROM s),
    e AS (SELECT o.*, st + j AS slot, l[j + 1] AS el FROM o, unnest(range(n)) AS t(j))
    SELECT slot AS media_id, id, el.type AS "type", el.guid AS guid, el.idsId AS idsid,
           el.thumbnail AS thumbnail, el.content AS content
    FROM e
    WHERE id IS NOT NULL AND el.type IS NOT NULL AND el.guid IS NOT NULL AND el.idsId IS NOT NULL
      AND el.thumbnail IS NOT NULL AND el.content IS NOT NULL
  )) AS "rows",
  CAST(7 AS INTEGER) AS columns
UNION ALL
SELECT 'media_resource' AS table_name,
  (SELECT count(*) FROM (
    WITH r AS MATERIALIZED (
      SELECT *, row_number() OVER () - 1 AS main_id FROM catalog_records
    ),
    s AS (
      SELECT main_id, r.content.descriptiveNonRepeating.online_media.media AS l,
             greatest(coalesce(len(r.content.descriptiveNonRepeating.online_media.media), 0), 1) AS n
      FROM r
    ),
    o AS (SELECT *, sum(n) OVER (ORDER BY main_id) - n AS st FROM s),
    e AS (SELECT o.*, st + j AS slot, l[j + 1] AS el FROM o, unnest(range(n)) AS t(j)),
    ms AS (
      SELECT main_id, slot AS media_id, el AS m,
             greatest(coalesce(len(el.resources), 0), 1) AS rn
      FROM e
    ),
    mo AS (SELECT *, sum(rn) OVER (ORDER BY media_id) - rn AS rst FROM ms),
    re AS (SELECT mo.*, rst + k AS resource_id, m.resources[k + 1] AS res
           FROM mo, unnest(range(rn)) AS t(k))
    SELECT resource_id, media_id, res.label AS label, res.width AS width, res.height AS height,
           res.url AS url
    FROM re
    WHERE res.label IS NOT NULL AND res.width IS NOT NULL AND res.height IS NOT NULL
      AND res.url IS NOT NULL
  )) AS "rows",
  CAST(6 AS INTEGER) AS columns
UNION ALL
SELECT 'origin' AS table_name,
  (SELECT count(*) FROM (
    SELECT id, content.indexedStructured.geoLocation[1].L2.type AS location_type,
           content.indexedStructured.geoLocation[1].L2.content AS location
    FROM catalog_records
    WHERE id IS NOT NULL
      AND content.indexedStructured.geoLocation[1].L2.type IS NOT NULL
      AND content.indexedStructured.geoLocation[1].L2.content IS NOT NULL
  )) AS "rows",
  CAST(3 AS INTEGER) AS columns
UNION ALL
SELECT 'dim_media' AS table_name,
  (SELECT count(*) FROM (
    WITH r AS MATERIALIZED (
      SELECT *, row_number() OVER () - 1 AS main_id FROM catalog_records
    ),
    s AS (
      SELECT main_id, r.content.descriptiveNonRepeating.online_media.media AS l,
             greatest(coalesce(len(r.content.descriptiveNonRepeating.online_media.media), 0), 1) AS n
      FROM r
    ),
    o AS (SELECT *, sum(n) OVER (ORDER BY main_id) - n AS st FROM s),
    e AS (SELECT o.*, st + j AS slot, l[j + 1] AS el FROM o, unnest(range(n)) AS t(j))
    SELECT slot AS media_id, main_id, el.thumbnail AS thumbnail, el.idsId AS idsid, el.guid AS guid,
           el.type AS "type"
    FROM e
    WHERE el.thumbnail IS NOT NULL AND el.idsId IS NOT NULL AND el.guid IS NOT NULL
      AND el.type IS NOT NULL
  )) AS "rows",
  CAST(6 AS INTEGER) AS columns
UNION ALL
SELECT 'dim_media_resources' AS table_name,
  (SELECT count(*) FROM (
    WITH r AS MATERIALIZED (
      SELECT *, row_number() OVER () - 1 AS main_id FROM catalog_records
    ),
    s AS (
      SELECT main_id, r.content.descriptiveNonRepeating.online_media.media AS l,
             greatest(coalesce(len(r.content.descriptiveNonRepeating.online_media.media), 0), 1) AS n
      FROM r
    ),
    o AS (SELECT *, sum(n) OVER (ORDER BY main_id) - n AS st FROM s),
    e AS (SELECT o.*, st + j AS slot, l[j + 1] AS el FROM o, unnest(range(n)) AS t(j)),
    ms AS (
      SELECT main_id, slot AS media_id, el AS m,
             greatest(coalesce(len(el.resources), 0), 1) AS rn
      FROM e
    ),
    mo AS (SELECT *, sum(rn) OVER (ORDER BY media_id) - rn AS rst FROM ms),
    re AS (SELECT mo.*, rst + k AS resource_id, m.resources[k + 1] AS res
           FROM mo, unnest(range(rn)) AS t(k))
    SELECT resource_id AS resources_id, media_id, main_id, CAST(res.width AS DOUBLE) AS width,
           CAST(res.height AS DOUBLE) AS height, res.label AS label, res.url AS url,
           res.dimensions AS dimensions
    FROM re
    WHERE m.thumbnail IS NOT NULL AND m.idsId IS NOT NULL AND m.guid IS NOT NULL AND m.type IS NOT NULL
      AND res.width IS NOT NULL AND res.height IS NOT NULL AND res.label IS NOT NULL
      AND res.url IS NOT NULL AND res.dimensions IS NOT NULL
  )) AS "rows",
  CAST(8 AS INTEGER) AS columns
UNION ALL
SELECT 'dim_physical_desc' AS table_name,
  (SELECT count(*) FROM (
    WITH r AS MATERIALIZED (
      SELECT *, row_number() OVER () - 1 AS main_id FROM catalog_records
    ),
    s AS (
      SELECT main_id, r.content.freetext.physicalDescription AS l,
             greatest(coalesce(len(r.content.freetext.physicalDescription), 0), 1) AS n
      FROM r
    ),
    o AS (SELECT *, sum(n) OVER (ORDER BY main_id) - n AS st FROM s),
    e AS (SELECT o.*, st + j AS slot, l[j + 1] AS el FROM o, unnest(range(n)) AS t(j))
    SELECT slot AS phys_desc_id, main_id, el.label AS label, left(el.content, 250) AS content
    FROM e
    WHERE el.label IS NOT NULL AND el.content IS NOT NULL
  )) AS "rows",
  CAST(4 AS INTEGER) AS columns
UNION ALL
SELECT 'dim_manufacturer' AS table_name,
  (SELECT count(*) FROM (
    WITH r AS MATERIALIZED (
      SELECT *, row_number() OVER () - 1 AS main_id FROM catalog_records
    ),
    s AS (
      SELECT main_id, r.content.freetext.name AS l,
             greatest(coalesce(len(r.content.freetext.name), 0), 1) AS n
      FROM r
    ),
    o AS (SELECT *, sum(n) OVER (ORDER BY main_id) - n AS st FROM s),
    e AS (SELECT o.*, st + j AS slot, l[j + 1] AS el FROM o, unnest(range(n)) AS t(j))
    SELECT slot AS manufacturer_id, main_id, el.label AS label, el.content AS content
    FROM e
    WHERE el.label IS NOT NULL AND el.content IS NOT NULL
  )) AS "rows",
  CAST(4 AS INTEGER) AS columns
UNION ALL
SELECT 'dim_setname' AS table_name,
  (SELECT count(*) FROM (
    WITH r AS MATERIALIZED (
      SELECT *, row_number() OVER () - 1 AS main_id FROM catalog_records
    ),
    s AS (
      SELECT main_id, r.content.freetext.setName AS l,
             greatest(coalesce(len(r.content.freetext.setName), 0), 1) AS n
      FROM r
    ),
    o AS (SELECT *, sum(n) OVER (ORDER BY main_id) - n AS st FROM s),
    e AS (SELECT o.*, st + j AS slot, l[j + 1] AS el FROM o, unnest(range(n)) AS t(j))
    SELECT slot AS setname_id, main_id, el.label AS label, el.content AS content
    FROM e
    WHERE el.label IS NOT NULL AND el.content IS NOT NULL
  )) AS "rows",
  CAST(4 AS INTEGER) AS columns
UNION ALL
SELECT 'dim_creditline' AS table_name,
  (SELECT count(*) FROM (
    WITH r AS MATERIALIZED (
      SELECT *, row_number() OVER () - 1 AS main_id FROM catalog_records
    ),
    s AS (
      SELECT main_id, r.content.freetext.creditLine AS l,
             greatest(coalesce(len(r.content.freetext.creditLine), 0), 1) AS n
      FROM r
    ),
    o AS (SELECT *, sum(n) OVER (ORDER BY main_id) - n AS st FROM s),
    e AS (SELECT o.*, st + j AS slot, l[j + 1] AS el FROM o, unnest(range(n)) AS t(j))
    SELECT slot AS creditline_id, main_id, el.label AS label, el.content AS content
    FROM e
    WHERE el.label IS NOT NULL AND el.content IS NOT NULL
  )) AS "rows",
  CAST(4 AS INTEGER) AS columns
UNION ALL
SELECT 'dim_notes' AS table_name,
  (SELECT count(*) FROM (
    WITH r AS MATERIALIZED (
      SELECT *, row_number() OVER () - 1 AS main_id FROM catalog_records
    ),
    s AS (
      SELECT main_id, r.content.freetext.notes AS l,
             greatest(coalesce(len(r.content.freetext.notes), 0), 1) AS n
      FROM r
    ),
    o AS (SELECT *, sum(n) OVER (ORDER BY main_id) - n AS st FROM s),
    e AS (SELECT o.*, st + j AS slot, l[j + 1] AS el FROM o, unnest(range(n)) AS t(j))
    SELECT slot AS notes_id, main_id, el.label AS label, left(el.content, 250) AS content
    FROM e
    WHERE el.label IS NOT NULL AND el.content IS NOT NULL
  )) AS "rows",
  CAST(4 AS INTEGER) AS columns
UNION ALL
SELECT 'dim_invty_desc' AS table_name,
  (SELECT count(*) FROM (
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
  )) AS "rows",
  CAST(6 AS INTEGER) AS columns
UNION ALL
SELECT 'fact_artifact' AS table_name,
  (SELECT count(*) FROM (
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
  )) AS "rows",
  CAST(16 AS INTEGER) AS columns
UNION ALL
SELECT 'media_items' AS table_name,
  (SELECT count(*) FROM (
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
    SELECT * FROM items
  )) AS "rows",
  CAST(27 AS INTEGER) AS columns
