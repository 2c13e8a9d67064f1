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
)
SELECT resource_id, id, guid, idsid, thumbnail, content, label, width, height, media_url
FROM rend
