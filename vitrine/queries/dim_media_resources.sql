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
