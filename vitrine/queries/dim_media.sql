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
