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
