WITH r AS MATERIALIZED (
  SELECT *, row_number() OVER () - 1 AS main_id FROM catalog_records
),
names_s AS (
  SELECT main_id, content.freetext.identifier[1].content AS identifier, content.freetext.name AS l, greatest(coalesce(len(content.freetext.name), 0), 1) AS n
  FROM r
),
names_o AS (SELECT *, sum(n) OVER (ORDER BY main_id) - n AS st FROM names_s),
names_e AS (SELECT names_o.*, st + j AS slot, l[j + 1] AS el
             FROM names_o, unnest(range(n)) AS t(j))
SELECT el.label AS "type", count(*) AS "rows" FROM names_e
WHERE identifier IS NOT NULL AND el.label IS NOT NULL AND el.content IS NOT NULL
GROUP BY el.label
