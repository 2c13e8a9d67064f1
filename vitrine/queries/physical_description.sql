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
