WITH r AS (SELECT *, row_number() OVER () AS place FROM catalog_records),
v AS (
  SELECT * FROM r WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastTimeUpdated DESC NULLS LAST, place DESC) = 1
),
t AS (
  SELECT id, title AS text FROM v
  UNION ALL SELECT id, e.content FROM (SELECT id, unnest(content.freetext.notes) AS e FROM v)
  UNION ALL SELECT id, e.content FROM (SELECT id, unnest(content.freetext.name) AS e FROM v)
),
w AS (SELECT id, lower(unnest(regexp_extract_all(text, '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM t),
f AS (SELECT word, id, count(*) AS occurrences FROM w GROUP BY ALL),
l AS (SELECT id, count(*) AS length FROM w GROUP BY id),
a AS (SELECT count(*) AS objects, avg(length) AS length FROM l),
n AS (SELECT word, count(*) AS holders FROM f GROUP BY word)
SELECT word, id, occurrences,
       ln(1 + (a.objects - holders + 0.5) / (holders + 0.5)) * 2.2 * occurrences
         / (occurrences + 1.2 * (0.25 + 0.75 * l.length / a.length)) AS weight
FROM f JOIN n USING (word) JOIN l USING (id) CROSS JOIN a
