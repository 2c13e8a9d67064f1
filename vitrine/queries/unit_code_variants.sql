SELECT upper(trim(unitCode)) AS unit_code, unitCode AS spelling, count(*) AS "rows"
FROM catalog_records
WHERE unitCode IS NOT NULL
GROUP BY unitCode
