SELECT 'id' AS column_name, count(DISTINCT id) AS distinct_values, count(*) AS "rows"
FROM catalog_records
UNION ALL
SELECT 'hash', count(DISTINCT hash), count(*) FROM catalog_records
UNION ALL
SELECT 'docSignature', count(DISTINCT docSignature), count(*) FROM catalog_records
