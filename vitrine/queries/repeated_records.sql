SELECT id, hash, count(*) AS copies FROM catalog_records
GROUP BY id, unitCode, type, url, title, hash, docSignature, "timestamp", lastTimeUpdated, content
HAVING count(*) >= 2
