SELECT id, unitCode AS unitcode, type, url, hash, docSignature AS docsignature,
       CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds("timestamp") AS TIMESTAMP) AS "timestamp",
       lastTimeUpdated AS lasttimeupdated
FROM catalog_records
