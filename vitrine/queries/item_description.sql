SELECT content.freetext.identifier[1].content AS identifier, id,
       coalesce(content.freetext.creditLine[1].content, ' ') AS credit_line,
       content.freetext.dataSource[1].content AS data_source,
       content.freetext.objectRights[1].content AS restriction_rights
FROM catalog_records
