SELECT row_number() OVER () - 1 AS main_id, id FROM catalog_records
