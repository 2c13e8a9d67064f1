WITH r AS MATERIALIZED (
  SELECT *, row_number() OVER () - 1 AS main_id FROM catalog_records
),
s AS (
  SELECT main_id,
    greatest(coalesce(len(content.freetext.notes), 0), 1) AS n_notes,
    greatest(coalesce(len(content.freetext.physicalDescription), 0), 1) AS n_phys,
    greatest(coalesce(len(content.freetext.name), 0), 1) AS n_name,
    greatest(coalesce(len(content.freetext.setName), 0), 1) AS n_set,
    greatest(coalesce(len(content.freetext.creditLine), 0), 1) AS n_credit,
    greatest(coalesce(len(content.descriptiveNonRepeating.online_media.media), 0), 1) AS n_media,
    greatest(coalesce(list_sum(list_transform(content.descriptiveNonRepeating.online_media.media,
        lambda x: greatest(coalesce(len(x.resources), 0), 1))), 0), 1) AS n_res
  FROM r
)
SELECT main_id,
  CAST(sum(n_notes) OVER w - n_notes AS BIGINT) AS notes_start,
  CAST(sum(n_phys) OVER w - n_phys AS BIGINT) AS physical_start,
  CAST(sum(n_name) OVER w - n_name AS BIGINT) AS name_start,
  CAST(sum(n_set) OVER w - n_set AS BIGINT) AS setname_start,
  CAST(sum(n_credit) OVER w - n_credit AS BIGINT) AS creditline_start,
  CAST(sum(n_media) OVER w - n_media AS BIGINT) AS media_start,
  CAST(sum(n_res) OVER w - n_res AS BIGINT) AS resource_start
FROM s
WINDOW w AS (ORDER BY main_id)
