"""Objects tied together by what they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import first_content
from vitrine.operators.groups import linked_groups, links_by_value
from vitrine.schemas import FT, MEDIA


def linked_objects(records: DataFrame) -> DataFrame:
    """Groups of objects that share an inventory number or a medium, directly or through other
    objects: per object its ``group_id`` (the group's lowest id) and the group's ``members``.

    An object is a distinct id with the values of all its records. Null and empty values link
    nothing, an inventory number never matches a medium, and objects without a link are left out.
    """
    def values(kind: str, found: Column) -> Column:
        return F.transform(F.coalesce(found, F.array().cast("array<string>")),
                           lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("text")))

    number = F.array(first_content(f"{FT}.identifier"))
    held = (records.filter(F.col("id").isNotNull())
            .select("id", F.explode(F.concat(values("number", number), values("medium", F.col(f"{MEDIA}.guid"))))
                    .alias("value"))
            .filter("value.text <> ''").distinct())
    groups = linked_groups(links_by_value(held))
    return groups.join(groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("members")), "group_id") \
        .select("id", "group_id", "members")
