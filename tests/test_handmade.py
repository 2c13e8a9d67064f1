"""Ids and rows of every model over three hand-made records with known answers."""

import pytest
from handmade import records_df, three_records
from pyspark.sql import functions as F

from vitrine.models import items as im
from vitrine.models import normalized as nm
from vitrine.models import star
from vitrine.operators.constraints import check_foreign_key, check_not_null


@pytest.fixture(scope="module")
def recs(spark):
    return records_df(spark, three_records())


def ids(df, col):
    return sorted(r[0] for r in df.select(col).collect())


def test_item_description_blank_credit_line(recs):
    rows = {r.identifier: r.credit_line for r in nm.item_description(recs).collect()}
    assert len(rows) == 3 and rows["A1"] == " "


def test_notes_ids_leave_gaps(recs):
    assert ids(nm.obj_type(recs), "obj_id") == [0, 1, 4]
    assert ids(star.dim_notes(recs), "notes_id") == [0, 1, 4]


def test_physical_description_keeps_placeholders(recs):
    pd = nm.physical_description(recs)
    assert ids(pd, "pd_id") == [0, 1, 2, 3]
    assert ids(check_not_null(pd, ["description_type", "description"]), "pd_id") == [1]


def test_name_lists(recs):
    for df, col in [(nm.history(recs), "history_id"), (star.dim_physical_desc(recs), "phys_desc_id"),
                    (star.dim_manufacturer(recs), "manufacturer_id")]:
        assert ids(df, col) == [0, 2, 3]


def test_media_and_resources(recs):
    assert ids(nm.media(recs), "media_id") == [0, 1, 4]
    assert ids(star.dim_media(recs), "media_id") == [0, 1, 4]
    res = nm.media_resource(recs)
    pairs = sorted((r.resource_id, r.media_id) for r in res.collect())
    assert pairs == [(0, 0), (1, 0), (2, 1), (4, 3), (5, 4)]
    orphans = check_foreign_key(res, nm.media(recs), "media_id")
    assert [r.media_id for r in orphans.collect()] == [3]
    w2 = sorted((r.resources_id, r.media_id) for r in star.dim_media_resources(recs).collect())
    assert w2 == [(0, 0), (1, 0), (2, 1), (5, 4)]


def test_origin_first_location_only(recs):
    assert [r.id for r in nm.origin(recs).collect()] == ["rec-0"]


def test_single_element_dimensions(recs):
    assert ids(star.dim_setname(recs), "setname_id") == [0, 2]
    assert ids(star.dim_creditline(recs), "creditline_id") == [0, 2]
    assert ids(star.dim_invty_desc(recs), "invty_desc_id") == [0, 2]


def test_fact_is_per_record_product(recs):
    fact = star.fact_artifact(recs)
    per = {r.main_id: r["count"] for r in fact.groupBy("main_id").count().collect()}
    assert per == {0: 12, 2: 4}
    fanout = {r.name: r.rows for r in star.fact_fanout(recs).collect()}
    assert fanout["fact_mm"] == 16


def test_fact_matches_join_of_dimensions(recs):
    dims = star.dimensions(recs)
    joined = None
    for name, df in dims.items():
        keyed = df.select("main_id", star.DIM_IDS[name])
        joined = keyed if joined is None else joined.join(keyed, "main_id")
    cols = ["main_id", *star.DIM_IDS.values()]
    assert sorted(joined.select(*cols).collect()) == \
        sorted(star.fact_artifact(recs).select(*cols).collect())


def test_items(recs):
    assert im.object_profile(recs).count() == 5
    assert im.media_renditions(recs).count() == 4
    items = sorted((r.identifier, r.media_url) for r in im.media_items(recs).collect())
    assert items == [("A0", "u1"), ("A0", "u2"), ("A0", "u3")]


def test_apostrophes_removed_in_profile(recs):
    row = im.object_profile(recs).filter(F.col("identifier") == "A0").first()
    assert row.title == "Objects 0" and row.credit_line == "Gift of ONeil 0"


def test_two_credit_lines_take_the_first(spark):
    from handmade import entry, record
    r = record(0)
    r["content"]["freetext"]["creditLine"] = [entry("Credit", "first"), entry("Credit", "second")]
    df = records_df(spark, [r, record(1)])
    assert [x.credit_line for x in nm.item_description(df).collect()] == ["first", "Gift of O'Neil 1"]
    assert star.dim_creditline(df).count() == 3


def test_record_without_freetext(spark):
    from handmade import record
    df = records_df(spark, [record(0, freetext=False), record(1)])
    assert ids(nm.physical_description(df), "pd_id") == [0, 1]
    assert ids(nm.obj_type(df), "obj_id") == [1]
    assert nm.item_description(df).filter(F.col("identifier").isNull()).count() == 1


def test_no_input_rows(spark):
    df = records_df(spark, [])
    assert star.fact_artifact(df).count() == 0
    assert nm.physical_description(df).count() == 0
    assert im.media_items(df).count() == 0
