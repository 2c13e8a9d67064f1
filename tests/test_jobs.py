"""The refresh jobs write, check and publish their tables."""

import json
import os

import pytest
from handmade import records_df, three_records

from vitrine.models import items as im
from vitrine.models import normalized as nm
from vitrine.models.star import fact_artifact
from vitrine.plans.normalized import refresh_normalized


@pytest.fixture(scope="module")
def recs(spark):
    return records_df(spark, three_records())


def test_normalized_refresh_fail_mode_publishes_nothing(spark, recs, scratch):
    with pytest.raises(ValueError):
        refresh_normalized(spark, recs, scratch, on_violation="fail")
    assert not os.path.exists(os.path.join(scratch, "_published"))


def test_item_documents_leave_out_nulls(spark, recs):
    docs = im.item_documents(im.media_items(recs)).collect()
    for d in docs:
        doc = json.loads(d.document)
        assert None not in doc.values() and doc["identifier"] == d.identifier
        assert isinstance(doc["width"], int)


def test_delete_by_key(spark, recs):
    items = im.media_items(recs)
    deletes = spark.createDataFrame(
        [("A0", "u1"), ("A0", "u1"), ("a0", "u2"), ("A0", None), ("A9", "u3")],
        "identifier string, media_url string")
    left = sorted(r.media_url for r in im.remaining_items(items, deletes).collect())
    assert left == ["u2", "u3"]


def test_normalized_tables_have_declared_columns(recs):
    from vitrine.schemas import NORMALIZED_SPECS
    for name, df in nm.build_all(recs).items():
        assert df.columns == NORMALIZED_SPECS[name].column_names, name
