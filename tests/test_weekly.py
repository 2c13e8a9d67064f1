"""The weekly run as a whole, on records and delivery lines made up for the tests."""

import copy
import json

import pytest
from handmade import records_df, three_records

from vitrine.plans import weekly
from vitrine.plans.weekly import refresh_catalogue


def delivery(spark, records, extra=()):
    lines = [json.dumps(r) for r in records] + list(extra)
    return spark.createDataFrame([("in/a.txt", i + 1, line) for i, line in enumerate(lines)],
                                 "file_key string, line_no bigint, line string")


@pytest.fixture(scope="module")
def deletes(spark):
    return spark.createDataFrame([("A0", "u2"), ("A0", None), ("a0", "u3")], "identifier string, media_url string")


def rows(report):
    return {(r.model, r.table_name): r.rows for r in report.collect()}


def test_empty_tables_are_published_with_no_rows(spark, scratch, deletes):
    nothing = records_df(spark, three_records()).limit(0)
    report = rows(refresh_catalogue(spark, nothing, delivery(spark, [], [""]), deletes.limit(0), scratch))
    assert len(report) == 21 and set(report.values()) == {0}
