"""Lines that are nearly, but not exactly, one JSON object."""

import pytest
from pyspark.sql import functions as F

from vitrine.sources.records import classify_lines, whole_number


@pytest.mark.parametrize("line, kind", [
    # Made-up lines, most of them deliberately broken.
    ('{"id": "a"}', "record"), ('  {"id": "]"}  ', "record"), ("{}", "record"),
    ('{"id": "a"}]', "malformed"), ('{"id": "a"}] junk', "malformed"), ('{"id": "a"}}', "malformed"),
    ('{"id": "a"},{"id": "b"}', "malformed"), ('[{"id": "a"}]', "malformed"), ("null", "malformed"),
    ('{"id": "a"},{"_end_of_line":"1"}]', "malformed"), ('{"id": ', "malformed"), ("   ", "blank"),
])
def test_only_one_whole_object_is_a_record(spark, line, kind):
    lines = spark.createDataFrame([(line,)], "line string")
    assert classify_lines(lines).first()["kind"] == kind


def test_numbers_keep_their_value_in_any_notation(spark):
    rows = spark.createDataFrame([("1700000000",), ("1.7e9",), ("1700000000.0",), ("soon",), (None,)], "n string")
    assert [r[0] for r in rows.select(whole_number(F.col("n"))).collect()] == [1_700_000_000] * 3 + [None] * 2
