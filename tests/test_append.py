"""Appending a delivery to the normalized tables, on records made up for the tests."""

import json
import os

import pytest
from handmade import record, records_df, three_records

from vitrine.models.indexed import index_records
from vitrine.models.normalized import build_all
from vitrine.plans import append


def test_only_new_records_are_numbered(spark, monkeypatch):
    numbered = []

    def index(records):
        numbered.extend(r.id for r in records.collect())
        return index_records(records)

    monkeypatch.setattr(append, "index_records", index)
    new = append.index_new_records(records_df(spark, three_records()), records_df(spark, [record(1), record(9)], "b"))
    assert [(r.id, r.main_id) for r in new.collect()] == [("rec-9", 3)] and numbered == ["rec-9"]
