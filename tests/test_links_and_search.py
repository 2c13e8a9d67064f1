"""Linked objects and the word index, on records made up for the tests."""

import math
import os
import random
from collections import defaultdict

import pytest
from handmade import entry, medium, record, records_df

from vitrine.models.links import linked_objects
from vitrine.models.search import search_index
from vitrine.operators.groups import linked_groups
from vitrine.queries import snapshot


def plain_groups(links):
    """Lowest reachable id by repeated relabelling."""
    group = {i: i for link in links for i in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(60)],                       # a long chain
    [(0, i) for i in range(1, 40)] + [(99, 39), (50, 51)],  # a star and a pair
    [], "random"])
def test_groups_equal_relabelling(spark, links):
    draw = random.Random(4)
    if links == "random":
        links = [(draw.randrange(150), draw.randrange(150)) for _ in range(110)]
        links = [(a, b) for a, b in links if a != b]
    named = [(f"n{a:03}", f"n{b:03}") for a, b in links]
    got = linked_groups(spark.createDataFrame(named, "a string, b string")).collect()
    assert sorted(map(tuple, got)) == sorted(plain_groups(named).items())


def test_objects_are_linked_by_number_or_medium(spark):
    records = [record(i, media=[medium(i, [])]) for i in range(9)]

    def number(i, text):
        records[i]["content"]["freetext"]["identifier"] = [entry("Inventory Number", text)]

    def guid(i, text):
        records[i]["content"]["descriptiveNonRepeating"]["online_media"]["media"][0]["guid"] = text

    number(1, "A0")                      # 0 - 1 by number, 1 - 2 by medium
    guid(1, "shared"), guid(2, "shared")
    number(3, ""), number(4, "")         # empty values and nulls link nothing
    guid(3, None), guid(4, None)
    number(5, "g6")                      # a number never matches a medium
    number(7, "a0")                      # case counts
    records += [records[8], {**record(20), "id": None}]
    got = linked_objects(records_df(spark, records)).collect()
    assert sorted(map(tuple, got)) == [(f"rec-{i}", "rec-0", 3) for i in range(3)]
    assert linked_objects(records_df(spark, records).limit(0)).count() == 0


def test_linked_objects_equal_relabelling(spark, data_dir):
    holders, records = defaultdict(set), snapshot(spark, os.path.join(data_dir, "odd"))
    for r in records.select("id", "content.freetext.identifier",
                            "content.descriptiveNonRepeating.online_media.media.guid").collect():
        first = r.identifier[0] if r.identifier else None
        for value in [("number", first and first.content), *(("medium", g) for g in r.guid or [])]:
            if value[1]:
                holders[value].add(r.id)
    links = [(a, min(ids)) for ids in holders.values() for a in ids if len(ids) > 1]
    want = plain_groups(links)
    sizes = defaultdict(int)
    for group in want.values():
        sizes[group] += 1
    got = linked_objects(records).collect()
    assert sorted(map(tuple, got)) == sorted((i, g, sizes[g]) for i, g in want.items())


def test_words_of_an_object(spark):
    old, new = record(0, notes=0, names=0), record(0, notes=0, names=0)
    old["title"], new["title"] = "Old words", "The CREW's Été, the crew_2"
    new["lastTimeUpdated"] += 1
    silent = record(1, notes=0, names=0) | {"title": None}
    other = record(2, notes=0, names=0) | {"title": "crew"}
    got = {(r.word, r.id): r for r in search_index(records_df(spark, [new, old, silent, other])).collect()}
    assert {w: r.occurrences for (w, i), r in got.items() if i == "rec-0"} == \
        {"the": 2, "crew": 2, "s": 1, "été": 1, "2": 1}
    weight = math.log(1 + 0.5 / 2.5) * 4.4 / (2 + 1.2 * (0.25 + 0.75 * 7 / 4))
    assert math.isclose(got["crew", "rec-0"].weight, weight) and len(got) == 6
    assert search_index(records_df(spark, [silent])).count() == 0
