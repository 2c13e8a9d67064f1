"""Removal of repeated strings against counting every window, on texts made up for the tests."""

import random
from collections import Counter

import pytest

from vitrine.llm import repeats
from vitrine.llm.repeats import WINDOW_BYTES, remove_repeated_strings


def expected(docs, keep_first):
    seen, first = Counter(), {}
    windows = {i: [data[p:p + WINDOW_BYTES] for p in range(len(data) - WINDOW_BYTES + 1)] for i, data in docs.items()}
    for i in sorted(docs):
        for place, window in enumerate(windows[i]):
            seen[window] += 1
            first.setdefault(window, (i, place))
    rows = {}
    for i, data in docs.items():
        gone = bytearray(len(data))
        for place, window in enumerate(windows[i]):
            if first[window] != (i, place) if keep_first else seen[window] > 1:
                gone[place:place + WINDOW_BYTES] = b"\1" * WINDOW_BYTES
        rows[i] = (len(data), sum(gone), len([run for run in bytes(gone).split(b"\0") if run]),
                   bytes(b for b, g in zip(data, gone) if not g))
    return rows


def found(docs, **options):
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
            for r in remove_repeated_strings(docs, **options).collect()}


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    passages = ["".join(draw.choices("abcdefgh é\n", k=draw.randrange(150, 700))) for _ in range(12)]

    def part():
        return draw.choice([draw.choice(passages), draw.choice(passages)[:draw.randrange(400)], "=" * draw.randrange(420),
                            "".join(draw.choices("abcd xyzw", k=draw.randrange(150))), "ab" * draw.randrange(160)])

    made = {i: "".join(part() for _ in range(draw.randrange(6))) for i in range(100)}
    return made | {200: None, 201: "", 202: "x" * 199, 203: "y" * 201, 204: "z" * 200, 205: made[3]}


@pytest.mark.parametrize("crowd", [5000, 3])
@pytest.mark.parametrize("keep_first", [False, True])
def test_equals_counting_all_windows(spark, texts, monkeypatch, crowd, keep_first):
    monkeypatch.setattr(repeats, "BUCKET_STRINGS", crowd)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, start string")
    assert found(docs, keep_first=keep_first) == expected({i: (t or "").encode() for i, t in texts.items()}, keep_first)


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    data = bytes(random.Random(6).choices(b"abcdef", k=3000)) + b"g" * 900

    def anchors():
        return [key for start, count, key, _ in repeats.stretches(data) for _ in range(count)]

    whole = anchors()
    monkeypatch.setattr(repeats, "PIECE_BYTES", 300)
    assert anchors() == whole and len(whole) == len(data) - WINDOW_BYTES + 1


def test_empty_tables_and_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a" * 300), (1, "b" * 100)], "doc_id long, text string")
    assert found(docs) == {None: (300, 0, 0, b"a" * 300), 1: (100, 0, 0, b"b" * 100)}
    assert found(docs.limit(0)) == {}
