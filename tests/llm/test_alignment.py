"""Token alignment against plain loops over all pairs, on texts made up for the tests."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from vitrine.llm import alignment
from vitrine.llm.alignment import align_tokens, token_pair
from vitrine.llm.queries import piece_file, rank_file


def spans(ids, spelled):
    end, found = 0, []
    for i in ids:
        found.append((i, end, end + len(spelled[i])))
        end = found[-1][2]
    return found


def expected(texts):
    tokens, docs, held = token_pair(rank_file(), piece_file()), {}, Counter()
    for doc_id, text in texts.items():
        ids = tokens.encode(text)
        a, b = (spans(i, s) for i, s in zip(ids or ((), ()), (tokens.a_bytes, tokens.b_bytes)))
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        ends, groups = [0, *sorted({x[2] for x in a} & {y[2] for y in b})], []
        for low, high in zip(ends, ends[1:]):
            groups.append("|".join(",".join(str(t[0]) for t in side if low < t[2] <= high) for side in (a, b)))
        digest = sha256(";".join(groups).encode()).hexdigest() if ids else ""
        docs[doc_id] = len(a), len(b), len(groups), links, digest
        held.update(set(links))
    highest = defaultdict(int)
    for (a, _), count in held.items():
        highest[a] = max(highest[a], count)
    return {i: (a, b, groups, len(links), sum(held[pair] == highest[pair[0]] for pair in links),
                sum(held[pair] for pair in links), digest) for i, (a, b, groups, links, digest) in docs.items()}


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(7)
    words = ["the", "museum", "a\n", "\t", "\u00a0", "\u0301", "x\n  y", "\x85", "\x1c", "Ausstellung", "éléphant", " ", "\n", "  ", "=====", "漢字", "🎉", "12345", "don't", "x"]
    made = {i: " ".join(draw.choices(words, k=draw.randrange(40))) for i in range(150)}
    return made | {900: None, 901: "", 902: " ", 903: "a ▁ b", 904: "<s> <|endoftext|> </s>", 905: "\x00", 906: made[5]}


@pytest.mark.parametrize("links", [alignment.SEGMENT_LINKS, 300])
def test_equals_plain_loops(spark, texts, monkeypatch, links):
    monkeypatch.setattr(alignment, "SEGMENT_LINKS", links)
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, place int")
    rows = align_tokens(docs, rank_file(), piece_file()).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == expected(texts)
    assert align_tokens(docs.limit(0), rank_file(), piece_file()).count() == 0


def test_rows_without_an_id_and_repeated_rows_count_as_documents(spark):
    docs = spark.createDataFrame([(None, "museum"), (1, "museum"), (1, "museum")], "doc_id long, text string")
    rows = align_tokens(docs, rank_file(os.environ["TOKENIZER_DIR"]), piece_file()).collect()
    assert sorted((r["doc_id"] or 0, r["count_sum"] // r["n_links"]) for r in rows) == [(0, 3), (1, 3), (1, 3)]
