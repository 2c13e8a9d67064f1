"""Spelling variants against a comparison of all words, on words made up for the tests."""

import random
from collections import Counter

import numpy as np

from vitrine.llm import spelling
from vitrine.llm.spelling import one_edit_apart, spelling_variants


def edits(word, letters):
    """Every string one inserted, deleted or replaced letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (found | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def expected(counts, letters):
    rows, form = {}, {}
    for word, n in counts.items():
        near = edits(word, letters) & counts.keys()
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 10 * n else None
        rows[word] = [n, len(near), form[word], counts.get(form[word])]
    for word, row in rows.items():
        while form[word]:
            word = form[word]
        row.append(word)
    return {word: tuple(row) for word, row in rows.items()}


def found(docs):
    return {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in spelling_variants(docs).collect()}


def test_equals_comparing_all_words(spark, monkeypatch):
    draw, letters = random.Random(4), "abcé"
    words = {"".join(draw.choices(letters, k=draw.randrange(7, 10))) for _ in range(600)}
    words |= {draw.choice(sorted(edits(w, letters))) for w in sorted(words)[:300]}
    counts = {w: draw.choice([2, 3, 30, 500, 7000]) for w in words if len(w) >= 7}
    texts = [(" ".join([word] * n),) for word, n in counts.items()]
    docs = spark.createDataFrame(texts, "text string")
    assert found(docs) == expected(counts, letters)
    # The same when blocks are dealt into pieces and tasks are small.
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 20)
    monkeypatch.setattr(spelling, "TASK_WORDS", 500)
    assert found(docs) == expected(counts, letters)


def test_words_and_odd_texts(spark):
    long_word = "x" * 5000
    texts = [None, "", "  ", "PLANTED planted, planteD-planted once1", "Éclairs éclairs éclairs",
             f"{long_word} {long_word} {long_word}y {long_word}y", "plants plants"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert found(docs) == {"planted": (4, 0, None, None, "planted"), "éclairs": (2, 0, None, None, "éclairs"),
                           long_word: (2, 1, None, None, long_word), long_word + "y": (2, 1, None, None, long_word + "y")}
    assert found(docs.limit(0)) == {}


def test_chains_lead_to_the_last_form(spark):
    counts = Counter({"aaaaaaa": 2, "aaaaaab": 20, "aaaaabb": 200, "aaaabbb": 2000, "aaabbbb": 20000})
    docs = spark.createDataFrame([(" ".join([w] * n),) for w, n in counts.items()], "text string")
    assert {row[4] for row in found(docs).values()} == {"aaabbbb"}


def test_one_edit():
    words = [b"abc", b"abd", b"ac", b"abcd", b"acb", b"a", b"bcda", b"bc"]
    left, right = (side.ravel() for side in np.indices((len(words), len(words))))
    unlike = left != right
    apart = one_edit_apart(words, left[unlike], right[unlike])
    assert apart.tolist() == [words[b].decode() in edits(words[a].decode(), "abcd")
                              for a, b in zip(left[unlike], right[unlike])]
