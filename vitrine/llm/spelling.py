"""Grouping spelling variants of words by blocked Gram matrices of their letter counts.

One inserted, deleted or replaced letter moves a word's vector of letter counts by a squared
distance of two at most. The distances of a whole block of words come from one matrix
product, and only close pairs are compared letter by letter.

Not every word meets every other. The alphabet is dealt into four parts of about equal use,
and one edit touches two of them at most. So two near words agree in all counts of at least
two parts, and only words that do share a block. Within a block, words are in order of
length, and only adjacent lengths are multiplied. A block of very many words is dealt into
pieces that meet pair by pair, each pair in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import pair_blocks
from vitrine.llm.tables import settle

WORD = "[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = 4               # parts of the alphabet, of which near words share all but two
BLOCK_WORDS = 20_000    # words of one block that meet in one task
TASK_WORDS = 50_000     # words of many small blocks that one task takes together
GRAM_ROWS = 512         # rows of one matrix product
BY_USE = "etaoinsrhldcumfpgwybvkxjqz"  # letters by how often European languages use them


def _parts_of_alphabet() -> np.ndarray:
    """The part of every Latin-1 letter, dealt out in order of use, to and fro."""
    part = np.arange(256) % PARTS
    turns = [*range(PARTS), *reversed(range(PARTS))]
    for place, letter in enumerate(BY_USE):
        part[ord(letter)] = turns[place % len(turns)]
    return part


PART_OF = _parts_of_alphabet()
SHARED = tuple(combinations(range(PARTS), PARTS - 2))
WEIGHTS = np.random.default_rng(11).integers(0, 1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _letters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All letters of the words in a row, and the word that each belongs to."""
    letters = np.frombuffer(b"".join(words), dtype=np.uint8)
    return letters, np.repeat(np.arange(len(words)), [len(w) for w in words])


def block_keys(words: list[bytes]) -> np.ndarray:
    """A row of keys per word, one for every two parts of the alphabet: the hash of the
    word's letter counts in them."""
    letters, owner = _letters(words)
    sums = np.zeros((len(words), PARTS), dtype=np.uint64)
    np.add.at(sums, (owner, PART_OF[letters]), WEIGHTS[letters])
    factors = np.uint64(0x9E3779B97F4A7C15) * (np.arange(PARTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1))
    keys = np.stack([sum((sums[:, p] ^ (sums[:, p] >> np.uint64(31))) * factors[p] for p in pair) + np.uint64(place)
                     for place, pair in enumerate(SHARED)], axis=1)
    return keys.view(np.int64)


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How often each letter occurs in each word: one row per word, one column per letter."""
    letters, owner = _letters(words)
    used, column = np.unique(letters, return_inverse=True)
    counts = np.bincount(owner * len(used) + column, minlength=len(words) * len(used))
    return counts.reshape(len(words), len(used)).astype(np.float32)


def one_edit_apart(words: list[bytes], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs of different words differ by exactly one inserted, deleted or replaced
    letter. All pairs are read letter by letter at once; most drop out after a few."""
    letters, length = np.frombuffer(b"".join(words) + b" ", np.uint8), np.array([len(w) for w in words])
    start = np.cumsum(length) - length
    shorter, longer = np.where(length[left] > length[right], (right, left), (left, right))
    gap = length[longer] - length[shorter]
    pair = np.flatnonzero(gap <= 1)
    at, other, end = start[shorter[pair]], start[longer[pair]], (start + length)[shorter[pair]]
    edited, apart = np.zeros(len(pair), bool), np.zeros(len(left), bool)
    while len(pair):
        done = at == end
        apart[pair[done]] = True
        differs = letters[at] != letters[other]
        at = at + ~(differs & (gap[pair] == 1))
        other, live = other + 1, ~done & ~(differs & edited)
        pair, at, other, end, edited = pair[live], at[live], other[live], end[live], (edited | differs)[live]
    return apart


def close_pairs(counts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """Pairs of rows of one block whose counts are at a squared distance of two at most.

    Rows are ordered by block and length; ``ends`` is where each row's block ends. Small
    neighbouring blocks share a product.
    """
    squares, lengths = (counts * counts).sum(axis=1), counts.sum(axis=1)
    for top in range(0, len(counts), GRAM_ROWS):
        bottom = min(top + GRAM_ROWS, len(counts))
        for left in range(top, int(ends[bottom - 1]), GRAM_ROWS):
            right = min(left + GRAM_ROWS, len(counts))
            if left >= bottom and lengths[left] > lengths[bottom - 1] + 1:
                break
            gram = counts[top:bottom] @ counts[left:right].T
            distance = squares[top:bottom, None] + squares[None, left:right] - 2 * gram
            rows, columns = np.nonzero(distance < 2.5)
            pairs = np.stack([rows + top, columns + left])
            yield pairs[:, (pairs[0] < pairs[1]) & (pairs[1] < ends[pairs[0]])]


def _near_in_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """The near words among the rows of many blocks, each pair in its first common block."""
    rows = rows.assign(length=rows["word"].str.len()).sort_values(["key", "low", "high", "length"])
    words = [w.encode("latin-1") for w in rows["word"]]
    block, keys, part = rows[["key", "low", "high"]].to_numpy(), block_keys(words), rows["part"].to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], (block[1:] != block[:-1]).any(axis=1)]))
    ends = np.repeat(np.append(starts[1:], len(rows)), np.diff(np.append(starts, len(rows))))
    near = []
    for a, b in close_pairs(letter_counts(words), ends):
        first = keys[a, (keys[a] == keys[b]).argmax(axis=1)] == block[a, 0]
        once = first & ((block[a, 1] == block[a, 2]) | (part[a] != part[b]))
        a, b = a[once], b[once]
        used, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        apart = one_edit_apart([words[i] for i in used], *place.reshape(2, -1))
        near.append((a[apart], b[apart]))
    a, b = np.concatenate(near, axis=1)
    word, n = rows["word"].to_numpy(), rows["n"].to_numpy()
    return pd.DataFrame({"word": word[a], "n": n[a], "near": word[b], "near_n": n[b]})


def count_words(docs: DataFrame, text: str = "text", min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and its number of occurrences ``n`` over all texts: runs of Latin letters,
    A-Z in lower case, of at least ``min_letters`` letters found at least ``min_count``
    times. Null and empty texts have none."""
    words = F.regexp_extract_all(F.translate(F.col(text), CAPITALS, SMALL), F.lit(WORD), F.lit(0))
    return (docs.select(F.explode(words).alias("word")).where(F.length("word") >= min_letters)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def spelling_variants(docs: DataFrame, text: str = "text", min_letters: int = 7, min_count: int = 2,
                      ratio: int = 10) -> DataFrame:
    """Group the words of all texts into spelling variants.

    One row per word that ``count_words`` gives: ``word``, ``n``, ``n_near`` (how many of
    these words differ from it by one letter), ``form`` (the commonest of those, ties to the
    smallest, if it is at least ``ratio`` times as common), ``form_n`` and ``root``, the last
    word reached by following forms (the word itself, if it has none). A table without words
    gives no rows; other columns of ``docs`` are not read.
    """
    @F.pandas_udf("array<long>")
    def keys(words: pd.Series) -> pd.Series:
        return pd.Series(list(block_keys([w.encode("latin-1") for w in words])), dtype=object)

    words = settle(count_words(docs, text, min_letters, min_count).withColumn("keys", keys("word")))
    total, commonest = words.agg(F.count(F.lit(1)), F.max("n")).first()
    blocks = pair_blocks(words.select("word", "n", F.explode("keys").alias("key")), "key", "word", BLOCK_WORDS)
    tasks = total * len(SHARED) // TASK_WORDS + 1
    near = (blocks.groupBy(F.pmod(F.xxhash64("key", "low", "high"), F.lit(tasks)).alias("task"))
            .applyInPandas(lambda rows: _near_in_blocks(rows), "word string, n long, near string, near_n long"))
    sides = F.explode(F.array(F.struct("word", F.col("near_n").alias("n"), "near"),
                              F.struct(F.col("near").alias("word"), "n", F.col("word").alias("near"))))
    best = (near.select(sides.alias("s")).select("s.*").groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "near")).alias("best")))
    is_form = -F.col("best.n") >= ratio * F.col("n")
    judged = settle(words.select("word", "n").join(best, "word", "left")
                    .select("word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
                            F.when(is_form, F.col("best.near")).alias("form"),
                            F.when(is_form, -F.col("best.n")).alias("form_n")))

    # Every step to a form multiplies the count, so chains are short; each round doubles the
    # steps taken.
    roots, steps = judged.where("form is not null").select("word", F.col("form").alias("root")), 1
    while ratio ** steps < (commonest or 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = settle(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        steps *= 2
    return judged.join(roots, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
