"""Text operators against plain restatements, on texts made up for the tests."""

import os
import random
import time
import re

import pytest
import tiktoken

from vitrine.llm import byte_bpe
from vitrine.llm.byte_bpe import SPLIT_PATTERN, BytePairEncoder, decode_tokens, encode_text, read_ranks, round_trip
from vitrine.llm.language import UNKNOWN, identify_language, learn_profiles, nearest_language
from vitrine.llm.licenses import PHRASES, notices
from vitrine.llm.main_text import extract
from vitrine.llm.secret_scan import RULES, _masked, find_secrets, mask_secrets, scanner, text_spans


def test_secret_spans_equal_regular_expressions():
    # Made-up fragments that combine to credentials, near misses and overlaps.
    pieces = ["password", "PassWd", "secret", "token", "api_key", " ", ":", "=", '"', "'", "abc", "deadbeef",
              "0123", "AKIA", "ABCDEFGH", "é", "\n", "-", "Z9", "x" * 7]
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
    draw, scan = random.Random(1), scanner(RULES)
    for _ in range(5000):
        text = "".join(draw.choices(pieces, k=draw.randrange(25)))
        expected = [("assign", m.start(), m.end()) for m in assign.finditer(text) if len(m[1]) >= 6]
        expected += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        found = [s for s in text_spans(text, scan) if s[0] in ("assign", "access", "hex")]
        assert sorted(found) == sorted(expected), text


def test_secrets_are_masked_and_odd_texts_pass(spark):
    # A made-up password.
    rows = spark.createDataFrame([("é token: abcdef12 end",), ("",), (None,)], "text string")
    found = rows.select("text", find_secrets("text").alias("spans"), mask_secrets("text", find_secrets("text")).alias("m"))
    assert [(len(r["spans"]), r["m"]) for r in found.collect()] == [(1, "é [assign] end"), (0, ""), (0, None)]


@pytest.mark.parametrize("name", ["PRIVATE KEY", "RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\\n", "\n  "])
def test_nothing_of_a_private_key_stays(name, line_end):
    # Made-up keys: random characters between the markers.
    draw, scan = random.Random(3), scanner(RULES)
    lines = ["".join(draw.choices("ABCxyz019+/", k=64)) for _ in range(20)] + ["Qk9=", "=aB3d"]
    fields = ["Proc-Type: 4,ENCRYPTED", "Comment: made-up - for a test", ""]
    begin, end = f"-----BEGIN {name}-----", f"-----END {name}-----"

    def masked(text):
        return _masked(text, [{"kind": k, "start": s, "end": e} for k, s, e in text_spans(text, scan)])

    for body in (lines, fields + lines):
        key = line_end.join([begin, *body])
        assert masked(f"é one {key}{line_end}{end} two. {key}{line_end}{end}") == "é one [private_key] two. [private_key]"
        assert masked(f"one {key}") == "one [private_key]"
    assert masked(f"A file with {begin}\nholds a key - keep it.") == "A file with [private_key]\nholds a key - keep it."


@pytest.fixture(scope="module")
def rank_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("leaf_bytes", [1, 5, 32])
def test_tree_reduction_encodes_as_one_pass_does(rank_path, leaf_bytes):
    ranks = read_ranks(rank_path)
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tree = BytePairEncoder(ranks, leaf_bytes=leaf_bytes)
    pieces = [" ", "  ", "\n", "\x1c", "\xa0", "a", "the", "er", "é", "漢", "!", "-", "=", "0", "'s", "ing", "😀", "##"]
    draw = random.Random(2)
    for _ in range(2000):
        text = "".join(draw.choices(draw.sample(pieces, draw.choice([1, 3, 18])), k=draw.randrange(120)))
        ids = tree.encode(text)
        assert ids == plain.encode_ordinary(text)
        assert tree.decode(ids) == text.encode()


def test_cutting_long_texts_leaves_their_tokens_alone(rank_path, monkeypatch):
    tree = BytePairEncoder(read_ranks(rank_path))
    texts = ["one two  three\n four, five 's é 漢字 " * 20, None, "", "x" * 300, "a b c d e f g"]
    whole = [ids.tolist() for ids in tree.encode_all(texts)]
    monkeypatch.setattr(byte_bpe, "STRETCH", 7)
    assert [ids.tolist() for ids in tree.encode_all(texts)] == whole
    assert whole[1] == whole[2] == []


def test_halved_texts_have_the_pieces_of_the_whole(rank_path, monkeypatch):
    tree = BytePairEncoder(read_ranks(rank_path))
    joins, join = [], tree.join_pieces
    monkeypatch.setattr(tree, "join_pieces", lambda left, right: joins.append(1) or join(left, right))
    tree.encode("An ordinary text of ordinary length. " * 60)
    assert joins
    monkeypatch.setattr(byte_bpe, "LEAF_CHARS", 5)
    parts = ["'", "'re", "r", "e", "l", " ", "  ", "\n", "\t", "word", "1", "12", "!", "=", "é", "漢"]
    draw = random.Random(5)
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randrange(60)))
        assert tree.pieces(text) == tree.any_pieces(text)


@pytest.mark.parametrize("run", ["=", "abc", " ", "-=+", "漢"])
def test_very_long_pieces_take_seconds(rank_path, run):
    ranks, text = read_ranks(rank_path), run * (200_000 // len(run))
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tree, start = BytePairEncoder(ranks), time.monotonic()
    ids = tree.encode(text)
    assert time.monotonic() - start < 30  # merging in one go, pair by pair, would take many minutes
    assert ids == plain.encode_ordinary(text) and tree.decode(ids) == text.encode()


def test_one_pass_gives_the_ids_and_bytes_of_the_two_steps(spark, rank_path):
    texts = [None, "", "plain text", "naïve 😀 text"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = rows.select(encode_text("text", rank_path).alias("i"), round_trip("text", rank_path).alias("r")).collect()
    assert [r["r"]["ids"] for r in found] == [r["i"] for r in found]
    assert [bytes(r["r"]["decoded"]).decode() for r in found] == [t or "" for t in texts]


def test_tokens_round_trip_in_spark(spark, rank_path):
    texts = ["plain words", "  ünï\tcode  \n", "x" * 5000, "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(encode_text("text", rank_path).alias("i"))
    back = rows.select(decode_tokens("i", rank_path).alias("b")).collect()
    assert [bytes(r["b"]).decode() for r in back] == [t or "" for t in texts]


def test_phrases_stay_beside_longer_notices():
    words, found = notices("GNU General Public License v3; CC BY-SA 4.0. All  rights\nreserved")
    phrases = [(label, first) for label, first, *_, phrase in found if phrase]
    assert words == 13 and phrases == [("gpl", 1), ("cc-by", 5), ("reserved", 10)]
    assert {"gpl-3.0", "cc-by-sa-4.0", *PHRASES.values()} == {label for label, *_ in found}
    assert notices(None) == notices("") == (0, [])


def test_languages_are_learned_from_labels(spark):
    english = "the cat and the other thing that they had with them "
    german = "der hund und das haus wo sie nicht mehr sein wollten "
    rows = [(english * n, "en") for n in (1, 2)] + [(german * n, "de") for n in (1, 2)] + [("x", None), (None, "en")]
    profiles = learn_profiles(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame([("that thing with the cat",), ("das haus und der hund",), ("12 !",), (None,)], "t string")
    assert [r[0]["lang"] for r in asked.select(identify_language("t", profiles)).collect()] == ["en", "de", UNKNOWN, UNKNOWN]
    assert nearest_language("word", {}) == (UNKNOWN, 0.0)


def test_copies_of_a_text_do_not_fill_the_sample(spark):
    texts = [("a" * n, "en") for n in range(1, 9)]
    few, copied = (learn_profiles(spark.createDataFrame(rows, "text string, lang string"), sample_texts=size)
                   for rows, size in ((texts + [("b c b", "en")], 9), (texts * 50 + [("b c b", "en")], 9)))
    assert copied["en"].tolist() == few["en"].tolist()
    # Of two texts one is learned from, whichever it is.
    one = learn_profiles(spark.createDataFrame([("a", "en"), ("b", "en")] * 5, "text string, lang string"), sample_texts=1)
    assert len(one["en"]) == 4


def test_main_text_leaves_page_furniture_out():
    page = """<html><head><title>No</title></head><body><header>Site</header><nav><a href=x>Menu</a></nav>
        <div class="cookie-notice">We use cookies, all of them, always, for you.</div>
        <div class=content><h2>Title</h2><p>First &amp; long enough, with commas, to count.<p>Second   one.
        <ul><li>a<li>b</ul></div><div id=comments><p>I like it, really, very much, and so on.</div>
        <footer>&copy; nobody</footer>"""
    assert extract(page) == "Title\nFirst & long enough, with commas, to count.\nSecond one.\na\nb"
    assert extract(None) == extract("") == extract("<p>") == ""


def paragraphs(word, count):
    return [f"{word} {i}, a sentence that is long enough, with commas, to count." for i in range(count)]


def marked_up(texts):
    return "".join(f"<p>{t}</p>" for t in texts)


def test_main_text_survives_names_that_sound_like_furniture():
    story, other = paragraphs("Story", 6), paragraphs("Other", 2)
    ad = f"<div class=ad>{marked_up(other)}</div>"
    headed = f"<h2 id=related-work>Related work</h2>{marked_up(story)}<h2 id=social-impact>Impact <i class=share>now</i></h2>"
    whole = "\n".join(story)
    assert extract(f"<article>{headed}{ad}</article>") == f"Related work\n{whole}\nImpact now"
    assert extract(f"<body><div class='content with-sidebar'>{marked_up(story)}{ad}</div>{ad}") == whole
    assert extract(f"<body><form id=page><div>{marked_up(story)}</div>{ad}<nav>Menu</nav></form>") == whole
    assert extract("<form><p>Short.</form>") == "Short."
    # Furniture stays out even where it is longer than the text.
    long_comments = f"<div id=comments>{marked_up(paragraphs('Reader', 20))}</div>"
    assert extract(f"<body><div>{marked_up(story)}</div><div>{long_comments}</div>") == whole
    assert extract(f"<body>{ad}<article><h1>Brief</h1></article>") == "Brief"


def test_main_text_leaves_furniture_out_at_any_length():
    story, other = paragraphs("Story", 3), marked_up(paragraphs("Other", 10))
    article, whole = f"<article>{marked_up(story)}</article>", "\n".join(story)
    assert extract(f"{article}<form>{other}</form><div class='comments-area'>{other}</div>") == whole
    assert extract(f"<article>{marked_up(story)}<section class='reader-comments'>{other}</section></article>") == whole
    for name in ("cookie-notice", "sidebar"):
        assert extract(f"<body><div>{marked_up(story)}</div><div class='{name}'>{other}</div></body>") == whole
    # Where nothing else is running text, it is the text.
    assert extract(f"<body><div class='sidebar'>{marked_up(story)}</div></body>") == whole


@pytest.mark.parametrize("clutter", ["<div>" * 5000, "<b>" * 8000, "</i>" * 20000, "<b><p>" * 8000])
def test_deeply_nested_and_unclosed_pages(clutter):
    story = paragraphs("Story", 3)
    assert extract(clutter + marked_up(story)) == "\n".join(story)


def test_main_text_keeps_short_sections_beside_long_ones():
    long, short = paragraphs("Long", 20), paragraphs("Short", 2)
    whole = "\n".join(long + short)
    links = "".join(f"<p><a href=x>{t}</a></p>" for t in paragraphs("Link", 3))
    first, second = f"<section>{marked_up(long)}</section>", f"<section>{marked_up(short)}</section>"
    assert extract(f"<div>{first}{second}<section>{links}</section></div>") == whole
    assert extract(f"<div><div>{first}</div><div>{links}</div><div>{second}</div></div>") == whole
    assert extract(f"<div>{first}{short[0]}<br></div>") == "\n".join(long + short[:1])
    assert extract(f"<div><article>{marked_up(long)}</article></div><div><article>{marked_up(short)}</article></div>") == whole
