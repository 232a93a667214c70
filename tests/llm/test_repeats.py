"""Repeated passages and strings, against a direct count of every window.  All texts are made up."""

import hashlib
import random
from collections import Counter

import pytest

from ledgerlake.llm.phrase_dedup import remove_repeated_phrases
from ledgerlake.llm.suffix_dedup import remove_repeated_text


def by_hand(sequences, length):
    seen = Counter(tuple(s[i:i + length]) for s in sequences for i in range(len(s) - length + 1))
    out = []
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - length + 1):
            if seen[tuple(s[i:i + length])] > 1:
                gone[i:i + length] = [True] * length
        out.append(gone)
    return out


def corpus(seed=3):
    rng = random.Random(seed)
    words = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(60)]
    draw = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [draw(rng.randint(20, 80)) for _ in range(6)]
    texts = [None, "", " \n\t", "one", "ab " * 300, "x" * 700, "x" * 700]
    for _ in range(60):
        parts = [draw(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            piece = rng.choice(shared).split()
            a = rng.randint(0, 10)
            parts += [" ".join(piece[a:len(piece) - rng.randint(0, 10)]), draw(rng.randint(0, 20))]
        texts.append("\n".join(parts))
    texts += texts[10:14] + [texts[20] + " end", "start " + texts[20]]
    return list(enumerate(texts))


@pytest.mark.parametrize("anchor", [3, 14])
def test_phrases_match_a_direct_count(spark, anchor):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "kept", i) for i, t in rows], "doc_id long, text string, kept string, n int")
    out = {r.doc_id: r for r in remove_repeated_phrases(docs.repartition(3), length=15, anchor=anchor).collect()}
    words = [(t or "").encode().split() for _, t in rows]
    for (i, _), w, gone in zip(rows, words, by_hand(words, 15), strict=True):
        kept = b" ".join(x for x, g in zip(w, gone, strict=True) if not g).decode()
        assert (out[i].n_words, out[i].n_removed, out[i].kept, out[i].n) == (len(w), sum(gone), kept, i)


@pytest.mark.parametrize("anchor", [20, 60])
def test_strings_match_a_direct_count(spark, anchor):
    rows = corpus(5)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, span string")
    out = {r.doc_id: r for r in remove_repeated_text(docs.repartition(3), length=100, anchor=anchor).collect()}
    raw = [(t or "").encode() for _, t in rows]
    for (i, _), b, gone in zip(rows, raw, by_hand(raw, 100), strict=True):
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        spans = sum(g and not p for g, p in zip(gone, [False, *gone], strict=False))
        assert (out[i].n_bytes, out[i].n_removed, out[i].n_spans) == (len(b), sum(gone), spans)
        assert hashlib.sha256(out[i].kept).digest() == hashlib.sha256(kept).digest()


def test_repeated_ids_and_empty_tables(spark):
    text = " ".join(f"a{i}" for i in range(90))
    docs = spark.createDataFrame([(1, text), (1, text), (1, "other words"), (None, None)], "doc_id long, text string")
    for op, empty in ((remove_repeated_phrases, ""), (remove_repeated_text, b"")):
        rows = op(docs).collect()
        assert len(rows) == 4 and sum(r.n_removed > 0 and len(r.kept) == 0 for r in rows) == 2
        assert op(docs.where("doc_id = 7")).count() == 0


def test_extra_columns_stay_whatever_their_names(spark):
    text = " ".join(f"a{i}" for i in range(90))
    docs = spark.createDataFrame([(1, "x", text, "y", "z"), (2, "x", text + " end", "y", "z")],
                                 "_id long, repeats string, body string, row string, text string")
    for op in (remove_repeated_phrases, remove_repeated_text):
        out = op(docs, id_col="_id", text_col="body").collect()
        assert all(r.n_removed > 0 and (r.repeats, r.row, r.text) == ("x", "y", "z") for r in out)
        assert {r._id: r.body for r in out} == {1: text, 2: text + " end"}
