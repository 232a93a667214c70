"""Periodic runs, against a direct comparison at every period.  All texts are made up."""

import random

import numpy as np
import pytest

from ledgerlake.llm.periodic_runs import collapse_runs, find_runs


def by_hand(words, shortest=12):
    """(start, period, length) of every run, from comparing the words at every distance."""
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        i = 0
        while i < n - period:
            start = i
            while i < n - period and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(shortest, 2 * period):
                found.setdefault((start, length), period)
            i += i == start or i < n - period
    return sorted((s, p, length) for (s, length), p in found.items())


def fibonacci(n):
    a, b = "a", "ab"
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


def shapes(rng):
    """Words of one letter each: random ones and the classic hard cases for periods."""
    n = rng.randint(0, 80)
    letters = "abcdefghijkl"[:rng.choice([1, 2, 2, 3, 12])]
    block = "ab" * rng.randint(1, 15) + "a"
    return rng.choice([
        "".join(rng.choice(letters) for _ in range(n)), fibonacci(n), block * 3 + "b" + block,
        "".join("ab"[i.bit_count() % 2] for i in range(n)), ("a" * rng.randint(1, 15) + "b") * 3 + "aaaa",
        "".join(rng.choice("abc") for _ in range(rng.randint(1, 20))) * rng.randint(1, 5)])


def test_runs_match_a_direct_search():
    rng = random.Random(11)
    for _ in range(300):
        texts = [shapes(rng) for _ in range(rng.randint(1, 5))]
        first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        text, start, length, period = find_runs(np.array([ord(c) for c in "".join(texts)], np.uint64), first)
        for i, t in enumerate(texts):
            got = [(int(s), int(p), int(n)) for s, p, n in zip(start[text == i], period[text == i], length[text == i],
                                                              strict=True)]
            assert got == by_hand(t), t


def test_collapsed_texts_and_odd_rows(spark):
    rng = random.Random(5)
    long = " ".join(f"w{rng.randint(0, 9999)}" for _ in range(60_000))
    texts = [None, "", " \n\t ", "one", "tick tock\n" * 40 + "ünd ende", "  a b c  " * 9, "x y z " * 9 + "x q x q x q x q x q x q x",
             long + " " + long, "a b c " * 9, "a b c " * 9]
    docs = spark.createDataFrame([(i if i < 9 else 8, t, "old", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs string, row int")
    out = {r.row: r for r in collapse_runs(docs).collect()}
    assert len(out) == len(texts)
    for i, t in enumerate(texts):
        words = (t or "").encode().split()
        runs = [(0, 60_000, 120_000)] if t and t.startswith(long) else by_hand(words)
        gone = {j for s, p, n in runs for j in range(s + p, s + n)}
        assert [(r.start, r.period, r.length) for r in out[i].runs] == runs
        assert out[i].n_words == len(words)
        assert out[i].collapsed == b" ".join(w for j, w in enumerate(words) if j not in gone).decode()
    assert collapse_runs(docs.where("doc_id > 99")).count() == 0


def test_runs_of_few_words_are_refused():
    with pytest.raises(ValueError):
        find_runs(np.zeros(9, np.uint64), np.array([0, 9]), shortest=4)
