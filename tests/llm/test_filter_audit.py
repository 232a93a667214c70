"""Filters applied in every order, against applying them one after another.  All texts are made up."""

import random
from itertools import permutations

import numpy as np

from ledgerlake.llm.filter_audit import COUNTS, audit_orders, audit_text_filters, subset_survivors


def failures(rows):
    out = []
    for _, text, _ in rows:
        text = text or ""
        words = text.encode().split()
        out.append({"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                    "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text)})
    least = {}
    for i, text, _ in rows:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    for f, (i, text, _) in zip(out, rows, strict=True):
        f["E"] = i is not None and i > least[text or ""]
    return out


def by_hand(rows, labels):
    fails = failures(rows)
    out = {}
    for part in {r[2] or "" for r in rows}:
        mine = [(r, f) for r, f in zip(rows, fails, strict=True) if (r[2] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [(r, f) for r, f in left if f[name]]
                left = [(r, f) for r, f in left if not f[name]]
                shapley[name] += len(gone)
                marks = [labels.get(r[0], (0, 0)) for r, _ in gone]
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f[name] for _, f in mine) - len(gone),
                    sum(f[name] and sum(f.values()) == 1 for _, f in mine), sum(q for q, _ in marks), sum(t for _, t in marks)]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return out


def test_every_order_matches_applying_the_filters(spark):
    rng = random.Random(13)
    texts = [None, "", " \n", "SHOUT " * 210, "word " * 300, "a|b"]
    for _ in range(40):
        words = [f"w{rng.randint(0, rng.choice([50, 900]))}" for _ in range(rng.choice([20, 190, 199, 200, 400]))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words + rng.choice([[], ["A" * 60], ["100%"]])))
    rows = [(rng.choice([None, *range(90)]), rng.choice(texts), rng.choice(["en", "de", None, ""])) for _ in range(400)]
    labels = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, 90, 2)}
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, copy string")
    marks = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()] + [(0, None, None), (None, 1, 1)],
                                  "doc_id long, quality int, toxic int")
    got = audit_text_filters(docs.repartition(3), marks).collect()
    want = by_hand(rows, labels)
    assert len(got) == len(want)
    for r in got:
        assert [r[c] for c in COUNTS] == want[r.part, r.filter_order, r.step], r
    assert audit_text_filters(docs.where("doc_id > 99"), marks).count() == 0


def test_survivors_of_every_subset():
    rng = np.random.default_rng(1)
    masks, weights = rng.integers(0, 32, 50), rng.integers(0, 9, (50, 2))
    states = subset_survivors(masks, weights, 5)
    for subset in range(32):
        assert (states[subset] == weights[(masks & subset) == 0].sum(axis=0)).all()


def test_null_conditions_pass(spark):
    rows = spark.createDataFrame([(None, True), (True, None)], "x boolean, good boolean")
    got = {(r.filter_order, r.step): r for r in
           audit_orders(rows.selectExpr("*", "'p' part"), "part", {"X": rows.x}, rows.good, rows.good).collect()}
    assert (got["X", 1].kept, got["X", 1].good_lost) == (1, 0)
