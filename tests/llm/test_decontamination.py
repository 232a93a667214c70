"""Benchmark passages in training texts, against a direct comparison of every window.  All texts are made up."""

import random
import re

from ledgerlake.llm.decontamination import longest_matches, mark_overlaps, remove_contaminated


def words_of(text):
    return re.findall(r"[0-9a-z\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, bench, window):
    sought = {}
    for item, text in bench:
        w = words_of(text)
        for i in range(max(len(w) - window + 1, min(len(w), 1))):
            sought.setdefault(tuple(w[i:i + window]), set()).add("" if item is None else str(item))
    out = []
    for text in docs:
        w, items = words_of(text), set()
        hit = [False] * len(w)
        for n in {len(s) for s in sought}:
            for i in range(len(w) - n + 1):
                found = sought.get(tuple(w[i:i + n]))
                if found:
                    items |= found
                    hit[i:i + n] = [True] * n
        out.append((len(w), hit, sorted(items)))
    return out


def corpus():
    rng = random.Random(12)
    vocabulary = [f"w{i}" for i in range(30)] + ["Été", "x9", "ß"]
    draw = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    bench = [(i, draw(rng.randint(6, 40))) for i in range(30)]
    bench += [(40, "Lone"), (41, "a B"), (42, None), (43, " ?! "), (5, draw(20)), (None, draw(12)), (44, bench[3][1]),
              (45, draw(9000))]
    texts = [None, "", " -- ", "lone", "A-b", "a b" * 3]
    for _ in range(150):
        parts = [draw(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 2)):
            w = (rng.choice(bench)[1] or "").split()
            a = rng.randint(0, 6)
            parts += [", ".join(w[a:a + rng.randint(1, 40)]).upper().replace("É", "é").replace("SS", "ß"), draw(5)]
        texts.append("\n".join(parts))
    return texts + texts[10:20], bench


def test_hits_match_a_direct_search(spark):
    texts, bench = corpus()
    docs = spark.createDataFrame([(i % 150, t, "x", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, hits string, row int").repartition(3)
    items = spark.createDataFrame(bench, "item_id long, text string")
    # Small shards and blocks, so that several of each are searched.
    for options in ({}, {"shard_bytes": 2000, "block_bytes": 5000}):
        out = {r.row: r for r in mark_overlaps(docs, items, window=6, **options).collect()}
        assert len(out) == len(texts)
        for i, (n, hit, found) in enumerate(by_hand(texts, bench, 6)):
            got = [False] * n
            for start, length in out[i].hits:
                assert not any(got[max(start - 1, 0):start + length])
                got[start:start + length] = [True] * length
            assert (out[i].n_words, got, out[i]["items"]) == (n, hit, found), texts[i]
    clean = remove_contaminated(docs, items, window=6)
    assert clean.columns == docs.columns
    assert {r.row for r in clean.collect()} == {i for i, r in out.items() if not r["items"]}


def test_longest_matches(spark):
    texts, bench = corpus()
    bench = [(i, t) for i, (_, t) in enumerate(bench) if len(words_of(t)) < 100]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    out = {int(r.item_id): r for r in
           longest_matches(docs, spark.createDataFrame(bench, "item_id long, text string"), shard_bytes=3000).collect()}
    joined = ["|" + "|".join(words_of(t)) + "|" for t in texts]
    for i, t in bench:
        w = words_of(t)
        best = max((n for a in range(len(w)) for n in range(1, len(w) - a + 1)
                    if any("|" + "|".join(w[a:a + n]) + "|" in j for j in joined)), default=0)
        if not best:
            assert i not in out
            continue
        r = out[i]
        assert r.length == best
        assert words_of(texts[r.doc_id])[r.start:r.start + best] == w[r.item_start:r.item_start + best]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert mark_overlaps(docs.where("doc_id = 2"), items).count() == 0
    row = mark_overlaps(docs, items.where("item_id = 2")).first()
    assert (row.n_words, row.hits, row["items"]) == (2, [], [])
    assert longest_matches(docs, items.where("item_id = 2")).count() == 0
