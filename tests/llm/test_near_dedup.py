"""Near-duplicate groups against all pairs of shingle sets, and components against a search.  All texts are made up."""

import random

import pytest

from ledgerlake.operators.components import connected_components
from ledgerlake.llm.near_dedup import near_duplicates

LOW = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def shingles(text):
    w = (text or "").encode().translate(LOW).split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def by_hand(rows):
    sets = [shingles(t) for _, t in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for x, (i, _) in enumerate(rows):
        for y in range(x):
            both = len(sets[x] & sets[y])
            if both and 100 * both >= 85 * len(sets[x] | sets[y]):
                a, b = sorted((find(i), find(rows[y][0])))
                root[b] = a
    return {i: find(i) for i, _ in rows}


@pytest.mark.parametrize("block", [1024, 7])
def test_groups_match_all_pairs(spark, block):
    rng = random.Random(11)
    words = [f"Wörd{i}" for i in range(400)]
    texts = [None, "", "  \n", "one", "ONE", "two words", "Two  Words", "a b c d e", "a b c d f"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(40, 300))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 60))):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    order = list(range(len(texts)))
    rng.shuffle(order)
    rows = list(zip(order, texts, strict=True))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, id string").repartition(4)
    want = by_hand(rows)
    out = near_duplicates(docs, block=block).collect()
    assert {r.doc_id: r.component_id for r in out} == want
    for r in out:
        assert r.n_shingles == len(shingles(dict(rows)[r.doc_id])) and r.kept == (r.doc_id == r.component_id)


def test_shared_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(3, "a b c d e f g"), (3, "h i j k l m n"), (5, "h i j k l m n"), (None, "x y z"), (-1, "x y")],
                                 "doc_id long, text string")
    got = [(r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()]
    assert sorted(got, key=repr) == [(-1, -1, True), (3, 3, True), (3, 3, True), (5, 3, False), (None, None, True)]
    assert near_duplicates(docs.where("false")).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(7, 7), (300, 200), (200, 300)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in range(5, 40)}, 200: 200, 300: 200}


def test_two_copies_with_distant_signatures_are_one_group(spark):
    # 181 of 211 shingles are common (85.8 %), but 20 of 64 signature places differ, and no other text connects the two.
    rng = random.Random(336)
    words = [f"w{rng.randrange(10**6)}" for _ in range(200)]
    edited = ["edited" if i in (30, 90, 150) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == {1: 1, 2: 1}
