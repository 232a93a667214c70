"""BPE against the public encoder, packing round trips and shard placement.  All texts are made up."""

import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from pyspark.sql import functions as F

from ledgerlake.llm.byte_bpe import SPLIT, decode_bytes, encode_bytes, read_ranks
from ledgerlake.llm.hash_tree import grown, layout, place, shard_rows
from ledgerlake.llm.packing import WordIds, pack, set_marks_apart

ODD = [None, "", " ", "  ", "\n\n a", "a  b", "a \n b", "don't we'll  it's", "x y   z", "naïve 漢字 🙂🙂 ÀÈ", "</s><|endoftext|> <|endoftext|>",
       "é ́x", "a" * 3000, "ab" * 500 + " 12345,,,,!!", "\t\ttabs\x0b\x0c\r\n end ", " lead", "trail ", "İstanbul ı ß Σς"]


def texts(seed=1):
    rng = random.Random(seed)
    alphabet = "abcdeéßth   \n\n'.,19İ漢 "
    return ODD + ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 400))) for _ in range(200)]


def test_bpe_equals_the_public_encoder_and_decodes(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, tokens string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    public = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})
    for r in decode_bytes(encode_bytes(docs)).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == public.encode_ordinary(r.text or ""), r.text
        assert bytes(r.decoded) == (r.text or "").encode()


def test_pieces_hold_every_token_once(spark):
    rows = list(enumerate(texts(2) * 3))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    out = pack(docs, size=256, open_windows=4).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in out:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in rows:
        own = sorted(pieces[i], key=lambda r: r.start)
        ids = [x for r in own for x in np.frombuffer(r.ids, "<u4").tolist()]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], text
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) * 256 < 1.05 * sum(r.length for r in out) + 512
    assert pack(docs.where("doc_id < 0")).count() == 0


def test_words_are_learned_once_whatever_their_case_and_marks():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known, public = WordIds(path, limit=12), Tokenizer.from_file(path)
    parts = ["Word, word. WORD! word?!", "Été. été, ÉTÉ İ. a×. x&&&", "<|EndOfText|> a<|endoftext|>. <|ENDOFTEXT|>", "", "s's. don'T!"]
    for texts, n_words in (parts[:1], 5), (parts, None):
        encoded = [t.encode() for t in texts]
        data, at = set_marks_apart(np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)]))
        raw = known.fold(data.tobytes())
        words = [raw[a:b].split() for a, b in itertools.pairwise(at.tolist())]
        known.learn(set().union(*words))
        assert n_words is None or len(known) == n_words  # word , . ! ?!
        for text, own in zip(texts, words, strict=True):
            assert np.frombuffer(b"".join(known[w] for w in own), "<u4").tolist() == public.encode(text, add_special_tokens=False).ids


def test_one_more_shard_only_takes_rows_and_slots_have_no_gaps(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "'a' as weight").union(
        spark.createDataFrame([(None, "b"), (5, "b"), (5, "b")], "doc_id long, weight string"))
    rows = shard_rows(docs, layout(24)).collect()
    assert len(rows) == 20_003
    assert all(r.grown_shard in (r.shard, 24) for r in rows)
    sizes = Counter(r.shard for r in rows)
    assert len(sizes) == 24 and max(sizes.values()) < 1.25 * min(sizes.values())
    for s, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(n))


def test_every_layout_grows_into_the_next(spark):
    ids = spark.range(1_000).select(F.col("id").cast("string").alias("key"))
    trees = [layout(n) for n in range(1, 42)]
    assert all(grown(a) == b for a, b in zip(trees, trees[1:]))
    for r in ids.select(F.array(*[place(F.col("key"), t) for t in trees]).alias("shards")).collect():
        assert all(b in (a, n) for n, (a, b) in enumerate(zip(r.shards, r.shards[1:]), 1))


def test_a_heavier_rack_takes_rows_only_into_its_region(spark):
    tree = layout(16)
    heavier = [s if s.rack != 1 else type(s)(s.region, s.rack, s.shard, 2.0) for s in tree]
    docs = spark.range(5_000).withColumnRenamed("id", "doc_id")
    a = {r.doc_id: r.shard for r in shard_rows(docs, tree).collect()}
    b = {r.doc_id: r.shard for r in shard_rows(docs, heavier).collect()}
    region = {s.shard: s.region for s in tree}
    moved = [(a[i], b[i]) for i in a if a[i] != b[i]]
    assert moved and all(region[to] == 0 for _, to in moved)


@pytest.mark.parametrize("n", [1, 9])
def test_small_trees(spark, n):
    docs = spark.range(100).withColumnRenamed("id", "doc_id")
    assert {r.shard for r in shard_rows(docs, layout(n)).collect()} <= set(range(n))
    assert len(grown(layout(n))) == n + 1
