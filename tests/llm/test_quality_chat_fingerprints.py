"""Quality counts, chat round trips and fingerprints against plain definitions.  All texts and turns are made up."""

import random
import re
import time
from collections import Counter
from itertools import groupby

from pyspark.sql import functions as F

from ledgerlake.llm.adaptive_quality import add_features, judge
from ledgerlake.llm.chat_format import END, NEXT, format_conversations, read_conversations
from ledgerlake.llm.fingerprints import LANES, as_text, combine, fingerprint, likeness
from ledgerlake.llm.neighbours import with_next_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    seen = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) for k in range(5) if seen[tuple(words[i:i + 5])] > 1}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside))


def test_counts_match_their_definitions(spark):
    rng = random.Random(2)
    texts = [None, "", "\n\n", " a \n a \n a", "x\nx\ny\nx", "a b c d e a b c d e", "é|é #\xa0 z", "\na\n", "a" * 2000, "w x y z v " * 900]
    texts += ["".join(rng.choice("ab é\n#") for _ in range(rng.randint(0, 300))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in add_features(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(r.text), repr(r.text)


def test_thresholds_follow_the_group(spark):
    rng = random.Random(4)
    draw = lambda mark, n: " ".join(f"w{rng.randint(0, 9999)}{mark}" for _ in range(n))
    rows = [(i, draw("", 50), "en", "prose") for i in range(300)]
    rows += [(300 + i, draw("#" * (i % 3), 50), None, "code") for i in range(300)]
    rows += [(700, draw("##", 50), "en", "prose"), (701, None, "en", None), (702, "short text", "xx", "prose")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("kept", F.lit("x"))
    out = {r.doc_id: r for r in judge(docs).collect()}
    assert len(out) == len(rows)
    assert all(out[i].kept for i in range(600))  # marks are usual in the second group
    assert not out[700].kept and not out[700].base_failed
    assert out[701].base_failed and out[702].base_failed
    assert judge(docs.where("false")).count() == 0


def test_no_single_text_turns_a_small_group(spark):
    rng = random.Random(9)
    draw = lambda mark: " ".join(f"w{rng.randint(0, 9999)}{mark}" for _ in range(50))
    prose = [(i, draw(""), "en", f"prose{i % 4}") for i in range(900)]
    for n in (199, 200, 201):
        docs = spark.createDataFrame(prose + [(1000 + i, draw("#"), "en", "code") for i in range(n)],
                                     "doc_id long, text string, lang string, source string")
        assert judge(docs).where("kept AND source = 'code'").count() > 0.97 * n


def test_long_conversations_take_little_time(spark):
    turns = spark.range(30_000).selectExpr("1 AS conv_id", "id AS turn", "IF(id % 3 = 0, 'assistant', 'user') AS role",
                                           "concat('é turn <|', id, repeat(' word', 5)) AS text")
    began = time.monotonic()
    got = read_conversations(format_conversations(turns)).first()
    assert len(got.turns) == 30_000 and time.monotonic() - began < 20
    assert got.loss_text == "".join(f"é turn <|{i}" + " word" * 5 for i in range(0, 30_000, 3))


def test_chat_reads_back_and_masks_answers(spark):
    rng = random.Random(6)
    bits = ["<|", "|>", "<||", "<", "|", END, NEXT, "</s>[INST] ok [/INST]", "é🙂", "\n", " ", "hello", ""]
    rows = []
    for conv in [None, *range(60)]:
        for turn in range(rng.randint(1, 9)):
            text = "".join(rng.choice(bits) for _ in range(rng.randint(0, 6)))
            rows.append((conv, rng.choice([turn, turn, turn, None]), rng.choice(["user", "assistant", "sys<|", None]),
                         rng.choice([text, text, text, None]), 1))
    rows += rows[:5]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, _turns int")
    out = read_conversations(format_conversations(turns)).collect()
    expected = {}
    for conv, turn, role, text, _ in rows:
        expected.setdefault(conv, []).append((turn is None, turn or 0, role or "", text or ""))
    assert len(out) == len(expected)
    for r in out:
        want = [x[2:] for x in sorted(expected[r.conv_id])]
        assert [tuple(t) for t in r.turns] == want
        assert r.loss_text == "".join(t for role, t in want if role == "assistant")
        assert r.formatted.count(END) == len(list(groupby(want, key=lambda x: x[0])))


def test_fingerprints_add_up_and_ignore_order(spark):
    rng = random.Random(8)
    line = lambda: " ".join(f"w{rng.randint(0, 500)}" for _ in range(rng.randint(1, 30)))
    a, b, c = [line() for _ in range(12)], [line() for _ in range(3)], [line() for _ in range(12)]
    texts = {0: a, 1: a[::-1], 2: b, 3: a + b, 4: c, 5: a[:9] + c[:3], 6: a}
    rows = [(i, "\n".join(t)) for i, t in texts.items()] + [(7, None), (8, ""), (None, "x")]
    v = fingerprint(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"])
    got = {r.doc_id: r for r in v.withColumn("hex", as_text(F.col("vector"))).collect()}
    assert len(got) == 10 and all(len(r.vector) == LANES for r in got.values())
    assert got[0].hex == got[1].hex == got[6].hex != got[3].hex and got[7].hex == got[8].hex
    pick = lambda i, name: v.where(F.col("doc_id") == i).select(F.col("vector").alias(name))
    all_ = pick(0, "a").crossJoin(pick(2, "b")).crossJoin(pick(3, "ab")).crossJoin(pick(4, "c")).crossJoin(pick(5, "half"))
    r = all_.select((combine(F.col("a"), F.col("b")) == F.col("ab")).alias("added"),
                    (combine(F.col("ab"), F.col("b"), -1) == F.col("a")).alias("taken"),
                    likeness("a", "half").alias("near"), likeness("a", "c").alias("far")).first()
    assert r.added and r.taken and r.near > 0.5 > 0.35 > r.far


def test_very_frequent_word_pairs_keep_their_count(spark):
    texts = ["word " * 40_000, "word " * 30_000 + "other thing " * 5_000, "word " * 1_200_000, "word " * 600_000]
    v = fingerprint(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ["doc_id"])
    rows = {r.doc_id: r.vector for r in v.collect()}
    df = spark.createDataFrame([(rows[0], rows[1], rows[2], rows[3])], "a array<long>, b array<long>, c array<long>, d array<long>")
    near, same = df.select(likeness("a", "b"), likeness("c", "d")).first()
    assert near > 0.9 and same > 0.99


def test_each_text_meets_the_next_by_id(spark):
    rng = random.Random(10)
    ids = [None, None, 5, 5, 5, -(2 ** 62), 2 ** 62, 2 ** 62, *range(100, 160)]
    rows = [(i, rng.choice([None, "", "same", f"t{k}"])) for k, i in enumerate(ids)] + [(7, "twin"), (7, "twin")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for parts in (1, 4, 50):
        out = with_next_text(docs, parts).collect()
        assert sorted(map(repr, [(r.doc_id, r.text) for r in out])) == sorted(map(repr, rows))
        assert len({r.row for r in out}) == len(rows)
        order = sorted(out, key=lambda r: r.row)
        assert [r.doc_id for r in order] == sorted(ids + [7, 7], key=lambda i: (i is not None, i or 0))
        assert all(a.next_text == b.text and a.next_key == b.key for a, b in zip(order, order[1:] + order[:1], strict=True))
    assert with_next_text(docs.where("doc_id = 1"), 4).count() == 0
