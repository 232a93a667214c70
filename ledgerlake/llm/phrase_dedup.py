"""Remove passages that recur word for word, found by Aho-Corasick automata over word sequences.

1. *Confirm*: hashes tell which phrases recur in the corpus.  Each one is read once, from the first text that holds it.
2. *Compile*: a phrase goes to the texts that hold it, without its place there.  Each shard of texts compiles the phrases
   it got into one automaton, whose size follows the shard, never the corpus.
3. *Stream*: all texts of the shard run through the automaton, which locates every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from ledgerlake.llm.frames import add_columns, ready, texts_of
from ledgerlake.llm.repeated_windows import compared_runs, keyed, probe_of_run, single_windows, unkeyed, word_tokens
from ledgerlake.llm.token_hashes import slices
from ledgerlake.session import written


def confirmed_phrases(texts: DataFrame, length: int, anchor: int, job: str) -> DataFrame:
    """Which recurring phrases each text of ``keyed()`` holds: ``_id``, ``_key`` and ``source``, the ``_id``, ``_key`` and
    first word of the place where the phrase is read.  A text's phrases together cover all that recurs in it: along each
    unbroken stretch of recurring windows, they are every ``length``-th one, the first and the last."""
    runs = written(compared_runs(texts, "text", word_tokens, length, anchor, job).where("settled or probe")
                   .select("_id", "_key", "start", "n", "anchor", "first", "settled", "probe"), job)
    probes = runs.where("probe").groupBy("_id", "_key").agg(F.collect_list(probe_of_run()).alias("probes"))
    windows = written(single_windows(texts.select("_id", "_key", "text"), probes, "text", word_tokens, length), job)
    again = (windows.groupBy("content", "head")
             .agg(F.count(F.lit(1)).alias("rows"), F.min(F.struct("_id", "_key", "start")).alias("first")).where("rows > 1"))
    single = windows.where("not settled").join(again, ["content", "head"])
    recurring = (runs.where("settled").select("_id", "_key", "start", "n", "first")
                 .union(single.select("_id", "_key", "start", F.lit(1), "first")))
    along, last = Window.partitionBy("_id", "_key").orderBy("start"), F.col("start") + F.col("n") - 1
    whole = F.ceil(F.col("start") / length) * length
    opens = F.coalesce(F.lag(last).over(along) + 1 != F.col("start"), F.lit(True))
    closes = F.coalesce(F.lead("start").over(along) != last + 1, F.lit(True))
    chosen = F.array_distinct(F.array_compact(F.array(
        F.when(opens, F.col("start")), F.when(whole <= last, whole), F.when(closes, last))))
    return (recurring.withColumn("at", chosen).select("_id", "_key", "start", "first", F.explode("at").alias("at"))
            .select("_id", "_key", F.struct(F.col("first._id").alias("id"), F.col("first._key").alias("key"),
                                            (F.col("first.start") + F.col("at") - F.col("start")).alias("start")).alias("source")))


def _read_phrases(length: int):
    """The words of each phrase that a text is the source of."""
    def run(batches):
        for batch in batches:
            starts = batch.column("starts")
            for i, text in enumerate(texts_of(batch, "text")):
                words = text.as_buffer().to_pybytes().split()
                at = starts[i].values
                phrases = [b" ".join(words[s:s + length]) for s in at.to_pylist()]
                same = pa.array(np.full(len(at), i))
                yield pa.RecordBatch.from_arrays([batch.column("_id").take(same), batch.column("_key").take(same), at,
                                                  pa.array(phrases, pa.binary()).cast(pa.string())],
                                                 names=["id", "key", "start", "phrase"])
    return run


def occurrences(shard: list[list[bytes]], phrases: Iterable[bytes], length: int) -> list[np.ndarray]:
    """For each text of the shard, marks of the words inside any occurrence of a phrase of ``length`` words."""
    numbers: dict[bytes, int] = {}
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    for phrase in phrases:
        automaton.add_word(tuple([numbers.setdefault(w, len(numbers) + 1) for w in phrase.split()]))
    marks = [np.zeros(len(words), bool) for words in shard]
    if len(automaton):
        automaton.make_automaton()
        for words, mark in zip(shard, marks, strict=True):
            if len(words) >= length:
                for end, _ in automaton.iter(tuple([numbers.get(w, 0) for w in words])):
                    mark[end - length + 1:end + 1] = True
    return marks


def remove_repeated_phrases(docs: DataFrame, length: int = 35, anchor: int = 14, shard_bytes: int = 1 << 21,
                            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each word covered by a run of ``length`` consecutive words that also starts anywhere else,
    in the same text or another.  Words are runs without ASCII white space, compared as they stand.
    Phrases are judged on the input.

    Returns all columns of ``docs`` with ``kept`` (the remaining words joined by one space), ``n_words``
    and ``n_removed``; those names replace columns of the same name.  A null, empty or blank text has no
    words and keeps the empty text; repeated rows remove each other.
    """
    ready(docs.sparkSession)
    texts = keyed(docs, id_col, text_col)
    held = written(confirmed_phrases(texts, length, anchor, "repeated_phrases"), "repeated_phrases")
    sources = (held.groupBy(F.col("source.id").alias("_id"), F.col("source.key").alias("_key"))
               .agg(F.collect_set("source.start").alias("starts")))
    # Rows that repeat an id and text are each read as a source, hence the set of phrases for each text.
    read = texts.join(sources, ["_id", "_key"]).mapInArrow(_read_phrases(length), "id long, key long, start long, phrase string")
    phrases = (held.select("_id", "_key", "source.*").join(read, ["id", "key", "start"])
               .groupBy("_id", "_key").agg(F.collect_set("phrase").alias("phrases")))
    joined = texts.join(phrases, ["_id", "_key"], "left")

    def cut(batch: pa.RecordBatch) -> list:
        lists = batch.column("phrases")
        kept, counts, removed = [], [], []
        for i, data, at in slices(texts_of(batch, "text"), shard_bytes):
            raw = data.tobytes()
            shard = [raw[a:b].split() for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            phrases = set(lists.slice(i, len(shard)).flatten().cast(pa.binary()).to_pylist())
            for words, mark in zip(shard, occurrences(shard, phrases, length), strict=True):
                gone = int(mark.sum())
                left = words if not gone else [words[j] for j in np.flatnonzero(~mark).tolist()]
                kept.append(b" ".join(left))
                counts.append(len(words))
                removed.append(gone)
        return [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()),
                pa.array(removed, pa.int64())]

    made = add_columns(joined, [StructField("kept", StringType()), StructField("n_words", LongType()),
                                StructField("n_removed", LongType())], cut, drop=("_id", "_key", "phrases"))
    return unkeyed(made, docs, text_col, ["kept", "n_words", "n_removed"])
