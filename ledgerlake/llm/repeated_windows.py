"""Find every window of ``length`` tokens whose content also starts anywhere else in the corpus.

Windows are grouped by hashes of ever larger parts of them, and a window leaves as soon as no other can
equal it; after the last pass, the groups with two or more members are exactly the repeated windows.
(Sorting all suffixes by their tokens would shuffle a row for every token of the corpus in each pass.)
Three parts are compared:

1. the *anchor*: the run of ``anchor`` tokens with the smallest hash inside the window.  Equal
   windows have the same anchor at the same place, and neighbouring windows share theirs, so one row
   stands for a whole run of windows.  Runs with an anchor of their own are done.
2. the *span*: all tokens that the run's windows cover.  Runs with equal spans repeat as a whole.
3. the single windows of the spans that are left, one row for each different span.

Each pass counts with map-side aggregation, so an anchor that a third of all texts share costs one
row for each task, and no task gathers a group.  Parts are compared by 64-bit hashes; two windows count as equal
if their anchors and their whole contents agree, 128 bits together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.frames import texts_of
from ledgerlake.llm.token_hashes import (BYTE_VALUES, PIECE, U, mix, powers, running_sums, slices, stretch,
                                         word_bounds, word_hashes)
from ledgerlake.session import written

Tokens = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def byte_tokens(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return data, at


def word_tokens(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start, end, first = word_bounds(data, at)
    return word_hashes(data, start, end), first


def _values(tokens: np.ndarray) -> np.ndarray:
    return BYTE_VALUES[tokens] if tokens.dtype == np.uint8 else tokens


def anchored_runs(tokens: np.ndarray, at: np.ndarray, length: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with a common anchor: text index, first window's start in the text, number of
    windows, anchor hash, span hash."""
    places = length - anchor + 1
    low = U((1 << 20) - 1)
    for p in range(0, len(tokens) - length + 1, PIECE):
        values = _values(tokens[p:p + PIECE + length - 1])
        sums = running_sums(values)
        begin = np.arange(len(values) - anchor + 1)
        heads = stretch(sums, begin, begin + anchor)
        # The smallest hash in each window; the leftmost of equal ones, which holds for equal windows alike.
        least, wide = (heads & ~low) | begin.astype(U), 1
        while wide * 2 <= places:
            least, wide = np.minimum(least[:-wide], least[wide:]), wide * 2
        if wide < places:
            rest = places - wide
            least = np.minimum(least[:-rest], least[rest:])
        where = (least & low).astype(np.int64)
        text = np.searchsorted(at, np.arange(p, p + len(where)), side="right") - 1
        whole = np.arange(p, p + len(where)) + length <= at[text + 1]
        new = np.ones(len(where), bool)
        new[1:] = (where[1:] != where[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(where)) - 1
        first, last = first[whole[first]], last[whole[first]]
        if len(first):
            span = stretch(sums, first, last + length) ^ mix((where[first] - first).astype(U) + U(1))
            yield text[first], first + p - at[text[first]], last - first + 1, heads[where[first]], span


def _runs(tokens_of: Tokens, length: int, anchor: int, text_col: str):
    def run(batches):
        for batch in batches:
            ids, keys = batch.column("_id"), batch.column("_key")
            for i, data, at in slices(texts_of(batch, text_col)):
                for text, start, n, head, span in anchored_runs(*tokens_of(data, at), length, anchor):
                    rows = pa.array(text + i)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(rows), keys.take(rows), pa.array(start), pa.array(n.astype(np.int32)),
                         pa.array(head.view(np.int64)), pa.array(span.view(np.int64))],
                        names=["_id", "_key", "start", "n", "anchor", "span"])
    return run


def _windows(tokens_of: Tokens, length: int, text_col: str):
    """One row for each window of the runs in ``probes``: its content's hash with its run's anchor."""
    def run(batches):
        for batch in batches:
            probes = batch.column("probes")
            per_text = np.diff(np.asarray(probes.offsets))
            flat = probes.flatten()
            begins, counts, anchors, done = (flat.field(i).to_numpy(zero_copy_only=False)
                                             for i in range(4))
            edge = np.concatenate([[0], np.cumsum(per_text)])
            for i, data, at in slices(texts_of(batch, text_col)):
                tokens, first = tokens_of(data, at)
                rows = np.arange(edge[i], edge[i + len(at) - 1])
                owner = np.searchsorted(edge, rows, side="right") - 1
                out = []
                for r, text in zip(rows, owner, strict=True):
                    b, n = int(begins[r]), int(counts[r])
                    lo = int(first[text - i]) + b
                    sums = running_sums(_values(tokens[lo:lo + n + length - 1]))
                    k = np.arange(n)
                    out.append((np.full(n, text), k + b, stretch(sums, k, k + length),
                                np.full(n, anchors[r]), np.full(n, done[r])))
                if out:
                    text, start, content, head, settled = map(np.concatenate, zip(*out, strict=True))
                    take = pa.array(text)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("_id").take(take), batch.column("_key").take(take), pa.array(start),
                         pa.array(content.view(np.int64)), pa.array(head.astype(np.int32)),
                         pa.array(settled.astype(bool))],
                        names=["_id", "_key", "start", "content", "head", "settled"])
    return run


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``text``, ``_id``, ``_key`` and ``row``, a struct of all other columns, so that none can clash.  Rows that agree
    in id and text share a key, so repeated ids, missing ids and repeated rows join without multiplying."""
    rest = [F.col(c) for c in docs.columns if c != text_col]
    return docs.select(F.struct(*rest, F.lit(None).alias("_")).alias("row"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("_id"), F.xxhash64(F.col(text_col)).alias("_key"))


def unkeyed(made: DataFrame, docs: DataFrame, text_col: str, new: list[str]) -> DataFrame:
    """The columns of ``docs`` again, from rows of ``keyed()``, with the columns ``new`` in place of any of their names."""
    return made.select(*[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c not in new],
                       *new)


def compared_runs(texts: DataFrame, text_col: str, tokens_of: Tokens, length: int, anchor: int, job: str) -> DataFrame:
    """The runs of windows of ``keyed()`` texts whose anchor stands elsewhere too: ``_id``, ``_key``, ``start``, ``n``, ``anchor``,
    ``first`` (``_id``, ``_key``, ``start`` of the first run with an equal span), ``settled`` (there are several) and ``probe``
    (the run stands for its span where single windows have to be compared).

    The small tables of shared anchors and spans are written before the joins, so that Spark can split
    an anchor or span that very many texts share.
    """
    runs = texts.select("_id", "_key", text_col).mapInArrow(
        _runs(tokens_of, length, anchor, text_col), "_id long, _key long, start long, n int, anchor long, span long")
    rows = F.count(F.lit(1)).alias("rows")
    shared = written(runs.groupBy("anchor").agg(rows).where("rows > 1").select("anchor"), job)
    found = written(runs.join(shared, "anchor"), job)
    spans = written(found.groupBy("anchor", "span").agg(rows, F.min(F.struct("_id", "_key", "start")).alias("first")), job)
    # Only under an anchor with several spans can single windows still agree where spans don't.
    several = spans.groupBy("anchor").agg(F.count(F.lit(1)).alias("spans")).where("spans > 1")
    spans = written(spans.join(several, "anchor", "left"), job)
    return (found.join(spans, ["anchor", "span"])
            .withColumn("settled", F.col("rows") > 1)
            .withColumn("probe", F.col("spans").isNotNull() & (F.col("first") == F.struct("_id", "_key", "start"))))


def probe_of_run() -> Column:
    return F.struct("start", "n", F.col("anchor").bitwiseAND(0x7FFFFFFF).cast("int").alias("head"), "settled")


def single_windows(texts: DataFrame, probes: DataFrame, text_col: str, tokens_of: Tokens, length: int) -> DataFrame:
    """The windows of the runs in ``probes`` (``_id``, ``_key`` and a list of ``probe_of_run()``), one row each."""
    return (texts.join(probes, ["_id", "_key"])
            .mapInArrow(_windows(tokens_of, length, text_col),
                        "_id long, _key long, start long, content long, head int, settled boolean"))


def repeated_starts(texts: DataFrame, text_col: str, tokens_of: Tokens, length: int, anchor: int,
                    job: str) -> DataFrame:
    """For each text of ``keyed()`` with repeated windows: ``_id``, ``_key`` and ``repeats``, a list of
    (start, n): the windows at ``start`` .. ``start + n - 1`` also start elsewhere.

    ``texts`` is joined with all its columns: a caller that joins the result with the same ``texts`` reuses that shuffle.
    """
    marked = compared_runs(texts, text_col, tokens_of, length, anchor, job)
    by_text = written(marked.where("settled or probe").groupBy("_id", "_key").agg(
        F.collect_list(F.when(F.col("settled"), F.struct("start", "n"))).alias("whole"),
        F.collect_list(F.when(F.col("probe"), probe_of_run())).alias("probes")), job)
    probes = by_text.where(F.size("probes") > 0).select("_id", "_key", "probes")
    windows = single_windows(texts, probes, text_col, tokens_of, length)
    again = windows.groupBy("content", "head").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("content", "head")
    single = (windows.where("not settled").join(again, ["content", "head"]).groupBy("_id", "_key")
              .agg(F.collect_list(F.struct("start", F.lit(1).alias("n"))).alias("single")))
    none = F.array().cast("array<struct<start:long,n:int>>")
    return (by_text.select("_id", "_key", "whole").join(single, ["_id", "_key"], "left")
            .select("_id", "_key", F.concat("whole", F.coalesce("single", none)).alias("repeats")))


def covered(repeats: list[dict] | None, n_tokens: int, length: int) -> np.ndarray:
    """Marks of the tokens that a repeated window covers."""
    edges = np.zeros(n_tokens + 1, np.int64)
    if repeats is not None and len(repeats):
        start, n = repeats
        np.add.at(edges, start, 1)
        np.add.at(edges, start + n + length - 1, -1)
    return np.cumsum(edges[:-1]) > 0
