"""Group near-duplicate texts: minwise signatures, joined within a Hamming distance, confirmed on whole word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.frames import ready, texts_of
from ledgerlake.llm.token_hashes import LOWER, U, mix, running_sums, slices, stretch, word_bounds, word_hashes
from ledgerlake.operators.components import connected_components
from ledgerlake.session import written

SHINGLE = 5
# A signature has PLACES minwise values of 16 bits.  MISSED bounds the chance that a link is never tried, see ``reach``.
PLACES, MISSED = 64, 1e-8
_rng = np.random.default_rng(64)
XORS = _rng.integers(0, 2**32, PLACES, dtype=np.uint32)
FACTORS = _rng.integers(0, 2**31, PLACES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def reach(percent: int) -> tuple[int, int]:
    """The number of chunks that signatures are cut into, and of places in which they may differ.

    Each place of two sets with ``percent`` of their union in common differs with a chance of 1 - percent / 100, so such
    sets differ in no more places than allowed but for a chance of MISSED.  There are more than half as many chunks, so
    any two signatures within that distance have a chunk that differs in one place at most: none is left to chance."""
    apart = 1 - percent / 100

    def at_least(k: int, n: int) -> float:
        return sum(comb(n, i) * apart ** i * (1 - apart) ** (n - i) for i in range(k, n + 1))

    most = next(d for d in range(PLACES + 1) if at_least(d + 1, PLACES) < MISSED)
    return most // 2 + 1, most


def shingle_sets(texts: pa.LargeStringArray) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, as sorted hashes: runs of five words, or all words if there are fewer."""
    for _, data, at in slices(texts):
        low = LOWER[data]
        start, end, first = word_bounds(low, at)
        sums = running_sums(word_hashes(low, start, end))
        n = np.diff(first)
        size = np.minimum(n, SHINGLE)
        for a, m, k in zip(first.tolist(), n.tolist(), size.tolist(), strict=False):
            if not m:
                yield np.empty(0, U)
                continue
            begin = np.arange(a, a + m - k + 1)
            yield np.unique(stretch(sums, begin, begin + k))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The signature of each set, which must not be empty."""
    out = np.empty((len(sets), PLACES), np.uint16)
    i = 0
    while i < len(sets):
        j, total = i, 0
        while j < len(sets) and (j == i or total + len(sets[j]) < 1 << 15):
            total += len(sets[j])
            j += 1
        items = (np.concatenate(sets[i:j]) >> U(32)).astype(np.uint32)
        edges = np.concatenate([[0], np.cumsum([len(s) for s in sets[i:j - 1]])]).astype(np.int64)
        for p in range(PLACES):
            least = np.minimum.reduceat((items ^ XORS[p]) * FACTORS[p], edges)
            out[i:j, p] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
        i = j
    return out


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(texts_of(batch, "text")))
        full = [i for i, s in enumerate(sets) if len(s)]
        signed: list[bytes | None] = [None] * len(sets)
        for i, row in zip(full, signatures([sets[i] for i in full]), strict=True):
            signed[i] = row.tobytes()
        whole = [[int(mix(s ^ salt).sum(dtype=U).view(np.int64)) for s in sets] for salt in (U(1), U(2))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                                          *(pa.array(w, pa.int64()) for w in whole), pa.array(signed, pa.binary())],
                                         names=["id", "n_shingles", "set_a", "set_b", "signature"])


def chunk_keys(chunks: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """PLACES keys for each signature: for each place, its chunk without that place.  Signatures that differ in one
    place of a chunk share the key that leaves it out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, PLACES)
            values = mix(rows.astype(U) + (np.arange(PLACES, dtype=U) << U(20)) + U(1))
            keys = np.empty((len(rows), PLACES), U)
            for c in range(chunks):
                own = np.arange(c, PLACES, chunks)
                total = values[:, own].sum(axis=1, dtype=U)
                keys[:, own] = mix(total[:, None] - values[:, own] + own.astype(U) * U(0x9E3779B97F4A7C15))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(np.repeat(np.arange(len(rows)), PLACES))),
                                              pa.array(keys.ravel().view(np.int64))], names=["id", "key"])
    return run


def in_blocks(members: DataFrame, group: str, size: str, block: int) -> DataFrame:
    """``members`` with ``task``, so that any two members of a ``group`` of ``size`` rows meet in some task of at most about
    2 * ``block`` rows."""
    count = F.ceil(F.col(size) / block).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda other: F.xxhash64(
        F.col(group), F.least(F.col("_own"), other), F.greatest(F.col("_own"), other)))
    return (members.withColumn("_blocks", count).withColumn("_own", own).withColumn("task", F.explode(pairs))
            .drop("_blocks", "_own"))


def linked(members: DataFrame, links: Callable[[list[bytes]], list[tuple[int, int]]], column: str) -> DataFrame:
    """``links`` of each task's rows, as edges ``a``, ``b`` between ids.  A partition holds its tasks one after another."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def edges(table: pa.Table) -> pa.RecordBatch:
            task, ids = table["task"].to_numpy(), table["id"].to_numpy()
            values = table[column].to_pylist()
            cuts = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1).tolist(), len(task)]
            pairs = [(i + a, i + b) for i, j in zip(cuts[:-1], cuts[1:], strict=True) if j - i > 1
                     for a, b in links(values[i:j])]
            at = np.array(pairs, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(ids[at[:, 0]]), pa.array(ids[at[:, 1]])], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            task = batch.column("task").to_numpy()
            last = int(np.flatnonzero(task != task[-1])[-1]) + 1 if task[0] != task[-1] else 0
            if held and (last or held[-1].column("task")[-1].as_py() != task[-1]):
                # The held task may go on at the start of this batch.
                yield edges(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            elif last:
                yield edges(pa.Table.from_batches([batch.slice(0, last)]))
            held.append(batch.slice(last))
        if held:
            yield edges(pa.Table.from_batches(held))

    return (members.select("task", "id", column).repartition("task").sortWithinPartitions("task")
            .mapInArrow(run, "a long, b long"))


def spread(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever ``near`` connects: from each reached item only to items not reached yet."""
    out, left = [], np.arange(n)
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            at = queue.pop()
            close = near(at, left)
            out += [(at, i) for i in left[close].tolist()]
            queue += left[close].tolist()
            left = left[~close]
    return out


def close_signatures(most: int) -> Callable[[list[bytes]], list[tuple[int, int]]]:
    """Links between signatures that differ in at most ``most`` places."""
    def links(signed: list[bytes]) -> list[tuple[int, int]]:
        rows = np.frombuffer(b"".join(signed), np.uint16).reshape(-1, PLACES)
        return spread(len(rows), lambda i, left: (rows[left] != rows[i]).sum(axis=1) <= most)
    return links


def alike(percent: int) -> Callable[[list[bytes]], list[tuple[int, int]]]:
    """Links between sets with at least ``percent`` of their union in common, counted on the sets themselves."""
    def links(packed: list[bytes]) -> list[tuple[int, int]]:
        sizes = np.array([len(p) // 8 for p in packed])
        edges = np.concatenate([[0], np.cumsum(sizes)])
        items = np.unique(np.frombuffer(b"".join(packed), np.int64), return_inverse=True)[1]
        mark = np.zeros(items.max(initial=0) + 1, bool)

        def near(i: int, left: np.ndarray) -> np.ndarray:
            own = items[edges[i]:edges[i + 1]]
            mark[own] = True
            close = np.zeros(len(left), bool)
            # A set can't be alike if its size alone is too far off.
            fits = np.flatnonzero(100 * np.minimum(sizes[left], sizes[i]) >= percent * np.maximum(sizes[left], sizes[i]))
            for k in fits.tolist():
                j = left[k]
                both = np.count_nonzero(mark[items[edges[j]:edges[j + 1]]])
                close[k] = 100 * both >= percent * (sizes[i] + sizes[j] - both)
            mark[own] = False
            return close

        return spread(len(packed), near)
    return links


# Stands for a missing id while ids are compared; as the smallest number of all it is no likely id.
NO_ID = -(1 << 63)


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text",
                    block: int = 1024) -> DataFrame:
    """For each row of ``docs``: ``id_col``, ``n_shingles`` (distinct runs of five lower-cased words), ``component_id`` (the
    smallest id reachable over links, its own included) and ``kept`` (it is that smallest id).

    Two texts are linked if 100 * common shingles >= ``percent`` * all shingles of both.  Equal sets are one node.  The
    others become candidates if their signatures share a chunk but for one place and are near as a whole, see ``reach``.
    Candidates that hang together are then compared on their whole sets.  Large groups are compared in blocks of at most
    about ``block`` texts and ``block`` x 1024 shingles, and only links that join something new are kept, never all pairs.

    A text without words is linked with nothing.  Rows that share an id are one document; rows without one are a
    document of their own, which comes before all others and has a null ``component_id`` together with its group.
    """
    ready(docs.sparkSession)
    chunks, most = reach(percent)
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    signed = written(texts.mapInArrow(
        sign, "id long, n_shingles long, set_a long, set_b long, signature binary"), "near_signatures")
    sets = written(signed.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
                   .agg(F.min(F.struct("id", "signature")).alias("first"))
                   .select("set_a", "set_b", "n_shingles", "first.id", "first.signature"), "near_sets")

    keys = sets.select("id", "signature").mapInArrow(chunk_keys(chunks), "id long, key long")
    shared = written(keys.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1"), "near_keys")
    buckets = written(keys.join(shared, "key"), "near_buckets").join(sets.select("id", "signature"), "id")
    candidates = connected_components(linked(in_blocks(buckets, "key", "rows", block), close_signatures(most), "signature"))

    sizes = (candidates.join(sets.select(F.col("id").alias("node"), "n_shingles"), "node").groupBy("component")
             .agg(F.greatest(F.count(F.lit(1)), F.ceil(F.sum("n_shingles") / 1024)).alias("rows")))
    families = written(candidates.join(sizes, "component").withColumnRenamed("node", "id"), "near_families")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [s.tobytes() for s in shingle_sets(texts_of(batch, "text"))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "component", "rows")),
                                              pa.array(packed, pa.binary())], names=["id", "component", "rows", "shingles"])

    members = texts.join(families, "id").select("id", "component", "rows", "text").mapInArrow(
        pack, "id long, component long, rows long, shingles binary")
    links = linked(in_blocks(members, "component", "rows", block), alike(percent), "shingles")
    # A document with several sets, because rows share its id, links them.
    same = signed.where("n_shingles > 0").join(sets.select("set_a", "set_b", "n_shingles", F.col("id").alias("b")),
                                               ["set_a", "set_b", "n_shingles"]).select(F.col("id").alias("a"), "b")
    components = connected_components(links.unionAll(same))
    own = F.coalesce("component", "id")
    return (signed.join(components.withColumnRenamed("node", "id"), "id", "left")
            .select(F.nullif("id", F.lit(NO_ID)).alias(id_col), "n_shingles", F.nullif(own, F.lit(NO_ID)).alias("component_id"),
                    (own == F.col("id")).alias("kept")))
