"""Find benchmark passages inside training texts by suffix arrays, and drop the texts that hold any.

Training texts are dealt into shards of a few megabytes.  Each shard orders all its suffixes, as deep as
the longest benchmark text, and every suffix of every benchmark text is searched in that order word by
word: the range of training suffixes that still agree shrinks until none is left.  The last range gives
the longest verbatim match and its places; the range at the window's length gives every occurrence.
A shard is rebuilt from its texts alone, so a lost executor costs only its own shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ledgerlake.llm.frames import add_columns, ready, texts_of
from ledgerlake.llm.token_hashes import LOWER, U, slices, word_bounds, word_hashes

SPAN = StructType([StructField("start", LongType()), StructField("length", LongType())])
PIECE_WORDS = 4096

# Words are runs of ASCII letters, ASCII digits and characters beyond ASCII.
_bytes = np.arange(256)
BREAKS = ~((_bytes >= 0x80) | ((_bytes >= 0x30) & (_bytes <= 0x39)) | ((_bytes >= 0x61) & (_bytes <= 0x7A)))


def words_of(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case, and each text's first word, closed by their number."""
    data = LOWER[data]
    start, end, first = word_bounds(data, at, BREAKS)
    return word_hashes(data, start, end), first


@dataclass
class Block:
    """Benchmark texts to search for: their words one after another, where each begins, and their ids."""
    words: np.ndarray
    first: np.ndarray
    items: list[str]


class SuffixArray:
    """The suffixes of a shard's texts, ordered by their first ``depth`` words.

    ``codes`` holds the words' ranks from 1, with a 0 after each text; what follows a 0 has no meaning."""

    def __init__(self, words: np.ndarray, first: np.ndarray, depth: int):
        self.vocabulary, ranks = np.unique(words, return_inverse=True)
        texts = len(first) - 1
        self.begin = first + np.arange(texts + 1)
        self.codes = np.zeros(len(words) + texts + 1, np.int64)
        self.codes[np.arange(len(words)) + np.repeat(np.arange(texts), np.diff(first))] = ranks + 1
        self.order = self._sorted(depth)

    def _sorted(self, depth: int) -> np.ndarray:
        n, bits = len(self.codes), int(len(self.vocabulary) + 1).bit_length()
        done = max(1, 63 // bits)
        padded = np.concatenate([self.codes, np.zeros(done, np.int64)])
        keys = padded[:n].copy()
        for j in range(1, done):
            keys <<= bits
            keys |= padded[j:n + j]
        order = np.argsort(keys)
        rank, places, members = np.zeros(n + 1, np.int64), np.arange(n), order
        keys = keys[order]
        while True:
            new = np.ones(len(keys), bool)
            new[1:] = keys[1:] != keys[:-1]
            rank[members] = places[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
            tied = ~(new & np.append(new[1:], True))
            if done >= depth or not tied.any():
                return order
            places, members = places[tied], members[tied]
            keys = rank[members] * (n + 1) + rank[np.minimum(members + done, n)]
            within = np.argsort(keys)
            keys, members = keys[within], members[within]
            order[places] = members
            done *= 2

    def _lower_bound(self, low: np.ndarray, high: np.ndarray, depth: int, code: np.ndarray) -> np.ndarray:
        """In each range of suffixes that agree in ``depth`` words: the first whose next word is not below ``code``."""
        low, high = low.copy(), high.copy()
        left = np.flatnonzero(low < high)
        while len(left):
            middle = (low[left] + high[left]) // 2
            below = self.codes[self.order[middle] + depth] < code[left]
            low[left[below]] = middle[below] + 1
            high[left[~below]] = middle[~below]
            left = left[low[left] < high[left]]
        return low

    def search(self, block: Block) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For every length from 1 on: the places in the block whose next ``length`` words stand in the
        shard, with the range of suffixes that begin with them."""
        at = np.searchsorted(self.vocabulary, block.words)
        known = self.vocabulary[np.minimum(at, len(self.vocabulary) - 1)] == block.words
        code = np.where(known, at + 1, -1)
        end = np.repeat(block.first[1:], np.diff(block.first))
        place = np.arange(len(block.words))
        low, high = np.zeros(len(place), np.int64), np.full(len(place), len(self.order))
        length = 0
        while len(place):
            on = place + length < end[place]
            place, low, high = place[on], low[on], high[on]
            word = code[place + length]
            low = self._lower_bound(low, high, length, word)
            high = self._lower_bound(low, high, length, word + 1)
            on = (low < high) & (word > 0)
            place, low, high = place[on], low[on], high[on]
            length += 1
            if len(place):
                yield length, place, low, high


def _members(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges low .. high - 1, and the range that each is from."""
    size = high - low
    owner = np.repeat(np.arange(len(size)), size)
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + low[owner], owner


def occurrences(shard: SuffixArray, block: Block, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Marks of the words (in the shard's codes) inside any occurrence of a window, and the different
    pairs of text and block text that share one.  A block text of fewer words is one window."""
    edges = np.zeros(len(shard.codes) + 1, np.int64)
    owner = np.repeat(np.arange(len(block.items)), np.diff(block.first))
    size = np.diff(block.first)
    pairs = [np.empty(0, np.int64)]
    for length, place, low, high in shard.search(block):
        item = owner[place]
        whole = np.minimum(size[item], window) == length
        low, high, item = low[whole], high[whole], item[whole]
        if len(low):
            low, one, group = np.unique(low, return_index=True, return_inverse=True)
            at, part = _members(low, high[one])
            at = shard.order[at]
            np.add.at(edges, at, 1)
            np.add.at(edges, at + length, -1)
            # Each text meets each window once, each window its items once.
            text = np.searchsorted(shard.begin, at, side="right") - 1
            met = np.unique(part * len(shard.begin) + text)
            part, text = met // len(shard.begin), met % len(shard.begin)
            wanted = np.unique(group * len(size) + item)
            begin = np.searchsorted(wanted, part * len(size))
            each, pair = _members(begin, np.searchsorted(wanted, (part + 1) * len(size)))
            pairs.append(np.unique(text[pair] * len(size) + wanted[each] % len(size)))
        if length == window:
            break
    both = np.unique(np.concatenate(pairs))
    return np.cumsum(edges[:-1]) > 0, both // max(len(size), 1), both % max(len(size), 1)


def benchmark_blocks(benchmark: DataFrame, window: int, id_col: str, text_col: str,
                     block_bytes: int = 1 << 25) -> Iterator[Block]:
    """The benchmark's words in blocks of a bounded size, one after another, each small enough to send to
    every task.  Texts of over ``PIECE_WORDS`` words come in pieces that overlap by all but one word of a window."""
    def run(batches):
        for batch in batches:
            ids = batch.column("item")
            for i, data, at in slices(texts_of(batch, "text")):
                words, first = words_of(data, at)
                rows, parts = [], []
                for t in range(len(at) - 1):
                    for a in range(first[t], max(first[t + 1] - window + 1, first[t] + 1), PIECE_WORDS):
                        piece = words[a:min(a + PIECE_WORDS + window - 1, first[t + 1])]
                        if len(piece):
                            rows.append(i + t)
                            parts.append(piece.tobytes())
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows, pa.int64())), pa.array(parts, pa.binary())],
                                                 names=["item", "words"])

    pieces = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"),
                              F.col(text_col).alias("text")).mapInArrow(run, "item string, words binary")
    items, words, size = [], [], 0

    def block() -> Block:
        return Block(np.concatenate([np.empty(0, U), *words]), np.concatenate([[0], np.cumsum([len(w) for w in words])])
                     .astype(np.int64), list(items))

    for row in pieces.toLocalIterator():
        if size + len(row.words) > block_bytes and items:
            yield block()
            items, words, size = [], [], 0
        items.append(row.item)
        words.append(np.frombuffer(row.words, U))
        size += len(row.words)
    yield block()


def mark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 10, shard_bytes: int = 1 << 22,
                  block_bytes: int = 1 << 25, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """Find the words of each text that stand in any ``window`` consecutive words of a benchmark text.

    Words are runs of letters, digits and characters beyond ASCII; A-Z count as a-z.  A benchmark text
    with fewer words than a window is searched as a whole; one without words is never found.

    Returns all columns of ``docs`` with ``n_words``, ``hits`` (start and length of the unbroken stretches
    of such words) and ``items`` (ids of the benchmark texts found, as text, in order, each once); those
    names replace columns of the same name.  A null or empty text has no words.  Rows are judged one by
    one, so repeated rows and ids all come back; benchmark rows without an id count under the empty id.

    Nothing is shuffled.  The benchmark is sent to the tasks in blocks of ``block_bytes``; each block is
    one more pass over the texts.
    """
    spark = ready(docs.sparkSession).sparkContext
    fields = [StructField("n_words", LongType()), StructField("hits", ArrayType(SPAN)),
              StructField("items", ArrayType(StringType()))]
    out = docs.drop(*(f.name for f in fields))
    for number, block in enumerate(benchmark_blocks(benchmark, window, item_col, item_text_col, block_bytes)):
        sent = spark.broadcast((block.words, block.first, block.items))
        out = add_columns(out, fields, _marker(sent, window, shard_bytes, text_col, number > 0))
    return out


def _marker(sent, window: int, shard_bytes: int, text_col: str, again: bool):
    def run(batch: pa.RecordBatch) -> list:
        block = Block(*sent.value)
        depth = int(np.diff(block.first).max(initial=0))
        counts, spans, items = [], [], []
        before = (batch.column("hits").to_pylist(), batch.column("items").to_pylist()) if again else None
        for i, data, at in slices(texts_of(batch, text_col), shard_bytes):
            words, first = words_of(data, at)
            counts += np.diff(first).tolist()
            new_spans, new_items = [[] for _ in at[1:]], [[] for _ in at[1:]]
            if len(words) and len(block.words):
                shard = SuffixArray(words, first, min(depth, window))
                marks, text, item = occurrences(shard, block, window)
                for t in np.unique(text).tolist():
                    hit = marks[shard.begin[t]:shard.begin[t + 1] - 1]
                    if again:
                        for s in before[0][i + t]:
                            hit[s["start"]:s["start"] + s["length"]] = True
                    edge = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0))
                    new_spans[t] = [{"start": a, "length": b - a} for a, b in edge.reshape(-1, 2).tolist()]
                for t, k in zip(text.tolist(), item.tolist(), strict=True):
                    new_items[t].append(block.items[k])
            for t in range(len(at) - 1):
                old = before[1][i + t] if again else []
                spans.append(new_spans[t] or (before[0][i + t] if again else []))
                items.append(sorted({*old, *new_items[t]}))
        return [pa.array(counts, pa.int64()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
                pa.array(items, pa.list_(pa.string()))]
    return run


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose text shares no window with the benchmark, as ``mark_overlaps`` finds them."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return mark_overlaps(rows, benchmark, **options).where(F.size("hits") == 0).select("row.*")


def longest_matches(docs: DataFrame, benchmark: DataFrame, shard_bytes: int = 1 << 22, block_bytes: int = 1 << 25,
                    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                    item_text_col: str = "text") -> DataFrame:
    """For each benchmark text found at all, its longest stretch of words that stands in a training text
    word for word: ``item_id`` as text, ``length``, ``item_start``, and one of its places: ``doc_id``,
    ``start``.  Texts of over ``PIECE_WORDS`` words are searched in pieces of that length."""
    spark = ready(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = StructType([StructField("item_id", StringType()), StructField("length", LongType()),
                         StructField("item_start", LongType()), docs.schema["doc_id"], StructField("start", LongType())])
    found = None
    for block in benchmark_blocks(benchmark, 1, item_col, item_text_col, block_bytes):
        sent = spark.sparkContext.broadcast((block.words, block.first, block.items))
        part = docs.mapInArrow(_longest(sent, shard_bytes), schema)
        found = part if found is None else found.unionByName(part)
    best = F.max_by(F.struct("length", "item_start", "doc_id", "start"), "length").alias("best")
    return found.groupBy("item_id").agg(best).select("item_id", "best.*")


def _longest(sent, shard_bytes: int):
    def run(batches):
        block = Block(*sent.value)
        owner = np.repeat(np.arange(len(block.items)), np.diff(block.first))
        for batch in batches:
            for i, data, at in slices(texts_of(batch, "text"), shard_bytes):
                words, first = words_of(data, at)
                if not len(words) or not len(block.words):
                    continue
                shard = SuffixArray(words, first, int(np.diff(block.first).max()))
                length = np.zeros(len(block.items), np.int64)
                place, where = length.copy(), length.copy()
                for size, at_item, low, _ in shard.search(block):
                    item = owner[at_item]
                    length[item], place[item], where[item] = size, at_item, shard.order[low]
                item = np.flatnonzero(length)
                text = np.searchsorted(shard.begin, where[item], side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.items[k] for k in item], pa.string()), pa.array(length[item]),
                     pa.array(place[item] - block.first[item]), batch.column("doc_id").take(pa.array(text + i)),
                     pa.array(where[item] - shard.begin[text])],
                    names=["item_id", "length", "item_start", "doc_id", "start"])
    return run
