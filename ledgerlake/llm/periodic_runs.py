"""Find every stretch of words that repeats itself with a fixed period, and collapse it to one period.

A dictionary of basic factors names all stretches of 1, 2, 4, 8, ... words of a text, so that two of
them are equal exactly if their names are.  A run of period q holds two equal factors q words apart,
the longest power of two up to q long.  Occurrences of one factor that overlap by half or more lie in
an arithmetic progression, whose step is the factor's own period; whole progressions are therefore
paired by their ends instead of by all their members.  Each pair proposes a period, which is extended
to both sides by comparing names, longest factors first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ledgerlake.llm.frames import add_columns, ready, texts_of
from ledgerlake.llm.token_hashes import U, mix, slices, word_bounds, word_hashes

RUN = StructType([StructField(c, LongType()) for c in ("start", "length", "period")])


class Factors:
    """Names of a flat word sequence's factors by power of two.  A factor that stands once in its text
    has the name -1, and so has a place whose text ends within the factor."""

    def __init__(self, words: np.ndarray, first: np.ndarray):
        size = np.diff(first)
        self.text = np.repeat(np.arange(len(size)), size)
        self.end = np.repeat(first[1:], size)
        self.names: list[np.ndarray] = []
        self.groups: list[tuple[np.ndarray, np.ndarray]] = []
        places, keys = np.arange(len(words)), words ^ mix(self.text.astype(U) + U(1))
        while len(places):
            names = self._name(places, keys)
            width = 1 << (len(self.names) - 1)
            places = np.flatnonzero(names[:-1] >= 0)
            places = places[places + 2 * width <= self.end[places]]
            places = places[names[places + width] >= 0]
            keys = names[places].astype(np.int64) * len(names) + names[places + width]

    def _name(self, places: np.ndarray, keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys, kind="stable")
        keys, places = keys[order], places[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        several = ~(new & np.append(new[1:], True))
        places, new = places[several], new[several]
        names = np.full(len(self.text) + 1, -1, np.int32)
        names[places] = np.cumsum(new) - 1
        self.names.append(names)
        self.groups.append((places, new))
        return names

    def extend(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For places a < b with equal words: how far the words stay equal to the left and to the right."""
        left, right = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            names, width = self.names[k], 1 << k
            name = names[a + right]
            right += width * ((name >= 0) & (name == names[b + right]))
            at = a - left - width
            name = names[np.maximum(at, 0)]
            left += width * ((at >= 0) & (name >= 0) & (name == names[b - left - width]))
        return left, right


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges first .. last, and the range that each is from."""
    size = last - first + 1
    owner = np.repeat(np.arange(len(size)), size)
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + first[owner], owner


def _proposals(places: np.ndarray, new: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places of one factor, less than twice its length apart; of the pairs between two
    progressions, those that involve the last member of either."""
    gap = np.diff(places, prepend=0)
    head = np.flatnonzero(new | (gap > width // 2))
    tail = np.append(head[1:], len(places)) - 1
    group = np.cumsum(new)[head]
    inner = tail > head
    yield places[head[inner]], places[head[inner] + 1]
    a = np.arange(len(head))
    step = 1
    while len(a):
        a = a[a + step < len(head)]
        b = a + step
        near = (group[a] == group[b]) & (places[head[b]] - places[tail[a]] < 2 * width)
        a, b = a[near], b[near]
        member, pair = _spread(head[b], tail[b])
        yield places[tail[a]][pair], places[member]
        member, pair = _spread(head[a], tail[a])
        yield places[member], places[tail[b]][pair]
        step += 1


def find_runs(words: np.ndarray, first: np.ndarray, shortest: int = 12) -> tuple[np.ndarray, ...]:
    """Text, start in the text, length and smallest period of every run, in that order.

    ``words`` holds all texts' words as numbers, ``first`` each text's first word and the total.  A run
    has at least ``shortest`` words, 8 or more, and two periods, and no neighbouring word continues it."""
    if shortest < 8:
        raise ValueError("runs of fewer than 8 words can't be searched")
    factors = Factors(words, first)
    starts, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for k in range(2, len(factors.groups)):
        width = 1 << k
        found = list(_proposals(*factors.groups[k], width))
        a, period = np.concatenate([p for p, _ in found]), np.concatenate([q - p for p, q in found])
        fits = (period < 2 * width) & (period >= (width if k > 2 else 1))
        a, period = a[fits], period[fits]
        order = np.lexsort((a, period))
        a, period = a[order], period[order]
        # Within a factor's length, the same period belongs to the same run.
        fresh = np.ones(len(a), bool)
        fresh[1:] = (period[1:] != period[:-1]) | (a[1:] - a[:-1] >= width)
        starts.append(a[fresh])
        periods.append(period[fresh])
    a, period = np.concatenate(starts), np.concatenate(periods)
    left, right = factors.extend(a, a + period)
    start, length = a - left, left + right + period
    long = length >= np.maximum(shortest, 2 * period)
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # Of a stretch's periods, all but the smallest are multiples of it.
    least = np.ones(len(start), bool)
    least[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[least], length[least], period[least]
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    text = factors.text[start]
    return text, start - first[text], length, period


def join_words(data: np.ndarray, at: np.ndarray, start: np.ndarray, end: np.ndarray, first: np.ndarray,
               keep: np.ndarray) -> pa.LargeStringArray:
    """Each text's kept words, joined by one space."""
    kept = np.flatnonzero(keep)
    text = np.searchsorted(first, kept, side="right") - 1
    followed = np.append(text[1:] == text[:-1], False)[:len(kept)]
    data = data.copy()
    data[end[kept][followed]] = 0x20
    edges = np.zeros(len(data) + 2, np.int8)
    edges[start[kept]] += 1
    np.add.at(edges, end[kept] + followed, -1)
    inside = np.cumsum(edges, dtype=np.int8)[:len(data)].astype(bool)
    sizes = np.concatenate([[0], np.cumsum(inside)])[at]
    return pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(sizes.astype(np.int64)),
                                            pa.py_buffer(data[inside]))


def collapse_runs(docs: DataFrame, shortest: int = 12, text_col: str = "text") -> DataFrame:
    """Find the periodic runs of each text and keep one period of each.

    Words are runs without ASCII white space, compared as they stand.  A run is a stretch of at least
    ``shortest`` words and two periods whose words equal those one period on, and which no neighbouring
    word continues; runs may overlap.  A word goes if any run holds it after that run's first period.

    Returns all columns of ``docs`` with ``n_words``, ``runs`` (start, length and smallest period, by
    start, then period) and ``collapsed`` (the words that stay, joined by one space); those names replace
    columns of the same name.  A null, empty or blank text has no words, no runs and stays empty.  Rows
    are judged one by one, so repeated rows and ids all come back.  Work and memory follow a text's
    length times its logarithm.
    """
    ready(docs.sparkSession)

    def run(batch: pa.RecordBatch) -> list:
        counts, sizes, columns, texts = [], [], [], []
        for _, data, at in slices(texts_of(batch, text_col)):
            start, end, first = word_bounds(data, at)
            text, *found = find_runs(word_hashes(data, start, end), first, shortest)
            gone = np.zeros(len(start) + 1, np.int64)
            begin = first[text] + found[0]
            np.add.at(gone, begin + found[2], 1)
            np.add.at(gone, begin + found[1], -1)
            texts.append(join_words(data, at, start, end, first, np.cumsum(gone[:-1]) == 0).cast(pa.string()))
            counts.append(np.diff(first))
            sizes.append(np.bincount(text, minlength=len(at) - 1))
            columns.append(found)
        if not counts:
            return [pa.array([], pa.int64()), pa.array([], pa.list_(pa.struct([(c, pa.int64()) for c in RUN.names]))),
                    pa.array([], pa.string())]
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
        parts = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*columns, strict=True)]
        return [pa.array(np.concatenate(counts).astype(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(parts, names=RUN.names)),
                pa.concat_arrays(texts)]

    return add_columns(docs, [StructField("n_words", LongType()), StructField("runs", ArrayType(RUN)),
                              StructField("collapsed", StringType())], run)
