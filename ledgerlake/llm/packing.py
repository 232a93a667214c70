"""Pack tokenized texts into fixed-length training sequences with a bounded number of open windows."""

from __future__ import annotations

import itertools
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from ledgerlake.llm.frames import ready, texts_of
from ledgerlake.llm.token_hashes import slices
from ledgerlake.session import written


MARKS = np.isin(np.arange(256), list(b".,;:!?&*#$%"))


def set_marks_apart(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 texts and where each begins, with a space between each Latin letter and one of the ``MARKS`` after it."""
    found = np.flatnonzero(MARKS[data[2:]]) + 2
    last, lead = data[found - 1], data[found - 2]
    # Not the signs for times and divided by, nor the dotted capital I, whose lower case ends with a mark of its own.
    accented = (lead >= 0xC3) & (lead <= 0xC5) & (last >= 0x80) & ~np.isin(last, [0x97, 0xB7, 0xB0])
    found = found[((last | 32) >= 97) & ((last | 32) <= 122) | accented]
    return np.insert(data, found, 32), at + np.searchsorted(found, at)


class WordIds(dict):
    """Ids of the white-space separated words seen so far, as little-endian 32-bit integers.

    For vocabularies that ignore case, drop white space and close each word with a suffix, a text's ids are its words'
    ids in a row, and the ``MARKS`` after a letter have ids of their own.  At ``limit`` words only those of the texts
    at hand stay.
    """

    def __init__(self, path: str, limit: int = 700_000) -> None:
        super().__init__()
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        self.letters = Tokenizer(self.tokenizer.model)  # for words of a-z, which stand in the vocabulary as they are
        self.letters.pre_tokenizer = WhitespaceSplit()
        suffix = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.whole = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]

    def fold(self, text: bytes) -> bytes:
        """``text`` with A-Z in lower case, so that fewer words differ; as it is if that would make a token that the
        vocabulary only knows in its own case."""
        low = text.lower()
        return text if any(token in low for token in self.whole) else low

    def learn(self, words: set[bytes]) -> None:
        """Encode the words that are new, all at once."""
        new = words.difference(self)
        if len(self) + len(new) > self.limit:
            kept = {w: self[w] for w in words.intersection(self)}
            self.clear()
            self.update(kept)
        simple = [w for w in new if w.isalpha() and w.islower()]
        plain, odd = [], []
        others = list(new.difference(simple))
        for w, low in zip(others, b" ".join(others).decode().lower().split(" ") if others else (), strict=True):
            (plain if low.isalpha() else odd).append(w)  # lower-casing may make a letter and a mark of one letter
        for tokenizer, words in (self.letters, simple), (self.tokenizer, plain):
            parts = [words[i:i + 2000] for i in range(0, len(words), 2000)]
            for part, ids in zip(parts, self.encode(tokenizer, [b" ".join(part) for part in parts]), strict=True):
                ends = np.flatnonzero(self.closes[ids]) + 1
                if len(ends) == len(part):
                    self.store(part, ids, ends)
                else:  # a letter whose lower case is more than a letter
                    odd += part
        if odd:
            found = self.encode(self.tokenizer, odd)
            self.store(odd, np.concatenate(found), np.cumsum([len(ids) for ids in found]))

    @staticmethod
    def encode(tokenizer: Tokenizer, texts: list[bytes]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in
                tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]

    def store(self, words: list[bytes], ids: np.ndarray, ends: np.ndarray) -> None:
        """Keep each word's ids; ``ends`` tells where they end in ``ids``."""
        packed, ends = ids.tobytes(), (4 * ends).tolist()
        self.update(zip(words, map(packed.__getitem__, map(slice, [0, *ends[:-1]], ends)), strict=True))


@lru_cache(maxsize=2)
def words_of(path: str) -> WordIds:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    return WordIds(path)


class OpenWindows:
    """A fixed number of partly filled sequences.  A piece goes where it fits best; if it fits nowhere, the fullest
    window is topped up with the piece's first tokens and leaves full."""

    def __init__(self, size: int, count: int) -> None:
        self.size, self.count = size, count
        self.room: list[tuple[int, int]] = []  # (free tokens, sequence), ascending
        self.begun = 0

    def put(self, length: int) -> Iterator[tuple[int, int, int]]:
        """(tokens, sequence, offset) of each part of a text of ``length`` tokens."""
        while length:
            if length >= self.size:
                yield self.size, self.begun, 0
                self.begun += 1
                length -= self.size
                continue
            at = bisect_left(self.room, (length, -1))
            if at == len(self.room) and len(self.room) < self.count:
                insort(self.room, (self.size, self.begun))
                self.begun += 1
                continue
            free, sequence = self.room.pop(at if at < len(self.room) else 0)
            part = min(length, free)
            yield part, sequence, self.size - free
            length -= part
            if free > part:
                insort(self.room, (free - part, sequence))


def merge_leftovers(fills: pd.DataFrame, size: int) -> pd.DataFrame:
    """Put the contents of partly filled sequences together, largest first, each where it fits best."""
    room: list[tuple[int, int]] = []
    moved = []
    for sequence, fill in fills.sort_values(["fill", "sequence_id"], ascending=[False, True])[
            ["sequence_id", "fill"]].itertuples(index=False):
        at = bisect_left(room, (fill, -1))
        if at == len(room):
            insort(room, (size - fill, sequence))
            continue
        free, target = room.pop(at)
        moved.append((sequence, target, size - free))
        if free > fill:
            insort(room, (free - fill, target))
    return pd.DataFrame(moved, columns=["sequence_id", "target", "shift"]).astype("int64")


def pack(docs: DataFrame, tokenizer_path: str | None = None, size: int = 2048, open_windows: int = 16, end_id: int = 1,
         id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True, merge: int = 32) -> DataFrame:
    """One row for each piece of a text: ``id_col``, ``start`` (tokens of its text before it), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in that sequence and, if ``with_ids``, ``ids`` (little-endian 32-bit).

    Every text ends with ``end_id``, so a null or empty text is one token; repeated ids are packed row by row.  A text
    is cut only if it is longer than a sequence or tops one up.  Each task keeps ``open_windows`` sequences open; what
    is left open at its end is merged with the leftovers of up to ``merge - 1`` other tasks, by their lengths alone.
    The pieces are written before that, so a task that runs again can't pack them another way.

    ``tokenizer_path`` names a ``tokenizers`` file that drops white space, by default ``word_bpe_49k.json`` in the
    folder TOKENIZER_DIR; every executor opens it.
    """
    spark = ready(docs.sparkSession)
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    closing = np.array([end_id], "<u4").tobytes()
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = words_of(path)
        windows = OpenWindows(size, open_windows)
        first_sequence = TaskContext.get().partitionId() << 32
        for batch in batches:
            for i, data, at in slices(texts_of(batch, text_col), 1 << 22):
                part = batch.slice(i, len(at) - 1)
                data, at = set_marks_apart(data, at)
                raw = known.fold(data.tobytes())
                texts = [raw[a:b].split() for a, b in itertools.pairwise(at.tolist())]
                known.learn(set().union(*texts))
                rows, pieces = [], []
                for row, words in enumerate(texts):
                    ids = b"".join(map(known.__getitem__, words)) + closing
                    start, total = 0, len(ids) // 4
                    for length, sequence, offset in windows.put(total):
                        piece = ids[4 * start:4 * (start + length)]
                        rows.append(row)
                        pieces.append((start, length, zlib.crc32(piece), total, first_sequence + sequence, offset, piece))
                        start += length
                columns = list(zip(*pieces, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_col).take(pa.array(rows, pa.int64())),
                     *(pa.array(c, pa.int64()) for c in columns[:6]),
                     *([pa.array(columns[6], pa.binary())] * with_ids)], names=[id_col, *names])

    kind = docs.schema[id_col].dataType.simpleString()
    pieces = written(docs.select(id_col, text_col).mapInArrow(
        run, ", ".join([f"`{id_col}` {kind}", *(f"{n} {'binary' if n == 'ids' else 'long'}" for n in names)])),
        "packed_pieces")
    left = (pieces.groupBy("sequence_id").agg(F.sum("length").alias("fill")).where(F.col("fill") < size)
            .groupBy(F.floor(F.shiftright("sequence_id", 32) / merge).alias("tasks"))
            .applyInPandas(lambda fills: merge_leftovers(fills, size), "sequence_id long, target long, shift long"))
    return (pieces.join(left, "sequence_id", "left")
            .select(id_col, *names[:4], F.coalesce("target", "sequence_id").alias("sequence_id"),
                    (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"), *names[6:]))
