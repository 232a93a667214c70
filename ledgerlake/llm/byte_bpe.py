"""Byte-level BPE encoding and decoding by longest matches and backtracking."""

from __future__ import annotations

import base64
import itertools
import os
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField

from ledgerlake.llm.frames import add_columns, ready, texts_of

# How the vocabulary's makers split text before merging; matches never merge across.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: base64 of a token's bytes, a space, its rank."""
    with open(path, "rb") as f:
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in f if line.strip())}


class PieceIds(dict):
    """Ids of the pieces seen so far, as little-endian 32-bit integers.  A new piece is encoded when it is
    first asked for; at ``limit`` pieces the memory starts anew.

    Keys are stretches between single spaces with a space in front, or any other text of whole matches.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT, limit: int = 250_000) -> None:
        super().__init__()
        self.ranks, self.limit, self.split = ranks, limit, regex.compile(pattern).findall
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY)
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}

    def __missing__(self, text: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        matches = self.split(text)
        if len(matches) > 1:
            ids = b"".join([self[m] for m in matches])
        else:
            ids = b"".join([i.to_bytes(4, "little") for m in matches for i in self.encode(m.encode())])
        self[text] = ids
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """The definition: join the adjacent pair of lowest rank until no pair is a token."""
        parts, rank, none = [piece[i:i + 1] for i in range(len(piece))], self.ranks.get, 1 << 62
        near = [rank(a + b, none) for a, b in itertools.pairwise(parts)]
        while near and (least := min(near)) < none:
            i = near.index(least)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del near[i]
            if i:
                near[i - 1] = rank(parts[i - 1] + parts[i], none)
            if i < len(near):
                near[i] = rank(parts[i] + parts[i + 1], none)
        return [self.ranks[p] for p in parts]

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens can stand side by side in an encoding: merging their bytes gives them back."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= self.limit:
                self.pairs.clear()
            known = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
            self.pairs[left, right] = known
        return known

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern.

        A sequence of tokens is the BPE encoding exactly if every two neighbours fit.  So take the longest
        token at each place that fits its left neighbour, and step back where none does; a place that failed
        is never tried again, which keeps the work linear in the piece's length.
        """
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        starts: list[list[tuple[int, int]]] = [[] for _ in piece]
        for end, (size, rank) in self.automaton.iter(piece.decode("latin-1")):
            starts[end - size + 1].append((size, rank))  # matches arrive by rising end, so by rising length
        failed = bytearray(len(piece) + 1)
        path: list[tuple[int, int]] = []
        at = 0
        while at < len(piece):
            options = starts[at]
            while options:
                size, rank = options.pop()
                if not failed[at + size] and (not path or self.fits(path[-1][1], rank)):
                    path.append((size, rank))
                    at += size
                    break
            else:
                failed[at] = 1
                size, _ = path.pop()
                at -= size
        return [rank for _, rank in path]


def cut_pieces(text: str) -> list[str]:
    """Cut a text where a single space stands between two other characters; no match of the split
    pattern reaches over such a place.  The space goes with what follows."""
    first, *rest = text.split(" ")
    out, run = [], first
    for piece in rest:
        if run and piece and not run[-1].isspace() and not piece[0].isspace():
            out.append(run)
            run = " " + piece
        else:
            run += " " + piece
    out.append(run)
    return out


@lru_cache(maxsize=2)
def pieces_of(path: str) -> PieceIds:
    return PieceIds(read_ranks(path))


@lru_cache(maxsize=2)
def tokens_of(path: str) -> dict[int, bytes]:
    """Each rank's token: all that decoding needs."""
    return {rank: token for token, rank in read_ranks(path).items()}


def encode_text(text: str, ids: PieceIds) -> bytes:
    return b"".join([ids[p] for p in cut_pieces(text)])


def encode_bytes(docs: DataFrame, ranks_path: str | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids``: the text's BPE ids as little-endian unsigned 32-bit integers.

    ``ranks_path`` is a rank file that every executor can open; by default ``byte_bpe_50k.tiktoken`` in the
    folder that the environment variable TOKENIZER_DIR names.  A null or empty text has no ids.  Strings of
    special tokens are ordinary text.
    """
    ready(docs.sparkSession)
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def encode(batch: pa.RecordBatch) -> list:
        ids = pieces_of(path)
        return [pa.array([encode_text(t, ids) for t in texts_of(batch, text_col).to_pylist()], pa.binary())]

    return add_columns(docs, [StructField("ids", BinaryType())], encode)


def decode_bytes(encoded: DataFrame, ranks_path: str | None = None, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that the ids stand for; null ids give no bytes."""
    ready(encoded.sparkSession)
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def decode(batch: pa.RecordBatch) -> list:
        token = tokens_of(path).__getitem__
        return [pa.array([b"".join(map(token, np.frombuffer(x or b"", "<u4").tolist()))
                          for x in batch.column(ids_col).to_pylist()], pa.binary())]

    return add_columns(encoded, [StructField("decoded", BinaryType())], decode)
