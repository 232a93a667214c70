"""Remove every stretch of text that repeats elsewhere."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField

from ledgerlake.llm.frames import add_columns, ready, texts_of
from ledgerlake.llm.repeated_windows import byte_tokens, covered, keyed, repeated_starts, unkeyed


def run_lists(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A list column of (start, n) as offsets, starts and counts; a null list is empty."""
    lists = batch.column(column)
    lengths = np.asarray(lists.value_lengths().fill_null(0))
    flat = lists.flatten()
    return (np.concatenate([[0], np.cumsum(lengths)]), flat.field(0).to_numpy(zero_copy_only=False),
            flat.field(1).to_numpy(zero_copy_only=False))


def remove_repeated_text(docs: DataFrame, length: int = 200, anchor: int = 112, id_col: str = "doc_id",
                         text_col: str = "text", as_text: bool = False) -> DataFrame:
    """Remove each UTF-8 byte covered by a ``length``-byte string that also starts anywhere else, in the
    same text or another.  Strings are judged on the input, never on what is left.

    Returns all columns of ``docs`` with ``kept`` (the remaining bytes, joined; if ``as_text``, a string without the
    characters that a cut broke), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs); those four names replace columns of the same
    name.  A null or empty text keeps nothing and counts 0; a text shorter than ``length`` stays whole;
    repeated rows remove each other, as each holds the other's strings.
    """
    ready(docs.sparkSession)
    texts = keyed(docs, id_col, text_col)
    repeats = repeated_starts(texts, "text", byte_tokens, length, anchor, "repeated_text")
    joined = texts.join(repeats, ["_id", "_key"], "left")

    def cut(batch: pa.RecordBatch) -> list:
        texts = texts_of(batch, "text")
        edge, start, n = run_lists(batch, "repeats")
        kept, sizes, removed, spans = [], [], [], []
        for i, text in enumerate(texts):
            raw = text.as_buffer()
            a, b = edge[i], edge[i + 1]
            sizes.append(raw.size)
            if a == b:
                kept.append(raw.to_pybytes())
                removed.append(0)
                spans.append(0)
                continue
            gone = covered((start[a:b], n[a:b]), raw.size, length)
            kept.append(np.frombuffer(raw, np.uint8)[~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
        if as_text:
            kept = [k.decode(errors="ignore") for k in kept]
        return [pa.array(kept, pa.string() if as_text else pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans))]

    made = add_columns(joined, [StructField("kept", StringType() if as_text else BinaryType()), StructField("n_bytes", LongType()),
                                StructField("n_removed", LongType()), StructField("n_spans", LongType())],
                       cut, drop=("_id", "_key", "repeats"))
    return unkeyed(made, docs, text_col, ["kept", "n_bytes", "n_removed", "n_spans"])
