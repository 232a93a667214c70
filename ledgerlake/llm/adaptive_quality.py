"""Quality rules whose thresholds follow each language and source, from mergeable quantile sketches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from ledgerlake.llm.frames import add_columns, ready, texts_of
from ledgerlake.llm.token_hashes import U, mix, running_sums, slices, stretch, word_bounds, word_hashes
from ledgerlake.session import written

FEATURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 5

# What is judged, and the value up to which a text passes whatever its group looks like.
RATES = {"symbols": 0.05, "dup_lines": 0.3, "repeats": 0.1}


def seen_again(text: np.ndarray, content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the items that some other item of the same text equals, and of those that an earlier one equals."""
    key = content ^ mix(text.astype(U) + U(1))
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    any_, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, later


def text_features(data: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """The FEATURES of each text between the offsets ``at``."""
    start, end, first = word_bounds(data, at)
    count = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[at])
    spaces = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    n_words = np.diff(first)
    owner = np.repeat(np.arange(len(n_words)), n_words)

    repeated = np.zeros(len(start), bool)
    if len(start) >= WINDOW:
        sums = running_sums(word_hashes(data, start, end))
        begin = np.flatnonzero(owner[:len(owner) - WINDOW + 1] == owner[WINDOW - 1:])
        again, _ = seen_again(owner[begin], stretch(sums, begin, begin + WINDOW))
        for k in range(WINDOW):
            repeated[begin[again] + k] = True

    breaks = np.zeros(len(data) + 1, bool)
    breaks[at] = True
    breaks[np.flatnonzero(data == 0x0A) + 1] = True
    line_at = np.flatnonzero(breaks)
    line_end = line_at[1:] - (data[line_at[1:] - 1] == 0x0A) if len(data) else line_at[1:]
    line_at = line_at[:-1]
    words_before = np.searchsorted(start, np.append(line_at, len(data)))
    full = np.diff(words_before) > 0
    line_text = np.searchsorted(at, line_at, side="right") - 1
    dup = np.zeros(len(line_at), bool)
    dup[full] = seen_again(line_text[full], word_hashes(data, line_at[full], line_end[full]))[1]
    return [n_words, count(~spaces & ((data & 0xC0) != 0x80)), count(SYMBOLS[data]),
            np.bincount(line_text[dup], minlength=len(n_words)), np.diff(np.concatenate([[0], np.cumsum(repeated)])[first])]


def add_features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with five counts of each whole text: words; code points in them; characters of ``#*$%&|<>``; lines with
    a word that equal an earlier line; words inside five-word windows that the text holds twice or more.  All are 0
    for a null or empty text."""
    ready(docs.sparkSession)

    def features(batch: pa.RecordBatch) -> list:
        parts = [text_features(data, at) for _, data, at in slices(texts_of(batch, text_col))]
        return [pa.array(np.concatenate(p), pa.int64()) for p in zip(*parts, strict=True)] if parts else \
            [pa.array([], pa.int64())] * len(FEATURES)

    return add_columns(docs, [StructField(f, LongType()) for f in FEATURES], features)


def rates() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {"symbols": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)), "dup_lines": F.col("n_dup_lines") / words * 10,
            "repeats": F.col("n_repeat_words") / words}


def thresholds(features: DataFrame, groups: list[str], prior: int = 20, reach: float = 3.0) -> DataFrame:
    """For each combination of ``groups``, the highest value of each rate that passes: the third quartile plus ``reach``
    times the distance between the quartiles, and never under the value in RATES.

    Every group has a quantile sketch of each rate.  Its limit is the mean of its own and that of the merged sketches
    of all groups.  The corpus has the weight (prior / (n + prior))^2 in a group of n texts: small groups lean on it,
    and its share fades gradually, so that no size is a border at which verdicts turn.
    """
    of = rates()
    sketches = features.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"),
                                             *[F.kll_sketch_agg_double(of[r]).alias(r) for r in RATES])
    sketches = written(sketches, "quality_sketches")
    overall = sketches.agg(*[F.kll_merge_agg_double(r).alias(f"_all_{r}") for r in RATES])

    def most(sketch: str, rate: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return F.greatest(F.lit(RATES[rate]), high + reach * (high - low))

    def limit(rate: str) -> Column:
        own, lean = most(rate, rate), F.pow(prior / (F.col("_n") + prior), F.lit(2))
        return (own + lean * (most(f"_all_{rate}", rate) - own)).alias(f"_most_{rate}")

    # ``overall`` is one row.
    return sketches.join(F.broadcast(overall)).select(*groups, *[limit(r) for r in RATES])


def judge(docs: DataFrame, groups: tuple[str, ...] = ("lang", "source"), text_col: str = "text") -> DataFrame:
    """``docs`` with the counts of ``add_features``, ``base_failed`` (under 10 words, or over a fifth of the words
    repeated) and ``kept``: false if ``base_failed`` or if a rate is over the threshold of the text's group.

    A null language or source is a group like any other.  Columns of the same names are replaced.
    """
    names = [f"_group{i}" for i in range(len(groups))]
    keyed = docs.withColumns({n: F.coalesce(F.col(g).cast("string"), F.lit("")) for n, g in zip(names, groups, strict=True)})
    most = written(thresholds(add_features(keyed.select(*names, text_col), text_col), names), "quality_thresholds")
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    passes = F.lit(True)
    for rate, value in rates().items():
        passes = passes & (value <= F.col(f"_most_{rate}"))
    return (add_features(keyed, text_col).join(most, names).withColumn("base_failed", base)
            .withColumn("kept", ~F.col("base_failed") & passes).drop(*names, *[f"_most_{r}" for r in RATES]))
