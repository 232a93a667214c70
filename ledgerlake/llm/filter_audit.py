"""What each filter of a chain removes, keeps and costs, for every order of the filters."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.frames import ready
from ledgerlake.session import written

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
WEIGHTS = ["rows", "good", "toxic"]


def text_failures(text: Column) -> dict[str, Column]:
    """Rules on one text: under 200 words, under half of its words different, over 3 % capitals A-Z, a
    symbol that prose seldom has.  A null text is empty; words are runs without ASCII white space."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def fails_as_copy(rows: DataFrame, id_col: str, content: str) -> DataFrame:
    """``rows`` with ``copy``: whether a row with a smaller id has the same ``content``.  A row without an
    id is no copy and makes none.

    The smallest id of each content is found with map-side aggregation; the join back is on content and
    id together, so that a text of very many copies spreads over all tasks."""
    first = (rows.groupBy(content).agg(F.min(id_col).alias(id_col)).where(F.col(id_col).isNotNull())
             .withColumn("_first", F.lit(True)))
    joined = rows.join(first, [content, id_col], "left")
    return joined.withColumn("copy", F.col(id_col).isNotNull() & F.col("_first").isNull()).drop("_first")


def subset_survivors(masks: np.ndarray, weights: np.ndarray, filters: int) -> np.ndarray:
    """Summed weights of the cells that pass every filter of a subset, for all subsets.

    ``masks`` has a cell's failed filters as bits.  The walk visits the subsets in Gray-code order: each
    step turns one filter on or off, which moves the count of active failures of the cells that fail it;
    cells whose count leaves or reaches zero leave or join the survivors."""
    failures = np.zeros(len(masks), np.int64)
    alive = weights.sum(axis=0)
    states = np.empty((1 << filters, weights.shape[1]), weights.dtype)
    subset = 0
    states[subset] = alive
    for step in range(1, 1 << filters):
        bit = step & -step
        subset ^= bit
        cells = np.flatnonzero(masks & bit)
        if subset & bit:
            alive = alive - weights[cells[failures[cells] == 0]].sum(axis=0)
            failures[cells] += 1
        else:
            failures[cells] -= 1
            alive = alive + weights[cells[failures[cells] == 0]].sum(axis=0)
        states[subset] = alive
    return states


def order_steps(masks: np.ndarray, weights: np.ndarray, names: str) -> Iterator[tuple]:
    """(order, step, *COUNTS) for every order of the filters and every step of it."""
    states = subset_survivors(masks, weights, len(names))
    everything = len(states) - 1
    bits = {f: 1 << i for i, f in enumerate(names)}
    failing = {f: int(weights[(masks & bit) > 0, 0].sum()) for f, bit in bits.items()}
    alone = {f: int(states[everything ^ bit, 0] - states[everything, 0]) for f, bit in bits.items()}
    shapley, rows = dict.fromkeys(names, 0), []
    for order in permutations(names):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | bits[f]
            removed, good, toxic = (states[before] - states[after]).tolist()
            shapley[f] += removed
            rows.append((order, step, f, int(states[after, 0]), removed, failing[f] - removed, alone[f], good, toxic))
            before = after
    for order, step, f, *counts in rows:
        yield "".join(order), step, *counts, shapley[f]


def audit_orders(rows: DataFrame, part_col: str, failures: dict[str, Column], good: Column, toxic: Column) -> DataFrame:
    """For each value of ``part_col`` (null: the empty text) and each order of the filters named in
    ``failures``: one row per step with the rows kept so far, those removed by the step's filter, those
    that fail it but were gone already, those that fail nothing else, the good and toxic rows removed, and
    ``shapley``, the filter's removals summed over all orders.

    Names are single letters; a null condition counts as passed, a null label as neither good nor toxic.
    Rows are counted by their set of failed filters first, so only a few cells of each part are shuffled
    and one row of counts is left for each part.  An empty table gives no rows."""
    if len(failures) > 7:
        raise ValueError("more than 7 filters have too many orders to list")
    names = "".join(failures)
    count_of = lambda c: F.coalesce(c.cast("boolean"), F.lit(False)).cast("long")
    mask = sum((count_of(c) * (1 << i) for i, c in enumerate(failures.values())), F.lit(0))
    cells = (rows.select(F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), mask.alias("mask"),
                         count_of(good).alias("good"), count_of(toxic).alias("toxic"))
             .groupBy("part", "mask").agg(F.count(F.lit(1)).alias("rows"), F.sum("good").alias("good"),
                                          F.sum("toxic").alias("toxic")))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", *WEIGHTS)).alias("cells"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                masks = np.array([c["mask"] for c in row["cells"]])
                weights = np.array([[c[w] for w in WEIGHTS] for c in row["cells"]])
                order, step, *counts = zip(*order_steps(masks, weights, names), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(order)), pa.array(order), pa.array(step, pa.int32()),
                     *(pa.array(c, pa.int64()) for c in counts)], names=["part", "filter_order", "step", *COUNTS])

    return parts.mapInArrow(walk, "part string, filter_order string, step int, "
                            + ", ".join(f"{c} long" for c in COUNTS))


def audit_text_filters(docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``audit_orders`` of the rules of ``text_failures`` and, as ``E``, a text that a smaller id has too.

    ``labels`` has ``quality`` and ``toxic`` by id, 1 meaning good and toxic; ids without labels are
    neither, and an id labelled more than once is good or toxic if any of its labels says so.  Repeated
    rows count each; a null text is empty, and empty texts are copies of each other.

    Texts are read once, into a small table of failed rules and 128-bit digests."""
    ready(docs.sparkSession)
    rules = text_failures(F.col(text_col))
    rows = written(docs.select(F.col(id_col).alias("id"), F.col(part_col).alias("part"),
                               F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))).alias("content"),
                               *(c.alias(f) for f, c in rules.items())), "filter_audit")
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"),
                                                         F.max(F.col("toxic") == 1).alias("toxic"))
    rows = fails_as_copy(rows, "id", "content").join(marks, "id", "left")
    return audit_orders(rows, "part", {**{f: F.col(f) for f in rules}, "E": F.col("copy")}, F.col("good"), F.col("toxic"))
