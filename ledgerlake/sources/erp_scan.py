"""Paged reads of an ERP list service, many lists at a time.

A list is one row (tenant, company, period).  Its task asks the injected fetcher for pages at offsets 0, page size,
2 x page size, ... until a page holds fewer records than the page size, and yields one row per page with the raw
reply, so no list is held in memory.  The replies are then unpacked by the same parser as landed pages.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from ledgerlake.session import shuffle_partitions

PAGE_SIZE_MIN, PAGE_SIZE_MAX, PAGE_SIZE_DEFAULT = 10, 1000, 100
COLUMNS = {"tenant_id": pa.string(), "service": pa.string(), "company": pa.int32(), "period": pa.int32(),
           "page_offset": pa.int32(), "page_limit": pa.int32(), "records": pa.int32(), "outcome": pa.string(),
           "body": pa.string()}


def record_count(body: str | None) -> int | None:
    """Records on the page, or None if the reply is missing, broken or an error."""
    try:
        reply = json.loads(body) if body else None
    except ValueError:
        return None
    if not isinstance(reply, dict) or reply.get("code") != "200":
        return None
    data = reply.get("data")
    if isinstance(data, dict):
        data = data.get("list")
    return len(data) if isinstance(data, list) else 0


def read_list(fetch: Callable[[int, int], str | None], limit: int, attempts: int) -> Iterator[tuple]:
    """(offset, records, outcome, body) of each page of one list."""
    offset, outcome = 0, "page"
    while outcome == "page":
        for _ in range(attempts):
            body = fetch(offset, limit)
            n = record_count(body)
            if n is not None:
                break
        outcome = "failed" if n is None else "last" if n < limit else "page"
        yield offset, n, outcome, body
        offset += limit


def erp_paged_scan(lists: DataFrame, fetcher_factory: Callable[[dict], Callable[[int, int], str | None]], service: str,
                   page_size: int = PAGE_SIZE_DEFAULT, attempts: int = 3) -> DataFrame:
    """All pages of ``service`` for every row of ``lists``: tenant_id, company, period, possibly a ``page_size`` of the
    list's own, and whatever else the fetcher needs.

    ``fetcher_factory(row)`` gets the row as a dictionary and returns ``fetch(offset, limit)``, which returns the reply's
    text or None.  A page that fails is asked for ``attempts`` times.  ``outcome`` is ``page``, ``last`` for the page
    that ends its list, or ``failed`` for one that could not be read: such a list is incomplete from there on.
    """
    if not PAGE_SIZE_MIN <= page_size <= PAGE_SIZE_MAX:
        raise ValueError("page size must be 10 to 1,000")
    # The fetcher's module needn't be installed on the executors.
    for module in {__name__, fetcher_factory.__module__}:
        cloudpickle.register_pickle_by_value(sys.modules[module])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (item,) = batch.slice(i, 1).to_pylist()
                limit = item.get("page_size") or page_size
                for offset, n, outcome, body in read_list(fetcher_factory(item), limit, attempts):
                    row = (item["tenant_id"], service, item["company"], item["period"], offset, limit, n, outcome, body)
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, COLUMNS.values(), strict=True)],
                                                     names=list(COLUMNS))

    spread = lists.repartition(shuffle_partitions(lists.sparkSession), "tenant_id", "company", "period")
    return spread.mapInArrow(run, "tenant_id string, service string, company int, period int, page_offset int, "
                                  "page_limit int, records int, outcome string, body string")
