"""Paged ERP lists: page sizes of their own, failing pages, retries.  The service below is made up for the test."""

import json

from pyspark.sql import functions as F

from ledgerlake.sources.erp_scan import erp_paged_scan


def service(item):
    """A list of ``size`` records whose page at ``bad`` fails; with ``heals``, only the first time."""
    asked = []

    def fetch(offset, limit):
        asked.append(offset)
        if offset == item["bad"] and (not item["heals"] or asked.count(offset) == 1):
            return None
        return json.dumps({"code": "200", "data": [{}] * max(0, min(limit, item["size"] - offset))})
    return fetch


def test_lists_end_at_their_own_page_size_and_failures_show(spark):
    lists = spark.createDataFrame([("a", 1, 1, 50, 120, -1, False), ("b", 1, 1, 100, 200, -1, False),
                                   ("c", 1, 1, 50, 250, 100, False), ("d", 1, 1, 50, 250, 100, True)],
                                  "tenant_id string, company int, period int, page_size int, size int, bad int, heals boolean")
    pages = erp_paged_scan(lists, service, "list")
    got = {r.tenant_id: (r.pages, r.records, r.outcome) for r in pages.groupBy("tenant_id").agg(
        F.count("*").alias("pages"), F.sum("records").alias("records"), F.max_by("outcome", "page_offset").alias("outcome")).collect()}
    assert got == {"a": (3, 120, "last"), "b": (3, 200, "last"), "c": (3, 100, "failed"), "d": (6, 250, "last")}
