"""Field changes, access records and write reconciliation on small hand-built rows.  All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.functions import jsonfields as J
from ledgerlake.operators.access import route_category
from ledgerlake.operators.changes import field_changes
from ledgerlake.operators.reconciliation import reconcile_writes

SCHEMA = "tenant_id string, id string, name string, active boolean, price decimal(18,4), at timestamp, limits map<string,decimal(18,4)>"


def test_field_changes(spark):
    noon = dt.datetime(2025, 1, 1, 12)
    row = ("t", "a", "x", True, "1.5000", None, {"users": "5", "old": "1"})
    typed = lambda rows: spark.createDataFrame(rows, SCHEMA.replace("decimal(18,4)", "string")).selectExpr(
        "tenant_id", "id", "name", "active", "CAST(price AS decimal(18,4)) AS price", "at",
        "CAST(limits AS map<string,decimal(18,4)>) AS limits")
    before = typed([row, ("t", "b", None, None, None, None, None), ("t", "gone", "x", None, None, None, None)])
    after = typed([("t", "a", "x", False, "100.0000", noon, {"users": "-1", "new": "0.5"}),
                   ("t", "b", None, None, None, None, None), ("t", "new", "y", None, None, None, None)])
    fields = ["name", "active", "price", "at", "limits"]
    got = {(r.record_key, r.field): (r.change, r.old_value, r.new_value)
           for r in field_changes(before, after, "things", F.col("id"), fields, inserts=True).collect()}
    assert got == {
        ("a", "active"): ("update", "true", "false"), ("a", "price"): ("update", "1.5", "100"),
        ("a", "at"): ("update", None, "2025-01-01T12:00:00.000000Z"), ("a", "limits.users"): ("update", "5", "-1"),
        ("a", "limits.old"): ("update", "1", None), ("a", "limits.new"): ("update", None, "0.5"),
        ("new", "name"): ("insert", None, "y")}
    assert field_changes(before, after, "things", F.col("id"), fields).where("change = 'insert'").isEmpty()


def test_the_longest_route_decides(spark):
    routes = spark.createDataFrame([("/a", "one"), ("/a/b", "two"), ("/a/b/c/d", "three")], "route string, category string")
    paths = ["/a", "/a/x", "/a/b", "/a/b/c", "/a/b/c/d/e", "/ab", "/A", "/", "", "a"]
    got = [r.c for r in spark.createDataFrame(list(enumerate(paths)), "i int, p string")
           .select("i", route_category(F.col("p"), routes).alias("c")).orderBy("i").collect()]
    assert got == ["one", "one", "two", "two", "three", None, None, None, None, None]


def test_writes_meet_the_first_later_page_that_reflects_them(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    record = '{"_key": %d, "_level1": 1, "carikartkodu": "c", "unvan": "%s", "aktif": %s}'
    body = lambda *records: '{"code": "200", "data": [%s]}' % ", ".join(records)
    writes = spark.createDataFrame(
        [("new name", "t", "update", 1, 1, '{"unvan": "B", "carikartkodu": null}'), ("removed", "t", "delete", 2, 1, "{}"),
         ("lost", "t", "update", 3, 1, '{"unvan": "Z"}'), ("not sent", "t", "update", 4, 1, "{}"), ("no page", "u", "update", 1, 1, "{}"),
         ("too early", "t", "update", 5, 1, '{"unvan": "E"}'), ("number", "t", "update", 6, 1, '{"unvan": 7}')],
        "request_id string, tenant_id string, op string, erp_key long, company int, body string").withColumn("record", J.parse(F.col("body")))
    attempts = spark.createDataFrame(
        [(r, day(5), b) for r in ("new name", "removed", "lost", "no page", "too early", "number") for b in ('{"code": 200}',)]
        + [("new name", day(4), None), ("new name", day(6), '{"code": "200"}')], "request_id string, started_at timestamp, body string")
    many = [("t", 1, day(20), body(*[record % (1000 + i, "x", 1) for i in range(50)]))] * 20
    pages = spark.createDataFrame(
        [("t", 1, day(4), body(record % (1, "B", 1), record % (5, "E", 1))), ("t", 1, day(8), body(record % (1, "A", 1), record % (2, "x", 1))),
         ("t", 1, day(9), body(record % (1, "B", 1), record % (2, "x", "false"))), ("t", 1, day(10), body(record % (1, "B", 1), record % (2, "x", 0))),
         ("t", 2, day(9), body(record % (3, "Z", 1))), ("t", 1, day(9), '{"code": "500"}'), ("t", 1, day(9), body(record % (6, "7", 1))), *many],
        "tenant_id string, company int, started_at timestamp, body string")
    got = {r.request_id: (r.outcome, r.accepted, r.sent_at, r.reflected_at) for r in reconcile_writes(writes, attempts, pages).collect()}
    assert got == {"new name": ("reflected", True, day(4), day(9)), "removed": ("reflected", False, day(5), day(9)),
                   "lost": ("missing", False, day(5), None), "not sent": ("unsent", False, None, None),
                   "no page": ("unread", False, day(5), None), "too early": ("missing", False, day(5), None),
                   "number": ("missing", False, day(5), None)}
