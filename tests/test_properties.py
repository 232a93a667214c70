"""Plan shape and properties: no Cartesian products or Python UDFs, results independent of the
number of shuffle partitions, and merges and sweeps that change nothing when repeated."""

import contextlib
import io
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import erp_sync as S
from ledgerlake.operators import privacy as PV
from ledgerlake.plans.common import as_of, tables
from ledgerlake.plans.registry import JOBS
from ledgerlake.sources.erp_pages import ACCOUNT_SERVICE
from ledgerlake.sources.exports import write_exports

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
BATCH_JOBS = sorted(n for n in JOBS if not n.endswith("_stream"))


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_cartesian_product_or_python_udf(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    assert not [op for op in FORBIDDEN if op in plan]


@pytest.mark.parametrize("name", ["active_account_scan", "credit_consumption", "quota_admission", "invoice_totals",
                                  "recent_invoices", "integrity_report", "erp_sessions"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted((tuple(r) for r in JOBS[name](spark, sf001).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_merge_is_idempotent(spark, sf0001):
    calls, accounts = tables(spark, sf0001, "connector_calls", "accounts")
    records, _ = S.landed_records(calls, ACCOUNT_SERVICE)
    valid, _ = S.checked_batch(records, "account")
    batch = S.batch_winners(valid).drop("started_at", "page_offset", "position")
    once = S.merge_snapshot(accounts, batch, S.ACCOUNT_BUSINESS, as_of())
    twice = S.merge_snapshot(once, batch, S.ACCOUNT_BUSINESS, as_of())
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_sweep_and_erasure_repeat_to_nothing(spark, sf0001):
    requests, users, consents = tables(spark, sf0001, "api_requests", "tenant_users", "consents")
    _, swept = PV.retention_sweep(users, as_of())
    again, _ = PV.retention_sweep(swept, as_of())
    assert again.count() == 0
    out, users2, consents2 = PV.erase_subjects(requests, users, consents, as_of())
    repeat, _, _ = PV.erase_subjects(requests, users2, consents2, as_of())
    assert repeat.agg(F.sum("users_changed"), F.sum("consents_changed")).first() == (0, 0)
    assert out.where("outcome = 'anonymized'").count() == repeat.where("outcome = 'anonymized'").count()


def test_export_files_round_trip(spark):
    # made-up subject rows for the test
    reqs = spark.createDataFrame([("r1", "json", "exported"), ("r2", "csv", "exported"), ("r3", "xml", "exported"),
                                  ("r4", "json", "forbidden")], "request_id string, format string, outcome string")
    users = spark.createDataFrame([("r1", "u1", "a@example.test"), ("r2", "u2", "b@example.test"),
                                   ("r3", "u3", "c@example.test")], "request_id string, id string, email string")
    consents = spark.createDataFrame([("r1", "c1", "marketing")], "request_id string, id string, purpose string")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_exports(reqs, {"tenant_users": users, "consents": consents}, root)
    doc = json.loads(spark.read.text(os.path.join(root, "json")).where("request_id = 'r1'").first().value)
    assert doc == {"tenant_users": [{"id": "u1", "email": "a@example.test"}],
                   "consents": [{"id": "c1", "purpose": "marketing"}]}
    assert spark.read.text(os.path.join(root, "json")).where("request_id = 'r4'").count() == 0
    csv = spark.read.option("header", True).csv(os.path.join(root, "csv", "tenant_users"))
    assert [tuple(r) for r in csv.collect()] == [("u2", "b@example.test", "r2")]
    xml = spark.read.format("xml").option("rowTag", "row").load(os.path.join(root, "xml", "tenant_users"))
    assert [(r.id, r.request_id) for r in xml.collect()] == [("u3", "r3")]


def test_export_files_compressed(spark):
    # made-up subject rows for the test
    reqs = spark.createDataFrame([("r1", "json", "exported")], "request_id string, format string, outcome string")
    users = spark.createDataFrame([("r1", "u1", "a@example.test")], "request_id string, id string, email string")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_exports(reqs, {"tenant_users": users}, root, compression="gzip")
    files = [f for _, _, fs in os.walk(os.path.join(root, "json")) for f in fs if f.startswith("part-")]
    assert files and all(f.endswith(".gz") for f in files)
    assert json.loads(spark.read.text(os.path.join(root, "json")).first().value) == {
        "tenant_users": [{"id": "u1", "email": "a@example.test"}]}


def test_a_sync_run_checks_each_record_once(spark, sf0001, monkeypatch):
    from ledgerlake.plans import erp
    from ledgerlake.sources.erp_pages import INVOICE_LINE_SERVICE
    checks, check = spark.sparkContext.accumulator(0), S.with_errors

    @F.udf("array<string>")
    def counted(errors):
        checks.add(1)
        return errors

    monkeypatch.setattr(S, "with_errors", lambda *args: check(*args).withColumn("errors", counted("errors")))
    erp.invoice_line_sync_run(spark, sf0001)
    (calls,) = tables(spark, sf0001, "erp_list_calls")
    assert checks.value == S.landed_records(calls, INVOICE_LINE_SERVICE, dedupe=False)[0].count() > 0
