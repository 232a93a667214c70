"""Which files hold whose data: files left over after erasure and retention, and tables laid out by tenant."""

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from ledgerlake.operators.listing import tenant_scope
from ledgerlake.plans import tenancy
from ledgerlake.sources.clustered import write_clustered
from ledgerlake.sources.tables import read_table


def _plain(path):
    return "/" + path.removeprefix("file:").lstrip("/")


def _run_folder(df):
    return os.path.dirname(os.path.dirname(_plain(df.inputFiles()[0])))


def _left(spark, run):
    return {(r.table_name, _plain(r.path)): r.rows for r in spark.read.parquet(f"{run}/superseded_files").collect()}


def _holding(pattern, wanted):
    """Files of ``pattern`` with the number of their rows that ``wanted`` picks, read without Spark."""
    counts = {f: sum(map(wanted, pq.read_table(f).to_pylist())) for f in glob.glob(pattern)}
    return {f: n for f, n in counts.items() if n}


def test_one_tenant_is_read_from_few_row_groups(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "invoices.parquet")
    invoices = read_table(spark, sf001, "invoices")
    write_clustered(invoices, out, "tenant_id", "erp_key", "id", files=16)
    sizes = {r.tenant_id: r["count"] for r in invoices.groupBy("tenant_id").count().collect()}
    tenant = sorted(sizes, key=lambda t: (sizes[t], t))[len(sizes) // 2]
    touched = total = 0
    for path in glob.glob(f"{out}/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        column = meta.schema.names.index("tenant_id")
        for i in range(meta.num_row_groups):
            stats = meta.row_group(i).column(column).statistics
            total += 1
            touched += stats.min <= tenant <= stats.max
    assert total >= 16 and touched <= 2
    clustered = read_table(spark, os.path.dirname(out), "invoices")
    assert clustered.exceptAll(invoices).isEmpty() and clustered.count() == invoices.count()
    assert tenant_scope(clustered, tenant).count() == sizes[tenant]


def test_clustering_keeps_every_row(spark, sf0001):
    got = {(r.table_name, r.tenant_id): r.rows for r in tenancy.tenant_clustering_run(spark, sf0001, files=3).collect()}
    for name in ("accounts", "invoices", "invoice_lines"):
        want = {(name, r.tenant_id): r["count"] for r in read_table(spark, sf0001, name).groupBy("tenant_id").count().collect()}
        assert want and {k: n for k, n in got.items() if k[0] == name} == want
