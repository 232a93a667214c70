"""Whether writes sent to the ERP show up in the lists that it gives afterwards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import jsonfields as J
from ledgerlake.operators.erp_records import flag
from ledgerlake.operators.erp_tables import OP_SERVICE
from ledgerlake.sources.erp_pages import with_reply

# What the ERP's record must repeat of a created or updated account, where the request gives it.
REFLECTED_FIELDS = ("carikartkodu", "unvan", "carikarttipi")


def _reflects(op: Column, wanted: Column, listed: Column) -> Column:
    same = F.lit(True)
    for f in REFLECTED_FIELDS:
        same = same & (~J.is_present(wanted, f) | F.coalesce(J.text(wanted, f) == listed[f], F.lit(False)))
    return F.when(op == "delete", F.coalesce(~listed["active"], F.lit(False))).otherwise(same)


def reconcile_writes(writes: DataFrame, attempts: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per account write: when it was first sent, whether any attempt was accepted, and the earliest
    later list page with a record that reflects it.

    ``writes`` has request_id, tenant_id, op, erp_key, company and ``record`` (the request's VARIANT);
    ``attempts`` the calls that sent them; ``pages`` the landed account lists.  The outcome is ``unsent``
    (no attempt), ``reflected``, ``unread`` (no later page of that company) or ``missing``.

    A write meets only the listed records of its own account, and their times are reduced to the
    earliest before the shuffle; whether any later page exists comes from one time per company.
    """
    sent = (with_reply(attempts.where(F.col("request_id").isNotNull()).select("request_id", "started_at", "body"))
            .groupBy("request_id").agg(F.min("started_at").alias("sent_at"), F.bool_or("accepted").alias("accepted")))
    w = writes.select("request_id", "tenant_id", "op", "erp_key", "company", "record").join(sent, "request_id", "left")
    lists = with_reply(pages.select("tenant_id", "company", "started_at", "body")).where(F.col("accepted"))
    last = lists.groupBy("tenant_id", "company").agg(F.max("started_at").alias("last_page"))
    rec = F.col("rec")
    listed = (lists.select("tenant_id", "company", "started_at", F.explode("records").alias("rec"))
              .where(J.small_integer(rec, "_level1") == F.col("company"))
              .select("tenant_id", "company", J.integer(rec, "_key").alias("erp_key"), F.col("started_at").alias("listed_at"),
                      F.struct(*[J.text(rec, f).alias(f) for f in REFLECTED_FIELDS], flag(rec).alias("active")).alias("listed")))
    found = (w.where(F.col("sent_at").isNotNull()).join(listed, ["tenant_id", "company", "erp_key"])
             .where((F.col("listed_at") > F.col("sent_at")) & _reflects(F.col("op"), F.col("record"), F.col("listed")))
             .groupBy("request_id").agg(F.min("listed_at").alias("reflected_at")))
    j = w.join(found, "request_id", "left").join(last, ["tenant_id", "company"], "left")
    outcome = (F.when(F.col("sent_at").isNull(), "unsent").when(F.col("reflected_at").isNotNull(), "reflected")
               .when(F.coalesce(F.col("last_page") > F.col("sent_at"), F.lit(False)), "missing").otherwise("unread"))
    service = F.element_at(F.create_map(*[F.lit(x) for kv in OP_SERVICE.items() for x in kv]), F.col("op"))
    return j.select("request_id", "tenant_id", service.alias("service"), "erp_key", "company", "sent_at",
                    F.coalesce("accepted", F.lit(False)).alias("accepted"), "reflected_at", outcome.alias("outcome"))
