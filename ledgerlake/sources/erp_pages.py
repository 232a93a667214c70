"""Landed ERP list replies: one row per reply, then one row per record.

A reply body is ``{"code": "200", "msg": ..., "data": [...]}`` or ``{"data": {"list": [...]}}``.
Success is the JSON *string* "200"; a numeric 200 is an error code.  Each body is parsed once
into a VARIANT; records stay VARIANTs until an entity's validator reads typed fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import jsonfields as J

# Company/period catalogue and credit balance replies are not record lists.
NON_LIST_SERVICES = ("sis_yetkili_firma_donem_sube_depo", "sis_kontor_sorgula")

ACCOUNT_SERVICE = "scf_carikart_listele"
STOCK_SERVICE = "scf_stokkart_listele"
INVOICE_SERVICE = "scf_fatura_listele"
INVOICE_LINE_SERVICE = "scf_faturafisidetay_listele"
LIST_SERVICES = (ACCOUNT_SERVICE, STOCK_SERVICE, INVOICE_SERVICE)
CODE_TABLE_SERVICES = ("sis_bolge", "sis_birim", "sis_stokgrubu", "sis_temsilci")


def is_list_service(service: Column) -> Column:
    return (service.endswith("_listele") | service.startswith("sis_")) & ~service.isin(*NON_LIST_SERVICES)


def distinct_calls(calls: DataFrame) -> DataFrame:
    """A landed call row counts once however often it was landed (copies share call_id and attempt)."""
    return calls.dropDuplicates(["call_id", "attempt"])


def with_reply(calls: DataFrame) -> DataFrame:
    """Adds ``reply`` (VARIANT of an object body, else null), ``code`` (its code as text),
    ``accepted`` (code is the string "200") and ``records`` (array of VARIANT records)."""
    v = J.object_or_null(F.col("body"))
    out = calls.withColumn("reply", v)
    code_type = J.field_type(F.col("reply"), "code")
    accepted = F.coalesce((code_type == J.JSON_TEXT) & (F.variant_get(F.col("reply"), "$.code", "string") == "200"),
                          F.lit(False))
    records = F.coalesce(F.try_variant_get(F.col("reply"), "$.data", "array<variant>"),
                         F.try_variant_get(F.col("reply"), "$.data.list", "array<variant>"))
    return (out.withColumn("code", F.try_variant_get(F.col("reply"), "$.code", "string"))
            .withColumn("accepted", accepted)
            .withColumn("records", F.when(accepted, records)))


def explode_records(replies: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per record of every accepted reply, with its 0-based ``position`` and ``record`` VARIANT."""
    return (replies.where(F.col("accepted"))
            .select(*keep, F.posexplode("records").alias("position", "record")))


def erp_response_ingest(calls: DataFrame) -> DataFrame:
    """Unpack landed ERP list replies: one row per record (outcome ``record``) and one reject row per
    reply that is not valid JSON (``bad_json``) or not a success (``error_code``)."""
    r = with_reply(calls.where((F.col("connector") == "dia") & is_list_service(F.col("service")) & F.col("body").isNotNull())
                   .select("call_id", "attempt", "tenant_id", "service", "body"))
    reject = F.array(F.struct(
        F.lit(None).cast("int").alias("position"), F.lit(None).cast("bigint").alias("erp_key"),
        F.when(F.col("reply").isNull(), "bad_json").otherwise("error_code").alias("outcome"),
        F.when(F.col("reply").isNotNull(), F.col("code")).alias("code")))
    rows = F.transform(F.coalesce(F.col("records"), F.array()), lambda rec, i: F.struct(
        i.cast("int").alias("position"), J.integer(rec, "_key").alias("erp_key"),
        F.lit("record").alias("outcome"), F.col("code").alias("code")))
    items = F.when(F.col("accepted"), rows).otherwise(reject)
    # Copies of a call are dropped once the bodies are gone.
    return (r.select("call_id", "attempt", "tenant_id", "service", F.inline(items))
            .dropDuplicates(["call_id", "attempt", "position"]))


def company_period_flatten(calls: DataFrame) -> DataFrame:
    """Companies and fiscal periods each tenant's ERP login may read, from the latest successful
    company-list reply per tenant (latest started_at, then larger call_id)."""
    replies = with_reply(calls.where(F.col("service") == "sis_yetkili_firma_donem_sube_depo")
                         .select("tenant_id", "call_id", "started_at", "body"))
    companies = F.try_variant_get(F.col("reply"), "$.result", "array<variant>")
    ok = replies.where(F.col("accepted") & companies.isNotNull())
    latest = (ok.groupBy("tenant_id")
              .agg(F.max_by(F.col("body"), F.struct("started_at", "call_id")).alias("body")))
    comp = (with_reply(latest)
            .select("tenant_id", F.explode(F.try_variant_get(F.col("reply"), "$.result", "array<variant>"))
                    .alias("c")))
    per = comp.select(
        "tenant_id", J.small_integer(F.col("c"), "firmakodu").alias("company"),
        F.variant_get(F.col("c"), "$.firmaadi", "string").alias("company_name"),
        F.explode(F.try_variant_get(F.col("c"), "$.donemler", "array<variant>")).alias("p"))
    return per.select(
        "tenant_id", "company", "company_name",
        J.small_integer(F.col("p"), "donemkodu").alias("period"),
        F.coalesce(F.try_variant_get(F.col("p"), "$.ontanimli", "boolean"), F.lit(False)).alias("is_default"))
