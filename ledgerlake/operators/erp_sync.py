"""ERP sync: landed list pages -> validated records -> one winner per key -> merged snapshot.

The merge is a full outer join on (tenant, ERP key, company).  Stored rows without an ERP key
never match, so they bypass the join (a null key would otherwise pile every such row into one
shuffle partition) and are unioned back unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import stable_id
from ledgerlake.operators.erp_records import FIELDS, RULES, record_errors, winners
from ledgerlake.sources.erp_pages import distinct_calls, explode_records, with_reply

MERGE_KEY = ["tenant_id", "erp_key", "company"]
ORDER = ["started_at", "page_offset", "position"]


def landed_replies(calls: DataFrame, service: str | Sequence[str], dedupe: bool = True) -> DataFrame:
    """Landed replies of the list ``service`` parsed once: call columns plus ``accepted``, ``code``,
    ``bad_json`` and the ``records`` array; the raw body is dropped."""
    services = [service] if isinstance(service, str) else list(service)
    base = calls.where(F.col("service").isin(*services)).select(
        "call_id", "attempt", "tenant_id", "service", "session_id", "company", "page_offset", "page_limit",
        "started_at", "seconds", "http_status", "body")
    if dedupe:
        base = distinct_calls(base)
    return (with_reply(base)
            .withColumn("bad_json", F.col("reply").isNull() & F.col("body").isNotNull())
            .withColumn("has_body", F.col("body").isNotNull())
            .drop("body", "reply"))


def records_of(replies: DataFrame) -> DataFrame:
    keep = ["call_id", "attempt", "tenant_id", "service", "session_id", "page_offset", "started_at"]
    return explode_records(replies, keep)


def bad_replies(replies: DataFrame) -> DataFrame:
    return (replies.where(~F.col("accepted") & F.col("has_body"))
            .select("call_id", "attempt", "tenant_id", "service", F.lit(None).cast("int").alias("position"),
                    F.when(F.col("bad_json"), "bad_json").otherwise(F.concat(F.lit("code:"),
                           F.coalesce(F.col("code"), F.lit("none")))).alias("reason")))


def landed_records(calls: DataFrame, service: str | Sequence[str], dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Accepted replies of the list ``service`` exploded to (call, record) rows, plus the replies
    that were not accepted.  Returns (records, bad_replies)."""
    replies = landed_replies(calls, service, dedupe)
    return records_of(replies), bad_replies(replies)


def checked_batch(records: DataFrame, entity: str, chk: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(typed valid rows with ordering columns, invalid rows with their reasons).  ``chk`` are the records as
    ``with_values`` returns them, when other results need them too."""
    if chk is None:
        chk = with_values(with_errors(records, entity), entity)
    valid = chk.where(F.size("errors") == 0).select("tenant_id", "values.*", "started_at", "page_offset", "position")
    invalid = chk.where(F.size("errors") > 0).select(
        "call_id", "attempt", "tenant_id", "service", "position",
        F.array_join("errors", ",").alias("reason"))
    return valid, invalid


def with_values(checked: DataFrame, entity: str) -> DataFrame:
    """``checked`` with the typed ``values`` of each valid record in place of the record."""
    values = F.when(F.size("errors") == 0, F.struct(*FIELDS[entity](F.col("record"))))
    return checked.withColumn("values", values).drop("record")


def with_errors(records: DataFrame, entity: str) -> DataFrame:
    """Adds the record's error names; each field's JSON type is computed once per record.  A number too
    large for its stored column is an error here (``range:F``), so that it is never stored as another value."""
    from ledgerlake.functions import jsonfields as JF
    from ledgerlake.operators.erp_records import STORED_NUMBERS, rule_fields
    rules, rec, types = RULES[entity], F.col("record"), F.col("_types")
    errors = record_errors(rec, rules, types)
    too_large = [F.when(JF.is_number(rec, f, types) & JF.number_as_decimal(rec, f, types=types).isNull(), F.lit("range:" + f))
                 for f in STORED_NUMBERS.get(entity, ())]
    if too_large:
        errors = F.concat(errors, F.array_compact(F.array(*too_large)))
    return records.withColumn("_types", JF.field_types(rec, rule_fields(rules))).withColumn("errors", errors).drop("_types")


def batch_winners(valid: DataFrame, key: Sequence[str] = MERGE_KEY, order: Sequence[str] = ORDER) -> DataFrame:
    """The latest record per key: started_at, then page offset, then position."""
    return winners(valid, list(key), list(order))


def merge_snapshot(target: DataFrame, batch: DataFrame, business: Sequence[str], as_of: Column,
                   key: Sequence[str] = MERGE_KEY, keep_on_match: Sequence[str] = ("period",)) -> DataFrame:
    """Upsert ``batch`` into ``target`` by ``key``.

    A match overwrites the business columns (nulls too), keeps id, created_at and the
    ``keep_on_match`` columns, and stamps the sync; an unmatched batch row is inserted with an id
    derived from its key; target rows absent from the batch are unchanged.
    """
    key = list(key)
    cols = target.columns
    keyed = target.where(F.col("erp_key").isNotNull())
    unkeyed = target.where(F.col("erp_key").isNull())
    b = batch.select(*key, *[F.col(c).alias("_b_" + c) for c in batch.columns if c not in key],
                     F.lit(True).alias("_in_batch"))
    t = keyed.withColumn("_in_target", F.lit(True))
    j = t.join(b, key, "full_outer")
    matched_or_new = F.col("_in_batch").isNotNull()
    new = F.col("_in_target").isNull()
    out = []
    for c in cols:
        if c in key:
            out.append(F.col(c))
        elif c in business:
            out.append(F.when(matched_or_new, F.col("_b_" + c)).otherwise(F.col(c)).alias(c))
        elif c in keep_on_match:
            src = F.col("_b_" + c) if ("_b_" + c) in b.columns else F.lit(None)
            out.append(F.when(new, src).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c))
        elif c == "id":
            out.append(F.when(new, stable_id(*[F.col(k) for k in key])).otherwise(F.col("id")).alias("id"))
        elif c == "created_at":
            out.append(F.when(new, as_of).otherwise(F.col(c)).alias(c))
        elif c in ("last_sync_at", "updated_at"):
            out.append(F.when(matched_or_new, as_of).otherwise(F.col(c)).alias(c))
        elif c == "sync_status":
            out.append(F.when(matched_or_new, F.lit("synced")).otherwise(F.col(c)).alias(c))
        elif c == "sync_error":
            out.append(F.when(matched_or_new, F.lit(None)).otherwise(F.col(c)).cast("string").alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out).unionByName(unkeyed)


def replace_rows(stored: DataFrame, batch: DataFrame, key: Sequence[str], order: Sequence[str] = ORDER) -> DataFrame:
    """Upsert rows that replace stored ones as a whole, by ``key``: the record of ``batch`` with the largest
    ``order`` wins over any stored row, copies of a stored row count once, and other stored rows stay.

    One keyed aggregate over both sides does it all, so repeats are reduced before the shuffle.  Stored
    rows without an ERP key can't be matched and pass through."""
    keyed = stored.where(F.col("erp_key").isNotNull())
    older = keyed.select("*", *[F.lit(None).cast(batch.schema[c].dataType).alias(c) for c in order])
    merged = winners(older.unionByName(batch), list(key), list(order)).select(*stored.columns)
    return merged.unionByName(stored.where(F.col("erp_key").isNull()))


ACCOUNT_BUSINESS = ["code", "name", "type", "tax_number", "tax_office", "region_key", "rep_key", "active",
                    "email", "phone", "source_created_at", "source_changed_at", "source_user"]
STOCK_CARD = ["tenant_id", "erp_key", "company", "code", "name", "type", "vat_rate", "price", "group_key", "unit_key",
              "active"]
INVOICE_BUSINESS = ["number", "invoice_date", "account_key", "total", "vat_total", "type",
                    "source_created_at", "source_changed_at", "source_user"]


def sync_stats(replies: DataFrame, checked: DataFrame) -> DataFrame:
    """Per (tenant, session, service): records seen, valid records (repeated records each counting),
    failed, sorted error kinds, duration, and module/run success.

    ``replies`` are parsed call rows and ``checked`` their record rows with ``errors``.  Landed copies
    of a call are reduced to one per (call_id, attempt) on small per-call facts, and valid records
    are counted by distinct position, so copies never count twice; the error-kind set is bounded by
    the rule names.
    """
    grp = ["tenant_id", "session_id", "service"]
    calls = (replies.select(*grp, "call_id", "attempt", "started_at", "seconds", "accepted",
                            F.size(F.coalesce(F.col("records"), F.array())).alias("n"))
             .dropDuplicates(["call_id", "attempt"]))
    ok = (checked.where(F.size("errors") == 0).groupBy("call_id", "attempt")
          .agg(F.count_distinct("position").alias("n_ok")))
    facts = calls.join(ok, ["call_id", "attempt"], "left")
    end_at = F.col("started_at") + F.make_dt_interval(secs=F.col("seconds").cast("decimal(18,6)"))
    per_call = facts.groupBy(*grp, "call_id").agg(
        F.sum("n").alias("n"), F.sum(F.coalesce(F.col("n_ok"), F.lit(0))).alias("n_ok"),
        F.min("started_at").alias("_first"), F.max(F.struct("started_at", end_at.alias("ended_at"))).alias("_last"),
        F.max_by("accepted", "attempt").alias("last_ok"))
    agg = per_call.groupBy(*grp).agg(
        F.sum("n").cast("bigint").alias("total"), F.sum("n_ok").cast("bigint").alias("synced"),
        F.min("_first").alias("_first"), F.max("_last")["ended_at"].alias("_end"), F.bool_and("last_ok").alias("module_ok"))
    kinds = (checked.select(*grp, F.explode("errors").alias("e")).groupBy(*grp)
             .agg(F.collect_set("e").alias("errors")))
    session = Window.partitionBy("tenant_id", "session_id")
    return (agg.join(kinds, grp, "left")
            .select(*grp, "total", "synced", (F.col("total") - F.col("synced")).alias("failed"),
                    F.array_sort(F.coalesce(F.col("errors"), F.array().cast("array<string>"))).alias("errors"),
                    ((F.unix_micros("_end") - F.unix_micros("_first")) / 1e6).cast("double").alias("seconds"),
                    "module_ok", F.bool_and("module_ok").over(session).alias("run_ok")))


def sync_run_stats(calls: DataFrame) -> DataFrame:
    """Per sync session and list service: records seen, synced (valid, repeats each counting) and
    failed, the sorted error kinds, duration, and whether every call's last attempt was accepted."""
    from ledgerlake.sources.erp_pages import LIST_SERVICES
    replies = landed_replies(calls, list(LIST_SERVICES), dedupe=False)
    from ledgerlake.operators.erp_records import validate_erp_records
    checked = validate_erp_records(records_of(replies))
    return sync_stats(replies, checked)


def sync_completeness(calls: DataFrame) -> DataFrame:
    """Whether the landed pages cover each list: every offset 0, limit, 2 x limit, ... read
    successfully up to a page shorter than the limit."""
    from ledgerlake.sources.erp_pages import LIST_SERVICES
    # The latest reply of a page is chosen below, so copies of a call need no dropping.
    base = calls.where(F.col("service").isin(*LIST_SERVICES)).select(
        "attempt", "tenant_id", "session_id", "service", "company", "page_offset", "page_limit", "started_at", "body")
    good = with_reply(base).where(F.col("accepted")).select(
        "tenant_id", "session_id", "service", "company", "page_offset", "page_limit", "started_at", "attempt",
        F.size(F.coalesce(F.col("records"), F.array())).alias("n"))
    grp = ["tenant_id", "session_id", "service", "company"]
    pages = (good.groupBy(*grp, "page_offset")
             .agg(F.max_by(F.struct("n", "page_limit"), F.struct("started_at", "attempt")).alias("p"))
             .select(*grp, "page_offset", "p.n", "p.page_limit"))
    short = pages.where(F.col("n") < F.col("page_limit"))
    last = short.groupBy(*grp).agg(F.min_by(F.struct("page_offset", "page_limit"), "page_offset").alias("s"))
    last = last.select(*grp, F.col("s.page_offset").alias("_last"), F.col("s.page_limit").alias("_step"))
    # count the pages on the grid 0, step, 2 x step, ... up to the first short page
    on_grid = (F.col("_step") > 0) & (F.col("page_offset") <= F.col("_last")) \
        & (F.col("page_offset") % F.col("_step") == 0)
    agg = pages.join(last, grp, "left").groupBy(*grp).agg(
        F.count(F.lit(1)).alias("pages"), F.sum("n").cast("bigint").alias("records"),
        F.count_if(on_grid).alias("_grid"), F.first("_last", ignorenulls=True).alias("_last"),
        F.first("_step", ignorenulls=True).alias("_step"))
    complete = F.coalesce((F.col("_step") > 0) & (F.col("_last") % F.col("_step") == 0)
                          & (F.col("_grid") == F.col("_last") / F.col("_step") + 1), F.lit(False))
    return agg.select(*grp, F.col("pages").cast("bigint"), "records", complete.alias("complete"))
