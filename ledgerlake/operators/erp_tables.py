"""Jobs over stored ERP tables: key resolution, change extraction, integrity checks, purges,
sync status, conflicts and batched account operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import jsonfields as J
from ledgerlake.functions.text import stable_id
from ledgerlake.operators.joins import broadcast_if_small


def resolve_foreign_keys(invoices: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each invoice's account reference (tenant, company, ERP key) replaced by the stored account id:
    resolved (one candidate), missing (none) or ambiguous (several).  Candidates are counted per key
    before the join, so invoice rows never multiply."""
    cand = (accounts.where(F.col("erp_key").isNotNull())
            .groupBy("tenant_id", "company", F.col("erp_key").alias("account_key"))
            .agg(F.count(F.lit(1)).alias("_n"), F.min("id").alias("_id")))
    j = invoices.select(F.col("id").alias("invoice_id"), "tenant_id", "company", "account_key") \
        .join(cand, ["tenant_id", "company", "account_key"], "left")
    return j.select("invoice_id", "tenant_id", "account_key",
                    F.when(F.col("_n") == 1, F.col("_id")).alias("account_id"),
                    F.when(F.col("_n").isNull(), "missing").when(F.col("_n") == 1, "resolved")
                    .otherwise("ambiguous").alias("status"))


def change_time(df: DataFrame) -> Column:
    return F.coalesce(F.col("source_changed_at"), F.col("source_created_at"))


def _lowest_mark(marks: DataFrame | None, default_mark: Column | None) -> Column | None:
    if marks is None or default_mark is None:
        return default_mark
    lowest = marks.agg(F.unix_micros(F.least(F.min("mark"), default_mark))).first()[0]
    return F.timestamp_micros(F.lit(lowest))


def incremental_extract(tables: Mapping[str, DataFrame], marks: DataFrame | None = None,
                        default_mark: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows changed since each tenant's last mark, and the new marks.

    ``marks`` holds (tenant_id, table_name, mark); tenants without a mark use ``default_mark``
    (no mark at all means every row).  The new mark is the largest change time extracted, or
    the old mark when nothing was extracted.  With a ``default_mark`` no tenant needs rows older than
    the lowest mark, so that mark goes to the scans as a plain filter.
    """
    lowest = _lowest_mark(marks, default_mark)
    parts = []
    for name, df in tables.items():
        if lowest is not None:
            changed, created = F.col("source_changed_at"), F.col("source_created_at")
            df = df.where((changed >= lowest) | (changed.isNull() & (created >= lowest)))
        parts.append(df.select(F.lit(name).alias("table_name"), "id", "tenant_id",
                               change_time(df).alias("changed_at")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    if marks is not None:
        rows = rows.join(broadcast_if_small(marks), ["tenant_id", "table_name"], "left")
        mark = F.coalesce(F.col("mark"), default_mark) if default_mark is not None else F.col("mark")
    else:
        mark = default_mark
    picked = rows.where(F.col("changed_at").isNotNull())
    if mark is not None:
        picked = picked.where(mark.isNull() | (F.col("changed_at") >= mark))
    picked = picked.select("table_name", "id", "tenant_id", "changed_at")
    seen = picked.groupBy("tenant_id", "table_name").agg(F.max("changed_at").alias("new_mark"))
    if marks is not None:
        new_marks = marks.join(seen, ["tenant_id", "table_name"], "full_outer").select(
            "tenant_id", "table_name", F.coalesce(F.col("new_mark"), F.col("mark")).alias("mark"))
    else:
        new_marks = seen.withColumnRenamed("new_mark", "mark")
    return picked, new_marks


ACCOUNT_REQUIRED = ("code", "name", "type")
INVOICE_REQUIRED = ("number", "invoice_date", "account_key", "total", "vat_total", "type")
SYNC_STATUSES = ("pending", "synced", "error")


def _flags(required: Sequence[str], types: Sequence[str]) -> list[Column]:
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    bad_type = F.coalesce(F.col("type").isNotNull() & ~F.col("type").isin(*types), F.lit(False))
    bad_sync = F.coalesce(F.col("sync_status").isNotNull() & ~F.col("sync_status").isin(*SYNC_STATUSES), F.lit(False))
    return [missing.cast("long").alias("_miss"), bad_type.cast("long").alias("_bt"), bad_sync.cast("long").alias("_bs")]


def _zeros(*names: str) -> list[Column]:
    return [F.lit(0).cast("long").alias(n) for n in names]


def integrity_report(accounts: DataFrame, invoices: DataFrame, lines: DataFrame, tenants: DataFrame) -> DataFrame:
    """Rows a relational store with the ERP schema's constraints would refuse or flag as orphans,
    counted per table, check and tenant.

    Each check family is one keyed aggregate with map-side combining: accounts together with the
    invoices' account references by (tenant, company, key); invoices together with per-invoice
    line sums by (tenant, key); the lines by keys and a hash of the row to find exact copies.  Accounts and lines
    are read once, invoices twice, and nothing is gathered per group.
    """
    known = broadcast_if_small(tenants.select("tenant_id").distinct().withColumn("_known", F.lit(True)))
    one = F.lit(1).cast("long")

    # accounts and the account references of invoices, keyed by (tenant, company, account key)
    acc = accounts.select("tenant_id", "company", F.col("erp_key").alias("_key"), one.alias("_a"),
                          *_flags(ACCOUNT_REQUIRED, ("AL", "SAT", "ALSAT")), *_zeros("_r"))
    refs = invoices.select("tenant_id", "company", F.col("account_key").alias("_key"), *_zeros("_a", "_miss", "_bt",
                                                                                               "_bs"), one.alias("_r"))
    g = acc.unionByName(refs).groupBy("tenant_id", "company", "_key").agg(
        *[F.sum(c).alias(c) for c in ("_a", "_miss", "_bt", "_bs", "_r")])
    acc_t = g.groupBy("tenant_id").agg(
        F.sum("_a").alias("a_rows"), F.sum("_miss").alias("a_missing_required"), F.sum("_bt").alias("a_bad_type"),
        F.sum("_bs").alias("a_bad_sync_status"),
        F.sum(F.when(F.col("_key").isNotNull() & F.col("company").isNotNull() & (F.col("_a") > 1), F.col("_a")).otherwise(0))
        .alias("a_duplicate_key"),
        # a reference matches only a stored account with the same non-null company and key
        F.sum(F.when(F.col("_key").isNull() | F.col("company").isNull() | (F.col("_a") == 0), F.col("_r"))
              .otherwise(0)).alias("i_orphan_account"))

    # invoice_lines: exact copies, then sums per invoice.  The hash skips nulls, so it also takes where they stand.
    row = F.xxhash64(*lines.columns, *[F.col(c).isNull() for c in lines.columns])
    copies = lines.groupBy("tenant_id", "invoice_key", "erp_key", row.alias("_row")).agg(F.count(F.lit(1)).alias("_c"))
    per_invoice = copies.groupBy("tenant_id", F.col("invoice_key").alias("_key")).agg(
        F.sum("_c").alias("_l"), F.sum(F.col("_c") - 1).alias("_rep"))

    # invoices with their lines, keyed by (tenant, invoice key[, company])
    inv = invoices.select("tenant_id", F.col("erp_key").alias("_key"), "company", one.alias("_v"),
                          *_flags(INVOICE_REQUIRED, ("ALIS", "SATIS")), *_zeros("_l", "_rep"))
    lin = per_invoice.select("tenant_id", "_key", F.lit(None).cast("int").alias("company"),
                             *_zeros("_v", "_miss", "_bt", "_bs"), "_l", "_rep")
    h = inv.unionByName(lin).groupBy("tenant_id", "_key", "company").agg(
        *[F.sum(c).alias(c) for c in ("_v", "_miss", "_bt", "_bs", "_l", "_rep")])
    k = h.groupBy("tenant_id", "_key").agg(
        F.sum("_v").alias("_v"), F.sum("_miss").alias("_miss"), F.sum("_bt").alias("_bt"), F.sum("_bs").alias("_bs"),
        F.sum(F.when(F.col("_key").isNotNull() & F.col("company").isNotNull() & (F.col("_v") > 1), F.col("_v"))
              .otherwise(0)).alias("_dup"),
        F.sum("_l").alias("_l"), F.sum("_rep").alias("_rep"))
    inv_t = k.groupBy("tenant_id").agg(
        F.sum("_v").alias("i_rows"), F.sum("_miss").alias("i_missing_required"), F.sum("_bt").alias("i_bad_type"),
        F.sum("_bs").alias("i_bad_sync_status"), F.sum("_dup").alias("i_duplicate_key"),
        F.sum("_l").alias("l_rows"), F.sum("_rep").alias("l_repeated_row"),
        F.sum(F.when(F.col("_key").isNull() | (F.col("_v") == 0), F.col("_l")).otherwise(0))
        .alias("l_orphan_invoice"))

    # one row per tenant with every count, so each aggregate above is evaluated once
    t = acc_t.join(inv_t, "tenant_id", "full_outer").join(known, "tenant_id", "left")
    unknown = F.col("_known").isNull()
    checks = {"accounts": ["missing_required", "bad_type", "bad_sync_status", "duplicate_key"],
              "invoices": ["missing_required", "bad_type", "bad_sync_status", "duplicate_key", "orphan_account"],
              "invoice_lines": ["orphan_invoice", "repeated_row"]}
    prefix = {"accounts": "a_", "invoices": "i_", "invoice_lines": "l_"}
    items = []
    for table, names in checks.items():
        for c in names:
            items.append(F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("check_name"),
                                  F.col(prefix[table] + c).cast("bigint").alias("violations")))
        items.append(F.struct(F.lit(table).alias("table_name"), F.lit("unknown_tenant").alias("check_name"),
                              F.when(unknown, F.col(prefix[table] + "rows")).cast("bigint").alias("violations")))
    out = t.select("tenant_id", F.explode(F.array(*items)).alias("x"))
    return out.where(F.col("x.violations") > 0).select("x.table_name", "x.check_name", "tenant_id", "x.violations")


def purge_tenants(tables: Mapping[str, DataFrame], removed: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Drop removed tenants' rows from ``tables`` (as ON DELETE CASCADE would) and count them.

    ``removed`` has one tenant_id per row and is bounded by the tenant count, so it is broadcast.
    """
    gone = broadcast_if_small(removed.select("tenant_id").distinct())
    kept, counts = {}, None
    for name, df in tables.items():
        kept[name] = df.join(gone, "tenant_id", "left_anti")
        c = (df.join(gone, "tenant_id", "left_semi").groupBy("tenant_id")
             .agg(F.count(F.lit(1)).alias("rows_removed"))
             .select(F.lit(name).alias("table_name"), "tenant_id", "rows_removed"))
        counts = c if counts is None else counts.unionByName(c)
    return kept, counts


def sync_status_summary(tenants: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per tenant and ERP table: rows stored, synced, pending, in error, and the latest sync."""
    aggs = None
    for name, df in tables.items():
        a = df.groupBy("tenant_id").agg(
            F.count(F.lit(1)).alias("total"), F.count_if(F.col("sync_status") == "synced").alias("synced"),
            F.count_if(F.col("sync_status") == "pending").alias("pending"),
            F.count_if(F.col("sync_status") == "error").alias("error"),
            F.max("last_sync_at").alias("last_sync")).withColumn("table_name", F.lit(name))
        aggs = a if aggs is None else aggs.unionByName(a)
    grid = tenants.select("tenant_id", F.explode(F.array(*[F.lit(n) for n in tables])).alias("table_name"))
    j = grid.join(aggs, ["tenant_id", "table_name"], "left")
    z = F.lit(0).cast("bigint")
    return j.select("tenant_id", "table_name", *[F.coalesce(F.col(c).cast("bigint"), z).alias(c)
                                                  for c in ("total", "synced", "pending", "error")], "last_sync")


CONFLICT_FIELDS = ("code", "name", "type", "tax_number", "tax_office", "region_key", "rep_key", "active",
                   "email", "phone")


def resolve_conflicts(target: DataFrame, batch: DataFrame, strategy: str = "last_write_wins") -> DataFrame:
    """Keys present in both with differing business values (null-safe), decided by the strategy.

    last_write_wins: the batch wins when its change time is later or equal, or either is null.
    skip: the target always wins.  manual_review: the target is kept and the row is flagged.
    """
    key = ["tenant_id", "erp_key", "company"]
    t = target.where(F.col("erp_key").isNotNull()).select(
        *key, *[F.col(c).alias("_t_" + c) for c in CONFLICT_FIELDS],
        change_time(target).alias("target_changed_at"))
    b = batch.select(*key, *[F.col(c).alias("_b_" + c) for c in CONFLICT_FIELDS],
                     F.coalesce(F.col("source_changed_at"), F.col("source_created_at")).alias("batch_changed_at"))
    j = t.join(b, key, "inner")
    differs = F.lit(False)
    for c in CONFLICT_FIELDS:
        differs = differs | ~F.col("_t_" + c).eqNullSafe(F.col("_b_" + c))
    j = j.where(differs)
    if strategy == "last_write_wins":
        winner = F.when(F.col("batch_changed_at").isNull() | F.col("target_changed_at").isNull()
                        | (F.col("batch_changed_at") >= F.col("target_changed_at")), "batch").otherwise("target")
    elif strategy in ("skip", "manual_review"):
        winner = F.lit("target")
    else:
        raise ValueError(f"unknown conflict strategy {strategy!r}")
    out = j.select(*key, "target_changed_at", "batch_changed_at", winner.alias("winner"))
    if strategy == "manual_review":
        out = out.withColumn("needs_review", F.lit(True))
    return out


# ERP request field -> stored account column, for batched account operations.
ACCOUNT_RECORD_FIELDS = {
    "carikartkodu": "code", "unvan": "name", "carikarttipi": "type", "verginumarasi": "tax_number",
    "vergidairesi": "tax_office", "_key_sis_bolge": "region_key", "_key_sis_temsilci": "rep_key",
    "aktif": "active", "eposta": "email", "telefon": "phone",
}
ACCOUNT_OPS = ("create", "update", "delete")
OP_SERVICE = {"create": "scf_carikart_ekle", "update": "scf_carikart_guncelle", "delete": "scf_carikart_sil"}


def parse_account_ops(requests: DataFrame) -> DataFrame:
    """account_op requests with op, record, erp_key and company read from the body."""
    v = J.object_or_null(F.col("body"))
    r = requests.where(F.col("kind") == "account_op").withColumn("_v", v)
    rec = F.try_variant_get(F.col("_v"), "$.record", "variant")
    rec = F.when(J.field_type(F.col("_v"), "record").startswith("OBJECT"), rec)
    return (r.withColumn("record", rec)
            .withColumn("op", J.text(F.col("_v"), "op"))
            .withColumn("erp_key", J.integer(F.col("record"), "_key"))
            .withColumn("company", J.small_integer(F.col("record"), "_level1")))


def apply_batch(requests: DataFrame, accounts: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Apply create/update/delete account requests by (tenant, ERP key, company).

    Returns (outcomes, new accounts snapshot).  One operation per key per call: later requests
    for a key already requested are ``repeated_key``, so no request depends on another's result.
    """
    ops = parse_account_ops(requests)
    bad = (F.col("_v").isNull() | ~F.coalesce(F.col("op").isin(*ACCOUNT_OPS), F.lit(False))
           | F.col("erp_key").isNull() | F.col("company").isNull() | F.col("tenant_id").isNull())
    ops = ops.withColumn("_bad", bad)
    key = ["tenant_id", "erp_key", "company"]
    first = Window.partitionBy(*key).orderBy("seq")
    ok = ops.where(~F.col("_bad")).withColumn("_nth", F.row_number().over(first))
    stored = (accounts.where(F.col("erp_key").isNotNull()).select(*key).distinct()
              .withColumn("_stored", F.lit(True)))
    ok = ok.join(stored, key, "left")
    rec = F.col("record")
    create_ok = (J.text(rec, "carikartkodu").isNotNull() & J.text(rec, "unvan").isNotNull()
                 & F.coalesce(J.text(rec, "carikarttipi").isin("AL", "SAT", "ALSAT"), F.lit(False)))
    outcome = (F.when(F.col("_nth") > 1, "repeated_key")
               .when(F.col("op").isin("update", "delete") & F.col("_stored").isNull(), "unknown_key")
               .when((F.col("op") == "create") & F.col("_stored").isNotNull(), "duplicate_create")
               .when((F.col("op") == "create") & ~create_ok, "invalid_record")
               .otherwise("applied"))
    decided = ok.withColumn("outcome", outcome)
    outcomes = decided.select("request_id", "tenant_id", "op", "erp_key", "company", "outcome", "record", "seq") \
        .unionByName(ops.where(F.col("_bad")).select(
            "request_id", "tenant_id", "op", "erp_key", "company", F.lit("bad_request").alias("outcome"),
            "record", "seq"))
    applied = decided.where(F.col("outcome") == "applied")
    return outcomes, _apply_to_accounts(accounts, applied, as_of)


def _record_value(rec: Column, field: str, column: str, dtype) -> Column:
    if column in ("region_key", "rep_key"):
        return J.integer(rec, field)
    if column == "active":
        from ledgerlake.operators.erp_records import flag
        return flag(rec, field)
    return J.text(rec, field).cast(dtype)


def _apply_to_accounts(accounts: DataFrame, applied: DataFrame, as_of: Column) -> DataFrame:
    key = ["tenant_id", "erp_key", "company"]
    schema = accounts.schema
    a = applied.select(*key, "op", "record").withColumn("_hit", F.lit(True))
    keyed = accounts.where(F.col("erp_key").isNotNull())
    unkeyed = accounts.where(F.col("erp_key").isNull())
    j = keyed.join(a.where(F.col("op") != "create"), key, "left")
    cols = []
    for c in accounts.columns:
        fld = next((f for f, col in ACCOUNT_RECORD_FIELDS.items() if col == c), None)
        if c == "active":
            value = _record_value(F.col("record"), "aktif", c, None)
            supplied = J.field_type(F.col("record"), "aktif").isNotNull() & value.isNotNull()
            cols.append(F.when(F.col("op") == "delete", F.lit(False))
                        .when((F.col("op") == "update") & supplied, value)
                        .otherwise(F.col(c)).alias(c))
        elif fld is not None:
            # A value of the wrong type is not supplied; a JSON null clears a column that may be empty.
            value = _record_value(F.col("record"), fld, c, schema[c].dataType)
            cleared = F.lit(c not in ACCOUNT_REQUIRED) & (J.field_type(F.col("record"), fld) == J.JSON_NULL)
            supplied = (F.col("op") == "update") & (value.isNotNull() | F.coalesce(cleared, F.lit(False)))
            cols.append(F.when(supplied, value)
                        .otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(F.col("_hit"), as_of).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    updated = j.select(*cols)
    creates = a.where(F.col("op") == "create")
    new_cols = []
    for c in accounts.columns:
        fld = next((f for f, col in ACCOUNT_RECORD_FIELDS.items() if col == c), None)
        if c in key:
            new_cols.append(F.col(c))
        elif c == "id":
            new_cols.append(stable_id(*[F.col(k) for k in key]).alias("id"))
        elif c == "period":
            new_cols.append(J.small_integer(F.col("record"), "_level2").alias(c))
        elif fld is not None:
            new_cols.append(_record_value(F.col("record"), fld, c, schema[c].dataType).alias(c))
        elif c in ("created_at", "updated_at"):
            new_cols.append(as_of.alias(c))
        elif c == "sync_status":
            new_cols.append(F.lit("pending").alias(c))
        else:
            new_cols.append(F.lit(None).cast(schema[c].dataType).alias(c))
    created = creates.select(*new_cols)
    return updated.unionByName(created).unionByName(unkeyed)


def erp_write_outbox(outcomes: DataFrame) -> DataFrame:
    """One ERP write call per applied account request.  The create payload is the request record
    without null values and without system fields (names starting with '_'); nothing is sent."""
    applied = outcomes.where(F.col("outcome") == "applied")
    svc = F.create_map(*[x for k, v in OP_SERVICE.items() for x in (F.lit(k), F.lit(v))])
    fields = F.try_variant_get(F.col("record"), "$", "map<string,variant>")
    kept = F.map_filter(fields, lambda k, v: ~k.startswith("_") & ~F.is_variant_null(v))
    return applied.select("request_id", "tenant_id", F.element_at(svc, F.col("op")).alias("service"),
                          "erp_key", "company",
                          F.when(F.col("op") == "create", F.to_json(kept)).alias("payload"))


def apply_conflict_strategy(target: DataFrame, batch: DataFrame, strategy: str, as_of: Column,
                            business: Sequence[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge ``batch`` into ``target`` under a conflict strategy.

    Returns (conflicts, new snapshot, review rows).  Batch rows of keys whose conflict the target
    wins are left out of the merge, so those target rows stay as they are; manual_review also lists
    both versions of every conflicting key in the review rows.
    """
    from ledgerlake.operators.erp_sync import merge_snapshot
    key = ["tenant_id", "erp_key", "company"]
    conflicts = resolve_conflicts(target, batch, strategy)
    keep_target = conflicts.where(F.col("winner") == "target").select(*key)
    snapshot = merge_snapshot(target, batch.join(keep_target, key, "left_anti"), business, as_of)
    if strategy == "manual_review":
        ck = conflicts.select(*key)
        version = lambda df, name: df.join(ck, key, "left_semi").select(
            *key, F.lit(name).alias("version"), *CONFLICT_FIELDS, change_time(df).alias("changed_at"))
        review = version(target, "target").unionByName(version(batch, "batch"))
    else:
        review = conflicts.limit(0).select(*key)
    return conflicts, snapshot, review
