"""Listing, search and paging over stored ERP tables, for all tenants at once."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.phone import normalized
from ledgerlake.functions.text import contains_ci, strip_prefix, upper_plain
from ledgerlake.operators.components import connected_components
from ledgerlake.operators.ordering import ordinal_within, top_k_per_group
from ledgerlake.session import written


def tenant_scope(df: DataFrame, tenant: str | None, company: int | None = None,
                 period: int | None = None) -> DataFrame:
    """Rows of one tenant, optionally one company and period.  No tenant means no rows:
    there is no fallback tenant.  Filters are literals, so they reach the Parquet scan."""
    if tenant is None:
        return df.where(F.lit(False))
    out = df.where(F.col("tenant_id") == F.lit(tenant))
    if company is not None:
        out = out.where(F.col("company") == F.lit(company))
    if period is not None:
        out = out.where(F.col("period") == F.lit(period))
    return out


def recent_invoices(accounts: DataFrame, invoices: DataFrame, company: int = 1,
                    since: dt.date = dt.date(2024, 7, 1), k: int = 100) -> DataFrame:
    """Newest ``k`` invoices per tenant, dated on or after ``since``, of ``company``'s active accounts."""
    acc = (accounts.where((F.col("company") == company) & (F.col("active") == F.lit(True))
                          & F.col("erp_key").isNotNull())
           .select("tenant_id", "company", F.col("erp_key").alias("account_key"),
                   F.col("code").alias("account_code"), F.col("name").alias("account_name")))
    inv = (invoices.where((F.col("company") == company) & (F.col("invoice_date") >= F.lit(since)))
           .select("tenant_id", "company", "account_key", F.col("id").alias("invoice_id"),
                   F.col("erp_key").alias("invoice_key"), "number", "invoice_date", "total"))
    joined = inv.join(acc, ["tenant_id", "company", "account_key"], "inner")
    top = top_k_per_group(joined, ["tenant_id"],
                          [F.col("invoice_date").desc(), F.col("invoice_key").desc_nulls_last(),
                           F.col("invoice_id").asc()], k, name="rank")
    return top.select("tenant_id", "invoice_id", "invoice_key", "number", "invoice_date", "total",
                      "account_code", "account_name", "rank")


def active_account_scan(accounts: DataFrame, company: int = 1) -> DataFrame:
    """Five columns of every tenant's active accounts in ``company`` with their position by code."""
    rows = (accounts.where((F.col("company") == company) & (F.col("active") == F.lit(True)))
            .select("tenant_id", "erp_key", "code", "name", "type", "tax_number", "id"))
    numbered = ordinal_within(rows, ["tenant_id"],
                              [F.col("code").asc(), F.col("erp_key").asc_nulls_last(), F.col("id").asc()],
                              name="ordinal")
    return numbered.select("tenant_id", "erp_key", "code", "name", "type", "tax_number", "ordinal")


def account_search(accounts: DataFrame, search: str | None, company: int = 0, account_type: str | None = None,
                   active: bool | None = True, limit: int = 100, offset: int = 0) -> DataFrame:
    """One page per tenant of synced accounts whose name or code contains ``search`` (case-insensitive;
    % and _ act as wildcards).  Company 0 means every company."""
    if not 1 <= limit <= 1000:
        raise ValueError("limit must be between 1 and 1000")
    cond = F.col("sync_status") == "synced"
    if company:
        cond = cond & (F.col("company") == company)
    if account_type is not None:
        cond = cond & (F.col("type") == account_type)
    if active is not None:
        cond = cond & (F.col("active") == F.lit(active))
    if search:
        cond = cond & (contains_ci(F.col("name"), search) | contains_ci(F.col("code"), search))
    rows = accounts.where(cond).select("tenant_id", "id", "erp_key", "code", "name")
    page = top_k_per_group(rows, ["tenant_id"],
                           [F.col("code").asc(), F.col("erp_key").asc_nulls_last(), F.col("id").asc()],
                           limit, name="position", skip=offset)
    return page.select("tenant_id", "id", "erp_key", "code", "name", "position")


_COMPARISONS = {
    "<": lambda c, v: c < v, ">": lambda c, v: c > v, "<=": lambda c, v: c <= v, ">=": lambda c, v: c >= v,
    "=": lambda c, v: c == v, "!": lambda c, v: c != v,
    "IN": lambda c, v: c.isin(list(v)), "NOT IN": lambda c, v: ~c.isin(list(v)),
}


def filter_condition(filters: Sequence[tuple[str, str, object]]) -> Column:
    """AND of ``(field, operator, value)`` filters; a comparison with null is false."""
    cond = F.lit(True)
    for field_name, op, value in filters:
        key = op.strip().upper()
        if key not in _COMPARISONS:
            raise ValueError(f"unknown filter operator {op!r}")
        v = value if isinstance(value, Column) or key in ("IN", "NOT IN") else F.lit(value)
        cond = cond & F.coalesce(_COMPARISONS[key](F.col(field_name), v), F.lit(False))
    return cond


def list_query(df: DataFrame, filters: Sequence[tuple[str, str, object]], sorts: Sequence[tuple[str, str]],
               columns: Sequence[str], limit: int, offset: int = 0, group_cols: Sequence[str] = ("tenant_id",),
               tiebreak: str = "id") -> DataFrame:
    """Generic list request: ANDed filters, multi-key sort (nulls last, then ``tiebreak``), column choice
    and one page per group.  ``position`` is 1-based within the returned page."""
    order = [F.col(f).desc_nulls_last() if d.lower().startswith("desc") else F.col(f).asc_nulls_last()
             for f, d in sorts] + [F.col(tiebreak).asc()]
    rows = df.where(filter_condition(filters))
    page = top_k_per_group(rows, list(group_cols), order, limit, name="position", skip=offset)
    keep = list(dict.fromkeys([*group_cols, *columns]))
    return page.select(*keep, "position")


def account_enrich(accounts: DataFrame) -> DataFrame:
    """Active accounts with the tax number's leading 'VD:' removed, the name upper-cased and the
    account type spelled out (ALICI buyer, SATICI seller, ALICI_SATICI both)."""
    return (accounts.where(F.col("active") == F.lit(True))
            .select("id", "tenant_id", "code", "name",
                    upper_plain(F.col("name")).alias("name_upper"),
                    strip_prefix(F.col("tax_number"), "VD:").alias("tax_number_clean"),
                    F.when(F.col("type") == "AL", "ALICI").when(F.col("type") == "SAT", "SATICI")
                    .otherwise("ALICI_SATICI").alias("type_label"),
                    "email", "phone"))


def page_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], page: int = 1,
                   size: int = 20, search: str | None = None, search_cols: Sequence[str] = (),
                   max_size: int = 100) -> DataFrame:
    """One page of rows for every group at once, with each group's total before paging.

    ``order`` must be a total order.  ``search`` keeps rows where any ``search_cols`` contains it,
    ignoring case.  The page is a partial group limit before the shuffle; totals are counts with
    map-side combining, joined back to the page rows only.
    """
    if page < 1 or not 1 <= size <= max_size:
        raise ValueError(f"page starts at 1 and size is 1 to {max_size}")
    listed = df
    if search:
        cond = F.lit(False)
        for c in search_cols:
            cond = cond | contains_ci(F.col(c), search)
        listed = listed.where(cond)
    totals = listed.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("total"))
    skip = (page - 1) * size
    rows = top_k_per_group(listed, list(group_cols), order, size, name="position", skip=skip)
    rows = rows.withColumn("position", (F.col("position") + skip).cast("int"))
    return rows.join(totals, list(group_cols))


def user_pages(users: DataFrame, page: int = 1, size: int = 20, search: str | None = None) -> DataFrame:
    """One page of non-deleted users for every tenant, newest first, with the tenant's total."""
    listed = users.where(F.col("deleted_at").isNull()).select(
        "tenant_id", "id", "email", "first_name", "last_name", "created_at")
    out = page_per_group(listed, ["tenant_id"], [F.col("created_at").desc(), F.col("id").asc()], page, size,
                         search, ("email", "first_name", "last_name"))
    return out.select("tenant_id", "id", "email", "position", "total")


def delivery_log_pages(deliveries: DataFrame, page: int = 1, size: int = 50) -> DataFrame:
    """One page of each webhook's deliveries, newest event first, with the webhook's total."""
    rows = deliveries.select("webhook_id", "tenant_id", "event_id", "event", "ts")
    out = page_per_group(rows, ["webhook_id"], [F.col("ts").desc(), F.col("event_id").asc()], page, size)
    return out.select("webhook_id", "tenant_id", "event_id", "event", "ts", "position", "total")


def duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Account cards of one tenant that share a cleaned tax number, email or mobile number, directly or through other
    cards: ``id``, ``tenant_id``, ``group_id`` (the group's smallest id) and ``members``.

    Each shared value links its cards to the first of them, so a value that many cards share costs one link per card.
    """
    tax = F.regexp_replace(F.regexp_replace("tax_number", "[ -]", ""), r"^VD:", "")
    email = F.translate(F.trim("email"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    marks = F.array(F.concat(F.lit("tax "), F.when(F.regexp_like(tax, F.lit(r"^[0-9]{10,11}\z")), tax)),
                    F.concat(F.lit("email "), F.when(email != "", email)),
                    F.concat(F.lit("phone "), normalized(F.col("phone"))))
    cards = accounts.select("tenant_id", F.struct("tenant_id", "id").alias("a"), F.explode(F.array_compact(marks)).alias("mark"))
    # Written before the join, so that Spark can split a value that very many cards share.
    firsts = written(cards.groupBy("tenant_id", "mark").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("cards"))
                     .where("cards > 1").drop("cards"), "duplicate_accounts")
    groups = written(connected_components(cards.join(firsts, ["tenant_id", "mark"]).select("a", "b")), "duplicate_accounts")
    members = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    return groups.join(members, "component").select("node.id", "node.tenant_id", F.col("component.id").alias("group_id"), "members")
