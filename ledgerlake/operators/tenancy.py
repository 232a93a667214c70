"""Tenant, plan and usage jobs: onboarding, patches, upgrades, trial extensions, subscription
and quota reports, usage counters, request attribution, entitlements and billing.

Request order matters for some rules (a subdomain taken by an earlier sign-up, the plan after
earlier upgrades, extensions granted earlier in the run).  Each is expressed without a
sequential loop: as a first-per-key choice, a running max or a running count over the
tenant's own requests, so tenants are processed in parallel.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import jsonfields as J
from ledgerlake.functions import plans as PL
from ledgerlake.functions.money import sms_cost, sms_parts
from ledgerlake.functions.text import lower_plain, stable_id
from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.operators.requests import body, requests_of

SUBDOMAIN_PATTERN = r"^[a-z0-9çğıöşü]([a-z0-9çğıöşü-]{1,61})[a-z0-9çğıöşü]\z"
TRIAL_DAYS = 14
SUBSCRIPTION_DAYS = 30
MAX_TRIAL_EXTENSIONS = 2
# Two extensions of this many days still give a time that a timestamp holds; more can't be stored.
MAX_EXTENSION_DAYS = 53_000_000


def clean_subdomain(raw: Column) -> Column:
    return lower_plain(raw)


def subdomain_ok(clean: Column) -> Column:
    return F.coalesce(F.regexp_like(clean, F.lit(SUBDOMAIN_PATTERN)), F.lit(False))


def clean_tax_number(raw: Column) -> Column:
    return F.regexp_replace(raw, r"[ \-]", "")


def tax_number_ok(clean: Column) -> Column:
    return F.coalesce(F.regexp_like(clean, F.lit(r"^[0-9]{10,11}\z")), F.lit(False))


def onboard_tenants(api_requests: DataFrame, tenants: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Validate sign-ups, refuse taken subdomains and create trial tenants.

    Returns (outcomes, new tenant rows).  Among valid sign-ups for a free subdomain the first by
    seq is created and the rest find it taken.
    """
    r = requests_of(api_requests, "tenant_create")
    v = body()
    sub = clean_subdomain(J.text(v, "subdomain"))
    tax_present = J.is_present(v, "tax_number")
    tax = clean_tax_number(J.text(v, "tax_number"))
    r = r.select("request_id", "seq", "actor_id", "body_v", sub.alias("subdomain"), tax.alias("tax_number"),
                 tax_present.alias("_tax_present"), J.text(v, "name").alias("name"),
                 J.text(v, "email").alias("email"))
    check = (F.when(F.col("body_v").isNull() | F.col("name").isNull() | F.col("subdomain").isNull()
                    | F.col("email").isNull(), "bad_request")
             .when(~subdomain_ok(F.col("subdomain")), "bad_subdomain")
             .when(F.col("_tax_present") & ~tax_number_ok(F.col("tax_number")), "bad_tax_number"))
    taken = tenants.select(lower_plain(F.col("subdomain")).alias("subdomain")).distinct() \
        .withColumn("_taken", F.lit(True))
    r = r.withColumn("_check", check).join(broadcast_if_small(taken), "subdomain", "left")
    r = r.withColumn("_check", F.when(F.col("_check").isNull() & F.col("_taken").isNotNull(), "subdomain_taken")
                     .otherwise(F.col("_check")))
    nth = F.row_number().over(Window.partitionBy("subdomain", F.col("_check").isNull()).orderBy("seq"))
    r = r.withColumn("outcome", F.when(F.col("_check").isNotNull(), F.col("_check"))
                     .when(nth > 1, "subdomain_taken").otherwise("created"))
    ends = as_of + F.expr(f"INTERVAL {TRIAL_DAYS} DAYS")
    outcomes = r.select("request_id", "subdomain", "tax_number", "outcome",
                        F.when(F.col("outcome") == "created", ends).alias("trial_ends_at"),
                        "seq", "actor_id", "name", "email", "body_v")
    created = outcomes.where(F.col("outcome") == "created")
    new_rows = created.select(
        stable_id(F.col("request_id")).alias("tenant_id"), "name", "subdomain", "email", "tax_number",
        F.lit("trial").alias("plan"), F.lit("active").alias("status"),
        PL.limits_of(F.lit("trial")).alias("plan_limits"),
        F.create_map().cast("map<string,decimal(18,4)>").alias("current_usage"),
        PL.features_of(F.lit("trial")).alias("features"),
        F.coalesce(J.text(F.col("body_v"), "timezone"), F.lit("Europe/Istanbul")).alias("timezone"),
        F.lit(True).alias("is_active"), F.lit(True).alias("is_trial"), "trial_ends_at",
        F.lit(0).alias("trial_extended_count"), F.lit(None).cast("timestamp").alias("subscription_start"),
        F.lit(None).cast("timestamp").alias("subscription_end"),
        F.lit(None).cast("timestamp").alias("next_billing_date"), F.lit(False).alias("onboarding_completed"),
        F.lit(None).cast("string").alias("webhook_secret"), as_of.alias("created_at"), as_of.alias("updated_at"))
    return outcomes, new_rows


PATCH_FIELDS = ("name", "subdomain", "tax_number", "timezone")


def refused_moves(moves: DataFrame, tenants: DataFrame) -> DataFrame:
    """``request_id`` of the moves (request_id, tenant_id, seq, subdomain) to a subdomain that another tenant holds then.

    A tenant holds a subdomain from the event that gave it, stored or applied, to its next applied move.  Moves are
    decided in waves: a move waits only while an earlier undecided one could still take or free its subdomain.  A wave
    carries the tenants that have to do with a subdomain still asked for, and no others.  Running values over
    each subdomain's events stand in for pairs of moves.
    """
    held = lower_plain(F.col("subdomain")).alias("subdomain")
    events = (tenants.where(F.col("subdomain").isNotNull())
              .select(F.lit(None).cast("string").alias("request_id"), "tenant_id",
                      F.lit(-(1 << 62)).cast("bigint").alias("seq"), held, F.lit(False).alias("open"))
              .unionByName(moves.where(F.col("seq").isNotNull())
                           .select("request_id", "tenant_id", "seq", "subdomain", F.lit(True).alias("open"))))
    own, name = Window.partitionBy("tenant_id"), Window.partitionBy("subdomain")
    before = name.orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    refused = moves.limit(0).select("request_id")
    while True:
        wave = (events.withColumn("_asked", F.max("open").over(name)).withColumn("_asked", F.max("_asked").over(own))
                .where("_asked").withColumns({"_next": F.lead("seq").over(own.orderBy("seq")),
                                              "_next_open": F.lead("open").over(own.orderBy("seq"))}))
        until = F.when(~F.col("open"), F.coalesce("_next", F.lit((1 << 63) - 1)))
        may_end = F.when(~F.col("open") & F.col("_next_open"), F.col("_next"))
        taken = F.coalesce(F.max(until).over(before) > F.col("seq"), F.lit(False))
        waits = (F.coalesce(F.max("open").over(before), F.lit(False))
                 | F.coalesce(F.min(may_end).over(before) < F.col("seq"), F.lit(False)))
        wave = wave.select("request_id", "tenant_id", "seq", "subdomain", F.when(~F.col("open"), "holds").when(taken, "refused")
                           .when(waits, "open").otherwise("holds").alias("state")).checkpoint()
        refused = refused.unionAll(wave.where(F.col("state") == "refused").select("request_id"))
        if wave.where(F.col("state") == "open").isEmpty():
            return refused.distinct()
        events = wave.where(F.col("state") != "refused").select(
            "request_id", "tenant_id", "seq", "subdomain", (F.col("state") == "open").alias("open"))


def update_tenants(api_requests: DataFrame, tenants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply tenant patches and suspensions in seq order.

    Returns (request outcomes, tenants after all requests).  A patch is refused as a whole when
    a supplied subdomain or tax number is invalid, or the subdomain is held by another tenant
    at that moment (``refused_moves``).
    """
    r = requests_of(api_requests, "tenant_update", "tenant_suspend")
    v = body()
    known = tenants.select("tenant_id").withColumn("_known", F.lit(True))
    r = r.join(known, "tenant_id", "left")
    sub_given = J.is_present(v, "subdomain")
    tax_given = J.is_present(v, "tax_number")
    p = r.select(
        "request_id", "tenant_id", "seq", "kind", "actor_id",
        (F.col("body_v").isNotNull() & F.col("_known").isNotNull()).alias("_usable"),
        J.text(v, "name").alias("name"), clean_subdomain(J.text(v, "subdomain")).alias("subdomain"),
        clean_tax_number(J.text(v, "tax_number")).alias("tax_number"), J.text(v, "timezone").alias("timezone"),
        sub_given.alias("_sub_given"), tax_given.alias("_tax_given"))
    static_reason = (F.when(~F.col("_usable"), "ignored")
                     .when(F.col("kind") == "tenant_suspend", F.lit(None))
                     .when(F.col("_sub_given") & ~subdomain_ok(F.col("subdomain")), "bad_subdomain")
                     .when(F.col("_tax_given") & ~tax_number_ok(F.col("tax_number")), "bad_tax_number"))
    p = p.withColumn("_static", static_reason)
    patches = p.where((F.col("kind") == "tenant_update") & F.col("_static").isNull())
    moves = patches.where(F.col("subdomain").isNotNull()).select("request_id", "tenant_id", "seq", "subdomain")
    refused = refused_moves(moves, tenants).withColumn("_taken", F.lit(True))
    p = p.join(refused, "request_id", "left")
    reason = F.coalesce(F.col("_static"), F.when(F.col("_taken").isNotNull(), F.lit("subdomain_taken")))
    outcomes = p.select("request_id", "tenant_id", "kind", "seq", "actor_id",
                        F.when(reason == "ignored", "ignored").when(reason.isNotNull(), "refused")
                        .otherwise("applied").alias("outcome"),
                        F.when(reason != "ignored", reason).alias("reason"),
                        *[F.col(c) for c in PATCH_FIELDS])
    applied = outcomes.where(F.col("outcome") == "applied")
    upd = applied.where(F.col("kind") == "tenant_update")
    latest = upd.groupBy("tenant_id").agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq"))).alias("_new_" + c) for c in PATCH_FIELDS])
    susp = applied.where(F.col("kind") == "tenant_suspend").select("tenant_id").distinct() \
        .withColumn("_suspended", F.lit(True))
    t = tenants.join(latest, "tenant_id", "left").join(susp, "tenant_id", "left")
    cols = []
    for c in tenants.columns:
        if c in PATCH_FIELDS:
            cols.append(F.coalesce(F.col("_new_" + c), F.col(c)).alias(c))
        elif c == "status":
            cols.append(F.when(F.col("_suspended"), F.lit("suspended")).otherwise(F.col(c)).alias(c))
        elif c == "is_active":
            cols.append(F.when(F.col("_suspended"), F.lit(False)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return outcomes, t.select(*cols)


def upgrade_plans(api_requests: DataFrame, tenants: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Strictly upward plan upgrades in seq order per tenant.

    The plan before a request is the stored plan raised by every earlier valid request: a
    refused earlier request never ranks above the plan it met, so a running max over the
    tenant's earlier requests gives the current rank.  Returns (outcomes, tenants snapshot).
    """
    r = requests_of(api_requests, "plan_upgrade")
    v = body()
    t = tenants.select("tenant_id", F.col("plan").alias("_stored_plan"), F.lit(True).alias("_known"))
    r = r.join(t, "tenant_id", "left").withColumn("to_plan", J.text(v, "new_plan"))
    target_rank = PL.rank_of(F.col("to_plan"))
    check = (F.when(F.col("body_v").isNull() | F.col("to_plan").isNull(), "bad_request")
             .when(F.col("_known").isNull(), "unknown_tenant")
             .when(~F.col("to_plan").isin(*PL.PLAN_ORDER), "unknown_plan"))
    r = r.withColumn("_check", check).withColumn("_rank", F.when(F.col("_check").isNull(), target_rank))
    earlier = Window.partitionBy("tenant_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    stored_rank = PL.rank_of(F.col("_stored_plan"))
    r = r.withColumn("_prior", F.max("_rank").over(earlier))
    current = F.greatest(stored_rank, F.coalesce(F.col("_prior"), F.lit(-1)))
    plan_names = F.array(*[F.lit(p) for p in PL.PLAN_ORDER])
    from_plan = F.when(F.coalesce(F.col("_prior"), F.lit(-1)) > stored_rank,
                       F.element_at(plan_names, F.col("_prior") + 1)).otherwise(F.col("_stored_plan"))
    outcome = F.coalesce(F.col("_check"), F.when(F.col("_rank") <= current, "not_upward"), F.lit("upgraded"))
    ends = as_of + F.expr(f"INTERVAL {SUBSCRIPTION_DAYS} DAYS")
    outcomes = r.select("request_id", "tenant_id", from_plan.alias("from_plan"), "to_plan",
                        outcome.alias("outcome"), "seq", "actor_id").withColumn(
        "subscription_end", F.when(F.col("outcome") == "upgraded", ends))
    last = (outcomes.where(F.col("outcome") == "upgraded").groupBy("tenant_id")
            .agg(F.max_by("to_plan", "seq").alias("_new_plan")))
    s = tenants.join(last, "tenant_id", "left")
    up = F.col("_new_plan").isNotNull()
    repl = {"plan": F.col("_new_plan"), "is_trial": F.lit(False), "plan_limits": PL.limits_of(F.col("_new_plan")),
            "subscription_start": as_of, "subscription_end": ends, "next_billing_date": ends, "updated_at": as_of}
    snapshot = s.select(*[F.when(up, repl[c]).otherwise(F.col(c)).alias(c) if c in repl else F.col(c)
                          for c in tenants.columns])
    return outcomes, snapshot


def extend_trials(api_requests: DataFrame, tenants: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Trial extensions in seq order per tenant, at most two in all.  Returns (outcomes, snapshot)."""
    r = requests_of(api_requests, "trial_extend")
    v = body()
    days_present = J.is_present(v, "days")
    days = J.integer(v, "days")
    t = tenants.select("tenant_id", "is_trial", F.col("trial_ends_at").alias("_end"),
                       F.coalesce(F.col("trial_extended_count"), F.lit(0)).alias("_used"), F.lit(True).alias("_known"))
    r = r.join(t, "tenant_id", "left").withColumn(
        "days", F.when(days_present, days).otherwise(F.lit(14)))
    check = (F.when(F.col("body_v").isNull() | (days_present & ~F.coalesce(days.between(1, MAX_EXTENSION_DAYS), F.lit(False))), "bad_request")
             .when(F.col("_known").isNull(), "unknown_tenant")
             .when(~F.col("is_trial"), "not_trial"))
    r = r.withColumn("_check", check)
    w = Window.partitionBy("tenant_id", F.col("_check").isNull()).orderBy("seq")
    r = r.withColumn("_nth", F.row_number().over(w))
    granted = F.col("_check").isNull() & (F.col("_used") + F.col("_nth") - 1 < MAX_TRIAL_EXTENSIONS)
    r = r.withColumn("outcome", F.coalesce(F.col("_check"), F.when(granted, "extended"), F.lit("limit_reached")))
    run = Window.partitionBy("tenant_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    r = r.withColumn("_days_so_far", F.sum(F.when(F.col("outcome") == "extended", F.col("days"))).over(run))
    base = F.coalesce(F.col("_end"), as_of)
    new_end = F.when(F.col("outcome") == "extended",
                     base + F.make_dt_interval(days=F.col("_days_so_far").cast("int")))
    outcomes = r.select("request_id", "tenant_id", "outcome", new_end.alias("trial_ends_at"), "seq", "actor_id")
    last = (outcomes.where(F.col("outcome") == "extended").groupBy("tenant_id")
            .agg(F.max_by("trial_ends_at", "seq").alias("_new_end"), F.count(F.lit(1)).alias("_n")))
    s = tenants.join(last, "tenant_id", "left")
    hit = F.col("_new_end").isNotNull()
    repl = {"trial_ends_at": F.col("_new_end"),
            "trial_extended_count": (F.coalesce(F.col("trial_extended_count"), F.lit(0)) + F.col("_n")).cast("int"),
            "updated_at": as_of}
    snapshot = s.select(*[F.when(hit, repl[c]).otherwise(F.col(c)).alias(c) if c in repl else F.col(c)
                          for c in tenants.columns])
    return outcomes, snapshot


def subscription_report(tenants: DataFrame, as_of: Column) -> DataFrame:
    """Trial expiry, active flag, whole days left, monthly price text and plan features."""
    trial_expired = F.coalesce(F.col("is_trial") & (as_of > F.col("trial_ends_at")), F.lit(False))
    active = (F.col("status") == "active") & F.when(F.col("is_trial"), ~trial_expired).otherwise(
        F.col("subscription_end").isNull() | (as_of < F.col("subscription_end")))
    end = F.when(F.col("is_trial"), F.col("trial_ends_at")).otherwise(F.col("subscription_end"))
    days = F.greatest(F.floor((F.unix_micros(end) - F.unix_micros(as_of)) / F.lit(86_400_000_000)), F.lit(0))
    price = PL.price_of(F.col("plan"))
    price_text = F.when(F.col("subscription_end").isNotNull() & F.col("next_billing_date").isNotNull()
                        & price.isNotNull(), F.concat(F.format_number(price, 2), F.lit(" ₺")))
    return tenants.select("tenant_id", "plan", trial_expired.alias("trial_expired"),
                          F.coalesce(active, F.lit(False)).alias("active"),
                          F.when(end.isNotNull(), days).cast("bigint").alias("days_left"),
                          price_text.alias("price_text"), PL.features_of(F.col("plan")).alias("plan_features"))


API_PREFIX = "/api/"


def usage_increments(messages: DataFrame, request_log: DataFrame) -> DataFrame:
    """Metered increments (tenant_id, resource, amount): single sends are charged even when they
    fail, bulk sends only on success, and API calls under /api/ count for the token's tenant."""
    sends = messages.where(
        (F.col("batch_id").isNull() & F.col("sent_at").isNotNull())
        | (F.col("batch_id").isNotNull() & F.coalesce(F.col("reply").startswith("00"), F.lit(False))))
    s = sends.groupBy("tenant_id", F.col("channel").alias("resource")).agg(F.count(F.lit(1)).alias("amount"))
    a = (request_log.where(F.col("path").startswith(API_PREFIX) & F.col("claim_tenant").isNotNull())
         .groupBy(F.col("claim_tenant").alias("tenant_id")).agg(F.count(F.lit(1)).alias("amount"))
         .withColumn("resource", F.lit("api_calls_this_month")))
    return s.unionByName(a)


def usage_rollup(tenants: DataFrame, increments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored counters plus increments.  Returns (rows per tenant and resource, tenants snapshot with
    current_usage written back as a map)."""
    stored = tenants.select("tenant_id", F.explode(F.coalesce(
        F.col("current_usage"), F.create_map().cast("map<string,decimal(18,4)>"))).alias("resource", "stored"))
    inc = (increments.join(tenants.select("tenant_id"), "tenant_id", "left_semi")
           .groupBy("tenant_id", "resource").agg(F.sum("amount").alias("inc")))
    j = stored.join(inc, ["tenant_id", "resource"], "full_outer")
    rows = j.select("tenant_id", "resource",
                    (F.coalesce(F.col("stored"), F.lit(0).cast("decimal(18,4)")).cast("decimal(38,4)")
                     + F.coalesce(F.col("inc"), F.lit(0)).cast("decimal(38,4)")).cast("decimal(38,4)").alias("used"))
    maps = rows.groupBy("tenant_id").agg(F.map_from_entries(F.collect_list(
        F.struct("resource", F.col("used").cast("decimal(18,4)")))).alias("_usage"))
    snap = tenants.join(maps, "tenant_id", "left")
    snapshot = snap.select(*[F.coalesce(F.col("_usage"), F.col(c)).alias(c) if c == "current_usage" else F.col(c)
                             for c in tenants.columns])
    return rows, snapshot


def quota_report(tenants: DataFrame) -> DataFrame:
    """Per tenant and limited resource: limit, usage, remaining, share used and exceeded; -1 is unlimited."""
    usage_key = F.create_map(*[x for k, u in PL.USAGE_KEY_FOR_LIMIT.items() for x in (F.lit(k), F.lit(u))])
    lim = tenants.select("tenant_id", "current_usage", F.explode("plan_limits").alias("resource", "limit_value"))
    key = F.coalesce(F.try_element_at(usage_key, F.col("resource")), F.col("resource"))
    used = F.coalesce(F.try_element_at(F.col("current_usage"), key), F.lit(0).cast("decimal(18,4)"))
    unlimited = F.col("limit_value") == -1
    remaining = F.greatest(F.lit(0).cast("decimal(18,4)"), F.col("limit_value") - F.col("used"))
    percent = F.col("used").cast("double") / F.greatest(F.col("limit_value"), F.lit(1).cast("decimal(18,4)")) \
        .cast("double") * 100.0
    return (lim.withColumn("used", used.cast("decimal(18,4)"))
            .select("tenant_id", "resource", "limit_value", "used",
                    F.when(~unlimited, remaining).cast("decimal(18,4)").alias("remaining"),
                    F.when(~unlimited, percent).alias("percent"),
                    F.when(unlimited, F.lit(False)).otherwise(F.col("used") >= F.col("limit_value"))
                    .alias("exceeded")))


def usage_periods(tenants: DataFrame, messages: DataFrame, request_log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """SMS and WhatsApp sends today and this month, and API calls today, in each tenant's time zone.

    Only rows within 32 days before ``as_of`` can fall in the local month, so the scans are
    bounded by that window (pushed into Parquet) before the per-tenant zone conversion.
    """
    at = F.lit(as_of.strftime("%Y-%m-%dT%H:%M:%SZ")).cast("timestamp")
    lo = F.lit((as_of - dt.timedelta(days=32)).strftime("%Y-%m-%dT%H:%M:%SZ")).cast("timestamp")
    zones = broadcast_if_small(tenants.select("tenant_id", "timezone"))
    local_now = F.from_utc_timestamp(at, F.col("timezone"))
    m = (messages.where(F.col("sent_at").isNotNull() & (F.col("sent_at") <= at) & (F.col("sent_at") >= lo))
         .select("tenant_id", "channel", "sent_at").join(zones, "tenant_id"))
    local = F.from_utc_timestamp(F.col("sent_at"), F.col("timezone"))
    same_day = F.to_date(local) == F.to_date(local_now)
    same_month = F.trunc(local, "month") == F.trunc(local_now, "month")
    ms = m.groupBy("tenant_id").agg(
        F.count_if((F.col("channel") == "sms") & same_day).alias("sms_today"),
        F.count_if((F.col("channel") == "sms") & same_month).alias("sms_month"),
        F.count_if((F.col("channel") == "whatsapp") & same_day).alias("whatsapp_today"),
        F.count_if((F.col("channel") == "whatsapp") & same_month).alias("whatsapp_month"))
    r = (request_log.where(F.col("path").startswith(API_PREFIX) & (F.col("ts") <= at) & (F.col("ts") >= lo))
         .select(F.col("claim_tenant").alias("tenant_id"), "ts").join(zones, "tenant_id"))
    rs = r.groupBy("tenant_id").agg(F.count_if(
        F.to_date(F.from_utc_timestamp(F.col("ts"), F.col("timezone"))) == F.to_date(local_now)).alias("api_today"))
    j = tenants.select("tenant_id").join(ms, "tenant_id", "left").join(rs, "tenant_id", "left")
    z = F.lit(0).cast("bigint")
    return j.select("tenant_id", *[F.coalesce(F.col(c).cast("bigint"), z).alias(c) for c in
                                   ("sms_today", "sms_month", "whatsapp_today", "whatsapp_month", "api_today")])


# Paths that need no tenant.
EXEMPT_PREFIXES = ("/health", "/metrics", "/docs", "/openapi.json", "/redoc", "/favicon.ico",
                   "/api/v1/auth/register-tenant", "/api/v1/system")
# Host labels that never name a tenant.
RESERVED_LABELS = ("www", "api", "admin")
UUID_PATTERN = (r"^([0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}"
                r"-[0-9a-fA-F]{12})\z")


def _hex_id(c: Column) -> Column:
    """A UUID as 32 lower-case hex digits, so hyphenated and bare forms compare equal."""
    return F.lower(F.regexp_replace(c, "-", ""))


def attribute_requests(request_log: DataFrame, tenants: DataFrame) -> DataFrame:
    """Tenant of each logged request by header, then host subdomain, then verified token claim."""
    return (attribute_log(request_log, tenants, ["request_id"])
            .select("request_id", F.col("attributed_by").alias("method"), "tenant_id", "outcome"))


def attribute_log(request_log: DataFrame, tenants: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns of the log with ``attributed_by``, ``tenant_id`` and ``outcome``.
    A method that applies and fails does not fall through.  One broadcast lookup serves all three
    methods: the tenants are keyed once per method."""
    exempt = F.lit(False)
    for p in EXEMPT_PREFIXES:
        exempt = exempt | F.col("path").startswith(p)
    header = F.col("header_tenant")
    label = F.substring_index(F.col("host"), ".", 1)
    has_header = header.isNotNull() & (header != "")
    has_label = F.col("host").contains(".") & ~label.isin(*RESERVED_LABELS)
    method = (F.when(exempt, F.lit(None)).when(has_header, "header").when(has_label, "subdomain")
              .when(F.col("claim_tenant").isNotNull(), "token"))
    key = (F.when(method == "header", F.when(F.regexp_like(header, F.lit(UUID_PATTERN)), _hex_id(header)))
           .when(method == "subdomain", label).when(method == "token", F.col("claim_tenant")))
    r = request_log.select(*keep, exempt.alias("_exempt"), method.alias("attributed_by"), key.alias("_key"))
    lookup = tenants.select(F.explode(F.array(
        F.struct(F.lit("header").alias("method"), _hex_id(F.col("tenant_id")).alias("_key")),
        F.struct(F.lit("subdomain").alias("method"), F.col("subdomain").alias("_key")),
        F.struct(F.lit("token").alias("method"), F.col("tenant_id").alias("_key")))).alias("k"),
        "tenant_id", "is_active").select(F.col("k.method").alias("attributed_by"), "k._key", "tenant_id", "is_active")
    j = r.join(broadcast_if_small(lookup), ["attributed_by", "_key"], "left")
    outcome = (F.when(F.col("_exempt"), "exempt").when(F.col("tenant_id").isNull(), "tenant_required")
               .when(~F.col("is_active"), "tenant_inactive").otherwise("ok"))
    return j.select(*keep, "attributed_by", "tenant_id", outcome.alias("outcome"))


def entitlement_audit(request_log: DataFrame, tenants: DataFrame, users: DataFrame) -> DataFrame:
    """Per logged action: feature in plan, feature enabled for the tenant, plan rank sufficient,
    user active, and the route permissions the user lacks."""
    t = broadcast_if_small(tenants.select(F.col("tenant_id"), "plan", "features"))
    r = request_log.select("request_id", F.col("claim_tenant").alias("tenant_id"), "user_id", "feature",
                           "permissions").join(t, "tenant_id", "inner")
    u = users.select("tenant_id", F.col("id").alias("user_id"),
                     (F.col("is_active") & F.col("deleted_at").isNull()).alias("_active"),
                     F.col("permissions").alias("_perms"))
    # Requests without a user never match; they bypass the join so they do not pile into the one
    # shuffle partition that null keys hash to.
    with_user = r.where(F.col("user_id").isNotNull()).join(u, ["tenant_id", "user_id"], "left")
    anonymous = (r.where(F.col("user_id").isNull()).withColumn("_active", F.lit(None).cast("boolean"))
                 .withColumn("_perms", F.lit(None).cast("array<string>")))
    j = with_user.unionByName(anonymous)
    f = F.col("feature")
    in_plan = F.coalesce(F.array_contains(PL.features_of(F.col("plan")), f), F.lit(False))
    enabled = F.coalesce(F.array_contains(F.col("features"), f), F.lit(False))
    rank_ok = F.coalesce(PL.rank_of(F.col("plan")) >= PL.first_rank_with_feature(f), F.lit(False))
    missing = F.array_sort(F.array_except(F.col("permissions"),
                                          F.coalesce(F.col("_perms"), F.array().cast("array<string>"))))
    return j.select("request_id", "tenant_id", "user_id",
                    F.when(f.isNull(), True).otherwise(in_plan).alias("feature_in_plan"),
                    F.when(f.isNull(), True).otherwise(enabled).alias("feature_enabled"),
                    F.when(f.isNull(), True).otherwise(rank_ok).alias("plan_rank_ok"),
                    F.coalesce(F.col("_active"), F.lit(False)).alias("user_active"),
                    missing.alias("missing_permissions"))


def billing_statement(tenants: DataFrame, messages: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Plan fee for paying active subscriptions plus SMS parts sent in [start, end) at 0.05 lira."""
    lo = F.lit(start.isoformat() + "T00:00:00Z").cast("timestamp")
    hi = F.lit(end.isoformat() + "T00:00:00Z").cast("timestamp")
    parts = (messages.where((F.col("channel") == "sms") & F.col("text").isNotNull() & (F.col("sent_at") >= lo)
                            & (F.col("sent_at") < hi))
             .groupBy("tenant_id").agg(F.sum(sms_parts(F.col("text"))).alias("sms_parts")))
    j = tenants.select("tenant_id", "plan", "status", "is_trial").join(parts, "tenant_id", "left")
    zero = F.lit(0).cast("decimal(18,4)")
    fee = F.when((F.col("status") == "active") & ~F.col("is_trial"),
                 F.coalesce(PL.price_of(F.col("plan")), zero)).otherwise(zero)
    n = F.coalesce(F.col("sms_parts"), F.lit(0)).cast("bigint")
    return j.select("tenant_id", "plan", fee.cast("decimal(18,4)").alias("plan_fee"), n.alias("sms_parts"),
                    sms_cost(n).alias("sms_cost"), (fee + sms_cost(n)).cast("decimal(18,4)").alias("amount"))


def activity_dashboard(tenants: DataFrame, accounts: DataFrame, invoices: DataFrame, lines: DataFrame,
                       messages: DataFrame, request_log: DataFrame, year: int = 2024) -> DataFrame:
    """One row per tenant: ERP rows, the year's invoices, lines, sends, API traffic, sync errors and
    latest activity.  Every input is reduced to one row per tenant before the joins."""
    lo, hi = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    a = accounts.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("accounts"),
                                          F.count_if(F.col("sync_status") == "error").alias("_ae"))
    i = invoices.groupBy("tenant_id").agg(
        F.count_if((F.col("invoice_date") >= F.lit(lo)) & (F.col("invoice_date") < F.lit(hi))).alias("invoices_2024"),
        F.count_if(F.col("sync_status") == "error").alias("_ie"))
    ln = lines.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("lines"))
    m = messages.groupBy("tenant_id").agg(F.count_if(F.col("sent_at").isNotNull()).alias("messages_sent"),
                                          F.max("requested_at").alias("_m_last"))
    r = (request_log.where(F.col("claim_tenant").isNotNull()).groupBy(F.col("claim_tenant").alias("tenant_id"))
         .agg(F.count(F.lit(1)).alias("api_requests"), F.max("ts").alias("_r_last")))
    j = tenants.select("tenant_id")
    for part in (a, i, ln, m, r):
        j = j.join(part, "tenant_id", "left")
    z = F.lit(0).cast("bigint")
    return j.select("tenant_id", F.coalesce(F.col("accounts"), z).cast("bigint").alias("accounts"),
                    F.coalesce(F.col("invoices_2024"), z).cast("bigint").alias("invoices_2024"),
                    F.coalesce(F.col("lines"), z).cast("bigint").alias("lines"),
                    F.coalesce(F.col("messages_sent"), z).cast("bigint").alias("messages_sent"),
                    F.coalesce(F.col("api_requests"), z).cast("bigint").alias("api_requests"),
                    (F.coalesce(F.col("_ae"), z) + F.coalesce(F.col("_ie"), z)).cast("bigint").alias("sync_errors"),
                    F.greatest(F.col("_m_last"), F.col("_r_last")).alias("last_activity"))
