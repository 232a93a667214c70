"""Data-protection jobs: consent intake and withdrawal, history, subject export and erasure,
legal holds, retention sweeps, breach reports, soft deletes and a compliance view.

Each request-driven job turns a table of landed requests into one outcome row per request
and the new state of the affected table; requests are ordered by their ``seq``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import jsonfields as J
from ledgerlake.functions.text import stable_id
from ledgerlake.operators.requests import body, requests_of

# Allowed consent purposes and legal bases.
PURPOSES = ("marketing", "analytics", "customer_service", "billing", "product_development", "security",
            "legal_compliance", "communication", "personalization")
LEGAL_BASES = ("explicit_consent", "contract", "legal_obligation", "vital_interests", "public_task",
               "legitimate_interests")

# Masked values written over erased personal data.
MASKED_EMAIL = "anonymized@example.com"
MASKED_NAME = "ANONYMIZED"
MASKED_IP = "0.0.0.0"
MASKED_AGENT = "anonymized"

EXPORT_PERMISSION = "kvkk:export_all"
EXPORT_FORMATS = ("json", "csv", "xml")
# Columns left out of a subject's export.
EXPORT_DROPPED = ("deleted_at", "deleted_by", "anonymized_at", "anonymized_by")


def consent_is_active(as_of: Column) -> Column:
    """Given, not withdrawn, and no expiry or not yet expired (at equality still active)."""
    return (F.col("is_given") & F.col("withdrawn_at").isNull()
            & (F.col("expires_at").isNull() | (as_of <= F.col("expires_at"))))


def _active_keys(consents: DataFrame, as_of: Column) -> DataFrame:
    return (consents.where(consent_is_active(as_of)).select("tenant_id", "subject_id", "purpose").distinct()
            .withColumn("_active", F.lit(True)))


def record_consents(api_requests: DataFrame, consents: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Validate consent requests and record the accepted ones.

    Returns (outcomes, new consent rows).  The first valid request per (tenant, subject,
    purpose) without an active stored consent is accepted; later ones are duplicates.
    """
    r = requests_of(api_requests, "consent_record")
    v = body()
    subject = J.text(v, "data_subject_id")
    purpose = J.text(v, "purpose")
    basis = J.text(v, "legal_basis")
    cats = J.string_list(v, "data_categories")
    text = J.text(v, "consent_text")
    r = r.select("request_id", "tenant_id", "seq", "actor_id", "received_at", "body_v",
                 subject.alias("subject_id"), purpose.alias("purpose"), basis.alias("legal_basis"),
                 cats.alias("categories"), text.alias("consent_text"))
    check = (F.when(F.col("body_v").isNull() | F.col("tenant_id").isNull() | F.col("subject_id").isNull(),
                    "bad_request")
             .when(~F.coalesce(F.col("purpose").isin(*PURPOSES), F.lit(False)), "invalid_purpose")
             .when(~F.coalesce(F.col("legal_basis").isin(*LEGAL_BASES), F.lit(False)), "invalid_legal_basis")
             .when(F.coalesce(F.size("categories"), F.lit(0)) < 1, "no_categories")
             .when(F.coalesce(F.char_length("consent_text"), F.lit(0)) < 10, "text_too_short"))
    r = r.withColumn("_check", check)
    r = r.join(_active_keys(consents, as_of), ["tenant_id", "subject_id", "purpose"], "left")
    r = r.withColumn("_check", F.when(F.col("_check").isNull() & F.col("_active").isNotNull(), "already_active")
                     .otherwise(F.col("_check")))
    first = Window.partitionBy("tenant_id", "subject_id", "purpose", F.col("_check").isNull()).orderBy("seq")
    r = r.withColumn("outcome", F.when(F.col("_check").isNotNull(), F.col("_check"))
                     .when(F.row_number().over(first) > 1, "duplicate_in_batch").otherwise("accepted"))
    outcomes = r.select("request_id", "tenant_id", "subject_id", "purpose", "outcome", "seq", "actor_id",
                        "received_at", "body_v", "legal_basis", "categories", "consent_text")
    acc = outcomes.where(F.col("outcome") == "accepted")
    v = F.col("body_v")
    new_rows = acc.select(
        stable_id(F.col("request_id")).alias("id"), "tenant_id", "subject_id",
        J.text(v, "email").alias("subject_email"), "purpose", "legal_basis",
        F.to_json("categories").alias("data_categories"), "consent_text",
        F.coalesce(J.text(v, "consent_version"), F.lit("1.0")).alias("consent_version"),
        F.lit(True).alias("is_given"), F.col("received_at").alias("given_at"),
        F.lit(None).cast("timestamp").alias("withdrawn_at"),
        J.text(v, "retention_period").alias("retention_period"),
        J.timestamp_text(v, "expires_at").alias("expires_at"),
        J.text(v, "ip_address").alias("ip_address"), J.text(v, "user_agent").alias("user_agent"),
        F.coalesce(J.text(v, "consent_method"), F.lit("web_form")).alias("consent_method"),
        as_of.alias("created_at"), as_of.alias("updated_at"))
    return outcomes, new_rows


def signup_consents(api_requests: DataFrame) -> DataFrame:
    """Consent requests from registration opt-ins: marketing never expires, analytics after 730 days."""
    r = requests_of(api_requests, "user_register")
    v = body()
    r = r.where(J.text(v, "user_id").isNotNull())
    items = F.array(
        F.when(J.is_true(v, "marketing_consent"),
               F.struct(F.lit("marketing").alias("purpose"), F.lit(None).cast("timestamp").alias("expires_at"))),
        F.when(J.is_true(v, "analytics_consent"),
               F.struct(F.lit("analytics").alias("purpose"),
                        (F.col("received_at") + F.expr("INTERVAL 730 DAYS")).alias("expires_at"))))
    return (r.select("request_id", "tenant_id", J.text(v, "user_id").alias("subject_id"),
                     F.inline(F.array_compact(items)))
            .select("request_id", "purpose", "tenant_id", "subject_id",
                    F.lit("explicit_consent").alias("legal_basis"), "expires_at"))


def withdraw_consents(api_requests: DataFrame, consents: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Withdraw given, unwithdrawn consents (expired ones included) per request's subject and purpose.

    The first valid request per key takes every matching row; later ones find nothing.
    Returns (outcomes, new consents snapshot).
    """
    r = requests_of(api_requests, "consent_withdraw")
    v = body()
    r = r.select("request_id", "tenant_id", "seq", "actor_id", "body_v",
                 J.text(v, "data_subject_id").alias("subject_id"), J.text(v, "purpose").alias("purpose"))
    bad = F.col("body_v").isNull() | F.col("tenant_id").isNull() | F.col("subject_id").isNull() \
        | F.col("purpose").isNull()
    key = ["tenant_id", "subject_id", "purpose"]
    open_rows = consents.where(F.col("is_given") & F.col("withdrawn_at").isNull())
    counts = open_rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_open"))
    ok = r.where(~bad).withColumn("_nth", F.row_number().over(Window.partitionBy(*key).orderBy("seq")))
    ok = ok.join(counts, key, "left")
    changed = F.when(F.col("_nth") == 1, F.coalesce(F.col("_open"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    ok = ok.withColumn("rows_changed", changed).withColumn(
        "outcome", F.when(F.col("rows_changed") > 0, "withdrawn").otherwise("not_found"))
    bad_rows = r.where(bad).select("request_id", "tenant_id", "subject_id", "purpose",
                                   F.lit("bad_request").alias("outcome"), F.lit(0).cast("bigint").alias("rows_changed"),
                                   "seq", "actor_id")
    outcomes = ok.select("request_id", "tenant_id", "subject_id", "purpose", "outcome", "rows_changed", "seq",
                         "actor_id").unionByName(bad_rows)
    hit = ok.where(F.col("outcome") == "withdrawn").select(*key).withColumn("_hit", F.lit(True))
    j = consents.join(hit, key, "left")
    match = F.col("_hit").isNotNull() & F.col("is_given") & F.col("withdrawn_at").isNull()
    snapshot = j.select(*[
        (F.when(match, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_given"
         else F.when(match, as_of).otherwise(F.col(c)).alias(c) if c in ("withdrawn_at", "updated_at")
         else F.col(c)) for c in consents.columns])
    return outcomes, snapshot


def consent_history(consents: DataFrame, as_of: Column) -> DataFrame:
    """Each subject's consents newest first, with parsed categories, an active flag and counts.
    Windows are per (tenant, subject): one person's consents, a naturally small group."""
    subj = Window.partitionBy("tenant_id", "subject_id")
    active = consent_is_active(as_of)
    return consents.select(
        "id", "tenant_id", "subject_id", "purpose",
        J.parse_string_list(F.col("data_categories")).alias("categories"),
        F.coalesce(active, F.lit(False)).alias("is_active"),
        F.row_number().over(subj.orderBy(F.col("given_at").desc(), F.col("id").asc())).alias("rank"),
        F.count(F.lit(1)).over(subj).alias("total"),
        F.count_if(F.coalesce(active, F.lit(False))).over(subj).alias("active_count"))


def legal_holds(api_requests: DataFrame) -> DataFrame:
    """Holds (tenant_id, subject_id, hold_seq, until, until_ok) from legal_hold requests."""
    h = requests_of(api_requests, "legal_hold")
    v = body()
    until_present = J.is_present(v, "until")
    until = J.timestamp_text(v, "until")
    return (h.where(J.text(v, "data_subject_id").isNotNull())
            .select("tenant_id", J.text(v, "data_subject_id").alias("subject_id"), F.col("seq").alias("hold_seq"),
                    until.alias("until"), (~until_present | until.isNotNull()).alias("until_ok")))


def legal_hold_screen(requests: DataFrame, holds: DataFrame, as_of: Column) -> DataFrame:
    """Whether an earlier, unexpired legal hold on the subject forbids each erasure request.

    ``requests`` has request_id, tenant_id, subject_id and seq; holds come from ``legal_holds``.
    hold_until is null for a hold without an end, else the latest end among applying holds.
    """
    j = requests.join(holds, ["tenant_id", "subject_id"], "left")
    applies = (F.col("hold_seq") < F.col("seq")) & F.col("until_ok") \
        & (F.col("until").isNull() | (F.col("until") > as_of))
    agg = j.groupBy("request_id").agg(
        F.count_if(applies).alias("_n"), F.count_if(applies & F.col("until").isNull()).alias("_open"),
        F.max(F.when(applies, F.col("until"))).alias("_until"))
    out = requests.join(agg, "request_id", "left")
    held = F.coalesce(F.col("_n"), F.lit(0)) > 0
    return out.select("request_id", "tenant_id", "subject_id", held.alias("held"),
                      F.when(held & (F.col("_open") == 0), F.col("_until")).cast("timestamp").alias("hold_until"))


def erasure_requests(api_requests: DataFrame) -> DataFrame:
    r = requests_of(api_requests, "data_anonymize")
    v = body()
    tables = J.string_list(v, "tables")
    return r.select("request_id", "tenant_id", "seq", "actor_id", "body_v",
                    J.text(v, "data_subject_id").alias("subject_id"),
                    J.is_true(v, "confirm_deletion").alias("confirmed"),
                    F.coalesce(tables, F.array().cast("array<string>")).alias("tables"))


def mask_users(users: DataFrame, hit: Column, as_of: Column, actor: Column) -> DataFrame:
    """Masked personal fields where ``hit``; other rows pass through."""
    masked = {"email": F.lit(MASKED_EMAIL), "first_name": F.lit(MASKED_NAME), "last_name": F.lit(MASKED_NAME),
              "phone": F.lit(None).cast("string"), "is_anonymized": F.lit(True), "anonymized_at": as_of,
              "anonymized_by": actor, "updated_at": as_of}
    return users.select(*[F.when(hit, masked[c]).otherwise(F.col(c)).alias(c) if c in masked else F.col(c)
                          for c in users.columns])


def consent_mask_needed() -> Column:
    return ~(F.col("subject_email").eqNullSafe(F.lit(MASKED_EMAIL)) & F.col("ip_address").eqNullSafe(F.lit(MASKED_IP))
             & F.col("user_agent").eqNullSafe(F.lit(MASKED_AGENT)))


def erasure_outcomes(api_requests: DataFrame, users: DataFrame, consents: DataFrame, as_of: Column) -> DataFrame:
    """One outcome per erasure request, in seq order per subject.

    Per subject, the first anonymising request that covers tenant_users masks their users and the
    first anonymising request masks their consents; later requests change nothing and count 0.
    ``masks_users`` / ``masks_consents`` say which request applies which mask.
    """
    req = erasure_requests(api_requests)
    screened = legal_hold_screen(req.where(F.col("subject_id").isNotNull())
                                 .select("request_id", "tenant_id", "subject_id", "seq"),
                                 legal_holds(api_requests), as_of).select("request_id", "held")
    req = req.join(screened, "request_id", "left")
    outcome = (F.when(F.col("body_v").isNull() | F.col("tenant_id").isNull() | F.col("subject_id").isNull(),
                      "bad_request")
               .when(~F.col("confirmed"), "not_confirmed")
               .when(F.coalesce(F.col("held"), F.lit(False)), "legal_hold")
               .otherwise("anonymized"))
    req = req.withColumn("outcome", outcome)
    key = ["tenant_id", "subject_id"]
    anon = req.where(F.col("outcome") == "anonymized").withColumn(
        "_users", (F.size("tables") == 0) | F.array_contains("tables", "tenant_users"))
    by_seq = Window.partitionBy(*key).orderBy("seq")
    by_seq_users = Window.partitionBy(*key, "_users").orderBy("seq")
    anon = (anon.withColumn("masks_consents", F.row_number().over(by_seq) == 1)
            .withColumn("masks_users", F.col("_users") & (F.row_number().over(by_seq_users) == 1)))
    user_due = users.where(~F.col("is_anonymized")).groupBy(*key).agg(F.count(F.lit(1)).alias("_u"))
    cons_due = consents.where(consent_mask_needed()).groupBy(*key).agg(F.count(F.lit(1)).alias("_c"))
    anon = anon.join(user_due, key, "left").join(cons_due, key, "left")
    anon = anon.select("request_id", "tenant_id", "subject_id", "outcome", "seq", "actor_id", "masks_users",
                       "masks_consents",
                       F.when(F.col("masks_users"), F.coalesce(F.col("_u"), F.lit(0))).otherwise(0).cast("bigint")
                       .alias("users_changed"),
                       F.when(F.col("masks_consents"), F.coalesce(F.col("_c"), F.lit(0))).otherwise(0).cast("bigint")
                       .alias("consents_changed"))
    rest = req.where(F.col("outcome") != "anonymized").select(
        "request_id", "tenant_id", "subject_id", "outcome", "seq", "actor_id",
        F.lit(False).alias("masks_users"), F.lit(False).alias("masks_consents"),
        F.lit(0).cast("bigint").alias("users_changed"), F.lit(0).cast("bigint").alias("consents_changed"))
    return anon.unionByName(rest)


def apply_erasure(outcomes: DataFrame, users: DataFrame, consents: DataFrame,
                  as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Masked users and consents snapshots from erasure outcomes (one row per request)."""
    key = ["tenant_id", "subject_id"]
    user_hits = outcomes.where(F.col("masks_users")).select(*key, F.col("actor_id").alias("_actor"),
                                                            F.lit(True).alias("_hit"))
    # users without a subject id are never masked here and bypass the join
    u = (users.where(F.col("subject_id").isNotNull()).join(user_hits, key, "left")
         .unionByName(users.where(F.col("subject_id").isNull())
                      .withColumn("_actor", F.lit(None).cast("string")).withColumn("_hit", F.lit(None).cast("boolean"))))
    users_new = mask_users(u, F.col("_hit").isNotNull() & ~F.col("is_anonymized"), as_of,
                           F.col("_actor")).select(*users.columns)
    cons_hits = outcomes.where(F.col("masks_consents")).select(*key).withColumn("_hit", F.lit(True))
    c = consents.join(cons_hits, key, "left")
    ch = F.col("_hit").isNotNull()
    cmask = {"subject_email": F.lit(MASKED_EMAIL), "ip_address": F.lit(MASKED_IP),
             "user_agent": F.lit(MASKED_AGENT)}
    consents_new = c.select(*[
        F.when(ch, cmask[col]).otherwise(F.col(col)).alias(col) if col in cmask
        else F.when(ch & consent_mask_needed(), as_of).otherwise(F.col(col)).alias(col) if col == "updated_at"
        else F.col(col) for col in consents.columns])
    return users_new, consents_new


def erase_subjects(api_requests: DataFrame, users: DataFrame, consents: DataFrame,
                   as_of: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Carry out confirmed erasure requests not under legal hold.
    Returns (outcomes, users snapshot, consents snapshot)."""
    outcomes = erasure_outcomes(api_requests, users, consents, as_of)
    users_new, consents_new = apply_erasure(outcomes, users, consents, as_of)
    return outcomes, users_new, consents_new


def retention_due(as_of: Column) -> Column:
    return F.col("retention_until").isNotNull() & (F.col("retention_until") <= as_of) & ~F.col("is_anonymized")


def retention_sweep(users: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Anonymise (never delete) rows whose retention date has passed (equality fires) and that are
    not yet anonymised; null retention never expires.  Returns (swept rows, new snapshot)."""
    flagged = users.withColumn("_due", retention_due(as_of))
    swept = flagged.where("_due").select("id", "tenant_id", "retention_until", as_of.alias("anonymized_at"))
    snapshot = mask_users(flagged, F.col("_due"), as_of, F.lit(None).cast("string")).drop("_due")
    return swept, snapshot


def breach_report(api_requests: DataFrame, consents: DataFrame) -> DataFrame:
    """72-hour notice deadline, whether notice is required, affected subject count and categories."""
    r = requests_of(api_requests, "breach_report")
    v = body()
    subjects = J.string_list(v, "affected_subjects")
    ok = r.select("request_id", "tenant_id", J.text(v, "incident_id").alias("incident_id"),
                  J.text(v, "risk_level").alias("risk_level"),
                  J.timestamp_text(v, "discovered_at").alias("discovered_at"),
                  subjects.alias("_subjects")).where(
        F.col("incident_id").isNotNull() & F.col("risk_level").isNotNull() & F.col("discovered_at").isNotNull()
        & F.col("_subjects").isNotNull())
    affected = ok.select("request_id", "tenant_id", F.explode(F.array_distinct("_subjects")).alias("subject_id"))
    # Only the affected subjects' consents are parsed.
    named = consents.join(affected.select("tenant_id", "subject_id").distinct(), ["tenant_id", "subject_id"], "left_semi")
    cats = (named.select("tenant_id", "subject_id",
                         F.explode(J.parse_string_list(F.col("data_categories"))).alias("category"))
            .distinct())
    per = (affected.join(cats, ["tenant_id", "subject_id"], "left").groupBy("request_id")
           .agg(F.count_distinct("subject_id").alias("subjects"),
                F.array_sort(F.collect_set("category")).alias("categories")))
    out = ok.join(per, "request_id", "left")
    return out.select("request_id", "tenant_id", "incident_id", "risk_level", "discovered_at",
                      (F.col("discovered_at") + F.expr("INTERVAL 72 HOURS")).alias("deadline"),
                      F.col("risk_level").isin("high", "critical").alias("notify"),
                      F.coalesce(F.col("subjects"), F.lit(0)).cast("bigint").alias("subjects"),
                      F.coalesce(F.col("categories"), F.array().cast("array<string>")).alias("categories"))


def soft_delete_users(api_requests: DataFrame, users: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Apply user deletion requests as soft deletes stamped with time and actor.  Returns
    (outcomes, new users snapshot)."""
    r = requests_of(api_requests, "user_delete")
    v = body()
    r = r.select("request_id", "tenant_id", "seq", "actor_id", "body_v", J.text(v, "user_id").alias("user_id"))
    u = users.select("tenant_id", F.col("id").alias("user_id"), F.col("deleted_at").alias("_deleted"),
                     "retention_until", F.lit(True).alias("_found"))
    j = r.join(u, ["tenant_id", "user_id"], "left")
    pre = (F.when(F.col("body_v").isNull() | F.col("tenant_id").isNull() | F.col("user_id").isNull(), "bad_request")
           .when(F.col("user_id") == F.col("actor_id"), "self_delete")
           .when(F.col("_found").isNull(), "not_found")
           .when(F.col("_deleted").isNotNull(), "already_deleted"))
    j = j.withColumn("_pre", pre)
    nth = F.row_number().over(Window.partitionBy("tenant_id", "user_id", F.col("_pre").isNull()).orderBy("seq"))
    j = j.withColumn("outcome", F.when(F.col("_pre").isNotNull(), F.col("_pre"))
                     .when(nth > 1, "already_deleted").otherwise("deleted"))
    outcomes = j.select("request_id", "tenant_id", "user_id", "outcome",
                        F.when(F.col("_found").isNotNull(), as_of > F.col("retention_until")).alias("is_expired"),
                        "seq", "actor_id")
    hits = outcomes.where(F.col("outcome") == "deleted").select(
        "tenant_id", F.col("user_id").alias("id"), F.col("actor_id").alias("_by"), F.lit(True).alias("_hit"))
    s = users.join(hits, ["tenant_id", "id"], "left")
    snapshot = s.select(*[
        F.when(F.col("_hit"), as_of).otherwise(F.col(c)).alias(c) if c in ("deleted_at", "updated_at")
        else F.when(F.col("_hit"), F.col("_by")).otherwise(F.col(c)).alias(c) if c == "deleted_by"
        else F.col(c) for c in users.columns])
    return outcomes, snapshot


def privacy_compliance_report(consents: DataFrame, users: DataFrame, as_of: Column) -> DataFrame:
    """Per tenant: active, expired and withdrawn consents, duplicated active consents, users due."""
    active = consent_is_active(as_of)
    c = consents.groupBy("tenant_id").agg(
        F.count_if(active).alias("consents_active"),
        F.count_if(F.col("is_given") & F.col("withdrawn_at").isNull() & (F.col("expires_at") < as_of))
        .alias("consents_expired"),
        F.count_if(~F.col("is_given")).alias("consents_withdrawn"))
    d = (consents.where(active).groupBy("tenant_id", "subject_id", "purpose").count()
         .where(F.col("count") >= 2).groupBy("tenant_id").agg(F.count(F.lit(1)).alias("duplicate_pairs")))
    u = users.groupBy("tenant_id").agg(
        F.count_if((F.col("retention_until") <= as_of) & ~F.col("is_anonymized")).alias("users_due"))
    j = c.join(d, "tenant_id", "full_outer").join(u, "tenant_id", "full_outer")
    z = F.lit(0).cast("bigint")
    return j.select("tenant_id", *[F.coalesce(F.col(x).cast("bigint"), z).alias(x) for x in
                                   ("consents_active", "consents_expired", "consents_withdrawn", "duplicate_pairs",
                                    "users_due")])


def export_requests(api_requests: DataFrame) -> DataFrame:
    """data_export requests checked: bad_request, forbidden or exported."""
    r = requests_of(api_requests, "data_export")
    v = body()
    fmt = F.coalesce(J.text(v, "format"), F.when(~J.is_present(v, "format"), F.lit("json")))
    d_from_bad = J.is_present(v, "date_from") & J.timestamp_text(v, "date_from").isNull()
    d_to_bad = J.is_present(v, "date_to") & J.timestamp_text(v, "date_to").isNull()
    r = r.select("request_id", "tenant_id", "seq", "actor_id", "actor_permissions", "received_at", "body_v",
                 J.text(v, "data_subject_id").alias("subject_id"), fmt.alias("format"),
                 J.timestamp_text(v, "date_from").alias("date_from"), J.timestamp_text(v, "date_to").alias("date_to"),
                 F.when(J.field_type(v, "include_audit_logs") == J.JSON_BOOLEAN,
                        F.variant_get(v, "$.include_audit_logs", "boolean")).alias("include_audit"),
                 (d_from_bad | d_to_bad).alias("_bad_dates"))
    outcome = (F.when(F.col("body_v").isNull() | F.col("tenant_id").isNull() | F.col("subject_id").isNull()
                      | ~F.coalesce(F.col("format").isin(*EXPORT_FORMATS), F.lit(False)) | F.col("_bad_dates"),
                      "bad_request")
               .when(~F.col("actor_id").eqNullSafe(F.col("subject_id"))
                     & ~F.coalesce(F.array_contains("actor_permissions", EXPORT_PERMISSION), F.lit(False)),
                     "forbidden")
               .otherwise("exported"))
    return r.withColumn("outcome", outcome)


def subject_rows(requests: DataFrame, tables: Mapping[str, DataFrame],
                 dated: Sequence[str] = ("tenant_users",)) -> dict[str, DataFrame]:
    """Each exported request's rows of every personal table (request_id + table columns).

    The inclusive created_at range applies to ``dated`` tables only; other tables (consents)
    are exported whole.  Erasure bookkeeping columns are left out.
    """
    from ledgerlake.operators.joins import broadcast_if_small
    ex = broadcast_if_small(requests.where(F.col("outcome") == "exported").select(
        "request_id", "tenant_id", "subject_id", "date_from", "date_to"))
    out = {}
    for name, df in tables.items():
        j = ex.join(df, ["tenant_id", "subject_id"], "inner")
        if name in dated:
            j = j.where((F.col("date_from").isNull() | (F.col("created_at") >= F.col("date_from")))
                        & (F.col("date_to").isNull() | (F.col("created_at") <= F.col("date_to"))))
        keep = [c for c in df.columns if c not in EXPORT_DROPPED]
        out[name] = j.select("request_id", *keep)
    return out


def export_summary(requests: DataFrame, rows: Mapping[str, DataFrame]) -> DataFrame:
    """Per request: record count and the sorted list of tables contributing rows."""
    counts = None
    for name, df in rows.items():
        c = df.groupBy("request_id").agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    per = counts.groupBy("request_id").agg(F.sum("n").alias("records"),
                                           F.array_sort(F.collect_list("table_name")).alias("tables"))
    j = requests.join(per, "request_id", "left")
    return j.select("request_id", "tenant_id", "subject_id", "format", "outcome",
                    F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
                    F.coalesce(F.col("tables"), F.array().cast("array<string>")).alias("tables"))


def consent_renewals_due(consents: DataFrame, as_of: Column, days: int = 30) -> DataFrame:
    """Per tenant and purpose: active consents that expire within ``days`` after ``as_of``, the
    distinct subjects to ask for renewal, and the earliest such expiry."""
    horizon = as_of + F.make_dt_interval(days=F.lit(days))
    due = consents.where(consent_is_active(as_of) & F.col("expires_at").isNotNull()
                         & (F.col("expires_at") <= horizon))
    return due.groupBy("tenant_id", "purpose").agg(
        F.count(F.lit(1)).alias("consents"), F.count_distinct("subject_id").alias("subjects"),
        F.min("expires_at").alias("first_expiry"))


def processing_inventory(consents: DataFrame, as_of: Column) -> DataFrame:
    """Per tenant, purpose, legal basis and data category of the active consents: distinct subjects, the first consent and
    how long data is kept (null if any consent has no end).  A consent without categories counts under null."""
    listed = consents.where(consent_is_active(as_of)).select(
        "tenant_id", "purpose", "legal_basis", "subject_id", "given_at", "expires_at",
        F.explode_outer(F.array_distinct(J.parse_string_list(F.col("data_categories")))).alias("category"))
    return listed.groupBy("tenant_id", "purpose", "legal_basis", "category").agg(
        F.count_distinct("subject_id").alias("subjects"), F.min("given_at").alias("first_given"),
        F.when(F.count_if(F.col("expires_at").isNull()) == 0, F.max("expires_at")).alias("kept_until"))


def files_with_unmasked(outcomes: DataFrame, users: DataFrame, consents: DataFrame) -> DataFrame:
    """Files of the tables as read that still hold data of erased subjects: ``table_name``, ``path`` and ``rows``.  They are
    superseded by the masked snapshots and are due for removal."""
    key = ["tenant_id", "subject_id"]
    parts = [table.select(*key, F.col("_metadata.file_path").alias("path"))
             .join(outcomes.where(applies).select(*key), key, "left_semi")
             .groupBy("path").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "path", "rows")
             for name, table, applies in (("tenant_users", users.where(~F.col("is_anonymized")), "masks_users"),
                                          ("consents", consents.where(consent_mask_needed()), "masks_consents"))]
    return parts[0].unionAll(parts[1])


def erased_data(outcomes: DataFrame) -> DataFrame:
    """What the erasure outcomes mask, as (tenant_id, subject_id, table_name).  Exports hold every table's rows of a person."""
    names = F.array_compact(F.array(F.when(F.col("masks_users"), "tenant_users"), F.when(F.col("masks_consents"), "consents"),
                                    F.when(F.col("masks_users") | F.col("masks_consents"), "export")))
    return outcomes.select("tenant_id", "subject_id", F.explode(names).alias("table_name"))
