"""Boundary rules checked on small rows built here.  Names, numbers, secrets and messages below are
made up for the tests."""

import datetime as dt
import hashlib
import hmac
import json
import random
from decimal import Decimal
from pyspark.sql import functions as F

from ledgerlake.functions import jsonfields as J
from ledgerlake.functions import phone as PH
from ledgerlake.functions.money import sms_parts
from ledgerlake.operators import erp_sync as S
from ledgerlake.operators import finance as FN
from ledgerlake.operators import listing as L
from ledgerlake.operators import messaging as MS
from ledgerlake.operators import tenancy as TN
from ledgerlake.operators.privacy import consent_is_active
from ledgerlake.schemas import ACCOUNTS, INVOICE_LINES, TENANTS

UTC = dt.timezone.utc
AS_OF = dt.datetime(2025, 1, 1, tzinfo=UTC)


def ts(s):
    return F.lit(s).cast("timestamp")


def test_phone_forms(spark):
    rows = [("+90 555 123 45 67",), ("05551234567",), ("5551234567",), ("00905551234567",), ("02121234567",),
            ("(0555) 123-45-67",), ("905551234567",), ("555123456",), (None,)]
    df = spark.createDataFrame(rows, "phone string")
    got = [tuple(r) for r in df.select(PH.normalized(F.col("phone")), PH.display(F.col("phone")),
                                       PH.is_mobile(F.col("phone"))).collect()]
    ok = ("905551234567", "+905551234567", True)
    bad = (None, None, False)
    assert got == [ok, ok, ok, bad, bad, ok, ok, bad, bad]


def test_sms_parts_boundaries(spark):
    lens = [1, 160, 161, 306, 307, 1520]
    df = spark.createDataFrame([("ş" * n,) for n in lens], "t string")
    assert [r[0] for r in df.select(sms_parts(F.col("t"))).collect()] == [1, 1, 2, 2, 3, 10]


def test_json_types_are_kept_apart(spark):
    df = spark.createDataFrame([('{"k": 12, "s": "12", "b": true, "n": null, "f": 1.50}',)], "body string")
    v = J.object_or_null(F.col("body"))
    r = df.select(J.integer(v, "k"), J.integer(v, "s"), J.text(v, "s"), J.text(v, "k"), J.is_true(v, "b"),
                  J.is_true(v, "s"), J.is_present(v, "n"), J.is_present(v, "missing"),
                  J.number_as_decimal(v, "f")).first()
    assert tuple(r) == (12, None, "12", None, True, False, False, False, Decimal("1.5000"))
    bad = spark.createDataFrame([("[1]",), ("{bad",), ("null",)], "body string")
    assert [r[0] for r in bad.select(J.object_or_null(F.col("body")).isNull()).collect()] == [True, True, True]


def test_invoice_totals_rounding_and_incomplete_lines(spark):
    def line(inv, key, q, p, rate, code):
        return ("t1", key, inv, 1, 1, None, None, q, p, rate, code, None)
    rows = [
        line(1, 10, Decimal("1.0000"), Decimal("0.0050"), None, "KDV0"),     # net 0.005 -> 0.0050
        line(1, 11, Decimal("3.0000"), Decimal("0.3333"), Decimal("18"), "KDV20"),
        line(1, 11, Decimal("3.0000"), Decimal("0.3333"), Decimal("18"), "KDV20"),  # exact repeat
        line(2, 20, Decimal("-2.0000"), Decimal("10.0000"), None, "KDV8"),   # a return
        line(2, 21, None, Decimal("5.0000"), None, "KDV20"),                  # incomplete
        line(3, 30, Decimal("1.0000"), None, None, None),                     # only incomplete lines
        line(4, 40, Decimal("0.5000"), Decimal("0.0001"), None, "XX"),       # 0.00005, unknown code -> rate 0
        line(5, 50, Decimal("-0.5000"), Decimal("0.0001"), None, None),       # -0.00005
    ]
    df = spark.createDataFrame(rows, INVOICE_LINES)
    got = {r.invoice_key: r for r in FN.invoice_totals(df).collect()}
    assert got[1].lines == 2 and got[1].net == Decimal("1.0049") and got[1].vat == Decimal("0.1800")
    assert got[1].total == Decimal("1.1849")
    assert got[2].lines == 1 and got[2].incomplete_lines == 1
    assert (got[2].net, got[2].vat, got[2].total) == (Decimal("-20.0000"), Decimal("-1.6000"), Decimal("-21.6000"))
    assert (got[3].lines, got[3].incomplete_lines, got[3].total) == (0, 1, Decimal("0.0000"))
    # half away from zero, once, after the exact sum
    assert got[4].total == Decimal("0.0001") and got[5].total == Decimal("-0.0001")


def test_quota_report_boundaries(spark):
    dec = Decimal

    def tenant(tid, limits, usage):
        return (tid, "n", tid, "e", None, "starter", "active", limits, usage, [], "UTC", True, False, None, 0,
                None, None, None, False, None, dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 1, 1, tzinfo=UTC))
    rows = [tenant("a", {"users": dec(10)}, {"active_users": dec(10)}),
            tenant("b", {"storage_gb": dec("0.5")}, {"storage_used_gb": dec("0.25")}),
            tenant("c", {"workflows": dec(-1)}, {"active_workflows": dec(99)}),
            tenant("d", {"sms": dec(0)}, None),
            tenant("e", None, {"sms": dec(1)})]
    got = {(r.tenant_id, r.resource): r for r in TN.quota_report(spark.createDataFrame(rows, TENANTS)).collect()}
    assert len(got) == 4
    assert got[("a", "users")].exceeded and got[("a", "users")].percent == 100.0
    assert not got[("b", "storage_gb")].exceeded and got[("b", "storage_gb")].percent == 25.0
    c = got[("c", "workflows")]
    assert not c.exceeded and c.remaining is None and c.percent is None
    d = got[("d", "sms")]
    assert d.exceeded and d.percent == 0.0 and d.used == 0


def test_consent_active_at_equality(spark):
    df = spark.createDataFrame([(True, None, AS_OF), (True, None, AS_OF - dt.timedelta(microseconds=1)),
                                (True, AS_OF, None), (False, None, None), (True, None, None)],
                               "is_given boolean, withdrawn_at timestamp, expires_at timestamp")
    got = [r[0] for r in df.select(consent_is_active(ts("2025-01-01T00:00:00Z"))).collect()]
    assert got == [True, False, False, False, True]


def test_subscription_boundaries(spark):
    def tenant(tid, plan, status, trial, trial_end, sub_end, billing):
        return (tid, "n", tid, "e", None, plan, status, None, None, [], "UTC", True, trial, trial_end, 0, None,
                sub_end, billing, False, None, AS_OF, AS_OF)
    rows = [tenant("trial_at_end", "trial", "active", True, AS_OF, None, None),
            tenant("sub_at_end", "starter", "active", False, None, AS_OF, AS_OF),
            tenant("sub_later", "enterprise", "active", False, None, AS_OF + dt.timedelta(days=2, hours=23),
                   AS_OF),
            tenant("odd_plan", "gold", "active", False, None, None, None)]
    got = {r.tenant_id: r for r in TN.subscription_report(spark.createDataFrame(rows, TENANTS),
                                                          ts("2025-01-01T00:00:00Z")).collect()}
    assert not got["trial_at_end"].trial_expired and got["trial_at_end"].active
    assert not got["sub_at_end"].active and got["sub_at_end"].days_left == 0
    assert got["sub_at_end"].price_text == "99.00 ₺"
    assert got["sub_later"].days_left == 2 and got["sub_later"].price_text == "999.00 ₺"
    assert got["odd_plan"].plan_features is None and got["odd_plan"].price_text is None


def test_account_enrich_text_rules(spark):
    row = ("id1", "t1", 1, 1, 1, "C1", "ışık ticaret", "SAT", "VD: 12", None, None, None, True, None, None,
           None, None, None, None, None, None, None, None)
    out = L.account_enrich(spark.createDataFrame([row], ACCOUNTS)).first()
    assert out.tax_number_clean == " 12" and out.name_upper == "IŞIK TICARET" and out.type_label == "SATICI"


def test_webhook_payload_and_signature(spark):
    events = spark.createDataFrame(
        [("e1", "t1", "sms.sent", dt.datetime(2024, 5, 1, 12, 0, tzinfo=UTC), AS_OF, "netgsm", '{"x": 1}'),
         ("e2", "t1", "sms.sent", dt.datetime(2024, 5, 1, 12, 0, tzinfo=UTC), AS_OF, "netgsm", "{broken")],
        "event_id string, tenant_id string, event string, ts timestamp, received_at timestamp, source string, "
        "data string")
    hooks = spark.createDataFrame(
        [("w1", "t1", "hook", "https://example.test/h", ["sms.sent", "sms.sent"], "x" * 40, None, 3, 10, AS_OF),
         ("w2", "t1", "hook", "https://example.test/h", ["sms.sent"], "x" * 40, True, 3, 10, AS_OF),
         ("w3", "t1", "hook", "ftp://example.test/h", ["sms.sent"], None, True, 3, 10, AS_OF)],
        "webhook_id string, tenant_id string, name string, url string, events array<string>, secret string, "
        "is_active boolean, retry_count int, timeout int, created_at timestamp")
    out = MS.webhook_fanout(events, MS.deliverable_subscriptions(hooks)).collect()
    assert sorted((r.event_id, r.webhook_id) for r in out) == [("e1", "w2"), ("e2", "w2")]
    for r in out:
        body = json.loads(r.payload)
        assert body["timestamp"].startswith("2024-05-01T12:00:00") and body["tenant_id"] == "t1"
        assert body["data"] == ({"x": 1} if r.event_id == "e1" else None)
        assert r.signature == hmac.new(("x" * 40).encode(), r.payload.encode(), hashlib.sha256).hexdigest()


def test_merge_overwrites_inserts_and_keeps_unkeyed(spark):
    def acc(i, key, company, name, tax, period=1):
        return (i, "t1", key, company, period, "C", name, "AL", tax, None, None, None, True, None, None,
                None, None, None, None, "pending", "old", None, None)
    target = spark.createDataFrame([acc("a", 1, 1, "old name", "123"), acc("b", None, 1, "no key", None),
                                    acc("c", 2, 1, "untouched", None)], ACCOUNTS)
    batch = spark.createDataFrame([("t1", 1, 1, 9, "C", "new name", "SAT", None), ("t1", 5, 1, 3, "N", "new", "AL", "9")],
                                  "tenant_id string, erp_key bigint, company int, period int, code string, "
                                  "name string, type string, tax_number string")
    out = {(r.erp_key, r.id): r for r in S.merge_snapshot(target, batch, ["code", "name", "type", "tax_number"],
                                                          ts("2025-01-01T00:00:00Z")).collect()}
    assert len(out) == 4
    a = out[(1, "a")]
    assert a.name == "new name" and a.tax_number is None and a.period == 1 and a.sync_status == "synced"
    assert a.sync_error is None
    assert out[(None, "b")].name == "no key" and out[(2, "c")].sync_status == "pending"
    new = [r for k, r in out.items() if k[0] == 5][0]
    assert new.period == 3 and new.sync_status == "synced" and new.id


def test_conflict_strategies(spark):
    from ledgerlake.operators.erp_tables import apply_conflict_strategy
    old = dt.datetime(2024, 1, 1, tzinfo=UTC)
    new = dt.datetime(2024, 6, 1, tzinfo=UTC)

    def acc(i, key, name, changed):
        return (i, "t1", key, 1, 1, "C", name, "AL", None, None, None, None, True, None, None,
                None, changed, None, None, "synced", None, None, None)
    target = spark.createDataFrame([acc("a", 1, "stored newer", new), acc("b", 2, "stored older", old),
                                    acc("c", 3, "same", old)], ACCOUNTS)
    batch = (target.where("erp_key in (1, 2, 3)")
             .withColumn("name", F.when(F.col("erp_key") == 3, F.col("name")).otherwise(F.lit("landed")))
             .withColumn("source_changed_at", F.lit(dt.datetime(2024, 3, 1, tzinfo=UTC)))
             .drop("id", "period", "last_sync_at", "sync_status", "sync_error", "created_at", "updated_at"))
    at = ts("2025-01-01T00:00:00Z")
    conflicts, snap, review = apply_conflict_strategy(target, batch, "last_write_wins", at, ["name"])
    assert {(r.erp_key, r.winner) for r in conflicts.collect()} == {(1, "target"), (2, "batch")}
    assert {r.erp_key: r.name for r in snap.collect()} == {1: "stored newer", 2: "landed", 3: "same"}
    _, snap, review = apply_conflict_strategy(target, batch, "manual_review", at, ["name"])
    assert {r.erp_key: r.name for r in snap.collect()} == {1: "stored newer", 2: "stored older", 3: "same"}
    assert sorted((r.erp_key, r.version) for r in review.collect()) == [
        (1, "batch"), (1, "target"), (2, "batch"), (2, "target")]


def test_sync_completeness_rules(spark):
    from ledgerlake.operators.erp_sync import sync_completeness
    from ledgerlake.schemas import CONNECTOR_CALLS

    def page(call, session, offset, n, code='"200"', attempt=1):
        recs = ", ".join('{"_key": %d}' % i for i in range(n))
        body = '{"code": %s, "data": [%s]}' % (code, recs)
        return (call, attempt, "t1", "dia", "scf_carikart_listele", session, 1, 1, offset, 2,
                dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(minutes=offset), 0.1, 200, None, body)
    rows = [page("a0", "full", 0, 2), page("a1", "full", 2, 2), page("a2", "full", 4, 1),
            page("b0", "gap", 0, 2), page("b2", "gap", 4, 1),
            page("c0", "no_short", 0, 2), page("c1", "no_short", 2, 2),
            page("d0", "retried", 0, 2, code="500"), page("d0", "retried", 0, 2, attempt=2), page("d1", "retried", 2, 0),
            page("a2", "full", 4, 1)]  # an exact landed copy counts once
    df = spark.createDataFrame(rows, CONNECTOR_CALLS)
    got = {r.session_id: (r.pages, r.records, r.complete) for r in sync_completeness(df).collect()}
    assert got == {"full": (3, 5, True), "gap": (2, 3, False), "no_short": (2, 4, False), "retried": (2, 2, True)}


def test_quota_admission_rules(spark):
    from ledgerlake.schemas import MESSAGES

    def tenant(tid, limits):
        return (tid, "n", tid, "e", None, "starter", "active", limits, None, [], "UTC", True, False, None, 0,
                None, None, None, False, None, AS_OF, AS_OF)
    tenants = spark.createDataFrame([tenant("lim", {"sms": Decimal(3)}), tenant("free", {"sms": Decimal(-1)}),
                                     tenant("none", {"whatsapp": Decimal(5)})], TENANTS)
    day = dt.datetime(2024, 3, 1, tzinfo=UTC)

    def msg(mid, tid, minutes, batch=None, channel="sms"):
        return (mid, tid, batch, channel, "905551234567", "hi", None, None, day + dt.timedelta(minutes=minutes),
                None, None)
    rows = [msg("m1", "lim", 1), msg("b1", "lim", 2, "B"), msg("b2", "lim", 3, "B"),
            msg("m2", "lim", 4), msg("m3", "lim", 5),           # 1 + 2 = 3 fits; m2 would make 4: refused, m3 too
            msg("m4", "lim", 60 * 24 * 31),                      # next month starts again
            msg("f1", "free", 1), msg("f2", "free", 2),
            msg("n1", "none", 1)]                                # no sms limit: 0
    got = {r.message_id: r.admitted for r in MS.quota_admission(spark.createDataFrame(rows, MESSAGES), tenants).collect()}
    assert got == {"m1": True, "b1": True, "b2": True, "m2": False, "m3": False, "m4": True,
                   "f1": True, "f2": True, "n1": False}


def test_attribution_order_and_no_fall_through(spark):
    from ledgerlake.schemas import REQUEST_LOG
    tid = "0a1b2c3d-0000-4000-8000-00000000abcd"

    def tenant(t, sub, active):
        return (t, "n", sub, "e", None, "starter", "active", None, None, [], "UTC", active, False, None, 0,
                None, None, None, False, None, AS_OF, AS_OF)
    tenants = spark.createDataFrame([tenant(tid, "acme", True), tenant("t-off", "sleepy", False)], TENANTS)

    def req(rid, path, host, header=None, claim=None):
        return (rid, AS_OF, "GET", path, 200, 0.1, host, header, claim, None, None, [])
    rows = [req("exempt", "/health/live", "acme.example.test", header="junk"),
            req("hdr_upper", "/api/v1/x", "www.example.test", header=tid.upper()),
            req("hdr_bare", "/api/v1/x", "www.example.test", header=tid.replace("-", "")),
            req("hdr_bad", "/api/v1/x", "acme.example.test", header="not-a-uuid", claim=tid),
            req("sub", "/api/v1/x", "acme.example.test", claim="t-off"),
            req("sub_missing", "/api/v1/x", "nobody.example.test", claim=tid),
            req("www_token", "/api/v1/x", "www.example.test", claim=tid),
            req("inactive", "/api/v1/x", "sleepy.example.test"),
            req("nothing", "/api/v1/x", "localhost")]
    got = {r.request_id: (r.method, r.tenant_id, r.outcome)
           for r in TN.attribute_requests(spark.createDataFrame(rows, REQUEST_LOG), tenants).collect()}
    assert got == {
        "exempt": (None, None, "exempt"),
        "hdr_upper": ("header", tid, "ok"), "hdr_bare": ("header", tid, "ok"),
        "hdr_bad": ("header", None, "tenant_required"),
        "sub": ("subdomain", tid, "ok"), "sub_missing": ("subdomain", None, "tenant_required"),
        "www_token": ("token", tid, "ok"), "inactive": ("subdomain", "t-off", "tenant_inactive"),
        "nothing": (None, None, "tenant_required")}


def test_upgrades_and_trial_extensions_in_order(spark):
    from ledgerlake.schemas import API_REQUESTS

    def tenant(t, plan, trial, ends, used):
        return (t, "n", t, "e", None, plan, "active", None, None, [], "UTC", True, trial, ends, used,
                None, None, None, False, None, AS_OF, AS_OF)
    end = dt.datetime(2025, 1, 10, tzinfo=UTC)
    tenants = spark.createDataFrame([tenant("a", "trial", True, end, 1), tenant("b", "starter", False, None, 0),
                                     tenant("c", "trial", True, None, 0)], TENANTS)

    def req(rid, t, seq, kind, body):
        return (rid, t, seq, kind, "actor", [], AS_OF, body)
    reqs = spark.createDataFrame([
        req("u1", "a", 1, "plan_upgrade", '{"new_plan": "professional"}'),
        req("u2", "a", 2, "plan_upgrade", '{"new_plan": "starter"}'),       # below professional now
        req("u3", "a", 3, "plan_upgrade", '{"new_plan": "enterprise"}'),
        req("u4", "b", 4, "plan_upgrade", '{"new_plan": "gold"}'),
        req("u5", "x", 5, "plan_upgrade", '{"new_plan": "starter"}'),
        req("u6", "b", 6, "plan_upgrade", '["not an object"]'),
        req("e1", "a", 7, "trial_extend", '{"days": 5}'),                    # second and last extension
        req("e2", "a", 8, "trial_extend", '{}'),
        req("e3", "b", 9, "trial_extend", '{}'),
        req("e4", "c", 10, "trial_extend", '{"days": 0}'),
        req("e5", "c", 11, "trial_extend", '{}'),
        req("e6", "c", 12, "trial_extend", '{"days": 3}')], API_REQUESTS)
    at = ts("2025-01-01T00:00:00Z")
    up, snap = TN.upgrade_plans(reqs, tenants, at)
    got = {r.request_id: (r.from_plan, r.outcome) for r in up.collect()}
    assert got == {"u1": ("trial", "upgraded"), "u2": ("professional", "not_upward"),
                   "u3": ("professional", "upgraded"), "u4": ("starter", "unknown_plan"),
                   "u5": (None, "unknown_tenant"), "u6": ("starter", "bad_request")}
    assert {r.tenant_id: (r.plan, r.is_trial) for r in snap.collect()}["a"] == ("enterprise", False)
    ext, snap = TN.extend_trials(reqs, tenants, at)
    got = {r.request_id: (r.outcome, r.trial_ends_at) for r in ext.collect()}
    assert got["e1"] == ("extended", dt.datetime(2025, 1, 15))
    assert got["e2"] == ("limit_reached", None) and got["e3"] == ("not_trial", None)
    assert got["e4"] == ("bad_request", None)
    assert got["e5"] == ("extended", dt.datetime(2025, 1, 15)) and got["e6"] == ("extended", dt.datetime(2025, 1, 18))
    assert {r.tenant_id: r.trial_extended_count for r in snap.collect()} == {"a": 2, "b": 0, "c": 2}


def test_consent_intake_and_withdrawal_order(spark):
    from ledgerlake.operators import privacy as PV
    from ledgerlake.schemas import API_REQUESTS, CONSENTS
    at = ts("2025-01-01T00:00:00Z")

    def consent(i, subject, purpose, given=True, withdrawn=None, expires=None):
        return (i, "t1", subject, None, purpose, "contract", '["contact"]', "made up text", "1.0", given, AS_OF,
                withdrawn, "365 days", expires, None, None, "web_form", AS_OF, AS_OF)
    consents = spark.createDataFrame([
        consent("c1", "s1", "marketing"),                                             # active
        consent("c2", "s2", "marketing", expires=AS_OF - dt.timedelta(days=1)),       # expired, still given
        consent("c3", "s2", "marketing")], CONSENTS)

    def req(rid, seq, kind, body, tenant="t1"):
        return (rid, tenant, seq, kind, "actor", [], AS_OF, body)
    good = '{"data_subject_id": "%s", "purpose": "%s", "legal_basis": "contract", "data_categories": ["contact"], ' \
           '"consent_text": "made up consent text"}'
    reqs = spark.createDataFrame([
        req("r1", 1, "consent_record", good % ("s1", "marketing")),                   # already active
        req("r2", 2, "consent_record", good % ("s3", "analytics")),
        req("r3", 3, "consent_record", good % ("s3", "analytics")),                   # duplicate in batch
        req("r4", 4, "consent_record", good % ("s3", "Marketing")),                   # purposes are exact
        req("r5", 5, "consent_record", '{"data_subject_id": 7}'),
        req("r6", 6, "consent_record", good.replace("made up consent text", "short") % ("s4", "billing")),
        req("w1", 7, "consent_withdraw", '{"data_subject_id": "s2", "purpose": "marketing"}'),
        req("w2", 8, "consent_withdraw", '{"data_subject_id": "s2", "purpose": "marketing"}'),
        req("w3", 9, "consent_withdraw", '{"data_subject_id": "s2"}')], API_REQUESTS)
    out, new_rows = PV.record_consents(reqs, consents, at)
    assert {r.request_id: r.outcome for r in out.collect()} == {
        "r1": "already_active", "r2": "accepted", "r3": "duplicate_in_batch", "r4": "invalid_purpose",
        "r5": "bad_request", "r6": "text_too_short"}
    assert [r.subject_id for r in new_rows.collect()] == ["s3"]
    wd, snap = PV.withdraw_consents(reqs, consents, at)
    assert {r.request_id: (r.outcome, r.rows_changed) for r in wd.collect()} == {
        "w1": ("withdrawn", 2), "w2": ("not_found", 0), "w3": ("bad_request", 0)}
    assert {r.id: r.is_given for r in snap.collect()} == {"c1": True, "c2": False, "c3": False}
