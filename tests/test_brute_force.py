"""Jobs without reference SQL, checked against plain-Python versions over the sf0.01 tables."""

import hashlib
import hmac
import json
import os
import re

import pyarrow.parquet as pq

from ledgerlake.plans import erp, messaging, telemetry, tenancy


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _obj(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, dict) else None


def test_latency_percentiles_within_rank_error(spark, sf001):
    by_path = {}
    for r in _table(sf001, "request_log"):
        by_path.setdefault(r["path"].split("?")[0], []).append(r["seconds"])
    got = {r.path: r for r in telemetry.request_latency_percentiles(spark, sf001).collect()}
    assert set(got) == set(by_path)
    for path, xs in by_path.items():
        xs.sort()
        n = len(xs)
        assert got[path].requests == n
        for q, v in ((0.5, got[path].p50), (0.95, got[path].p95), (0.99, got[path].p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


SUB = re.compile(r"^[a-z0-9çğıöşü][a-z0-9çğıöşü-]{1,61}[a-z0-9çğıöşü]$")


def test_update_tenants_sequential_fold(spark, sf001):
    tenants = {t["tenant_id"]: dict(t) for t in _table(sf001, "tenants")}
    reqs = sorted((r for r in _table(sf001, "api_requests") if r["kind"] in ("tenant_update", "tenant_suspend")),
                  key=lambda r: r["seq"])
    for r in reqs:
        body = _obj(r["body"])
        t = tenants.get(r["tenant_id"])
        if body is None or t is None:
            continue
        if r["kind"] == "tenant_suspend":
            t["status"], t["is_active"] = "suspended", False
            continue
        patch = {k: body[k] for k in ("name", "subdomain", "tax_number", "timezone")
                 if body.get(k) is not None and isinstance(body[k], str)}
        ok = True
        if body.get("subdomain") is not None:
            sub = body["subdomain"].lower() if isinstance(body["subdomain"], str) else None
            others = {o["subdomain"].lower() for k, o in tenants.items() if k != r["tenant_id"]}
            ok = sub is not None and bool(SUB.match(sub)) and sub not in others
            patch["subdomain"] = sub
        if body.get("tax_number") is not None:
            tax = re.sub(r"[ \-]", "", body["tax_number"]) if isinstance(body["tax_number"], str) else None
            ok = ok and tax is not None and bool(re.fullmatch(r"[0-9]{10,11}", tax))
            patch["tax_number"] = tax
        if ok:
            t.update(patch)
    cols = ["tenant_id", "name", "subdomain", "tax_number", "timezone", "status", "is_active"]
    want = sorted(tuple(t[c] for c in cols) for t in tenants.values())
    got = sorted(tuple(r) for r in tenancy.update_tenants(spark, sf001).select(*cols).collect())
    assert got == want


def test_erp_write_outbox_payloads(spark, sf001):
    outcomes = {r.request_id: r for r in erp.apply_batch(spark, sf001).collect()}
    requests = {r["request_id"]: r for r in _table(sf001, "api_requests") if r["kind"] == "account_op"}
    rows = erp.erp_write_outbox(spark, sf001).collect()
    assert {r.request_id for r in rows} == {k for k, o in outcomes.items() if o.outcome == "applied"}
    services = {"create": "scf_carikart_ekle", "update": "scf_carikart_guncelle", "delete": "scf_carikart_sil"}
    for r in rows:
        body = json.loads(requests[r.request_id]["body"])
        assert r.service == services[body["op"]]
        if body["op"] == "create":
            want = {k: v for k, v in body["record"].items() if v is not None and not k.startswith("_")}
            assert json.loads(r.payload) == want
        else:
            assert r.payload is None


WEBHOOK_EVENTS = {"user.created", "user.updated", "user.deleted", "tenant.updated", "subscription.upgraded",
                  "integration.configured", "sms.sent", "sms.delivered", "whatsapp.sent", "whatsapp.delivered",
                  "kvkk.consent_given", "kvkk.consent_withdrawn", "kvkk.data_exported", "kvkk.data_anonymized",
                  "dia.cari.created", "dia.cari.updated", "dia.stok.created", "dia.fatura.created",
                  "dia.sync.completed", "dia.sync.failed", "dia.session.expired"}


def _valid_hook(w):
    ev = w["events"] or []
    return (2 <= len(w["name"]) <= 100 and w["url"].startswith(("http://", "https://")) and ev
            and set(ev) <= WEBHOOK_EVENTS and len(set(ev)) == len(ev)
            and (w["secret"] is None or 32 <= len(w["secret"]) <= 128)
            and (w["retry_count"] is None or 0 <= w["retry_count"] <= 10)
            and (w["timeout"] is None or 5 <= w["timeout"] <= 60)
            and w["is_active"] is not False)


def test_webhook_dispatch_brute_force(spark, sf001):
    hooks = [w for w in _table(sf001, "webhooks") if _valid_hook(w)]
    events = {e["event_id"]: e for e in _table(sf001, "platform_events")}
    want = {(e["event_id"], w["webhook_id"]) for e in events.values() for w in hooks
            if w["tenant_id"] == e["tenant_id"] and e["event"] in w["events"]}
    rows = messaging.webhook_dispatch_run(spark, sf001).collect()
    assert {(r.event_id, r.webhook_id) for r in rows} == want
    secrets = {w["webhook_id"]: w["secret"] for w in hooks}
    for r in rows:
        e = events[r.event_id]
        body = json.loads(r.payload)
        assert (body["event"], body["tenant_id"], body["source"]) == (e["event"], e["tenant_id"], e["source"])
        assert body["data"] == _obj(e["data"]) or body["data"] == (json.loads(e["data"]) if e["data"] and
                                                                   _parses(e["data"]) else None)
        key = secrets[r.webhook_id]
        sig = None if key is None else hmac.new(key.encode(), r.payload.encode(), hashlib.sha256).hexdigest()
        assert r.signature == sig


def _parses(text):
    try:
        json.loads(text)
        return True
    except ValueError:
        return False
