"""Accounts of the same party and conflict reviews."""

from collections import defaultdict

from ledgerlake.operators.listing import duplicate_accounts
from ledgerlake.plans import erp


def test_cards_are_grouped_through_other_cards(spark):
    # made-up cards for the test
    rows = [("a", "t", "VD:123-456 7890", None, None), ("b", "t", "1234567890", " X@Example.test ", None),
            ("c", "t", "1", "x@example.test", "0532 111 22 33"), ("d", "t", None, "", "+90 532 1112233"),
            ("e", "u", "1234567890", "x@example.test", None), ("f", "t", "1", "", "123"), ("g", "t", None, None, None)]
    got = duplicate_accounts(spark.createDataFrame(rows, "id string, tenant_id string, tax_number string, email string, phone string"))
    assert sorted(map(tuple, got.collect())) == [(i, "t", "a", 4) for i in "abcd"]


def test_every_conflict_has_both_versions(spark, sf001):
    conflicts = {(r.tenant_id, r.erp_key, r.company) for r in erp.resolve_conflicts(spark, sf001, "skip").collect()}
    versions = defaultdict(set)
    for r in erp.account_conflict_review_run(spark, sf001).collect():
        versions[r.tenant_id, r.erp_key, r.company].add(r.version)
    assert conflicts and versions == {k: {"batch", "target"} for k in conflicts}
