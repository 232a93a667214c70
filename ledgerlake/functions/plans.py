"""The subscription plan catalogue: rank, monthly price, limits and cumulative features."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plan names in rank order (rank = position).
PLAN_ORDER = ["trial", "starter", "professional", "enterprise"]

# Monthly price in lira per plan.
PLAN_PRICE = {"trial": 0, "starter": 99, "professional": 299, "enterprise": 999}

# Features each plan adds to the ones below it.
PLAN_FEATURES_ADDED = {
    "trial": ["basic_integrations", "webhook_notifications", "basic_workflows"],
    "starter": ["api_access", "email_support"],
    "professional": ["advanced_workflows", "custom_integrations", "priority_support", "analytics"],
    "enterprise": ["white_label", "dedicated_support", "sla", "custom_development"],
}

# Limits per plan; -1 means unlimited.
PLAN_LIMITS = {
    "trial": {"api_calls_per_month": 1000, "workflows": 3, "integrations": 2, "users": 2,
              "storage_gb": Decimal("0.5"), "webhook_endpoints": 2},
    "starter": {"api_calls_per_month": 10000, "workflows": 10, "integrations": 5, "users": 10,
                "storage_gb": 5, "webhook_endpoints": 10},
    "professional": {"api_calls_per_month": 100000, "workflows": 50, "integrations": 20, "users": 50,
                     "storage_gb": 50, "webhook_endpoints": 50},
    "enterprise": {"api_calls_per_month": 1000000, "workflows": -1, "integrations": -1, "users": -1,
                   "storage_gb": 500, "webhook_endpoints": -1},
}

# Usage counter that measures each limit; other limits are measured by a counter of the same name.
USAGE_KEY_FOR_LIMIT = {
    "api_calls_per_month": "api_calls_this_month",
    "workflows": "active_workflows",
    "integrations": "active_integrations",
    "users": "active_users",
    "storage_gb": "storage_used_gb",
}


def cumulative_features(plan: str) -> list[str]:
    out: list[str] = []
    for p in PLAN_ORDER[: PLAN_ORDER.index(plan) + 1]:
        out.extend(PLAN_FEATURES_ADDED[p])
    return out


def rank_of(plan: Column) -> Column:
    """Plan rank, 0 for unknown plans."""
    expr = F.lit(0)
    for i, p in enumerate(PLAN_ORDER):
        expr = F.when(plan == p, F.lit(i)).otherwise(expr)
    return expr


def price_of(plan: Column) -> Column:
    """Monthly price as decimal(18,4); null for unknown plans."""
    m = F.create_map(*[x for p in PLAN_ORDER for x in (F.lit(p), F.lit(Decimal(PLAN_PRICE[p])).cast("decimal(18,4)"))])
    return F.try_element_at(m, plan)


def features_of(plan: Column) -> Column:
    """Cumulative feature list of a plan; null for unknown plans."""
    m = F.create_map(*[x for p in PLAN_ORDER for x in (F.lit(p), F.array(*[F.lit(f) for f in cumulative_features(p)]))])
    return F.try_element_at(m, plan)


def limits_of(plan: Column) -> Column:
    """The plan's limits map; null for unknown plans."""
    def limit_map(p):
        return F.create_map(*[x for k, v in PLAN_LIMITS[p].items()
                              for x in (F.lit(k), F.lit(Decimal(v)).cast("decimal(18,4)"))])
    m = F.create_map(*[x for p in PLAN_ORDER for x in (F.lit(p), limit_map(p))])
    return F.try_element_at(m, plan)


def first_rank_with_feature(feature: Column) -> Column:
    """Rank of the lowest plan that includes ``feature``; null when no plan has it."""
    expr = F.lit(None).cast("int")
    for i in reversed(range(len(PLAN_ORDER))):
        expr = F.when(F.array_contains(F.array(*[F.lit(f) for f in PLAN_FEATURES_ADDED[PLAN_ORDER[i]]]), feature),
                      F.lit(i)).otherwise(expr)
    return expr
