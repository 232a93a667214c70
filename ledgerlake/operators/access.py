"""Who read or changed which category of data, from the request log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import path_only

MAX_ROUTES = 1000


def route_category(path: Column, routes: DataFrame) -> Column:
    """Category of the longest route in ``routes`` (route, category) that equals ``path`` or that ``path``
    continues with a slash; null without one.  The table is a list of API routes, so it is read whole, up
    to ``MAX_ROUTES`` of them, and looked up without a join."""
    rows = routes.select("route", "category").limit(MAX_ROUTES + 1).collect()
    if len(rows) > MAX_ROUTES:
        raise ValueError(f"more than {MAX_ROUTES} routes")
    if not rows:
        return F.lit(None).cast("string")
    known = F.create_map(*[F.lit(x) for r in rows for x in (r.route, r.category)])
    parts = F.split(path, "/")
    prefixes = F.transform(F.sequence(F.size(parts), F.lit(1), F.lit(-1)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    return F.try_element_at(known, F.get(F.filter(prefixes, lambda p: F.map_contains_key(known, p)), F.lit(0)))


def data_access_records(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Accesses per tenant, user, day, category of data and operation (read or write).

    ``requests`` are logged requests with the tenant and ``outcome`` that ``attribute_log`` adds; those that
    succeeded and belong to an active tenant count.  Routes of category ``none`` hold no such data.  Requests
    without a user are counted under a null one."""
    ok = requests.where(F.col("status_code").between(200, 299) & (F.col("outcome") == "ok"))
    found = ok.select("tenant_id", "user_id", F.to_date("ts").alias("access_date"),
                      route_category(path_only(F.col("path")), routes).alias("category"),
                      F.when(F.col("method") == "GET", "read").otherwise("write").alias("operation"), "ts")
    return (found.where(F.col("category") != "none").groupBy("tenant_id", "user_id", "access_date", "category", "operation")
            .agg(F.count(F.lit(1)).alias("accesses"), F.min("ts").alias("first_at"), F.max("ts").alias("last_at")))
