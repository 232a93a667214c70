"""Landed API requests: one row per request with its JSON body parsed once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import jsonfields as J


def requests_of(api_requests: DataFrame, *kinds: str) -> DataFrame:
    """Requests of the given kinds with ``body_v``: the body as a VARIANT when it is a JSON object."""
    return (api_requests.where(F.col("kind").isin(*kinds))
            .withColumn("body_v", J.object_or_null(F.col("body"))))


def body() -> F.Column:
    return F.col("body_v")
