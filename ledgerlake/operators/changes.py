"""What a job changed, field by field: the difference of a table's rows before and after."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def text_value(c: Column, dtype: T.DataType) -> Column:
    """A stored value as text: numbers in plain digits without trailing zeros, timestamps in UTC to the microsecond."""
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    text = c.cast("string")
    if isinstance(dtype, T.DecimalType):
        return F.when(text.contains("."), F.regexp_replace(text, r"\.?0+$", "")).otherwise(text)
    return text


def _map_entries(name: str, dtype: T.MapType) -> Column:
    none = F.create_map().cast(dtype)
    return F.transform(F.map_entries(F.coalesce(F.col(name), none)), lambda e: F.struct(
        F.concat(F.lit(name + "."), e["key"]).alias("field"), text_value(e["value"], dtype.valueType).alias("value")))


def _entries(df: DataFrame, fields: Sequence[str]) -> Column:
    """The fields as a list of (field, value); each entry of a map column is a field of its own."""
    types = {f: df.schema[f].dataType for f in fields}
    return F.array_sort(F.concat(*[
        _map_entries(f, t) if isinstance(t, T.MapType)
        else F.array(F.struct(F.lit(f).alias("field"), text_value(F.col(f), t).alias("value"))) for f, t in types.items()]))


def field_changes(before: DataFrame, after: DataFrame, table_name: str, record_key: Column, fields: Sequence[str],
                  inserts: bool = False) -> DataFrame:
    """One row per field whose value differs between ``before`` and ``after`` (null equals null), with both
    values as text.  ``record_key`` names a row within its tenant; both tables must hold it.

    Rows only in ``after`` count as inserts, one row per non-null field, when ``inserts`` is set; rows only in
    ``before`` give nothing.  Both sides meet in one keyed aggregate, so no join repeats a row whose key repeats."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("tenant_id", record_key.alias("record_key"), F.lit(name).alias("side"),
                         F.struct(_entries(df, fields).alias("entries")).alias("row"))

    of = lambda name: F.max(F.when(F.col("side") == name, F.col("row")))["entries"].alias(name)
    both = (side(before, "old").unionByName(side(after, "new")).groupBy("tenant_id", "record_key").agg(of("old"), of("new"))
            .where(F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))))
    if not inserts:
        both = both.where(F.col("old").isNotNull())
    names = lambda c: F.transform(F.coalesce(c, F.array().cast("array<struct<field:string,value:string>>")), lambda e: e["field"])
    value = lambda side, f: F.get(F.filter(F.col(side), lambda e: e["field"] == f), F.lit(0))["value"]
    changed = F.transform(F.array_union(names(F.col("old")), names(F.col("new"))), lambda f: F.struct(
        f.alias("field"), value("old", f).alias("old_value"), value("new", f).alias("new_value")))
    return (both.select("tenant_id", "record_key", F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
                        F.inline(changed))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select("tenant_id", F.lit(table_name).alias("table_name"), "record_key", "field", "change", "old_value", "new_value"))
