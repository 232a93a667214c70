"""String helpers: locale-blind casing, prefix stripping, substring search, key hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_plain(c: Column) -> Column:
    """Upper-case letter by letter with no locale rules (i and ı both give I).  A letter whose upper case is more than
    one letter, such as ß, stays."""
    whole = F.upper(c)
    single = F.array_join(F.transform(F.split(c, ""), lambda x: F.when(
        F.char_length(F.upper(x)) == F.char_length(x), F.upper(x)).otherwise(x)), "")
    return F.when(F.char_length(whole) == F.char_length(c), whole).otherwise(single)


def lower_plain(c: Column) -> Column:
    """Lower-case letter by letter with no locale rules (İ gives i, not an i with a further dot)."""
    return F.lower(F.replace(c, F.lit("İ"), F.lit("i")))


def strip_prefix(c: Column, prefix: str) -> Column:
    """Remove one leading ``prefix``; nothing else is trimmed."""
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def contains_ci(c: Column, needle: str) -> Column:
    """Case-insensitive substring test with SQL LIKE semantics for % and _ in ``needle``."""
    return lower_plain(c).like("%" + needle.replace("İ", "i").lower() + "%")


def path_only(path: Column) -> Column:
    """URL path without its query string."""
    return F.regexp_extract(path, r"^([^?]*)", 1)


def stable_id(*parts: Column) -> Column:
    """Deterministic id from a natural key, so re-runs and retries produce the same ids."""
    return F.sha2(F.concat_ws("\u001f", *[F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts]), 256) \
        .substr(1, 32)


def blank(c: Column) -> Column:
    """Null, or only white space."""
    return c.isNull() | ~F.regexp_like(c, F.lit(r"\S"))
