"""Turkish mobile number normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def national_part(raw: Column) -> Column:
    """Digits after dropping a leading 90, or else one leading 0."""
    digits = F.regexp_replace(raw, r"[^0-9]", "")
    return (F.when(digits.startswith("90"), F.substring(digits, 3, 1 << 30))
            .when(digits.startswith("0"), F.substring(digits, 2, 1 << 30))
            .otherwise(digits))


def is_mobile(raw: Column) -> Column:
    """A valid mobile is 5 followed by nine more digits once the prefix is dropped."""
    return F.coalesce(F.regexp_like(national_part(raw), F.lit(r"^5[0-9]{9}\z")), F.lit(False))


def normalized(raw: Column) -> Column:
    """The 90-prefixed form of a valid mobile, else null."""
    return F.when(is_mobile(raw), F.concat(F.lit("90"), national_part(raw)))


def display(raw: Column) -> Column:
    """The +90 form built from the normalised number."""
    return F.when(is_mobile(raw), F.concat(F.lit("+90"), national_part(raw)))
