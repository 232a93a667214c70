"""Money and SMS arithmetic on decimals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

SMS_PART_PRICE = Decimal("0.05")   # lira per SMS part, whatever the encoding
SMS_SINGLE_LIMIT = 160             # characters in a one-part SMS
SMS_PART_SIZE = 153                # characters per part of a multi-part SMS


def sms_parts(text: Column) -> Column:
    """1 part up to 160 code points, else ceil(length / 153)."""
    n = F.char_length(text)
    return F.when(n <= SMS_SINGLE_LIMIT, F.lit(1)).otherwise(F.ceil(n / F.lit(SMS_PART_SIZE)).cast("int"))


def sms_cost(parts: Column) -> Column:
    return (parts.cast("decimal(20,0)") * F.lit(SMS_PART_PRICE)).cast("decimal(18,4)")
