"""Fingerprints of texts as sums of hashed paragraphs; Spark expressions only.

A fingerprint is a vector of ``LANES`` numbers.  Each paragraph (line) adds a vector of its own: ``SUMS`` numbers
hashed from the whole paragraph, modulo 2^40, which tell texts apart, and ``COUNTS`` numbers that take +1 or -1 for
each of its pairs of neighbouring words, modulo 2^32, which tell how alike two texts are.  So the order of paragraphs
doesn't matter, and a paragraph is added or taken away by adding or subtracting its vector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import prepare

SUMS, COUNTS = 4, 66
LANES = SUMS + COUNTS
# Two counts share one long while they are summed: up to 2^31 equal pairs, more than a text can hold.
FIELD, PER_LONG = 32, 2


def _modulus(i: Column) -> Column:
    return F.when(i < SUMS, F.lit(1 << 40)).otherwise(F.lit(1 << FIELD))


def fingerprint(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys`` and ``vector`` for each distinct combination of ``keys``.

    Rows with equal keys add up, as one text's paragraphs do; null keys are keys too.  A null text is empty, and an
    empty text has one empty paragraph.  Sums are taken before the shuffle, so a key's size doesn't matter.
    """
    prepare(texts.sparkSession)
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")
    words = F.split("_line", "[ \\t\\x0B\\f\\r]+")
    pairs = (texts.select(*keys, F.explode(lines).alias("_line"))
             .select(*keys, F.xxhash64("_line").alias("_line_hash"), words.alias("_words"))
             .select(*keys, "_line_hash", F.posexplode(F.transform("_words", lambda w, i: F.xxhash64(
                 w, F.get("_words", i + 1)))).alias("_at", "_pair")))
    lane = F.pmod(F.col("_pair"), F.lit(COUNTS))
    sign = 1 - 2 * F.shiftrightunsigned("_pair", 63)
    rows = pairs.select(*keys, "_at", "_line_hash", (lane / PER_LONG).cast("int").alias("_long"),
                        (sign * F.element_at(F.array(*[F.lit(1 << FIELD * k) for k in range(PER_LONG)]),
                                             (lane % PER_LONG + 1).cast("int"))).alias("_one"))
    whole = [F.sum(F.when(F.col("_at") == 0, F.xxhash64("_line_hash", F.lit(j)).bitwiseAND((1 << 40) - 1))
                   .otherwise(F.lit(0))) for j in range(SUMS)]
    packed = [F.sum(F.when(F.col("_long") == j, F.col("_one")).otherwise(F.lit(0))) for j in range(COUNTS // PER_LONG)]
    sums = rows.groupBy(*keys).agg(*[c.alias(f"_s{j}") for j, c in enumerate(whole)],
                                   *[c.alias(f"_p{j}") for j, c in enumerate(packed)])

    half = 1 << (FIELD - 1)
    fields = F.flatten(F.transform(F.array(*[f"_p{j}" for j in range(len(packed))]), lambda v: F.transform(
        F.array(*[F.lit(FIELD * k) for k in range(PER_LONG)]),
        # A negative field borrows from the next one; adding half to this and all lower fields undoes that.
        lambda shift: F.call_function("shiftright", v + sum(half << FIELD * k for k in range(PER_LONG - 1)), shift)
        .bitwiseAND((1 << FIELD) - 1) - F.when(shift < FIELD * (PER_LONG - 1), F.lit(half)).otherwise(F.lit(0)))))
    lanes = F.concat(F.array(*[f"_s{j}" for j in range(SUMS)]), fields)
    return sums.select(*keys, F.transform(lanes, lambda v, i: F.pmod(v, _modulus(i))).alias("vector"))


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """The vector of both texts' paragraphs together, or of ``a`` without those of ``b`` (sign -1)."""
    return F.transform(F.arrays_zip(a.alias("a"), b.alias("b")),
                       lambda z, i: F.pmod(z["a"] + sign * z["b"], _modulus(i)))


def as_text(vector: Column) -> Column:
    """The vector in hexadecimal, ten digits for each sum and eight for each count."""
    return F.lower(F.array_join(F.transform(vector, lambda v, i: F.lpad(
        F.hex(v), F.when(i < SUMS, F.lit(10)).otherwise(F.lit(8)), F.lit("0"))), ""))


def likeness(a: Column | str, b: Column | str) -> Column:
    """0 to 1: the cosine between the counts of word pairs, as the vectors estimate it; 1 for equal vectors."""
    a, b = (F.col(v) if isinstance(v, str) else v for v in (a, b))

    def dot(x: Column, y: Column) -> Column:
        signed = lambda v: (v - F.when(v >= 1 << (FIELD - 1), F.lit(1 << FIELD)).otherwise(F.lit(0))).cast("double")
        return F.aggregate(F.zip_with(F.slice(x, SUMS + 1, COUNTS), F.slice(y, SUMS + 1, COUNTS),
                                      lambda p, q: signed(p) * signed(q)), F.lit(0.0), lambda s, v: s + v)

    size = F.sqrt(dot(a, a)) * F.sqrt(dot(b, b))
    return F.when(a == b, F.lit(1.0)).when(size == 0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(a, b) / size)))
