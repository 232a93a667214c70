"""Validation of landed ERP records and their conversion to typed entity rows.

Each entity has a rule list; a record's ``errors`` is the sorted set of
``missing:F``, ``type:F``, ``length:F`` and ``enum:F`` names, and it is valid when the set is
empty.  A bad record never stops the batch: it becomes a reject row with its reasons.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import jsonfields as J
from ledgerlake.sources.erp_pages import ACCOUNT_SERVICE, INVOICE_SERVICE, STOCK_SERVICE


@dataclass(frozen=True)
class Rules:
    """Required integers, required texts with a length limit, enums, optional typed fields.  Amounts are
    required and may be rounded; exact amounts are optional and must fit as they are."""
    integers: tuple[str, ...] = ("_key", "_level1")
    texts: dict[str, int] = field(default_factory=dict)
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    dates: tuple[str, ...] = ()
    amounts: tuple[str, ...] = ()
    exact_amounts: tuple[str, ...] = ()
    optional_integers: tuple[str, ...] = ()
    optional_texts: dict[str, int | None] = field(default_factory=dict)
    optional_numbers: tuple[str, ...] = ("kdvorani", "satisfiyati")
    optional_flags: tuple[str, ...] = ("aktif",)


# Allowed values per entity: account types, stock card types, invoice types.
ACCOUNT_RULES = Rules(texts={"carikartkodu": 50, "unvan": 250},
                      enums={"carikarttipi": ("AL", "SAT", "ALSAT")},
                      optional_texts={"verginumarasi": 50})
STOCK_RULES = Rules(texts={"stokkartkodu": 50, "stokkartadi": 250},
                    enums={"stokkarttipi": ("MALZEME", "HIZMET", "SABIT_KIYMET")})
INVOICE_RULES = Rules(integers=("_key", "_level1", "_key_scf_carikart"),
                      texts={"faturafisnumarasi": 50},
                      enums={"faturatipi": ("ALIS", "SATIS")},
                      dates=("faturafistarihi",), amounts=("toplamtutar", "kdvtoplami"))

INVOICE_LINE_RULES = Rules(integers=("_key", "_level1", "_key_scf_faturafisi", "sirano"),
                           exact_amounts=("miktar", "birimfiyat", "kdvorani"), optional_integers=("_key_scf_stokkart",),
                           optional_texts={"stokkartkodu": None, "kdv_kodu": None}, optional_numbers=(), optional_flags=())
SMALL_INTEGERS = ("_level1", "sirano")

ENTITY_OF_SERVICE = {ACCOUNT_SERVICE: "account", STOCK_SERVICE: "stock", INVOICE_SERVICE: "invoice"}
RULES = {"account": ACCOUNT_RULES, "stock": STOCK_RULES, "invoice": INVOICE_RULES, "invoice_line": INVOICE_LINE_RULES}
# Numbers that a stored column may be too small for.
STORED_NUMBERS = {"stock": ("kdvorani", "satisfiyati")}

_DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"


def _missing(rec: Column, f: str, types: Column | None = None) -> Column:
    return ~J.is_present(rec, f, types)


def amount(rec: Column, f: str, types: Column | None = None) -> Column:
    """A JSON number or decimal text as decimal(18,4); null when neither or when it does not fit."""
    t = J.field_type(rec, f) if types is None else types.getField(f)
    as_text = F.when(t == J.JSON_TEXT, F.variant_get(rec, "$." + f, "string"))
    from_text = F.when(F.regexp_like(as_text, F.lit(_DECIMAL_TEXT)), as_text.try_cast("decimal(18,4)"))
    return F.coalesce(J.number_as_decimal(rec, f, types=types), from_text)


def exact_amount(rec: Column, f: str, types: Column | None = None) -> Column:
    """A JSON number or decimal text as decimal(18,4); null when neither or when it fits only after rounding."""
    t = J.field_type(rec, f) if types is None else types.getField(f)
    written = F.variant_get(rec, "$." + f, "string")
    decimal = J.is_number(rec, f, types) | ((t == J.JSON_TEXT) & F.regexp_like(written, F.lit(_DECIMAL_TEXT)))
    value, wide = written.try_cast("decimal(18,4)"), written.try_cast("decimal(38,18)")
    no_rest = written.contains("E") | ~F.regexp_like(written, F.lit(r"\.[0-9]{4}[0-9]*[1-9]"))
    return F.when(decimal, F.when((value == wide) & no_rest, value))


def date_value(rec: Column, f: str, types: Column | None = None) -> Column:
    s = J.text(rec, f, types)
    return F.when(F.regexp_like(s, F.lit(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")), F.try_to_date(s, "yyyy-MM-dd"))


def flag(rec: Column, f: str = "aktif", types: Column | None = None) -> Column:
    """0/1 or a boolean as boolean; absent means true; anything else null."""
    t = J.field_type(rec, f) if types is None else types.getField(f)
    as_int = J.integer(rec, f, types)
    return (F.when(t.isNull(), F.lit(True))
            .when(t == J.JSON_BOOLEAN, F.variant_get(rec, "$." + f, "boolean"))
            .when(as_int == 0, F.lit(False)).when(as_int == 1, F.lit(True)))


def rule_fields(rules: Rules) -> list[str]:
    return sorted({*rules.integers, *rules.texts, *rules.enums, *rules.dates, *rules.amounts,
                   *rules.exact_amounts, *rules.optional_integers, *rules.optional_texts, *rules.optional_numbers, *rules.optional_flags})


def record_errors(rec: Column, rules: Rules, types: Column | None = None) -> Column:
    """Sorted distinct error names of one record VARIANT.  ``types`` is an optional struct of the
    fields' JSON types (``jsonfields.field_types``) computed once per record."""
    checks: list[Column] = []

    def present(f):
        return J.is_present(rec, f, types)

    def jtype(f):
        return J.field_type(rec, f) if types is None else types.getField(f)

    for f in rules.integers:
        value = J.small_integer(rec, f, types) if f in SMALL_INTEGERS else J.integer(rec, f, types)
        checks += [F.when(~present(f), F.lit("missing:" + f)),
                   F.when(present(f) & value.isNull(), F.lit("type:" + f))]
    for f, limit in rules.texts.items():
        s = J.text(rec, f, types)
        checks += [F.when(~present(f), F.lit("missing:" + f)),
                   F.when(present(f) & (jtype(f) != J.JSON_TEXT), F.lit("type:" + f)),
                   F.when(F.char_length(s) > limit, F.lit("length:" + f))]
    for f, allowed in rules.enums.items():
        s = J.text(rec, f, types)
        checks += [F.when(~present(f), F.lit("missing:" + f)),
                   F.when(present(f) & (jtype(f) != J.JSON_TEXT), F.lit("type:" + f)),
                   F.when(s.isNotNull() & ~s.isin(*allowed), F.lit("enum:" + f))]
    for f in rules.dates:
        checks += [F.when(~present(f), F.lit("missing:" + f)),
                   F.when(present(f) & date_value(rec, f, types).isNull(), F.lit("type:" + f))]
    for f in rules.amounts:
        checks += [F.when(~present(f), F.lit("missing:" + f)),
                   F.when(present(f) & amount(rec, f, types).isNull(), F.lit("type:" + f))]
    for f in rules.exact_amounts:
        checks += [F.when(present(f) & exact_amount(rec, f, types).isNull(), F.lit("type:" + f))]
    for f in rules.optional_integers:
        checks += [F.when(present(f) & J.integer(rec, f, types).isNull(), F.lit("type:" + f))]
    for f, limit in rules.optional_texts.items():
        checks += [F.when(present(f) & (jtype(f) != J.JSON_TEXT), F.lit("type:" + f))]
        if limit is not None:
            checks += [F.when(F.char_length(J.text(rec, f, types)) > limit, F.lit("length:" + f))]
    for f in rules.optional_numbers:
        checks += [F.when(present(f) & ~J.is_number(rec, f, types), F.lit("type:" + f))]
    for f in rules.optional_flags:
        checks += [F.when(jtype(f).isNotNull() & flag(rec, f, types).isNull(), F.lit("type:" + f))]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))


def errors_by_entity(rec: Column, entity: Column, types: Column | None = None) -> Column:
    out = F.lit(None).cast("array<string>")
    for name in ENTITY_OF_SERVICE.values():
        out = F.when(entity == name, record_errors(rec, RULES[name], types)).otherwise(out)
    return out


ALL_RULE_FIELDS = sorted({f for e in ENTITY_OF_SERVICE.values() for f in rule_fields(RULES[e])})


def entity_of(service: Column) -> Column:
    out = F.lit(None).cast("string")
    for svc, name in ENTITY_OF_SERVICE.items():
        out = F.when(service == svc, F.lit(name)).otherwise(out)
    return out


def _ts_text(rec: Column, f: str) -> Column:
    return F.try_to_timestamp(J.text(rec, f), F.lit("yyyy-MM-dd HH:mm:ss"))


def account_fields(rec: Column) -> list[Column]:
    """Typed account columns of a valid account record (ERP field names mapped to ours)."""
    return [
        J.integer(rec, "_key").alias("erp_key"), J.small_integer(rec, "_level1").alias("company"),
        J.small_integer(rec, "_level2").alias("period"),
        J.text(rec, "carikartkodu").alias("code"), J.text(rec, "unvan").alias("name"),
        J.text(rec, "carikarttipi").alias("type"), J.text(rec, "verginumarasi").alias("tax_number"),
        J.text(rec, "vergidairesi").alias("tax_office"), J.integer(rec, "_key_sis_bolge").alias("region_key"),
        J.integer(rec, "_key_sis_temsilci").alias("rep_key"), flag(rec).alias("active"),
        J.text(rec, "eposta").alias("email"), J.text(rec, "telefon").alias("phone"),
        _ts_text(rec, "_cdate").alias("source_created_at"), _ts_text(rec, "_date").alias("source_changed_at"),
        J.text(rec, "_user").alias("source_user"),
    ]


def stock_fields(rec: Column) -> list[Column]:
    zero = F.lit(0).cast("decimal(18,4)")
    return [
        J.integer(rec, "_key").alias("erp_key"), J.small_integer(rec, "_level1").alias("company"),
        J.small_integer(rec, "_level2").alias("period"),
        J.text(rec, "stokkartkodu").alias("code"), J.text(rec, "stokkartadi").alias("name"),
        J.text(rec, "stokkarttipi").alias("type"),
        F.coalesce(J.number_as_decimal(rec, "kdvorani"), zero).alias("vat_rate"),
        F.coalesce(J.number_as_decimal(rec, "satisfiyati"), zero).alias("price"),
        J.integer(rec, "_key_sis_stokgrubu").alias("group_key"), J.integer(rec, "_key_sis_birim").alias("unit_key"),
        flag(rec).alias("active"),
        _ts_text(rec, "_cdate").alias("source_created_at"), _ts_text(rec, "_date").alias("source_changed_at"),
        J.text(rec, "_user").alias("source_user"),
    ]


def invoice_fields(rec: Column) -> list[Column]:
    return [
        J.integer(rec, "_key").alias("erp_key"), J.small_integer(rec, "_level1").alias("company"),
        J.small_integer(rec, "_level2").alias("period"),
        J.text(rec, "faturafisnumarasi").alias("number"), date_value(rec, "faturafistarihi").alias("invoice_date"),
        J.integer(rec, "_key_scf_carikart").alias("account_key"),
        amount(rec, "toplamtutar").alias("total"), amount(rec, "kdvtoplami").alias("vat_total"),
        J.text(rec, "faturatipi").alias("type"),
        _ts_text(rec, "_cdate").alias("source_created_at"), _ts_text(rec, "_date").alias("source_changed_at"),
        J.text(rec, "_user").alias("source_user"),
    ]


def invoice_line_fields(rec: Column) -> list[Column]:
    return [
        J.integer(rec, "_key").alias("erp_key"), J.integer(rec, "_key_scf_faturafisi").alias("invoice_key"),
        J.small_integer(rec, "_level1").alias("company"), J.small_integer(rec, "sirano").alias("line_no"),
        J.integer(rec, "_key_scf_stokkart").alias("item_key"), J.text(rec, "stokkartkodu").alias("item_code"),
        exact_amount(rec, "miktar").alias("quantity"), exact_amount(rec, "birimfiyat").alias("unit_price"),
        exact_amount(rec, "kdvorani").alias("vat_rate"), J.text(rec, "kdv_kodu").alias("vat_code"),
        _ts_text(rec, "_date").alias("source_changed_at"),
    ]


FIELDS = {"account": account_fields, "stock": stock_fields, "invoice": invoice_fields,
          "invoice_line": invoice_line_fields}


def validate_erp_records(records: DataFrame) -> DataFrame:
    """``records`` has call_id, attempt, position, tenant_id, service and ``record``; adds entity,
    erp_key, valid and errors."""
    ent = entity_of(F.col("service"))
    return (records.withColumn("entity", ent)
            .withColumn("_types", J.field_types(F.col("record"), ALL_RULE_FIELDS))
            .withColumn("errors", errors_by_entity(F.col("record"), F.col("entity"), F.col("_types")))
            .drop("_types")
            .withColumn("valid", F.size("errors") == 0)
            .withColumn("erp_key", J.integer(F.col("record"), "_key")))


def winners(typed: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` wins (for example started_at, page
    offset, position).  A hash aggregate with map-side combining, so repeats of a key are reduced
    before the shuffle and never gather in one task."""
    rest = [c for c in typed.columns if c not in key and c not in order]
    packed = typed.select(*key, F.struct(*rest).alias("_rec"), F.struct(*order).alias("_ord"))
    return (packed.groupBy(*key).agg(F.max_by(F.struct("_rec", "_ord"), "_ord").alias("_w"))
            .select(*key, "_w._rec.*", "_w._ord.*"))
