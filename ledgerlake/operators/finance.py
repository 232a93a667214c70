"""Invoice arithmetic, reconciliation and revenue reporting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.ordering import top_k_per_group

# VAT rate in percent for each VAT code; any other code (or none) is 0.
VAT_CODE_RATES = {"KDV0": 0, "KDV1": 1, "KDV8": 8, "KDV10": 10, "KDV18": 18, "KDV20": 20}


def _vat_code_rate(code):
    m = F.create_map(*[x for k, v in VAT_CODE_RATES.items() for x in (F.lit(k), F.lit(v).cast("decimal(18,4)"))])
    return F.coalesce(F.try_element_at(m, code), F.lit(0).cast("decimal(18,4)"))


def line_amounts(lines: DataFrame) -> DataFrame:
    """Per line: ``_net`` = quantity x price and ``_vat100`` = net x rate, a hundred times the VAT, both exact.

    Amounts below 10^18 and rates below 1,000,000 % keep every digit.  Both columns are null for a line that
    lacks quantity or price, or whose amounts are larger than that, so such a line never stops a run."""
    rate = F.coalesce("vat_rate", _vat_code_rate(F.col("vat_code"))).try_cast("decimal(10,4)")
    net = F.when(rate.isNotNull(), (F.col("quantity") * F.col("unit_price")).try_cast("decimal(26,8)"))
    return lines.withColumns({"_net": net, "_vat100": net * rate})


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Net, VAT and VAT-inclusive total per (tenant, invoice) in the lines.

    Exact repeats of a line count once; lines without quantity or price, and those with amounts too
    large to multiply, only count as incomplete.  Sums are exact and each result is rounded once to 4
    places.  The lines are shuffled once, on (tenant, invoice): deduplication and the sums both reuse
    that layout.
    """
    dedup = (lines.select("tenant_id", "invoice_key", "erp_key", "quantity", "unit_price", "vat_rate", "vat_code")
             .repartition("tenant_id", "invoice_key")
             .dropDuplicates(["tenant_id", "invoice_key", "erp_key"]))
    amounts = line_amounts(dedup)
    complete = F.col("_net").isNotNull()
    hundred = F.lit(100).cast("decimal(3,0)")
    agg = amounts.groupBy("tenant_id", "invoice_key").agg(
        F.count_if(complete).alias("lines"), F.count_if(~complete).alias("incomplete_lines"),
        F.sum("_net").alias("net"), F.sum("_vat100").alias("vat100"),
        F.sum((F.col("_net") * hundred).cast("decimal(38,12)") + F.col("_vat100").cast("decimal(37,12)")).alias("total100"))
    zero = F.lit(0).cast("decimal(38,4)")
    # Rounding a hundredfold to 2 places and dividing it by 100 rounds the amount itself to 4, without losing digits.
    rounded = lambda c: F.coalesce((F.round(c, 2).cast("decimal(36,2)") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(38,4)"), zero)
    return agg.select(
        "tenant_id", "invoice_key", F.col("lines").cast("bigint"), F.col("incomplete_lines").cast("bigint"),
        F.coalesce(F.round("net", 4).cast("decimal(38,4)"), zero).alias("net"),
        rounded(F.col("vat100")).alias("vat"), rounded(F.col("total100")).alias("total"))


def invoice_reconciliation(invoices: DataFrame, totals: DataFrame) -> DataFrame:
    """Stored header total against the total computed from the lines: match within a cent per line,
    mismatch, or no_lines."""
    heads = invoices.where(F.col("erp_key").isNotNull()).select(
        F.col("id").alias("invoice_id"), "tenant_id", "erp_key", F.col("total").alias("header_total"))
    t = totals.select("tenant_id", F.col("invoice_key").alias("erp_key"), F.col("total").alias("line_total"),
                      "lines")
    j = heads.join(t, ["tenant_id", "erp_key"], "left")
    diff = (F.col("header_total") - F.col("line_total")).cast("decimal(38,4)")
    tolerance = (F.col("lines").cast("decimal(20,0)") * F.lit(0.01).cast("decimal(3,2)"))
    return j.select(
        "invoice_id", "tenant_id", "erp_key", "header_total", "line_total", diff.alias("difference"),
        F.when(F.col("line_total").isNull(), "no_lines")
        .when(F.abs(diff) <= tolerance, "match").otherwise("mismatch").alias("status"))


def monthly_vat_summary(invoices: DataFrame) -> DataFrame:
    """Invoice count, summed totals and summed VAT per tenant, calendar month and invoice type."""
    return (invoices.groupBy("tenant_id", F.trunc("invoice_date", "month").alias("month"), "type")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.sum("total").cast("decimal(38,4)").alias("total"),
                 F.sum("vat_total").cast("decimal(38,4)").alias("vat_total")))


def account_revenue_ranking(invoices: DataFrame, accounts: DataFrame, year: int = 2024, k: int = 10,
                            invoice_type: str = "SATIS") -> DataFrame:
    """Each tenant's top ``k`` accounts by the year's sales invoice totals, with the account name.

    Revenue is aggregated first (partial sums before the shuffle), ranked, and only the
    ``k`` winners per tenant meet the accounts table.
    """
    start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    rev = (invoices.where((F.col("type") == invoice_type) & (F.col("invoice_date") >= F.lit(start))
                          & (F.col("invoice_date") < F.lit(end)))
           .groupBy("tenant_id", "company", "account_key")
           .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total").cast("decimal(38,4)").alias("revenue")))
    top = top_k_per_group(rev, ["tenant_id"], [F.col("revenue").desc(), F.col("account_key").asc(),
                                               F.col("company").asc()], k, name="rank")
    names = (accounts.where(F.col("erp_key").isNotNull())
             .groupBy("tenant_id", "company", F.col("erp_key").alias("account_key"))
             .agg(F.min("name").alias("account_name")))
    return (top.join(names, ["tenant_id", "company", "account_key"], "left")
            .select("tenant_id", "company", "account_key", "account_name", "invoices", "revenue", "rank"))


def journal_totals(journals: DataFrame, journal_lines: DataFrame) -> DataFrame:
    """Debit and credit sums per ledger journal against the header's totals.

    ``balanced`` says the lines' debits equal their credits; ``matches_header`` says both sums
    equal the header's totals.  Journals without lines get zero sums; repeats of a line count once.
    """
    sums = journal_lines.dropDuplicates(["tenant_id", "journal_key", "erp_key"]).groupBy("tenant_id", F.col("journal_key").alias("erp_key")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("debit").cast("decimal(38,4)").alias("line_debit"),
        F.sum("credit").cast("decimal(38,4)").alias("line_credit"))
    zero = F.lit(0).cast("decimal(38,4)")
    j = journals.join(sums, ["tenant_id", "erp_key"], "left")
    debit = F.coalesce(F.col("line_debit"), zero)
    credit = F.coalesce(F.col("line_credit"), zero)
    return j.select(
        "tenant_id", F.col("erp_key").alias("journal_key"), "company", "period", "number", "journal_date",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.col("debit_total").alias("header_debit"), F.col("credit_total").alias("header_credit"),
        debit.alias("line_debit"), credit.alias("line_credit"),
        (debit == credit).alias("balanced"),
        F.coalesce((debit == F.col("debit_total")) & (credit == F.col("credit_total")), F.lit(False))
        .alias("matches_header"))


def einvoice_documents(invoices: DataFrame, lines: DataFrame, accounts: DataFrame, tenants: DataFrame) -> DataFrame:
    """One UBL-style invoice XML per stored invoice: version 2.1, customization TR1.2, profile
    TEMELFATURA, id, date, both parties, lines and totals.  For a sale the tenant is the supplier and
    the account the customer; for a purchase the other way round.  A document's lines are gathered
    per invoice (bounded by the invoice), sorted by line number; party and tax details are a
    readable subset and make no schema-conformance claim."""
    amounts = line_amounts(lines.dropDuplicates(["tenant_id", "invoice_key", "erp_key"]))
    doc_lines = amounts.select(
        "tenant_id", "invoice_key", F.struct(
            F.col("line_no").alias("ID"), F.col("item_code").alias("ItemCode"),
            F.col("quantity").alias("InvoicedQuantity"), F.col("unit_price").alias("PriceAmount"),
            F.round(F.col("_net"), 2).cast("decimal(20,2)").alias("LineExtensionAmount"),
            (F.round(F.col("_vat100"), 0).cast("decimal(26,0)") * F.lit("0.01").cast("decimal(2,2)")).alias("TaxAmount")).alias("line"))
    grouped = doc_lines.groupBy("tenant_id", "invoice_key").agg(
        F.sort_array(F.collect_list("line")).alias("InvoiceLine"))
    acc = (accounts.where(F.col("erp_key").isNotNull())
           .groupBy("tenant_id", "company", F.col("erp_key").alias("account_key"))
           .agg(F.min_by(F.struct(F.col("name").alias("Name"), F.col("tax_number").alias("TaxID")), "id")
                .alias("_account")))
    ten = tenants.select("tenant_id", F.struct(F.col("name").alias("Name"), F.col("tax_number").alias("TaxID"))
                         .alias("_tenant"))
    inv = (invoices.join(acc, ["tenant_id", "company", "account_key"], "left")
           .join(ten, "tenant_id", "left")
           .join(grouped, (invoices.tenant_id == grouped.tenant_id) & (F.col("erp_key") == grouped.invoice_key), "left")
           .drop(grouped.tenant_id))
    sale = F.col("type") == "SATIS"
    doc = F.struct(
        F.lit("2.1").alias("UBLVersionID"), F.lit("TR1.2").alias("CustomizationID"),
        F.lit("TEMELFATURA").alias("ProfileID"), F.col("number").alias("ID"),
        F.col("invoice_date").cast("string").alias("IssueDate"), F.col("type").alias("InvoiceTypeCode"),
        F.when(sale, F.col("_tenant")).otherwise(F.col("_account")).alias("AccountingSupplierParty"),
        F.when(sale, F.col("_account")).otherwise(F.col("_tenant")).alias("AccountingCustomerParty"),
        F.col("InvoiceLine"),
        F.struct((F.col("total") - F.col("vat_total")).alias("TaxExclusiveAmount"),
                 F.col("vat_total").alias("TaxAmount"), F.col("total").alias("PayableAmount")).alias("LegalMonetaryTotal"))
    return inv.select(F.col("id").alias("invoice_id"), "tenant_id", "number",
                      F.to_xml(doc, {"rowTag": "Invoice"}).alias("xml"))


def stock_movements(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Goods received and shipped per tenant, company, item and invoice date, and the stock on hand after that date.

    Lines are summed by day before the running total, so its window holds one row per item and day.  A line's repeats
    count once; of several invoices with its key, the one with the smallest id counts.
    """
    once = (lines.where(F.col("item_key").isNotNull() & F.col("quantity").isNotNull())
            .select("tenant_id", "company", "invoice_key", "erp_key", "item_key", "quantity")
            .dropDuplicates(["tenant_id", "company", "invoice_key", "erp_key"]))
    own = (invoices.where(F.col("erp_key").isNotNull()).groupBy("tenant_id", "company", F.col("erp_key").alias("invoice_key"))
           .agg(F.min_by(F.struct("type", "invoice_date"), "id").alias("_i")))
    moved = lambda kind: F.sum(F.when(F.col("_i.type") == kind, F.col("quantity")).otherwise(F.lit(0).cast("decimal(18,4)")))
    daily = (once.join(own, ["tenant_id", "company", "invoice_key"]).where(F.col("_i.type").isin("ALIS", "SATIS"))
             .groupBy("tenant_id", "company", "item_key", F.col("_i.invoice_date").alias("invoice_date"))
             .agg(moved("ALIS").cast("decimal(38,4)").alias("received"), moved("SATIS").cast("decimal(38,4)").alias("shipped")))
    so_far = (Window.partitionBy("tenant_id", "company", "item_key").orderBy("invoice_date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("on_hand", (F.sum("received").over(so_far) - F.sum("shipped").over(so_far)).cast("decimal(38,4)"))
