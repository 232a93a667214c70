"""Values at the edge of what stored columns hold: none may stop a run or pass as something else.  All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.functions import jsonfields as J
from ledgerlake.functions.text import contains_ci, upper_plain
from ledgerlake.operators.audit import audit_rows
from ledgerlake.operators.erp_records import account_fields, exact_amount, record_errors, ACCOUNT_RULES
from ledgerlake.operators.erp_sync import checked_batch
from ledgerlake.operators.finance import invoice_totals
from ledgerlake.operators.messaging import gateway_outcomes
from ledgerlake.operators.tenancy import extend_trials, subdomain_ok, tax_number_ok, update_tenants


def rows(spark, values, column="v"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {column} string").orderBy("i")


def test_numbers_too_large_for_a_column_are_rejected(spark):
    record = '{"_key": 1, "_level1": %s, "carikartkodu": "c", "unvan": "n", "carikarttipi": "AL"}'
    df = rows(spark, [record % 1, record % 3000000000]).withColumn("r", J.parse(F.col("v")))
    out = df.select(record_errors(F.col("r"), ACCOUNT_RULES).alias("errors"), *account_fields(F.col("r"))).collect()
    assert out[0].errors == [] and out[0].company == 1
    assert out[1].errors == ["type:_level1"] and out[1].company is None


def test_only_whole_dates_are_timestamps(spark):
    texts = ["2024-05-01T10:30:00Z", "2024-05-01 10:30", "2024-05-01", "10:30", "2024", "2024-05", "2024-05-01T10:30:00Z\\n"]
    got = [r.t for r in rows(spark, [f'{{"t": "{x}"}}' for x in texts])
           .select(J.timestamp_text(J.parse(F.col("v")), "t").alias("t")).collect()]
    assert [x is not None for x in got] == [True, True, True, False, False, False, False]
    assert got[0] == dt.datetime(2024, 5, 1, 10, 30)


def test_lists_hold_strings_only(spark):
    got = [r.x for r in rows(spark, ['["a"]', "[]", "[1, 2]", '["a", 1]', '"a"', None, '["a", null]', "[null]"])
           .select(J.parse_string_list(F.col("v")).alias("x")).collect()]
    assert got == [["a"], [], None, None, None, None, None, None]


def test_letters_change_case_one_by_one(spark):
    df = rows(spark, ["PLASTİK", "Straße", "ılık i"])
    assert [r[0] for r in df.select(contains_ci(F.col("v"), "plastik")).collect()] == [True, False, False]
    assert [r[0] for r in df.select(upper_plain(F.col("v"))).collect()] == ["PLASTİK", "STRAßE", "ILIK I"]


def test_a_trailing_line_end_is_no_part_of_a_name_or_number(spark):
    assert [r[0] for r in rows(spark, ["abcd", "abcd\n"]).select(subdomain_ok(F.col("v"))).collect()] == [True, False]
    assert [r[0] for r in rows(spark, ["1234567890", "1234567890\n"]).select(tax_number_ok(F.col("v"))).collect()] == [True, False]
    sent = rows(spark, ["00 17", "00\n", "00"], "reply").select(F.col("i").cast("string").alias("message_id"),
                                                               F.lit("t").alias("tenant_id"), "reply")
    assert {r.message_id: r.gateway_id for r in gateway_outcomes(sent).collect()} == {"0": "17", "1": None, "2": None}


REQUEST = ("request_id string, tenant_id string, seq long, kind string, actor_id string, actor_permissions array<string>, "
           "received_at timestamp, body string")


def test_an_absurd_extension_is_refused_and_the_rest_go_on(spark, sf0001):
    tenants = spark.read.parquet(f"{sf0001}/tenants.parquet").limit(1).withColumns(
        {"tenant_id": F.lit("t"), "is_trial": F.lit(True), "trial_extended_count": F.lit(0)})
    now = dt.datetime(2025, 1, 1)
    requests = spark.createDataFrame([(str(i), "t", i, "trial_extend", "a", [], now, f'{{"days": {d}}}')
                                      for i, d in enumerate((99999999999, 7))], REQUEST)
    out = {r.request_id: r.outcome for r in extend_trials(requests, tenants, F.lit(now))[0].collect()}
    assert out == {"0": "bad_request", "1": "extended"}


def test_long_chains_of_subdomain_changes_settle(spark, sf0001):
    """Each tenant moves to the name that the one before has just left; the first is refused, so all are."""
    n = 6
    one = spark.read.parquet(f"{sf0001}/tenants.parquet").limit(1)
    tenants = one.crossJoin(spark.range(n + 1)).withColumns(
        {"tenant_id": F.concat(F.lit("t"), "id"), "subdomain": F.concat(F.lit("name-"), "id")}).drop("id")
    now = dt.datetime(2025, 1, 1)
    requests = spark.createDataFrame([(str(i), f"t{i}", i, "tenant_update", "a", [], now, f'{{"subdomain": "name-{i - 1}"}}')
                                      for i in range(1, n + 1)], REQUEST)
    out = update_tenants(requests, tenants)[0].collect()
    assert len(out) == n and {r.reason for r in out} == {"subdomain_taken"}


def test_amounts_too_large_to_multiply_leave_the_other_lines(spark):
    most = "99999999999999.9999"
    lines = spark.createDataFrame([(1, most, most, None), (2, "2", "1.5555", "1000"), (3, "2", "3.0001", None), (4, None, "1", None),
                                   (5, "1", "1", most)], "erp_key long, q string, p string, r string")
    lines = lines.selectExpr("'t' AS tenant_id", "1L AS invoice_key", "erp_key", "'KDV20' AS vat_code", "CAST(q AS decimal(18,4)) AS quantity",
                             "CAST(p AS decimal(18,4)) AS unit_price", "CAST(r AS decimal(18,4)) AS vat_rate")
    got = invoice_totals(lines).first()
    assert (got.lines, got.incomplete_lines) == (2, 3)
    assert [str(x) for x in (got.net, got.vat, got.total)] == ["9.1112", "32.3100", "41.4212"]


def test_exact_amounts_are_never_rounded(spark):
    values = ["1.5", '"1.5"', "1.23450", "1.23456", '"1,5"', "1e3", "1e20", "1.5e-5", "99999999999999.9999", "null", '"x"']
    got = [r.a for r in rows(spark, [f'{{"a": {x}}}' for x in values]).select(exact_amount(J.parse(F.col("v")), "a").alias("a")).collect()]
    assert [x if x is None else float(x) for x in got] == [1.5, 1.5, 1.2345, None, None, 1000, None, None, 99999999999999.9999, None, None]


def test_prices_too_large_for_their_column_are_rejected(spark):
    record = '{"_key": %d, "_level1": 1, "stokkartkodu": "c", "stokkartadi": "n", "stokkarttipi": "MALZEME", "satisfiyati": %s}'
    landed = rows(spark, [record % (1, "1e20"), record % (2, "2.50005")]).selectExpr(
        "'c' AS call_id", "1 AS attempt", "'t' AS tenant_id", "'s' AS service", "i AS position", "0 AS page_offset",
        "current_timestamp() AS started_at", "parse_json(v) AS record")
    valid, invalid = checked_batch(landed, "stock")
    assert [(r.erp_key, str(r.price)) for r in valid.collect()] == [(2, "2.5001")]
    assert [(r.position, r.reason) for r in invalid.collect()] == [(0, "range:satisfiyati")]


def test_two_sweeps_have_different_audit_ids(spark):
    ids = {audit_rows(spark.sql("SELECT 't' AS tenant_id"), "DATA_CLEANUP", "tenant_users", F.lit(at).cast("timestamp")).first().id
           for at in ("2025-01-01", "2025-01-02", "2025-01-02")}
    assert len(ids) == 2
