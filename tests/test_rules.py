"""Cleansing rules on small hand-built rows, odd values included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.functions.text import fold, has_leading_space


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def apply(spark, fn, values, ddl="v string"):
    return [r[0] for r in one_column(spark, values, ddl).select(fn(F.col("v"))).collect()]


def test_marital_status(spark):
    assert apply(spark, C.decode_marital_status, [" m", "s ", "Married", "X", None]) == [
        "Married", "Single", "Unknown", "Unknown", "Unknown"]


def test_crm_gender(spark):
    assert apply(spark, C.decode_crm_gender, ["M", " f", "Male", None, "\tF"]) == [
        "Male", "Female", "Unknown", "Unknown", "Unknown"]


def test_product_key_split(spark):
    df = one_column(spark, ["AB-CD-X-01", "AB-C", None])
    rows = df.select(C.category_id_from_key("v"), C.product_number_from_key("v")).collect()
    assert [tuple(r) for r in rows] == [("AB_CD", "X-01"), ("AB_C", ""), (None, None)]


def test_default_cost(spark):
    got = apply(spark, lambda c: C.default_value(c, 0), [None, Decimal("-5.00")], "v decimal(18,2)")
    assert got == [Decimal("0.00"), Decimal("-5.00")]


def test_product_line(spark):
    assert apply(spark, C.decode_product_line, ["r ", "S", "X", None, " m"]) == [
        "Road", "Other Sales", "unknown", "unknown", "Mountain"]


def test_int_to_date(spark):
    got = apply(spark, C.int_to_date, [20240229, 10000101, 0, -1, 1234, 10000100, None], "v int")
    assert got == [dt.date(2024, 2, 29), dt.date(1000, 1, 1), None, None, None, None, None]


@pytest.mark.parametrize("bad", [20230230, 202301011, 20231301])
def test_int_to_date_fails_on_impossible_dates(spark, bad):
    with pytest.raises(Exception):
        apply(spark, C.int_to_date, [bad], "v int")
    assert apply(spark, lambda c: C.int_to_date(c, strict=False), [bad], "v int") == [None]


def test_strip_id_prefix(spark):
    assert apply(spark, C.strip_id_prefix, ["NASCU1", "CU1", "nasCU1", "NASNAS1", " NAS1", None]) == [
        "CU1", "CU1", "CU1", "NAS1", " NAS1", None]


def test_bound_birthdate(spark):
    values = [dt.date(1899, 12, 31), dt.date(2025, 1, 2), dt.date(1900, 1, 1), dt.date(2025, 1, 1), None]
    got = apply(spark, lambda c: C.bound_date(c, C.EARLIEST_BIRTHDATE, dt.date(2025, 1, 1)), values, "v date")
    assert got == [None, None, dt.date(1900, 1, 1), dt.date(2025, 1, 1), None]


def test_erp_gender(spark):
    assert apply(spark, C.normalize_erp_gender, [" ", None, " f", " Male", "X", ""]) == [
        "Unknown", "Unknown", "Female", " Male", "X", "Unknown"]


def test_strip_hyphens(spark):
    assert apply(spark, C.strip_char, ["CU-00-1", None]) == ["CU001", None]


def test_country(spark):
    assert apply(spark, C.normalize_country, ["USA", " us ", "DE", " France ", " ", None, "N/A", "Deutschland"]) == [
        "United States", "United States", "Germany", "France", "Unknown", "Unknown", "N/A", "Deutschland"]


def test_resolve_gender(spark):
    df = spark.createDataFrame([("Male", "Female"), ("Unknown", "Female"), ("Unknown", "male"),
                                ("Unknown", " Male"), ("Unknown", None), ("Female", None)], "a string, b string")
    got = [r[0] for r in df.select(C.resolve_gender("a", "b")).collect()]
    assert got == ["Male", "Female", "male", "Unknown", "Unknown", "Female"]


def test_price_and_sales_repair(spark):
    # raw sales, quantity, raw price -> repaired sales, repaired price
    cases = [
        ("20", 2, "10", "20", "10"),
        ("99", 2, "10", "20", "10"),
        (None, 2, "-10", "20", "10"),
        ("100", 4, None, "400", "100"),
        ("30", 1, "0", "30", "30"),
        ("-30", 1, None, "0", "0"),
        ("20", None, "10", None, "10"),
        ("20", -2, "10", "-20", "10"),
    ]
    df = spark.createDataFrame([(Decimal(s) if s else None, q, Decimal(p) if p else None) for s, q, p, _, _ in cases],
                               "s decimal(18,2), q int, p decimal(18,2)")
    price = C.repair_price("p", "s")
    rows = df.select(C.recompute_sales("q", price), price).collect()
    for (_, _, _, want_sales, want_price), row in zip(cases, rows):
        assert row[0] == (Decimal(want_sales) if want_sales else None)
        assert row[1] == Decimal(want_price)


def test_fold_and_leading_space(spark):
    df = one_column(spark, [" CU1", "CU1 ", None, "cu1"])
    rows = df.select(fold("v"), has_leading_space("v")).collect()
    assert [tuple(r) for r in rows] == [(" CU1", True), ("CU1", False), (None, None), ("CU1", False)]


def test_per_unit_price_repair(spark):
    df = spark.createDataFrame([(Decimal("100"), 4, None), (Decimal("30"), 0, None), (Decimal("20"), 2, Decimal("-7"))],
                               "s decimal(18,2), q int, p decimal(18,2)")
    got = [r[0] for r in df.select(C.repair_price("p", "s", "q", per_unit=True).alias("x")).collect()]
    assert got == [Decimal("25.00"), None, Decimal("7.00")]


def test_trailing_space_option(spark):
    df = one_column(spark, [" a", "a ", "a", None])
    rows = df.select(has_leading_space("v", trailing=True)).collect()
    assert [r[0] for r in rows] == [True, True, False, None]


def test_conform_enforces_declared_lengths(spark):
    from strata.schemas import RAW
    from strata.sources.tables import conform
    ok = spark.createDataFrame([("CU1", None, "M")], "cid string, bdate date, gen string")
    assert conform(ok, RAW["erp_cust_az12"], "erp_cust_az12").count() == 1
    too_long = spark.createDataFrame([("C" * 51, None, "M")], "cid string, bdate date, gen string")
    with pytest.raises(Exception):
        conform(too_long, RAW["erp_cust_az12"], "erp_cust_az12").collect()


def test_impossible_dates_fail_without_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception):
            apply(spark, C.int_to_date, [20230230], "v int")
        assert apply(spark, C.int_to_date, [20240229], "v int") == [dt.date(2024, 2, 29)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
