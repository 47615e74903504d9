"""Loan conversions, loaders and reports on hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions import loans as L
from quarry.plans import loans as P
from quarry.sources.files import MissingColumnsError, scan_csv_declared

SMALL_COLS = ["LoanAmount", "City", "State", "Zip", "NAICSCode", "BusinessType", "NonProfit", "JobsRetained",
              "DateApproved", "Lender"]
LARGE_COLS = ["LoanRange", "BusinessName", "Address", "City", "State", "Zip", "NAICSCode", "BusinessType",
              "NonProfit", "JobsRetained", "DateApproved", "Lender"]


def small_df(spark, rows):
    full = [tuple(r.get(c) for c in SMALL_COLS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in SMALL_COLS))


def large_df(spark, rows):
    full = [tuple(r.get(c) for c in LARGE_COLS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in LARGE_COLS))


@pytest.mark.parametrize(
    "label, amount",
    [
        ("a $5-10 million", 7500000.0),
        ("z $1-2 million", 1500000.0),
        ("b $2-5 million", 3500000.0),
        ("d $350,000-1 million", 675000.0),
        ("e $150,000-350,000", 250000.0),
        ("200000", 200000.0),
        ("A $1-2 million", None),
        ("$1-2 million", None),
        ("unknown", None),
        ("d $350,000-1 million ", None),
        (None, None),
    ],
)
def test_band_midpoint(spark, label, amount):
    df = spark.createDataFrame([(label,)], "l string")
    assert df.select(L.band_midpoint("l")).first()[0] == amount


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_text_conversions_in_both_ansi_modes(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame(
            [("14626.94", "3"), (" 12.5 ", " 7"), ("$12,345.00", "3.0"), ("n/a", "1,234"), ("1e3", "2147483648"),
             (None, None), ("", "-4"), ("NaN", "n/a")],
            "a string, j string",
        )
        got = [tuple(r) for r in df.select(L.cast_double("a"), L.cast_int("j")).collect()]
        assert got == [(14626.94, 3), (12.5, 7), (None, None), (None, None), (1000.0, None), (None, None),
                       (None, -4), (None, None)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_approval_dates_and_weeks(spark):
    df = spark.createDataFrame(
        [("5/1/2025",), ("05/01/2025",), ("2025-05-01",), ("02/30/2025",), ("2025-5-1",), ("May 1",), (None,)],
        "d string",
    )
    got = [r[0] for r in df.select(L.approval_date("d")).collect()]
    may1 = dt.date(2025, 5, 1)
    assert got == [may1, may1, may1, None, None, None, None]
    weeks = spark.createDataFrame([(dt.date(2025, 5, d),) for d in (4, 5, 6, 11)], "d date")
    assert [r[0] for r in weeks.select(L.week_start("d")).collect()] == [
        dt.date(2025, 4, 28), dt.date(2025, 5, 5), dt.date(2025, 5, 5), dt.date(2025, 5, 5)]


def test_codes(spark):
    df = spark.createDataFrame(
        [("75201", "541110", " tx"), ("75201-4411", "54111", ""), ("7520", "5411100", None), ("01234", "abcdef", "TX ")],
        "z string, n string, s string",
    )
    got = [tuple(r) for r in df.select(L.zip3("z"), L.naics_sector("n"), L.normalize_state("s")).collect()]
    assert got == [("752", "54", "TX"), ("752", None, None), (None, None, None), ("012", None, "TX")]


def test_loaders_keep_rows_and_filter_state(spark):
    small = small_df(spark, [
        {"LoanAmount": "100", "City": "Austin", "State": "TX", "Zip": "01234", "Lender": "Bank A"},
        {"LoanAmount": "100", "City": "Austin", "State": "TX", "Zip": "01234", "Lender": "Bank A"},
        {"LoanAmount": "n/a", "City": "Tulsa", "State": "OK", "Lender": "Bank B"},
    ])
    large = large_df(spark, [
        {"LoanRange": "c $1-2 million", "State": "TX", "City": "Austin"},
        {"LoanRange": "c $1-2 million", "State": "tx"},
        {"LoanRange": "c $1-2 million", "State": " TX"},
        {"LoanRange": "c $1-2 million", "State": "CA"},
        {"LoanRange": "c $1-2 million", "State": None},
    ])
    loans = P.loan_data(small, large)
    assert loans.columns == P.LOAN_COLUMNS
    rows = loans.collect()
    assert len(rows) == 4
    assert [r["Zip"] for r in rows[:2]] == ["01234", "01234"]
    assert rows[2]["LoanAmount"] is None and rows[2]["State"] == "OK"
    assert rows[3]["LoanAmount"] == 1500000.0
    assert dict(loans.dtypes) == {"LoanAmount": "double", "City": "string", "State": "string", "Zip": "string",
                                  "BusinessType": "string", "NonProfit": "string", "JobsRetained": "int",
                                  "DateApproved": "string", "Lender": "string"}


def test_audit_lists_labels_that_did_not_convert(spark):
    large = large_df(spark, [
        {"LoanRange": "a $5-10 million", "State": "TX"},
        {"LoanRange": "A $1-2 million", "State": "TX"},
        {"LoanRange": "A $1-2 million", "State": "TX"},
        {"LoanRange": "unknown", "State": "CA"},
        {"LoanRange": None, "State": "TX"},
    ])
    got = {r["LoanRange"]: r["RecordCount"] for r in P.audit_band_conversion(large).collect()}
    assert got == {"A $1-2 million": 2}
    narrow = {k: v for k, v in L.DEFAULT_BANDS.items() if k != "$5-10 million"}
    got = {r["LoanRange"]: r["RecordCount"] for r in P.audit_band_conversion(large, bands=narrow).collect()}
    assert got == {"A $1-2 million": 2, "a $5-10 million": 1}


def test_missing_column_is_named(spark):
    small = small_df(spark, [{"LoanAmount": "1"}]).drop("Lender")
    with pytest.raises(MissingColumnsError, match="Lender"):
        P.conform_small(small)


def test_csv_bound_by_name(spark, tmp_path):
    plain = tmp_path / "plain.csv"
    plain.write_text('LoanAmount,City,Zip,Lender\n12.5,Austin,01234,"Bank 1, N.A."\nn/a,Waco,76701,Bank 2\n')
    shuffled = tmp_path / "shuffled.csv"
    shuffled.write_text('Lender,Extra,Zip,City,LoanAmount\n"Bank 1, N.A.",x,01234,Austin,12.5\nBank 2,y,76701,Waco,n/a\n')
    schema = "LoanAmount DOUBLE, City STRING, Zip STRING, Lender STRING"
    a = [tuple(r) for r in scan_csv_declared(spark, str(plain), schema).collect()]
    b = [tuple(r) for r in scan_csv_declared(spark, str(shuffled), schema).collect()]
    assert a == b == [(12.5, "Austin", "01234", "Bank 1, N.A."), (None, "Waco", "76701", "Bank 2")]
    no_lender = tmp_path / "no_lender.csv"
    no_lender.write_text("LoanAmount,City,Zip\n1,Austin,01234\n")
    with pytest.raises(MissingColumnsError, match="Lender"):
        scan_csv_declared(spark, str(no_lender), schema)


def test_jobs_report_order_and_overflow(spark):
    rows = [("A", 5), ("A", None), ("B", 5), (None, 7), ("C", None), ("Austin", 2147483647), ("Austin", 2147483647),
            ("AUSTIN", 1)]
    loans = spark.createDataFrame(rows, "City string, JobsRetained int")
    report = P.jobs_per_city(loans)
    ordered = [tuple(r) for r in P.top_of_report(report, "city", 100).collect()]
    assert ordered == [(4294967294, "Austin"), (7, None), (5, "A"), (5, "B"), (1, "AUSTIN"), (None, "C")]
    assert dict(report.dtypes)["jobsretained"] == "bigint"


def test_top_ten_breaks_ties_by_name(spark):
    loans = spark.createDataFrame([(f"City{i:02d}", 3) for i in reversed(range(12))], "City string, JobsRetained int")
    top = [r["city"] for r in P.top_of_report(P.jobs_per_city(loans), "city").collect()]
    assert top == [f"City{i:02d}" for i in range(10)]


def test_average_skips_missing_amounts(spark):
    small = small_df(spark, [
        {"LoanAmount": "100", "City": "Austin", "Lender": "L"},
        {"LoanAmount": "200", "City": "Austin", "Lender": "L"},
        {"LoanAmount": "n/a", "City": "Austin", "Lender": "L"},
        {"LoanAmount": None, "City": None, "Lender": "L"},
    ])
    got = {(r["Lender"], r["City"]): r["Average_Loan_Amount"] for r in P.avg_loan_by_lender_city(small).collect()}
    assert got == {("L", "Austin"): 150.0, ("L", None): None}


def test_empty_extracts_count_zero(spark):
    small = small_df(spark, [])
    large = large_df(spark, [])
    got = {r["stage"]: r["RecordCount"] for r in P.load_counts(small, large).collect()}
    assert got == {"small_feed": 0, "large_feed_in_state": 0, "loan_data": 0}
    assert P.jobs_per_city(P.loan_data(small, large)).count() == 0


def test_quarantine_reasons_in_order(spark):
    small = small_df(spark, [
        {"LoanAmount": "$1.00", "JobsRetained": "3.0", "DateApproved": "13/45/2025", "City": None, "State": "TX",
         "Lender": "L"},
        {"LoanAmount": "5", "JobsRetained": "3", "DateApproved": "5/1/2025", "City": "A", "State": "TX", "Lender": "L"},
    ])
    large = large_df(spark, [{"LoanRange": "zz", "State": "TX", "City": "A", "Lender": "L"}])
    clean, bad = P.split_bad_rows(P.validated_candidates(small, large))
    got = sorted((r["feed"], tuple(r["reasons"])) for r in bad.collect())
    assert got == [("large", ("amount",)), ("small", ("amount", "jobs", "date", "missing"))]
    assert clean.count() == 1 and clean.columns == P.LOAN_COLUMNS


def test_inferred_types(spark):
    large = large_df(spark, [
        {"LoanRange": "a $5-10 million", "Zip": "01234", "JobsRetained": "3", "DateApproved": "5/1/2025"},
        {"LoanRange": "b $2-5 million", "Zip": "75201-4411", "JobsRetained": "4", "DateApproved": "2025-05-02"},
    ])
    types = dict(P.infer_column_types(large).dtypes)
    assert types["JobsRetained"] == "int" and types["Zip"] == "string" and types["DateApproved"] == "date"
    assert types["LoanRange"] == "string" and types["City"] == "string"


def test_rollup_levels_add_up(spark):
    large = large_df(spark, [
        {"State": "tx", "City": "A", "JobsRetained": "1"},
        {"State": "TX", "City": "A", "JobsRetained": "2"},
        {"State": "TX", "City": None, "JobsRetained": None},
        {"State": None, "City": "B", "JobsRetained": "4"},
    ])
    rows = {(r["level"], r["state"], r["city"]): (r["loans"], r["jobs"]) for r in P.jobs_rollup_state_city(large).collect()}
    assert rows[(0, "TX", "A")] == (2, 3)
    assert rows[(0, "TX", None)] == (1, None)
    assert rows[(1, "TX", None)] == (3, 3)
    assert rows[(1, None, None)] == (1, 4)
    assert rows[(2, None, None)] == (4, 7)
    assert sum(v[0] for k, v in rows.items() if k[0] == 0) == 4


def test_band_pivot_counts_every_row(spark):
    large = large_df(spark, [
        {"LoanRange": "q $5-10 million", "State": "TX"},
        {"LoanRange": "e $150,000-350,000", "State": "tx"},
        {"LoanRange": "150000", "State": "TX"},
        {"LoanRange": None, "State": "TX"},
    ])
    row = P.band_counts_per_state(large).where(F.col("state") == "TX").first()
    assert (row["band_a"], row["band_e"], row["other"]) == (1, 1, 2)


def test_inferred_csv_for_exploration(spark, tmp_path):
    from quarry.sources.files import scan_csv_inferred

    path = tmp_path / "large.csv"
    path.write_text("LoanRange,Zip,JobsRetained\na $5-10 million,01234,3\nb $2-5 million,75201,n/a\n")
    types = dict(scan_csv_inferred(spark, str(path)).dtypes)
    assert types["Zip"] == "int" and types["JobsRetained"] == "string"
