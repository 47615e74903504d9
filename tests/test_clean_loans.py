"""Repaired loan rows, borrower groups, exact quartiles, and loads from text and CSV files."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.jobs import loan_jobs, weblog_jobs
from quarry.operators.graph import connected_components
from quarry.operators.quantiles import exact_quantiles
from quarry.plans import clean_loans as C
from quarry.plans.loans import RAW_LARGE_COLUMNS, RAW_SMALL_COLUMNS
from quarry.sources import MissingColumnsError, read_table
from tests.compare import as_bag, diff


def frame(spark, columns, *rows):
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))


def test_values_are_repaired(spark):
    # Made-up rows with the kinds of faults that the extracts have.
    small = frame(
        spark, RAW_SMALL_COLUMNS,
        {"LoanAmount": "$12,345.00", "City": " Café  town ", "State": " tx", "Zip": "501", "NAICSCode": "541110",
         "NonProfit": "Y", "JobsRetained": " 1,234.0", "DateApproved": "5/1/2025", "Lender": "Bank,N.A."},
        {},
    )
    large = frame(
        spark, RAW_LARGE_COLUMNS,
        {"LoanRange": " A $1-2 million ", "BusinessName": "Acme  co", "Zip": "75201-4411", "JobsRetained": "n/a"},
        {"LoanRange": "$2-5 million"},
        {"LoanRange": "unknown"},
    )
    rows = C.clean_loans(small, large).collect()
    first = rows[0]
    assert (first["amount"], first["city"], first["state"], first["zip5"]) == (12345.0, "CAFÉ TOWN", "TX", "00501")
    assert (first["sector"], first["nonprofit"], first["jobs"], first["lender"]) == ("54", True, 1234, "BANK, N.A.")
    assert str(first["approval_date"]) == "2025-05-01"
    assert [v for k, v in rows[1].asDict().items() if k not in ("feed", "nonprofit")] == [None] * 11
    assert [r["amount"] for r in rows[2:]] == [1500000.0, 3500000.0, None]
    assert (rows[2]["business_name"], rows[2]["zip5"], rows[2]["jobs"]) == ("ACME CO", "75201", None)


def test_spelling_keys_agree(spark, data_dir):
    from quarry.functions.text import city_key, spelling_key

    for name in ("sf0.001", "odd"):
        raw = read_table(spark, data_dir(name), "large_loans")
        for column in ("City", "BusinessName", "Lender"):
            both = raw.select(city_key(column).alias("a"), spelling_key(column).alias("b"))
            assert both.where("NOT a <=> b").count() == 0


def test_exact_quartiles(spark):
    rng = random.Random(1)
    values = {k: [round(rng.lognormvariate(8, 2), 1) + 1 for _ in range(n)] for k, n in (("a", 500), ("b", 7), ("c", 1))}
    values["a"] += [values["a"][0]] * 300
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v double")
    got = {r["k"]: (r["q1"], r["q3"]) for r in exact_quantiles(df, "k", "v", {"q1": 0.25, "q3": 0.75}).collect()}

    def smallest(vs, share):
        return next(v for v in sorted(vs) if sum(x <= v for x in vs) >= share * len(vs))

    assert got == {k: (smallest(vs, 0.25), smallest(vs, 0.75)) for k, vs in values.items()}


def components(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_connected_components(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(140)] + [(i, i + 1) for i in range(1000, 1040)]
    edges += [(2000, i) for i in range(2001, 2100)]
    edges = [(a, b) for a, b in edges if a != b]
    got = connected_components(spark.createDataFrame(edges, "src long, dst long"))
    assert {r["node"]: r["component"] for r in got.collect()} == components(edges)
    assert got.count() == len(components(edges))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_borrower_groups(spark, data_dir, name):
    folder = data_dir(name)
    rows = C.clean_large(read_table(spark, folder, "large_loans")).dropna(
        subset=["business_name", "address", "city", "state"]
    ).collect()
    edges = [((r["state"], "", r["business_name"]), (r["state"], r["city"] + "\0", r["address"])) for r in rows]
    group = components(edges)
    want = {}
    for r, (key, _) in zip(rows, edges, strict=True):
        want.setdefault(group[key], []).append(r)
    expected = Counter(
        (
            g[0]["state"],
            min(r["business_name"] for r in g),
            len({r["business_name"] for r in g}),
            len({(r["address"], r["city"]) for r in g}),
            len(g),
            sum(r["jobs"] for r in g if r["jobs"] is not None) if any(r["jobs"] is not None for r in g) else None,
        )
        for g in want.values()
    )
    got = loan_jobs.borrower_groups(spark, folder).drop("amount_total").collect()
    assert Counter(map(tuple, got)) == expected


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_loans_out_of_line(spark, data_dir, name):
    folder = data_dir(name)
    rows = [
        (r["sector"], r["amount"] / r["jobs"])
        for r in C.clean_small(read_table(spark, folder, "small_loans")).where("amount > 0 AND jobs > 0").collect()
        if r["sector"] is not None
    ]
    want = Counter()
    for sector in {s for s, _ in rows}:
        values = sorted(v for s, v in rows if s == sector)
        q1, q3 = (values[-(-len(values) * k // 4) - 1] for k in (1, 3))
        want.update((sector, v) for v in values if v > q3 + 3 * (q3 - q1))
    got = Counter((r["sector"], r["amount_per_job"]) for r in loan_jobs.loans_out_of_line(spark, folder).collect())
    assert got == want


def test_log_text_and_csv_files_load_like_tables(spark, data_dir, tmp_path):
    folder = data_dir("sf0.001")
    log = read_table(spark, folder, "access_log")
    log.select("value").write.text(f"{tmp_path}/log")
    got = as_bag(weblog_jobs.load_log_text(spark, f"{tmp_path}/log", "text_load").collect())
    want = as_bag(weblog_jobs.tokenize_access_logs(spark, folder, "table_load").collect())
    assert got == want, diff(want, got)

    for name in ("small_loans", "large_loans"):
        read_table(spark, folder, name).write.csv(
            f"{tmp_path}/{name}", header=True, escape='"', emptyValue="",
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        )
    loaded = loan_jobs.load_loans_csv(spark, f"{tmp_path}/small_loans", f"{tmp_path}/large_loans", "csv_load")
    tables = loan_jobs._loan_data(spark, folder)
    got, want = as_bag(loaded.collect()), as_bag(tables.collect())
    assert got == want, diff(want, got)
    with pytest.raises(MissingColumnsError, match="LoanRange"):
        loan_jobs.load_loans_csv(spark, f"{tmp_path}/small_loans", f"{tmp_path}/small_loans", "csv_load")


def test_daily_figures_from_the_parsed_log_read_one_day(spark, data_dir):
    folder = data_dir("sf0.01")
    stored = weblog_jobs.parsed_access_log(spark, folder, "parsed_load")
    assert stored.count() == read_table(spark, folder, "access_log").count()
    daily = stored.where("ip <> '' AND event_day IS NOT NULL").groupBy("event_day").agg(
        F.expr("count(*)"), F.expr("count_if(product <> '')"), F.expr("count(DISTINCT ip)")
    )
    want = as_bag(weblog_jobs.daily_unique_clients(spark, folder).collect())
    assert as_bag(daily.collect()) == want
    one = stored.where("event_day = DATE'2026-03-05'").select("ip")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_day" in plan


def test_only_loans_out_of_line_have_their_texts_cleaned(spark, data_dir):
    found = loan_jobs.loans_out_of_line(spark, data_dir("sf0.001"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # A plan is printed from its last step to its first.
    assert 0 <= plan.index("ArrowEvalPython") < plan.index("Join")
    assert "ArrowEvalPython" not in plan[plan.index("Join"):]
