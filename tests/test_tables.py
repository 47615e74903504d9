"""Stored tables: overwrite, append, replace, refresh and the partitioned export."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from quarry.jobs import loan_jobs, weblog_jobs
from quarry.sources.files import MissingColumnsError


def fresh_db(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def test_overwrite_twice_changes_nothing_append_twice_doubles(spark, data_dir):
    folder, db = data_dir("sf0.001"), fresh_db("loans")
    first = loan_jobs.load_small_loans(spark, folder, db).count()
    assert loan_jobs.load_small_loans(spark, folder, db).count() == first
    in_state = loan_jobs.load_large_loans(spark, folder, db).count()
    assert spark.table(f"{db}.loan_data").count() == first + in_state
    loan_jobs.load_large_loans(spark, folder, db)
    assert spark.table(f"{db}.loan_data").count() == first + 2 * in_state


def test_refresh_twice_gives_the_same_tables(spark, data_dir):
    folder, db = data_dir("sf0.001"), fresh_db("loans")
    first = {r["table_name"]: r["RecordCount"] for r in loan_jobs.refresh_loan_reports(spark, folder, db).collect()}
    city = sorted(spark.table(f"{db}.Jobs_Per_City_Report").collect(), key=str)
    second = {r["table_name"]: r["RecordCount"] for r in loan_jobs.refresh_loan_reports(spark, folder, db).collect()}
    assert first == second
    assert sorted(spark.table(f"{db}.Jobs_Per_City_Report").collect(), key=str) == city
    loans = spark.table(f"{db}.loan_data")
    total = loans.agg(F.sum("JobsRetained")).first()[0]
    assert spark.table(f"{db}.Jobs_Per_City_Report").agg(F.sum("jobsretained")).first()[0] == total
    assert spark.table(f"{db}.Jobs_Per_Company_Type_Report").agg(F.sum("jobsretained")).first()[0] == total
    counts = {r["stage"]: r["RecordCount"] for r in loan_jobs.loan_load_counts(spark, folder).collect()}
    assert counts["loan_data"] == first["loan_data"] == counts["small_feed"] + counts["large_feed_in_state"]


def test_report_replaces_a_table_of_another_schema(spark, data_dir):
    folder, db = data_dir("sf0.001"), fresh_db("loans")
    spark.sql(f"CREATE DATABASE {db}")
    spark.sql(f"CREATE TABLE {db}.Jobs_Per_City_Report (x INT, y STRING, z DOUBLE) USING json")
    report = loan_jobs.build_jobs_per_city_report(spark, folder, db)
    assert report.columns == ["jobsretained", "city"]
    detail = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {db}.Jobs_Per_City_Report").collect()}
    assert detail["Provider"] == "parquet"
    rows = report.collect()
    values = [r["jobsretained"] for r in rows]
    non_null = [v for v in values if v is not None]
    assert non_null == sorted(non_null, reverse=True) and values[: len(non_null)] == non_null


def test_refresh_checks_columns_before_writing(spark, tmp_path, data_dir):
    folder = data_dir("sf0.001")
    broken = tmp_path / "broken"
    spark.read.parquet(f"{folder}/small_loans.parquet").write.parquet(str(broken / "small_loans.parquet"))
    spark.read.parquet(f"{folder}/large_loans.parquet").drop("Lender").write.parquet(str(broken / "large_loans.parquet"))
    db = fresh_db("loans")
    with pytest.raises(MissingColumnsError, match="Lender"):
        loan_jobs.refresh_loan_reports(spark, str(broken), db)
    assert not spark.catalog.tableExists(f"{db}.loan_data")


def test_export_replaces_only_days_present(spark, data_dir, tmp_path):
    folder = data_dir("sf0.01")
    out = str(tmp_path / "hits")
    full = weblog_jobs.export_hits_by_day(spark, folder, out).count()
    log = weblog_jobs.access_log(spark, folder)
    from quarry.plans import weblogs
    from quarry.sources.tables import write_partitioned

    hits = weblogs.hits_by_day(log)
    one_day = hits.where(F.col("event_day") == F.lit("2026-03-05").cast("date"))
    write_partitioned(one_day.limit(3), out, "event_day")
    after = spark.read.parquet(out)
    expected = full - one_day.count() + 3
    assert after.count() == expected
    assert after.where(F.col("event_day") == F.lit("2026-03-05").cast("date")).count() == 3
    assert after.select("event_day").distinct().count() == hits.select("event_day").distinct().count()


def test_quarantine_splits_every_line(spark, data_dir):
    folder, db = data_dir("odd"), fresh_db("retail")
    bad = weblog_jobs.quarantine_malformed_log_lines(spark, folder, db).count()
    clean = spark.table(f"{db}.access_log_clean").count()
    assert bad + clean == weblog_jobs.access_log(spark, folder).count()


def test_tokenize_table_count(spark, data_dir):
    folder, db = data_dir("sf0.001"), fresh_db("retail")
    stored = weblog_jobs.tokenize_access_logs(spark, folder, db)
    assert stored.columns == ["product", "ip", "date", "url"]
    assert stored.count() == weblog_jobs.access_log_record_count(spark, folder).first()["RecordCount"]


def test_command_line_runs_a_job(spark, data_dir, tmp_path):
    from quarry import cli

    assert {"tokenize_access_logs", "refresh_loan_reports", "top_cities_by_jobs"} <= set(cli.available_jobs())
    out = tmp_path / "top"
    assert cli.main(["top_cities_by_jobs", data_dir("sf0.001"), "--output", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == 10


def test_every_job_runs_on_empty_tables(spark, data_dir, tmp_path):
    from quarry import cli

    empty = tmp_path / "empty"
    for table in ("access_log", "small_loans", "large_loans"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").limit(0).write.parquet(
            str(empty / f"{table}.parquet")
        )
    # Jobs that load files get an empty log and extracts that hold a header only.
    files = {"load_log_text": [tmp_path / "log.txt"], "load_loans_csv": [tmp_path / "small.csv", tmp_path / "large.csv"]}
    files["explore_loans_csv"] = [tmp_path / "small.csv"]
    files["load_log_text"][0].write_text("")
    for path, table in zip(files["load_loans_csv"], ("small_loans", "large_loans"), strict=True):
        path.write_text(",".join(spark.read.parquet(str(empty / f"{table}.parquet")).columns) + "\n")
    counts = {}
    for name, job in sorted(cli.available_jobs().items()):
        rows = job(spark, *map(str, files.get(name, [empty]))).collect()
        counts[name] = rows
    assert counts["access_log_record_count"][0]["RecordCount"] == 0
    assert {r["stage"]: r["RecordCount"] for r in counts["loan_load_counts"]} == {
        "small_feed": 0, "large_feed_in_state": 0, "loan_data": 0}
    assert {r["table_name"]: r["RecordCount"] for r in counts["refresh_loan_reports"]} == {
        "loan_data": 0, "Jobs_Per_City_Report": 0, "Jobs_Per_Company_Type_Report": 0}
    assert counts["load_log_text"] == [] and counts["load_loans_csv"] == []
    assert counts["top_cities_by_jobs"] == [] and counts["page_link_rank"] == []


def test_second_export_returns_its_own_rows_and_keeps_other_days(spark, data_dir, tmp_path):
    out = str(tmp_path / "hits")
    first = weblog_jobs.export_hits_by_day(spark, data_dir("sf0.001"), out).count()
    small = tmp_path / "small"
    log = spark.read.parquet(f"{data_dir('sf0.001')}/access_log.parquet").where("value LIKE '%[05/Mar/2026:12:%'")
    log.write.parquet(f"{small}/access_log.parquet")
    again = weblog_jobs.export_hits_by_day(spark, str(small), out)
    hits = weblog_jobs.tokenize_access_logs(spark, str(small)).count()
    assert 0 < again.count() == hits < first
    assert spark.read.parquet(out).select("event_day").distinct().count() > 3


def test_csv_folder_with_other_column_orders_loads_by_name(spark, tmp_path):
    small, large = tmp_path / "small", tmp_path / "large"
    small.mkdir(), large.mkdir()
    header = ["LoanAmount", "City", "State", "Zip", "BusinessType", "NonProfit", "JobsRetained", "DateApproved", "Lender"]
    row = ["100.5", "Austin", "TX", "01234", "LLC", "Y", "7", "05/01/2025", "A Bank"]
    (small / "a.csv").write_text(",".join(header) + "\n" + ",".join(row) + "\n")
    (small / "b.csv").write_text(",".join(reversed([*header, "Extra"])) + "\n" + ",".join(reversed([*row, "x"])) + "\n")
    (small / "c.csv").write_text("")
    (large / "a.csv").write_text(",".join(["LoanRange", *header[1:]]) + "\n" + ",".join(["b $2-5 million", *row[1:]]) + "\n")
    loaded = loan_jobs.load_loans_csv(spark, str(small), str(large), "by_name")
    want = (100.5, *row[1:6], 7, *row[7:])
    assert sorted(map(tuple, loaded.collect())) == [want, want, (3_500_000.0, *want[1:])]

    (small / "d.csv").write_text(",".join(header[:-2]) + "\n" + ",".join(row[:-2]) + "\n")
    with pytest.raises(MissingColumnsError, match="d.csv lacks required column.*DateApproved, Lender"):
        loan_jobs.load_loans_csv(spark, str(small), str(large), "by_name")
    assert spark.table("by_name.loan_data").count() == 3


def test_csv_types_are_inferred(spark, tmp_path):
    (tmp_path / "new.csv").write_text("Zip,City\n01234,Austin\n")
    assert loan_jobs.explore_loans_csv(spark, str(tmp_path / "new.csv")).dtypes == [("Zip", "int"), ("City", "string")]


def test_preview_shows_rows_of_loan_data(spark, data_dir):
    folder, db = data_dir("sf0.001"), fresh_db("preview")
    loan_jobs.refresh_loan_reports(spark, folder, db)
    rows = loan_jobs.preview_loan_data(spark, folder, 15)
    assert rows.count() == 15
    assert rows.exceptAll(spark.table(f"{db}.loan_data")).count() == 0
