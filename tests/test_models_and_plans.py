"""Learned estimates on held-out data, and the physical plans of the core jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.jobs import loan_jobs, weblog_jobs
from quarry.plans import loans as P
from quarry.plans import weblogs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_imputed_amounts_stay_in_their_band(spark, data_dir):
    out = loan_jobs.impute_banded_loan_amount(spark, data_dir("odd"))
    assert out.count() == loan_jobs.large_loans(spark, data_dir("odd")).count()
    outside = out.where(
        F.col("band_low").isNotNull()
        & ((F.col("imputed_amount") < F.col("band_low")) | (F.col("imputed_amount") > F.col("band_high")))
    )
    assert outside.count() == 0
    numbers = out.where(F.col("band_low").isNull() & F.col("LoanAmount").isNotNull())
    assert numbers.where(F.col("imputed_amount") != F.col("LoanAmount")).count() == 0
    assert out.where((F.col("method") == "midpoint") & (F.col("imputed_amount") != F.col("LoanAmount"))).count() == 0


def test_imputed_amounts_follow_jobs_within_a_band(spark, data_dir):
    from pyspark.sql import Window

    out = loan_jobs.impute_banded_loan_amount(spark, data_dir("sf0.01")).where("method = 'rank'")
    rows = out.select("LoanRange", "BusinessType", "NAICSCode", "JobsRetained", "imputed_amount").collect()
    assert rows
    spread = out.groupBy("LoanRange").agg(F.countDistinct("imputed_amount").alias("n")).collect()
    assert all(r["n"] > 1 for r in spread if r["LoanRange"] and out.where(F.col("LoanRange") == r["LoanRange"]).count() > 20)
    same_rate = out.withColumn("key", F.concat_ws("|", "LoanRange", "BusinessType", F.substring("NAICSCode", 1, 2)))
    w = Window.partitionBy("key").orderBy("JobsRetained")
    inversions = same_rate.withColumn("prev", F.lag("imputed_amount").over(w)).where(F.col("prev") > F.col("imputed_amount") + 1e-6)
    assert inversions.count() == 0


def test_behavior_clusters_cover_every_client(spark, data_dir):
    folder = data_dir("sf0.01")
    clusters = weblog_jobs.client_behavior_clusters(spark, folder)
    ips = weblogs.annotated_lines(weblog_jobs.access_log(spark, folder)).where("ip != ''").select("ip").distinct()
    assert clusters.count() == ips.count()
    names = {r["behavior"] for r in clusters.select("behavior").distinct().collect()}
    assert "crawler" in names and names <= {"crawler", "shopper", "browser"}
    crawler = clusters.where("behavior = 'crawler'").agg(F.max("lines")).first()[0]
    assert crawler == clusters.agg(F.max("lines")).first()[0]


def test_tokenize_plan_is_one_jvm_stage(spark, data_dir):
    plan = plan_text(weblogs.tokenize(weblog_jobs.access_log(spark, data_dir("sf0.01"))))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_loaders_do_not_shuffle_and_push_the_state_filter(spark, data_dir):
    folder = data_dir("sf0.01")
    loans = P.loan_data(loan_jobs.small_loans(spark, folder), loan_jobs.large_loans(spark, folder))
    plan = plan_text(loans)
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(State), EqualTo(State,TX)]" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    folder = data_dir("sf0.01")
    report = P.jobs_per_city(P.loan_data(loan_jobs.small_loans(spark, folder), loan_jobs.large_loans(spark, folder)))
    plan = plan_text(report)
    assert "ReadSchema: struct<City:string,JobsRetained:string>" in plan
    assert "ReadSchema: struct<City:string,State:string,JobsRetained:string>" in plan


def test_reports_aggregate_before_the_shuffle(spark, data_dir):
    log = weblog_jobs.access_log(spark, data_dir("sf0.01"))
    plan = plan_text(weblogs.product_hit_counts(log))
    assert plan.count("HashAggregate") >= 2


def test_text_udfs_run_on_distinct_values_only(spark, data_dir):
    log = weblog_jobs.access_log(spark, data_dir("sf0.01"))
    plan = plan_text(weblogs.search_term_counts(log))
    assert plan.count("ArrowEvalPython") == 1
    python_line = next(line for line in plan.split("\n") if "ArrowEvalPython" in line)
    assert "regexp_extract" not in python_line
    plan = plan_text(loan_jobs.jobs_per_city_normalized(spark, data_dir("sf0.01")))
    assert plan.count("ArrowEvalPython") == 1


def test_top_n_per_group_limits_before_the_shuffle(spark, data_dir):
    plan = plan_text(weblog_jobs.top_products_per_day(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
