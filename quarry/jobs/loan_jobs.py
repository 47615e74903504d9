"""Runnable loan jobs: each takes a session and the folder holding both loan extracts.

Stored tables go to the database ``loans`` unless told otherwise.  Loaders
check every required column before they write anything, and log the row
counts they verify.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ranking import sort_desc
from quarry.operators.sampling import weighted_sample
from quarry.plans import clean_loans as C
from quarry.plans import lenders, models
from quarry.plans import loans as P
from quarry.sources.files import read_table, require_columns, scan_csv_declared, scan_csv_inferred
from quarry.sources.tables import (
    append_table,
    ensure_database,
    overwrite_table,
    qualified,
    replace_table,
    table_count,
)

log = logging.getLogger(__name__)

DATABASE = "loans"


def small_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw small-loan extract of ``data_dir``."""
    return read_table(spark, data_dir, "small_loans")


def large_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw national large-loan extract of ``data_dir``."""
    return read_table(spark, data_dir, "large_loans")


def _loan_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.loan_data(small_loans(spark, data_dir), large_loans(spark, data_dir))


def load_small_loans(spark: SparkSession, data_dir: str, database: str = DATABASE) -> DataFrame:
    """Overwrite ``<database>.loan_data`` with the conformed small extract; return the table."""
    rows = P.conform_small(small_loans(spark, data_dir))
    name = qualified(database, "loan_data")
    ensure_database(spark, database)
    overwrite_table(rows, name)
    table_count(spark, name)
    return spark.table(name)


def load_large_loans(spark: SparkSession, data_dir: str, database: str = DATABASE, state: str = P.DEFAULT_STATE) -> DataFrame:
    """Append the conformed in-state large loans to ``<database>.loan_data``; return those rows.

    Appending again adds the rows again; the refresh job rebuilds the table
    in one write instead.
    """
    rows = P.conform_large(large_loans(spark, data_dir), state)
    name = qualified(database, "loan_data")
    ensure_database(spark, database)
    append_table(rows, name)
    table_count(spark, name)
    return rows


def load_loans_csv(spark: SparkSession, small_path: str, large_path: str, database: str = DATABASE) -> DataFrame:
    """Rebuild ``<database>.loan_data`` from both extracts kept as headed CSV files; return the table.

    Either path names a file or a folder of files.  Fails before anything is written,
    naming each required column that a file lacks.
    """
    small, large = (
        scan_csv_declared(spark, path, [(name, "string") for name in names])
        for path, names in ((small_path, P.SMALL_REQUIRED), (large_path, P.LARGE_REQUIRED))
    )
    rows = P.loan_data(small, large)
    name = qualified(database, "loan_data")
    ensure_database(spark, database)
    overwrite_table(rows, name)
    log.info("small extract: %d rows, large extract: %d rows", small.count(), large.count())
    table_count(spark, name)
    return spark.table(name)


def explore_loans_csv(spark: SparkSession, path: str) -> DataFrame:
    """A loan extract kept as headed CSV, with column types inferred from its values, for a first look at a new delivery."""
    return scan_csv_inferred(spark, path)


def clean_loans(spark: SparkSession, data_dir: str, database: str = DATABASE) -> DataFrame:
    """Store both extracts, typed and in uniform spelling, as ``<database>.clean_loans``; return the table."""
    name = qualified(database, "clean_loans")
    ensure_database(spark, database)
    overwrite_table(C.clean_loans(small_loans(spark, data_dir), large_loans(spark, data_dir)), name)
    table_count(spark, name)
    return spark.table(name)


def loan_sample(spark: SparkSession, data_dir: str, size: int = 1000, seed: int = 1) -> DataFrame:
    """``size`` cleaned loans of both extracts, large amounts likelier, with weights that give unbiased totals."""
    loans = C.clean_loans(small_loans(spark, data_dir), large_loans(spark, data_dir))
    # NaN and infinity both lie above the largest finite amount.
    return weighted_sample(loans.where("amount > 0 AND amount < double('Infinity')"), "amount", size, seed)


def loans_out_of_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small loans with far more dollars per retained job than is usual in their sector."""
    return C.loans_out_of_line(small_loans(spark, data_dir))


def borrower_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large loans to the same borrower or to businesses connected by name or address."""
    return C.borrower_groups(large_loans(spark, data_dir))


def lender_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a lender's name in either extract, with the institution it means and that one's loans in all."""
    names = small_loans(spark, data_dir).select("Lender").union(large_loans(spark, data_dir).select("Lender"))
    return lenders.lender_identities(names.toDF("lender"))


def audit_band_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-state band labels that failed to convert, with row counts."""
    return P.audit_band_conversion(large_loans(spark, data_dir))


def large_loans_not_top_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-state large loans converted to an amount other than the top band's."""
    return P.not_top_band(large_loans(spark, data_dir))


def band_label_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every band label, its amount and its row count."""
    return P.band_label_amounts(large_loans(spark, data_dir))


def _build_report(spark: SparkSession, report: DataFrame, database: str, table: str, key: str) -> DataFrame:
    name = qualified(database, table)
    ensure_database(spark, database)
    replace_table(report, name)
    table_count(spark, name)
    return sort_desc(spark.table(name), "jobsretained", key)


def build_jobs_per_city_report(spark: SparkSession, data_dir: str, database: str = DATABASE) -> DataFrame:
    """Replace ``Jobs_Per_City_Report`` from both extracts; return it in report order."""
    return _build_report(spark, P.jobs_per_city(_loan_data(spark, data_dir)), database, "Jobs_Per_City_Report", "city")


def build_jobs_per_business_type_report(spark: SparkSession, data_dir: str, database: str = DATABASE) -> DataFrame:
    """Replace ``Jobs_Per_Company_Type_Report`` from both extracts; return it in report order."""
    report = P.jobs_per_business_type(_loan_data(spark, data_dir))
    return _build_report(spark, report, database, "Jobs_Per_Company_Type_Report", "businesstype")


def top_cities_by_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cities that retained the most jobs."""
    return P.top_of_report(P.jobs_per_city(_loan_data(spark, data_dir)), "city")


def top_business_types_by_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten business types that retained the most jobs."""
    return P.top_of_report(P.jobs_per_business_type(_loan_data(spark, data_dir)), "businesstype")


def avg_loan_by_lender_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean small-loan amount per lender and city."""
    return P.avg_loan_by_lender_city(small_loans(spark, data_dir))


def refresh_loan_reports(spark: SparkSession, data_dir: str, database: str = DATABASE) -> DataFrame:
    """Rebuild ``loan_data`` from both extracts in one write, then both reports; return row counts.

    Both extracts are checked for their columns before anything is written,
    and every table is replaced, so a rerun (or a run after a failed one)
    leaves the same three tables.
    """
    small, large = small_loans(spark, data_dir), large_loans(spark, data_dir)
    require_columns(small, P.SMALL_REQUIRED, "small-loan extract")
    require_columns(large, P.LARGE_REQUIRED, "large-loan extract")
    ensure_database(spark, database)
    loan_name = qualified(database, "loan_data")
    overwrite_table(P.loan_data(small, large), loan_name)
    stored = spark.table(loan_name)
    city = qualified(database, "Jobs_Per_City_Report")
    btype = qualified(database, "Jobs_Per_Company_Type_Report")
    replace_table(P.jobs_per_city(stored), city)
    replace_table(P.jobs_per_business_type(stored), btype)
    counts = [("loan_data", table_count(spark, loan_name)), ("Jobs_Per_City_Report", table_count(spark, city)),
              ("Jobs_Per_Company_Type_Report", table_count(spark, btype))]
    return spark.createDataFrame(counts, "table_name string, RecordCount bigint")


def loan_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read from the small feed, in-state large rows and their union."""
    return P.load_counts(small_loans(spark, data_dir), large_loans(spark, data_dir))


def preview_loan_data(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """A handful of ``loan_data`` rows for a quick look."""
    return _loan_data(spark, data_dir).limit(n)


def small_large_share_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs through small and large loans per city, and the large share."""
    return P.small_large_share_per_city(small_loans(spark, data_dir), large_loans(spark, data_dir))


def duplicate_loan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small-extract rows delivered more than once, with copy counts."""
    return P.duplicate_rows(small_loans(spark, data_dir))


def quarantine_bad_loan_rows(spark: SparkSession, data_dir: str, database: str = DATABASE) -> DataFrame:
    """Load clean rows into ``loan_data``, set rows with unusable values aside in ``loan_quarantine``.

    Logs the count per reason and returns the quarantined rows.
    """
    candidates = P.validated_candidates(small_loans(spark, data_dir), large_loans(spark, data_dir))
    clean, bad = P.split_bad_rows(candidates)
    ensure_database(spark, database)
    overwrite_table(clean, qualified(database, "loan_data"))
    quarantine = qualified(database, "loan_quarantine")
    overwrite_table(bad, quarantine)
    stored = spark.table(quarantine)
    for row in stored.select(F.explode("reasons").alias("reason")).groupBy("reason").count().collect():
        log.info("quarantined for %s: %d", row["reason"], row["count"])
    return stored


def large_loan_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large-extract rows delivered more than once, with copy counts."""
    return P.duplicate_rows(large_loans(spark, data_dir), P.RAW_LARGE_COLUMNS)


def amount_per_job_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small-loan dollars per retained job by industry sector."""
    return P.amount_per_job_by_sector(small_loans(spark, data_dir))


def nonprofit_share_by_business_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-profit share per business type."""
    return P.nonprofit_share_by_business_type(_loan_data(spark, data_dir))


def amount_per_job_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan dollars per retained job per city."""
    return P.amount_per_job_by_city(_loan_data(spark, data_dir))


def lender_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, jobs and dollars per lender."""
    return P.lender_totals(_loan_data(spark, data_dir))


def daily_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans and jobs per approval day, with a running loan total."""
    return P.daily_approvals(_loan_data(spark, data_dir))


def jobs_per_zip3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans and jobs per three-digit postal area."""
    return P.jobs_per_zip3(_loan_data(spark, data_dir))


def jobs_per_city_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs per city after reconciling spelling variants."""
    return P.jobs_per_city_normalized(_loan_data(spark, data_dir))


def approx_loan_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount quantiles per business type."""
    return P.approx_loan_amount_quantiles(_loan_data(spark, data_dir))


def loans_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, jobs and banded dollars per state of the national extract."""
    return P.loans_per_state(large_loans(spark, data_dir))


def band_counts_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large loans per amount band and state."""
    return P.band_counts_per_state(large_loans(spark, data_dir))


def jobs_rollup_state_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large-loan jobs by state and city with subtotals and a grand total."""
    return P.jobs_rollup_state_city(large_loans(spark, data_dir))


def lender_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lender's share of large loans per state."""
    return P.lender_share_by_state(large_loans(spark, data_dir))


def approx_distinct_lenders_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans and estimated distinct lenders per state."""
    return P.approx_distinct_lenders_per_state(large_loans(spark, data_dir))


def weekly_approvals_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly large-loan approvals per state."""
    return P.weekly_approvals_by_state(large_loans(spark, data_dir))


def loans_per_naics_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans and jobs per industry sector in each extract."""
    return P.loans_per_naics_sector(small_loans(spark, data_dir), large_loans(spark, data_dir))


def small_loan_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small loans per ten-thousand-dollar bucket."""
    return P.small_loan_amount_histogram(small_loans(spark, data_dir))


def top_lenders_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three lenders with most small loans in each city."""
    return P.top_lenders_per_city(small_loans(spark, data_dir))


def lender_city_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: small loans, lenders, the top lender's share and the Herfindahl index."""
    return P.lender_city_concentration(small_loans(spark, data_dir))


def lender_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenders active in both extracts with their counts."""
    return P.lender_feed_overlap(small_loans(spark, data_dir), large_loans(spark, data_dir))


def infer_large_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national extract with column types inferred from its values."""
    return P.infer_column_types(large_loans(spark, data_dir))


def predict_jobs_retained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted jobs retained for loaded loans lacking a value."""
    return models.predict_jobs_retained(small_loans(spark, data_dir), large_loans(spark, data_dir))


def impute_banded_loan_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-band exact-amount estimates for the large loans."""
    return models.impute_banded_loan_amount(small_loans(spark, data_dir), large_loans(spark, data_dir))
