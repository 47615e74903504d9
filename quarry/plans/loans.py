"""Loan extracts: conform both feeds to one schema, audit the band conversion, report.

The small extract carries exact amounts for one state; the large, national
extract carries amount bands.  ``conform_small`` and ``conform_large`` bring
each to the nine ``loan_data`` columns; their bag union is ``loan_data``.
All conversions are explicit (``quarry.functions.loans``), columns are bound
by name, and a missing column fails before anything is written.  Loading is
a narrow, shuffle-free projection; reports shuffle only partial aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import loans as L
from quarry.operators.aggregate import avg_by_keys, count_if, ratio, sum_by_key, sum_or_zero
from quarry.operators.ranking import top_k
from quarry.operators.sketches import approx_quantiles, distinct_estimate
from quarry.sources.files import require_columns

# Columns of loan_data, in order, with their types.
LOAN_SCHEMA = [
    ("LoanAmount", "double"),
    ("City", "string"),
    ("State", "string"),
    ("Zip", "string"),
    ("BusinessType", "string"),
    ("NonProfit", "string"),
    ("JobsRetained", "int"),
    ("DateApproved", "string"),
    ("Lender", "string"),
]
LOAN_COLUMNS = [name for name, _ in LOAN_SCHEMA]
SMALL_REQUIRED = LOAN_COLUMNS
LARGE_REQUIRED = ["LoanRange", *[c for c in LOAN_COLUMNS if c != "LoanAmount"]]
DEFAULT_STATE = "TX"


def conform_small(raw: DataFrame) -> DataFrame:
    """The small extract in the ``loan_data`` schema: every row kept, amounts and jobs converted."""
    require_columns(raw, SMALL_REQUIRED, "small-loan extract")
    return raw.select(
        L.cast_double("LoanAmount").alias("LoanAmount"),
        *[F.col(c).cast("string").alias(c) for c in ["City", "State", "Zip", "BusinessType", "NonProfit"]],
        L.cast_int("JobsRetained").alias("JobsRetained"),
        F.col("DateApproved").cast("string").alias("DateApproved"),
        F.col("Lender").cast("string").alias("Lender"),
    )


def in_state(raw: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Rows whose ``State`` equals ``state`` exactly (case-sensitive, untrimmed; NULL dropped)."""
    return raw.where(F.col("State") == F.lit(state))


def conform_large(raw: DataFrame, state: str = DEFAULT_STATE, bands: Mapping[str, float] = L.DEFAULT_BANDS) -> DataFrame:
    """In-state rows of the large extract in the ``loan_data`` schema, bands turned into amounts."""
    require_columns(raw, LARGE_REQUIRED, "large-loan extract")
    return in_state(raw, state).select(
        L.band_midpoint("LoanRange", bands).alias("LoanAmount"),
        *[F.col(c).cast("string").alias(c) for c in ["City", "State", "Zip", "BusinessType", "NonProfit"]],
        L.cast_int("JobsRetained").alias("JobsRetained"),
        F.col("DateApproved").cast("string").alias("DateApproved"),
        F.col("Lender").cast("string").alias("Lender"),
    )


def loan_data(small_raw: DataFrame, large_raw: DataFrame, state: str = DEFAULT_STATE,
              bands: Mapping[str, float] = L.DEFAULT_BANDS) -> DataFrame:
    """Bag union of both conformed feeds (what the loaders write to ``loan_data``)."""
    return conform_small(small_raw).unionByName(conform_large(large_raw, state, bands))


def tagged_loan_data(small_raw: DataFrame, large_raw: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """``loan_data`` with a ``feed`` column, 'small' or 'large'."""
    return conform_small(small_raw).withColumn("feed", F.lit("small")).unionByName(
        conform_large(large_raw, state).withColumn("feed", F.lit("large"))
    )


def audit_band_conversion(large_raw: DataFrame, state: str = DEFAULT_STATE,
                          bands: Mapping[str, float] = L.DEFAULT_BANDS) -> DataFrame:
    """In-state ``LoanRange`` labels that did not convert, with their row counts; empty means success."""
    rows = in_state(large_raw, state).select("LoanRange", L.band_midpoint("LoanRange", bands).alias("amt"))
    failed = rows.where(F.col("LoanRange").isNotNull() & F.col("amt").isNull())
    return failed.groupBy("LoanRange").agg(F.count(F.lit(1)).alias("RecordCount"))


def not_top_band(large_raw: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """In-state large loans with a converted amount other than the top band's 7,500,000."""
    loans = conform_large(large_raw, state)
    return loans.where(F.col("LoanAmount").isNotNull() & (F.col("LoanAmount") != F.lit(7500000.0)))


def band_label_amounts(large_raw: DataFrame, bands: Mapping[str, float] = L.DEFAULT_BANDS) -> DataFrame:
    """Every ``LoanRange`` text of the national extract, its converted amount and its row count."""
    return large_raw.groupBy("LoanRange").agg(F.count(F.lit(1)).alias("RecordCount")).select(
        "LoanRange", L.band_midpoint("LoanRange", bands).alias("LoanAmount"), "RecordCount"
    )


def jobs_per_city(loans: DataFrame) -> DataFrame:
    """Report rows ``jobsretained, city``: 64-bit jobs retained per exact city text."""
    return sum_by_key(loans, "City", "JobsRetained", "jobsretained").select("jobsretained", F.col("City").alias("city"))


def jobs_per_business_type(loans: DataFrame) -> DataFrame:
    """Report rows ``jobsretained, businesstype``: 64-bit jobs retained per exact business type."""
    return sum_by_key(loans, "BusinessType", "JobsRetained", "jobsretained").select(
        "jobsretained", F.col("BusinessType").alias("businesstype")
    )


def top_of_report(report: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The first ``k`` report rows by jobs retained (NULL last), ties by ``key`` (NULL last)."""
    return top_k(report, "jobsretained", key, k)


def avg_loan_by_lender_city(small_raw: DataFrame) -> DataFrame:
    """Mean exact amount per (Lender, City) over the whole small extract, unrounded."""
    require_columns(small_raw, ["LoanAmount", "City", "Lender"], "small-loan extract")
    rows = small_raw.select("Lender", "City", L.cast_double("LoanAmount").alias("amount"))
    return avg_by_keys(rows, ["Lender", "City"], "amount", "Average_Loan_Amount")


def load_counts(small_raw: DataFrame, large_raw: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Rows ``stage, RecordCount`` for the small feed, in-state large rows and their union."""
    flags = small_raw.select(F.lit(1).alias("s"), F.lit(0).alias("l")).unionByName(
        in_state(large_raw, state).select(F.lit(0).alias("s"), F.lit(1).alias("l"))
    )
    both = flags.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("s"),
        F.coalesce(F.sum("l"), F.lit(0)).cast("bigint").alias("l"),
    )
    return both.select(
        F.explode(
            F.array(
                F.struct(F.lit("small_feed").alias("stage"), F.col("s").alias("RecordCount")),
                F.struct(F.lit("large_feed_in_state").alias("stage"), F.col("l").alias("RecordCount")),
                F.struct(F.lit("loan_data").alias("stage"), (F.col("s") + F.col("l")).alias("RecordCount")),
            )
        ).alias("r")
    ).select("r.stage", "r.RecordCount")


def small_large_share_per_city(small_raw: DataFrame, large_raw: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Per exact city: jobs retained through small and large loans and the large share."""
    tagged = tagged_loan_data(small_raw, large_raw, state)
    agg = tagged.groupBy("City").agg(
        sum_or_zero(F.when(F.col("feed") == "small", F.col("JobsRetained"))).alias("small_jobs"),
        sum_or_zero(F.when(F.col("feed") == "large", F.col("JobsRetained"))).alias("large_jobs"),
    )
    return agg.withColumn("large_share", ratio("large_jobs", F.col("small_jobs") + F.col("large_jobs")))


RAW_SMALL_COLUMNS = [
    "LoanAmount", "City", "State", "Zip", "NAICSCode", "BusinessType", "NonProfit", "JobsRetained",
    "DateApproved", "Lender",
]


def duplicate_rows(raw: DataFrame, columns: list[str] = RAW_SMALL_COLUMNS) -> DataFrame:
    """Distinct rows (raw text, NULL equal to NULL) that occur more than once, with ``copies``."""
    require_columns(raw, columns, "loan extract")
    return raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


RAW_LARGE_COLUMNS = [
    "LoanRange", "BusinessName", "Address", "City", "State", "Zip", "NAICSCode", "BusinessType", "NonProfit",
    "JobsRetained", "DateApproved", "Lender",
]


def amount_per_job_by_sector(small_raw: DataFrame) -> DataFrame:
    """Per two-digit NAICS sector of the small extract: loans with both an amount and jobs,
    their dollars, jobs, and dollars per job (NULL when no jobs)."""
    rows = small_raw.select(
        L.naics_sector("NAICSCode").alias("sector"),
        L.cast_double("LoanAmount").alias("amount"),
        L.cast_int("JobsRetained").alias("jobs"),
    ).where(F.col("amount").isNotNull() & F.col("jobs").isNotNull())
    agg = rows.groupBy("sector").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("amount").alias("total_amount"),
        F.sum(F.col("jobs").cast("bigint")).alias("total_jobs"),
    )
    return agg.withColumn("amount_per_job", ratio("total_amount", "total_jobs"))


def nonprofit_share_by_business_type(loans: DataFrame) -> DataFrame:
    """Per exact business type: loans, non-profit loans (``NonProfit = 'Y'``) and their share."""
    agg = loans.groupBy("BusinessType").agg(
        F.count(F.lit(1)).alias("loans"), count_if(F.col("NonProfit") == "Y").alias("nonprofit_loans")
    )
    return agg.withColumn("nonprofit_share", ratio("nonprofit_loans", "loans"))


def amount_per_job_by_city(loans: DataFrame) -> DataFrame:
    """Per exact city, over rows with both amount and jobs: dollars, jobs and dollars per job."""
    rows = loans.where(F.col("LoanAmount").isNotNull() & F.col("JobsRetained").isNotNull())
    agg = rows.groupBy("City").agg(
        F.sum("LoanAmount").alias("total_amount"), F.sum(F.col("JobsRetained").cast("bigint")).alias("total_jobs")
    )
    return agg.withColumn("amount_per_job", ratio("total_amount", "total_jobs"))


def lender_totals(loans: DataFrame) -> DataFrame:
    """Per exact lender text: loans, jobs retained, total and mean amount."""
    return loans.groupBy("Lender").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(F.col("JobsRetained").cast("bigint")).alias("jobs"),
        F.sum("LoanAmount").alias("total_amount"),
        F.avg("LoanAmount").alias("avg_amount"),
    )


def daily_approvals(loans: DataFrame) -> DataFrame:
    """Loans and jobs per approval date, with the running total of loans."""
    from pyspark.sql import Window

    dated = loans.select(L.approval_date("DateApproved").alias("approval_date"), "JobsRetained").where(
        F.col("approval_date").isNotNull()
    )
    per_day = dated.groupBy("approval_date").agg(
        F.count(F.lit(1)).alias("loans"), sum_or_zero("JobsRetained").alias("jobs")
    )
    # One row per calendar day reaches this window, so a single partition is bounded by the span.
    running = Window.orderBy("approval_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("cumulative_loans", F.sum("loans").over(running).cast("bigint"))


def jobs_per_zip3(loans: DataFrame) -> DataFrame:
    """Loans and jobs per three-digit postal area (NULL for codes that are not five digits)."""
    return loans.groupBy(L.zip3("Zip").alias("zip3")).agg(
        F.count(F.lit(1)).alias("loans"), F.sum(F.col("JobsRetained").cast("bigint")).alias("jobs")
    )


def jobs_per_city_normalized(loans: DataFrame) -> DataFrame:
    """Jobs, loans and spelling count per normalised city key.

    Raw city texts are aggregated first, so the Unicode normalisation runs
    once per distinct spelling rather than once per loan.
    """
    from quarry.functions.text import city_key

    per_spelling = loans.groupBy("City").agg(
        F.sum(F.col("JobsRetained").cast("bigint")).alias("jobs"), F.count(F.lit(1)).alias("loans")
    )
    keyed = per_spelling.withColumn("city_key", city_key("City"))
    return keyed.groupBy("city_key").agg(
        F.sum("jobs").cast("bigint").alias("jobsretained"),
        F.sum("loans").cast("bigint").alias("loans"),
        F.count("City").alias("spellings"),
    )


def normalized_large(large_raw: DataFrame, bands: Mapping[str, float] = L.DEFAULT_BANDS) -> DataFrame:
    """The national extract with ``state`` normalised, jobs converted and bands turned into amounts."""
    require_columns(large_raw, LARGE_REQUIRED, "large-loan extract")
    return large_raw.select(
        L.normalize_state("State").alias("state"),
        F.col("City").alias("City"),
        F.col("Lender").alias("Lender"),
        F.col("LoanRange").alias("LoanRange"),
        L.cast_int("JobsRetained").alias("JobsRetained"),
        L.band_midpoint("LoanRange", bands).alias("LoanAmount"),
        F.col("DateApproved").alias("DateApproved"),
    )


def loans_per_state(large_raw: DataFrame) -> DataFrame:
    """Per normalised state of the national extract: loans, jobs and banded dollars."""
    rows = normalized_large(large_raw)
    return rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(F.col("JobsRetained").cast("bigint")).alias("jobs"),
        F.sum("LoanAmount").alias("amount_total"),
    )


def band_counts_per_state(large_raw: DataFrame, bands: Mapping[str, float] = L.DEFAULT_BANDS) -> DataFrame:
    """Per normalised state: rows in each amount band (whatever the letter) and all other rows."""
    rows = normalized_large(large_raw, bands).withColumn("band", L.band_letter_index("LoanRange", bands))
    names = ["band_a", "band_b", "band_c", "band_d", "band_e"]
    aggs = [count_if(F.col("band") == i).alias(name) for i, name in enumerate(names)]
    return rows.groupBy("state").agg(*aggs, count_if(F.col("band").isNull()).alias("other"))


def jobs_rollup_state_city(large_raw: DataFrame) -> DataFrame:
    """Loans and jobs by (state, city), state subtotals (level 1) and a grand total (level 2)."""
    rows = normalized_large(large_raw)
    agg = rows.rollup("state", "City").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("loans"),
        F.sum(F.col("JobsRetained").cast("bigint")).alias("jobs"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return agg.select(level.alias("level"), "state", F.col("City").alias("city"), "loans", "jobs")


def lender_share_by_state(large_raw: DataFrame) -> DataFrame:
    """Per (normalised state, exact lender): loans and their share of the state's loans."""
    from pyspark.sql import Window

    rows = normalized_large(large_raw).where(F.col("state").isNotNull() & F.col("Lender").isNotNull())
    per = rows.groupBy("state", "Lender").agg(F.count(F.lit(1)).alias("loans"))
    # Aggregated rows only: one per lender of the state.
    state_total = F.sum("loans").over(Window.partitionBy("state"))
    return per.withColumn("share", F.col("loans") / state_total)


def approx_distinct_lenders_per_state(large_raw: DataFrame) -> DataFrame:
    """Per normalised state: exact loans and an estimate of distinct lender texts."""
    est = distinct_estimate(normalized_large(large_raw), "state", "Lender")
    return est.select("state", F.col("rows").alias("loans"), F.col("distinct").alias("approx_lenders"))


def weekly_approvals_by_state(large_raw: DataFrame) -> DataFrame:
    """Per (normalised state, Monday of the approval week): loans and jobs."""
    rows = normalized_large(large_raw).withColumn("d", L.approval_date("DateApproved")).where(F.col("d").isNotNull())
    return rows.groupBy("state", L.week_start("d").alias("week_start")).agg(
        F.count(F.lit(1)).alias("loans"), sum_or_zero("JobsRetained").alias("jobs")
    )


def loans_per_naics_sector(small_raw: DataFrame, large_raw: DataFrame) -> DataFrame:
    """Per (feed, two-digit NAICS sector): loans and jobs, over all rows of both extracts."""
    def part(raw: DataFrame, feed: str) -> DataFrame:
        require_columns(raw, ["NAICSCode", "JobsRetained"], f"{feed}-loan extract")
        return raw.select(F.lit(feed).alias("feed"), L.naics_sector("NAICSCode").alias("sector"),
                          L.cast_int("JobsRetained").alias("jobs"))

    rows = part(small_raw, "small").unionByName(part(large_raw, "large"))
    return rows.groupBy("feed", "sector").agg(
        F.count(F.lit(1)).alias("loans"), F.sum(F.col("jobs").cast("bigint")).alias("jobs")
    )


def small_loan_amount_histogram(small_raw: DataFrame, width: int = 10000) -> DataFrame:
    """Small loans and dollars per ``width``-dollar bucket of non-negative exact amounts."""
    rows = small_raw.select(L.cast_double("LoanAmount").alias("v")).where(F.col("v") >= 0)
    bucket = (F.floor(F.col("v") / F.lit(width)) * F.lit(width)).cast("bigint")
    return rows.groupBy(bucket.alias("bucket_low")).agg(F.count(F.lit(1)).alias("loans"), F.sum("v").alias("total_amount"))


def top_lenders_per_city(small_raw: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` lenders with most small loans in each exact city, ranked 1..n."""
    from quarry.operators.ranking import top_n_per_group

    rows = small_raw.where(F.col("City").isNotNull() & F.col("Lender").isNotNull())
    per = rows.groupBy("City", "Lender").agg(F.count(F.lit(1)).alias("loans"))
    ranked = top_n_per_group(per, "City", [F.desc("loans"), F.asc("Lender")], n)
    return ranked.select("City", F.col("rank").cast("int").alias("rank"), "Lender", "loans")


def lender_city_concentration(small_raw: DataFrame) -> DataFrame:
    """How concentrated small lending is in each exact city (non-NULL City and Lender).

    ``loans`` and ``lenders`` per city, the largest lender's share of the
    city's loans, and the Herfindahl index (sum of squared lender shares; 1
    means a single lender).  Two aggregations, no window.
    """
    rows = small_raw.where(F.col("City").isNotNull() & F.col("Lender").isNotNull())
    per = rows.groupBy("City", "Lender").agg(F.count(F.lit(1)).alias("n"))
    agg = per.groupBy("City").agg(
        F.sum("n").alias("loans"), F.count(F.lit(1)).alias("lenders"), F.max("n").alias("top"),
        F.sum(F.col("n") * F.col("n")).alias("sq"),
    )
    return agg.select(
        "City", F.col("loans").cast("bigint").alias("loans"), "lenders",
        (F.col("top") / F.col("loans")).alias("top_lender_share"),
        (F.col("sq") / (F.col("loans") * F.col("loans"))).alias("hhi"),
    )


def lender_feed_overlap(small_raw: DataFrame, large_raw: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Lenders present in both extracts with their row counts in each (and in-state large rows)."""
    small = small_raw.where(F.col("Lender").isNotNull()).groupBy("Lender").agg(F.count(F.lit(1)).alias("small_loans"))
    large = large_raw.where(F.col("Lender").isNotNull()).groupBy("Lender").agg(
        F.count(F.lit(1)).alias("large_loans"), count_if(F.col("State") == F.lit(state)).alias("large_in_state")
    )
    return small.join(large, "Lender").select("Lender", "small_loans", "large_loans", "large_in_state")


def approx_loan_amount_quantiles(loans: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per exact business type: loans with an amount and approximate p50, p90 and p99 amounts."""
    rows = loans.where(F.col("LoanAmount").isNotNull())
    agg = rows.groupBy("BusinessType").agg(
        F.count(F.lit(1)).alias("loans"), approx_quantiles("LoanAmount", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return agg.select("BusinessType", "loans", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


REASON_ORDER = ["amount", "jobs", "date", "missing"]


def validated_candidates(small_raw: DataFrame, large_raw: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Rows about to be loaded, raw text plus converted columns and a ``reasons`` array.

    Candidates are every small row (feed 'small') and the in-state large rows
    (feed 'large').  Reasons, in order: 'amount' (text present, no amount),
    'jobs' (text present, no int), 'date' (text present, no date),
    'missing' (no City, State or Lender).
    """
    require_columns(small_raw, SMALL_REQUIRED, "small-loan extract")
    require_columns(large_raw, LARGE_REQUIRED, "large-loan extract")
    raw_cols = ["City", "State", "Zip", "BusinessType", "NonProfit", "JobsRetained", "DateApproved", "Lender"]
    small = small_raw.select(
        F.lit("small").alias("feed"), F.col("LoanAmount").alias("amount_text"), *raw_cols,
        L.cast_double("LoanAmount").alias("amount"),
    )
    large = in_state(large_raw, state).select(
        F.lit("large").alias("feed"), F.col("LoanRange").alias("amount_text"), *raw_cols,
        L.band_midpoint("LoanRange").alias("amount"),
    )
    rows = small.unionByName(large).withColumn("jobs", L.cast_int("JobsRetained"))
    checks = [
        F.when(F.col("amount_text").isNotNull() & F.col("amount").isNull(), F.lit("amount")),
        F.when(F.col("JobsRetained").isNotNull() & F.col("jobs").isNull(), F.lit("jobs")),
        F.when(F.col("DateApproved").isNotNull() & L.approval_date("DateApproved").isNull(), F.lit("date")),
        F.when(F.col("City").isNull() | F.col("State").isNull() | F.col("Lender").isNull(), F.lit("missing")),
    ]
    return rows.withColumn("reasons", F.filter(F.array(*checks), lambda x: x.isNotNull()))


def split_bad_rows(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows in the ``loan_data`` schema, quarantined rows with raw text and reasons)."""
    has_reason = F.size("reasons") > 0
    clean = candidates.where(~has_reason).select(
        F.col("amount").alias("LoanAmount"), "City", "State", "Zip", "BusinessType", "NonProfit",
        F.col("jobs").alias("JobsRetained"), "DateApproved", "Lender",
    )
    bad = candidates.where(has_reason).select(
        "feed", "amount_text", "City", "State", "Zip", "BusinessType", "NonProfit", "JobsRetained",
        "DateApproved", "Lender", "reasons",
    )
    return clean, bad


def infer_column_types(raw: DataFrame) -> DataFrame:
    """The extract with each text column converted to the narrowest type all its values fit.

    Candidates, in order: int, bigint, double, boolean, date (``yyyy-MM-dd``
    or ``M/d/yyyy``), else string; NULL and empty text fit every type.  One
    aggregation pass decides the types, a projection applies them.
    """
    tests = {
        "int": lambda c: L.cast_int(c),
        "bigint": lambda c: F.when(F.trim(c).rlike(L.INTEGER_PATTERN), F.trim(c).try_cast("bigint")),
        "double": lambda c: L.cast_double(c),
        "boolean": lambda c: F.when(F.lower(F.trim(c)).isin("true", "false"), F.lower(F.trim(c)) == "true"),
        "date": lambda c: L.approval_date(c),
    }
    cols = raw.columns
    aggs = []
    for i, name in enumerate(cols):
        c = F.col(name).cast("string")
        present = c.isNotNull() & (F.trim(c) != "")
        for t, conv in tests.items():
            aggs.append(F.min(F.when(present, conv(c).isNotNull())).alias(f"{i}_{t}"))
    fits = raw.agg(*aggs).first()
    out = []
    for i, name in enumerate(cols):
        chosen = next((t for t in tests if fits[f"{i}_{t}"] is True), None)
        c = F.col(name).cast("string")
        out.append((tests[chosen](c) if chosen else c).alias(name))
    return raw.select(*out)


def release_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that two releases of an extract hold in different numbers: all columns, ``old_copies`` and ``new_copies``.

    Rows are the same when all columns are equal as written, NULL matching NULL.  Columns are matched by name.
    """
    both = old.withColumns({"old_copies": F.lit(1), "new_copies": F.lit(0)}).unionByName(
        new.withColumns({"old_copies": F.lit(0), "new_copies": F.lit(1)})
    )
    counts = both.groupBy(*old.columns).agg(F.sum("old_copies").alias("old_copies"), F.sum("new_copies").alias("new_copies"))
    return counts.where("old_copies <> new_copies")
