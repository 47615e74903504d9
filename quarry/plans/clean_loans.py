"""Both loan extracts as one typed table with repaired values and uniform spelling, and reports on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import loans as L
from quarry.functions.text import spelling_key
from quarry.operators.graph import connected_components
from quarry.operators.quantiles import exact_quantiles


def _shared(raw: DataFrame) -> dict[str, Column]:
    jobs = F.regexp_replace(F.replace(F.trim("JobsRetained"), F.lit(","), F.lit("")), r"\.0\z", "")
    return {
        "city": spelling_key("City"),
        "state": L.normalize_state("State"),
        "zip5": L.zip5("Zip"),
        "sector": L.naics_sector("NAICSCode"),
        "business_type": spelling_key("BusinessType"),
        "nonprofit": F.col("NonProfit").eqNullSafe("Y"),
        "jobs": L.cast_int(jobs),
        "approval_date": L.approval_date("DateApproved"),
        "lender": spelling_key(F.replace("Lender", F.lit(","), F.lit(", "))),
    }


CLEAN_COLUMNS = [
    "feed", "business_name", "address", "city", "state", "zip5", "sector", "business_type", "nonprofit", "amount",
    "jobs", "approval_date", "lender",
]


def _small(small_raw: DataFrame) -> dict[str, Column]:
    return _shared(small_raw) | {
        "feed": F.lit("small"),
        "business_name": F.lit(None).cast("string"),
        "address": F.lit(None).cast("string"),
        "amount": L.cast_double(F.translate("LoanAmount", "$,", "")),
    }


def clean_small(small_raw: DataFrame) -> DataFrame:
    """The small extract with typed, repaired values; it names no business and no address."""
    columns = _small(small_raw)
    return small_raw.select(*[columns[c].alias(c) for c in CLEAN_COLUMNS])


def clean_large(large_raw: DataFrame) -> DataFrame:
    """The national extract with typed, repaired values; a band's letter may be upper-case or missing."""
    columns = _shared(large_raw) | {
        "feed": F.lit("large"),
        "business_name": spelling_key("BusinessName"),
        "address": spelling_key("Address"),
        "amount": L.loose_band_midpoint("LoanRange"),
    }
    return large_raw.select(*[columns[c].alias(c) for c in CLEAN_COLUMNS])


def clean_loans(small_raw: DataFrame, large_raw: DataFrame) -> DataFrame:
    """Every row of both extracts, repeats included, in one schema."""
    return clean_small(small_raw).unionByName(clean_large(large_raw))


def loans_out_of_line(small_raw: DataFrame, spread: float = 3.0) -> DataFrame:
    """Small loans whose dollars per job exceed their sector's upper quartile by ``spread`` quartile ranges."""
    columns = _small(small_raw)
    loans = (
        small_raw.withColumns({c: columns[c] for c in ("amount", "jobs", "sector")})
        .where("amount > 0 AND jobs > 0 AND sector IS NOT NULL")
        .withColumn("amount_per_job", F.col("amount") / F.col("jobs"))
    )
    quartiles = exact_quantiles(loans, "sector", "amount_per_job", {"q1": 0.25, "q3": 0.75})
    limits = quartiles.select("sector", (F.col("q3") + spread * (F.col("q3") - F.col("q1"))).alias("sector_limit"))
    # Sectors have two digits, so there are at most a hundred limits.  Texts are cleaned for the loans found only.
    texts = [columns[c].alias(c) for c in ("city", "lender", "business_type", "approval_date")]
    return (
        loans.join(F.broadcast(limits), "sector")
        .where("amount_per_job > sector_limit")
        .select("sector", *texts, "amount", "jobs", "amount_per_job", "sector_limit")
    )


def borrower_groups(large_raw: DataFrame) -> DataFrame:
    """Large loans grouped by borrower: loans of one state that share a name or an address, directly or over others.

    Names and addresses are the nodes of a graph and each loan links the two
    it carries, so a name or address with many loans adds no extra links.
    """
    used = ["business_name", "address", "city", "state"]
    loans = clean_large(large_raw).dropna(subset=used).select(
        *used,
        "jobs",
        "amount",
        F.md5(F.to_json(F.struct("state", "business_name"))).alias("by_name"),
        F.md5(F.to_json(F.struct("state", "address", "city"))).alias("by_address"),
    )
    groups = connected_components(loans.select("by_name", "by_address").distinct(), "by_name", "by_address")
    return (
        loans.join(groups, loans["by_name"] == groups["node"])
        .groupBy("state", "component")
        .agg(
            F.min("business_name").alias("group_name"),
            F.count_distinct("by_name").alias("names"),
            F.count_distinct("by_address").alias("addresses"),
            F.count(F.lit(1)).alias("loans"),
            F.sum("jobs").alias("jobs"),
            F.sum("amount").alias("amount_total"),
        )
        .drop("component")
    )
