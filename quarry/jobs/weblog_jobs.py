"""Runnable access-log jobs: each takes a session and the folder holding ``access_log``.

Jobs that store results write catalog tables (database ``retail`` unless told
otherwise) and log the row counts they check; every job returns a lazy
DataFrame of its result.
"""

from __future__ import annotations

import logging
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.jobs import nightly
from quarry.plans import carts, paths, recommend, sharing, traffic, visits, weblogs
from quarry.sources.files import read_table, scan_text
from quarry.sources.tables import ensure_database, overwrite_table, qualified, table_count, write_partitioned

log = logging.getLogger(__name__)

DATABASE = "retail"


def access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw access log of ``data_dir``."""
    return read_table(spark, data_dir, "access_log")


def tokenize_access_logs(spark: SparkSession, data_dir: str, database: str = DATABASE) -> DataFrame:
    """Store product hits as ``<database>.tokenized_access_logs`` (overwritten) and return the table."""
    name = qualified(database, "tokenized_access_logs")
    ensure_database(spark, database)
    overwrite_table(weblogs.tokenize(access_log(spark, data_dir)), name)
    table_count(spark, name)
    return spark.table(name)


def load_log_text(spark: SparkSession, path: str, database: str = DATABASE) -> DataFrame:
    """Store the product hits of a log kept as text files as ``<database>.tokenized_access_logs``; return the table."""
    name = qualified(database, "tokenized_access_logs")
    ensure_database(spark, database)
    overwrite_table(weblogs.tokenize(scan_text(spark, path)), name)
    table_count(spark, name)
    return spark.table(name)


def parsed_access_log(spark: SparkSession, data_dir: str, database: str = DATABASE) -> DataFrame:
    """Store every line, parsed, as ``<database>.parsed_access_log`` partitioned by UTC event day; return the table."""
    name = qualified(database, "parsed_access_log")
    ensure_database(spark, database)
    overwrite_table(weblogs.parsed_lines(access_log(spark, data_dir)), name, "event_day")
    table_count(spark, name)
    return spark.table(name)


def visits_table(spark: SparkSession, data_dir: str, database: str = DATABASE) -> DataFrame:
    """Store every visit as ``<database>.visits`` partitioned by the UTC day it began; return the table."""
    name = qualified(database, "visits")
    ensure_database(spark, database)
    overwrite_table(visits.visits_table(access_log(spark, data_dir)), name, "day")
    table_count(spark, name)
    return spark.table(name)


def nightly_log_refresh(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Run every night of the log, oldest first; return the daily figures that each night restated.

    The state belongs to one log, so by default each ``data_dir`` has a database of its own.
    """
    database = database or f"{DATABASE}_nightly_{zlib.crc32(data_dir.encode()):08x}"
    return nightly.refresh_all_nights(access_log(spark, data_dir), database)


def page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where visitors go from each page, and how often they leave there."""
    return visits.page_flow(access_log(spark, data_dir))


def common_visit_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page sequences of any length that many visits share."""
    return paths.common_visit_paths(access_log(spark, data_dir))


def access_log_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of product hits the log job keeps."""
    return weblogs.record_count(access_log(spark, data_dir))


def parse_access_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line parsed into client, time text, target and product."""
    return weblogs.parse_fields(access_log(spark, data_dir))


def product_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and distinct clients per product."""
    return weblogs.product_hit_counts(access_log(spark, data_dir))


def approx_distinct_clients_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and estimated distinct clients per product."""
    return weblogs.approx_clients_per_product(access_log(spark, data_dir))


def approx_heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with at least 1% of all hits, from a bounded-memory summary."""
    return weblogs.heavy_hitter_products(access_log(spark, data_dir))


def hits_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, hits and first/last seen per client."""
    return weblogs.hits_per_client(access_log(spark, data_dir))


def daily_unique_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, hits and distinct clients per UTC day."""
    return weblogs.daily_unique_clients(access_log(spark, data_dir))


def first_seen_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and returning clients per UTC day."""
    return weblogs.first_seen_clients(access_log(spark, data_dir))


def rolling_weekly_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clients per day and over the trailing seven days."""
    return weblogs.rolling_weekly_clients(access_log(spark, data_dir))


def hourly_product_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per (UTC hour, product)."""
    return weblogs.hourly_product_hits(access_log(spark, data_dir))


def add_to_cart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, carts and cart rate per product."""
    return weblogs.add_to_cart_rate(access_log(spark, data_dir))


def top_products_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most requested products of each UTC day."""
    return weblogs.top_products_per_day(access_log(spark, data_dir))


def late_arriving_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines stored more than an hour after their event."""
    return weblogs.late_arriving_lines(access_log(spark, data_dir))


def status_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per request method and status."""
    return weblogs.status_method_counts(access_log(spark, data_dir))


def hourly_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Server and client errors per UTC hour."""
    return weblogs.hourly_error_rate(access_log(spark, data_dir))


def traffic_volume_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and bytes per UTC day and status class."""
    return weblogs.traffic_volume_per_day(access_log(spark, data_dir))


def user_agent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and distinct clients per user agent."""
    return weblogs.user_agent_counts(access_log(spark, data_dir))


def referrer_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and hits per referring host."""
    return weblogs.referrer_host_counts(access_log(spark, data_dir))


def referrer_product_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product hits per referring host and product."""
    return weblogs.referrer_product_hits(access_log(spark, data_dir))


def search_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches and distinct clients per search term."""
    return weblogs.search_term_counts(access_log(spark, data_dir))


def burst_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty clients with the busiest single minute."""
    return weblogs.burst_clients(access_log(spark, data_dir))


def dedupe_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct line with its first delivery."""
    return weblogs.dedupe_lines(access_log(spark, data_dir))


def page_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of site paths over internal referrals."""
    return weblogs.page_link_rank(access_log(spark, data_dir))


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client visits split at 30 minutes of inactivity."""
    return visits.client_sessions(access_log(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily visits with a view, a cart and a checkout."""
    return visits.session_funnel(access_log(spark, data_dir))


def session_stats_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily visit counts, mean length and duration, longest visit."""
    return visits.session_stats_per_day(access_log(spark, data_dir))


def conversion_by_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per entry referring host and how many reach add-to-cart and checkout."""
    return visits.conversion_by_referrer(access_log(spark, data_dir))


def product_pairs_same_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred product pairs most often seen in one visit."""
    return visits.product_pairs_same_session(access_log(spark, data_dir))


def client_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients grouped into crawler, shopper and browser clusters."""
    return visits.client_behavior_clusters(access_log(spark, data_dir))


def crawler_share_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of lines and hits sent by tool-like user agents."""
    return weblogs.crawler_share_per_day(access_log(spark, data_dir))


def weekly_product_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly hits per product with the change from the week before."""
    return weblogs.weekly_product_trend(access_log(spark, data_dir))


def export_hits_by_day(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write product hits as Parquet partitioned by UTC event day; return the rows written.

    Rewriting replaces only the days present in the new hits; other days stay.  Without
    ``out_path`` the folder is ``hits_by_day-<application id>`` in the warehouse.
    """
    if out_path is None:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        out_path = f"{warehouse}/hits_by_day-{spark.sparkContext.applicationId}"
    hits = weblogs.hits_by_day(access_log(spark, data_dir))
    write_partitioned(hits, out_path, "event_day")
    # The days of this run were replaced as a whole, so what they hold now is what was written.
    days = F.broadcast(hits.select(F.col("event_day").alias("day")).distinct())
    stored = spark.read.schema(hits.schema).parquet(out_path)
    written = stored.join(days, stored["event_day"].eqNullSafe(days["day"]), "left_semi")
    return written.select("line_id", "product", "ip", "date", "url", "event_day")


def quarantine_malformed_log_lines(spark: SparkSession, data_dir: str, database: str = DATABASE) -> DataFrame:
    """Store well-formed lines in ``access_log_clean`` and the rest in ``access_log_quarantine``.

    Logs both counts and returns the quarantined lines.
    """
    ensure_database(spark, database)
    clean, bad = weblogs.split_malformed(access_log(spark, data_dir))
    clean_name = qualified(database, "access_log_clean")
    bad_name = qualified(database, "access_log_quarantine")
    overwrite_table(clean, clean_name)
    overwrite_table(bad, bad_name)
    log.info("clean lines %d, quarantined lines %d", table_count(spark, clean_name), table_count(spark, bad_name))
    return spark.table(bad_name)


def share_access_log(spark: SparkSession, data_dir: str, out_path: str, secret: bytes) -> DataFrame:
    """Write a copy of the log that identifies no client to the new folder ``out_path``; return the copy.

    Keep ``secret`` to give clients the same codes in later copies; it is stored nowhere.
    """
    copy = sharing.log_for_sharing(access_log(spark, data_dir), secret)
    copy.write.parquet(out_path)
    return spark.read.schema(copy.schema).parquet(out_path)


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each client ten products it has not looked at, chosen by what similar clients looked at."""
    return recommend.recommend_products(access_log(spark, data_dir))


def search_before_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the client had last searched for before each add-to-cart."""
    return carts.search_before_cart(access_log(spark, data_dir))


def traffic_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour with its usual number of lines, and whether it lies far outside."""
    return traffic.traffic_outliers(access_log(spark, data_dir))


def return_after_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of visitors still away so many hours after a visit."""
    return traffic.return_after_visit(access_log(spark, data_dir))


def busy_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address ranges that send one percent of the lines or more."""
    return traffic.busy_networks(access_log(spark, data_dir))


def clients_in_period(spark: SparkSession, data_dir: str, summary_path: str | None = None) -> DataFrame:
    """Store one summary of clients for each UTC day, then answer every period of up to 31 days from the summaries.

    Storing again replaces only the days that the log has lines of.  Without ``summary_path`` the folder
    lies in the warehouse and belongs to this application and ``data_dir``.
    """
    if summary_path is None:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        summary_path = f"{warehouse}/client_days-{spark.sparkContext.applicationId}-{zlib.crc32(data_dir.encode()):08x}"
    summaries = traffic.daily_client_summaries(access_log(spark, data_dir))
    write_partitioned(summaries, summary_path, "day")
    stored = spark.read.schema(summaries.schema).parquet(summary_path)
    return traffic.clients_in_periods(stored, traffic.every_period(stored))
