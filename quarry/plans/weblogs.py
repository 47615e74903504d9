"""Access-log transforms: raw lines in, product hits and traffic reports out.

Every function takes the raw log as a DataFrame with a string column
``value`` (plus ``line_id``, ``source_file`` and ``arrived_at`` where a
function says so) and returns a lazy DataFrame.  The line parser is built
from JVM-side expressions (``quarry.functions.weblog``), so parsing fuses with
the scan in one code-generated stage; the reports are partially-aggregated
``groupBy``s, so a client or product owning a large share of the lines never
becomes one hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import weblog as W
from quarry.functions.text import decode_query
from quarry.operators.aggregate import count_if, ratio
from quarry.operators.graph import pagerank
from quarry.operators.ranking import top_k, top_n_per_group
from quarry.operators.sketches import distinct_estimate, heavy_hitters

def parse_fields(log: DataFrame) -> DataFrame:
    """Every line with ``line_id`` (when present), ``ip``, ``date``, ``url`` and ``product``.

    Absent fields are ''; no line is dropped.
    """
    value = F.coalesce(F.col("value"), F.lit(""))
    url = W.log_url(value)
    cols = [W.log_ip(value).alias("ip"), W.log_date(value).alias("date"), url.alias("url"),
            W.log_product(url).alias("product")]
    keep = ["line_id"] if "line_id" in log.columns else []
    return log.select(*keep, *cols)


def tokenize(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Product hits: one row per line naming a product, as ``product, ip, date, url``.

    Lines are kept whatever their method or status; repeated lines give
    repeated rows.  ``keep`` names raw columns (such as ``line_id``) to carry
    in front.
    """
    value = F.col("value")
    url = W.log_url(value)
    product = W.log_product(url)
    return (
        log.select(*keep, product.alias("product"), W.log_ip(value).alias("ip"),
                   W.log_date(value).alias("date"), url.alias("url"))
        .where(F.col("product") != "")
    )


def record_count(log: DataFrame) -> DataFrame:
    """One row: the number of product hits (``RecordCount``); 0 when there are none."""
    return tokenize(log).agg(F.count(F.lit(1)).alias("RecordCount"))


def annotated_lines(log: DataFrame) -> DataFrame:
    """Every line with ``ip``, ``event_time`` (UTC instant or NULL), ``url`` and ``is_hit``."""
    value = F.col("value")
    url = W.log_url(value)
    keep = [c for c in ("line_id", "arrived_at") if c in log.columns]
    return log.select(
        *keep,
        value.alias("value"),
        W.log_ip(value).alias("ip"),
        W.event_time(W.log_date(value)).alias("event_time"),
        url.alias("url"),
        (W.log_product(url) != "").alias("is_hit"),
    )


def client_lines(log: DataFrame) -> DataFrame:
    """Lines with a non-empty client address and an event time."""
    return annotated_lines(log).where((F.col("ip") != "") & F.col("event_time").isNotNull())


def product_hit_counts(log: DataFrame) -> DataFrame:
    """Hits and distinct clients per product."""
    return tokenize(log).groupBy("product").agg(
        F.count(F.lit(1)).alias("hits"), F.countDistinct("ip").alias("clients")
    )


def approx_clients_per_product(log: DataFrame) -> DataFrame:
    """Exact hits and an estimate of distinct clients per product (see ``distinct_estimate``)."""
    est = distinct_estimate(tokenize(log), "product", "ip")
    return est.select("product", F.col("rows").alias("hits"), F.col("distinct").alias("approx_clients"))


def heavy_hitter_products(log: DataFrame, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Products with at least ``share`` of all hits, estimated in one bounded-memory pass."""
    found = heavy_hitters(tokenize(log).select("product"), "product", share, slack)
    return found.select(F.col("item").alias("product"), F.col("est").alias("est_hits"))


def hits_per_client(log: DataFrame) -> DataFrame:
    """Per client address: lines, product hits, first and last event time."""
    lines = annotated_lines(log).where(F.col("ip") != "")
    return lines.groupBy("ip").agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(F.col("is_hit")).alias("product_hits"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def daily_unique_clients(log: DataFrame) -> DataFrame:
    """Per UTC day: lines, product hits and distinct clients."""
    lines = client_lines(log).withColumn("day", W.utc_day("event_time"))
    return lines.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(F.col("is_hit")).alias("product_hits"),
        F.countDistinct("ip").alias("clients"),
    )


def _client_days(log: DataFrame) -> DataFrame:
    return client_lines(log).select("ip", W.utc_day("event_time").alias("day")).distinct()


def first_seen_clients(log: DataFrame) -> DataFrame:
    """Per UTC day: clients seen for the first time and clients returning."""
    days = _client_days(log)
    # A client has at most one row per calendar day here, so this window is bounded by the span.
    first = days.withColumn("first_day", F.min("day").over(Window.partitionBy("ip")))
    return first.groupBy("day").agg(
        count_if(F.col("day") == F.col("first_day")).alias("new_clients"),
        count_if(F.col("day") > F.col("first_day")).alias("returning_clients"),
    )


def rolling_weekly_clients(log: DataFrame, days_back: int = 6) -> DataFrame:
    """Per UTC day: distinct clients that day and over it and the ``days_back`` days before."""
    days = _client_days(log).cache()
    active = days.select("day").distinct()
    one_day = days.groupBy("day").agg(F.count(F.lit(1)).alias("clients_1d"))
    spread = days.select(
        "ip", F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), days_back))).alias("day")
    ).join(active, "day")
    week = spread.groupBy("day").agg(F.countDistinct("ip").alias("clients_7d"))
    return one_day.join(week, "day").select("day", "clients_1d", "clients_7d")


def hourly_product_hits(log: DataFrame) -> DataFrame:
    """Hits per (UTC hour, product) for hits with an event time."""
    hits = tokenize(log).select("product", W.event_time("date").alias("ts")).where(F.col("ts").isNotNull())
    return hits.groupBy(W.utc_trunc("ts", 3600).alias("hour"), "product").agg(F.count(F.lit(1)).alias("hits"))


def add_to_cart_rate(log: DataFrame) -> DataFrame:
    """Per product: views, add-to-cart requests and their ratio."""
    hits = tokenize(log).withColumn("rest", W.product_rest("url"))
    agg = hits.groupBy("product").agg(
        count_if(F.col("rest") == "").alias("views"), count_if(F.col("rest") == "/add_to_cart").alias("carts")
    )
    return agg.where((F.col("views") + F.col("carts")) > 0).select(
        "product", "views", "carts", ratio("carts", "views").alias("cart_rate")
    )


def top_products_per_day(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most requested products of each UTC day, ranked 1..n."""
    hits = tokenize(log).select("product", W.utc_day(W.event_time("date")).alias("day")).where(
        F.col("day").isNotNull()
    )
    counts = hits.groupBy("day", "product").agg(F.count(F.lit(1)).alias("hits"))
    ranked = top_n_per_group(counts, "day", [F.desc("hits"), F.asc("product")], n)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "product", "hits")


def late_arriving_lines(log: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Lines that reached storage more than ``max_lag_seconds`` after their event time."""
    lines = annotated_lines(log).where(F.col("event_time").isNotNull())
    lag_micros = F.unix_micros("arrived_at") - F.unix_micros("event_time")
    return lines.where(lag_micros > F.lit(max_lag_seconds * 1_000_000)).select(
        "line_id", "event_time", "arrived_at",
        F.floor(lag_micros / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
    )


def status_method_counts(log: DataFrame) -> DataFrame:
    """Lines per (request method, status) for lines with a quoted request."""
    value = F.col("value")
    req = log.select(W.request_text(value).alias("request"), W.log_status(value).alias("status"))
    return (
        req.where(F.col("request").isNotNull())
        .groupBy(F.substring_index("request", " ", 1).alias("method"), "status")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def _status_lines(log: DataFrame) -> DataFrame:
    value = F.col("value")
    return log.select(
        W.event_time(W.log_date(value)).alias("event_time"),
        W.log_status(value).alias("status"),
        W.log_bytes(value).alias("bytes"),
    ).where(F.col("event_time").isNotNull() & F.col("status").isNotNull())


def hourly_error_rate(log: DataFrame) -> DataFrame:
    """Per UTC hour: lines, server and client errors, and the server-error share."""
    lines = _status_lines(log)
    code = F.col("status").cast("int")
    agg = lines.groupBy(W.utc_trunc("event_time", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(code.between(500, 599)).alias("server_errors"),
        count_if(code.between(400, 499)).alias("client_errors"),
    )
    return agg.withColumn("error_rate", ratio("server_errors", "lines"))


def traffic_volume_per_day(log: DataFrame) -> DataFrame:
    """Lines and bytes served per (UTC day, status class such as '2xx')."""
    lines = _status_lines(log)
    return lines.groupBy(
        W.utc_day("event_time").alias("day"),
        F.concat(F.substring("status", 1, 1), F.lit("xx")).alias("status_class"),
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum("bytes").cast("bigint").alias("bytes"))


def user_agent_counts(log: DataFrame) -> DataFrame:
    """Lines and distinct clients per user agent, for combined-format lines."""
    value = F.col("value")
    agents = log.select(W.log_agent(value).alias("agent"), W.log_ip(value).alias("ip")).where(
        F.col("agent").isNotNull()
    )
    return agents.groupBy("agent").agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("ip").alias("clients"))


def referrer_host_counts(log: DataFrame) -> DataFrame:
    """Lines and product hits per referring host (lower-cased)."""
    value = F.col("value")
    url = W.log_url(value)
    refs = log.select(
        W.referrer_host(W.log_referrer(value)).alias("host"), (W.log_product(url) != "").alias("is_hit")
    ).where(F.col("host").isNotNull())
    return refs.groupBy("host").agg(F.count(F.lit(1)).alias("lines"), count_if(F.col("is_hit")).alias("product_hits"))


def referrer_product_hits(log: DataFrame) -> DataFrame:
    """Product hits per (referring host, product), for lines whose referrer has a host."""
    value = F.col("value")
    url = W.log_url(value)
    rows = log.select(
        W.referrer_host(W.log_referrer(value)).alias("host"), W.log_product(url).alias("product"),
    ).where(F.col("host").isNotNull() & (F.col("product") != ""))
    return rows.groupBy("host", "product").agg(F.count(F.lit(1)).alias("hits"))


def search_terms(queries: DataFrame) -> DataFrame:
    """The normalised ``term`` of each distinct ``raw`` query text; texts without a term are left out."""
    decoded = F.lower(decode_query("raw"))
    terms = queries.select("raw").distinct().select("raw", F.trim(F.regexp_replace(decoded, r"\s+", " ")).alias("term"))
    return terms.where(F.col("term") != "")


def search_term_counts(log: DataFrame) -> DataFrame:
    """Searches and distinct clients per normalised search term.

    The raw ``q`` values are decoded once per distinct value, not per line.
    """
    value = F.col("value")
    searches = log.select(W.log_ip(value).alias("ip"), W.search_query(W.log_url(value)).alias("raw")).where("raw IS NOT NULL")
    per_raw = searches.groupBy("raw", "ip").agg(F.count(F.lit(1)).alias("n"))
    joined = per_raw.join(search_terms(per_raw), "raw")
    return joined.groupBy("term").agg(F.sum("n").cast("bigint").alias("searches"), F.countDistinct("ip").alias("clients"))


def burst_clients(log: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` clients with the most lines in one UTC minute, with that earliest minute."""
    lines = client_lines(log)
    minutes = lines.groupBy("ip", W.utc_trunc("event_time", 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("c")
    )
    peak = minutes.groupBy("ip").agg(
        F.max(F.struct(F.col("c"), (-F.unix_seconds("minute")).alias("neg"))).alias("best")
    )
    out = peak.select(
        "ip", F.timestamp_seconds(-F.col("best.neg")).alias("peak_minute"), F.col("best.c").alias("peak_lines")
    )
    return top_k(out, "peak_lines", "ip", n)


def dedupe_lines(log: DataFrame) -> DataFrame:
    """One row per distinct line text: deliveries and the earliest delivery (by arrival, then id)."""
    agg = log.groupBy("value").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min(F.struct("arrived_at", "line_id")).alias("first")
    )
    return agg.select(
        "value", "deliveries", F.col("first.line_id").alias("first_line_id"),
        F.col("first.arrived_at").alias("first_arrived_at"),
    )


def split_malformed(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(well-formed lines, malformed lines), each as ``line_id, source_file, value``."""
    flagged = log.select("line_id", "source_file", "value", W.is_well_formed("value").alias("ok"))
    clean = flagged.where("ok").drop("ok")
    bad = flagged.where(~F.col("ok")).drop("ok")
    return clean, bad


def hits_by_day(log: DataFrame) -> DataFrame:
    """Product hits with ``line_id`` and the UTC calendar day of their event (NULL without a date)."""
    hits = tokenize(log, keep=("line_id",))
    return hits.withColumn("event_day", W.utc_day(W.event_time("date")))


def parsed_lines(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line with its fields in columns and the UTC day of its event last; absent fields as the reports see them.

    ``keep`` names columns of ``log`` to carry in front.
    """
    value = F.coalesce(F.col("value"), F.lit(""))
    url, status, ts = W.log_url(value), W.log_status(value), W.event_time(W.log_date(value))
    return log.select(
        *keep,
        "line_id",
        W.log_ip(value).alias("ip"),
        ts.alias("event_time"),
        url.alias("url"),
        W.log_product(url).alias("product"),
        status.alias("status"),
        F.when(status.isNotNull(), W.log_bytes(value)).alias("bytes"),
        W.referrer_host(W.log_referrer(value)).alias("referrer_host"),
        W.log_agent(value).alias("agent"),
        W.utc_day(ts).alias("event_day"),
    )


def internal_link_edges(log: DataFrame, site_host: str = "shop.example") -> DataFrame:
    """Weighted edges (``src``, ``dst``, ``weight``) from referrer path to request path on one site."""
    value = F.col("value")
    ref = W.log_referrer(value)
    lines = log.select(
        W.referrer_host(ref).alias("host"),
        W.referrer_path(ref).alias("src"),
        W.url_path(W.log_url(value)).alias("dst"),
    ).where(F.col("host") == site_host)
    return lines.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def page_link_rank(log: DataFrame, site_host: str = "shop.example", damping: float = 0.85) -> DataFrame:
    """PageRank of site paths over internal referral traffic (scores sum to 1)."""
    ranks = pagerank(internal_link_edges(log, site_host), damping=damping)
    return ranks.select(F.col("node").alias("path"), "score")


# User agents of tools rather than browsers or the shop's apps: crawlers, spiders, HTTP libraries.
TOOL_AGENT_PATTERN = r"(?i)bot|crawl|spider|slurp|curl|wget|python-requests|httpclient|okhttp|go-http-client"


def crawler_share_per_day(log: DataFrame) -> DataFrame:
    """Per UTC day: lines and product hits, and the share of each sent by tool-like user agents.

    Lines need an event time; lines without a user agent (common format)
    count as not from a tool.
    """
    value = F.col("value")
    url = W.log_url(value)
    lines = log.select(
        W.utc_day(W.event_time(W.log_date(value))).alias("day"),
        F.coalesce(W.log_agent(value).rlike(TOOL_AGENT_PATTERN), F.lit(False)).alias("tool"),
        (W.log_product(url) != "").alias("is_hit"),
    ).where(F.col("day").isNotNull())
    agg = lines.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(F.col("tool")).alias("tool_lines"),
        count_if(F.col("is_hit")).alias("product_hits"),
        count_if(F.col("is_hit") & F.col("tool")).alias("tool_product_hits"),
    )
    return agg.select(
        "day", "lines", "tool_lines", ratio("tool_lines", "lines").alias("tool_line_share"),
        "product_hits", "tool_product_hits", ratio("tool_product_hits", "product_hits").alias("tool_hit_share"),
    )


def weekly_product_trend(log: DataFrame) -> DataFrame:
    """Hits per product per ISO week (Monday start, UTC) with the previous week's hits and the change.

    ``prev_hits`` is 0 when the product had no hits the week before;
    ``change`` is ``hits / prev_hits - 1``, NULL when ``prev_hits`` is 0.
    """
    from quarry.functions.loans import week_start

    hits = tokenize(log).select("product", W.utc_day(W.event_time("date")).alias("day")).where(
        F.col("day").isNotNull()
    )
    weekly = hits.groupBy("product", week_start("day").alias("week_start")).agg(F.count(F.lit(1)).alias("hits"))
    # One row per product and week reaches this window, so a product's group is bounded by the weeks covered.
    w = Window.partitionBy("product").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev = F.when(F.date_add(prev_week, 7) == F.col("week_start"), F.lag("hits").over(w)).otherwise(F.lit(0))
    trend = weekly.withColumn("prev_hits", prev.cast("bigint"))
    return trend.select(
        "product", "week_start", "hits", "prev_hits",
        F.when(F.col("prev_hits") > 0, F.col("hits") / F.col("prev_hits") - 1.0).alias("change"),
    )
