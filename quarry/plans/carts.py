"""What surrounds an add-to-cart: the search before it, and the checkout that should follow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import weblog as W
from quarry.operators.latest import latest_value
from quarry.plans.weblogs import client_lines, search_terms

#: Hours after an add-to-cart in which a checkout is awaited.
PATIENCE_HOURS = 24


def search_before_cart(log: DataFrame) -> DataFrame:
    """For every add-to-cart the client's last search at or before it, however long ago; nulls without one."""
    lines = client_lines(log)
    carts = lines.where(W.product_rest("url") == "/add_to_cart").select(
        "line_id", "ip", "event_time", W.log_product("url").alias("product")
    )
    searches = lines.select("line_id", "ip", "event_time", W.search_query("url").alias("raw")).where("raw IS NOT NULL")
    # Searches without a term are none, so terms are decoded before the last search is chosen.
    searches = searches.join(search_terms(searches), "raw").select(
        "line_id", "ip", "event_time", F.struct("term", "event_time").alias("search")
    )
    events = carts.unionByName(searches, allowMissingColumns=True)
    return latest_value(events, "ip", "event_time", "line_id", "search").where("product IS NOT NULL").select(
        "line_id", "ip", "product", F.col("event_time").alias("cart_time"), "search.term",
        F.col("search.event_time").alias("search_time"),
    )


def cart_events(log: DataFrame) -> DataFrame:
    """Each add-to-cart and checkout once: ``ip, event_time, product``; a checkout has no product."""
    lines = client_lines(log)
    is_cart = W.product_rest("url") == "/add_to_cart"
    is_checkout = F.substring_index("url", "?", 1) == "/checkout"
    return (
        lines.where(is_cart | is_checkout)
        .select("ip", "event_time", F.when(is_cart, W.log_product("url")).alias("product"))
        .distinct()
    )


def without_checkout(events: DataFrame, hours: int = PATIENCE_HOURS) -> DataFrame:
    """The adds-to-cart among ``cart_events`` that no checkout of the client follows within ``hours``."""
    paid = F.when(F.col("product").isNull(), F.col("event_time"))
    followed = latest_value(events.withColumn("paid", paid), "ip", "event_time", "product", "paid", 3600, forward=True)
    in_time = F.col("paid") <= F.col("event_time") + F.make_interval(hours=F.lit(hours))
    return followed.where(F.col("product").isNotNull() & ~F.coalesce(in_time, F.lit(False))).select(
        "ip", "product", F.col("event_time").alias("cart_time")
    ).distinct()
