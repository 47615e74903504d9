"""A copy of the access log for outsiders: clients can be told apart but not identified."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from quarry.functions import weblog as W
from quarry.plans.weblogs import parsed_lines

SHORTEST_SECRET = 16


def client_code(ip: Column, secret: bytes) -> Column:
    """Keyed digest (HMAC-SHA256, hexadecimal) of a client's address.

    Addresses are few enough to try them all against a plain digest, so the key
    is what protects them.  It must not be a literal of the query, which Spark
    writes to its event log: it travels inside the function's code instead.
    """
    if len(secret) < SHORTEST_SECRET:
        raise ValueError(f"the secret needs {SHORTEST_SECRET} bytes or more")

    def codes(ips: pd.Series) -> pd.Series:
        # A busy client fills much of a batch, so each address is hashed once per batch.
        known = {ip: hmac.new(secret, ip.encode("utf-8"), hashlib.sha256).hexdigest() for ip in ips.unique()}
        return ips.map(known)

    return pandas_udf(codes, StringType())(ip)


def log_for_sharing(log: DataFrame, secret: bytes, least_clients: int = 5) -> DataFrame:
    """Well-formed log lines without addresses, user names and query strings.

    The same secret gives a client the same code again.  A path, referring host
    or agent that fewer than ``least_clients`` clients have could give a client
    away and becomes null.
    """
    lines = log.where(W.is_well_formed("value")).withColumn("method", W.request_method("value"))
    fields = parsed_lines(lines, keep=("method",)).withColumn("path", W.url_path("url"))
    shared = fields
    for name in ("path", "referrer_host", "agent"):
        # Pairs are made distinct first, so a value that every line has does not meet in one task.
        common = (
            fields.select(F.col(name).alias("common"), "ip")
            .where("common IS NOT NULL")
            .distinct()
            .groupBy("common")
            .count()
            .where(F.col("count") >= least_clients)
            .select("common")
        )
        shared = shared.join(common, F.col(name) == F.col("common"), "left").withColumn(name, F.col("common")).drop("common")
    return shared.select(
        "line_id", client_code(F.col("ip"), secret).alias("client"), "event_time", "method", "path", "status", "bytes",
        "referrer_host", "agent",
    )
