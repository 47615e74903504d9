"""The log copy for outsiders: whole, consistent, and without anything that gives a client away."""

import hashlib
import hmac
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.functions.weblog import is_well_formed
from quarry.jobs import weblog_jobs
from quarry.plans.sharing import log_for_sharing
from quarry.plans.weblogs import parsed_lines

SECRET = b"made up for this test only"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_copy_equals_a_plain_python_version(spark, data_dir, tmp_path, name):
    log = weblog_jobs.access_log(spark, data_dir(name)).where(is_well_formed("value"))
    methods = {r["line_id"]: r["value"].split('"')[1].split(" ")[0] for r in log.select("line_id", "value").collect()}
    lines = [r.asDict() for r in parsed_lines(log).collect()]
    clients = defaultdict(set)
    for line in lines:
        line["path"] = re.split(r"[?#]", line["url"])[0]
        for field in ("path", "referrer_host", "agent"):
            clients[field, line[field]].add(line["ip"])

    def common(line, field):
        return line[field] if len(clients[field, line[field]]) >= 5 else None

    expected = sorted(
        (
            line["line_id"], hmac.new(SECRET, line["ip"].encode(), hashlib.sha256).hexdigest(), line["event_time"],
            methods[line["line_id"]], common(line, "path"), line["status"], line["bytes"], common(line, "referrer_host"),
            common(line, "agent"),
        )
        for line in lines
    )
    got = weblog_jobs.share_access_log(spark, data_dir(name), str(tmp_path / "copy"), SECRET)
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_secret_is_not_in_the_plan_and_must_be_long(spark, data_dir):
    log = weblog_jobs.access_log(spark, data_dir("sf0.001"))
    plan = log_for_sharing(log, SECRET)._jdf.queryExecution().toString()
    assert SECRET.decode() not in plan and SECRET.hex() not in plan.lower()
    with pytest.raises(ValueError):
        log_for_sharing(log, b"short")


def test_no_lines(spark, data_dir):
    log = weblog_jobs.access_log(spark, data_dir("sf0.001")).where(F.lit(False))
    assert log_for_sharing(log, SECRET).count() == 0
