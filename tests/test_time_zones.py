"""Times without a zone mean the same wherever the driver runs and whatever the session's zone is."""

import os
import subprocess
import sys

import pytest

SCRIPT = """
import datetime as dt, sys, tempfile
from pyspark.sql import functions as F
from larder.functions.columns import hour_start, hours_between, ts_literal
from larder.plans.build import load_incremental
from larder.session import build_session
from larder.sources.storage import Warehouse
spark = build_session("local[2]", conf={"spark.sql.session.timeZone": sys.argv[1], "spark.sql.shuffle.partitions": "2"})
one = spark.range(1)
text = one.select(ts_literal(dt.datetime(2024, 7, 1)).cast("string")).first()[0]
assert text == "2024-07-01 00:00:00", text
# The clocks go forward on this day, which has 24 hours all the same.
day = one.select(hours_between(ts_literal("2024-04-01"), ts_literal("2024-03-31"))).first()[0]
assert day == 24, day
gap = one.withColumn("t", ts_literal("2024-03-31 02:30:00"))
assert gap.select(hour_start("t").cast("string")).first()[0] == "2024-03-31 02:00:00"
rows = spark.range(48).select("id", (ts_literal("2024-07-01") + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("created_at"))
wh = Warehouse(spark, tempfile.mkdtemp(prefix="larder-zone-"))
load_incremental(wh, "t", rows)
load_incremental(wh, "t", rows)
assert wh.read("t").count() == 48, wh.read("t").count()
"""


@pytest.mark.parametrize("session_zone", ["UTC", "Europe/Zurich"])
def test_times_hold_in_any_zone(session_zone):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"TZ": "Europe/Zurich", "PYTHONPATH": root}
    done = subprocess.run([sys.executable, "-c", SCRIPT, session_zone], env=env, capture_output=True, text=True, timeout=200)
    assert done.returncode == 0, done.stderr[-2000:]
