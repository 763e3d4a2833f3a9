"""Jobs run where only the driver can import the package."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
SCRIPT = f"""
import datetime as dt, sys
sys.path.insert(0, {ROOT!r})
from pyspark.sql import SparkSession
from replenish.models import attributions, seasonal, trees
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
nodes = trees.stand_in_nodes(spark, [(1.0, [(0, "x", 1.0, 1, 2, 0.0, 4), (1, None, None, None, None, 1.0, 2), (2, None, None, None, None, 3.0, 2)])])
rows = spark.createDataFrame([(0.5,), (2.0,)], "x double")
assert sorted(r["tree_pred"] for r in trees.score(rows, nodes).collect()) == [1.0, 3.0]
keyed = spark.createDataFrame([("c", dt.date(2020, 1, 1), 0.5)], "category string, order_date date, x double")
assert attributions.tree_attributions(keyed, nodes, ("x",)).count() == 1
days = spark.createDataFrame([("c", dt.date(2020, 1, 1) + dt.timedelta(days=k), 10 + k % 7) for k in range(60)], "category string, order_date date, quantity long")
assert seasonal.fit_seasonal(days).count() > 0
print("all ran")
"""


def test_workers_need_no_package(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert "all ran" in done.stdout, done.stderr[-3000:]
