"""A plain local session, without a checkpoint folder, can run jobs that write."""

import os
import subprocess
import sys

SCRIPT = """
from pyspark.sql import SparkSession
from chartpulse.session import checkpoint_root, work_dir
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert not spark.conf.get("spark.checkpoint.dir", None)
path = work_dir(spark, "job")
spark.range(3).write.parquet(path)
assert spark.read.parquet(path).count() == 3
assert checkpoint_root(spark) == checkpoint_root(spark)
assert spark.range(3).checkpoint().count() == 3
print("written")
"""


def test_plain_local_session_can_write(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYSPARK_SUBMIT_ARGS"}
    env |= {"PYTHONPATH": root, "TMPDIR": str(tmp_path),
            "SPARK_CONF_DIR": str(tmp_path)}
    run = subprocess.run([sys.executable, "-c", SCRIPT], env=env, cwd=tmp_path,
                         capture_output=True, text=True, timeout=300)
    assert "written" in run.stdout, run.stderr[-2000:]
