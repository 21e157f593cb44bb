"""Jobs find a checkpoint folder in a session without any setting."""

import os
import subprocess
import sys

PROGRAM = """
from basket.session import build_session
from basket.plans import reports
import sys
spark = build_session("local[2]", conf={"spark.sql.shuffle.partitions": "2"})
assert reports.abc_xyz(spark, sys.argv[1]).count() > 0
"""


def test_plain_session_runs_an_analysis(small):
    settings = {k: v for k, v in os.environ.items() if not k.startswith(("SPARK_CONF", "PYSPARK_SUBMIT"))}
    subprocess.run([sys.executable, "-c", PROGRAM, small], check=True, timeout=300, env=settings, cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
