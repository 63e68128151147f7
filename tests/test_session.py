"""Tests for Spark session configuration precedence."""

import os
import subprocess
import sys
from pathlib import Path

REPORT_SETTINGS_SCRIPT = """
from matinee.session import build_session

spark = build_session(settings={"spark.master": "local[1]", "spark.sql.shuffle.partitions": "5"})
print(*map(spark.conf.get, ["spark.sql.shuffle.partitions", "spark.sql.session.timeZone", "spark.ui.enabled"]))
"""


def test_config_precedence_is_explicit_then_spark_submit_then_defaults():
    submit_args = "--conf spark.sql.shuffle.partitions=7 --conf spark.sql.session.timeZone=Asia/Tokyo pyspark-shell"
    output = subprocess.check_output(
        [sys.executable, "-c", REPORT_SETTINGS_SCRIPT],
        cwd=Path(__file__).parents[1],
        env=os.environ | {"PYSPARK_SUBMIT_ARGS": submit_args},
        text=True,
        timeout=300,
    )
    assert output.split()[-3:] == ["5", "Asia/Tokyo", "false"]
