"""A session started elsewhere runs the package's Python functions on its executors."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_workers_find_the_package_from_another_folder(tmp_path):
    code = f"""
import sys
sys.path.insert(0, {ROOT!r})
from storelens.functions.udfs import html_unescape
from storelens.session import build_session
spark = build_session(master="local[1]")
print(spark.createDataFrame([("a &amp; b",)], "x string").select(html_unescape("x")).first()[0])
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"} | {"PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell"}
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert "a & b" in done.stdout, done.stderr[-2000:]
