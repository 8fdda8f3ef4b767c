"""A local session works without any configured folder."""

from __future__ import annotations

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
SCRIPT = """
import sys
from kalam.plans.stores import upsert_master
from kalam.session import build_session
spark = build_session("local[2]", shuffle_partitions=2)
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert upsert_master(spark, sys.argv[1]).count() > 0
"""


def test_store_job_without_a_checkpoint_folder(data_root, tmp_path):
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": ROOT}
    done = subprocess.run([sys.executable, "-c", SCRIPT, os.path.join(data_root, "sf0.001")], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
