"""Functions of the text operators must reach executors whose Python workers can't import this package."""

from __future__ import annotations

import os
import subprocess
import sys

from tests.conftest import scratch_dir

REPO = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

PROGRAM = f"""
import sys
sys.path.insert(0, {REPO!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
spark.sparkContext.setLogLevel("ERROR")
from reelstats.llm.fingerprints import containment, with_fingerprints
from reelstats.llm.token_counts import count_tokens
docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
found = with_fingerprints(docs, {{"text": "print"}}).select(containment("print", "print").alias("share"))
print("shares", sum(r.share for r in found.collect()), "tokens", sum(r.n_tokens for r in count_tokens(docs, {{b" a": -1.0, b" b": -1.0}}).collect()))
"""


def test_functions_travel_by_value():
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", PROGRAM], cwd=scratch_dir(), env=env, capture_output=True, text=True, timeout=600)
    assert "shares 2.0 tokens 2" in done.stdout, done.stderr[-2000:]
