import os
import subprocess
import sys
from pathlib import Path

import pyarrow as pa

import cabledger
from cabledger.llm.batches import CHUNK_BYTES, iter_text_chunks

SUBPROCESS_SCRIPT = f"""
import sys
sys.path.append({str(Path(cabledger.__file__).parents[1])!r})
from pyspark.sql import SparkSession
from cabledger.llm.simhash import with_fingerprints

spark = SparkSession.builder.master("local").config("spark.ui.enabled", False).getOrCreate()
before = spark.conf.getAll, dict(spark.sparkContext.environment)
for _ in range(2):
    assert with_fingerprints(spark.sql("SELECT '' AS text")).first().fingerprint == 0
assert (spark.conf.getAll, spark.sparkContext.environment) == before
"""


def test_chunks_are_bounded_and_do_not_split_texts():
    texts = [*[""] * 40_000, "x" * 3 * CHUNK_BYTES, None, "tail"]
    chunks = [chunk.to_pylist() for chunk in iter_text_chunks(pa.array(texts))]
    assert sum(chunks, []) == texts
    assert max(map(len, chunks)) < 20_000
    assert chunks[-1] == [None, "tail"]


def test_ships_package_to_workers_without_changing_session_config(tmp_path):
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", SUBPROCESS_SCRIPT]
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=300)
