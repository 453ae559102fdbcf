"""What scoring by the language model shuffles. All texts are made up for the tests."""

import json
import subprocess
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parents[2]
RUN = """
import random, sys
from pyspark.sql import functions as F
from quarry.llm import language_model
from quarry.session import build_session
scratch, parts = sys.argv[1:]
spark = build_session("local[2]", shuffle_partitions=int(parts), extra={"spark.eventLog.enabled": "true", "spark.eventLog.dir": f"file://{scratch}",
    "spark.eventLog.compress": "false", "spark.eventLog.rolling.enabled": "false"})
rng = random.Random(5)
texts = spark.createDataFrame([(i, " ".join(f"w{rng.randrange(500)}" for _ in range(10))) for i in range(12000)], "doc_id long, text string").coalesce(2)
scores = language_model.score_texts(texts, F.when(F.col("doc_id") % 7 == 1, language_model.DELETED).otherwise(language_model.TRAIN))
assert scores.agg(F.count("score")).first()[0] == 12000
spark.stop()
"""


def test_shuffled_bytes_grow_with_the_texts_and_not_with_the_parts(tmp_path):
    """Larger tables are dealt into more parts, so what a text sends must not grow with their number."""
    shuffled = []
    for parts in (4, 64):
        (folder := tmp_path / str(parts)).mkdir()
        subprocess.run([sys.executable, "-c", RUN, str(folder), str(parts)], cwd=ROOT, check=True, timeout=300)
        ended = [json.loads(line) for log in folder.iterdir() if log.is_file() for line in log.read_text().splitlines() if '"SparkListenerTaskEnd"' in line]
        shuffled.append(sum(e["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Bytes Written"] for e in ended if e.get("Task Metrics")))
    assert 0 < shuffled[1] < 2 * shuffled[0], shuffled
