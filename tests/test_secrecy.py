import subprocess
import sys
from pathlib import Path

# The script uses a dummy secret for this test only.
APPLICATION_SCRIPT = """
import sys
from pathlib import Path
from pyspark.sql import SparkSession
from wardline.operators.jobs import random_study_ids
from wardline.reports.jobs import obfuscated_counts

data_dir, folder = sys.argv[1:]
spark = SparkSession.builder.master("local[2]").config(map={
    "spark.ui.enabled": "false",
    "spark.sql.shuffle.partitions": "2",
    "spark.checkpoint.dir": f"{folder}/scratch",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.dir": f"{folder}/events",
}).getOrCreate()
for job in (random_study_ids, obfuscated_counts):
    assert job(spark, data_dir, "not a real secret").collect()
print(*(path.read_text()[-64:] for path in Path(folder, "scratch").rglob("key.txt")))
spark.stop()
"""


def test_keys_and_secret_do_not_leak_into_event_log(small_dir, tmp_path):
    (tmp_path / "events").mkdir()
    command = [sys.executable, "-c", APPLICATION_SCRIPT, small_dir, str(tmp_path)]
    keys = subprocess.check_output(
        command, cwd=Path(__file__).parents[1], timeout=600
    ).split()
    event_log = b"".join(
        path.read_bytes() for path in (tmp_path / "events").rglob("events_*")
    )

    assert len(set(keys)) == 2 and b"sha2(" in event_log
    assert not any(secret in event_log for secret in [*keys, b"not a real secret"])
