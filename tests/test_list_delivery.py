"""Documents reach their lists exactly once, also when a task fails on the way."""

import os
import subprocess
import sys
from collections import Counter

from logweave.sources import sinks
from logweave.sources.lists import FileListStore


class FailsOnce(FileListStore):
    """A store whose first client to stage a second batch breaks down."""

    def __init__(self, root):
        super().__init__(root)
        self.batches = 0

    def stage(self, key, values):
        staged = super().stage(key, values)
        self.batches += 1
        if self.batches == 2:
            try:
                os.close(os.open(self.root + "/failed", os.O_CREAT | os.O_EXCL))
            except FileExistsError:
                return staged
            raise RuntimeError("made to fail for the test")
        return staged


# A local session runs a task once; "local[2, 4]" repeats it up to four times.
RETRIED = """
import sys
from pyspark.sql import SparkSession
from logweave.sources import sinks
from tests.test_list_delivery import FailsOnce
spark = SparkSession.builder.master("local[2, 4]").config("spark.ui.enabled", "false").getOrCreate()
root = sys.argv[1]
rows = spark.range(5000, numPartitions=3).selectExpr("concat('list ', id % 3) as k", "cast(id as string) as v")
sinks.push_list_by_key(rows, "k", "v", lambda: FailsOnce(root))
"""


def test_a_failed_task_adds_nothing_twice(tmp_dir):
    subprocess.run([sys.executable, "-c", RETRIED, tmp_dir], check=True, capture_output=True, timeout=300)
    assert os.path.exists(tmp_dir + "/failed")
    store = FileListStore(tmp_dir)
    for k in range(3):
        assert sorted(map(int, store.read(f"list {k}"))) == list(range(k, 5000, 3))


def test_lists_keep_names_and_values(spark, tmp_dir):
    names = ["", ".", "a/b", "a%2Fb", "a b", "a+b", "é你", "plain.example.com"]
    values = ["", "two\nlines", "back\\slash", "\\n", "\\\\r\r", "é x"]
    rows = [(k, v) for k in names for v in values]
    sinks.push_list_by_key(spark.createDataFrame(rows, "k string, v string"), "k", "v", lambda: FileListStore(tmp_dir))
    assert Counter(map(tuple, FileListStore.read_all(spark, tmp_dir).collect())) == Counter(rows)
    assert sorted(FileListStore(tmp_dir).read("a+b")) == sorted(values)
