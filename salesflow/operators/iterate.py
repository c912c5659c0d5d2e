"""Iteration state kept as small written tables, for iterative jobs.

An iterative job (graph propagation, PageRank) refers to the previous
iteration's state several times. Writing each state to the shared checkpoint
folder and reading it back makes every reference a plain file scan: plans stay
the same size every iteration, lineage is cut, and a lost executor only
recomputes the current step. A store removes only the folders it wrote
itself; a store reopened on an existing folder continues after its last
complete state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow.session import new_work_dir


class StateStore:
    """Writes successive iteration states under one fresh folder."""

    def __init__(self, spark: SparkSession, label: str, keep: int = 2, root: str | None = None):
        self.spark = spark
        self.root = root or new_work_dir(spark, label)
        self.keep = keep
        self._written: list[str] = []
        self._own: set[str] = set()
        self._steps = self._existing_steps()

    def _fs_and_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _existing_steps(self) -> int:
        """Continue numbering after complete states left by an earlier run of the same job."""
        fs, root = self._fs_and_path(self.root)
        if not fs.exists(root):
            return 0
        done = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("step-") and fs.exists(jvm_path(self.spark, f"{self.root}/{name}/_SUCCESS")):
                done.append(int(name[5:]))
        self._written = [f"{self.root}/step-{n:05d}" for n in sorted(done)]
        return max(done) + 1 if done else 0

    def latest(self) -> DataFrame | None:
        """The last complete state, or None."""
        return self.spark.read.parquet(self._written[-1]) if self._written else None

    def put(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next state and return it read back from the files."""
        path = f"{self.root}/step-{self._steps:05d}"
        self._steps += 1
        # a step folder without _SUCCESS (a crashed write) is replaced
        df.write.mode("overwrite").parquet(path)
        self._written.append(path)
        self._own.add(path)
        while len(self._written) > self.keep:
            old = self._written.pop(0)
            if old in self._own:
                self._remove(old)
        return self.spark.read.parquet(path)

    def _remove(self, path: str) -> None:
        fs, p = self._fs_and_path(path)
        fs.delete(p, True)


def jvm_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
