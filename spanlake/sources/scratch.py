"""Shared scratch space for intermediate results that must survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from spanlake.sources.files import hadoop_path


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spanlake-"))
    return sc.getCheckpointDir()


class Scratch:
    """A uniquely named temporary directory, created under the checkpoint directory by default.

    It is deleted at the end of its `with` block, or otherwise on application exit unless `survives_exit` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent: str | None = None,
        survives_exit: bool = False,
    ):
        self.spark = spark
        self.root = (
            f"{(parent or checkpoint_root(spark)).rstrip('/')}/spanlake-{uuid4().hex}"
        )
        self._system, self._location = hadoop_path(spark, self.root)
        self._system.mkdirs(self._location)
        if not survives_exit:
            self._system.deleteOnExit(self._location)

    def path(self, name: str) -> str:
        """Return the path of `name` inside this directory."""
        return f"{self.root}/{name}"

    def keep(self, rows: DataFrame, name: str | None = None) -> DataFrame:
        """Materialize `rows` as Parquet in this directory and read them back.

        This truncates the lineage and gives the planner accurate size statistics.
        """
        path = self.path(name or uuid4().hex)
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def keep_measured(
        self, rows: DataFrame, name: str | None = None, /, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize `rows` with `keep` and compute the aggregate `metrics` in the same job."""
        observation = Observation()
        metric_exprs = (metric.alias(alias) for alias, metric in metrics.items())
        return (
            self.keep(rows.observe(observation, *metric_exprs), name),
            observation.get,
        )

    def remove(self, path: str) -> None:
        """Delete `path` recursively. Raise `ValueError` if it is not inside this directory."""
        if not path.startswith(f"{self.root}/") or ".." in path[len(self.root) :].split(
            "/"
        ):
            raise ValueError(f"{path} is not inside {self.root}")
        self._system.delete(hadoop_path(self.spark, path)[1], True)

    def close(self) -> None:
        """Delete this directory and its contents."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in scratch space that is retained until the application exits."""
    return Scratch(rows.sparkSession).keep(rows)
