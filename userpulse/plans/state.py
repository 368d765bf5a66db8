"""A keyed current-state table per entity, merged from validated pages.

Each merge writes a new version of the table in a folder of its own:
  v=<n>/merged/  one row per batch merged so far
  v=<n>/rows/    the state after the n-th merge, one row per (entity, id)

The rows are written last, and a version without its finished rows does not count. So a
merge that stops at any point leaves the version before it, together with the batches
that one holds, and merging the same batches again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userpulse.operators import records as R
from userpulse.operators import responses


class CurrentStateStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> dict[int, bool]:
        """Number of every version begun, and whether it was finished."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        fs = path(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(path(self.root)):
            return {}
        names = [status.getPath().getName() for status in fs.listStatus(path(self.root))]
        return {int(n[2:]): fs.exists(path(f"{self.root}/{n}/rows/_SUCCESS")) for n in names if n.startswith("v=")}

    def _latest(self, part: str) -> DataFrame | None:
        done = [n for n, finished in self._versions().items() if finished]
        return self.spark.read.parquet(f"{self.root}/v={max(done)}/{part}") if done else None

    def state(self) -> DataFrame | None:
        return self._latest("rows")

    def merged_batches(self) -> DataFrame | None:
        return self._latest("merged")

    def merge(self, judged: DataFrame) -> None:
        """Merge every 'ok' page of `judged` that was not merged before."""
        pages = judged.where(F.col("verdict") == "ok")
        done = self.merged_batches()
        if done is not None:
            pages = pages.join(done, "batch_id", "left_anti")
        pages = pages.checkpoint()
        if pages.isEmpty():
            return
        merged = pages.select("batch_id")
        version = f"{self.root}/v={max(self._versions(), default=0) + 1}"
        state = R.merge_current_state(self.state(), responses.ok_records(pages))
        (merged if done is None else done.union(merged)).write.parquet(f"{version}/merged")
        state.write.parquet(f"{version}/rows")

    def view(self) -> DataFrame:
        state = self.state()
        if state is None:
            return self.spark.createDataFrame(
                [], "entity string, id bigint, record string, versions bigint, "
                    "first_seen date, last_seen date")
        return R.current_state_view(state)
