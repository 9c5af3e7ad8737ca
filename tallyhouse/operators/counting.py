"""Count a DataFrame's rows without an extra scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# `monotonically_increasing_id` starts at a multiple of this value in each partition.
_ROWS_PER_TASK = 2**33


class RowCounter:
    """Observes the row count during the first action on `rows`, which must read every row.

    Upstream of a shuffle, Spark double-counts tasks that are rerun, for example after executor
    loss. Each task therefore also reports its first row ID, so that reruns can be detected.
    """

    def __init__(self, df: DataFrame) -> None:
        self._table, self._seen = df, Observation()
        row_id = F.col("_row")
        first_row_ids = F.collect_list(F.when(row_id % _ROWS_PER_TASK == 0, row_id))
        self.rows = (
            df.withColumn("_row", F.monotonically_increasing_id())
            .observe(
                self._seen, F.count("*").alias("rows"), first_row_ids.alias("starts")
            )
            .drop("_row")
        )

    def total(self) -> int:
        """Return the exact count once an action has read rows. Rescans only if a task was rerun."""
        metrics = self._seen.get
        counted_once = len(set(metrics["starts"])) == len(metrics["starts"])
        return metrics["rows"] if counted_once else self._table.count()
