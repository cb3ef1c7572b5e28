"""Loading workouts into an external relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fitspark.schemas import WORKOUT_COLUMNS


def write_jdbc(workouts: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10000) -> None:
    """Append workout rows to a database table over JDBC.

    Every task writes its partition through its own connection in batches; the
    database must be reachable from all executors and its driver on their class path.
    """
    (
        workouts.select(*WORKOUT_COLUMNS)
        .write.option("batchsize", str(batch_size))
        .jdbc(url, table, mode="append", properties=properties or {})
    )
