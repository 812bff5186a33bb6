"""Tables kept current by committed versions.

Each update writes the whole table as a new folder ``data/attempt=<uuid>`` and,
once that write has finished, a one-row marker under ``committed/``. Nothing is
ever overwritten or deleted: an attempt cut short has no marker, and readers
take the version committed last, whichever job or checkpoint it came from. A
marker also names the inputs that its version holds, so that input delivered
again is recognised.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

MARKER = T.StructType(
    [
        T.StructField("committed_ns", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("inputs", T.ArrayType(T.StringType())),
    ]
)

_STORE = "spark.sql.streaming.stateStore"
DISK_STATE = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
"""Settings that keep a stream's state on disk, with bounded memory and no look-up just to count its rows."""


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state on disk, unless the session chooses a state store itself."""
    if spark.conf.get(f"{_STORE}.providerClass", None) is not None:
        yield
        return
    added = [name for name in DISK_STATE if spark.conf.get(name, None) is None]
    try:
        for name in added:
            spark.conf.set(name, DISK_STATE[name])
        yield
    finally:
        for name in added:
            spark.conf.unset(name)


def latest_version(spark: SparkSession, root: str) -> Row | None:
    """The marker of the version committed last under ``root``, or None before the first."""
    try:
        markers = spark.read.schema(MARKER).option("recursiveFileLookup", "true").parquet(f"{root}/committed")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return markers.orderBy(F.desc("committed_ns"), "attempt").first()


def latest_path(spark: SparkSession, root: str) -> str | None:
    """The folder that holds the newest version's data, or None before the first."""
    latest = latest_version(spark, root)
    return None if latest is None else f"{root}/data/attempt={latest.attempt}"


def commit_version(spark: SparkSession, root: str, write: Callable[[str], None], inputs: Sequence[str] = ()) -> None:
    """Have ``write`` store the whole table in a new folder, then make that the current version."""
    latest, attempt = latest_version(spark, root), uuid.uuid4().hex
    write(f"{root}/data/attempt={attempt}")
    committed = max(time.time_ns(), latest.committed_ns + 1 if latest else 0)
    marker = spark.createDataFrame([(committed, attempt, list(inputs))], MARKER)
    marker.coalesce(1).write.parquet(f"{root}/committed/{attempt}")


def read_latest_version(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest committed version of the table under ``root``; no rows before the first."""
    path = latest_path(spark, root)
    return spark.createDataFrame([], schema) if path is None else spark.read.schema(schema).parquet(path)


def apply_input(
    spark: SparkSession, root: str, schema: T.StructType, name: str, merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Bring the table under ``root`` up to date with the input called ``name`` and return it.

    ``merge`` gets the current rows and returns the new ones. An input whose
    name the table already holds changes nothing.
    """
    latest = latest_version(spark, root)
    applied = latest.inputs if latest else []
    if name not in applied:
        merged = merge(read_latest_version(spark, root, schema)).select(*[F.col(f.name).cast(f.dataType) for f in schema])
        commit_version(spark, root, merged.write.parquet, [*applied, name])
    return read_latest_version(spark, root, schema)


def run_complete(aggregate: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a complete-mode aggregate that commits its result under ``root`` after each batch.

    With ``available_now`` the query processes everything that has arrived and
    stops; otherwise it keeps running on new input.
    """
    writer = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, _: commit_version(batch.sparkSession, root, batch.write.parquet))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_append(
    rows: DataFrame, path: str, checkpoint: str, available_now: bool = True, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Start an append-mode query into a Parquet folder; Spark's file sink commits each
    batch once, so a restart neither loses nor repeats rows. What it has to remember may
    grow with the rows, so that is kept on disk."""
    writer = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(*partition_by)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with disk_state(rows.sparkSession):
        return writer.start(path)
