"""Tables kept current by a stream: a whole version, and the changes of the batches since.

A change replaces all rows of an owner, which is a key such as a vessel or a
day. Layout of a table's folder:

``versions/<name>``
    All rows at one time. A version's folder is written once.
``heads``
    The number and name of each version, added once the version is complete.
    This one write switches readers and writers over.
``changes/after=V/batch=N``
    The rows that batch N put in the place of its owners' earlier ones, on top
    of version V, with a mark for each owner.

Readers open the last version and the changes after it alone, so that folding
the changes now and then keeps reads from growing with the number of batches.
Folders of earlier versions are left to the owner of the storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

MARK = "_owner_only"


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_batch(rows: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Replace partition ``batch=batch_id`` of the log at ``path``."""
    (
        rows.withColumn("batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("batch", *partitions)
        .parquet(path)
    )


class ChangeTable:
    """Rows of ``schema`` that batches replace owner by owner.

    Owner columns are never null. One writer at a time; a batch that is run
    again writes the same change again. ``before`` makes a batch see only the
    ones before it, also when it is run again after a stop.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, owner: Sequence[str]):
        self.spark, self.root, self.owner = spark, root, list(owner)
        self.none = spark.createDataFrame([], schema)

    def _head(self) -> tuple[int, str | None]:
        heads = read_table(self.spark, f"{self.root}/heads")
        row = None if heads is None else heads.agg(F.max(F.struct("number", "name"))).first()[0]
        return (0, None) if row is None else (row.number, row.name)

    def _changes(self, number: int, before: int | None) -> DataFrame | None:
        log = read_table(self.spark, f"{self.root}/changes/after={number}")
        return log if log is None or before is None else log.where(F.col("batch") < before)

    def write(self, rows: DataFrame, owners: DataFrame, batch_id: int) -> None:
        """Let ``rows`` replace all rows of ``owners``; an owner without rows has none from now on."""
        marks = owners.select(*self.owner).distinct().withColumn(MARK, F.lit(True))
        change = rows.select(self.none.columns).withColumn(MARK, F.lit(False)).unionByName(marks, allowMissingColumns=True)
        write_batch(change, f"{self.root}/changes/after={self._head()[0]}", batch_id)

    def current(self, before: int | None = None) -> DataFrame:
        """Every owner's rows from the last batch that wrote them, of batches earlier than ``before`` if given."""
        number, name = self._head()
        rows = self.none if name is None else self.spark.read.schema(self.none.schema).parquet(f"{self.root}/versions/{name}")
        changes = self._changes(number, before)
        if changes is None:
            return rows
        last = changes.groupBy(*self.owner).agg(F.max("batch").alias("batch"))
        new = changes.join(last, [*self.owner, "batch"]).where(~F.col(MARK))
        return rows.join(last, self.owner, "left_anti").select(self.none.columns).unionByName(new.select(self.none.columns))

    def fold(self, before: int | None = None) -> None:
        """Make the current rows a version of their own; without changes, nothing happens.

        Changes of ``before`` and later batches are left out, and those batches
        must run again. A stop at any point leaves either the old version with
        its changes or the new one.
        """
        number, _ = self._head()
        changes = self._changes(number, before)
        if changes is None or changes.isEmpty():
            return
        name = uuid.uuid4().hex
        self.current(before).write.option("compression", "zstd").parquet(f"{self.root}/versions/{name}")
        self._switch(number + 1, name)

    def _switch(self, number: int, name: str) -> None:
        head = self.spark.createDataFrame([(number, name)], "number long, name string").coalesce(1)
        head.write.mode("append").parquet(f"{self.root}/heads")
