"""Result tables maintained by streaming queries, as logs of per-batch partial aggregates.

Plain Parquet has no upsert, so each micro-batch writes its own partial
aggregate at the result's grain into the partition ``batch_id=<n>``.  The
write replaces only that partition (dynamic partition overwrite), so a
micro-batch that is replayed after a failure or a restart overwrites its own
earlier output instead of adding to it: together with the query's checkpoint
the sink is exactly-once.

The current table sums the partials per key.  Every ``batches_per_base`` batches
they are folded into a base, a snapshot that replaces the one before once it is
complete; readers then leave the folded batches alone.  So the cost of a read
depends on the size of the result, not on how long the stream has run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from salesmart.sources.snapshots import covered, read_snapshot, write_snapshot


class DeltaLog:
    """Partial aggregates keyed by ``keys``, one partition per micro-batch.

    ``measures`` maps each measure column to how partials combine; every
    measure here is a sum (of revenue, units, amounts), which is exact when
    partials are added in any order.  ``batches_per_base`` must stay the same for
    the life of a log.
    """

    def __init__(self, path: str, schema: StructType, keys: Sequence[str], batches_per_base: int = 50):
        self.path = path.rstrip("/")
        self.batches_per_base = batches_per_base
        self.schema = schema
        self.keys = list(keys)
        self.measures = [f.name for f in schema.fields if f.name not in self.keys]

    @property
    def base_path(self) -> str:
        return f"{self.path}/base"

    def deltas_path(self, batch_id: int) -> str:
        """The folder that a batch shares with those that are folded together with it."""
        return f"{self.path}/deltas/{batch_id // self.batches_per_base}"

    def write(self, partial: DataFrame, batch_id: int) -> None:
        """Store the partial aggregate of one micro-batch, replacing any earlier attempt of it.

        The last batch of a folder folds it into the base.  The stream counts that batch as
        done only afterwards, so a fold that was stopped is repeated with it.
        """
        (
            partial.select(*self.schema.fieldNames())
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.deltas_path(batch_id))
        )
        if (batch_id + 1) % self.batches_per_base == 0:
            # The batch may have been empty, but counts as folded.
            self.compact(partial.sparkSession, batch_id)

    def _newer(self, spark: SparkSession) -> DataFrame:
        """The partials of batches that are not in the base; they lie in one folder."""
        covers = covered(spark, self.base_path)
        first = 0 if covers is None else covers + 1
        full = StructType([*self.schema.fields, StructField("batch_id", LongType(), True)])
        try:
            deltas = spark.read.schema(full).parquet(self.deltas_path(first))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return spark.createDataFrame([], full)
        return deltas.where(F.col("batch_id") >= first)

    def partials(self, spark: SparkSession) -> DataFrame:
        """All partial rows: the base and the batches after it."""
        base, newer = read_snapshot(spark, self.base_path), self._newer(spark).select(*self.schema.names)
        return newer if base is None else base.select(*self.schema.names).unionByName(newer)

    def current(self, spark: SparkSession, extra: Sequence[Column] = ()) -> DataFrame:
        """The partials summed per key."""
        sums = [F.sum(m).alias(m) for m in self.measures]
        return self.partials(spark).groupBy(*self.keys).agg(*sums, *extra)

    def compact(self, spark: SparkSession, last: int | None = None) -> None:
        """Fold all batches written so far, up to batch ``last``, into a new base."""
        if last is None:
            last = self._newer(spark).agg(F.max("batch_id")).first()[0]
        if last is not None:
            write_snapshot(self.current(spark), self.base_path, last)
