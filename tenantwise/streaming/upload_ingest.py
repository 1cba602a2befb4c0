"""Continuous ingestion of expense uploads with per-tenant counters.

Files arriving under a source path are read as a stream with the declared
schema.  Each micro-batch is handled in ``foreachBatch`` and every write it
makes is keyed by the batch id (a ``batch_id=<n>`` partition overwritten
as a whole), so a batch replayed after a crash rewrites the same files: no
row is lost or counted twice, and the checkpoint resumes where it stopped.

Per batch:
* rows are grouped by every column (NULLs equal) to count copies;
* the distinct rows not seen in earlier batches are found with a null-safe
  anti-join against the ``seen`` table and appended to it;
* accepted new rows are appended to ``fact_expenses``;
* the per-tenant counters are rewritten as a new snapshot.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import NumericType, StructType

from tenantwise.operators.quality import required_columns
from tenantwise.sources.schemas import RAW_SCHEMAS

COUNTER_COLUMNS = ("records_received", "records_accepted", "duplicates_found", "anomalies_found")


class UploadIngestStream:
    def __init__(self, spark: SparkSession, source: str, state_dir: str,
                 schema: StructType = RAW_SCHEMAS["expenses"], domain: str = "finance",
                 files_per_batch: int | None = None):
        self.spark = spark
        self.source = source
        self.schema = schema
        self.required = required_columns(domain)
        self.files_per_batch = files_per_batch
        self.seen_path = os.path.join(state_dir, "seen")
        self.counters_path = os.path.join(state_dir, "counters")
        self.fact_path = os.path.join(state_dir, "fact_expenses")
        self.checkpoint = os.path.join(state_dir, "checkpoint")
        self.columns = [f.name for f in schema.fields]

    # ------------------------------------------------------------ per batch
    def _earlier(self, path: str, batch_id: int) -> DataFrame | None:
        try:
            df = self.spark.read.parquet(path)
        except Exception as exc:  # nothing written yet
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise
        return df.filter(F.col("batch_id") < batch_id)

    def _accepted(self) -> F.Column:
        dtypes = {f.name: f.dataType.simpleString() for f in self.schema.fields}
        ok = F.lit(True)
        for c in self.required:
            ok = ok & F.col(c).isNotNull()
            if dtypes[c] == "string":
                ok = ok & (F.col(c) != "")
        return ok

    def _negative(self) -> F.Column:
        neg = F.lit(False)
        for f in self.schema.fields:
            if isinstance(f.dataType, NumericType):
                neg = neg | F.coalesce(F.col(f.name) < 0, F.lit(False))
        return neg

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        cols = self.columns
        copies = batch.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).persist()
        seen = self._earlier(self.seen_path, batch_id)
        if seen is None:
            fresh = copies.select(*cols)
        else:
            s = seen.select(*cols).alias("s")
            cond = [F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in cols]
            fresh = copies.select(*cols).alias("n").join(s, cond, "left_anti")
        fresh = fresh.withColumn("batch_id", F.lit(batch_id)).persist()
        received = copies.groupBy("company_id").agg(F.sum("_copies").alias("received"))
        new_counts = fresh.groupBy("company_id").agg(
            F.count(F.lit(1)).alias("new_distinct"),
            F.count_if(self._accepted()).alias("accepted"),
            F.count_if(self._accepted() & self._negative()).alias("anomalies"))
        delta = received.join(new_counts, "company_id", "left").select(
            "company_id", F.col("received").alias("records_received"),
            F.coalesce(F.col("accepted"), F.lit(0)).alias("records_accepted"),
            (F.col("received") - F.coalesce(F.col("new_distinct"), F.lit(0))).alias("duplicates_found"),
            F.coalesce(F.col("anomalies"), F.lit(0)).alias("anomalies_found"))

        writer = {"partitionOverwriteMode": "dynamic"}
        fresh.write.mode("overwrite").options(**writer).partitionBy("batch_id").parquet(self.seen_path)
        (fresh.filter(self._accepted()).write.mode("overwrite").options(**writer)
         .partitionBy("batch_id").parquet(self.fact_path))

        previous = self._latest(self._earlier(self.counters_path, batch_id))
        merged = delta if previous is None else previous.unionByName(delta)
        snapshot = merged.groupBy("company_id").agg(*[F.sum(c).cast("long").alias(c) for c in COUNTER_COLUMNS])
        (snapshot.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").options(**writer)
         .partitionBy("batch_id").parquet(self.counters_path))
        copies.unpersist()
        fresh.unpersist()

    @staticmethod
    def _latest(snapshots: DataFrame | None) -> DataFrame | None:
        if snapshots is None:
            return None
        last = snapshots.agg(F.max("batch_id")).first()[0]
        if last is None:
            return None
        return snapshots.filter(F.col("batch_id") == last).select("company_id", *COUNTER_COLUMNS)

    # ---------------------------------------------------------------- run
    def start(self, available_now: bool = True) -> StreamingQuery:
        reader = self.spark.readStream.schema(self.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        stream = reader.parquet(self.source)
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def counters(self) -> DataFrame:
        """The latest per-tenant counters."""
        latest = self._latest(self._earlier(self.counters_path, 1 << 62))
        if latest is None:
            return self.spark.createDataFrame([], "company_id bigint, records_received bigint, "
                                                  "records_accepted bigint, records_rejected bigint, "
                                                  "duplicates_found bigint, anomalies_found bigint")
        return latest.select(
            "company_id", "records_received", "records_accepted",
            (F.col("records_received") - F.col("records_accepted")).alias("records_rejected"),
            "duplicates_found", "anomalies_found")

    def accepted_rows(self) -> DataFrame:
        return self.spark.read.parquet(self.fact_path)


def run_upload_ingest(spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every file available under ``source`` and return the counters."""
    job = UploadIngestStream(spark, source, state_dir, files_per_batch=files_per_batch)
    job.start(available_now=True).awaitTermination()
    return job.counters()
