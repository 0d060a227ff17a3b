"""Continuous versions of the ingest, clean, quality, prevalence and scoring jobs.

Each query reads landing export files (:mod:`cardsentry.streaming.sources`)
and handles every micro-batch with ``foreachBatch``.  Every write of a
micro-batch is idempotent - it replaces the partition of that batch (the
export file, or the micro-batch id) - so when a restart re-runs a batch that
was written but not yet committed in the checkpoint, nothing is doubled.
Together with the source's file log this gives exactly-once results across
stops and restarts, whatever the trigger sizes.

Re-sent and late rows are handled by the silver merge, which compares new
rows with stored silver rather than with a time-bounded state: a duplicate
has the same event time as its first copy, so the comparison only reads
stored rows of the batch's event-time range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsentry.operators.assembly import FeatureBuilder, feature_ready, skip_report, to_ml_vector
from cardsentry.operators.models import score
from cardsentry.operators.prevalence import event_day
from cardsentry.operators.quality import quality_by_group, quality_summary
from cardsentry.plans.layers import merge_into_silver
from cardsentry.schema import FEATURES, INGESTED_AT, KEY, LABEL, LINEAGE, RAW_COLUMNS, SILVER_AT
from cardsentry.sources.tables import BatchTable


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_bronze_ingest(stream: DataFrame, bronze_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Appends each landing file to the bronze batch table, one load time per trigger."""
    spark = stream.sparkSession
    bronze = BatchTable(spark, bronze_path)

    def handle(batch: DataFrame, epoch: int) -> None:
        stamped = batch.select(*RAW_COLUMNS).withColumn(INGESTED_AT, F.lit(_now()).cast("timestamp"))
        bronze.write(stamped, F.col(LINEAGE))

    return _run(stream, handle, checkpoint, available_now, "bronze_ingest")


class SilverStream:
    """Cleans landing files into silver; optionally keeps quality, day counts and scores.

    Stored tables (all below ``base``): ``silver`` (batch table keyed by
    micro-batch), ``quality`` (one row of counters per micro-batch),
    ``daily_counts`` (rows and positives per event day per micro-batch),
    ``skips`` (rows that feature assembly will skip, per micro-batch) and
    ``scores`` (model scores of the rows each micro-batch inserted).
    """

    def __init__(self, spark: SparkSession, base: str, model=None, builder: FeatureBuilder | None = None):
        self.spark = spark
        self.base = base.rstrip("/")
        self.silver = BatchTable(spark, f"{self.base}/silver")
        self.quality = BatchTable(spark, f"{self.base}/quality")
        self.daily = BatchTable(spark, f"{self.base}/daily_counts")
        self.skips = BatchTable(spark, f"{self.base}/skips")
        self.scores = BatchTable(spark, f"{self.base}/scores")
        self.model = model
        self.builder = builder

    def handle(self, batch: DataFrame, epoch: int) -> None:
        rows = batch.select(*RAW_COLUMNS)
        rows.persist()
        try:
            bid = f"epoch-{epoch:09d}"
            merge_into_silver(rows, self.silver, bid)
            self.quality.write(quality_summary(rows).withColumn("epoch", F.lit(epoch)), F.lit(bid))
            inserted = self.silver.read_batch(bid)
            per_day = inserted.groupBy(event_day().alias("event_day")).agg(
                F.count(F.lit(1)).cast("bigint").alias("rows"),
                F.count_if(F.col(LABEL) == F.lit(1)).cast("bigint").alias("positives"),
            )
            self.daily.write(per_day, F.lit(bid))
            self.skips.write(skip_report(inserted, FEATURES), F.lit(bid))
            if self.model is not None and self.builder is not None:
                ready = feature_ready(inserted, self.builder.roles.features)
                scored = score(self.model, to_ml_vector(self.builder.transform(ready)), [KEY, LABEL])
                self.scores.write(scored, F.lit(bid))
        finally:
            rows.unpersist()

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return _run(stream, self.handle, checkpoint, available_now, None)

    def silver_rows(self) -> DataFrame:
        return self.silver.read().select(*RAW_COLUMNS, SILVER_AT)

    def daily_prevalence(self) -> DataFrame:
        per_day = self.daily.read().groupBy("event_day").agg(
            F.sum("rows").cast("bigint").alias("rows"), F.sum("positives").cast("bigint").alias("positives")
        )
        return per_day.withColumn("fraud_ratio", F.col("positives") / F.col("rows"))

    def assembly_skips(self) -> DataFrame:
        """Silver rows so far that feature assembly skips, per feature column and overall."""
        return self.skips.read().groupBy("column_name").agg(F.sum("skipped_rows").cast("bigint").alias("skipped_rows"))

    def scored_rows(self) -> DataFrame:
        return self.scores.read().select(KEY, LABEL, "prediction", "prob_one")


def start_quality_by_file(stream: DataFrame, report_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Writes each landing file's quality report once, keyed by the file (a rerun replaces it)."""
    spark = stream.sparkSession
    reports = BatchTable(spark, report_path)

    def handle(batch: DataFrame, epoch: int) -> None:
        reports.write(quality_by_group(batch.select(*RAW_COLUMNS)), F.col(LINEAGE))

    return _run(stream, handle, checkpoint, available_now, None)


def start_model_metrics(
    scores: DataFrame, result_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps every model's confusion counts per fold up to date as scores stream in.

    A score counts once per model and transaction, however late it or a retried
    copy of it arrives; the state therefore holds every scored transaction's key.
    The counts are a stateful streaming aggregation; each trigger rewrites the
    whole (small) result, so a re-run trigger changes nothing.
    """
    y, p = F.col(LABEL), F.col("prediction")
    once = scores.dropDuplicates(["model", KEY])
    counts = once.groupBy("model", "fold").agg(
        F.count_if((y == F.lit(1)) & (p == F.lit(1.0))).cast("bigint").alias("tp"),
        F.count_if((y == F.lit(0)) & (p == F.lit(1.0))).cast("bigint").alias("fp"),
        F.count_if((y == F.lit(0)) & (p == F.lit(0.0))).cast("bigint").alias("tn"),
        F.count_if((y == F.lit(1)) & (p == F.lit(0.0))).cast("bigint").alias("fn"),
        F.count_if(y.cast("double") == p).cast("bigint").alias("hits"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 from streamed confusion counts."""
    from cardsentry.functions.columns import harmonic_mean_or_zero, ratio, ratio_or_zero

    precision = ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fn"))
    return counts.select(
        "model",
        "fold",
        "tp",
        "fp",
        "tn",
        "fn",
        ratio(F.col("hits"), F.col("rows")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        harmonic_mean_or_zero(precision, recall).alias("f1"),
    )
