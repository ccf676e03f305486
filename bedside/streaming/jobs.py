"""Streaming jobs over arriving chart events and notes.

Sources are Parquet files arriving in a folder. Every job keeps a
checkpoint, so a stopped job restarts where it left off without losing or
repeating rows. Keyed aggregates keep their running state in Spark's state
store with no watermark: late rows (stored days after they were charted) are
still counted. Results per key go to an :class:`UpsertLog`; token lists go to
the exactly-once Parquet file sink.

Each job runs until the rows available at start are processed
(``availableNow``) and returns the resulting table; pass ``trigger`` to run it
continuously instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bedside.functions.text import clean_text, clean_tokens, long_terms
from bedside.operators.features import wide_item_stats
from bedside.operators.text_model import TextModel
from bedside.plans.mortality import text_model
from bedside.presets import HEART_RATE_ITEM, VITAL_ITEMS
from bedside.session import work_path
from bedside.sources.schemas import SCHEMAS
from bedside.sources.tables import read_table, table_path
from bedside.streaming.upsert import UpsertLog


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its result table."""

    checkpoint: str
    table: str

    @staticmethod
    def under(root: str) -> "StreamPaths":
        return StreamPaths(f"{root}/checkpoint", f"{root}/table")


def read_stream(spark: SparkSession, folder: str, schema: StructType, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files arriving in ``folder`` (optionally only names matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _source(spark: SparkSession, base_dir: str, name: str, source_dir: str | None, max_files: int | None) -> DataFrame:
    """Stream ``source_dir``, or else the table ``name``, which may be a single file or a folder of files."""
    table = table_path(base_dir, name)
    if not source_dir and any(f.endswith(f"/{name}.parquet") for f in spark.read.parquet(table).inputFiles()[:1]):
        return read_stream(spark, base_dir, SCHEMAS[name], glob=f"{name}.parquet", max_files_per_trigger=max_files)
    return read_stream(spark, source_dir or table, SCHEMAS[name], max_files_per_trigger=max_files)


def _run(writer, trigger: dict | None) -> StreamingQuery:
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if not trigger:
        query.awaitTermination()
    return query


def _paths(spark: SparkSession, name: str, paths: StreamPaths | None) -> StreamPaths:
    return paths or StreamPaths.under(work_path(spark, name))


def streaming_heart_rate_range(spark: SparkSession, base_dir: str, paths: StreamPaths | None = None,
                               source_dir: str | None = None, max_files: int | None = None,
                               trigger: dict | None = None) -> DataFrame:
    """Running lowest and highest heart rate per patient, upserted by patient as events arrive."""
    p = _paths(spark, "streaming_heart_rate_range", paths)
    events = _source(spark, base_dir, "chartevents", source_dir, max_files)
    ranges = events.where(F.col("itemid") == F.lit(HEART_RATE_ITEM)).groupBy("subject_id").agg(
        F.min("valuenum").alias("min_hr"), F.max("valuenum").alias("max_hr"))
    log = UpsertLog(p.table, ["subject_id"])
    _run(ranges.writeStream.outputMode("update").foreachBatch(log.write_batch)
         .option("checkpointLocation", p.checkpoint), trigger)
    return log.current(spark)


def streaming_stay_vital_features(spark: SparkSession, base_dir: str, paths: StreamPaths | None = None,
                                  source_dir: str | None = None, max_files: int | None = None,
                                  trigger: dict | None = None) -> DataFrame:
    """Per-stay vital features kept current as chart events arrive, upserted by ICU stay."""
    p = _paths(spark, "streaming_stay_vital_features", paths)
    events = _source(spark, base_dir, "chartevents", source_dir, max_files)
    wide = wide_item_stats(events, "icustay_id", "itemid", "valuenum", VITAL_ITEMS, min_rows=2)
    log = UpsertLog(p.table, ["icustay_id"])
    _run(wide.writeStream.outputMode("update").foreachBatch(log.write_batch)
         .option("checkpointLocation", p.checkpoint), trigger)
    return log.current(spark)


def vitals_features_streaming_upsert(spark: SparkSession, base_dir: str, paths: StreamPaths | None = None,
                                     source_dir: str | None = None, max_files: int | None = None,
                                     trigger: dict | None = None) -> DataFrame:
    """The wide hypertension feature table maintained incrementally, upserted by admission.

    Chart rows stream in; the cohort is a static table joined to each
    micro-batch's changed admissions for their label and split.
    """
    p = _paths(spark, "vitals_features_streaming_upsert", paths)
    charts = _source(spark, base_dir, "hypertension_charts", source_dir, max_files)
    cohort = read_table(spark, base_dir, "hypertension_patients").select("hadm_id", "hypertension", "train")
    wide = wide_item_stats(charts, "hadm_id", "itemid", "valuenum", VITAL_ITEMS, min_rows=2)
    log = UpsertLog(p.table, ["hadm_id"], transform=lambda batch: batch.join(cohort, on="hadm_id", how="left"))
    _run(wide.writeStream.outputMode("update").foreachBatch(log.write_batch)
         .option("checkpointLocation", p.checkpoint), trigger)
    cols = ["hadm_id"] + [f"{n}_{s}" for n in VITAL_ITEMS.values() for s in ("min", "max", "mean")]
    return log.current(spark).select(*cols, "hypertension", "train")


def streaming_note_cleaning(spark: SparkSession, base_dir: str, paths: StreamPaths | None = None,
                            source_dir: str | None = None, max_files: int | None = None,
                            trigger: dict | None = None) -> DataFrame:
    """Token lists of arriving notes, appended exactly once to the token table."""
    p = _paths(spark, "streaming_note_cleaning", paths)
    notes = _source(spark, base_dir, "noteevents", source_dir, max_files)
    tokens = notes.select("row_id", "subject_id", "hadm_id", "category",
                          clean_tokens("text", lowercase=True).alias("tokens"))
    tokens = tokens.withColumn("n_tokens", F.size("tokens"))
    _run(tokens.writeStream.format("parquet").outputMode("append").option("path", p.table)
         .option("checkpointLocation", p.checkpoint), trigger)
    return spark.read.parquet(p.table)


def streaming_note_mortality_scores(spark: SparkSession, base_dir: str, paths: StreamPaths | None = None,
                                    model_path: str | None = None, source_dir: str | None = None,
                                    max_files: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Score every arriving note with the persisted text mortality model, one row for each row id.

    Without ``model_path`` the model lies beside the result table: it is fitted
    on the notes extract if none is there yet, and a restarted job goes on with
    the saved one. The stream always scores with the loaded copy.
    """
    p = _paths(spark, "streaming_note_mortality_scores", paths)
    own = model_path is None
    model_path = model_path or f"{p.table}_model"
    try:
        model = TextModel.load(spark, model_path)
    except AnalysisException:
        if not own:
            raise
        text_model(read_table(spark, base_dir, "adult_notes")).save(spark, model_path)
        model = TextModel.load(spark, model_path)
    notes = _source(spark, base_dir, "noteevents", source_dir, max_files)
    docs = notes.select("row_id", "hadm_id", long_terms(clean_text("text", lowercase=False)).alias("terms"))
    log = UpsertLog(p.table, ["row_id"], transform=lambda batch: model.score(batch).drop("prediction"))
    _run(docs.writeStream.foreachBatch(log.write_batch).option("checkpointLocation", p.checkpoint), trigger)
    return log.current(spark)
