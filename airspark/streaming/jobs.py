"""Streaming versions of the hourly refresh jobs.

Each job reads a landed table as a file stream, keeps its progress in a
checkpoint folder and writes an exactly-once result: append sinks use the
file sink's commit log, keyed results are merged per micro-batch with
idempotent upserts (see ``tables.upsert``), so a replayed batch after a
restart neither loses nor repeats rows.  ``run`` drains what is available
(``availableNow``) and stops; a long-running deployment passes its own
trigger instead.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airspark.columns import KEY, POLLUTANTS, VALUES
from airspark.functions.aqi import health_category, overall_index
from airspark.operators.readings import READING_ORDER, exact_mean, snapshot_hourly_readings
from airspark.plans.features import enhanced_features
from airspark.sources.archive import clean_archive
from airspark.sources.live import parse_live
from airspark.sources.requests import rejected_requests, valid_requests, validate_requests
from airspark.streaming.tables import read_table, station_bucket, upsert


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def snapshot_ingest(stream: DataFrame, sink: str, checkpoint: str, drop_repeats: bool = False,
                    trigger: dict | None = None) -> StreamingQuery:
    """Append poll-log rows to the reading table as they arrive, keeping both times.

    With ``drop_repeats`` a reading already seen for (station_id, observed_at)
    within a 3-day watermark on observed_at is dropped, so its first poll stays.
    """
    cols = [KEY, "observed_at", "polled_at"] + POLLUTANTS + ["aqi_index"]
    df = stream.select(*cols)
    if drop_repeats:
        df = df.withWatermark("observed_at", "3 days").dropDuplicatesWithinWatermark([KEY, "observed_at"])
    return _start(df.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, trigger)


def _batch_writer(fn: Callable[[DataFrame, int], None]):
    def call(batch: DataFrame, batch_id: int) -> None:
        if batch.limit(1).collect():
            fn(batch, batch_id)
    return call


def daily_index(stream: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Daily means and index per station from the streamed poll log.

    Each micro-batch updates the hourly reading table (latest poll wins per
    station and observed hour), then recomputes the station-days it touched
    from that table and replaces them in the daily table.  Late readings
    repair their day whenever they arrive, so the final table equals the
    batch result, open days included.
    """
    hourly_path, daily_path = f"{table_dir}/hourly", f"{table_dir}/daily"

    def merge(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        polls = batch.withColumn("date", F.to_date("observed_at"))
        reduced = snapshot_hourly_readings(polls.drop("date")).withColumn("date", F.to_date("observed_at"))
        upsert(reduced.drop("n_polls"), hourly_path, [KEY, "observed_at"], "date", order=READING_ORDER)
        touched = reduced.select(KEY, "date").distinct()
        dates = [r[0] for r in touched.select("date").distinct().collect()]
        hourly = spark.read.parquet(hourly_path).filter(F.col("date").isin(dates)).join(touched, [KEY, "date"],
                                                                                       "left_semi")
        days = hourly.groupBy(KEY, "date").agg(
            F.avg(F.col("aqi_index").cast("double")).alias("provider_index"),
            F.count(F.lit(1)).alias("n_hours"),
            *[exact_mean(p).alias(p) for p in POLLUTANTS])
        days = days.select(KEY, "date", overall_index().alias("aqi_index"), "provider_index", "n_hours", *POLLUTANTS)
        upsert(days, daily_path, [KEY, "date"], "date")

    return _start(stream.writeStream.foreachBatch(_batch_writer(merge)), checkpoint, trigger)


def feature_refresh(stream: DataFrame, table_dir: str, checkpoint: str, prefill: bool = True,
                    trigger: dict | None = None) -> StreamingQuery:
    """Keep the keyed daily feature table current as archive rows arrive.

    Archive rows are kept per station bucket; each micro-batch recomputes
    the feature rows of the buckets it touched (stations never mix, so the
    other buckets stay valid) and replaces those buckets.
    """
    raw_path, feat_path = f"{table_dir}/archive", f"{table_dir}/features"

    def merge(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        rows = clean_archive(batch).withColumn("bucket", station_bucket(F.col(KEY)))
        upsert(rows, raw_path, [KEY, "date"], "bucket", order=["exported_at"] + VALUES)
        buckets = [r[0] for r in rows.select("bucket").distinct().collect()]
        if not buckets:  # no row with a usable date, so nothing to store or to read back
            return
        stored = spark.read.parquet(raw_path).filter(F.col("bucket").isin(buckets)).drop("bucket", "exported_at")
        feats = enhanced_features(stored, prefill).withColumn("bucket", station_bucket(F.col(KEY)))
        upsert(feats, feat_path, [KEY, "date"], "bucket", replace_partitions=True)

    return _start(stream.writeStream.foreachBatch(_batch_writer(merge)), checkpoint, trigger)


def live_index(stream: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Latest live reading and status per station; an older late reading never wins."""
    path = f"{table_dir}/latest"

    def merge(batch: DataFrame, _batch_id: int) -> None:
        parsed = parse_live(batch)
        latest = (parsed.groupBy(KEY).agg(F.max(F.struct("fetched_at", "status", "aqi")).alias("r"))
                  .select(KEY, "r.fetched_at", "r.aqi", "r.status")
                  .withColumn("bucket", station_bucket(F.col(KEY))))
        upsert(latest, path, [KEY], "bucket", order=["fetched_at", "status", "aqi"])

    return _start(stream.writeStream.foreachBatch(_batch_writer(merge)), checkpoint, trigger)


def category_changes(stream: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep what is needed to tell each change of a station's health category (see ``read_category_changes``).

    Good readings are kept by day.  A batch rewrites only its own days: for each of them, every station's first
    reading and those that differ in category from the one before.  Late readings thus correct their day.
    """
    readings_path, marks_path = f"{table_dir}/readings", f"{table_dir}/marks"

    def merge(batch: DataFrame, _batch_id: int) -> None:
        good = parse_live(batch).filter("status = 'ok'").select(KEY, "fetched_at", "aqi", F.to_date("fetched_at").alias("day"))
        upsert(good, readings_path, [KEY, "fetched_at"], "day", order=["aqi"])
        days = [r[0] for r in good.select("day").distinct().collect()]
        if not days:
            return
        stored = batch.sparkSession.read.parquet(readings_path).filter(F.col("day").isin(days))
        marks = _changed(stored.withColumn("category", health_category(F.col("aqi"))), KEY, "day")
        upsert(marks.select(KEY, "fetched_at", "aqi", "category", "day"), marks_path, [KEY, "fetched_at"], "day", replace_partitions=True)

    return _start(stream.writeStream.foreachBatch(_batch_writer(merge)), checkpoint, trigger)


def _changed(readings: DataFrame, *group: str) -> DataFrame:
    """The first reading of each group, and those whose category isn't that of the one before."""
    order = Window.partitionBy(*group).orderBy("fetched_at")
    before = readings.withColumns({"previous_category": F.lag("category").over(order), "worse": F.col("aqi") > F.lag("aqi").over(order)})
    return before.filter(~F.col("previous_category").eqNullSafe(F.col("category")))


def read_category_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each reading whose category differs from the station's previous one; ``worse``: it is the less healthy one.

    A day's last mark has the category in which the day ends, so the marks alone tell the changes between days.
    """
    marks = read_table(spark, f"{table_dir}/marks", f"{KEY} long, fetched_at timestamp, aqi double, category string, day date")
    return _changed(marks, KEY).select(KEY, "fetched_at", "aqi", "category", "previous_category", "worse")


def request_scoring(stream: DataFrame, table_dir: str, checkpoint: str, score: Callable[[DataFrame], DataFrame],
                    trigger: dict | None = None) -> StreamingQuery:
    """Validate and score requests as they arrive; rejects go to their own table.

    Scoring is stateless per row.  Retries repeat a request_id; results are
    upserted by request_id, so a retry (or a replayed batch) is scored once.
    """
    scored_path, rejects_path = f"{table_dir}/scored", f"{table_dir}/rejects"

    def merge(batch: DataFrame, _batch_id: int) -> None:
        checked = validate_requests(batch)
        day = F.to_date("received_at")
        upsert(score(valid_requests(checked)).withColumn("day", day), scored_path, ["request_id"], "day")
        upsert(rejected_requests(checked).withColumn("day", day), rejects_path, ["request_id"], "day")

    return _start(stream.writeStream.foreachBatch(_batch_writer(merge)), checkpoint, trigger)
