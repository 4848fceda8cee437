"""Structured Streaming over delivered feed files.

Deliveries land as Parquet files of feed lines (``file_name, line_no,
delivered_at, line``) in a landing folder. Every job here reads that folder as
a stream and parses lines with the same rules as the batch ingest, each file by
its own header and from its first delivery only.

Aggregates are kept as keyed state in a :class:`StateTable`: a micro-batch adds
what its own rows say about each key, however late they are, and rewrites
nothing else. A batch replayed after a failure replaces its own part, so it
never counts twice. Progress lives in the query's checkpoint folder, where a
stopped query resumes. Each job comes with a function that reads its result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartscope.operators.cleaning import valid_events
from cartscope.operators.cohorts import GRAINS, three_way
from cartscope.plans.feed_jobs import write_feed_events
from cartscope.sources import storage
from cartscope.sources.feed import FEED_COLUMNS, LANDING_SCHEMA, file_headers, parse_lines, quarantine_rows
from cartscope.sources.state import StateTable, all_values, any_true
from cartscope.sources.tables import EVENT_COLUMNS


def delivered_lines(batch: DataFrame, batch_id: int, checkpoint: str) -> DataFrame:
    """The micro-batch's data lines, parsed, without those of redelivered files.

    Which delivery of a file counts, and its header, are remembered beside the
    checkpoint, so a file may arrive in several parts.
    """
    files = StateTable(
        batch.sparkSession,
        storage.join(checkpoint, "delivered_files"),
        "file_name string, delivered_at timestamp_ntz, _header array<string>",
        {"delivered_at": F.min, "_header": F.max},
    )
    known = files.read(before=batch_id).withColumnsRenamed({"delivered_at": "_before", "_header": "_known"})
    here = batch.groupBy("file_name").agg(F.min("delivered_at").alias("_now")).join(file_headers(batch), "file_name", "left").join(known, "file_name", "left")
    counted = files.add(
        here.select("file_name", F.coalesce("_before", "_now").alias("delivered_at"), F.coalesce("_known", "_header").alias("_header")), batch_id
    )
    fresh = batch.join(counted.select("file_name", "delivered_at"), ["file_name", "delivered_at"], "left_semi")
    return parse_lines(fresh, headers=counted.select("file_name", "_header"))


def _run(spark: SparkSession, landing_dir: str, checkpoint: str, files_per_trigger: int, take: Callable[[DataFrame, int], None]) -> None:
    """Give ``take`` the parsed lines of every micro-batch until all that has landed is done."""
    lines = spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)
    stream = lines.writeStream.foreachBatch(lambda batch, batch_id: take(delivered_lines(batch, batch_id, checkpoint), batch_id))
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def _keep(table: StateTable, landing_dir: str, checkpoint: str, files_per_trigger: int, state: Callable[[DataFrame], DataFrame]) -> None:
    """Add the ``state`` of each micro-batch's clean rows to ``table``."""

    def take(parsed: DataFrame, batch_id: int) -> None:
        table.add(state(valid_events(parsed.where("valid"))), batch_id)

    _run(table.spark, landing_dir, checkpoint, files_per_trigger, take)


def ingest_stream(
    spark: SparkSession, landing_dir: str, table_path: str, quarantine_path: str, checkpoint: str, files_per_trigger: int = 100
) -> None:
    """Append each micro-batch's valid rows to the partitioned event table
    (load id ``stream-<batch>``, replaced as a whole on replay) and its invalid
    lines to the quarantine table."""

    def take(parsed: DataFrame, batch_id: int) -> None:
        load_id = f"stream-{batch_id:08d}"
        write_feed_events(parsed.where("valid").select(*FEED_COLUMNS), table_path, load_id)
        quarantine_rows(parsed).withColumn("load_id", F.lit(load_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("load_id").parquet(quarantine_path)

    _run(spark, landing_dir, checkpoint, files_per_trigger, take)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """Rows the streaming ingest has written."""
    return spark.read.parquet(table_path).where(F.col("load_id").startswith("stream-")).select(*FEED_COLUMNS)


def _is(event_type: str) -> F.Column:
    return F.col("event_type") == event_type


def _clean_rows(spark: SparkSession, out: str) -> StateTable:
    schema = (
        "event_time timestamp_ntz, event_type string, product_id bigint, category_id bigint, category_code string, brand string, "
        "price decimal(12,2), user_id bigint, user_session string"
    )
    return StateTable(spark, out, schema, {})


def hourly_event_counts_stream(spark: SparkSession, landing_dir: str, out: str, checkpoint: str, files_per_trigger: int = 100) -> None:
    """Keep the distinct clean rows, of which :func:`hourly_event_counts` counts each once."""
    _keep(_clean_rows(spark, out), landing_dir, checkpoint, files_per_trigger, lambda rows: rows.select(*EVENT_COLUMNS))


def hourly_event_counts(spark: SparkSession, out: str) -> DataFrame:
    """Distinct clean rows per hour and behaviour so far."""
    hour = F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("window_start")
    return _clean_rows(spark, out).read().groupBy(hour, "event_type").agg(F.count("*").alias("events"))


def _active_users(spark: SparkSession, out: str) -> StateTable:
    return StateTable(spark, out, "day date, user_id bigint, shopped boolean", {"shopped": any_true})


def daily_active_users_stream(spark: SparkSession, landing_dir: str, out: str, checkpoint: str, files_per_trigger: int = 100) -> None:
    """Keep who was active on each day, and whether they carted or bought."""
    shopped = F.col("event_type").isin("cart", "purchase").alias("shopped")
    _keep(_active_users(spark, out), landing_dir, checkpoint, files_per_trigger, lambda rows: rows.select(F.to_date("event_time").alias("day"), "user_id", shopped))


def daily_active_users(spark: SparkSession, out: str) -> DataFrame:
    """Distinct users per day so far, and those among them who carted or bought."""
    return _active_users(spark, out).read().groupBy("day").agg(F.count("*").alias("users"), F.count_if("shopped").alias("shoppers"))


FUNNEL = ("view", "cart", "purchase")


def _daily_sessions(spark: SparkSession, out: str) -> StateTable:
    flags = ", ".join(f"{kind} boolean" for kind in FUNNEL)
    return StateTable(spark, out, f"day date, user_id bigint, user_session string, {flags}", dict.fromkeys(FUNNEL, any_true))


def session_funnel_stream(spark: SparkSession, landing_dir: str, out: str, checkpoint: str, files_per_trigger: int = 100) -> None:
    """Keep which funnel steps each session reached on each day. Rows without a
    session count for no step, but their day is kept too."""
    steps = [_is(kind).alias(kind) for kind in FUNNEL]
    day = F.to_date("event_time").alias("day")
    user = F.when(F.col("user_session").isNotNull(), F.col("user_id")).alias("user_id")
    _keep(_daily_sessions(spark, out), landing_dir, checkpoint, files_per_trigger, lambda rows: rows.select(day, user, "user_session", *steps))


def session_funnel(spark: SparkSession, out: str) -> DataFrame:
    """Distinct sessions per day that viewed, carted and bought, counted
    independently, for each day with any clean row."""
    counts = [F.count_if(F.col(kind) & F.col("user_session").isNotNull()).alias(f"{kind}_sessions") for kind in FUNNEL]
    return _daily_sessions(spark, out).read().groupBy("day").agg(*counts)


def _carted_items(spark: SparkSession, out: str) -> StateTable:
    schema = "user_id bigint, user_session string, product_id bigint, first_cart timestamp_ntz, has_purchase boolean, has_remove boolean"
    return StateTable(spark, out, schema, {"first_cart": F.min, "has_purchase": any_true, "has_remove": any_true})


def unit_labels_stream(spark: SparkSession, landing_dir: str, out: str, checkpoint: str, files_per_trigger: int = 100) -> None:
    """Keep each item's earliest cart time and whether it was bought or removed,
    so labels move from B to C or A as rows arrive."""
    state = [F.when(_is("cart"), F.col("event_time")).alias("first_cart"), _is("purchase").alias("has_purchase"), _is("remove_from_cart").alias("has_remove")]
    of_items = F.col("user_session").isNotNull() & ~_is("view")
    _keep(_carted_items(spark, out), landing_dir, checkpoint, files_per_trigger, lambda rows: rows.where(of_items).select(*GRAINS["item"], *state))


def unit_labels(spark: SparkSession, out: str) -> DataFrame:
    """Carted items so far with their cohort and earliest cart time."""
    carted = _carted_items(spark, out).read().where(F.col("first_cart").isNotNull())
    return carted.select(*GRAINS["item"], three_way(F.col("has_purchase"), F.col("has_remove")).alias("group_type"), "first_cart")


def _cart_closes(spark: SparkSession, out: str) -> StateTable:
    schema = "user_id bigint, user_session string, product_id bigint, first_cart timestamp_ntz, closes array<timestamp_ntz>"
    return StateTable(spark, out, schema, {"first_cart": F.min, "closes": all_values})


def cart_timeouts_stream(spark: SparkSession, landing_dir: str, out: str, checkpoint: str, files_per_trigger: int = 100) -> None:
    """Keep each item's earliest cart time and the times of its purchases and
    removals, so a late close or a late earlier cart still changes the answer."""
    t = F.col("event_time")
    state = [F.when(_is("cart"), t).alias("first_cart"), F.when(_is("cart"), F.array().cast("array<timestamp_ntz>")).otherwise(F.array(t)).alias("closes")]
    of_items = F.col("user_session").isNotNull() & ~_is("view")
    _keep(_cart_closes(spark, out), landing_dir, checkpoint, files_per_trigger, lambda rows: rows.where(of_items).select(*GRAINS["item"], *state))


def cart_timeouts(spark: SparkSession, out: str, timeout_minutes: int = 60) -> DataFrame:
    """Carted items with no purchase or removal within ``timeout_minutes`` of
    their earliest cart."""
    c = F.col("first_cart")
    limit = c + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(timeout_minutes))
    closed = F.exists("closes", lambda x: (x >= c) & (x <= limit))
    return _cart_closes(spark, out).read().where(c.isNotNull() & ~closed).select(*GRAINS["item"], c.alias("cart_time"))
