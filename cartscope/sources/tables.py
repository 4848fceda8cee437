"""Readers and writers for the shop tables.

Every reader binds columns by name to a fixed schema, so a file with extra or
reordered columns still loads correctly; nothing infers types at read time.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The event log as the shop delivers it, in its column order.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DecimalType(12, 2)),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# The saved cohort table: the event columns plus the cohort label.
COHORT_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("group_type", T.StringType())])


def table_path(data_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, casting each to its declared type
    (``try_cast`` so that a bad value becomes NULL instead of failing the job)."""
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_events(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    time_format: str = "yyyy-MM-dd HH:mm:ss",
) -> DataFrame:
    """Load an event log into the fixed nine-column schema.

    ``fmt`` is ``parquet`` or ``csv``. CSV is read as text with a header and
    bound by header name (never by position); ``event_time`` is parsed with
    ``time_format`` and a trailing `` UTC`` suffix is accepted.
    """
    if fmt == "parquet":
        return conform(spark.read.parquet(path), EVENT_SCHEMA)
    if fmt != "csv":
        raise ValueError(f"unsupported event format: {fmt}")
    raw = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').csv(path)
    missing = [c for c in EVENT_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"event file lacks columns: {missing}")
    ts = F.regexp_replace(F.col("event_time"), r" UTC$", "")
    typed = raw.withColumn("event_time", F.try_to_timestamp(ts, F.lit(time_format)).cast("timestamp_ntz"))
    return conform(typed, EVENT_SCHEMA)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path`` (overwriting), optionally partitioned."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"')
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_cohorts(units: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Save a labelled cohort table."""
    write_table(units.select(*[f.name for f in COHORT_SCHEMA.fields]), path, fmt)


def read_cohorts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reload a cohort table written by :func:`write_cohorts`."""
    if fmt == "csv":
        raw = spark.read.option("header", True).option("escape", '"').csv(path)
        return conform(raw, COHORT_SCHEMA)
    return conform(spark.read.format(fmt).load(path), COHORT_SCHEMA)


def register_views(**tables: DataFrame) -> None:
    """Make DataFrames queryable by SQL under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
