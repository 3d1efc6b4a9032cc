"""Declared schemas of the delivery tables and readers that enforce them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

RAW_COLUMNS = [
    "market_id", "created_at", "actual_delivery_time", "store_id", "store_primary_category",
    "order_protocol", "total_items", "subtotal", "num_distinct_items", "min_item_price",
    "max_item_price", "total_onshift_dashers", "total_busy_dashers", "total_outstanding_orders",
    "estimated_order_place_duration", "estimated_store_to_consumer_driving_duration",
]

TEXT_COLUMNS = ["market_id", "store_id", "store_primary_category", "order_protocol"]
TIME_COLUMNS = ["created_at", "actual_delivery_time"]
INT_COLUMNS = ["total_items", "subtotal", "num_distinct_items", "min_item_price", "max_item_price"]
DOUBLE_COLUMNS = [
    "total_onshift_dashers", "total_busy_dashers", "total_outstanding_orders",
    "estimated_order_place_duration", "estimated_store_to_consumer_driving_duration",
]
COUNTERS = ["total_onshift_dashers", "total_busy_dashers", "total_outstanding_orders"]
ESTIMATES = ["estimated_order_place_duration", "estimated_store_to_consumer_driving_duration"]
PRICES = ["subtotal", "min_item_price", "max_item_price"]
NUMERIC_COLUMNS = INT_COLUMNS + DOUBLE_COLUMNS


def _type_of(name: str) -> T.DataType:
    if name in TIME_COLUMNS:
        return T.TimestampNTZType()
    if name in INT_COLUMNS:
        return T.IntegerType()
    if name in DOUBLE_COLUMNS:
        return T.DoubleType()
    return T.StringType()


DELIVERIES_SCHEMA = T.StructType(
    [T.StructField("delivery_id", T.LongType())] + [T.StructField(c, _type_of(c)) for c in RAW_COLUMNS]
)
DELIVERY_COLUMNS = [f.name for f in DELIVERIES_SCHEMA.fields]

EXPORT_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType())] + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
)

UPDATES_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("delivery_id", T.LongType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("actual_delivery_time", T.TimestampNTZType()),
    T.StructField("store_primary_category", T.StringType()),
    T.StructField("source", T.StringType()),
])

SNAPSHOTS_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("market_id", T.StringType()),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("total_onshift_dashers", T.DoubleType()),
    T.StructField("total_busy_dashers", T.DoubleType()),
    T.StructField("total_outstanding_orders", T.DoubleType()),
])

SCORES_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("delivery_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("scored_at", T.TimestampNTZType()),
    T.StructField("pred_baseline", T.DoubleType()),
    T.StructField("pred_short", T.DoubleType()),
    T.StructField("pred_medium", T.DoubleType()),
    T.StructField("pred_long", T.DoubleType()),
])

SCHEMAS = {
    "deliveries": DELIVERIES_SCHEMA,
    "delivery_export": EXPORT_SCHEMA,
    "delivery_updates": UPDATES_SCHEMA,
    "market_snapshots": SNAPSHOTS_SCHEMA,
    "model_scores": SCORES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, columns: list[str], what: str = "input") -> None:
    """Raise ``ValueError`` naming any required column the frame lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {missing}")


UTC_NAMES = {"UTC", "ETC/UTC", "GMT", "ETC/GMT", "Z", "+00:00", "UTC+00:00", "ZULU"}


def require_utc_session(spark: SparkSession) -> None:
    """Raise unless the session time zone is UTC.

    The tables hold zone-less UTC wall-clock times; Spark converts them through the session zone
    when taking differences, so any other zone would shift durations across daylight-saving changes.
    """
    tz = (spark.conf.get("spark.sql.session.timeZone", "UTC") or "UTC").upper()
    if tz not in UTC_NAMES:
        raise ValueError(f"set spark.sql.session.timeZone to UTC (it is {tz}); the tables hold UTC wall-clock times")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema; column pruning and filters reach the scan."""
    require_utc_session(spark)
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "deliveries")


def distinct_deliveries(df: DataFrame) -> DataFrame:
    """One row per delivery_id. Rows sharing an id are exact copies, so removing repeated rows does it.

    ``distinct`` runs as a hash aggregate keyed on the row (no sort, partial de-duplication in
    each task before the shuffle), and filters or column selections applied before it keep the
    result one row per id while reaching the Parquet scan.
    """
    return df.distinct()


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    return df.dropDuplicates([key])


def read_headed_csv(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """A headed CSV read with a declared schema: no inference pass, columns typed as declared.

    Fields that do not fit their declared type become NULL (PERMISSIVE mode); pass the export's
    all-text schema and ``sources.ingest.parse_export`` to validate and quarantine instead.
    Quoted fields may hold line breaks, for which a file must be read as a whole, by one task. Say
    ``line_breaks=False`` if they hold none: then several tasks share a large file.
    """
    return (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
            .option("multiLine", line_breaks).option("enforceSchema", False).csv(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Spark's own file system access (works for any scheme).

    Only a missing path gives False; any other fault is raised.
    """
    try:
        spark.read.format("text").load(path)
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
