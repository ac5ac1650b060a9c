"""Batch opportunity detection over archived snapshot messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from spreadline import schemas
from spreadline.defaults import DETECTION_THRESHOLD_PCT
from spreadline.functions.times import MICROSECOND
from spreadline.operators import detection, messages
from spreadline.sources.archive import read_table
from spreadline.sources.folders import append_new
from spreadline.sources.scratch import materialize
from spreadline.sources.stores import open_history


def _read_archived_messages(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "price_messages")


def unpack_prices(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Explode well-formed messages into one typed row per exchange price and append to a table."""
    prices = messages.explode_prices(_read_archived_messages(spark, source))
    return append_new(prices, output, ["message_id", "exchange"], "ts")


def quarantine_messages(spark: SparkSession, source: str, quarantine: str) -> DataFrame:
    """Quarantine messages that detection cannot fully use, including their raw bytes."""
    rejects = messages.get_rejected_messages(_read_archived_messages(spark, source))
    return append_new(rejects, quarantine, ["message_id"], "arrived_at")


def backfill(
    spark: SparkSession,
    source: str,
    history: str,
    quarantine: str,
    threshold: float = DETECTION_THRESHOLD_PCT,
) -> DataFrame:
    """Detect opportunities in archived messages and upsert them into the history table.

    Late messages are included and malformed ones are quarantined. Returns the opportunities, each
    with a `merge_action` indicating whether its key was `inserted` or `replaced`.
    """
    is_malformed = col("reason").isNotNull()
    validated = (
        detection.with_sides(messages.decode(_read_archived_messages(spark, source)))
        .withColumn("reason", messages.malformed_reason())
        .withColumn("message", when(is_malformed, col("message")))
    )
    reject_cols = ("message_id", "arrived_at", "reason", "message")
    validated = materialize(
        validated.select(*reject_cols, "ts", "trading_pair", "buy", "sell"), "judged"
    )
    append_new(
        validated.filter(is_malformed).select(*reject_cols),
        quarantine,
        ["message_id"],
        "arrived_at",
    )

    table = open_history(spark, history)
    key_cols = list(schemas.OPPORTUNITY_KEY)
    row_struct = struct(*schemas.OPPORTUNITY_FIELDS)
    min_ts, max_ts = validated.agg(F.min("ts"), F.max("ts")).first()
    same_period = (
        table.recent(max_ts - min_ts + MICROSECOND, max_ts)
        if max_ts
        else table.opportunities()
    )
    existing = same_period.select(*key_cols, row_struct.alias("stored"))
    detected = detection.opportunities(
        detection.pool(validated.filter(~is_malformed)), threshold
    )
    merged = detected.join(existing, key_cols, "left").select(
        *schemas.OPPORTUNITY_FIELDS,
        when(col("stored").isNull(), "inserted")
        .otherwise("replaced")
        .alias("merge_action"),
        row_struct.eqNullSafe(col("stored")).alias("is_stored"),
    )
    merged = materialize(merged, "findings")
    table.upsert(merged.filter(~col("is_stored")))
    return merged.drop("is_stored")
