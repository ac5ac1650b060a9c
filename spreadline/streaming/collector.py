"""Jobs that combine the tick stream with the exchange response stream.

Each stream must be in time order, but either may run ahead of the other. A tick is *finalized* once
a later response has been seen, because all responses up to that tick have then arrived.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from spreadline import schemas
from spreadline.defaults import POLL_INTERVAL
from spreadline.functions.times import timestamp_literal
from spreadline.operators import collectors, messages, snapshots
from spreadline.operators.lookups import salted_grid_join
from spreadline.operators.payloads import validate_entries, get_parse_status
from spreadline.operators.quotes import FEED_KEY, build_snapshots, latest
from spreadline.sources.archive import load, load_tables
from spreadline.sources.files import Location
from spreadline.sources.keyed_table import KeyedTable
from spreadline.sources.scratch import persisted, staged
from spreadline.sources.topics import publish_messages
from spreadline.streaming.carry import BatchStateStore
from spreadline.streaming.runtime import StreamRun

_QUOTE_STATE_SCHEMA = "exchange string, trading_pair string, observed_at timestamp_ntz, seq bigint, price double"
_PARSE_STATUS_STATE_SCHEMA = (
    "payload_id bigint, exchange string, fetched_at timestamp_ntz, is_readable boolean"
)


def _process_combined_streams(
    responses_df: DataFrame,
    ticks_path: str,
    run: StreamRun,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Union the response and tick streams and run `write_batch` on each micro-batch."""
    spark = responses_df.sparkSession
    combined_df = responses_df.unionByName(
        run.open_folder(spark, ticks_path, schemas.TICKS_SCHEMA),
        allowMissingColumns=True,
    )
    run.execute(spark, combined_df.writeStream.foreachBatch(write_batch))


def _select_ticks(combined_df: DataFrame) -> DataFrame:
    return combined_df.filter(col("tick_id").isNotNull()).select(
        "tick_id", "collector_id", "tick_at"
    )


def _select_responses(combined_df: DataFrame) -> DataFrame:
    return combined_df.filter(col("tick_id").isNull()).drop("tick_id", "tick_at")


def _get_latest_timestamps(
    ticks_df: DataFrame, responses_df: DataFrame, previous: dict[str, str]
) -> dict[str, str]:
    """Return the latest `tick` and `response` times as ISO strings, merged with `previous`."""
    combined_df = ticks_df.unionByName(
        responses_df.select("fetched_at"), allowMissingColumns=True
    )
    current = zip(
        ("tick", "response"),
        combined_df.agg(F.max("tick_at"), F.max("fetched_at")).first(),
    )
    return previous | {
        name: max(ts.isoformat(), previous.get(name, "")) for name, ts in current if ts
    }


def _compute_tick_watermark(latest_timestamps: dict[str, str]) -> tuple[Column, Column]:
    """Return a predicate for finalized ticks and a lower bound on pending and future tick times."""
    tick_ts, response_ts = (
        (
            datetime.fromisoformat(latest_timestamps[name])
            if name in latest_timestamps
            else datetime.min
        )
        for name in ("tick", "response")
    )
    return col("tick_at") < timestamp_literal(response_ts), timestamp_literal(
        min(tick_ts, response_ts)
    )


def price_state_table(spark: SparkSession, run: StreamRun) -> KeyedTable:
    """Return the state table of the latest quote per collector and feed before the watermark."""
    schema = f"collector_id bigint, {_QUOTE_STATE_SCHEMA}"
    return KeyedTable(
        spark, f"{run.checkpoint}/prices", schema, ["collector_id", *FEED_KEY]
    )


def publish_snapshots(
    spark: SparkSession,
    payloads: str,
    ticks: str,
    catalogue_dir: str,
    topic: str,
    run: StreamRun,
) -> None:
    """Track each exchange's latest price and publish snapshot messages at every tick.

    `catalogue_dir` contains the venues table, read at startup, and venue_symbols and watched_pairs,
    reloaded for every batch. Each batch's messages are published to the `topic` folder atomically,
    in time order and exactly once. Only changed prices are written to state. Ticks stay pending,
    even across restarts, until a later response arrives or the end of input is declared.
    """
    state_table = price_state_table(spark, run)
    pending_store = BatchStateStore(
        spark, run.checkpoint, f"{schemas.TICKS_SCHEMA}, {_QUOTE_STATE_SCHEMA}"
    )
    Location(spark, topic).make_folder()

    def get_flush_folder(batch_id: int | None) -> str:
        return run.batch_folder(spark, f"{batch_id}-closing")

    def union_stored_quotes(quotes_df: DataFrame, active_df: DataFrame) -> DataFrame:
        collector_ids_df = active_df.select("collector_id").distinct()
        stored_df = state_table.read(
            lambda df: df.join(collector_ids_df, "collector_id", "left_semi")
        )
        incoming_df = quotes_df.withColumn("is_stored", lit(False))
        return incoming_df.unionByName(stored_df.withColumn("is_stored", lit(True)))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_batch_id = pending_store.last_batch(before=batch_id)
        pending_df = pending_store.after(previous_batch_id)
        if (Location(spark, topic) / get_flush_folder(previous_batch_id)).exists():
            pending_df = pending_df.filter(col("tick_id").isNull())
        catalogues = load_tables(spark, catalogue_dir, "venue_symbols", "watched_pairs")

        with persisted(batch_df):
            ticks_df = _select_ticks(batch_df).unionByName(_select_ticks(pending_df))
            entries_df = _select_responses(batch_df)
            latest_timestamps = _get_latest_timestamps(
                ticks_df, entries_df, state_table.note()
            )
            is_finalized, watermark = _compute_tick_watermark(latest_timestamps)
            quotes_df = snapshots.extract_watched_quotes(
                entries_df, *catalogues
            ).unionByName(_select_responses(pending_df))
            active_df = batch_df.select("collector_id").union(
                pending_df.select("collector_id")
            )
            with staged(
                union_stored_quotes(quotes_df, active_df), "quotes"
            ) as all_quotes_df:
                snapshots_df = snapshots.snapshot_at_ticks(
                    all_quotes_df, ticks_df.filter(is_finalized)
                )
                publish_messages(
                    messages.encode_snapshots(snapshots_df),
                    topic,
                    run.batch_folder(spark, batch_id),
                )
                is_pending = col("observed_at") >= watermark
                state_table.upsert(
                    _get_changed_quotes(all_quotes_df.filter(~is_pending)),
                    **latest_timestamps,
                )
                pending_store.save(
                    batch_id,
                    all_quotes_df.filter(is_pending),
                    ticks_df.filter(~is_finalized),
                )

    responses_df = run.open_folder(spark, payloads, schemas.PAYLOADS_SCHEMA)
    validated_df = validate_entries(responses_df, load(spark, catalogue_dir, "venues"))
    _process_combined_streams(
        validated_df.drop("reason", "body"), ticks, run, write_batch
    )

    last_batch_id = pending_store.last_batch()
    pending_df = pending_store.after(last_batch_id)
    if (
        run.end_of_input
        and not run.stop.is_set()
        and not _select_ticks(pending_df).isEmpty()
    ):
        snapshots_df = _snapshot_pending_ticks(
            union_stored_quotes(_select_responses(pending_df), pending_df),
            _select_ticks(pending_df),
        )
        publish_messages(
            messages.encode_snapshots(snapshots_df),
            topic,
            get_flush_folder(last_batch_id),
        )


def _get_changed_quotes(quotes_df: DataFrame) -> DataFrame:
    """Return the latest quote per collector and feed, unless it is already stored."""
    latest_quote = F.max(struct("observed_at", "seq", "is_stored", "price")).alias(
        "newest"
    )
    latest_df = quotes_df.groupBy("collector_id", *FEED_KEY).agg(latest_quote)
    return latest_df.select("collector_id", *FEED_KEY, "newest.*").filter(
        ~col("is_stored")
    )


def _snapshot_pending_ticks(quotes_df: DataFrame, ticks_df: DataFrame) -> DataFrame:
    """Build snapshots for pending ticks. No later response exists, so all use the latest quotes."""
    snapshots_df = build_snapshots(
        latest(quotes_df, "collector_id", *FEED_KEY), "collector_id", "trading_pair"
    )
    tick_times_df = ticks_df.withColumnRenamed("tick_at", "ts")
    return salted_grid_join(
        tick_times_df, snapshots_df, "collector_id", by=("tick_id", "trading_pair")
    )


def completeness_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of `tick_completeness`."""
    counts_schema = (
        "payload_count bigint, failed_count bigint, answering_exchanges bigint"
    )
    return KeyedTable(
        spark, path, f"{schemas.TICKS_SCHEMA}, {counts_schema}", ["tick_id"]
    )


def tick_completeness(
    spark: SparkSession,
    payloads: str,
    ticks: str,
    catalogue_dir: str,
    output: str,
    run: StreamRun,
) -> None:
    """Maintain a table of how many exchanges responded successfully in the second before each tick.

    A tick is written immediately and updated until it is finalized; a stream-stream outer join
    would withhold the latest ticks. Finalized ticks are evicted from state, as are responses too
    old to match a pending or future tick. `catalogue_dir` contains the venues table.
    """
    output_table = completeness_table(spark, output)
    state_store = BatchStateStore(
        spark, run.checkpoint, f"{schemas.TICKS_SCHEMA}, {_PARSE_STATUS_STATE_SCHEMA}"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(
            batch_df.unionByName(state_store.into(batch_id)).distinct()
        ) as combined_df:
            ticks_df = _select_ticks(combined_df)
            parse_status_df = _select_responses(combined_df)
            is_finalized, watermark = _compute_tick_watermark(
                _get_latest_timestamps(ticks_df, parse_status_df, {})
            )
            output_table.upsert(collectors.tick_completeness(ticks_df, parse_status_df))
            is_in_lookback = col("fetched_at") > watermark - POLL_INTERVAL
            state_store.save(
                batch_id,
                parse_status_df.filter(is_in_lookback),
                ticks_df.filter(~is_finalized),
            )

    responses_df = run.open_folder(spark, payloads, schemas.PAYLOADS_SCHEMA)
    _process_combined_streams(
        get_parse_status(responses_df, load(spark, catalogue_dir, "venues")),
        ticks,
        run,
        write_batch,
    )
