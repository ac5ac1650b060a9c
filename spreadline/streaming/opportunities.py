"""Consumers of detected opportunities: trader alerts and an incremental exchange report."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spreadline import schemas
from spreadline.defaults import STRONG_PROFIT_PCT
from spreadline.functions.times import SECOND
from spreadline.operators import performance, write_log
from spreadline.operators.cooldown import (
    COOLDOWN_STATE_SCHEMA,
    group_into_blocks,
    get_final_states,
    select_emitted_events,
    compute_block_states,
)
from spreadline.operators.lookups import build_key_filter
from spreadline.operators.opportunity_stats import ROUTE_KEY, filter_finite_profit
from spreadline.sources.folders import write_once
from spreadline.sources.keyed_table import KeyedTable
from spreadline.sources.scratch import persisted
from spreadline.streaming.carry import BatchStateStore
from spreadline.streaming.runtime import StreamRun

ALERTS_SCHEMA = (
    "ts timestamp_ntz, trading_pair string, buy_exchange string, sell_exchange string, "
    "profit_pct double, suppressed_before bigint"
)


def alert_with_cooldown(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    min_profit: float = STRONG_PROFIT_PCT,
    cooldown: timedelta = 30 * SECOND,
) -> None:
    """Append alerts for high-profit opportunities to a folder, at most one per pair per `cooldown`.

    Batches must be in `ts` order. Each batch reads and writes cooldown state only for its own pairs.
    """
    state_table = KeyedTable(
        spark, f"{run.checkpoint}/cooldowns", COOLDOWN_STATE_SCHEMA, ["trading_pair"]
    )
    alert_columns = ("ts", *ROUTE_KEY, "profit_pct")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.has_batch(batch_id):
            return
        with persisted(group_into_blocks(batch_df, cooldown)) as blocks_df:
            state_df = state_table.read(
                build_key_filter(blocks_df.select("trading_pair").distinct())
            )
            with persisted(
                compute_block_states(blocks_df, state_df, cooldown)
            ) as block_states_df:
                write_once(
                    select_emitted_events(blocks_df, block_states_df),
                    output,
                    run.batch_folder(spark, batch_id),
                )
                state_table.upsert(get_final_states(block_states_df), batch=batch_id)

    opportunities_df = filter_finite_profit(
        run.open_folder(spark, source, schemas.OPPORTUNITIES_SCHEMA)
    )
    high_profit_df = opportunities_df.filter(col("profit_pct") >= min_profit).select(
        *alert_columns
    )
    run.execute(spark, high_profit_df.writeStream.foreachBatch(write_batch))


def report_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of `exchange_report`."""
    schema = (
        "exchange string, buy_count bigint, sell_count bigint, total_profit_buy double, "
        "total_profit_sell double, avg_profit_buy double, avg_profit_sell double"
    )
    return KeyedTable(spark, path, schema, ["exchange"])


def exchange_report(
    spark: SparkSession, source: str, output: str, run: StreamRun
) -> None:
    """Incrementally update the exchange report from upserts that may arrive in any order.

    Each batch looks up only its own keys, adds the latest write per key to the totals, and retracts
    the superseded writes. The totals are exact, so retractions introduce no rounding error.
    """
    key_columns = schemas.OPPORTUNITY_KEY
    state_table = KeyedTable(
        spark,
        f"{run.checkpoint}/standing",
        schemas.OPPORTUNITY_WRITES_SCHEMA,
        key_columns,
    )
    totals_store = BatchStateStore(
        spark, run.checkpoint, performance.EXACT_TOTALS_SCHEMA
    )
    output_table = report_table(spark, output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(
            state_table.read(
                build_key_filter(batch_df.select(*key_columns), ranged="ts")
            )
        ) as existing_df:
            with persisted(
                write_log.get_latest_writes(batch_df.unionByName(existing_df))
            ) as latest_df:
                totals_store.save(
                    batch_id,
                    performance.update_exact_totals(
                        totals_store.into(batch_id), latest_df, existing_df
                    ),
                )
                state_table.upsert(latest_df.join(existing_df, "write_id", "left_anti"))
        output_table.replace(
            performance.build_exact_report(totals_store.after(batch_id)), cluster=False
        )

    writes_df = run.open_folder(
        spark, source, schemas.OPPORTUNITY_WRITES_SCHEMA
    ).filter(write_log.has_key())
    run.execute(spark, writes_df.writeStream.foreachBatch(write_batch))
