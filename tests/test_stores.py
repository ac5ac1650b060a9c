"""Test key handling, failures and idempotency in the history and cache stores and their batch jobs."""

import random
import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from spreadline import schemas
from spreadline.functions.times import HOUR, MINUTE, ZERO_DURATION
from spreadline.jobs import chain, detect, maintain, serve
from spreadline.operators import serving
from spreadline.operators.cache import decode, build_cache_records
from spreadline.plans import catalog
from spreadline.plans.settings import AS_OF
from spreadline.sources import keyed_table
from spreadline.sources.archive import load, table_path
from spreadline.sources.files import Location
from spreadline.sources.folders import append_new, filter_new_rows, read_folder
from spreadline.sources.keyed_table import KeyedTable
from spreadline.sources.literal import create_literal_df
from spreadline.sources.stores import CacheTable, HistoryTable, read_cache, read_history
from tests.support import (
    assert_same_rows,
    timestamp_at,
    run_exact_query,
    opportunity,
    get_physical_plan,
    to_tuples,
    write_rows,
)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), "key int, value int", ["key"])


def test_upserts_keep_latest_value_per_key(spark, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "FOLD_EVERY", 4)
    rng, expected = random.Random(1), {}
    for step in range(17):
        changes = {rng.randrange(30): rng.choice([None, step]) for _ in range(4)}
        table.upsert(create_literal_df(spark, table.schema, changes.items()))
        expected |= changes
    for (folder,) in to_tuples(maintain.list_superseded(spark, table.folder.path)):
        shutil.rmtree(folder)
    assert_same_rows(table.read(), expected.items())
    assert len(table.folder.names("commit=*")) == 2

    table.compact()
    assert_same_rows(table.read(), expected.items())
    assert "Join" not in get_physical_plan(table.read())


def test_repeated_upserts_limit_listing_cost_and_commit_count(
    spark, table, monkeypatch
):
    def stub_parquet_write(_, path: str) -> None:
        Path(path).mkdir(parents=True)

    def spy_on_names(location: Location, pattern: str) -> list[str]:
        listed_counts[-1] += len(list(Path(location.path).glob("[!.]*")))
        return original_names(location, pattern)

    empty_df = create_literal_df(spark, table.schema)
    listed_counts = []
    original_names = Location.names
    monkeypatch.setattr(keyed_table, "RETENTION", ZERO_DURATION)
    monkeypatch.setattr(type(empty_df.write), "parquet", stub_parquet_write)
    monkeypatch.setattr(Location, "names", spy_on_names)
    for _ in range(300):
        listed_counts.append(0)
        table.upsert(empty_df)
    assert max(listed_counts) <= listed_counts[1] + 3
    # 300 writes compact to one commit of 256 writes, two of 16, and 12 single-write commits.
    assert len(original_names(table.folder, "commit=*")) == 15


def test_writer_deletes_only_its_own_commits(spark, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "RETENTION", ZERO_DURATION)
    table.upsert(create_literal_df(spark, table.schema, [(1, 1)]))
    (existing_commit,) = table.folder.names("commit=*")
    new_writer = KeyedTable(spark, table.folder.path, "key int, value int", ["key"])
    new_writer.compact()
    new_writer.compact()
    superseded = to_tuples(maintain.list_superseded(spark, table.folder.path))
    assert superseded == [((table.folder / existing_commit).path,)]
    assert to_tuples(table.read()) == [(1, 1)]


def test_cache_evicts_expired_entries_and_pushes_down_expiry_and_pair_filters(
    spark, tmp_path, monkeypatch
):
    cache = CacheTable(spark, str(tmp_path))
    for minute in (0, 25, 50, 75):
        rows = [
            opportunity(60 * minute, pair=pair)
            for pair in ("A/USDT", "A/USDT:2", "B/USDT")
        ]
        cache.upsert(
            build_cache_records(
                create_literal_df(spark, schemas.OPPORTUNITIES_SCHEMA, rows), col("ts")
            )
        )
    assert min(to_tuples(cache.read().select("cached_at"))) == (
        timestamp_at(0) + 25 * MINUTE,
    )

    now = timestamp_at(0) + 110 * MINUTE
    assert len(read_cache(spark, str(tmp_path), now).inputFiles()) == 1
    monkeypatch.setattr(serving, "with_list_positions", lambda df, _: df)
    result_df = serve.current(spark, str(tmp_path), now, pair="A/USDT")
    assert to_tuples(result_df.select("ts", "trading_pair")) == [
        (timestamp_at(60 * 75), "A/USDT")
    ]
    (pushed_filters,) = set(
        re.findall(r"PushedFilters: .*", get_physical_plan(result_df))
    )
    assert (
        "StartsWith(cache_key,arbitrage:A/USDT:)" in pushed_filters
        and "GreaterThan(cached_at" in pushed_filters
    )


def test_append_scans_only_affected_date_partitions(spark, tmp_path):
    key = schemas.OPPORTUNITY_KEY
    daily_rows = [opportunity(86_400 * day) for day in range(4)]
    append_new(
        create_literal_df(spark, schemas.OPPORTUNITIES_SCHEMA, daily_rows),
        str(tmp_path),
        key,
        "ts",
    )
    incoming_df = create_literal_df(
        spark, schemas.OPPORTUNITIES_SCHEMA, [daily_rows[1], opportunity(86_401)]
    )
    new_rows_df = filter_new_rows(incoming_df, str(tmp_path), key, "ts")
    assert re.search(
        r"PartitionFilters: .* >= 2025-03-13.* <= 2025-03-13",
        get_physical_plan(new_rows_df),
    )
    assert append_new(incoming_df, str(tmp_path), key, "ts").count() == 5


def test_health_check_reports_each_store_independently(spark, tmp_path):
    history_path = tmp_path / "history"
    cache_path = str(tmp_path / "nowhere")
    df = create_literal_df(
        spark, schemas.OPPORTUNITIES_SCHEMA, [opportunity(0), opportunity(-86_400 * 3)]
    )
    HistoryTable(spark, str(history_path)).upsert(df)
    for file in history_path.glob("*/day=2025-03-09/part-*"):
        file.write_text("made up: an old day that need not be read")

    cache_status, history_status = serve.health(
        spark, cache_path, str(history_path), timestamp_at(7200)
    ).collect()
    assert not cache_status.is_healthy and cache_status.problem.startswith("unreadable")
    assert tuple(history_status) == (
        "history",
        0,
        timestamp_at(0),
        7200.0,
        False,
        "stale",
    )


def test_failed_write_is_not_visible_to_readers(spark, table):
    table.upsert(create_literal_df(spark, table.schema, [(1, 1)]))
    failing_expr = when(col("id") < 99, 2).otherwise(raise_error("disk full"))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).select(col("id").alias("key"), failing_expr.alias("value"))
        )
    assert to_tuples(table.read()) == [(1, 1)]

    table.upsert(create_literal_df(spark, table.schema, [(2, 2)]))
    assert_same_rows(table.read(), [(1, 1), (2, 2)])


def test_rebuilt_history_is_partitioned_and_sorted_for_data_skipping(
    spark, sample, tmp_path
):
    history_path = str(tmp_path)
    for _ in range(2):
        maintain.rebuild_history(
            spark, table_path(sample, "stored_opportunities"), history_path
        )
    history_df = read_history(spark, history_path)
    assert_same_rows(history_df, load(spark, sample, "stored_opportunities"))

    for file in history_df.inputFiles():
        keys = to_tuples(
            pq.ParquetFile(Path.from_uri(file)).read(["trading_pair", "ts"])
        )
        assert keys == sorted(keys, key=lambda key: (key[0], AS_OF - key[1]))
    plan = get_physical_plan(
        read_history(spark, history_path, HOUR, AS_OF).filter(
            "trading_pair = 'BTC/USDT'"
        )
    )
    assert re.search(r"PartitionFilters: .*day#\d+ >= 2025-03-12", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(trading_pair,BTC/USDT\)", plan)


@pytest.mark.parametrize("bad", [opportunity(0, profit=2.0), opportunity(1, pair=None)])
def test_rebuild_rejects_duplicate_or_null_keys_and_preserves_table(
    spark, tmp_path, bad
):
    history_path = str(tmp_path / "history")
    valid_path = write_rows(
        tmp_path / "sound.parquet", schemas.OPPORTUNITIES_SCHEMA, [opportunity(5)]
    )
    invalid_path = write_rows(
        tmp_path / "faulty.parquet", schemas.OPPORTUNITIES_SCHEMA, [opportunity(0), bad]
    )
    maintain.rebuild_history(spark, valid_path, history_path)
    with pytest.raises(ValueError, match="filled and unique"):
        maintain.rebuild_history(spark, invalid_path, history_path)
    assert to_tuples(read_history(spark, history_path)) == [opportunity(5)]


def test_replaying_old_batch_does_not_overwrite_newer_writes(spark, tmp_path):
    history_path = str(tmp_path / "history")
    quarantine_path = str(tmp_path / "quarantine")
    old_batch = [(9, 1, *opportunity(0, 1.0)), (8, 1, *opportunity(0, pair=None))]
    new_batch = [(3, 2, *opportunity(0, None))]
    for index, batch in enumerate([old_batch, new_batch, old_batch]):
        source_path = write_rows(
            tmp_path / f"{index}.parquet", schemas.OPPORTUNITY_WRITES_SCHEMA, batch
        )
        merged_df = maintain.apply_writes(
            spark, source_path, history_path, quarantine_path
        )
    assert to_tuples(merged_df) == [(*opportunity(0, None), 2)]
    assert (
        to_tuples(
            read_folder(spark, quarantine_path, schemas.OPPORTUNITY_WRITES_SCHEMA)
        )
        == old_batch[1:]
    )


def test_backfill_is_idempotent(spark, awkward, tmp_path):
    history_path = str(tmp_path / "history")
    quarantine_path = str(tmp_path / "quarantine")
    source_path = table_path(awkward, "price_messages")
    maintain.copy_history(
        spark, table_path(awkward, "stored_opportunities"), history_path
    )
    expected = {row[:2]: row for row in to_tuples(read_history(spark, history_path))}
    expected |= {
        r[:2]: r[:-1]
        for r in to_tuples(
            detect.backfill(spark, source_path, history_path, quarantine_path)
        )
    }
    rejected_count = spark.read.parquet(quarantine_path).count()

    rerun_df = detect.backfill(spark, source_path, history_path, quarantine_path)
    assert rerun_df.filter("merge_action = 'inserted'").isEmpty()
    assert_same_rows(read_history(spark, history_path), expected.values())
    assert spark.read.parquet(quarantine_path).count() == rejected_count > 0


@pytest.mark.parametrize(
    "name",
    [
        "normalize_payloads",
        "payload_rejects",
        "publish_price_snapshots",
        "message_rejects",
    ],
)
def test_rerun_adds_no_rows(spark, awkward, tmp_path, name):
    query = catalog.get_queries()[name]
    first_run_rows = to_tuples(query(spark, awkward, out_dir=str(tmp_path)))
    assert first_run_rows
    assert_same_rows(query(spark, awkward, out_dir=str(tmp_path)), first_run_rows)


def test_repair_records_match_uncached_history_rows(spark, archive):
    repair_df = catalog.get_queries()["repair_cache_from_store"](spark, archive).drop(
        "profit_pct"
    )
    columns = "cache_key", "payload_time", "expires_at", *schemas.OPPORTUNITY_FIELDS
    expected = run_exact_query(archive, "uncached_history")
    assert_same_rows(decode(repair_df).select(*columns), expected)


def test_cache_repair_is_idempotent(spark, awkward, tmp_path):
    cache_path = str(tmp_path)
    history_path = table_path(awkward, "stored_opportunities")
    swept_df = maintain.sweep_cache(
        spark, table_path(awkward, "cache_writes"), cache_path, AS_OF
    )
    added_count = maintain.repair_cache(spark, cache_path, history_path, AS_OF).count()

    assert added_count > 0
    assert maintain.repair_cache(spark, cache_path, history_path, AS_OF).isEmpty()
    assert (
        CacheTable(spark, cache_path).read().count()
        == swept_df.filter("is_live").count() + added_count
    )


def test_pipeline_populates_history_and_cache_for_serving(spark, awkward, tmp_path):
    history_path = str(tmp_path / "history")
    cache_path = str(tmp_path / "cache")
    existing_df = create_literal_df(
        spark, schemas.OPPORTUNITIES_SCHEMA, [opportunity(1800.25)]
    )
    HistoryTable(spark, history_path).upsert(existing_df)
    chain.run_all(spark, awkward, str(tmp_path))

    history_rows = to_tuples(read_history(spark, history_path, HOUR, AS_OF))
    current_df = serve.current(spark, cache_path, AS_OF, min_profit=0.0)
    assert history_rows
    assert_same_rows(current_df.select(*schemas.OPPORTUNITY_FIELDS), history_rows)


def test_pipeline_stops_on_stage_failure(spark, tmp_path):
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        chain.run_all(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))
