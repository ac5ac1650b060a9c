"""Test the Kafka, Cassandra and Redis connectors using test doubles and placeholder hosts."""

import json
from datetime import UTC
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit

from spreadline import schemas
from spreadline.functions.times import HOUR
from spreadline.jobs import maintain, serve
from spreadline.operators import cache
from spreadline.plans import storage
from spreadline.sources import connectors, topics
from spreadline.sources.literal import create_literal_df
from spreadline.sources.stores import (
    STAND_IN_SCHEME,
    open_cache,
    open_history,
    read_history,
)
from spreadline.streaming import detector
from spreadline.streaming.runtime import StreamRun
from tests.support import (
    assert_same_rows,
    timestamp_at,
    build_message,
    opportunity,
    get_physical_plan,
    to_tuples,
    write_rows,
)

FAKE_REDIS_SOURCE = """
import contextlib, fnmatch, json, pathlib, time

class Client:
    def __init__(self, folder):
        self.folder, self.queued, self.answers = folder, [], []
        trips = [json.loads(file.read_text()) for file in sorted(folder.glob("*.json"))]
        latest = {name: (value.encode(), pxat) for trip in trips for name, value, pxat in trip}
        self.held = {name: entry for name, entry in latest.items() if entry[1] > 1}
    def pipeline(self, transaction):
        return self
    def scan_iter(self, match, count):
        return (name.encode() for name in fnmatch.filter([*self.held, *self.held], match))
    def set(self, name, value, pxat):
        self.queued.append([name, value, pxat])
    def get(self, name):
        self.answers.append(self.held.get(name, (None, -2))[0])
        return self
    def pexpiretime(self, name):
        self.answers.append(self.held.get(name, (None, -2))[1])
    def execute(self):
        if self.queued:
            draft = self.folder / f"{time.time_ns()}.draft"
            draft.write_text(json.dumps(self.queued))
            draft.rename(draft.with_suffix(".json"))
        answers, self.queued, self.answers = self.answers, [], []
        return answers

def from_url(url):
    return contextlib.nullcontext(Client(pathlib.Path(url.partition("folder=")[2])))
"""


@pytest.fixture(scope="module")
def redis_package(spark, tmp_path_factory):
    module_path = tmp_path_factory.mktemp("packages") / "redis.py"
    module_path.write_text(FAKE_REDIS_SOURCE)
    spark.sparkContext.addPyFile(str(module_path))


@pytest.fixture
def redis(redis_package, tmp_path):
    return f"redis://cache.example/0?folder={tmp_path}"


def test_parses_kafka_url_into_options():
    assert topics.kafka_options(
        "kafka://a:1,b:2/prices?maxOffsetsPerTrigger=9", "subscribe"
    ) == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "prices",
        "maxOffsetsPerTrigger": "9",
    }
    with pytest.raises(ValueError, match="not a kafka"):
        topics.kafka_options("/some/folder", "topic")


def test_converts_kafka_records_to_messages_with_unique_ids(spark):
    records_df = create_literal_df(
        spark, "partition int, offset bigint", [(0, 7), (1, 7)]
    ).withColumns(
        {"timestamp": lit(timestamp_at(1.5).replace(tzinfo=UTC)), "value": lit(b"{}")}
    )
    expected = [(7, timestamp_at(1.5), b"{}"), (2**48 + 7, timestamp_at(1.5), b"{}")]
    assert to_tuples(topics.from_kafka_records(records_df)) == expected


def test_history_round_trips_through_cassandra_schema(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(connectors, "CASSANDRA_FORMAT", "parquet")
    address = f"cassandra://db.example/spreads/history?path={tmp_path}"
    rows = [opportunity(seconds) for seconds in (0, 0.001, 3600, 3601)]
    store = open_history(spark, address)
    store.upsert(create_literal_df(spark, schemas.OPPORTUNITIES_SCHEMA, rows))

    assert (store.options["keyspace"], store.options["table"]) == ("spreads", "history")
    assert spark.read.parquet(str(tmp_path)).dtypes[0] == ("timestamp", "timestamp")
    assert_same_rows(read_history(spark, address), rows)
    recent_df = read_history(spark, address, HOUR, timestamp_at(3600))
    assert_same_rows(recent_df, rows[1:3])
    assert "GreaterThan(timestamp" in get_physical_plan(recent_df)


def test_executors_send_cache_entries_to_redis_in_batches(spark, redis, tmp_path):
    count = connectors.REDIS_PIPELINE_SIZE + 5
    opportunities_df = create_literal_df(
        spark, schemas.OPPORTUNITIES_SCHEMA, map(opportunity, range(count))
    )
    records_df = cache.build_cache_records(opportunities_df, col("ts"))
    open_cache(spark, redis).upsert(records_df)

    batches = [json.loads(file.read_text()) for file in tmp_path.glob("*.json")]
    assert sorted(map(len, batches)) == [5, connectors.REDIS_PIPELINE_SIZE]
    assert sorted(command for batch in batches for command in batch) == [
        [key, payload, (cached_at + HOUR).replace(tzinfo=UTC).timestamp() * 1000]
        for key, payload, cached_at in sorted(to_tuples(records_df))
    ]


def test_serving_jobs_read_detector_output_from_redis(spark, redis, tmp_path):
    message_rows = [
        (n, timestamp_at(n + 1), build_message(n, {"x": 100, "y": 101 + n}))
        for n in range(2)
    ]
    source = write_rows(
        tmp_path / "messages.parquet", schemas.MESSAGES_SCHEMA, message_rows
    )
    history, *other_sinks, checkpoint = (f"{tmp_path}/{name}" for name in "hqpc")
    detector.detect(spark, source, history, redis, *other_sinks, StreamRun(checkpoint))

    current_df = serve.current(spark, redis, timestamp_at(3601)).select(
        "ts", "profit_pct"
    )
    assert to_tuples(current_df) == [(timestamp_at(1), 2.0)]
    assert to_tuples(
        serve.latest(spark, redis, history, timestamp_at(9)).select("origin")
    ) == [("cache",)]
    assert (
        to_tuples(
            serve.health(spark, redis, history, timestamp_at(9)).select("is_healthy")
        )
        == [(True,)] * 2
    )
    open_cache(spark, redis).reset()
    assert maintain.repair_cache(spark, redis, history, timestamp_at(9)).count() == 2


def test_cassandra_reset_recreates_table_with_schema_and_primary_key():
    session = Mock()
    connectors.CassandraHistory(
        session, "cassandra://db.example/spreads/history"
    ).reset()
    drop_sql, create_sql = (call.args[0] for call in session.sql.call_args_list)
    assert drop_sql.startswith("DROP TABLE IF EXISTS") and drop_sql.endswith(
        ".`spreads`.`history`"
    )
    assert connectors.EXTERNAL_SCHEMA in create_sql
    assert (
        "PARTITIONED BY (trading_pair)" in create_sql and "timestamp.desc" in create_sql
    )


def test_external_history_maintenance_is_idempotent(spark, awkward, tmp_path):
    address = f"{STAND_IN_SCHEME}{tmp_path}/external"
    with pytest.raises(ValueError, match="no history table"):
        read_history(spark, address)
    first_result, second_result = (
        to_tuples(
            storage.maintain_external_history(spark, awkward, address, str(tmp_path))
        )
        for _ in range(2)
    )
    assert_same_rows(second_result, first_result)
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert (
        quarantine_df.count() == quarantine_df.select("write_id").distinct().count() > 0
    )


@pytest.mark.parametrize(
    "address", ["mongodb://db.example/h", "redis://r", "cassandra://db/only"]
)
def test_rejects_unsupported_history_url_before_writing(
    spark, awkward, tmp_path, address
):
    with pytest.raises(ValueError, match="cassandra://"):
        storage.maintain_external_history(spark, awkward, address, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_file_store_maintenance_rejects_external_stores(spark):
    with pytest.raises(ValueError, match="only a history folder"):
        maintain.compact_history(spark, "cassandra://db.example/spreads/history")
    with pytest.raises(ValueError, match="only a cache folder"):
        maintain.sweep_cache(
            spark, "redis://cache.example", "redis://cache.example", timestamp_at(0)
        )
