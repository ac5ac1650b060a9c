"""End-to-end tests for the command-line interface."""

import json
import shlex

import pytest

from spreadline import cli, schemas
from spreadline.plans import catalog
from tests.support import timestamp_at, build_message, write_rows

COMMANDS = [
    *cli.BATCH_JOBS,
    *(f"stream {name}" for name in cli.STREAMING_JOBS),
    *(f"query {name}" for name in catalog.get_queries()),
]


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command: str) -> str:
        cli.main(shlex.split(command))
        return capsys.readouterr().out

    return run_command


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for command in ["", "stream", "query", *COMMANDS]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*command.split(), "--help"])
        assert exc_info.value.code == 0
        assert f"usage: spreadline {command}" in capsys.readouterr().out


def test_serving_commands_read_detector_output(run, tmp_path):
    messages = [
        build_message(0, {"x": 100, "y": 102.675}),
        build_message(1, {"x": 100, "y": 100.3}, "ETH/USDT"),
    ]
    rows = [
        (message_id, timestamp_at(2), raw) for message_id, raw in enumerate(messages)
    ]
    source = write_rows(tmp_path / "messages.parquet", schemas.MESSAGES_SCHEMA, rows)
    history_arg = f"--history {tmp_path}/history"
    cache_arg = f"--cache {tmp_path}/cache"
    path_args = " ".join(
        f"--{name} {tmp_path}/{name}"
        for name in ("quarantine", "progress", "checkpoint")
    )
    run(
        f"stream detect --source {source} {history_arg} {cache_arg} {path_args} --threshold 0.5"
    )

    now_arg = "--now 2025-03-12T23:30:00+01:00"
    output = run(f"monitor {history_arg} {cache_arg} {now_arg}")
    assert "$102.67" in output and "ETH/USDT" not in output
    assert "arbitrage:BTC/USDT:2025-03-12 22:00:00" in run(
        f"current {cache_arg} {now_arg} --pair 'B*'"
    )
    assert "BTC/USDT" not in run(f"current {cache_arg}")

    run(
        f"performance {history_arg} {now_arg} --hours 1 --save {tmp_path}/report --save-format json"
    )
    lines = [
        line
        for f in tmp_path.glob("report/part-*")
        for line in f.read_text().splitlines()
    ]
    assert {row["exchange"]: row["buy_count"] for row in map(json.loads, lines)} == {
        "x": 1,
        "y": 0,
    }


def test_catalog_query_accepts_parameters(run, awkward):
    output = run(
        f"query opportunity_history --data-dir {awkward} --pair ETH/BTC --show 3"
    )
    assert output.count("ETH/BTC") == 3
