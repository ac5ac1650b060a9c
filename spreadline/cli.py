"""The `spreadline` CLI for running jobs and predefined queries.

Each command maps to a library function, and its options are generated from that function's
parameters.
"""

import argparse
import inspect
import logging
import signal
import typing
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from spreadline.jobs import chain, collect, detect, maintain, serve
from spreadline.plans import catalog
from spreadline.session import build_session
from spreadline.streaming import (
    collector,
    detector,
    feeds,
    message_flow,
    opportunities,
    system,
)
from spreadline.streaming.runtime import StreamRun

BATCH_JOBS = {
    "run-all": chain.run_all,
    "normalize": collect.normalize,
    "publish": collect.publish,
    "quarantine-payloads": collect.quarantine_payloads,
    "backfill": detect.backfill,
    "unpack-prices": detect.unpack_prices,
    "quarantine-messages": detect.quarantine_messages,
    "rebuild-history": maintain.rebuild_history,
    "compact-history": maintain.compact_history,
    "list-superseded": maintain.list_superseded,
    "apply-writes": maintain.apply_writes,
    "refresh-history": maintain.refresh_history,
    "sweep-cache": maintain.sweep_cache,
    "repair-cache": maintain.repair_cache,
    "current": serve.current,
    "history": serve.pair_history,
    "performance": serve.performance,
    "latest": serve.latest,
    "monitor": serve.monitor,
    "summary": serve.summary,
    "overview": serve.overview,
    "health": serve.health,
}

STREAMING_JOBS = {
    "run-all": system.run_system,
    "publish": collector.publish_snapshots,
    "tick-completeness": collector.tick_completeness,
    "detect": detector.detect,
    "detect-with-watermark": detector.detect_with_watermark,
    "final": detector.emit_final,
    "dedupe": message_flow.dedupe_messages,
    "spread-windows": message_flow.spread_windows,
    "forward": message_flow.forward_to_kafka,
    "last-prices": feeds.last_known_prices,
    "silent-feeds": feeds.silent_feeds,
    "alerts": opportunities.alert_with_cooldown,
    "performance": opportunities.exchange_report,
}


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


_ARGUMENT_PARSERS = {
    datetime: (datetime.fromisoformat, "TIME"),
    timedelta: (seconds, "SECONDS"),
}


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    option = "--" + parameter.name.replace("_", "-")
    if param_type is bool:
        parser.add_argument(option, action="store_true")
        return
    converter, metavar = _ARGUMENT_PARSERS.get(param_type, (param_type, None))
    if parameter.default is not parameter.empty:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    elif parameter.name == "now":
        kwargs = {"default": datetime.now(UTC), "help": "default: the present"}
    else:
        kwargs = {"required": True}
    parser.add_argument(option, type=converter, metavar=metavar, **kwargs)


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("how the stream runs").add_argument
    add(
        "--checkpoint",
        required=True,
        help="shared folder for position and state; reuse to resume",
    )
    add(
        "--every",
        type=seconds,
        metavar="SECONDS",
        help="run for ever at this pace, not just once",
    )
    add(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="most files per micro-batch and source",
    )
    add(
        "--state-partitions",
        type=int,
        metavar="N",
        help="shuffle width; fixed at the first start",
    )
    add(
        "--skip-backlog",
        action="store_true",
        help="at the first start, ignore earlier messages",
    )
    add(
        "--end-of-input",
        action="store_true",
        help="no more will arrive; hold nothing back",
    )
    add(
        "--restarts",
        type=int,
        default=0,
        metavar="N",
        help="times to resume after a failed batch",
    )
    add(
        "--disorder",
        type=seconds,
        default="0",
        metavar="SECONDS",
        help="slack in arrival order",
    )


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("what happens to the result").add_argument
    add(
        "--save",
        metavar="FOLDER",
        help="write all rows to this new folder instead of printing",
    )
    add(
        "--save-format",
        default="parquet",
        metavar="FORMAT",
        help="default: %(default)s",
    )
    add(
        "--show",
        type=int,
        default=50,
        metavar="N",
        help="rows to print; default: %(default)s",
    )


def _add_commands(subparsers: argparse.Action, functions: dict[str, Callable]) -> None:
    for name, function in functions.items():
        description = inspect.getdoc(function)
        parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        parser.set_defaults(function=function)
        parameters = inspect.signature(function).parameters
        for parameter in parameters.values():
            if parameter.name not in ("spark", "run"):
                _add_parameter(parser, parameter)
        (_add_stream_options if "run" in parameters else _add_result_options)(parser)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        "spreadline", description="Cross-exchange price spreads."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for group, summary, functions in (
        ("stream", "Run a streaming job.", STREAMING_JOBS),
        ("query", "Run a ready-made query over an archive.", catalog.get_queries()),
    ):
        group_parser = subparsers.add_parser(group, help=summary, description=summary)
        _add_commands(
            group_parser.add_subparsers(required=True, metavar="NAME"), functions
        )
    _add_commands(subparsers, BATCH_JOBS)
    return parser


@contextmanager
def _stop_on_signals(run: StreamRun) -> Iterator[None]:
    """Stop the stream after its current micro-batch on SIGINT (Ctrl-C) or SIGTERM."""
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: run.stop.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _output_result(
    result: DataFrame, save: str | None, save_format: str, show: int
) -> None:
    if save:
        result.write.format(save_format).save(save)
    elif "list_position" in result.columns:
        result.orderBy("list_position").show(show, truncate=False)
    else:
        result.show(show, truncate=False)


def _pop_function_options(options: dict, function: Callable) -> dict:
    """Remove and return the options that are parameters of `function`."""
    names = options.keys() & inspect.signature(function).parameters.keys()
    return {name: options.pop(name) for name in names}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, which defaults to the process arguments. Job errors propagate."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("spreadline").setLevel(logging.INFO)
    spark = build_session()

    if "checkpoint" in options:
        run = StreamRun(**_pop_function_options(options, StreamRun))
        with _stop_on_signals(run):
            function(spark, run=run, **options)
        return
    output_options = _pop_function_options(options, _output_result)
    result = function(spark, **options)
    if result is not None:
        _output_result(result, **output_options)
