"""Test models, sketches and graph searches against brute force, synthetic data and holdout sets."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from spreadline import schemas
from spreadline.functions.times import timestamp_literal
from spreadline.models import price_offsets, quote_errors, spread_dynamics, survival
from spreadline.models.linear import load_metrics
from spreadline.operators import conversions, sketches
from spreadline.plans import catalog, history, market
from spreadline.plans.settings import TRAIN_BEFORE
from spreadline.sources.archive import load
from spreadline.sources.literal import create_literal_df
from spreadline.sources.scratch import materialize
from tests.support import (
    START_TIME,
    assert_same_rows,
    timestamp_at,
    run_exact_query,
    opportunity,
    to_tuples,
    write_archive,
)


@pytest.fixture(scope="module")
def large(samples):
    return str(samples / "sf0.1")


def test_approx_quantiles_are_within_rank_tolerance(spark, archive):
    profits_by_pair = dict(run_exact_query(archive, "sorted_profits"))
    for pair, count, *estimates in to_tuples(
        history.approx_profit_quantiles(spark, archive)
    ):
        values = profits_by_pair.pop(pair)
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip(sketches.QUANTILES.values(), estimates):
            assert estimate in values
            assert bisect_right(values, estimate) >= math.floor(
                (quantile - 0.005) * count
            )
            assert bisect_left(values, estimate) < math.ceil((quantile + 0.005) * count)
    assert not profits_by_pair


def test_approx_active_pairs_are_close_to_exact_counts(spark, archive):
    exact = run_exact_query(archive, "daily_pairs")
    actual = sorted(to_tuples(market.approx_active_pairs(spark, archive)))
    seen_pairs = defaultdict(set)
    for row, (exchange, day, pairs, last_seen) in zip(
        actual, sorted(exact), strict=True
    ):
        seen_pairs[exchange].update(pairs)
        counts = (
            pytest.approx(len(names), rel=0.05, abs=2)
            for names in (pairs, seen_pairs[exchange])
        )
        assert row == (exchange, day, *counts, last_seen)


def test_persisted_sketches_merge_late_quotes(spark, tmp_path):
    for name, pairs in {"first": "AB", "late": "BC"}.items():
        quotes = [(seq, START_TIME, "x", pair, 1.0) for seq, pair in enumerate(pairs)]
        archive = write_archive(tmp_path / name, venue_quotes=quotes)
        result_df = market.approx_active_pairs(spark, archive, str(tmp_path))
    assert to_tuples(result_df) == [("x", START_TIME.date(), 3, 3, START_TIME)]


def test_busiest_feeds_count_duplicates_and_invalid_prices_but_skip_missing_keys(
    spark, awkward
):
    exact_counts = {
        tuple(feed): count
        for *feed, count in run_exact_query(awkward, "feed_row_counts")
    }
    total = sum(exact_counts.values())
    for *feed, estimate, row_count in to_tuples(
        market.approx_busiest_feeds(spark, awkward)
    ):
        assert (
            row_count == total
            and estimate == exact_counts.pop(tuple(feed)) >= 0.001 * total
        )
    assert max(exact_counts.values()) < 0.002 * total


def test_finds_frequent_feeds_when_cardinality_exceeds_sketch_capacity(spark):
    total, row_id = 400_000, col("id")
    pair = (
        when(row_id % 3 == 0, "hot:1")
        .when(row_id % 330 == 1, "just enough")
        .when(row_id % 1050 == 2, "too rare")
        .when(row_id < 1400, "early burst")
        .otherwise(row_id.cast("string"))
    )
    quotes_df = spark.range(total).select(
        pair.alias("trading_pair"), lit("2:é").alias("exchange")
    )
    exact_counts = Counter(to_tuples(quotes_df))
    actual = to_tuples(sketches.find_frequent_feeds(quotes_df))
    assert {row[0] for row in actual} == {"hot:1", "just enough", "early burst"}
    for *feed, estimate, row_count in actual:
        assert (
            row_count == total
            and abs(estimate - exact_counts[tuple(feed)]) <= 0.0005 * total
        )


def _fit_least_squares_offsets(archive: str) -> list[tuple]:
    price_groups = run_exact_query(archive, "comparable_minutes")
    counts = Counter(
        exchange for exchanges, _ in price_groups for exchange in exchanges
    )
    names, penalty = list(counts), np.eye(len(counts))
    design = [penalty]
    observed = [np.zeros(len(names))]
    for exchanges, prices in price_groups:
        one_hot = penalty[[names.index(name) for name in exchanges]]
        log_prices = 1e4 * np.log(prices)
        design.append(one_hot - one_hot.mean(axis=0))
        observed.append(log_prices - log_prices.mean())
    offsets = np.linalg.lstsq(np.vstack(design), np.concatenate(observed))[0]
    return sorted(zip(names, offsets, counts.values()))


@pytest.mark.parametrize("max_direct", [price_offsets.MAX_DIRECT_EXCHANGES, 1])
def test_exchange_offsets_match_least_squares_solution(
    spark, awkward, monkeypatch, max_direct
):
    monkeypatch.setattr(price_offsets, "MAX_DIRECT_EXCHANGES", max_direct)
    solution = _fit_least_squares_offsets(awkward)
    expected = [
        (name, pytest.approx(offset, abs=1e-7), count)
        for name, offset, count in solution
    ]
    assert sorted(to_tuples(market.exchange_price_offsets(spark, awkward))) == expected


@pytest.mark.parametrize("archive", ["sample", "awkward"], indirect=True)
def test_clusters_meet_explained_variance_threshold(spark, archive, tmp_path):
    actual = to_tuples(history.cluster_pairs(spark, archive, str(tmp_path)))
    assert_same_rows(
        [row[:-1] for row in actual], run_exact_query(archive, "pair_features")
    )

    features = np.array([row[1:4] for row in actual])
    labels = np.array([row[4] for row in actual])
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    inertia = sum(
        scaled[labels == k].var(axis=0).sum() * (labels == k).sum() for k in range(4)
    )
    assert inertia <= 0.6 * (scaled**2).sum()
    assert spark.read.parquet(str(tmp_path / "centres")).count() == 4


def test_pairs_with_identical_features_share_one_cluster(spark, tmp_path):
    archive = write_archive(
        tmp_path, stored_opportunities=[opportunity(0), opportunity(0, pair="B")]
    )
    assert to_tuples(history.cluster_pairs(spark, archive).select("cluster_id")) == [
        (0,),
        (0,),
    ]


def test_survival_labels_match_brute_force(spark, archive):
    predictions = to_tuples(history.predict_opportunity_survival(spark, archive))
    assert_same_rows(
        [row[:3] for row in predictions], run_exact_query(archive, "survival_labels")
    )
    assert all(0 <= probability <= 1 for *_, probability in predictions)


def test_survival_model_outperforms_base_rate(spark, large, tmp_path):
    predictions = to_tuples(
        history.predict_opportunity_survival(spark, large, out_dir=str(tmp_path))
    )
    model_mse = statistics.fmean(
        (probability - survived) ** 2 for *_, survived, probability in predictions
    )
    best_constant_mse = statistics.pvariance(
        float(survived) for *_, survived, _ in predictions
    )
    metrics = load_metrics(spark, str(tmp_path / "survival" / "errors"))
    assert metrics["model_mean_squared_error"] == pytest.approx(model_mse)
    assert (
        model_mse < 0.95 * best_constant_mse <= metrics["baseline_mean_squared_error"]
    )


def test_survival_model_is_robust_to_out_of_distribution_burst(spark, sample, tmp_path):
    burst = [opportunity(n / 3000, pair="BURST/USDT") for n in range(30_000)]
    df = load(spark, sample, "stored_opportunities").union(
        create_literal_df(spark, schemas.OPPORTUNITIES_SCHEMA, burst)
    )
    survival.predict_survival(df, TRAIN_BEFORE, str(tmp_path))
    metrics = load_metrics(spark, str(tmp_path / "errors"))
    assert metrics["model_mean_squared_error"] < metrics["baseline_mean_squared_error"]


@pytest.mark.parametrize("seconds", [[0], [0, 100, 200], [0, 7], range(0, 60, 5)])
def test_survival_model_handles_small_training_sets(spark, tmp_path, seconds):
    df = create_literal_df(
        spark, schemas.OPPORTUNITIES_SCHEMA, map(opportunity, [*seconds, 900])
    )
    ((*_, probability),) = to_tuples(
        survival.predict_survival(df, timestamp_at(600), str(tmp_path))
    )
    assert 0 <= probability <= 1


def test_forecast_rows_contain_current_and_next_minute_spreads(spark, archive):
    expected = [
        row
        for row in run_exact_query(archive, "successive_spreads")
        if row[0] >= TRAIN_BEFORE
    ]
    predictions = to_tuples(market.forecast_next_spread(spark, archive))
    assert_same_rows([row[:4] for row in predictions], expected)
    assert all(0 <= forecast < math.inf for *_, forecast in predictions)


def test_forecast_outperforms_training_median(spark, large, tmp_path):
    predictions = to_tuples(
        market.forecast_next_spread(spark, large, out_dir=str(tmp_path)).dropna()
    )
    spreads = run_exact_query(large, "successive_spreads")
    median = statistics.median(
        spread for minute, _, spread, _ in spreads if minute < TRAIN_BEFORE
    )
    error = statistics.median(
        abs(forecast - outcome) for *_, outcome, forecast in predictions
    )
    assert error < 0.95 * statistics.median(
        abs(median - outcome) for *_, outcome, _ in predictions
    )
    metrics = load_metrics(spark, str(tmp_path / "forecast" / "errors"))
    assert metrics["model"] == pytest.approx(error, rel=0.01)


def test_forecast_tracks_wide_spread_despite_feed_errors(spark, tmp_path):
    rng, quotes = random.Random(0), []
    for minute in range(2880):
        high_price = 108 + math.sin(minute / 40) + rng.gauss(0, 0.05)
        quotes += [
            (minute, "x", 100.0),
            (minute, "y", high_price * (10 if minute % 50 == 7 else 1)),
        ]
    rows = [
        (seq, timestamp_at(60 * m), name, "A/B", price)
        for seq, (m, name, price) in enumerate(quotes)
    ]
    quotes_df = create_literal_df(spark, schemas.QUOTES_SCHEMA, rows)
    spread_dynamics.forecast_spreads(quotes_df, timestamp_at(86_400), str(tmp_path))
    metrics = load_metrics(spark, str(tmp_path / "errors"))
    assert metrics["model"] < 0.2 * metrics["training_median"]


@pytest.mark.parametrize(
    ("table", "time", "features", "outcome"),
    [
        ("stored_opportunities", "ts", survival.examples, "survived"),
        (
            "venue_quotes",
            "observed_at",
            spread_dynamics.minute_spreads,
            "next_spread_pct",
        ),
    ],
)
def test_features_do_not_leak_future_data(
    spark, awkward, table, time, features, outcome
):
    df = load(spark, awkward, table)
    cutoff = timestamp_literal(datetime(2025, 3, 12, 22, 1))
    full_df = features(df).drop(outcome)
    before_cutoff_df = features(df.filter(col(time) < cutoff)).drop(outcome)
    assert_same_rows(before_cutoff_df, full_df.filter(col(full_df.columns[0]) < cutoff))


def test_flags_injected_feed_errors_but_not_real_price_gaps(spark, tmp_path):
    rng = random.Random(5)
    rows = []
    error_seqs = set()
    gap_seqs = set()
    for second in range(0, 3000, 5):
        for exchange, noise in {
            "calm": 1e-4,
            "usual": 3e-4,
            "other": 3e-4,
            "jumpy": 2e-3,
        }.items():
            price = 100 * math.exp(rng.gauss(0, noise))
            if exchange == "usual" and 600 <= second < 720:
                price *= 1.04
                gap_seqs.add(len(rows))
            elif exchange == "other" and any(
                0 <= second - 500 * n < 5 * n for n in range(2, 6)
            ):
                price *= 10
                error_seqs.add(len(rows))
            elif len(rows) % 97 == 50:
                price *= rng.choice([10, 0.1, 1.5])
                error_seqs.add(len(rows))
            rows.append((len(rows), timestamp_at(second), exchange, "BTC/USDT", price))
    edge_cases = [
        (-1, START_TIME, "calm", "LONE/USDT", 1.0),
        (-2, None, "calm", "BTC/USDT", 1.0),
        rows[0],
    ]
    quotes_df = create_literal_df(spark, schemas.QUOTES_SCHEMA, rows + edge_cases)

    scored_rows = quote_errors.fit_and_score(quotes_df, str(tmp_path)).collect()
    verdicts = {row.seq: row.verdict for row in scored_rows}
    assert len(scored_rows) == len(rows) + 2
    assert (verdicts[-1], verdicts[-2]) == ("unverified", "invalid")
    assert {row.seq for row in scored_rows if row.error_score >= 0.5} == error_seqs | {
        -2
    }
    assert {verdicts[seq] for seq in gap_seqs} == {"price_gap"}


def test_feed_errors_do_not_mask_each_other_or_cause_false_positives(spark, tmp_path):
    quotes = [
        (timestamp_at(second), name, 100.0)
        for second in range(0, 60, 5)
        for name in "abc"
    ]
    quotes += [
        (timestamp_at(10), "sparse", 1000.0),
        (timestamp_at(15), "sparse", 1000.0),
    ]
    # Later, one of only two exchanges has a brief real price gap, then ends the minute on a bad quote.
    price_overrides = {620: 104.0, 625: 104.0, 655: 1000.0}
    quotes += [(timestamp_at(second), "a", 100.0) for second in range(600, 700, 5)]
    quotes += [
        (timestamp_at(second), "b", price_overrides.get(second, 100.0))
        for second in range(600, 700, 5)
    ]
    rows = [
        (seq, time, name, "A/B", price)
        for seq, (time, name, price) in enumerate(quotes)
    ]
    scored_df = quote_errors.fit_and_score(
        create_literal_df(spark, schemas.QUOTES_SCHEMA, rows), str(tmp_path)
    )
    assert (
        to_tuples(scored_df.filter("error_score >= 0.5").select("price"))
        == [(1000.0,)] * 3
    )


def _find_all_cycles(rates: dict, path: list):
    for source, target in rates:
        if source == path[-1] and target == path[0]:
            yield list(zip(path, [*path[1:], target]))
        elif source == path[-1] and target > path[0] and target not in path:
            yield from _find_all_cycles(rates, [*path, target])


def test_reports_profitable_cycle_for_every_asset_that_can_reach_one(spark):
    rng = random.Random(2)
    fees = {"x": 0.1, "y": 0.0, "unknown": None}
    pairs = [f"{base}/{quote}" for base, quote in combinations("ABCDEF", 2)]
    quotes = [
        (timestamp_at(3600 * hour), exchange, pair, rng.uniform(1, 1 + hour / 2000))
        for hour in range(1, 12)
        for exchange in fees
        for pair in rng.sample([*pairs, "A/A", "A/B/C"], 5)
    ]
    cycle_assets = "KLMNOPQ"
    quotes += [
        (START_TIME, "y", f"{a}/{b}", 1.001)
        for a, b in zip(cycle_assets, cycle_assets[1:] + cycle_assets[0])
    ]
    quotes += [
        (START_TIME, "x", pair, 2.0) for pair in ("K/TAIL", "TAIL/END", "FAR/AWAY")
    ]
    trades_df = conversions.get_best_hourly_rates(
        create_literal_df(
            spark,
            schemas.QUOTES_SCHEMA,
            [(seq, *row) for seq, row in enumerate(quotes)],
        ),
        create_literal_df(
            spark,
            schemas.VENUES_SCHEMA,
            [(name, "map", "", fee) for name, fee in fees.items()],
        ),
    )
    rates = defaultdict(dict)
    edge_exchanges = defaultdict(dict)
    reported_edges = defaultdict(set)
    for hour, source, target, rate, exchange in to_tuples(trades_df):
        rates[hour][source, target], edge_exchanges[hour][source, target] = (
            rate,
            exchange,
        )

    trades_df = materialize(trades_df, "trades")
    reported_cycles = to_tuples(conversions.find_arbitrage_cycles(trades_df))
    assert [assets for hour, assets, *_ in reported_cycles if hour == START_TIME] == [
        list(cycle_assets)
    ]
    for hour, assets, exchanges, _, profit in reported_cycles:
        edges = list(zip(assets, assets[1:] + assets[:1]))
        assert exchanges == [edge_exchanges[hour][edge] for edge in edges]
        assert (
            0
            < profit
            == pytest.approx((math.prod(map(rates[hour].get, edges)) - 1) * 100)
        )
        reported_edges[hour].update(edges)
    for hour, hourly_rates in rates.items():
        for edges in (
            cycle
            for asset in "ABCDEF"
            for cycle in _find_all_cycles(hourly_rates, [asset])
        ):
            assert math.prod(map(hourly_rates.get, edges)) < 1 + 1e-7 or reported_edges[
                hour
            ] & set(edges)

    expected = set()
    for hour, hourly_rates in rates.items():
        cycles = (
            cycle
            for asset in "ABCDEFK"
            for cycle in _find_all_cycles(hourly_rates, [asset])
        )
        reaching_assets = {
            cycle[0][0]
            for cycle in cycles
            if math.prod(map(hourly_rates.get, cycle)) > 1 + 1e-9
        }
        for _ in hourly_rates:
            reaching_assets |= {
                source for source, target in hourly_rates if target in reaching_assets
            }
        expected |= {(hour, asset) for asset in reaching_assets}
    actual = conversions.find_assets_reaching_cycles(trades_df).collect()
    assert sorted((row.hour_start, row.asset) for row in actual) == sorted(expected)
    for row in actual:
        assert (row.hour_start, row.assets, row.exchanges) in [
            cycle[:3] for cycle in reported_cycles
        ]
        assert (row.trades_to_loop == 0) == (row.asset in row.assets)
    assert [row.trades_to_loop for row in actual if row.asset == "END"] == [2]


@pytest.mark.parametrize(
    "name",
    [
        "approx_busiest_feeds",
        "cluster_pairs",
        "exchange_price_offsets",
        "learn_bad_quote_scores",
        "profitable_cycles",
    ],
)
def test_empty_input_returns_no_rows(spark, empty, name):
    assert catalog.get_queries()[name](spark, empty).isEmpty()
