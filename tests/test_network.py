"""Importance of terminals against a direct solution of its equations."""

import numpy as np
import pytest

from velomon.operators.trips import kept_trips
from velomon.plans import network
from velomon.sources.tables import read_table


def direct_solution(pairs, damping=0.85):
    """Solve r = (1 - d) / N + d (S r + D / N) as linear equations."""
    pairs = [(a, b) for a, b in pairs if a is not None and b is not None]
    nodes = sorted({x for pair in pairs for x in pair})
    at = {x: k for k, x in enumerate(nodes)}
    moves = np.zeros((len(nodes), len(nodes)))
    for a, b in pairs:
        moves[at[b], at[a]] += 1
    totals = moves.sum(0)
    moves = np.where(totals > 0, moves / np.where(totals > 0, totals, 1), 1 / len(nodes))
    return dict(zip(nodes, np.linalg.solve(np.eye(len(nodes)) - damping * moves, np.full(len(nodes), (1 - damping) / len(nodes)))))


def assert_close(df, want):
    got = {r.terminal: r.importance for r in df.collect()}
    assert got.keys() == want.keys()
    assert abs(sum(got.values()) - 1) < 0.001
    for terminal, value in want.items():
        assert got[terminal] == pytest.approx(value, rel=0.001)


@pytest.mark.parametrize("pairs", [
    [(1, 2), (2, 3), (3, 1), (1, 1), (4, 2)],
    [(1, 2), (1, 3), (1, 3)],  # 2 and 3 have no departures
    [(k, (k * k + 1) % 40) for k in range(40)] + [(5, 99)] * 30 + [(None, 1), (7, None)],
    [(1, 2), (2, 1), (3, 4), (4, 3)],
    [(8, 8)],
])
def test_small_networks(spark, pairs):
    trips = spark.createDataFrame(pairs, "startTerminal int, endTerminal int")
    assert_close(network.network_importance(trips), direct_solution(pairs))
    assert_close(network.network_importance(trips.union(trips)), direct_solution(pairs))


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_trip_network(spark, table_set):
    from tests.conftest import data_root

    table_dir = str(data_root() / table_set)
    trips = kept_trips(read_table(spark, table_dir, "bike_trips")).select("startTerminal", "endTerminal").collect()
    assert_close(network.station_importance(spark, table_dir), direct_solution([tuple(r) for r in trips]))


def test_no_trips_and_no_solution(spark, monkeypatch):
    none = spark.createDataFrame([], "startTerminal int, endTerminal int")
    assert network.network_importance(none).count() == 0
    monkeypatch.setattr(network, "MAX_LOOKS", 1)
    monkeypatch.setattr(network, "STEPS", 2)
    ring = spark.createDataFrame([(k, k // 2) for k in range(30)], "startTerminal int, endTerminal int")
    with pytest.raises(RuntimeError, match="did not settle"):
        network.network_importance(ring)
