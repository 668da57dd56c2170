"""Usage groups: every terminal is in its nearest group, and groups are tighter than quarters of the day."""

from collections import defaultdict

import numpy as np
import pytest

from velomon.operators.trips import kept_trips
from velomon.plans.usage import station_usage_groups, usage_groups
from velomon.sources.tables import read_table


def assert_grouped(rows, starts):
    counts = defaultdict(lambda: np.zeros(24))
    for terminal, hour in starts:
        if terminal is not None:
            counts[terminal][hour] += 1
    assert {r.terminal: r.trips for r in rows} == {t: c.sum() for t, c in counts.items()} and len(rows) == len(counts)
    profile = {t: c / c.sum() for t, c in counts.items()}

    def spread(group):
        members = defaultdict(list)
        for t, g in group.items():
            members[g].append(profile[t])
        means = {g: np.mean(m, axis=0) for g, m in members.items()}
        return means, sum(((profile[t] - means[g]) ** 2).sum() for t, g in group.items())

    group = {r.terminal: r.usage_group for r in rows}
    means, total = spread(group)
    assert len(means) <= 4
    for r in rows:
        far = {g: np.linalg.norm(profile[r.terminal] - m) for g, m in means.items()}
        assert r.distance == pytest.approx(far[r.usage_group], abs=1e-9) and far[r.usage_group] <= min(far.values()) + 1e-9
    assert total <= spread({t: int(c.reshape(4, 6).sum(1).argmax()) for t, c in counts.items()})[1] + 1e-9


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_terminals_are_in_their_nearest_group(spark, table_set):
    from tests.conftest import data_root

    table_dir = str(data_root() / table_set)
    starts = kept_trips(read_table(spark, table_dir, "bike_trips")).selectExpr("startTerminal", "hour(startDate)").collect()
    assert_grouped(station_usage_groups(spark, table_dir).collect(), [tuple(r) for r in starts])


def test_few_terminals(spark):
    rows = "startTerminal int, startDate timestamp"
    assert usage_groups(spark.createDataFrame([], rows)).count() == 0
    one = spark.createDataFrame([(1, None)], rows).selectExpr("startTerminal", "timestamp'2020-01-01 07:00:00' AS startDate")
    assert [tuple(r) for r in usage_groups(one).collect()] == [(1, 1, 1, 0.0)]
