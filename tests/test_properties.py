"""Property tests: the skew-safe scan equals a plain sequential computation on random inputs."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallo.operators.scan import ordered_scan

ROWS = st.lists(st.tuples(st.integers(0, 3), st.integers(-5, 5), st.integers(-100, 100)), min_size=0, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 5))
def test_scan_matches_sequential(spark, rows, parts):
    data = [(g, t, i, x) for i, (g, t, x) in enumerate(rows)]
    df = spark.createDataFrame(data, "g long, t long, i long, x long")
    got = {r.i: (r._n, r.x_acc, r.t_prev) for r in
           ordered_scan(df, ["t", "i"], ["g"], sums=["x"], previous=["t"], num_partitions=parts).collect()}
    expected = {}
    by_group = defaultdict(list)
    for g, t, i, x in data:
        by_group[g].append((t, i, x))
    for items in by_group.values():
        acc, prev = 0, None
        for n, (t, i, x) in enumerate(sorted(items), start=1):
            acc += x
            expected[i] = (n, acc, prev)
            prev = t
    assert got == expected
