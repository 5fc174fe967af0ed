"""Random small panels: the repeated-key and range checks against plain Python counts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelq.plans import checks

SCHEMA = (
    "PULocationID bigint, time_bucket timestamp_ntz, trip_count bigint, is_holiday int, lag_1week double, "
    "ingested_at timestamp_ntz, source_file string"
)
T0 = dt.datetime(2026, 1, 10)

rows_strategy = st.lists(
    st.tuples(
        st.integers(1, 4),
        st.one_of(st.none(), st.integers(0, 5).map(lambda i: T0 + dt.timedelta(minutes=15 * i))),
        st.one_of(st.none(), st.sampled_from([-3, -1, 0, 7, 5000, 5001, 99999])),
    ),
    max_size=40,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows_strategy)
def test_checks_match_python_counts(spark, rows):
    df = spark.createDataFrame([(z, t, c, 0, 1.0, T0, "f") for z, t, c in rows], SCHEMA)
    keys = Counter((z, t) for z, t, _ in rows)
    repeated = [(z, t) for z, t, _ in rows if keys[(z, t)] > 1]
    dup = checks.check_unique_key(df).first()
    assert dup.row_count == len(repeated) and dup.passed == (not repeated)
    assert dup.zones == sorted({z for z, _ in repeated})
    bad = [c for _, _, c in rows if c is not None and (c < 0 or c > 5000)]
    rng = checks.check_value_range(df).first()
    assert rng.row_count == len(bad) and rng.bad_values == sorted(set(bad))[:20]
    assert rng.min_observed == (min(bad) if bad else None) and rng.max_observed == (max(bad) if bad else None)
