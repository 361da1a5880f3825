"""Test the gap-filling and interval helpers against plain Python reference implementations."""

from itertools import groupby, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import make_df, rows_of
from threadtally.operators.frames import fill_gaps, union_all
from threadtally.operators.sessions import merge_intervals, aggregate_time_slots

SERIES = {
    "early": {0: 1, 1: 2},
    "wide": {1: 3, 4: 4, 9: 5},
    "edges": {3: 6, 6: 7},
    "late": {8: 8},
}


@pytest.mark.parametrize(
    ("first", "last"), [(3, 6), (None, 6), (3, None), (None, None), (6, 3)]
)
def test_fill_gaps_uses_explicit_or_per_series_bounds(spark, first, last):
    rows = [
        (name, step, value) for name in SERIES for step, value in SERIES[name].items()
    ]
    sparse_df = make_df(spark, rows, "name string, step int, value bigint")
    expected = [
        (name, step, values.get(step, 0))
        for name, values in SERIES.items()
        for step in range(first or min(values), (last or max(values)) + 1)
    ]
    assert sorted(
        rows_of(fill_gaps(sparse_df, "step", ["name"], first, last))
    ) == sorted(expected)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-150, 150), st.integers(0, 1)), min_size=25, max_size=60
    )
)
def test_two_stage_interval_merge_matches_reference_sessionization(spark, events):
    def sessionize(batch):
        batch_df = make_df(spark, events, "second int, batch int").where(
            F.col("batch") == batch
        )
        events_df = batch_df.select(
            F.lit(1).alias("key"), F.timestamp_seconds("second").alias("posted")
        )
        return merge_intervals(
            aggregate_time_slots(events_df, "key", 10, F.count("*").alias("n")),
            "key",
            10,
        )

    merged_df = merge_intervals(union_all(map(sessionize, (0, 1))), "key", 10)
    actual = rows_of(
        merged_df.select(F.unix_seconds("start"), F.unix_seconds("end"), "n")
    )

    seconds = sorted(second for second, _ in events)
    boundaries = [later for earlier, later in pairwise(seconds) if later - earlier > 10]
    sessions = [
        list(group)
        for _, group in groupby(seconds, lambda s: sum(s >= b for b in boundaries))
    ]
    assert sorted(actual) == [
        (session[0], session[-1], len(session)) for session in sessions
    ]
