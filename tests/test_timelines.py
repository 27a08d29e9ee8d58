"""Test time interval operators against brute-force implementations."""

from datetime import timedelta
from random import Random

import pytest

from shelfpulse.operators import intervals
from tests.building import after, make_df
from tests.comparing import sorted_rows

GAP = timedelta(minutes=30)
EVENT_SCHEMA = "id int, key int, ts timestamp"


def generate_events(seed, count, num_tied=0):
    """Generate two days of events for a few keys on a ten-minute grid, offset by 0-1 microseconds.

    ``num_tied`` extra events for one key share just three timestamps near a time slice boundary.
    """
    rng = Random(seed)
    events = [
        (
            n,
            rng.choice([1, 1, 1, 2, 3]),
            after(10 * rng.randrange(288), rng.randrange(2)),
        )
        for n in range(count)
    ]
    return events + [
        (-n, 1, after(rng.choice([170, 180, 200]))) for n in range(1, num_tied + 1)
    ]


def sort_events(rows):
    return sorted(rows, key=lambda row: (row[2], row[0]))


def test_events_are_flagged_and_joined_to_outcomes_within_gap(spark):
    events = generate_events(5, 300)
    outcomes = generate_events(6, 80)
    expected_pairs = [
        (a, b)
        for a, k, t in events
        for b, key, ts in outcomes
        if k == key and t <= ts <= t + GAP
    ]
    events_df = make_df(spark, EVENT_SCHEMA, events)
    outcomes_df = make_df(spark, EVENT_SCHEMA, outcomes)
    flagged_df = intervals.flag_followed_by(
        events_df, outcomes_df, ["key"], "ts", GAP, "hit"
    )
    assert sorted_rows(flagged_df.select("id", "hit")) == [
        (n, n in dict(expected_pairs)) for n, _, _ in events
    ]
    renamed_df = outcomes_df.toDF("other", "key", "end")
    joined_df = intervals.join_following_outcomes(
        events_df, renamed_df, ["key"], "ts", "end", GAP
    )
    assert sorted_rows(joined_df.select("id", "other")) == expected_pairs


def test_rolling_counts_exclude_window_start(spark):
    events = generate_events(7, 600)
    expected = {
        (key, ts, sum(k == key and ts - GAP < t <= ts for _, k, t in events))
        for _, key, ts in events
    }
    counts = sorted_rows(
        intervals.compute_rolling_counts(
            make_df(spark, EVENT_SCHEMA, events), "key", "ts", GAP
        )
    )
    assert sorted(counts) == sorted(expected)
