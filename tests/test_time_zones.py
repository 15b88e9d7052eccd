"""Results do not depend on the session time zone."""

import pytest


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_gaps_are_wall_clock_hours(spark, new_york):
    from fixtures import history_row

    from shelfwatch.operators import intervals
    from shelfwatch.schemas import HISTORY_SCHEMA

    # Spring-forward night in New York lies inside this 24-hour gap.
    rows = [history_row(1, 1, "A", "2024-03-09 21:00", 1, "1"), history_row(2, 1, "A", "2024-03-10 21:01", 1, "1")]
    got = intervals.missed_runs(new_york.createDataFrame(rows, HISTORY_SCHEMA)).collect()
    assert [round(r.gap_hours, 4) for r in got] == [round(24 + 1 / 60, 4)]
