"""Tests for daily station stock requirements against hand-calculated values."""

from datetime import date

from spokehouse.reports.stations import daily_stock_needs
from spokehouse.schemas import TRIPS
from tests.support import at, create_df


def trip(start_station_id, start_time, end_station_id, stop_time):
    timestamps = {
        "starttime": at(f"2018-06-01T{start_time}"),
        "stoptime": at(f"2018-06-01T{stop_time}"),
    }
    return {
        "start_station_id": start_station_id,
        "end_station_id": end_station_id,
        **timestamps,
    }


def test_required_stock_includes_bikes_returned_within_same_hour(spark):
    trips = [trip(1, "08:05", 1, "08:50")] * 10 + [trip(2, "09:00", 1, "11:30")] * 3
    assert sorted(daily_stock_needs(create_df(spark, TRIPS, trips)).collect()) == [
        (1, date(2018, 6, 1), 10, 3, 3),
        (2, date(2018, 6, 1), 3, 0, -3),
    ]
