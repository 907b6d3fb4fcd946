"""Cases that the landed tables rarely hold, with rows made up for each test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from termgrid.functions.columns import slot_mask
from termgrid.operators.availability import free_room_listing
from termgrid.operators.components import connected_components
from termgrid.schemas import SCHEDULE


@pytest.mark.parametrize("times, mask", [((9, 20, 9, 10), 0), ((10, 10, 10, 10), 0), ((8, 10, 9, 0), 0b11)])
def test_a_meeting_that_ends_before_it_starts_occupies_nothing(spark, times, mask):
    df = spark.createDataFrame([times], "starthour int, startmin int, endhour int, endmin int")
    assert df.select(slot_mask()).first()[0] == mask


@pytest.mark.parametrize("room, shown", [("Gym 5", " 5 "), ("Science Hall B12", " B12 "), ("Gym", " Gym ")])
def test_short_room_name(spark, room, shown):
    windows = spark.createDataFrame(
        [("201609", "M", room, "North", 1, 3, 40, "08:00", "08:30")],
        "semester string, weekday string, room string, campus string, i int, flex int, capacity int, start string, end string",
    )
    assert shown in free_room_listing(windows).first()["line"]


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(1, 400).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    more = spark.createDataFrame([(900, 900), (None, 3), (501, 500)], "a long, b long")
    found = {r.node: r.component for r in connected_components(chain.unionAll(more)).collect()}
    assert found == {i: 1 for i in range(1, 401)} | {900: 900, 500: 500, 501: 500}
