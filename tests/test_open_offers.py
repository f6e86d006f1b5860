"""Offers open at the moments of an event, against comparing them one by one."""

import random

import pytest

from landfall.plans.market import FOREVER, _gather, open_offers

MOMENTS, OFFERS = "eventid int, second long", "eventid int, cents long, low long, high long"


@pytest.mark.parametrize("together", [40, 100_000])
def test_matches_one_by_one(spark, together):
    """Also with an event whose time is cut into pieces, repeated moments, and offers of events without moments."""
    draw = random.Random(5)
    moments = [(draw.choice([1, 1, 1, 2, 3, -4]), draw.randrange(-50, 900)) for _ in range(600)]
    offers = [(draw.choice([1, 1, 2, 3, 5]), draw.randrange(100), low, draw.choice([FOREVER, low + draw.randrange(1, 300)]))
              for low in (draw.randrange(-90, 950) for _ in range(300))]
    expected = {}
    for event, second in moments:
        prices = [cents for of, cents, low, high in offers if of == event and low <= second < high]
        if prices:
            expected[event, second] = (len(prices), min(prices))
    found = open_offers(spark.createDataFrame(moments, MOMENTS), spark.createDataFrame(offers, OFFERS), together).collect()
    assert len(found) == len(expected)
    assert {(r.eventid, r.second): (r.open_listings, r.cents) for r in found} == expected


def test_nothing_on_offer(spark):
    none, some = spark.createDataFrame([], OFFERS), spark.createDataFrame([(1, 5)], MOMENTS)
    assert open_offers(some, none).count() == 0
    assert open_offers(some.limit(0), none).count() == 0


def test_a_long_offer_moves_once(spark):
    """However long an offer is open, it is sent to its event as one row, and so is each sale."""
    moments = spark.createDataFrame([(event, 1000 * event) for event in range(50)], MOMENTS)
    offers = spark.createDataFrame([(event, 100, 1, 30_000_001 + event) for event in range(50)], OFFERS)
    assert [rows.count() for rows in _gather(moments, offers, 100_000)] == [50, 50]
