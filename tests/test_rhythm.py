"""Groups of zones by their weekly rhythm."""

from __future__ import annotations

import math
from collections import defaultdict

from tests.helpers import trips, ts
from tripdemand.operators.rhythm import group_by_rhythm, weekly_profiles
from tripdemand.plans import jobs


def _check(rows, k):
    """Each distance is that to the mean of all pickups of the group, and no other group is clearly nearer."""
    members = defaultdict(list)
    for r in rows:
        assert len(r.profile) == 168 and math.isclose(sum(r.profile), 1.0) and 0 <= r.week_group < k
        members[r.week_group].append(r)
    centres = {
        g: [sum(r.trips * r.profile[h] for r in zs) / sum(r.trips for r in zs) for h in range(168)]
        for g, zs in members.items()
    }
    for r in rows:
        away = {g: math.dist(r.profile, c) for g, c in centres.items()}
        assert math.isclose(away[r.week_group], r.distance, abs_tol=1e-9)
        assert min(away.values()) >= 0.99 * r.distance - 1e-9
    return members


def test_groups_of_real_zones_are_nearest_to_their_own_centre(spark, mid_dir):
    assert len(_check(jobs.zone_week_groups(spark, mid_dir).collect(), 5)) > 1


def test_offices_and_bars_part_and_a_single_rhythm_stays_together(spark):
    office = [{"pu_zone": z, "pickup_ts": ts("2024-01-01 08:30:00")} for z in "1122"]
    bar = [{"pu_zone": z, "pickup_ts": ts("2024-01-06 23:30:00")} for z in "345"]
    rows = group_by_rhythm(weekly_profiles(trips(spark, office + bar))).collect()
    groups = {r.zone_id: r.week_group for r in rows}
    assert len(_check(rows, 5)) == 2 and groups["1"] == groups["2"] != groups["3"] == groups["4"] == groups["5"]
    assert {r.profile.index(1.0) for r in rows} == {8, 5 * 24 + 23}
    alike = group_by_rhythm(weekly_profiles(trips(spark, office))).collect()
    assert [(r.week_group, r.distance) for r in alike] == [(0, 0.0)] * 2
    assert group_by_rhythm(weekly_profiles(trips(spark, []))).count() == 0
