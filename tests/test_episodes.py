"""Neighbours against all pairs, and episodes against groups found by walking from event to event."""

import math
from datetime import timedelta
from itertools import product

import numpy as np

from soundgrid.operators.episodes import connected, neighbouring_sites, shared_episodes
from tests.readings import minute

SITES = "site string, latitude double, longitude double"
EVENTS = "site string, start_time timestamp_ntz, end_time timestamp_ntz, LAeq_peak double"


def kilometres(a, b):
    (la, lo), (lb, lp) = ([math.radians(x) for x in p] for p in (a, b))
    return 6371 * math.acos(min(1.0, math.sin(la) * math.sin(lb) + math.cos(la) * math.cos(lb) * math.cos(lo - lp)))


def test_neighbours_equal_all_pairs(spark):
    draw = np.random.default_rng(5)
    places = [(40 + a / 10, b / 10) for a, b in draw.uniform(0, 3, (60, 2)).tolist()]
    places += [(10.0, 179.99), (10.0, -179.99), (89.99, 0.0), (89.99, 180.0), (0.0, 0.0), (0.0, 0.0)]
    odd = [(None, 0.0), (0.0, math.nan), (math.inf, 0.0)]
    rows = [(f"S{i:02}", *place) for i, place in enumerate(places + odd)]
    found = {(r.site, r.other) for r in neighbouring_sites(spark.createDataFrame(rows, SITES)).collect()}
    expected = {(f"S{i:02}", f"S{k:02}") for (i, a), (k, b) in product(enumerate(places), repeat=2) if i != k and kilometres(a, b) <= 5}
    assert found == expected and len(expected) > 100


def test_a_long_chain_has_one_root(spark):
    order = np.random.default_rng(2).permutation(200).tolist()
    links = [*zip(order[:150], order[1:150]), *zip(order[150:], order[151:]), (order[3], order[3])]
    roots = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    groups = (order[:150], order[150:])
    assert roots == {n: min(group) for group in groups for n in group if n != min(group)}
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


def test_episodes_equal_a_walk_over_events(spark):
    # Five sites 4 km apart in a row, so only adjacent ones are neighbours; F has no position, G is not registered.
    sites = [(name, i * 4 / 111.195, 0.0) for i, name in enumerate("ABCDE")] + [("F", None, 0.0)]
    draw, events = np.random.default_rng(7), []
    for site in "ABCDEFG":
        at = 0
        for gap, length in draw.integers(3, 40, (40, 2)).tolist():
            events.append((site, minute(at + gap), minute(at + gap + length // 2), float(draw.integers(60, 64))))
            at += gap + length // 2
    events.append(("A", minute(5000), minute(5200), 70.0))  # longer than an hour
    events.append(("B", minute(5200), minute(5203), 70.0))  # meets it in its last minute
    events.append(("C", minute(5204), minute(5207), 71.0))
    near = {(a, b) for a, b in product("ABCDE", repeat=2) if abs(ord(a) - ord(b)) == 1}
    expected = {}
    for event in events:
        group, todo = {event}, [event]
        while todo:
            a = todo.pop()
            new = {b for b in events if (a[0], b[0]) in near and a[1] <= b[2] and b[1] <= a[2]} - group
            group |= new
            todo += new
        loudest = min(group, key=lambda e: (-e[3], e[0]))
        expected[event[:2]] = (min(e[1] for e in group), max(e[2] for e in group), len({e[0] for e in group}), loudest[0], loudest[3])
    rows = shared_episodes(spark.createDataFrame(events, EVENTS), spark.createDataFrame(sites, SITES)).collect()
    assert len(rows) == len(events) and {(r.site, r.start_time): tuple(r)[2:] for r in rows} == expected
    assert expected["B", minute(5200)][1] - minute(5000) == timedelta(minutes=203)
