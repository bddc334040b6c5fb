"""Shared areas against counted cells and against clipping, and figures carried over between areas."""

import random

import pytest

from parcelworks.operators.overlay import carried_over, polygon_areas, shared_areas

SCHEMA = "array<array<array<array<double>>>>"


def table(spark, shapes, key, figures=()):
    """Polygons with their bounding box; each shape is its parts, then any figures."""
    rows = []
    for i, (parts, *more) in shapes.items():
        xs, ys = zip(*[p for part in parts for ring in part for p in ring])
        rows.append((i, [[[[float(v) for v in p] for p in ring] for ring in part] for part in parts],
                     float(min(xs)), float(min(ys)), float(max(xs)), float(max(ys)), *more))
    extra = "".join(f", {f} double" for f in figures)
    return spark.createDataFrame(rows, f"{key} long, coords {SCHEMA}, min_lon double, min_lat double, max_lon double, max_lat double{extra}")


def stairs(pick, unit):
    """A skyline three cells wide per step, with some holes, and the cells inside it."""
    left, ring_low, ring_high, holes, cells = pick.randrange(12), [], [], [], set()
    for step in range(pick.randrange(1, 5)):
        low, high, x = pick.randrange(0, 8), pick.randrange(11, 20), left + 3 * step
        ring_low += [(x, low), (x + 3, low)]
        ring_high += [(x, high), (x + 3, high)]
        cells |= {(x + i, y) for i in range(3) for y in range(low, high)}
        if pick.random() < 0.5:
            holes.append([(x + 1, 9), (x + 2, 9), (x + 2, 10), (x + 1, 10), (x + 1, 9)])
            cells.remove((x + 1, 9))
    ring = ring_low + ring_high[::-1]
    rings = [[*ring, ring[0]], *holes]
    scaled = [[(-75 + x * unit, 40 + y * unit) for x, y in (r if pick.random() < 0.5 else r[::-1])] for r in rings]
    return [scaled], cells


def test_equals_counting_cells(spark):
    pick, unit = random.Random(4), 0.004
    ones, twos = ({i: stairs(pick, unit) for i in range(25)} for _ in range(2))
    one, two = (table(spark, {i: (s[0],) for i, s in shapes.items()}, key) for shapes, key in ((ones, "a"), (twos, "b")))
    for i, area in polygon_areas(one, "a").collect():
        assert area == pytest.approx(len(ones[i][1]) * unit**2, rel=1e-9)
    found = {(r.a, r.b): r.shared for r in shared_areas(one, two, "a", "b").collect()}
    for a in ones:
        for b in twos:
            assert found.get((a, b), 0.0) == pytest.approx(len(ones[a][1] & twos[b][1]) * unit**2, abs=1e-14)


def clipped_area(subject, clip):
    """Area that two convex counter-clockwise polygons share, by cutting one along each side of the other."""
    side = lambda a, b, p: (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])
    for a, b in zip(clip, clip[1:] + clip[:1]):
        kept = []
        for p, q in zip(subject, subject[1:] + subject[:1]):
            sp, sq = side(a, b, p), side(a, b, q)
            if sp >= 0:
                kept.append(p)
            if sp * sq < 0:
                t = sp / (sp - sq)
                kept.append((p[0] + t * (q[0] - p[0]), p[1] + t * (q[1] - p[1])))
        subject = kept
    return sum(p[0] * q[1] - q[0] * p[1] for p, q in zip(subject, subject[1:] + subject[:1])) / 2


def test_slanted_edges_equal_clipping(spark):
    pick = random.Random(6)

    def triangle():
        p = [(pick.uniform(0, 0.2), pick.uniform(0, 0.2)) for _ in range(3)]
        turn = (p[1][0] - p[0][0]) * (p[2][1] - p[0][1]) - (p[1][1] - p[0][1]) * (p[2][0] - p[0][0])
        return p if turn > 0 else p[::-1]

    ones, twos = ({i: triangle() for i in range(20)} for _ in range(2))
    one, two = (table(spark, {i: ([[[*t, t[0]]]],) for i, t in shapes.items()}, key) for shapes, key in ((ones, "a"), (twos, "b")))
    found = {(r.a, r.b): r.shared for r in shared_areas(one, two, "a", "b").collect()}
    assert all(found.get((a, b), 0.0) == pytest.approx(clipped_area(ones[a], twos[b]), abs=1e-12) for a in ones for b in twos)


def box(west, south, east, north):
    return [[[(west, south), (east, south), (east, north), (west, north), (west, south)]]]


def test_figures_follow_the_overlap(spark):
    sources = table(spark, {1: (box(0, 0, 1, 1), 10.0, None), 2: (box(1, 0, 2, 1), 40.0, 7.0), 3: (box(2, 0, 3, 1), None, None)}, "zip", ["income", "share"])
    areas = table(spark, {
        1: (box(0.2, 0.2, 0.7, 0.9),),  # inside one
        2: (box(0.5, 0, 2, 1),),  # half of the first, all of the second
        3: (box(2.5, 0, 3.5, 1),),  # half covered, by an area without figures
        4: (box(5, 5, 6, 6),),  # covered by none
        5: (box(-1, 0, 0, 1),),  # only touches the first
        6: ([[[(0, 0), (1, 1), (0, 0), (0, 0)]]],),  # no area
    }, "id")
    found = {r.id: tuple(r)[1:] for r in carried_over(areas, sources, "id", "zip", ["income", "share"]).collect()}
    assert found == {
        1: (pytest.approx(1), 10.0, None), 2: (pytest.approx(1), pytest.approx(30), 7.0),
        3: (pytest.approx(0.5), None, None), 4: (0.0, None, None), 5: (0.0, None, None),
    }
    assert carried_over(areas.limit(0), sources, "id", "zip", ["income"]).count() == 0
