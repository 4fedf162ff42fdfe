"""Row positions against sorting in Python."""

from __future__ import annotations

import random

from launchlens.operators.numbering import with_group_position, with_position


def test_positions_follow_the_order(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, "a", "b", "b", "b"]), rng.randrange(10 ** 6)) for _ in range(500)]
    table = spark.createDataFrame(rows, "g string, x long").repartition(7)
    got = {r["position"]: r["x"] for r in with_position(table, ["x"]).collect()}
    assert got == dict(enumerate(sorted(x for _, x in rows)))
    found = with_group_position(table, ["g"], ["x"], start="first").collect()
    for group, first in ((None, 0), ("a", sum(g is None for g, _ in rows)), ("b", sum(g != "b" for g, _ in rows))):
        own = {r["position"]: r["x"] for r in found if r["g"] == group}
        assert own == dict(enumerate(sorted(x for g, x in rows if g == group)))
        assert {r["first"] for r in found if r["g"] == group} == {first}


def test_empty_table_has_no_positions(spark):
    assert with_group_position(spark.createDataFrame([], "g string, x long"), ["g"], ["x"]).collect() == []
