"""Positions over buckets equal a plain numbering, also for groups that share ids."""

from pyspark.sql import functions as F

from hearthbook.operators.ranking import positions


def test_positions_of_two_large_groups_that_share_ids(spark):
    rows = [(g, (i * 37) % 101 if i % 50 else None, i) for g in ("a", "b", None) for i in range(1500)] + [("c", 1, 7)]
    df = spark.createDataFrame(rows, "grp string, t int, id long").repartition(6)
    for descending in (False, True):
        got = positions(df, ["grp"], ["t", "id"], [F.floor(F.col("t") / 10)], descending).collect()
        want = {}
        for grp in {r[0] for r in rows}:
            own = sorted((r for r in rows if r[0] == grp), reverse=descending,
                         key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
            want |= {r: i + 1 for i, r in enumerate(own)}
        assert len(got) == len(rows)
        assert {(r.grp, r.t, r.id): r.position for r in got} == want
