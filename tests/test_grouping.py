import random

from pyspark.sql import functions as F

from scoutlake.operators.grouping import rank_within_groups, top_distinct_per_group, top_per_group


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if i % 3 else rnd.choice(["a", "b", None, "c "])
        score = float(rnd.randint(0, 40)) / 4.0
        rows.append((i, group, score))
    rows.append((n, "single", 1.0))
    return rows


def test_rank_within_groups_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, g string, s double")
    got = {r.id: (r.score_rank, r.percentile) for r in rank_within_groups(df, "g", "s", rows_per_slice=7).collect()}
    for i, g, s in rows:
        same = [x for _, gg, x in rows if gg == g]
        rank = 1 + sum(1 for x in same if x > s)
        pct = (rank - 1) / (len(same) - 1) if len(same) > 1 else 0.0
        assert got[i][0] == rank, (i, g, s)
        assert abs(got[i][1] - pct) < 1e-12


def test_rank_within_groups_leaves_out_null_scores(spark):
    rows = _rows(60) + [(1000, "hot", None), (1001, "lonely", None)]
    df = spark.createDataFrame(rows, "id long, g string, s double")
    got = {r.id: r for r in rank_within_groups(df, "g", "s", rows_per_slice=4).collect()}
    assert 1000 not in got and 1001 not in got
    hot = [s for _, g, s in rows if g == "hot" and s is not None]
    for i, g, s in rows:
        if g == "hot" and s is not None:
            rank = 1 + sum(1 for x in hot if x > s)
            assert got[i].score_rank == rank
            assert abs(got[i].percentile - (rank - 1) / (len(hot) - 1)) < 1e-12


def test_rank_within_groups_splits_hot_group(spark):
    df = spark.createDataFrame(_rows(), "id long, g string, s double")
    a = sorted(tuple(r) for r in rank_within_groups(df, "g", "s", rows_per_slice=5).collect())
    b = sorted(tuple(r) for r in rank_within_groups(df, "g", "s").collect())
    assert a == b


def test_top_per_group_and_plan(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, g string, s double")
    top = top_per_group(df, ["g"], [F.col("s").desc(), F.col("id").asc()], 3)
    got = {(r.g, r.rank): r.id for r in top.collect()}
    for g in {g for _, g, _ in rows}:
        expect = sorted([(-s, i) for i, gg, s in rows if gg == g])[:3]
        assert [got[(g, k + 1)] for k in range(len(expect))] == [i for _, i in expect]
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_top_distinct_collapses_copies(spark):
    rows = [("x", 5, "p"), ("x", 5, "p"), ("x", 4, "q"), ("x", 3, "r"), ("y", 1, "s")]
    df = spark.createDataFrame(rows, "g string, s long, name string")
    out = top_distinct_per_group(df, ["g"], [F.col("s").desc(), F.col("name").asc()], 2)
    assert sorted(tuple(r) for r in out.collect()) == [("x", 4, "q", 2), ("x", 5, "p", 1), ("y", 1, "s", 1)]


def test_top_distinct_cut_keeps_exact_result(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["x", "y", None]), rnd.randint(0, 6), rnd.choice("abc")) for _ in range(300)]
    rows += [("z", 1, "a"), ("z", 1, "a")]
    df = spark.createDataFrame(rows, "g string, s long, name string")
    order = [F.col("s").desc(), F.col("name").asc()]
    def key(r):
        return (r[0] is None, r[0] or "", r[3])

    plain = sorted((tuple(r) for r in top_distinct_per_group(df, ["g"], order, 4).collect()), key=key)
    cut = sorted((tuple(r) for r in top_distinct_per_group(df, ["g"], order, 4, lead="s").collect()), key=key)
    assert plain == cut
    for g in {r[0] for r in rows}:
        distinct = sorted({(-s, n) for gg, s, n in rows if gg == g})[:4]
        assert [(x[1], x[2]) for x in sorted((r for r in cut if r[0] == g), key=lambda r: r[3])] == [(-a, b) for a, b in distinct]


def test_leaders_are_found_without_gathering_each_group(spark):
    rows = spark.createDataFrame([("a", n % 20, f"name {n % 40}") for n in range(400)], "kind string, score int, name string")
    top = top_distinct_per_group(rows, ["kind"], [F.desc("score"), F.col("name")], 3, lead="score")
    assert "SortMergeJoin" not in top._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["rank"], r["score"], r["name"]) for r in top.collect()) == [(1, 19, "name 19"), (2, 19, "name 39"), (3, 18, "name 18")]
