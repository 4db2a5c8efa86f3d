"""Relational, series and matrix operators on small hand-built inputs with known answers."""

import random

from pyspark.sql import functions as F

from quarry.operators import matrix as M
from quarry.operators import series as S
from quarry.operators.relational import (
    filter_groups, keep_group_max, latest_by_key, split_null_keys, top_n_with_ties, upsert_by_key, value_counts,
)
from quarry.operators.stats import exact_quantiles, first_percentile_above, grouped_describe, threshold_summary
from quarry.plans.store import prefix_max_before


def _series(spark, values_by_id):
    rows = [(sid, pos, v) for sid, vals in values_by_id.items() for pos, v in enumerate(vals)]
    return spark.createDataFrame(rows, "series_id long, pos long, value long")


def test_matrix_rows_matching_every_set(spark):
    # One value may serve two sets; an empty row and a row that misses one set go.
    df = spark.createDataFrame([(0, [10]), (1, [20, 30]), (2, [20, 20]), (3, []), (4, [99, 30, 10])],
                               "row_idx long, values array<bigint>")
    got = sorted(r.row_idx for r in M.rows_matching_all_sets(df, [[10, 20], [10, 30]]).collect())
    assert got == [0, 1, 4]


def test_drop_constant_rows_keeps_mixed_rows(spark):
    df = spark.createDataFrame([(0, [-1, -1, 40]), (1, [40, 40]), (2, [0]), (3, [])], "row_idx long, values array<bigint>")
    assert [r.row_idx for r in M.drop_constant_rows(df).collect()] == [0]


def test_unique_rows_lexicographic(spark):
    rows = [[12, -4], [7], [12, -4, 0], [-30, 99], [7], [12, -4]]
    df = spark.createDataFrame([(r,) for r in rows], "values array<bigint>")
    assert [r.values for r in M.unique_rows(df).collect()] == [[-30, 99], [7], [12, -4], [12, -4, 0]]


def test_diagonal_product_skips_zeros_and_short_rows(spark):
    # Matrix 1 is taller than wide and has a zero on its diagonal; matrix 2 has nothing else there.
    rows = [(1, 0, [-6, 9]), (1, 1, [9, 7]), (1, 2, [9, 9]), (2, 0, [0, 11]), (2, 1, [11, 0]), (3, 0, [5, 1, 1]),
            (3, 1, [1, 0, 1]), (3, 2, [1, 1, 8])]
    df = spark.createDataFrame(rows, "matrix_id long, row_idx long, values array<bigint>")
    got = {r.matrix_id: r.product for r in M.diagonal_product(df, block_size=2).collect()}
    assert got == {1: -42, 2: 1, 3: 40}


def test_cartesian_product_keeps_duplicates(spark):
    a = spark.createDataFrame([(1,), (1,)], "a long")
    b = spark.createDataFrame([(8,), (9,), (9,)], "b long")
    assert sorted(map(tuple, M.cartesian_product(a, b).collect())) == [(1, 8)] * 2 + [(1, 9)] * 4


def test_pairwise_distance_nulls_and_lengths(spark):
    x = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, None]), (3, None)], "id long, v array<double>")
    y = spark.createDataFrame([(10, [3.0, 4.0]), (11, [1.0])], "id long, v array<double>")
    got = {(r.x_id, r.y_id): r.distance for r in M.pairwise_distances(x, y, "id", "v").collect()}
    assert got[(1, 10)] == 5.0
    assert got[(1, 11)] is None and got[(2, 10)] is None and got[(3, 10)] is None
    assert len(got) == 6


def test_series_worked_examples(spark):
    df = _series(spark, {1: [0, -9, 0, 0, 14, 50], 2: [70, 70, -2, 70], 3: [0], 4: [4, 9, 9, 5]})
    after = {r.series_id: r.max_after_zero for r in S.max_after_zero(df).collect()}
    assert after == {1: 14, 2: None, 3: None, 4: None}
    runs = S.run_length_encode(df).where("series_id = 2").orderBy("run_idx").collect()
    assert [(r.value, r.length, r.start_pos) for r in runs] == [(70, 2, 0), (-2, 1, 2), (70, 1, 3)]
    first = S.replace_first_max(df).where("series_id = 4").orderBy("pos").collect()
    assert [(r.value, r.replaced) for r in first] == [(4, False), (0, True), (9, False), (5, False)]
    neg = S.negate_between(df.where("series_id = 4"), 3, 8).orderBy("pos").collect()
    assert [r.value for r in neg] == [-4, 9, 9, -5]


def test_multiset_equal(spark):
    a = spark.createDataFrame([(1, 33), (1, -5), (1, 33), (2, 0)], "series_id long, value long")
    b = spark.createDataFrame([(1, -5), (1, 33), (1, 33), (2, 0), (2, 0)], "series_id long, value long")
    assert {r.series_id: r.equal for r in S.multiset_equal(a, b).collect()} == {1: True, 2: False}


def test_percentiles_with_infinities_do_not_depend_on_the_fetch_limit(spark):
    rng = random.Random(3)
    values = [rng.gauss(0, 5) for _ in range(400)] + [float("inf")] * 30 + [float("-inf")] * 20
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v double")
    ordered = sorted(values)
    places = [0.0, 0.25, 0.5, 1.0]
    for limit in (50, 20_000):
        got = exact_quantiles(df, "v", places, max_collect=limit)
        for p, value in zip(places, got, strict=True):
            place = p * (len(ordered) - 1)
            low, high = ordered[int(place)], ordered[min(int(place) + 1, len(ordered) - 1)]
            assert value == low or abs(value - (low + (place % 1) * (high - low))) < 1e-9
        first = first_percentile_above(df, "v", 4.0, max_collect=limit).first()
        assert first.value > 4.0 >= exact_quantiles(df, "v", [(first.percentile - 1) / 100])[0]
    assert tuple(first_percentile_above(df.where("v < 0"), "v", 4.0).first()) == (None, None)


def _python_runs(vals):
    runs = []
    for i, v in enumerate(vals):
        if runs and runs[-1][0] == v:
            runs[-1][1] += 1
        else:
            runs.append([v, 1, i])
    return runs


def test_series_operators_match_brute_force_on_random_series(spark):
    rng = random.Random(7)
    data = {sid: [rng.choice([0, 0, 1, 2, 3, -1]) for _ in range(rng.randint(1, 40))] for sid in range(40)}
    df = _series(spark, data)
    # A tiny block size makes runs cross block boundaries.
    runs = {}
    for r in S.run_length_encode(df, block_size=3).collect():
        runs.setdefault(r.series_id, []).append((r.run_idx, r.value, r.length, r.start_pos))
    after = {r.series_id: r.max_after_zero for r in S.max_after_zero(df).collect()}
    first = {(r.series_id, r.pos): (r.value, r.replaced) for r in S.replace_first_max(df).collect()}
    for sid, vals in data.items():
        want = [(i, v, n, s) for i, (v, n, s) in enumerate(_python_runs(vals))]
        assert sorted(runs[sid]) == want
        followers = [vals[i] for i in range(1, len(vals)) if vals[i - 1] == 0]
        assert after[sid] == (max(followers) if followers else None)
        top = vals.index(max(vals))
        for pos, v in enumerate(vals):
            assert first[(sid, pos)] == ((0, True) if pos == top else (v, False))


def test_upsert_latest_wins_and_is_idempotent(spark):
    schema = "batch_no int, pos long, id long, name string"
    loads = spark.createDataFrame([(1, 0, 1, "a"), (1, 1, 2, "b"), (2, 0, 1, "A"), (1, 2, 2, "b2"),
                                   (1, 2, 2, "b2"), (3, 0, None, "x")], schema)
    valid, rejected = split_null_keys(loads, ["id"])
    assert rejected.count() == 1
    once = upsert_by_key(None, valid, ["id"], ["batch_no", "pos"], ["id", "name"])
    twice = upsert_by_key(once, valid, ["id"], ["batch_no", "pos"], ["id", "name"])
    assert sorted(map(tuple, once.collect())) == [(1, "A"), (2, "b2")]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    assert latest_by_key(valid, ["id"], ["batch_no", "pos"]).count() == 2


def test_top_n_with_ties_keeps_every_tie(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 4), ("d", 3), ("e", 3), ("f", 1), ("g", None)],
                               "k string, v int")
    assert sorted(r.k for r in top_n_with_ties(df, "v", 3).collect()) == ["a", "b", "c", "d", "e"]
    grouped = df.withColumn("g", F.lit(1))
    assert top_n_with_ties(grouped, "v", 1, keys=["g"]).count() == 2


def test_group_max_and_group_filter(spark):
    df = spark.createDataFrame([("x", 1, 3), ("x", 2, 3), ("x", 3, 1), ("y", 4, None), ("y", 5, 7)],
                               "g string, id int, v int")
    assert sorted(r.id for r in keep_group_max(df, ["g"], "v").collect()) == [1, 2, 5]
    kept = filter_groups(df, ["g"], F.bool_and(F.coalesce(F.col("v") > 2, F.lit(False))))
    assert sorted(r.id for r in kept.collect()) == []
    kept = filter_groups(df, ["g"], F.max("v") > 5)
    assert sorted(r.id for r in kept.collect()) == [4, 5]


def test_value_counts_with_domain_reports_zero(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "v string")
    domain = spark.createDataFrame([("a",), ("b",)], "v string")
    assert sorted(map(tuple, value_counts(df, "v", domain).collect())) == [("a", 2), ("b", 0)]


def test_describe_and_threshold_statistics(spark):
    import numpy as np
    vals = [1.0, 2.0, 2.0, 7.0, 11.0, 60.0, 61.0, 90.0]
    df = spark.createDataFrame([("k", v) for v in vals] + [("k", None), ("solo", 4.0)], "g string, v double")
    d = {r.g: r for r in grouped_describe(df, ["g"], "v").collect()}
    assert d["k"].n == 8 and abs(d["k"].p25 - np.percentile(vals, 25)) < 1e-9
    assert abs(d["k"].std - np.std(vals, ddof=1)) < 1e-9 and d["solo"].std is None
    t = threshold_summary(df.where("g = 'k'"), "v", 60).first()
    assert abs(t.mean_excess - (np.mean(vals) - 60)) < 1e-9
    assert abs(t.p04 - np.percentile(vals, 4)) < 1e-9 and abs(t.std - np.std(vals)) < 1e-9
    assert t.share_above == 2 / 8
    p = first_percentile_above(df.where("g = 'k'"), "v", 60).first()
    levels = [np.percentile(vals, q) for q in range(101)]
    want = next(q for q in range(101) if levels[q] > 60)
    assert p.percentile == want and abs(p.value - levels[want]) < 1e-9


def test_exact_quantiles_by_selection_match_numpy(spark):
    import numpy as np
    from quarry.operators.stats import exact_quantiles
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(50, 20, 3000), np.full(500, 42.0), rng.exponential(5, 500)])
    df = spark.createDataFrame([(float(x),) for x in vals] + [(None,)], "v double")
    qs = [0.0, 0.04, 0.25, 0.5, 0.9, 0.999, 1.0]
    # Tiny limits force several refinement rounds, including a constant-value interval.
    got = exact_quantiles(df, "v", qs, buckets=4, max_collect=50)
    assert np.allclose(got, np.percentile(vals, [q * 100 for q in qs]), rtol=0, atol=1e-9)


def test_series_numbering_spreads_a_hot_key_and_stays_exact(spark):
    rng = random.Random(11)
    rows = [(0, rng.random(), i) for i in range(3000)] + [(k, rng.random(), 10_000 + k) for k in range(1, 60)]
    df = spark.createDataFrame(rows, "k long, t double, id long")
    got = S.series_from_rows(df, "k", ["t", "id"], "id", block=F.floor(F.col("t") * 7)).collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r.series_id, []).append((r.pos, r.value))
    for k, items in by_key.items():
        want = [i for _, _, i in sorted((t, i, i) for kk, t, i in rows if kk == k)]
        assert [v for _, v in sorted(items)] == want
        assert sorted(p for p, _ in items) == list(range(len(want)))


def test_most_frequent_breaks_ties_by_value(spark):
    from quarry.operators.relational import most_frequent
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",), (None,), (None,), (None,)], "v string")
    assert tuple(most_frequent(df, "v").first()) == ("a", 2)


def test_room_reports_keep_same_named_rooms_apart_and_ignore_null_sex(spark):
    import datetime as dt
    from quarry.plans import dorm
    rooms = spark.createDataFrame([(1, "Blue"), (2, "Blue"), (3, "Red"), (4, "Empty")], "id long, name string")
    day = dt.datetime(2000, 2, 29, tzinfo=dt.timezone.utc)
    students = spark.createDataFrame(
        [(10, "a", day, 1, "F"), (11, "b", dt.datetime(1990, 3, 1, tzinfo=dt.timezone.utc), 1, "M"),
         (12, "c", day, 2, "F"), (13, "d", day, 3, "F"), (14, "e", None, 3, None), (15, "f", day, None, "M")],
        "id long, name string, birthday timestamp, room_id long, sex string")
    occ = {r.room_id: r.num_students for r in dorm.occupancy(rooms, students).collect()}
    assert occ == {1: 2, 2: 1, 3: 2, 4: 0}
    assert [r.name for r in dorm.mixed_rooms(rooms, students).collect()] == ["Blue"]
    gaps = [(r.room_id, r.age_difference) for r in dorm.widest_age_gap(rooms, students).collect()]
    assert gaps == [(4, None), (1, 9), (2, 0), (3, 0)]
    young = [(r.room_id, r.avg_age) for r in dorm.youngest_rooms(rooms, students).collect()]
    assert young == [(2, 25.0), (3, 25.0), (1, 30.0), (4, None)]


def test_ordinal_among_flagged_positions_across_blocks(spark):
    flagged = spark.createDataFrame([(1, p) for p in (0, 3, 4, 9, 10, 17)] + [(2, 5)], "series_id long, pos long")
    got = {(r.series_id, r.pos): r.ordinal for r in S.ordinal_among(flagged, block_size=4).collect()}
    assert got == {(1, 0): 0, (1, 3): 1, (1, 4): 2, (1, 9): 3, (1, 10): 4, (1, 17): 5, (2, 5): 0}


def test_prior_maximum_with_sparse_order_values(spark):
    rows = [(i * i * 37, (i * 7919) % 101) for i in range(60)]
    got = prefix_max_before(spark.createDataFrame(rows, "id long, v int"), "id", "v", block_size=4).collect()
    best = {rows[i][0]: max((v for _, v in rows[:i]), default=None) for i in range(len(rows))}
    assert {r.id: r.prior_max for r in got} == best and len(got) == len(rows)
