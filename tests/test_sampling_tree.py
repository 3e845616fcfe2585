import math

from pyspark.sql import functions as F

from cohortlens.operators import tree as tr
from cohortlens.operators.roc import auc
from cohortlens.operators.sampling import sample_exact, split_train


def test_sample_exact_size_and_copies(spark):
    # 30 copies of one row plus 70 distinct rows: every row is drawn independently
    df = spark.range(70).select(F.col("id").alias("v")).unionByName(
        spark.range(30).select(F.lit(-1).cast("long").alias("v"))
    )
    s = sample_exact(df, 40, seed=1)
    assert s.count() == 40
    assert sample_exact(df, 500, seed=1).count() == 100
    assert sorted(r.v for r in sample_exact(df, 40, seed=1).collect()) == sorted(r.v for r in s.collect())


def test_split_exact_fraction(spark):
    df = spark.range(101)
    out = split_train(df, 0.9, 1792)
    assert out.filter("train").count() == math.ceil(0.9 * 101)
    assert out.count() == 101


def test_tree_root_split_brute_force(spark):
    ages = list(range(20, 80))
    rows = [(1, int(a > 55 and a % 3 == 0), a, int(a % 2)) for a in ages] * 3
    df = spark.createDataFrame(rows, "g int, y int, age int, f int")
    trees = tr.grow(df, "y", ["age", "f"], "g", cp=0.0001)
    root = trees[1][1]
    best = None
    for feat, idx in (("age", 2), ("f", 3)):
        for thr in sorted({r[idx] for r in rows}):
            left = [r[1] for r in rows if r[idx] <= thr]
            right = [r[1] for r in rows if r[idx] > thr]
            if len(left) < 7 or len(right) < 7:
                continue
            sse = sum((v - sum(left) / len(left)) ** 2 for v in left) + sum((v - sum(right) / len(right)) ** 2 for v in right)
            if best is None or sse < best[0] - 1e-12:
                best = (sse, feat, thr)
    assert (root.variable, root.threshold) == (best[1], float(best[2]))
    # children's counts add up to the parent everywhere
    t = trees[1]
    for k, v in t.items():
        if v.variable is not None and 2 * k in t:
            assert t[2 * k].n + t[2 * k + 1].n == v.n
    pruned = tr.prune(t, 0.05)
    assert set(pruned) <= set(t)


def test_round_half_even():
    assert tr.round_half_even(0.0005, 3) == 0.0
    assert tr.round_half_even(0.0015, 3) == 0.002
    assert tr.round_half_even(0.4996, 3) == 0.5


def test_auc_ties_and_single_class(spark):
    df = spark.createDataFrame([(1, 0.5, 1), (1, 0.5, 0), (2, 0.3, 1), (2, 0.9, 1)], "g int, s double, y int")
    got = {r.g: r.auc for r in auc(df, "s", "y", "g").collect()}
    assert got[1] == 0.5
    assert got[2] is None


def _tree_rows(n=240):
    # made-up covariates: a threshold effect in age, a weak flag effect, noise from a fixed rule
    out = []
    for i in range(n):
        age = 20 + (i * 37) % 61
        f = (i * 7) % 3 == 0
        y = int((age > 55 and i % 3 != 1) or (f and i % 5 == 0))
        out.append((1 + i % 2, i % 4, y, age, int(f)))
    return out


def _brute_force_tree(rows, k, root_error, cp, min_split, min_bucket, out):
    """{node: (covariate, threshold, rows)} of rows (y, x0, x1, ...), trying every threshold of every covariate."""

    def error(part):
        mean = sum(r[0] for r in part) / len(part)
        return sum((r[0] - mean) ** 2 for r in part)

    root_error = error(rows) if root_error is None else root_error
    best = None
    for f in range(1, len(rows[0]) if len(rows) >= min_split else 0):
        for threshold in sorted({r[f] for r in rows}):
            left, right = [r for r in rows if r[f] <= threshold], [r for r in rows if r[f] > threshold]
            if min(len(left), len(right)) >= min_bucket:
                total = error(left) + error(right)
                if best is None or total < best[0] - 1e-9:
                    best = total, f, threshold, left, right
    if best is None or error(rows) - best[0] < max(cp * root_error, 1e-9):
        out[k] = (None, None, len(rows))
        return out
    _, f, threshold, left, right = best
    out[k] = (f, threshold, len(rows))
    _brute_force_tree(left, 2 * k, root_error, cp, min_split, min_bucket, out)
    return _brute_force_tree(right, 2 * k + 1, root_error, cp, min_split, min_bucket, out)


def test_whole_tree_matches_brute_force(spark):
    rows = _tree_rows(500)
    df = spark.createDataFrame(rows, "g int, fold int, y int, age int, f int").repartition(5)
    trees = tr.grow(df, "y", ["age", "f"], "g", cp=0.001, min_split=10, min_bucket=3)
    assert set(trees) == {1, 2}
    for g, tree in trees.items():
        want = _brute_force_tree([r[2:] for r in rows if r[0] == g], 1, None, 0.001, 10, 3, {})
        assert len(want) > 5
        names = {None: None, 1: "age", 2: "f"}
        got = {k: (v.variable, v.threshold, v.n) for k, v in tree.items()}
        assert got == {k: (names[f], threshold, n) for k, (f, threshold, n) in want.items()}


def test_tree_of_no_rows_and_of_equal_outcomes(spark):
    schema = "g int, y int, age int"
    assert tr.grow(spark.createDataFrame([], schema), "y", ["age"], "g") == {}
    flat = tr.grow(spark.createDataFrame([(1, 0, a) for a in range(40)], schema), "y", ["age"], "g")
    assert list(flat[1]) == [1] and flat[1][1].variable is None


def test_cross_validated_error_brute_force(spark):
    df = spark.createDataFrame(_tree_rows(), "g int, fold int, y int, age int, f int")
    kwargs = dict(min_split=10, min_bucket=3)
    table = tr.cross_validated_cp(df, "y", ["age", "f"], "g", "fold", 4, cp=0.001, **kwargs)
    for g, rows in table.items():
        part = df.filter(F.col("g") == g)
        main = tr.grow(part, "y", ["age", "f"], "g", cp=0.001, **kwargs)[g]
        root = main[1].sse
        # rows are root first, cp decreasing, ending with the full tree at the growth cp
        assert rows[0].nsplit == 0 and rows[-1].cp == 0.001
        assert all(a.cp > b.cp for a, b in zip(rows, rows[1:]))
        assert rows[-1].nsplit == len(tr.subtree_leaves(main, 1)) - 1
        errors = [[] for _ in rows]
        for k in range(4):
            ft = tr.grow(part.filter(F.col("fold") != k), "y", ["age", "f"], "g", cp=0.001, **kwargs)[g]
            held = part.filter(F.col("fold") == k)
            for j, row in enumerate(rows):
                alpha = row.cp * 10 if j == 0 else math.sqrt(row.cp * rows[j - 1].cp)
                pruned = tr.prune(ft, alpha * root / ft[1].sse)
                scored = held.select("y", tr.leaf_score(pruned, round_digits=None).alias("s")).collect()
                errors[j] += [(r.y - r.s) ** 2 for r in scored]
        for j, row in enumerate(rows):
            e = errors[j]
            mean = sum(e) / len(e)
            assert math.isclose(row.xerror, sum(e) / root, rel_tol=1e-9)
            sd = math.sqrt(sum((v - mean) ** 2 for v in e)) / root
            assert math.isclose(row.xstd, sd, rel_tol=1e-6, abs_tol=1e-12)


def test_split_by_group_exact_sizes(spark):
    from cohortlens.operators.sampling import split_train_by_group

    df = spark.range(101).select((F.col("id") % 2 + 1).cast("int").alias("g"), "id").unionByName(
        spark.range(5).select(F.lit(3).alias("g"), "id")
    )
    out = split_train_by_group(df, "g", 0.9, {1: 1792, 2: 2333, 3: 7}, folds=10)
    got = {r.g: (r.n, r.t) for r in out.groupBy("g").agg(F.count("*").alias("n"), F.sum(F.col("train").cast("int")).alias("t")).collect()}
    assert got == {1: (51, 46), 2: (50, 45), 3: (5, 5)}
    assert out.select("id", "g").distinct().count() == 106
    assert {r.fold for r in out.select("fold").distinct().collect()} <= set(range(10))
    again = split_train_by_group(df, "g", 0.9, {1: 1792, 2: 2333, 3: 7})
    assert sorted(r.id for r in again.filter("train AND g = 1").collect()) == sorted(
        r.id for r in out.filter("train AND g = 1").collect()
    )


def test_roc_group_without_positives(spark):
    from cohortlens.operators.roc import roc_curve

    df = spark.createDataFrame([(1, 0.2, 0), (1, 0.7, 0), (2, 0.4, 1), (2, 0.9, 0)], "g int, s double, y int")
    pts = {(r.g, r.score): (r.tpr, r.fpr) for r in roc_curve(df, "s", "y", "g").filter("curve = 'roc'").collect()}
    assert pts[(1, 0.7)] == (None, 0.5) and pts[(1, 0.2)] == (None, 1.0)
    assert pts[(2, 0.9)] == (0.0, 1.0) and pts[(2, 0.4)] == (1.0, 1.0)


def test_draws_do_not_depend_on_the_partitions(spark):
    from collections import Counter

    from cohortlens.operators.sampling import sample_exact, split_train_by_group

    rows = [(i % 2, i % 7, None if i % 5 == 0 else i % 3) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, a int, b int")
    draws, splits = [], []
    for n in (4, 8, 16):
        draws.append(Counter(map(tuple, sample_exact(df.repartition(n), 50, 3).collect())))
        splits.append(Counter(map(tuple, split_train_by_group(df.repartition(n), "g", 0.9, {0: 1, 1: 2}, folds=5).collect())))
    assert draws[0] == draws[1] == draws[2] and sum(draws[0].values()) == 50
    assert splits[0] == splits[1] == splits[2] and sum(splits[0].values()) == 400
    assert Counter(map(tuple, sample_exact(df, 50, 4).collect())) != draws[0]
