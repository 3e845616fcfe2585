"""Regression trees grown level by level with Spark aggregations, their pruning and cross-validation.

Training rows are compressed to distinct (group, outcome, covariates)
patterns with counts, which are written once.  Each level is one pass over them:
every batch is routed down the trees grown so far and summed with numpy per
(node, covariate, value) -- a table bounded by nodes x covariates x distinct
values, spread by node and covariate -- and running totals give both sides of every
threshold.  Only the best threshold of each covariate and node comes
back to the Spark driver.

Rules: a node is split only with at least ``min_split`` rows, each child at
least ``min_bucket`` rows, depth at most ``max_depth``, and only when the
split lowers the squared error by at least ``cp`` times the root's.  Rows with
covariate <= threshold go left.  Node k has children 2k and 2k+1.

Pruning, the complexity table and scoring work on the node table, which has
one row per node.  Cross-validation grows the trees that leave out each fold
in the same passes as the full tree, with the held-out rows routed alongside.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.session import materialize

NODE_SCHEMA = (
    "cohort int, node_id bigint, variable string, threshold double, n bigint, "
    "mean double, sse double, is_leaf boolean"
)
CP_SCHEMA = "cohort int, cp double, nsplit int, rel_error double, xerror double, xstd double"


@dataclass
class Node:
    group: object
    node_id: int
    n: float
    sum_y: float
    sse: float
    variable: str | None = None
    threshold: float | None = None

    @property
    def mean(self) -> float:
        return self.sum_y / self.n if self.n else float("nan")


def _group_list(group_col: str | list[str]) -> list[str]:
    return [group_col] if isinstance(group_col, str) else list(group_col)


def _group_key(row, gcols: list[str], single: bool):
    return row[gcols[0]] if single else tuple(row[c] for c in gcols)


def grow(
    rows: DataFrame,
    y: str,
    features: list[str],
    group_col: str | list[str],
    cp: float | dict = 0.01,
    min_split: int = 20,
    min_bucket: int = 7,
    max_depth: int = 30,
) -> dict[object, dict[int, Node]]:
    """Grow one tree per group value; returns {group: {node_id: Node}}."""
    trees, _ = grow_with_holdout(rows, y, features, group_col, None, cp, min_split, min_bucket, max_depth)
    return trees


def grow_with_holdout(
    rows: DataFrame,
    y: str,
    features: list[str],
    group_col: str | list[str],
    held_col: str | None,
    cp: float | dict = 0.01,
    min_split: int = 20,
    min_bucket: int = 7,
    max_depth: int = 30,
):
    """Grow one tree per group; rows with ``held_col`` true only ride along.

    Held-out rows take no part in choosing splits or in node statistics; they
    are routed with the growing rows, so when growth stops each sits in the
    leaf of its group's tree that it falls into.  Returns ``(trees, moments)``
    where ``moments`` maps (group, leaf) to the held-out count and the sums of
    y, y^2, y^3 and y^4 there -- enough to score any pruning of the tree
    without another pass over the rows.

    The group key is one column (keys are its values) or a list of columns
    (keys are tuples).
    """
    gcols = _group_list(group_col)
    single = isinstance(group_col, str)
    held = F.col(held_col).cast("boolean") if held_col else F.lit(False)
    pats = rows.select(*gcols, held.alias("_held"), y, *features).na.drop("any")
    pats = materialize(
        pats.groupBy(*gcols, "_held", y, *features).agg(F.count(F.lit(1)).cast("double").alias("_n"))
    )
    n, yv = F.when(F.col("_held"), 0.0).otherwise(F.col("_n")), F.col(y).cast("double")
    roots = pats.groupBy(*gcols).agg(
        F.sum(n).alias("_w"), F.sum(n * yv).alias("_s"), F.sum(n * yv * yv).alias("_s2")
    ).collect()
    forest = _Forest([tuple(r[c] for c in gcols) for r in roots], [], [], [], [])
    min_gain = {}
    for r in roots:
        g = _group_key(r, gcols, single)
        root = Node(g, 1, r["_w"], r["_s"], _squared_error(r["_w"], r["_s"], r["_s2"]))
        forest.add(root)
        min_gain[g] = max((cp[g] if isinstance(cp, dict) else cp) * root.sse - 1e-12, 1e-12)
    squares = [r["_s2"] for r in roots]  # sum of y^2 of each node
    level = list(range(len(roots)))
    for _ in range(max_depth):
        # a split cannot lower the error by more than the node has
        searched = [i for i in level if forest.nodes[i].n >= min_split
                    and forest.nodes[i].sse >= min_gain[forest.nodes[i].group]]
        if not searched:
            break
        best = {}
        for r in _best_splits(pats, forest, searched, y, features, gcols, min_bucket):
            rank = (r["error"], r["f"])
            if r["node"] not in best or rank < best[r["node"]][0]:
                best[r["node"]] = (rank, r)
        level = []
        for i, (_, r) in sorted(best.items()):
            node = forest.nodes[i]
            if node.sse - max(r["error"], 0.0) < min_gain[node.group]:
                continue
            node.variable, node.threshold = features[r["f"]], r["v"]
            forest.feature[i], forest.threshold[i], forest.left[i] = r["f"], r["v"], len(forest.nodes)
            left = (r["n_l"], r["s_l"], r["s2_l"])
            right = (node.n - left[0], node.sum_y - left[1], squares[i] - left[2])
            for k, (cn, cs, cs2) in ((2 * node.node_id, left), (2 * node.node_id + 1, right)):
                level.append(forest.add(Node(node.group, k, cn, cs, _squared_error(cn, cs, cs2))))
                squares.append(cs2)
    trees: dict[object, dict[int, Node]] = {}
    for node in forest.nodes:
        if node.n > 0:
            trees.setdefault(node.group, {})[node.node_id] = node
    return trees, _leaf_moments(pats, forest, y, features, gcols) if held_col and roots else {}


@dataclass
class _Forest:
    """All trees being grown, their nodes numbered consecutively over all trees.

    Node ``i`` sends rows with ``x[feature[i]] <= threshold[i]`` to node
    ``left[i]`` and the others to ``left[i] + 1``; ``feature[i]`` is -1 while it
    has no split.  The tables hold one entry per node, and a tree has at most
    1 / cp splits, because each split removes at least cp of the root's error.
    """

    groups: list  # key of each tree; its root is the node of the same number
    nodes: list[Node]
    feature: list[int]
    threshold: list[float]
    left: list[int]

    def add(self, node: Node) -> int:
        self.nodes.append(node)
        self.feature.append(-1)
        self.threshold.append(0.0)
        self.left.append(-1)
        return len(self.nodes) - 1


def _router(forest: _Forest, gcols: list[str], features: list[str]):
    """A function giving, for a pandas batch of patterns, the covariates and the node each row is in."""
    feature, left = np.array(forest.feature), np.array(forest.left)
    threshold = np.array(forest.threshold)
    groups = forest.groups

    def route(pdf):
        if len(gcols) == 1:
            at = pd.Index([g[0] for g in groups]).get_indexer(pdf[gcols[0]])
        else:
            at = pd.MultiIndex.from_tuples(groups).get_indexer(pd.MultiIndex.from_frame(pdf[gcols]))
        x = pdf[features].to_numpy(dtype=float)
        moving = np.flatnonzero(feature[at] >= 0)
        while len(moving):
            node = at[moving]
            right = x[moving, feature[node]] > threshold[node]
            at[moving] = left[node] + right
            moving = moving[feature[at[moving]] >= 0]
        return x, at

    return route


def _best_splits(pats: DataFrame, forest: _Forest, searched: list[int], y: str, features: list[str],
                 gcols: list[str], min_bucket: int) -> list:
    """The best valid threshold of each covariate in each searched node.

    One pass over the patterns: every batch is routed down the trees and
    summed with numpy per (node, covariate, value).  One shuffle brings the sums
    of a node's covariate together, where running totals over its values give
    both sides of every threshold.
    """
    route = _router(forest, gcols, features)
    wanted = np.zeros(len(forest.nodes), dtype=bool)
    wanted[searched] = True

    def sums(batches):
        for pdf in batches:
            x, at = route(pdf)
            rows = np.flatnonzero(wanted[at])
            if not len(rows):
                continue
            at, x = at[rows], x[rows]
            yv, n = pdf[y].to_numpy(dtype=float)[rows], pdf["_n"].to_numpy()[rows]
            for f in range(len(features)):
                values, code = np.unique(x[:, f], return_inverse=True)
                cells, code = np.unique(at * len(values) + code, return_inverse=True)
                yield pd.DataFrame({
                    "node": cells // len(values), "f": f, "v": values[cells % len(values)],
                    "n": np.bincount(code, n), "s": np.bincount(code, n * yv), "s2": np.bincount(code, n * yv * yv),
                })

    def best(batches):
        frames = [pdf for pdf in batches if len(pdf)]
        if not frames:
            return
        names = ["n", "s", "s2"]
        stats = pd.concat(frames).groupby(["node", "f", "v"], as_index=False)[names].sum()
        of_feature = stats.groupby(["node", "f"])[names]
        left, total = of_feature.cumsum(), of_feature.transform("sum")
        valid = (left["n"] >= min_bucket) & (total["n"] - left["n"] >= max(min_bucket, 1))
        stats, left, total = stats[valid], left[valid], total[valid]
        right = total - left
        error = left["s2"] - left["s"] ** 2 / left["n"] + right["s2"] - right["s"] ** 2 / right["n"]
        found = stats[["node", "f", "v"]].assign(error=error, n_l=left["n"], s_l=left["s"], s2_l=left["s2"])
        yield found.sort_values(["node", "f", "error", "v"]).drop_duplicates(["node", "f"])

    growing = pats.filter(~F.col("_held")).select(*gcols, y, "_n", *features)
    stats = growing.mapInPandas(sums, "node bigint, f int, v double, n double, s double, s2 double")
    return stats.repartition("node", "f").mapInPandas(
        best, "node bigint, f int, v double, error double, n_l double, s_l double, s2_l double"
    ).collect()


def _leaf_moments(pats: DataFrame, forest: _Forest, y: str, features: list[str], gcols: list[str]) -> dict:
    """{(group, leaf): count and sums of y, y^2, y^3, y^4} of the held-out rows."""
    route = _router(forest, gcols, features)
    size = len(forest.nodes)

    def sums(batches):
        for pdf in batches:
            _, at = route(pdf)
            yv, n = pdf[y].to_numpy(dtype=float), pdf["_n"].to_numpy()
            leaves = np.unique(at)
            powers = {f"m{p}": np.bincount(at, n * yv ** p, size)[leaves] for p in range(5)}
            yield pd.DataFrame({"node": leaves} | powers)

    names = [f"m{p}" for p in range(5)]
    held = pats.filter("_held").select(*gcols, y, "_n", *features)
    per_leaf = held.mapInPandas(sums, "node bigint, " + ", ".join(f"{m} double" for m in names)).groupBy("node")
    return {
        (forest.nodes[r["node"]].group, forest.nodes[r["node"]].node_id): tuple(r[m] for m in names)
        for r in per_leaf.agg(*[F.sum(m).alias(m) for m in names]).collect()
    }


def _squared_error(n: float, s: float, s2: float) -> float:
    return max(s2 - s * s / n, 0.0) if n > 0 else 0.0


def _is_internal(tree: dict[int, Node], k: int) -> bool:
    return tree[k].variable is not None and (2 * k) in tree


def _is_under(j: int, k: int) -> bool:
    """True when node ``j`` lies in the subtree of node ``k`` (``j`` itself included)."""
    while j > k:
        j //= 2
    return j == k


@dataclass
class Link:
    """One weakest-link collapse: the node, its strength and the tree it leaves."""

    cp: float  # strength relative to the root error, made non-decreasing along the path
    node: int
    nsplit: int  # splits left after the collapse
    rel_error: float  # error of the leaves left, relative to the root error


def weakest_link_path(tree: dict[int, Node]) -> list[Link]:
    """The order in which cost-complexity pruning collapses the internal nodes.

    Strength of an internal node = (R(node) - R(its leaves)) / (leaves - 1) /
    R(root).  Subtree errors and leaf counts are kept per node and updated
    along the ancestors of each collapsed node, so the whole path costs
    O(nodes^2) for one tree.
    """
    if not tree or tree[1].sse <= 0:
        return []
    root = tree[1].sse
    internal = {k for k in tree if _is_internal(tree, k)}
    r_sub: dict[int, float] = {}
    leaves: dict[int, int] = {}
    for k in sorted(tree, reverse=True):  # children carry larger ids than their parent
        if k in internal:
            r_sub[k] = r_sub[2 * k] + r_sub[2 * k + 1]
            leaves[k] = leaves[2 * k] + leaves[2 * k + 1]
        else:
            r_sub[k], leaves[k] = tree[k].sse, 1
    path: list[Link] = []
    strongest = 0.0
    while internal:
        k = min(internal, key=lambda j: ((tree[j].sse - r_sub[j]) / (leaves[j] - 1), j))
        strongest = max(strongest, (tree[k].sse - r_sub[k]) / (leaves[k] - 1) / root)
        internal = {j for j in internal if not _is_under(j, k)}
        d_r, d_l = tree[k].sse - r_sub[k], leaves[k] - 1
        a = k
        while a >= 1:
            r_sub[a] += d_r
            leaves[a] -= d_l
            a //= 2
        path.append(Link(strongest, k, leaves[1] - 1, r_sub[1] / root))
    return path


def collapse(tree: dict[int, Node], nodes) -> dict[int, Node]:
    """The tree with every node in ``nodes`` turned into a leaf (its subtree dropped)."""
    nodes = set(nodes)
    out = {}
    for j, v in tree.items():
        a, under = j // 2, False
        while a >= 1:
            if a in nodes:
                under = True
                break
            a //= 2
        if under:
            continue
        n = Node(v.group, v.node_id, v.n, v.sum_y, v.sse, v.variable, v.threshold)
        if j in nodes:
            n.variable, n.threshold = None, None
        out[j] = n
    return out


def prune(tree: dict[int, Node], cp: float) -> dict[int, Node]:
    """Collapse subtrees whose improvement per extra leaf, relative to the root, is below ``cp``."""
    return collapse(tree, [link.node for link in weakest_link_path(tree) if link.cp < cp])


def subtree_leaves(tree: dict[int, Node], k: int) -> list[int]:
    out, stack = [], [k]
    while stack:
        j = stack.pop()
        if _is_internal(tree, j):
            stack += [2 * j + 1, 2 * j]
        else:
            out.append(j)
    return out


@dataclass
class CpRow:
    """One optimal subtree: optimal for complexity in [cp, the previous row's cp)."""

    cp: float
    nsplit: int
    rel_error: float | None
    collapsed: list[int]
    xerror: float | None = None
    xstd: float | None = None


def complexity_rows(tree: dict[int, Node], grow_cp: float) -> list[CpRow]:
    """The nested optimal subtrees of a grown tree, root first, as in a cp table.

    The full tree is listed with the growth complexity; each smaller subtree
    with the strength of the collapse that produced it.  Collapses of equal
    strength happen together, so such intermediate trees are not listed.
    """
    path = weakest_link_path(tree)
    if not tree:
        return []
    leaves = subtree_leaves(tree, 1)
    root = tree[1].sse
    rows = [CpRow(grow_cp, len(leaves) - 1, 1.0 if root > 0 else None, [])]
    for i, link in enumerate(path):
        if i + 1 < len(path) and path[i + 1].cp <= link.cp * (1 + 1e-12):
            continue
        rows.append(CpRow(link.cp, link.nsplit, link.rel_error, [p.node for p in path[: i + 1]]))
    if root > 0:
        rows[0].rel_error = sum(tree[j].sse for j in leaves) / root
    return rows[::-1]


def _leaf_after_collapse(leaf: int, collapsed: set[int]) -> int:
    """The leaf of the pruned tree holding the rows of ``leaf`` of the full tree."""
    top, a = leaf, leaf
    while a >= 1:
        if a in collapsed:
            top = a
        a //= 2
    return top


def add_cross_validation(
    rows: list[CpRow],
    root_sse: float,
    fold_trees: dict[object, dict[int, Node]],
    fold_moments: dict[object, dict[int, tuple]],
    fallback_mean: float,
) -> list[CpRow]:
    """Fill ``xerror`` and ``xstd`` of each cp row from trees grown without one fold.

    Each fold tree is pruned at the geometric mean of the row's cp and the
    previous row's (ten times the cp for the root row), rescaled to the fold
    tree's own root error; its held-out rows are scored with the training mean
    of the pruned leaf they fall into.  ``xerror`` is the held-out squared
    error relative to ``root_sse``, and ``xstd`` its standard error, from the
    per-row squared errors (both from the held-out moments, without revisiting
    rows).
    """
    if not rows or root_sse <= 0:
        return rows
    total = [0.0] * len(rows)
    total2 = [0.0] * len(rows)
    count = 0.0
    for fold, mom in fold_moments.items():
        ft = fold_trees.get(fold) or {}
        path = weakest_link_path(ft)
        f_root = ft[1].sse if ft else 0.0
        count += sum(m[0] for m in mom.values())
        for j, row in enumerate(rows):
            alpha = row.cp * 10 if j == 0 else math.sqrt(row.cp * rows[j - 1].cp)
            scaled = alpha * root_sse / f_root if f_root > 0 else math.inf
            collapsed = {link.node for link in path if link.cp < scaled}
            for leaf, (n, s1, s2, s3, s4) in mom.items():
                if ft:
                    node = leaf
                    while node > 1 and node not in ft:
                        node //= 2
                    m = ft[_leaf_after_collapse(node, collapsed)].mean
                else:
                    m = fallback_mean
                total[j] += s2 - 2 * m * s1 + m * m * n
                total2[j] += s4 - 4 * m * s3 + 6 * m * m * s2 - 4 * m ** 3 * s1 + m ** 4 * n
    for j, row in enumerate(rows):
        row.xerror = total[j] / root_sse
        var = total2[j] - total[j] * total[j] / count if count > 0 else 0.0
        row.xstd = math.sqrt(max(var, 0.0)) / root_sse
    return rows


def cross_validated_cp(
    rows: DataFrame,
    y: str,
    features: list[str],
    group_col: str,
    fold_col: str,
    folds: int,
    cp: float = 0.01,
    min_split: int = 20,
    min_bucket: int = 7,
    max_depth: int = 30,
) -> dict[object, list[CpRow]]:
    """cp table of each group's tree, with ``folds``-fold cross-validated error.

    ``fold_col`` holds each row's fold (0 .. folds-1).  The full tree and the
    ``folds`` trees that each leave one fold out are all grown in the same
    level-wise passes: every row is entered once for the full tree and once for
    each fold tree it trains, and once more, held out, for the tree of its own
    fold.
    """
    base = rows.select(group_col, fold_col, y, *features)
    slots = F.filter(
        F.array(F.lit(0), *[F.when(F.col(fold_col) != k, F.lit(k + 1)) for k in range(folds)]),
        lambda s: s.isNotNull(),
    )
    growing = base.select("*", F.explode(slots).alias("_slot"), F.lit(False).alias("_held_out"))
    held = base.select("*", (F.col(fold_col) + 1).alias("_slot"), F.lit(True).alias("_held_out"))
    trees, moments = grow_with_holdout(
        growing.unionByName(held), y, features, [group_col, "_slot"], "_held_out",
        cp, min_split, min_bucket, max_depth,
    )
    out = {}
    for (g, slot), tree in sorted(trees.items(), key=lambda kv: repr(kv[0])):
        if slot != 0:
            continue
        fold_trees = {k: trees.get((g, k)) for k in range(1, folds + 1)}
        fold_moments: dict[int, dict[int, tuple]] = {}
        for (key, leaf), mom in moments.items():
            if key[0] == g:
                fold_moments.setdefault(key[1], {})[leaf] = mom
        cp_rows = complexity_rows(tree, cp)
        out[g] = add_cross_validation(cp_rows, tree[1].sse, fold_trees, fold_moments, tree[1].mean)
    return out


def node_rows(group, tree: dict[int, Node], round_digits: int | None = None) -> list[tuple]:
    rows = []
    for k in sorted(tree):
        v = tree[k]
        leaf = v.variable is None or (2 * k) not in tree
        mean = v.mean
        if round_digits is not None:
            mean = round_half_even(mean, round_digits)
        rows.append((group, k, None if leaf else v.variable, None if leaf else v.threshold,
                     int(round(v.n)), mean, v.sse, leaf))
    return rows


def round_half_even(x: float, digits: int) -> float:
    """Round half to even at ``digits`` decimals, using the decimal value of ``x``."""
    from decimal import ROUND_HALF_EVEN, Decimal

    if x is None or math.isnan(x):
        return x
    q = Decimal(1).scaleb(-digits)
    return float(Decimal(repr(x)).quantize(q, rounding=ROUND_HALF_EVEN))


def leaf_score(tree: dict[int, Node], round_digits: int | None = 3) -> Column:
    """A CASE expression giving the (rounded) mean of the leaf a row falls into."""

    def build(k: int) -> Column:
        v = tree[k]
        if v.variable is None or (2 * k) not in tree:
            m = v.mean if round_digits is None else round_half_even(v.mean, round_digits)
            return F.lit(float(m))
        return F.when(F.col(v.variable).cast("double") <= F.lit(v.threshold), build(2 * k)).otherwise(build(2 * k + 1))

    return build(1)
