"""Tree-ensemble models as node tables: scoring, TreeSHAP, inspection and importance.

A model is a DataFrame of nodes ``(tree_id, node_id, feature, threshold,
left_child, right_child, w0, w1)``: go left when ``value <= threshold``; a node
without a feature is a leaf whose value is ``w1 / (w0 + w1)``; cover is
``w0 + w1``. MLlib forests are converted to this form (see ``mllib.py``), so the
saved ensemble and a freshly trained one share every operator here.

Node tables are model-sized (they do not grow with the data). Scoring and
TreeSHAP compile them once on the driver into flat numpy arrays, ship those
to executors as a broadcast variable, and run a vectorised kernel over Arrow
batches with ``mapInArrow``: a map-only stage with no shuffle, whose output
keeps the input's partitioning.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantaudit import schema as S

MAX_MODEL_NODES = 5_000_000
# Largest per-group attribution table (cells) precomputed for TreeSHAP; bigger
# groups use the direct integral per row instead.
MAX_TABLE_CELLS = 8_000_000
STEP = 4096  # rows explained at a time, so that what belongs to them stays in cache
BLOCK_CELLS = 1024  # most cells of the joint attribution table of some leaves, which should stay in cache too
MASK_WORDS = 4  # most 64-bit words of leaves a tree, on average, up to which masks find a row's leaves faster than a walk


@dataclass
class LeafGroup:
    """Leaves whose paths split on the same number ``d`` of distinct features."""

    feat: np.ndarray   # (L, d) feature index per distinct path feature
    lo: np.ndarray     # (L, d) row follows the path on that feature iff lo < x <= hi
    hi: np.ndarray
    z: np.ndarray      # (L, d) product of child/parent cover ratios on that feature's edges
    value: np.ndarray  # (L,) leaf value
    onehot: tuple = field(default=None)  # (column order, run starts, feature of each run)
    table: np.ndarray | None = None  # (L, 2**d, d) attributions per in/out pattern, or None
    place: np.ndarray | None = None  # (L,) position in a walk over all trees; leaves next to each other share most splits


@dataclass
class CompiledForest:
    features: list[str]
    n_trees: int
    feat: np.ndarray
    thr: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    max_depth: int
    leaf_groups: list[LeafGroup]
    walk: tuple = field(default=None)  # see _walk_arrays
    blocks: tuple | None = None  # see _leaf_blocks; built where it is first used
    firsts: np.ndarray | None = None  # place of each tree's first leaf, see LeafGroup
    masks: tuple | None = None  # see _leaf_masks; built where it is first used


def load_nodes(nodes: DataFrame) -> list:
    """Collect a node table after checking its size; it must be model-sized."""
    clean = nodes.dropDuplicates(["tree_id", "node_id"])
    n = clean.count()
    if n > MAX_MODEL_NODES:
        raise ValueError(f"node table has {n} rows; more than {MAX_MODEL_NODES} is not a model")
    return clean.select("tree_id", "node_id", "feature", "threshold", "left_child", "right_child",
                        "w0", "w1").collect()


def compile_forest(rows: list, features: list[str] | None = None) -> CompiledForest:
    """Flatten node rows into arrays indexed by a global node number."""
    features = features or S.FEATURES
    fidx = {f: i for i, f in enumerate(features)}
    by_tree: dict[int, dict[int, tuple]] = {}
    for r in rows:
        by_tree.setdefault(int(r["tree_id"]), {})[int(r["node_id"])] = r
    trees = sorted(by_tree)
    offsets, total = {}, 0
    for t in trees:
        offsets[t] = total
        total += max(by_tree[t]) + 1
    feat = np.full(total, -1, dtype=np.int64)
    thr = np.zeros(total)
    left = np.arange(total, dtype=np.int64)
    right = np.arange(total, dtype=np.int64)
    value = np.zeros(total)
    cover = np.zeros(total)
    for t in trees:
        off = offsets[t]
        for nid, r in by_tree[t].items():
            g = off + nid
            c = float(r["w0"]) + float(r["w1"])
            cover[g] = c
            value[g] = float(r["w1"]) / c if c > 0 else 0.0
            if r["feature"] is not None:
                if r["feature"] not in fidx:
                    raise ValueError(f"tree {t} splits on unknown feature {r['feature']!r}")
                feat[g] = fidx[r["feature"]]
                # A NULL threshold never compares true (the row goes right); a
                # missing child makes the node act as a leaf on that branch.
                thr[g] = float(r["threshold"]) if r["threshold"] is not None else np.nan
                if r["left_child"] is not None:
                    left[g] = off + int(r["left_child"])
                if r["right_child"] is not None:
                    right[g] = off + int(r["right_child"])
    roots = np.array([offsets[t] for t in trees], dtype=np.int64)

    # Leaf paths for TreeSHAP: per leaf, per distinct feature on the path, the
    # interval the row must fall in and the product of cover ratios.
    groups: dict[int, list] = {}
    places = count()
    max_depth = 0
    firsts = []
    for root in roots:
        firsts.append(sum(map(len, groups.values())))
        stack = [(int(root), {}, 0)]
        while stack:
            g, path, depth = stack.pop()
            max_depth = max(max_depth, depth)
            if feat[g] < 0:
                items = sorted(path.items())
                groups.setdefault(len(items), []).append((items, value[g], next(places)))
                continue
            j, t_ = int(feat[g]), thr[g]
            for child, is_left in ((int(left[g]), True), (int(right[g]), False)):
                lo, hi, z = path.get(j, (-np.inf, np.inf, 1.0))
                ratio = cover[child] / cover[g] if cover[g] > 0 else 0.0
                if np.isnan(t_):
                    # Nobody goes left past a NULL threshold; everybody goes right.
                    lo, hi = (np.inf, np.inf) if is_left else (lo, hi)
                elif is_left:
                    hi = min(hi, t_)
                else:
                    lo = max(lo, t_)
                p2 = dict(path)
                p2[j] = (lo, hi, z * ratio)
                if child == g:
                    items = sorted(p2.items())
                    groups.setdefault(len(items), []).append((items, value[g], next(places)))
                else:
                    stack.append((child, p2, depth + 1))
    leaf_groups = []
    for d, leaves in sorted(groups.items()):
        n_l = len(leaves)
        dd = max(d, 1)
        fe = np.zeros((n_l, dd), dtype=np.int64)
        lo = np.full((n_l, dd), -np.inf)
        hi = np.full((n_l, dd), np.inf)
        z = np.ones((n_l, dd))
        val = np.zeros(n_l)
        for i, (items, v, _) in enumerate(leaves):
            val[i] = v
            for k, (j, (l_, h_, z_)) in enumerate(items):
                fe[i, k], lo[i, k], hi[i, k], z[i, k] = j, l_, h_, z_
        # Scatter plan: flat (leaf, slot) columns sorted by feature, with the
        # start of each feature's run, so attributions are summed per feature
        # with reduceat (no BLAS call, hence no thread oversubscription when
        # many tasks share an executor).
        flat_fe = fe.reshape(-1)
        perm = np.argsort(flat_fe, kind="stable")
        sorted_fe = flat_fe[perm]
        starts = np.flatnonzero(np.r_[True, sorted_fe[1:] != sorted_fe[:-1]])
        onehot = (perm, starts, sorted_fe[starts])
        table = _pattern_table(z, val) if n_l * (2 ** d) * d <= MAX_TABLE_CELLS else None
        leaf_groups.append(LeafGroup(fe, lo, hi, z, val, onehot, table, np.array([leaf[2] for leaf in leaves])))
    return CompiledForest(features, len(trees), feat, thr, left, right, value, roots, max_depth, leaf_groups,
                          _walk_arrays(feat, thr, left, right, value, roots), firsts=np.array(firsts, dtype=np.int64))


def _walk_arrays(feat: np.ndarray, thr: np.ndarray, left: np.ndarray, right: np.ndarray, value: np.ndarray,
                 roots: np.ndarray) -> tuple:
    """(feature, threshold, left child, value) of all nodes, numbered so that a right child follows its left one.

    A step down is then one lookup and a comparison. The trees' roots come first. A leaf is its own left child, and
    nothing is above its threshold. Where a node lacks a child, a leaf with the node's value takes the place.
    """
    order, is_leaf, kids = [int(r) for r in roots], [], []
    ends = [False] * len(order)
    at = 0
    while at < len(order):
        g = order[at]
        is_leaf.append(ends[at] or feat[g] < 0)
        if is_leaf[at]:
            kids.append(at)
        else:
            kids.append(len(order))
            for child in (int(left[g]), int(right[g])):
                order.append(child)
                ends.append(child == g)
        at += 1
    order, is_leaf = np.array(order, dtype=np.int64), np.array(is_leaf, dtype=bool)
    return (np.where(is_leaf, 0, feat[order]), np.where(is_leaf, np.inf, thr[order]), np.array(kids, dtype=np.int64), value[order])


def predict_proba(cf: CompiledForest, X: np.ndarray, step: int = 512) -> np.ndarray:
    """Mean leaf value over trees for each row of X (rows x features), taken ``step`` rows at a time to stay in cache."""
    out = np.zeros(len(X))
    if not len(X) or not cf.n_trees:
        return out
    X = np.where(np.isnan(X), np.inf, X)  # a missing value goes right
    words = -(-np.diff(cf.firsts, append=sum(len(g.value) for g in cf.leaf_groups)) // 64)
    find = _masked_values if words.sum() <= MASK_WORDS * cf.n_trees and not np.isneginf(cf.thr).any() else _walked_values
    for s in range(0, len(X), step):
        out[s:s + step] = find(cf, X[s:s + step]).sum(axis=1) / cf.n_trees
    return out


def _walked_values(cf: CompiledForest, X: np.ndarray) -> np.ndarray:
    """The value of the leaf that each row reaches in each tree, found by walking down all trees at once."""
    feat, thr, kids, value = cf.walk
    n, m = X.shape
    flat = X.ravel()
    first = (np.arange(n) * m)[:, None]
    idx = np.broadcast_to(np.arange(cf.n_trees), (n, cf.n_trees))
    for _ in range(cf.max_depth + 1):
        above = ~(flat.take(feat.take(idx) + first) <= thr.take(idx))
        idx = kids.take(idx) + above
    return value.take(idx)


def _masked_values(cf: CompiledForest, X: np.ndarray) -> np.ndarray:
    """The same as ``_walked_values``: of each tree one leaf is left when every feature has ruled out its others."""
    edges, masks, value = _leaf_masks(cf)
    left = masks[0].take(np.searchsorted(edges[0], X[:, 0]), axis=0)
    own = np.empty_like(left)
    for j in range(1, len(edges)):
        left &= masks[j].take(np.searchsorted(edges[j], X[:, j]), axis=0, out=own, mode="clip")
    words = left.ravel()
    at = np.flatnonzero(words)
    bit = np.bitwise_count(words.take(at) - np.uint64(1))
    word = at.reshape(len(X), cf.n_trees) - (np.arange(len(X)) * left.shape[1])[:, None]
    return value.take(word * 64 + bit.reshape(word.shape))


def _leaf_masks(cf: CompiledForest) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Each feature's thresholds in order, the leaves that each place among them leaves possible, and the leaves' values.

    Leaves are bits. Each tree has 64-bit words of its own, so that the one leaf that a row reaches in it is the only
    bit set in one of these. Built once per process.
    """
    if cf.masks is None:
        total = sum(len(g.value) for g in cf.leaf_groups)
        lo, hi = np.full((total, len(cf.features)), -np.inf), np.full((total, len(cf.features)), np.inf)
        value = np.zeros(total)
        for g in cf.leaf_groups:
            lo[g.place[:, None], g.feat], hi[g.place[:, None], g.feat], value[g.place] = g.lo, g.hi, g.value
        sizes = np.diff(cf.firsts, append=total)
        words = -(-sizes // 64)
        number = np.arange(total) + np.repeat((np.cumsum(words) - words) * 64 - cf.firsts, sizes)
        word, bit = number // 64, np.uint64(1) << (number % 64).astype(np.uint64)
        edges, masks = [], []
        for j in range(len(cf.features)):
            ends = np.unique(cf.thr[(cf.feat == j) & ~np.isnan(cf.thr)])
            # A leaf's bit is switched on at its first place and off after its last one.
            first = np.where(lo[:, j] < np.inf, np.searchsorted(ends, lo[:, j], side="right"), len(ends) + 1)
            switched = np.zeros((len(ends) + 2, words.sum()), dtype=np.uint64)
            np.bitwise_xor.at(switched, (first, word), bit)
            np.bitwise_xor.at(switched, (np.maximum(first, np.searchsorted(ends, hi[:, j]) + 1), word), bit)
            edges.append(ends)
            masks.append(np.bitwise_xor.accumulate(switched, axis=0))
        values = np.zeros(words.sum() * 64)
        values[number] = value
        cf.masks = edges, masks, values
    return cf.masks


def _gauss_legendre_01(k: int) -> tuple[np.ndarray, np.ndarray]:
    x, w = np.polynomial.legendre.leggauss(k)
    return (x + 1.0) / 2.0, w / 2.0


def _integral_weights(z: np.ndarray, oz: np.ndarray, d: int) -> np.ndarray:
    """integral_0^1 prod_{j != i} (z_j + (o_j - z_j) t) dt for each i, along the last axis."""
    ts, ws = _gauss_legendre_01(max(1, (d + 1) // 2))
    acc = np.zeros(np.broadcast_shapes(z.shape, oz.shape))
    for t, w in zip(ts, ws):
        fac = z + oz * t
        excl = np.ones_like(acc)
        pre = np.cumprod(fac, axis=-1)
        excl[..., 1:] = pre[..., :-1]
        suf = np.cumprod(fac[..., ::-1], axis=-1)[..., ::-1]
        excl[..., :-1] *= suf[..., 1:]
        acc += w * excl
    return acc


def _pattern_table(z: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Attribution of each path feature for every in/out pattern of a leaf's path features.

    Pattern bit k set means the row satisfies the leaf's interval on its k-th
    path feature. Computing this once per model turns per-row TreeSHAP into
    d comparisons and a table lookup per leaf (the idea of Fast TreeSHAP v2).
    """
    n_l, d = z.shape
    bits = ((np.arange(2 ** d)[:, None] >> np.arange(d)[None, :]) & 1).astype(np.float64)  # (P, d)
    oz = bits[None, :, :] - z[:, None, :]                                                  # (L, P, d)
    return value[:, None, None] * oz * _integral_weights(z[:, None, :], oz, d)


def shap_values(cf: CompiledForest, X: np.ndarray, target_cells: float = 4e6) -> np.ndarray:
    """Exact path-dependent TreeSHAP values (rows x features) of the mean leaf value.

    For a leaf with value v and distinct path features j (interval test o_j,
    cover-ratio product z_j), feature i receives
    v * (o_i - z_i) * integral_0^1 prod_{j != i} (z_j + (o_j - z_j) t) dt.
    The integrand is a polynomial of degree d - 1, so ceil(d / 2)
    Gauss-Legendre points integrate it exactly. Where the per-pattern table is
    precomputed, a row only looks its attributions up, once for a block of
    leaves; many rows take a block together, so that its table stays in cache.
    """
    n, m = X.shape[0], len(cf.features)
    phi = np.zeros((n, m))
    if n == 0:
        return phi
    edges, blocks = _leaf_blocks(cf)
    for s in range(0, n, STEP):
        ranks = [np.searchsorted(edges[j], X[s:s + STEP, j]) for j in range(m)]
        sums = phi[s:s + STEP]
        for steps, table in blocks:
            cell = np.zeros(len(sums), dtype=np.int64)
            for j, step in steps:
                cell += step.take(ranks[j])
            sums += table.take(cell, axis=0)
    for g in cf.leaf_groups:
        n_l, d = g.feat.shape
        if g.table is not None or not np.any(g.value):
            continue
        step = max(1, int(target_cells // (n_l * d)))
        for s in range(0, n, step):
            xs = X[s:s + step][:, g.feat]                      # (b, L, d)
            oz = ((xs > g.lo) & (xs <= g.hi)).astype(np.float64) - g.z
            contrib = g.value[None, :, None] * oz * _integral_weights(g.z, oz, d)
            perm, starts, present = g.onehot
            sums = np.add.reduceat(contrib.reshape(xs.shape[0], n_l * d)[:, perm], starts, axis=1)
            phi[s:s + step, present] += sums
    return phi / cf.n_trees


def _leaf_blocks(cf: CompiledForest) -> tuple[list[np.ndarray], list[tuple]]:
    """Each feature's interval ends in order, and the leaves that have a table, gathered into blocks with one table each.

    The ends of a block's intervals cut each feature into stretches, and so the feature space into cells, in which all
    rows have the same attributions. A block takes leaves in the order of the trees until it has ``BLOCK_CELLS`` cells.
    It is ([(feature, what each place among the feature's ends adds to the cell's number)], table of cells x features).
    Leaves of value 0 add nothing to any attribution and are left out. Built once per process.
    """
    if cf.blocks is None:
        leaves = sorted(((g.place[i], g, i) for g in cf.leaf_groups if g.table is not None for i in np.flatnonzero(g.value)),
                        key=lambda leaf: leaf[0])
        edges = [np.unique([x[i, k] for _, g, i in leaves for k in np.flatnonzero(g.feat[i] == j) for x in (g.lo, g.hi)])
                 for j in range(len(cf.features))]
        edges = [ends[np.isfinite(ends)] for ends in edges]
        blocks, own, cuts = [], [], {}
        for _, g, i in leaves:
            ends = {j: {x for x in (lo, hi) if np.isfinite(x)} for j, lo, hi in zip(g.feat[i].tolist(), g.lo[i], g.hi[i])}
            joint = {j: cuts.get(j, set()) | ends.get(j, set()) for j in {*cuts, *ends}}
            if own and math.prod(len(x) + 1 for x in joint.values()) > BLOCK_CELLS:
                blocks.append(_block(own, cuts, edges))
                own, joint = [], ends
            own.append((g, i))
            cuts = joint
        if own:
            blocks.append(_block(own, cuts, edges))
        cf.blocks = edges, blocks
    return cf.blocks


def _block(leaves: list[tuple[LeafGroup, int]], cuts: dict[int, set], edges: list[np.ndarray]) -> tuple:
    """One block of ``_leaf_blocks``; ``cuts`` has the finite ends of the leaves' intervals for each feature."""
    ends = {j: np.array(sorted(x)) for j, x in sorted(cuts.items())}
    shape = [len(x) + 1 for x in ends.values()]
    table = np.zeros((*shape, len(edges)))
    axis = {j: k for k, j in enumerate(ends)}
    for g, i in leaves:
        pattern = np.zeros([1] * len(shape), dtype=np.int64)
        for k, j in enumerate(g.feat[i].tolist()):
            stretch = np.arange(len(ends[j]) + 1)
            first = np.searchsorted(ends[j], g.lo[i, k], side="right") + (g.lo[i, k] == np.inf)
            last = np.searchsorted(ends[j], g.hi[i, k]) if g.hi[i, k] < np.inf else len(ends[j])
            inside = (stretch >= first) & (stretch <= last)
            pattern = pattern | (inside.astype(np.int64) << k).reshape([-1 if a == axis[j] else 1 for a in range(len(shape))])
        table[..., g.feat[i]] += g.table[i][pattern]
    steps = []
    for j, x in ends.items():
        size = math.prod(shape[axis[j] + 1:])
        steps.append((j, np.searchsorted(np.searchsorted(edges[j], x), np.arange(len(edges[j]) + 1)) * size))
    return steps, table.reshape(-1, len(edges))


def _feature_matrix(batch: pa.RecordBatch, features: list[str]) -> np.ndarray:
    if batch.num_rows == 0:
        return np.zeros((0, len(features)))
    return np.column_stack([
        np.asarray(batch.column(batch.schema.get_field_index(f)).to_numpy(zero_copy_only=False), dtype=np.float64)
        for f in features
    ])


def default_parallelism(df: DataFrame) -> int:
    """Task count for compute-heavy kernels: a few waves over the cluster's cores."""
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism * 2)


def _broadcast(df: DataFrame, cf: CompiledForest):
    return df.sparkSession.sparkContext.broadcast(cf)


def score(df: DataFrame, cf: CompiledForest, features: list[str] | None = None) -> DataFrame:
    """Append failure_prob, no_failure_prob and prediction (1 when prob > 0.5) to every row."""
    features = features or cf.features
    bc = _broadcast(df, cf)
    out_schema = T.StructType(df.schema.fields + [
        T.StructField("failure_prob", T.DoubleType()),
        T.StructField("no_failure_prob", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
    ])

    def kernel(batches):
        model = bc.value
        for b in batches:
            p = predict_proba(model, _feature_matrix(b, features))
            yield pa.RecordBatch.from_arrays(
                list(b.columns) + [pa.array(p, pa.float64()), pa.array(1.0 - p, pa.float64()),
                                   pa.array((p > 0.5).astype(np.int32), pa.int32())],
                schema=pa.schema(list(b.schema) + [pa.field("failure_prob", pa.float64()),
                                                   pa.field("no_failure_prob", pa.float64()),
                                                   pa.field("prediction", pa.int32())]),
            )

    return df.mapInArrow(kernel, out_schema)


def tree_shap_wide(df: DataFrame, cf: CompiledForest, id_col: str = "reading_id",
                   features: list[str] | None = None, parallelism: int | None = -1) -> DataFrame:
    """(id, <feature>..., phi_<feature>..., failure_prob) per row: values, attributions, probability."""
    features = features or cf.features
    bc = _broadcast(df, cf)
    if parallelism == -1:
        parallelism = default_parallelism(df)
    src = df.select(id_col, *[F.col(f).cast("double").alias(f) for f in features])
    if parallelism:
        # Attribution costs about a thousand times more per row than reading
        # it, so the rows are spread evenly over at least ``parallelism``
        # tasks by a hash of the id (deterministic under recomputation).
        src = src.repartition(parallelism, id_col)
    out_fields = [src.schema[id_col]] + [T.StructField(f, T.DoubleType()) for f in features] + \
        [T.StructField(f"phi_{f}", T.DoubleType()) for f in features] + [T.StructField("failure_prob", T.DoubleType())]
    out_schema = T.StructType(out_fields)
    arrow_schema = pa.schema(
        [pa.field(id_col, pa.int64())] + [pa.field(f, pa.float64()) for f in features]
        + [pa.field(f"phi_{f}", pa.float64()) for f in features] + [pa.field("failure_prob", pa.float64())]
    )

    def kernel(batches):
        model = bc.value
        for b in batches:
            X = _feature_matrix(b, features)
            phi = shap_values(model, X)
            yield pa.RecordBatch.from_arrays(
                [b.column(0)] + [pa.array(X[:, i]) for i in range(len(features))]
                + [pa.array(phi[:, i]) for i in range(len(features))] + [pa.array(predict_proba(model, X))],
                schema=arrow_schema,
            )

    return src.mapInArrow(kernel, out_schema)


def shap_long(wide: DataFrame, id_col: str = "reading_id", features: list[str] | None = None) -> DataFrame:
    """Unpivot the wide attributions to (id, feature, feature_value, shap_value); no shuffle."""
    features = features or S.FEATURES
    return wide.select(
        id_col,
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).alias("feature_value"), F.col(f"phi_{f}").alias("shap_value"))
            for f in features
        ])).alias("kv"),
    ).select(id_col, "kv.feature", "kv.feature_value", "kv.shap_value")


# ---- node-table operators (pure DataFrame) ---------------------------------------------

def node_table(nodes: DataFrame) -> DataFrame:
    """Every node with depth, parent, leaf flag, cover, sample share, class-1 share and Gini.

    Parents come from one self-join on (tree_id, child id). Depth is found
    breadth-first from the roots, one join per level, until no node is left; the
    node table is model-sized, so each level is a small join. A link back to a node
    above is not followed twice.
    """
    n = nodes.dropDuplicates(["tree_id", "node_id"])
    kids = n.select("tree_id", F.col("node_id").alias("parent_id"),
                    F.explode(F.array("left_child", "right_child")).alias("node_id")) \
        .where(F.col("node_id").isNotNull())
    with_parent = n.join(kids, ["tree_id", "node_id"], "left")
    links = kids.cache()
    frontier = n.where(F.col("node_id") == 0).select("tree_id", "node_id", F.lit(0).alias("depth"))
    levels = [frontier]
    for level in count(1):
        frontier = frontier.join(links.withColumnRenamed("node_id", "child"),
                                 (frontier["tree_id"] == links["tree_id"]) & (frontier["node_id"] == links["parent_id"])) \
            .select(frontier["tree_id"], F.col("child").alias("node_id"), F.lit(level).alias("depth"))
        if level % 64 == 0:  # only a broken table with a link back gets this deep
            reached = reduce(DataFrame.unionByName, levels).select("tree_id", "node_id")
            frontier = frontier.join(reached, ["tree_id", "node_id"], "left_anti")
        frontier = frontier.cache()
        if frontier.isEmpty():
            break
        levels.append(frontier)
    depth = levels[0]
    for lv in levels[1:]:
        depth = depth.unionByName(lv)
    root_cover = n.where(F.col("node_id") == 0).select("tree_id", (F.col("w0") + F.col("w1")).alias("root_cover"))
    cover = F.col("w0") + F.col("w1")
    return with_parent.join(depth, ["tree_id", "node_id"], "left").join(root_cover, "tree_id", "left").select(
        F.col("tree_id").cast("int"), F.col("node_id").cast("int"), F.col("parent_id").cast("int"),
        F.col("depth").cast("int"), F.col("feature").isNull().alias("is_leaf"), "feature", "threshold",
        cover.alias("cover"),
        F.try_divide(cover, F.col("root_cover")).alias("sample_share"),
        F.try_divide(F.col("w1"), cover).alias("class1_share"),
        (F.lit(1.0) - F.pow(F.try_divide(F.col("w0"), cover), 2) - F.pow(F.try_divide(F.col("w1"), cover), 2))
        .alias("gini"),
    )


def inspect_tree(nodes: DataFrame, prepared: DataFrame, tree_id: int = 0, max_depth: int = 5) -> DataFrame:
    """The nodes of one tree down to ``max_depth``, with the conditions that lead there and the readings that come by.

    Returns node_id, depth, feature and threshold (null at a leaf), path (structs of feature, op, threshold from node 0
    on), readings and failures. Rows walk as in ``score``: past a null threshold all go right, and where a child isn't
    given they stay. Each reading is counted once, at the last node of its walk; nodes above add up these counts.
    """
    rows = {r["node_id"]: r for r in load_nodes(nodes.where(F.col("tree_id") == tree_id))}
    shown: list[tuple] = []
    ends: list[tuple[int, int]] = []  # (last node of a walk, node on the way there)

    def visit(node_id: int, path: list[tuple], above: list[int]) -> Column:
        """Note the node and those below it; an expression for the last node that a reading here reaches."""
        node, above = rows[node_id], [*above, node_id]
        split = node["feature"]
        shown.append((node_id, len(path), split, node["threshold"] if split else None, path))
        ends.extend((node_id, a) for a in above)
        if split is None or len(path) == max_depth:
            return F.lit(node_id)
        sides = []
        for op, child in (("<=", node["left_child"]), (">", node["right_child"])):
            known = child in rows and child not in above
            sides.append(visit(child, [*path, (split, op, node["threshold"])], above) if known else F.lit(node_id))
        return F.when(F.col(split) <= F.lit(node["threshold"]).cast("double"), sides[0]).otherwise(sides[1])

    last = visit(0, [], []) if 0 in rows else F.lit(None).cast("int")
    spark = prepared.sparkSession
    table = spark.createDataFrame(shown, "node_id int, depth int, feature string, threshold double, "
                                         "path array<struct<feature:string,op:string,threshold:double>>")
    counts = prepared.groupBy(last.alias("last")).agg(F.count(F.lit(1)).alias("readings"), F.count_if(F.col("failure") == 1).alias("failures"))
    per_node = counts.join(spark.createDataFrame(ends, "last int, node_id int"), "last").groupBy("node_id").agg(
        F.sum("readings").alias("readings"), F.sum("failures").alias("failures"))
    return table.join(per_node, "node_id", "left").select(
        *table.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("readings", "failures")])


def impurity_importance(nodes: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Mean decrease in weighted Gini impurity per feature, normalised to sum to 1."""
    features = features or S.FEATURES
    n = nodes.dropDuplicates(["tree_id", "node_id"])
    cover = F.col("w0") + F.col("w1")
    g = n.select(
        "tree_id", "node_id", "feature", "left_child", "right_child",
        cover.alias("cover"),
        (cover * (F.lit(1.0) - F.pow(F.try_divide(F.col("w0"), cover), 2)
                  - F.pow(F.try_divide(F.col("w1"), cover), 2))).alias("wg"),
    )
    lg = g.select("tree_id", F.col("node_id").alias("left_child"), F.col("wg").alias("wg_l"))
    rg = g.select("tree_id", F.col("node_id").alias("right_child"), F.col("wg").alias("wg_r"))
    inner = g.where(F.col("feature").isNotNull()).join(lg, ["tree_id", "left_child"], "left") \
        .join(rg, ["tree_id", "right_child"], "left")
    dec = inner.select(
        "tree_id", "feature",
        (F.coalesce(F.col("wg"), F.lit(0.0)) - F.coalesce(F.col("wg_l"), F.lit(0.0))
         - F.coalesce(F.col("wg_r"), F.lit(0.0))).alias("dec"),
    )
    per_tree = dec.groupBy("tree_id", "feature").agg(F.sum("dec").alias("dec"))
    wt = Window.partitionBy("tree_id")
    shares = per_tree.withColumn("tree_total", F.sum("dec").over(wt)).where(F.col("tree_total") != 0) \
        .select("tree_id", "feature", (F.col("dec") / F.col("tree_total")).alias("share"))
    n_trees = n.select("tree_id").distinct().count()
    feats = n.sparkSession.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, pos int")
    mean = shares.groupBy("feature").agg((F.sum("share") / F.lit(float(max(n_trees, 1)))).alias("imp"))
    full = feats.join(mean, "feature", "left").select("feature", "pos", F.coalesce("imp", F.lit(0.0)).alias("imp"))
    total = F.sum("imp").over(Window.partitionBy(F.lit(0)))
    ranked = full.select(
        "feature", "pos",
        F.coalesce(F.try_divide(F.col("imp"), total), F.lit(0.0)).alias("importance"),
    )
    return ranked.select(
        "feature", "importance",
        F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("pos"))).cast("int").alias("rank"),
    )


def shap_base_value(nodes: DataFrame) -> DataFrame:
    """Expected tree value under the training cover, averaged over trees, for both classes."""
    n = nodes.dropDuplicates(["tree_id", "node_id"])
    cover = F.col("w0") + F.col("w1")
    roots = n.where(F.col("node_id") == 0).select("tree_id", cover.alias("root_cover"))
    leaves = n.where(F.col("feature").isNull()).join(roots, "tree_id")
    per_tree = leaves.groupBy("tree_id").agg(
        F.sum(F.coalesce(F.try_divide(cover, F.col("root_cover")) * F.try_divide(F.col("w1"), cover),
                         F.lit(0.0))).alias("ev")
    )
    base = per_tree.agg(F.avg("ev").alias("b1"))
    return base.select(F.explode(F.array(
        F.struct(F.lit(0).alias("class_label"), (F.lit(1.0) - F.col("b1")).alias("base_value")),
        F.struct(F.lit(1).alias("class_label"), F.col("b1").alias("base_value")),
    )).alias("r")).select("r.class_label", "r.base_value")
