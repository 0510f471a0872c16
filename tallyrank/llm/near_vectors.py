"""Near-duplicate vectors by quantised products of tiles, with exact results.

Equal vectors are folded into one.  The rest is dealt into blocks, and each
pair of blocks is one task's tile.  Unit vectors are rounded to eight bits;
products of these small integers are exact in single precision, so fast matrix
products can be used.  With ``e`` the part of a vector lost by rounding, the
cosine differs from the quantised product by at most ``|e1| (1 + |e2|) + |e2|``.
Only pairs that may reach the threshold within this bound are computed again,
in double precision.

A tile returns a row for each linked vector: how many it is linked to, and the
smallest id of its group within the tile.  So groups of any size cost as many
rows as they have members.  The number of products grows with the square of
the number of different vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import component_leaders
from ..operators.joins import join_per_key
from ..sources.tables import ensure_checkpoint_dir

BLOCK = 8192
_STEP = 512
_DENSE = 200_000


def _quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    q = np.rint(unit * 127)
    return q.astype(np.float32), np.linalg.norm(unit - q / 127, axis=1) + 1e-12


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of rounded vectors: sums of 1024 terms fit single precision."""
    parts = [a[:, i : i + 1024] @ b[:, i : i + 1024].T for i in range(0, a.shape[1], 1024)]
    return parts[0] if len(parts) == 1 else sum(p.astype(np.float64) for p in parts)


def tile_links(ids: np.ndarray, weights: np.ndarray, unit: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """``links, root`` of each vector, from pairs between rows ``left`` and ``right``.

    ``weights`` says how many vectors a row stands for, and ``root`` is the
    place of the smallest id that links reach.  If both sides are the same,
    each pair counts once for either vector.
    """
    same = left is right
    q, lost = _quantised(unit)
    most = lost[right].max()
    links, root = np.zeros(ids.size, np.int64), np.arange(ids.size)

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for at in range(0, left.size, _STEP):
        rows = left[at : at + _STEP]
        least = (threshold - lost[rows] * (1 + most) - most) * 127 * 127
        i, j = np.nonzero(_products(q[rows], q[right]) >= least[:, None])
        if i.size > _DENSE:
            exact = (unit[rows] @ unit[right].T)[i, j]
        else:
            exact = np.einsum("nd,nd->n", unit[rows[i]], unit[right[j]])
        a, b = rows[i[exact >= threshold]], right[j[exact >= threshold]]
        a, b = a[a != b], b[a != b]
        links += np.bincount(a, weights[b], ids.size).astype(np.int64)
        if not same:
            links += np.bincount(b, weights[a], ids.size).astype(np.int64)
        while a.size:  # point to the smaller root until the pairs agree
            ra, rb = root[a], root[b]
            while (root[ra] != ra).any() or (root[rb] != rb).any():
                ra, rb = root[ra], root[rb]
            open_ = ra != rb
            if not open_.any():
                break
            a, b, ra, rb = a[open_], b[open_], ra[open_], rb[open_]
            for x, y in np.unique(np.stack([ra, rb]), axis=1).T:
                x, y = find(x), find(y)
                if x != y:
                    low, high = (x, y) if ids[x] < ids[y] else (y, x)
                    root[high] = low
    while (root[root] != root).any():
        root = root[root]
    return links, root


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """``id, n_links, component_id, kept`` for every row of ``vectors``.

    Two vectors are linked if their cosine is at least ``threshold``.  A vector
    that is null, zero or of other length than the other, or holds a null or
    non-finite number, is not linked.  ``component_id`` is the smallest id that
    links reach, and ``kept`` marks it.  Other columns are ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    classes = rows.filter("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).checkpoint(eager=True)

    blocks = max(1, -(-classes.count() // BLOCK))
    own = F.pmod(F.xxhash64("first_id"), F.lit(blocks))
    dealt = classes.select("first_id", "n", "vector", F.size("vector").alias("length"), own.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    dealt = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def tile(table: pa.Table) -> pa.Table:
        ids, n, own = (table[c].to_numpy() for c in ("first_id", "n", "own"))
        values = table["vector"].combine_chunks().flatten().to_numpy()
        unit = values.reshape(ids.size, -1)
        unit = unit / np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        left = np.flatnonzero(own == table["low"][0].as_py())
        high = table["high"][0].as_py()
        right = left if table["low"][0].as_py() == high else np.flatnonzero(own == high)
        if left.size and right.size:
            links, root = tile_links(ids, n, unit, left, right, threshold)
        else:
            links, root = np.zeros(ids.size, np.int64), np.arange(ids.size)
        linked = links > 0
        return pa.table({"id": ids[linked], "links": links[linked], "root": ids[root[linked]]})

    found = dealt.groupBy("length", "low", "high").applyInArrow(tile, "id long, links long, root long").checkpoint(eager=True)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = component_leaders(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = classes.join(links.withColumnRenamed("id", "first_id"), "first_id", "left").join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
    others = F.coalesce("links", F.lit(0)) + F.col("n") - 1
    known = classes.select("vector", others.alias("n_links"), F.coalesce("component", "first_id").alias("component"))
    component = F.coalesce("component", "id")
    return join_per_key(rows, known, ["vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )
