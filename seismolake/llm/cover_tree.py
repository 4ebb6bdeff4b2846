"""Near-duplicate embeddings: an exact cosine self-join by cover trees.

Vectors are compared as points of the unit sphere, where a cosine of at
least ``c`` is a distance of at most ``sqrt(2 - 2 c)``. They are dealt to
blocks around pivots, and each block gets a cover tree: nested levels whose
nodes have a centre and a covering radius, which halves from level to level.
Two trees are traversed together from the top. A pair of nodes is dropped
when their centres are further apart than both radii and the threshold
together; what remains is split into the next level's nodes and in the end
compared exactly, in double precision.

Equal vectors are one point with a count. Blocks have a bounded size, a
crowded pivot having several, and a vector meets only those other blocks
whose border and ball are within the link distance of it. A task returns link counts and a spanning forest of
the links, so a group of n near copies costs about n rows and not n^2.
Where vectors have no neighbourhood structure at all these bounds prune
little, and the number of compared blocks grows with its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.llm.shingle_join import spanning_links
from seismolake.llm.tables import stored
from seismolake.operators.history import connected_components

BLOCK = 8192
#: Vectors looked at to choose the pivots; a bound on what the driver holds.
PIVOT_SAMPLE = 4096
RADII = (0.5, 0.25, 0.125, 0.0625)
SLACK = 1e-5
SMALL = 1 << 14
MEETING_ROWS = 1 << 14


def unit_rows(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as rows of length one, in double precision."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(values), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pivots(points: np.ndarray, count: int) -> np.ndarray:
    """Points far from each other: each the furthest from those before it."""
    chosen = [0]
    nearest = points @ points[0]
    while len(chosen) < min(count, len(points)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, points @ points[chosen[-1]])
    return points[chosen]


def net(points: np.ndarray, radius: float) -> np.ndarray:
    """For each point the number of a centre within the radius; centres are points further apart than that."""
    reach = 1 - radius**2 / 2  # as a cosine
    centre = np.full(len(points), -1)
    centres = np.zeros(0, np.int64)
    for at in range(0, len(points), 512):
        part = points[at : at + 512]
        if len(centres):
            near = part @ points[centres].T
            best = near.argmax(axis=1)
            covered = near[np.arange(len(part)), best] >= reach
            centre[at : at + 512][covered] = centres[best[covered]]
        left = np.flatnonzero(centre[at : at + 512] < 0)
        among = part[left] @ part[left].T
        free = np.ones(len(left), bool)
        new = []
        for i in range(len(left)):
            if free[i]:
                mine = free & (among[i] >= reach)
                mine[i] = True
                free &= ~mine
                centre[at + left[mine]] = at + left[i]
                new.append(at + left[i])
        centres = np.r_[centres, np.array(new, np.int64)]
    return centre


def tree_levels(points: np.ndarray) -> np.ndarray:
    """The centre of each point's node on every level, one column per radius; nodes nest."""
    levels = np.zeros((len(points), len(RADII)), np.int64)
    rough = points.astype(np.float32)
    levels[:, 0] = net(rough, RADII[0])
    for k in range(1, len(RADII)):
        order = np.argsort(levels[:, k - 1], kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(levels[order, k - 1]) > 0])
        levels[:, k] = np.arange(len(points))
        for a, b in zip(first, np.r_[first[1:], len(points)], strict=True):
            if b - a > 1:
                members = order[a:b]
                levels[members, k] = members[net(rough[members], RADII[k])]
    return levels


class Tree:
    """The nodes of one block's tree: per level their centres, radii and points."""

    def __init__(self, points: np.ndarray, levels: np.ndarray) -> None:
        self.points, self.levels = points, []
        for k in range(levels.shape[1]):
            centres, node = np.unique(levels[:, k], return_inverse=True)
            apart = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", points, points[levels[:, k]]), 0))
            radius = np.zeros(len(centres))
            np.maximum.at(radius, node, apart)
            order = np.lexsort((*levels.T[::-1],))
            start = np.searchsorted(node[order], np.arange(len(centres) + 1)) if k == 0 else None
            self.levels.append((centres, radius, node, order, start))

    def top(self) -> list[np.ndarray]:
        _, _, _, order, start = self.levels[0]
        return [order[a:b] for a, b in zip(start[:-1], start[1:], strict=True)]

    def children(self, members: np.ndarray, level: int) -> list[np.ndarray]:
        node = self.levels[level][2][members]
        order = np.argsort(node, kind="stable")
        return np.split(members[order], np.flatnonzero(np.diff(node[order])) + 1)

    def ball(self, members: np.ndarray, level: int) -> tuple[np.ndarray, float]:
        centres, radius, node, _, _ = self.levels[level]
        number = node[members[0]]
        return self.points[centres[number]], float(radius[number])


def near_nodes(a: Tree, b: Tree, reach: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Points of the node pairs that the covering radii cannot rule out."""
    tops, other = a.top(), b.top()
    centre_a, radius_a = (a.points[a.levels[0][0]].astype(np.float32), a.levels[0][1])
    centre_b, radius_b = (b.points[b.levels[0][0]].astype(np.float32), b.levels[0][1])
    todo: list[tuple[int, np.ndarray, np.ndarray]] = []
    for at in range(0, len(tops), 1024):
        limit = radius_a[at : at + 1024, None] + radius_b[None, :] + reach + SLACK
        near = centre_a[at : at + 1024] @ centre_b.T >= 1 - limit.astype(np.float32) ** 2 / 2 - SLACK
        for i, j in zip(*np.nonzero(near), strict=True):
            if not same or at + i <= j:
                todo.append((0, tops[at + i], other[j]))
    while todo:
        level, x, y = todo.pop()
        if level == len(RADII) - 1 or len(x) * len(y) <= SMALL:
            yield x, y
            continue
        parts_x, parts_y = a.children(x, level + 1), b.children(y, level + 1)
        balls_x = [a.ball(p, level + 1) for p in parts_x]
        balls_y = [b.ball(p, level + 1) for p in parts_y]
        if len(parts_x) * len(parts_y) > 64 and len(parts_x) * len(parts_y) * 4 > len(x) * len(y):
            yield x, y  # nodes of one or two points each: compare the points
            continue
        halves = same and np.array_equal(x, y)
        for i, (cx, rx) in enumerate(balls_x):
            for j, (cy, ry) in enumerate(balls_y):
                if (not halves or i <= j) and np.linalg.norm(cx - cy) <= rx + ry + reach + SLACK:
                    todo.append((level + 1, parts_x[i], parts_y[j]))


def block_links(a: Tree, b: Tree, count_a: np.ndarray, count_b: np.ndarray, cosine: float, same: bool):
    """Links of each point of a and of b to the other block, and point pairs that connect all linked ones.

    count: how many vectors each point stands for. With ``same`` both are one block.
    """
    links_a, links_b = np.zeros(len(a.points), np.int64), np.zeros(len(b.points), np.int64)
    edges: list[tuple[int, int]] = []
    for x, y in near_nodes(a, b, float(np.sqrt(2 - 2 * cosine)), same):
        if same and len(x) == 1 and np.array_equal(x, y):
            continue
        linked = a.points[x] @ b.points[y].T >= cosine
        one = same and np.array_equal(x, y)
        if one:
            np.fill_diagonal(linked, False)
            links_a[x] += linked @ count_a[x]
            edges += [(x[i], x[j]) for i, j in spanning_links(linked)]
            continue
        if not linked.any():
            continue
        links_a[x] += linked @ count_b[y]
        (links_a if same else links_b)[y] += linked.T @ count_a[x]
        square = np.zeros((len(x) + len(y),) * 2, bool)
        square[: len(x), len(x) :] = linked
        square[len(x) :, : len(x)] = linked.T
        for i, j in spanning_links(square):
            i, j = min(i, j), max(i, j)
            edges.append((x[i], y[j - len(x)]))
    return links_a, links_b, edges


def _level_rows(table: pa.Table) -> pa.Table:
    levels = tree_levels(unit_rows(table.column("vector")))
    return table.append_column("levels", pa.array(levels.astype(np.int32).tolist(), pa.list_(pa.int32()))).append_column(
        "at", pa.array(np.arange(len(levels), dtype=np.int32))
    )


def _present_centres(levels: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Levels of some points of a tree, by position among them; nodes whose centre is missing take a member as theirs.

    at: the points' places in the whole tree, ascending.
    """
    out = np.empty_like(levels)
    for k in range(levels.shape[1]):
        centres, member, node = np.unique(levels[:, k], return_index=True, return_inverse=True)
        place = np.minimum(np.searchsorted(at, centres), len(at) - 1)
        out[:, k] = np.where(at[place] == centres, place, member)[node]
    return out


def _pair_rows(cosine: float) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        lo, hi = table.column("lo")[0].as_py(), table.column("hi")[0].as_py()
        table = table.sort_by([("block", "ascending"), ("at", "ascending")])
        block = table.column("block").to_numpy()
        sides = []
        for side in (lo, hi):
            rows = table.filter(pa.array(block == side))
            if not rows.num_rows:
                return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
            levels = _present_centres(np.array(rows.column("levels").to_pylist(), np.int64), rows.column("at").to_numpy())
            sides.append((Tree(unit_rows(rows.column("vector")), levels), rows.column("copies").to_numpy(), rows.column("id").to_numpy()))
            if lo == hi:
                sides *= 2
                break
        (a, count_a, id_a), (b, count_b, id_b) = sides
        links_a, links_b, edges = block_links(a, b, count_a, count_b, cosine, lo == hi)
        ends = np.array(edges, np.int64).reshape(-1, 2)
        some_a, some_b = np.flatnonzero(links_a), np.flatnonzero(links_b)
        none = np.full(len(some_a) + len(some_b), -1)
        return pa.table(
            {
                "a": np.r_[id_a[ends[:, 0]], id_a[some_a], id_b[some_b]],
                "b": np.r_[id_b[ends[:, 1]], none],
                "n": np.r_[np.full(len(ends), -1), links_a[some_a], links_b[some_b]],
            }
        )

    return run


def _pivot_rows(shared) -> Callable:
    """Each vector's nearest pivot and its distance to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = unit_rows(batch.column("vector")) @ shared.value.T
                pivot = near.argmax(axis=1)
                apart = np.sqrt(np.maximum(2 - 2 * near[np.arange(len(near)), pivot], 0))
                rows = {name: batch.column(name) for name in ("id", "vector", "copies")}
                yield pa.RecordBatch.from_pydict(rows | {"pivot": pa.array(pivot.astype(np.int32)), "apart": pa.array(apart)})

    return run


def _meeting_rows(shared, cosine: float) -> Callable:
    """Each vector once for every pair (lo, hi) of its own block and one that can hold a link of it.

    A vector x of pivot p has links among the vectors of pivot q only if the
    plane halfway between p and q is within the link distance of x, and so
    is the ball around q that holds them.
    """
    reach = float(np.sqrt(2 - 2 * cosine)) + SLACK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot_points, radius, first, parts = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                own = rows.column("pivot").to_numpy()
                near = unit_rows(rows.column("vector")) @ pivot_points.T
                between = np.sqrt(np.maximum(2 - 2 * pivot_points[own] @ pivot_points.T, 0))
                meets = near[np.arange(len(own)), own][:, None] - near <= between * reach + SLACK
                meets &= np.sqrt(np.maximum(2 - 2 * near, 0)) <= radius + reach
                row, pivot = np.nonzero(meets)
                n = parts[pivot]
                other = np.repeat(first[pivot] - np.cumsum(n) + n, n) + np.arange(n.sum())
                row = np.repeat(row, n)
                for k in range(0, len(row), MEETING_ROWS):
                    out = rows.take(pa.array(row[k : k + MEETING_ROWS]))
                    block = out.column("block").to_numpy()
                    for name, side in (("lo", np.minimum), ("hi", np.maximum)):
                        out = out.append_column(name, pa.array(side(block, other[k : k + MEETING_ROWS]).astype(np.int32)))
                    yield out

    return run


def _links(points: DataFrame, total: int, cosine: float) -> DataFrame:
    """Rows (a, b, -1): points a and b are connected; (a, -1, n): point a has n links."""
    spark = points.sparkSession
    sample = points.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).select("vector").toArrow()
    chosen = pivots(unit_rows(sample.column("vector")), -(-total // BLOCK))
    vector = points.schema["vector"].dataType.simpleString()
    dealt = points.mapInArrow(_pivot_rows(spark.sparkContext.broadcast(chosen)), f"id long, vector {vector}, copies long, pivot int, apart double")
    dealt = stored(dealt, "pivot-vectors")

    # Blocks are numbered by pivot, of which there are at most PIVOT_SAMPLE.
    size, radius = np.zeros(len(chosen), np.int64), np.zeros(len(chosen))
    for r in dealt.groupBy("pivot").agg(F.count("*").alias("n"), F.max("apart").alias("radius")).collect():
        size[r.pivot], radius[r.pivot] = r.n, r.radius
    parts = -(-size // BLOCK)
    first = np.cumsum(parts) - parts
    blocks = spark.createDataFrame(list(enumerate(zip(first.tolist(), parts.tolist(), strict=True))), "pivot int, b struct<first: int, parts: int>")
    own = F.col("b.first") + F.pmod(F.xxhash64("id"), F.col("b.parts")).cast("int")
    kinds = f"id long, vector {vector}, copies long, pivot int, block int"
    trees = dealt.join(F.broadcast(blocks), "pivot").select("id", "vector", "copies", "pivot", own.alias("block"))
    trees = stored(trees.groupBy("block").applyInArrow(_level_rows, f"{kinds}, levels array<int>, at int"), "cover-trees")
    borders = spark.sparkContext.broadcast((chosen, radius, first, parts))
    pairs = trees.mapInArrow(_meeting_rows(borders, cosine), f"{kinds}, levels array<int>, at int, lo int, hi int")
    return pairs.groupBy("lo", "hi").applyInArrow(_pair_rows(cosine), "a long, b long, n long")


def near_duplicates(embeddings: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Links and component of every vector.

    Returns ``vec_id``, ``n_links`` (other vectors with at least that
    cosine), ``component_id`` (smallest vec_id reachable over links) and
    ``kept`` (whether that is the vector itself). Vectors that are null,
    empty, zero or hold null or non-finite components link with nothing, and
    so do vectors of different lengths with each other. Repeated rows count
    as vectors of their own. A row without vec_id is not compared and has a
    null component.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector_key", F.when(usable, F.xxhash64("vector")))
    points = rows.where("vector_key is not null").groupBy("vector_key")
    points = stored(points.agg(F.min("vec_id").alias("id"), F.first("vector").alias("vector"), F.count("*").alias("copies")), "vectors")

    found = None
    for size, total in points.groupBy(F.size("vector").alias("size")).count().collect():
        part = _links(points.where(F.size("vector") == size).select("id", "vector", "copies"), total, cosine)
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    found = stored(found, "vector-links")
    links = found.where("n >= 0").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("linked"))
    labels = connected_components(links.select("id"), found.where("n < 0").select("a", "b"))
    points = points.select("vector_key", "id", "copies").join(links, "id", "left").join(labels, "id", "left")
    points = points.where("copies > 1 or linked is not null")
    others = F.coalesce("linked", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    component = F.coalesce("label", "id", "vec_id")
    return rows.join(points, "vector_key", "left").select(
        "vec_id", others.alias("n_links"), component.alias("component_id"), (F.col("vec_id").eqNullSafe(component) & F.col("vec_id").isNotNull()).alias("kept")
    )
