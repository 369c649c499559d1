"""Vector compression: each vector becomes eight codebook indexes, by k-means over cover trees.

A vector is cut into equal consecutive parts, and each position has a codebook of its own,
refined by Lloyd's rounds: assign every part to its nearest entry, then move each
entry to the mean of its parts.  All arithmetic is on integers, so the
result does not depend on how the rows are spread over tasks.

Tasks hold their rows as cover trees, built once: a node has a centre, the greatest distance of its points
from it, and its points as one range of an order, whose running sums give the sum of
any range.  In a round, a whole node goes to an entry if the triangle
inequality shows that it is the nearest one to all points of the node.  Only
other nodes are opened, and only the points of undecided leaves are compared one by one.
The driver receives one sum for each position, entry and dimension.

Edge cases: vectors that are null, empty, or hold null or non-finite components are left out, as are vectors
whose length is not the most frequent one.  With fewer vectors than entries, there are as many entries as
vectors.  Components beyond 2^26 steps count as that.  Vectors that share an id all stay.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylake.llm.texts import stored
from countylake.llm.whitening import of_one_length

STEPS = 4096
FARTHEST = 2.0**26
ENTRIES, PARTS, ROUNDS = 16, 8, 6
#: Vectors that share one set of trees.
ROWS_PER_TREE = 8192
#: Points of a node that is not divided further.
LEAF = 8


class CoverTree(NamedTuple):
    """Points in the order of the tree's leaves, and its nodes, parents before children."""

    order: np.ndarray  # row of each point
    points: np.ndarray
    centre: np.ndarray  # of each node: the position of its centre in ``points``
    radius: np.ndarray  # greatest distance of its points from the centre
    first: np.ndarray  # its points are first:last
    last: np.ndarray
    child: np.ndarray  # its children are child:child_end; none for a leaf
    child_end: np.ndarray

    def packed(self) -> bytes:
        sizes = np.array([len(self.order), self.points.shape[1], len(self.centre)], np.int32)
        return b"".join([self.radius.tobytes(), *(np.ascontiguousarray(a, np.int32).tobytes() for a in (
            self.order, self.points, self.centre, self.first, self.last, self.child, self.child_end
        )), sizes.tobytes()])

    @classmethod
    def unpacked(cls, data: bytes) -> CoverTree:
        n, width, nodes = np.frombuffer(data, np.int32)[-3:].tolist()
        radius, rest = np.frombuffer(data, np.float64, nodes), np.frombuffer(data, np.int32, offset=8 * nodes)
        parts = np.split(rest[:-3], np.cumsum([n, n * width, nodes, nodes, nodes, nodes]))
        return cls(parts[0], parts[1].reshape(n, width).astype(np.int64), parts[2], radius, *parts[3:])


def _lengths(a: np.ndarray) -> np.ndarray:
    return np.sqrt((a * a).sum(axis=-1).astype(np.float64))


def build_tree(points: np.ndarray) -> CoverTree:
    """A cover tree over integer points, level by level; each level halves the distance that a centre covers.

    All nodes of a level are divided together: in each step every node takes its first free point as a centre for all
    its free points within reach.
    """
    order = np.arange(len(points))
    first, last, centre = np.array([0]), np.array([len(points)]), np.array([0])  # centres as rows for now
    reach = _lengths(points - points[0]).max(initial=0)
    levels, count = [], 1
    while True:
        size = last - first
        owner = np.repeat(np.arange(len(first)), size)
        held = order[np.repeat(first - np.append(0, np.cumsum(size)[:-1]), size) + np.arange(size.sum())]
        radius = np.zeros(len(first))
        np.maximum.at(radius, owner, _lengths(points[held] - points[centre[owner]]))
        opened = (size > LEAF) & (radius > 0)
        level = {"centre": centre, "radius": radius, "first": first, "last": last}
        levels.append(level)
        level["child"] = level["child_end"] = np.zeros(len(first), np.int64)
        if not opened.any():
            break
        reach = min(reach, radius[opened].max()) / 2
        free = np.flatnonzero(opened[owner])
        rank, node_of = np.zeros(len(held), np.int64), []
        while len(free):
            nodes, begins = np.unique(owner[free], return_index=True)  # free keeps the order of nodes
            heads = np.repeat(held[free[begins]], np.diff(np.append(begins, len(free))))
            near = _lengths(points[held[free]] - points[heads]) <= reach
            near[begins] = True
            start = sum(map(len, node_of))
            rank[free[near]] = start + np.repeat(np.arange(len(nodes)), np.diff(np.append(begins, len(free))))[near]
            node_of.append(np.stack([nodes, held[free[begins]]], axis=1))
            free = free[~near]
        children = np.concatenate(node_of)
        inside = np.flatnonzero(opened[owner])
        place = np.lexsort((rank[inside], owner[inside]))
        slots = np.repeat(first - np.append(0, np.cumsum(size)[:-1]), size)[inside] + inside
        order[slots] = held[inside[place]]  # each node's range keeps its place, sorted by child
        by_parent = np.argsort(children[:, 0], kind="stable")
        sizes = np.bincount(rank[inside], minlength=len(children))[by_parent]
        parent, centre = children[by_parent].T
        begin = np.cumsum(sizes) - sizes
        group = np.append(True, parent[1:] != parent[:-1])
        begin -= np.maximum.accumulate(np.where(group, begin, 0))
        first = level["first"][parent] + begin
        last = first + sizes
        count_of = np.bincount(parent, minlength=len(size))
        ends = count + np.cumsum(count_of)
        level["child"], level["child_end"] = np.where(count_of > 0, ends - count_of, 0), np.where(count_of > 0, ends, 0)
        count += len(children)
    position = np.empty(len(points), np.int64)
    position[order] = np.arange(len(points))
    joined = {name: np.concatenate([level[name] for level in levels]) for name in levels[0]}
    joined["centre"] = position[joined["centre"]]
    return CoverTree(order, points[order], **joined)


def squares(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances of points from codebook entries."""
    return (points * points).sum(axis=1)[:, None] - 2 * points @ book.T + (book * book).sum(axis=1)[None]


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The numbers of all ranges first:last, one range after another."""
    size = last - first
    return np.repeat(first - np.append(0, np.cumsum(size)[:-1]), size) + np.arange(size.sum())


def assign(tree: CoverTree, book: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Where the points belong: ``[first, last, entry]`` of whole nodes, and single positions with their entries."""
    whole: list[list[np.ndarray]] = [[], [], []]
    single: list[np.ndarray] = []
    nodes, possible = np.array([0]), np.ones((1, len(book)), bool)
    while len(nodes):
        distance = np.sqrt(squares(tree.points[tree.centre[nodes]], book).astype(np.float64))
        distance[~possible] = np.inf
        nearest = distance.argmin(axis=1)
        reach = tree.radius[nodes]
        # an entry stays possible unless each point of the node is nearer to the nearest entry; the margin covers rounding
        limit = (distance.min(axis=1) + 2 * reach) * (1 + 1e-9) + 1e-6
        possible = distance <= limit[:, None]
        decided = possible.sum(axis=1) == 1
        for column, values in zip(whole, (tree.first[nodes], tree.last[nodes], nearest), strict=True):
            column.append(values[decided])
        leaf = ~decided & (tree.child_end[nodes] == 0)
        single.append(_ranges(tree.first[nodes[leaf]], tree.last[nodes[leaf]]))
        opened = np.flatnonzero(~decided & ~leaf)
        parents = nodes[opened]
        possible = np.repeat(possible[opened], tree.child_end[parents] - tree.child[parents], axis=0)
        nodes = _ranges(tree.child[parents], tree.child_end[parents])
    at = np.concatenate(single)
    return [np.concatenate(c) for c in whole], at, squares(tree.points[at], book).argmin(axis=1)


def part_sums(tree: CoverTree, running: np.ndarray, book: np.ndarray) -> np.ndarray:
    """For each entry, the number of its points and their sum."""
    (first, last, entry), at, nearest = assign(tree, book)
    total = np.zeros((len(book), running.shape[1]), np.int64)
    np.add.at(total, entry, running[last] - running[first])
    np.add.at(total, nearest, running[at + 1] - running[at])
    return total


def running_sums(tree: CoverTree) -> np.ndarray:
    counted = np.hstack([np.ones((len(tree.points), 1), np.int64), tree.points])
    return np.vstack([np.zeros((1, counted.shape[1]), np.int64), np.cumsum(counted, axis=0)])


def codes_and_errors(tree: CoverTree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance of each row."""
    (first, last, entry), at, nearest = assign(tree, book)
    found = np.zeros(len(tree.points), np.int64)
    found[_ranges(first, last)] = np.repeat(entry, last - first)
    found[at] = nearest
    apart = tree.points - book[found]
    codes, errors = np.empty_like(found), np.empty_like(found)
    codes[tree.order], errors[tree.order] = found, (apart * apart).sum(axis=1)
    return codes, errors


def whole_steps(column: pa.Array, size: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(STEPS * values), -FARTHEST, FARTHEST).astype(np.int64).reshape(-1, size)


def with_trees(rows: DataFrame, keep: list[str], vector: str, size: int, cuts: list[int]) -> DataFrame:
    """Blocks of rows: the columns ``keep`` as a list, and a packed tree for each part position."""

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_TREE):
                part = batch.slice(start, ROWS_PER_TREE)
                steps = whole_steps(part.column(1), size)
                trees = [build_tree(steps[:, a:b]).packed() for a, b in zip(cuts, cuts[1:], strict=False)]
                yield pa.record_batch({
                    "rows": pa.ListArray.from_arrays(pa.array([0, len(steps)], pa.int32()), pa.concat_arrays([part.column(0)])),
                    "trees": pa.array([trees], pa.list_(pa.binary())),
                })

    kept = rows.select(F.struct(*keep).alias("row"), vector)
    return kept.mapInArrow(plant, f"rows array<{kept.schema['row'].dataType.simpleString()}>, trees array<binary>")


def refined(blocks: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for trees in batch.column(0):
                sums = [part_sums(tree, running_sums(tree), book) for tree, book in zip(map(CoverTree.unpacked, trees.as_py()), books, strict=True)]
                part = np.concatenate([s.ravel() for s in sums])
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"at": pa.array(np.arange(len(total), dtype=np.int32)), "value": pa.array(total)})

    table = blocks.select("trees").mapInArrow(add, "at int, value long").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    sums = table["value"].to_numpy()[np.argsort(table["at"].to_numpy())]
    new, start = [], 0
    for book in books:
        total = sums[start : start + len(book) * (book.shape[1] + 1)].reshape(len(book), -1)
        start += total.size
        used = total[:, 0] > 0
        new.append(np.where(used[:, None], total[:, 1:] // np.maximum(total[:, :1], 1), book))
    return new


def encode(
    vectors: DataFrame, keep: list[str], vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, list[np.ndarray]]:
    """The columns ``keep`` of every vector with ``code`` (two hexadecimal digits for each part) and ``error``; and the codebooks.

    The first of ``keep`` is the id; the vectors with the smallest ids start the codebooks.
    """
    rows, size = of_one_length(vectors, vector)
    kept = vectors.select(*keep).schema
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    if not size:
        return vectors.sparkSession.createDataFrame([], f"{fields}, code string, error long"), []
    cuts = [size * p // parts for p in range(parts + 1)]
    start = rows.orderBy(F.col(keep[0]).asc_nulls_last(), vector).limit(entries).select(vector).toArrow()[vector].combine_chunks()
    first = whole_steps(start, size)
    books = [first[:, a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
    blocks = stored(with_trees(rows, keep, vector, size, cuts), "trees")
    for _ in range(rounds):
        books = refined(blocks, books)

    def finish(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for trees in batch:
                found = [codes_and_errors(tree, book) for tree, book in zip(map(CoverTree.unpacked, trees.as_py()), books, strict=True)]
                codes = np.stack([c for c, _ in found], axis=1).astype(np.uint8)
                out.append([{"code": c.tobytes().hex(), "error": int(e)} for c, e in zip(codes, sum(e for _, e in found), strict=True)])
            yield pa.array(out, pa.list_(pa.struct([("code", pa.string()), ("error", pa.int64())])))

    finish.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    coded = F.arrow_udf(finish, "array<struct<code:string,error:long>>").asNondeterministic()("trees")
    found = blocks.select("rows", coded.alias("coded")).select(F.explode(F.arrays_zip("rows", "coded")).alias("one"))
    return found.select("one.rows.*", "one.coded.*"), books


def digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all codebook entries: their components by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
