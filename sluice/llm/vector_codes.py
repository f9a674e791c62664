"""Short codes for vectors: each of several equal parts is replaced by the number of its nearest codebook entry.

Codebooks are fitted by k-means over all vectors, in whole numbers. Each block of
vectors keeps a tree of balls for every part, built from the middle (Moore,
"The anchors hierarchy", 2000): anchors take over the points nearest to them, are
merged upwards in pairs, and large ones are cut again. A ball knows the sum
and number of its points. Walking down, it inherits the entries that may still
be nearest; entries that lose everywhere in the ball are dropped, and
a ball left with one entry is counted whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
LEAF_POINTS = 64  # balls with more points are cut again
LARGEST = 1 << 28  # distances of greater components would not fit a long
SLACK = 1e-9  # far above rounding errors, so no entry is dropped wrongly

TREE = {
    "points": "int", "begins": "int", "ends": "int", "left": "int", "right": "int",
    "centres": "double", "radii": "double", "sums": "long",
}


@dataclass(frozen=True)
class Codes:
    """Parts a vector is cut into, entries of each codebook, rounds of fitting, and steps in a unit."""

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096


def _anchors(at: np.ndarray, wanted: int) -> np.ndarray:
    """The anchor that owns each point; each new anchor is the point farthest from its own."""
    pivots = at[:1]
    owner, distance = np.zeros(len(at), np.int64), np.sqrt(((at - pivots[0]) ** 2).sum(1))
    while len(pivots) < wanted:
        farthest = int(distance.argmax())
        if distance[farthest] == 0:
            break
        new = at[farthest]
        apart = np.sqrt(((pivots - new) ** 2).sum(1))
        open_ = np.flatnonzero(distance > apart[owner] / 2 * (1 - SLACK))  # nearer points can't be nearer to the new anchor
        to_new = np.sqrt(((at[open_] - new) ** 2).sum(1))
        won = to_new < distance[open_]
        owner[open_[won]], distance[open_[won]] = len(pivots), to_new[won]
        pivots = np.vstack((pivots, new))
    return owner


def _grown(at: np.ndarray, members: np.ndarray):
    """Balls over some points as nested pairs, the smallest balls as arrays of points."""
    if len(members) <= LEAF_POINTS:
        return members
    owner = _anchors(at[members], int(np.sqrt(len(members))))
    groups = [members[owner == anchor] for anchor in np.unique(owner)]
    return _merged(at, groups) if len(groups) > 1 else members


def _merged(at: np.ndarray, groups: list[np.ndarray]):
    """Anchors merged in pairs, always the two with the smallest common ball."""
    trees = [_grown(at, group) for group in groups]
    count = np.array([len(group) for group in groups])
    centre = np.stack([at[group].mean(0) for group in groups])
    radius = np.array([np.sqrt(((at[group] - c) ** 2).sum(1).max()) for group, c in zip(groups, centre)])
    size = np.sqrt(((centre[:, None] - centre) ** 2).sum(2)) + radius[:, None] + radius
    np.fill_diagonal(size, np.inf)
    for _ in range(len(trees) - 1):
        a, b = divmod(int(size.argmin()), len(trees))
        trees[a] = (trees[a], trees[b])
        middle = (centre[a] * count[a] + centre[b] * count[b]) / (count[a] + count[b])
        radius[a] = max(np.sqrt(((centre[x] - middle) ** 2).sum()) + radius[x] for x in (a, b))
        centre[a], count[a] = middle, count[a] + count[b]
        size[b] = size[:, b] = np.inf
        size[a] = size[:, a] = np.where(np.isinf(size[a]), np.inf, np.sqrt(((centre - middle) ** 2).sum(1)) + radius + radius[a])
    return trees[a]


def _tree(at: np.ndarray) -> dict[str, np.ndarray]:
    """All balls of one part of a block, the root first: their points, children (-1: none), centres, radii and sums."""
    points, begins, ends, left, right = [], [], [], [], []

    def place(tree, begin: int) -> int:
        node = len(begins)
        begins.append(begin), ends.append(begin), left.append(-1), right.append(-1)
        if isinstance(tree, tuple):
            left[node] = place(tree[0], begin)
            right[node] = place(tree[1], ends[left[node]])
            ends[node] = ends[right[node]]
        else:
            points.append(tree)
            ends[node] = begin + len(tree)
        return node

    place(_grown(at.astype(np.float64), np.arange(len(at))), 0)
    order = np.concatenate(points)
    placed = at[order]
    before = np.vstack((np.zeros((1, at.shape[1]), np.int64), np.cumsum(placed, 0)))
    sums = before[ends] - before[begins]
    centres = sums / np.subtract(ends, begins)[:, None]
    radii = [np.sqrt(((placed[b:e] - c) ** 2).sum(1).max()) for b, e, c in zip(begins, ends, centres)]
    return dict(zip(TREE, (order, begins, ends, left, right, centres.ravel(), radii, sums.ravel())))


def _nearest(at: np.ndarray, entries: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """The nearest allowed entry of each point; of equally near ones the first."""
    distance = ((at[:, None] - entries) ** 2).sum(2)
    return np.where(allowed, distance, np.iinfo(np.int64).max).argmin(1)


def _owners(tree: dict[str, np.ndarray], at: np.ndarray, entries: np.ndarray) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """The nearest entry of every point: (True, balls, entries) for whole balls, (False, points, entries) for the rest."""
    centres, radii = tree["centres"].reshape(-1, entries.shape[1]), tree["radii"]
    apart = np.sqrt(((entries[:, None] - entries).astype(np.float64) ** 2).sum(2))
    balls, allowed = np.zeros(1, np.int64), ~np.tril(apart == 0, -1).any(1)[None]  # of equal entries only the first can win
    while len(balls):
        distance = np.where(allowed, ((centres[balls][:, None] - entries) ** 2).sum(2), np.inf)
        best = distance.argmin(1)
        least = distance.min(1)[:, None]
        allowed = allowed & (distance - least <= 2 * apart[best] * radii[balls][:, None] + SLACK * (distance + least + 1))
        owned = allowed.sum(1) == 1
        yield True, balls[owned], best[owned]
        balls, allowed = balls[~owned], allowed[~owned]
        leaf = tree["left"][balls] < 0
        if leaf.any():
            ranges = [tree["points"][tree["begins"][b] : tree["ends"][b]] for b in balls[leaf]]
            points = np.concatenate(ranges)
            yield False, points, _nearest(at[points], entries, np.repeat(allowed[leaf], list(map(len, ranges)), 0))
        balls, allowed = np.concatenate((tree["left"][balls[~leaf]], tree["right"][balls[~leaf]])), np.tile(allowed[~leaf], (2, 1))


def _whole(batch: pa.RecordBatch, how: Codes) -> np.ndarray:
    """The batch's vectors in whole steps, one row each, cut into parts."""
    column = batch.column("vector")
    values = np.floor(column.flatten().to_numpy().astype(np.float64) * how.scale)
    width = len(values) // batch.num_rows
    if width % how.parts or (np.diff(column.offsets) != width).any():
        raise ValueError(f"vectors must have one length, a multiple of {how.parts}")
    if len(values) and np.abs(values).max() >= LARGEST:
        raise ValueError(f"vectors have components of {LARGEST // how.scale} or more")
    return values.astype(np.int64).reshape(batch.num_rows, how.parts, -1)


def _stored(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[dict[str, np.ndarray]]]]:
    """Each stored block: its row, its vectors by part, and its trees."""
    for batch in batches:
        for row in (batch.slice(i, 1) for i in range(batch.num_rows)):
            vectors = row.column("vectors").flatten().to_numpy().astype(np.int64).reshape(len(row.column("ids")[0]), parts, -1)
            trees = row.column("trees").flatten()
            yield row, vectors, [{x: trees.field(x)[p].values.to_numpy() for x in TREE} for p in range(parts)]


def _blocks(rows: DataFrame, path: str, how: Codes) -> DataFrame:
    """Write the vectors in blocks with their trees; the blocks."""
    tree = ", ".join(f"{name}: array<{kind}>" for name, kind in TREE.items())
    label = rows.schema["label"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                at = _whole(part, how)
                columns = {"ids": part.column("vec_id"), "labels": part.column("label"), "vectors": pa.array(at.ravel().astype(np.int32))}
                lists = [pa.ListArray.from_arrays([0, len(x)], x) for x in columns.values()]
                trees = [_tree(at[:, p]) for p in range(how.parts)]
                yield pa.RecordBatch.from_arrays([*lists, pa.array([trees], pa.list_(_arrow_tree()))], [*columns, "trees"])

    rows.mapInArrow(build, f"ids array<long>, labels array<{label}>, vectors array<int>, trees array<struct<{tree}>>").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _arrow_tree() -> pa.StructType:
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64()}
    return pa.struct([(name, pa.list_(kinds[kind])) for name, kind in TREE.items()])


def _fitted(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every entry moved to the middle of the vectors nearest to it."""
    parts, entries, width = codebooks.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)  # the last place counts the vectors
        for _, vectors, trees in _stored(batches, parts):
            for p, tree in enumerate(trees):
                cached = np.column_stack((tree["sums"].reshape(-1, width), tree["ends"] - tree["begins"]))
                for whole, who, entry in _owners(tree, vectors[:, p], codebooks[p]):
                    np.add.at(sums[p], entry, cached[who] if whole else np.column_stack((vectors[who, p], np.ones(len(who), np.int64))))
        place = np.arange(sums.size)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel())], ["place", "total"])

    found = blocks.mapInArrow(totals, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    sums[found.column("place").to_numpy()] = found.column("total").to_numpy()
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[..., -1:]
    return np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), codebooks)


def encode(vectors: DataFrame, folder: str, how: Codes = Codes()) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``codes`` (a byte for each part) and ``error`` (squared distance in whole steps), and the codebooks.

    ``vectors`` has ``vec_id``, ``vector`` and ``label``. Rows whose vector is null
    or holds a null, infinite or undefined component are left out. Codebooks
    start as the parts of the vectors with the smallest ids, and have fewer entries
    if there are fewer vectors; without any, there are no rows. Vectors of
    different lengths, or with components too large for exact distances, raise
    an error. Blocks and trees stay in ``folder``, a new folder that all executors share.
    """
    usable = F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "vector").where(usable)
    first = rows.orderBy("vec_id", "vector").limit(how.entries).select("vector").toArrow().combine_chunks().to_batches()
    codebooks = _whole(first[0], how).transpose(1, 0, 2) if first else np.zeros((how.parts, 0, 0), np.int64)
    blocks = _blocks(rows, f"{folder}/blocks", how)
    for _ in range(how.rounds if first else 0):
        codebooks = _fitted(blocks, codebooks)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, vectors, trees in _stored(batches, how.parts):
            codes, error = np.zeros(vectors.shape[:2], np.uint8), np.zeros(len(vectors), np.int64)
            for p, tree in enumerate(trees):
                for whole, who, entry in _owners(tree, vectors[:, p], codebooks[p]):
                    if whole:
                        entry = np.repeat(entry, (tree["ends"] - tree["begins"])[who])
                        who = np.concatenate([tree["points"][tree["begins"][b] : tree["ends"][b]] for b in who] or [who])
                    codes[who, p] = entry
                error += ((vectors[:, p] - codebooks[p][codes[:, p]]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays(
                [row.column("ids").flatten(), row.column("labels").flatten(), pa.array([x.tobytes() for x in codes], pa.binary()), pa.array(error)],
                ["vec_id", "label", "codes", "error"],
            )

    label = rows.schema["label"].dataType.simpleString()
    return blocks.mapInArrow(assign, f"vec_id long, label {label}, codes binary, error long"), codebooks
