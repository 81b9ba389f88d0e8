"""Find near duplicates among vectors with a forest of random-projection trees.

Each node of a tree projects vectors on a random direction and splits at the
median of a sample. Vectors close to the split go to both sides, so that
neighbours seldom part. Only vectors of the same label in the same leaf of some
tree are compared, exactly, and links of all trees are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read_table, stored
from storelens.llm.components import components, meetings

#: A split: direction, median, and the trees for what lies below and above; a leaf is None.
Tree = tuple[np.ndarray, float, "Tree", "Tree"] | None


def unit(vectors: pa.Array) -> np.ndarray:
    """The vectors of equal length as rows of length 1, in double precision."""
    rows = np.array(vectors.to_pylist(), np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def grow(sample: np.ndarray, depth: int, random: np.random.Generator) -> Tree:
    if not depth or len(sample) < 8:
        return None
    direction = random.standard_normal(sample.shape[1])
    direction /= np.linalg.norm(direction)
    at = sample @ direction
    middle = float(np.median(at))
    return (direction, middle, grow(sample[at <= middle], depth - 1, random), grow(sample[at > middle], depth - 1, random))


def leaves(tree: Tree, vectors: np.ndarray, rows: np.ndarray, spill: float, name: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """The number of each leaf, with the rows in it."""
    if tree is None or not len(rows):
        yield name, rows
        return
    direction, middle, below, above = tree
    at = vectors[rows] @ direction
    yield from leaves(below, vectors, rows[at <= middle + spill], spill, 2 * name)
    yield from leaves(above, vectors, rows[at >= middle - spill], spill, 2 * name + 1)


def near_links(vectors: DataFrame, least: float, trees: int, leaf: int, sample: int, seed: int, block: int = 1000) -> DataFrame:
    """Links between vectors of equal labels with a cosine of at least ``least``, summed up per cell of the forest.

    ``others`` adds up the ``copies`` of what ``id`` is linked with in a cell,
    and ``root`` is the smallest id that it reaches there. Each pair counts in
    the first leaf that both share, so cells can be added up, and a cell
    returns no more rows than it has. The trees are fitted on up to ``sample``
    vectors, which the driver gets; every vector then goes through all of them.
    """
    sizes = vectors.groupBy("label", "size").count().agg(F.max("count"), F.max("size")).first()
    random = np.random.default_rng(seed)
    found = vectors.where(F.col("size") == F.lit(sizes[1])).orderBy(F.xxhash64("id")).limit(sample).select("vector").toArrow()
    forest = []
    if sizes[0]:
        fit = unit(found.column("vector"))
        depth = max(0, math.ceil(math.log2(sizes[0] / leaf)))
        forest = [grow(fit, depth, random) for _ in range(trees)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
                points = unit(rows.column("vector"))
                # Shorter vectors than those of the sample all meet in one leaf.
                own = forest if len(fit) and size == fit.shape[1] else [None]
                # A random direction sees this much of the distance of two vectors that are just linked.
                spill = math.sqrt((2 - 2 * least) / size)
                found = [(i << 40 | name, at) for i, tree in enumerate(own)
                         for name, at in leaves(tree, points, np.arange(len(points)), spill)]
                row = np.concatenate([at for _, at in found])
                names = np.repeat([name for name, _ in found], [len(at) for _, at in found])
                ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(points)))])
                yield rows.append_column("leaves", pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(names[np.argsort(row, kind="stable")], pa.int64())))
    placed = vectors.mapInArrow(place, "id long, label string, size int, vector array<float>, copies long, leaves array<long>")
    cells = (placed.select("id", "label", "size", "vector", "copies", "leaves", F.explode("leaves").alias("leaf"))
             .withColumn("cell", F.xxhash64("label", "size", "leaf")).drop("label", "size"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        points, side = unit(group.column("vector")), group.column("side").to_numpy()
        near = np.triu(points @ points.T >= least, 1) & ((side[:, None] != side) | (side < 0))
        near |= near.T
        at = np.flatnonzero(near.any(axis=1))
        near, group = near[np.ix_(at, at)], group.take(pa.array(at))
        # Pairs that share an earlier leaf are left to that one.
        lists = group.column("leaves").combine_chunks()
        owner, names = np.repeat(np.arange(len(at)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
        earlier = names < np.repeat(group.column("leaf").to_numpy(), lists.value_lengths().to_numpy())
        known, column = np.unique(names[earlier], return_inverse=True)
        member = np.zeros((len(at), len(known)), np.float32)
        member[owner[earlier], column] = 1
        near &= member @ member.T == 0
        root, before = np.arange(len(at)), None
        while not np.array_equal(root, before):
            before = root
            root = np.minimum(root, np.where(near, root, len(at)).min(axis=1, initial=len(at)))
            root = root[root]
        ids, linked = group.column("id").to_numpy(), near.any(axis=1)
        return pa.table({"id": ids[linked], "others": (near @ group.column("copies").to_numpy())[linked], "root": ids[root][linked]})
    return meetings(cells, "id", block).groupBy("cell").applyInArrow(compare, "id long, others long, root long")


def vector_duplicates(vectors: DataFrame, least: float = 0.98, trees: int = 4, leaf: int = 400,
                      sample: int = 20_000, seed: int = 11) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Only vectors with
    equal labels are compared, equal ones as one. Null or zero vectors, those
    with null or non-finite components and those without a label have no links.
    A row without an id is linked with nothing either. ``kept`` is true for the
    smallest id of a component.
    """
    values = F.col("embedding").cast("array<double>")
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(F.exists(values, lambda x: x != 0), F.lit(False))
              & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = vectors.select("vec_id", "embedding", F.col("label").cast("string").alias("label"), F.coalesce(usable, F.lit(False)).alias("usable"))
    classes = stored(rows.where("usable").groupBy("label", F.col("embedding").alias("vector"))
                     .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
                     .select("id", "label", F.size("vector").alias("size"), "vector", "copies"))
    found = stored(near_links(classes, least, trees, leaf, sample, seed))
    links = found.groupBy("id").agg(F.sum("others").alias("others"))
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    named = stored(classes.join(links, "id", "left").join(roots, "id", "left")
                   .select("label", F.col("vector").alias("embedding"), F.lit(True).alias("usable"),
                           (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                           F.coalesce("root", "id").alias("component_id")))
    return (rows.join(named, ["label", "embedding", "usable"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def vector_duplicate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all vectors: equal labels and a cosine of 0.98 or more."""
    return vector_duplicates(read_table(spark, tables_dir, "embeddings"))
