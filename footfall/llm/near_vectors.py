"""Near-duplicate vectors: all pairs by cosine, in tiles of 8-bit products with proven error bounds."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.components import connected_components, local_roots
from footfall.session import ensure_checkpoint_dir

#: Vectors in a tile. Each tile meets every other one once.
TILE = 4096
#: Bytes of the tiles that are sent to all tasks at a time.
BLOCK = 1 << 26
#: Rows of one product that are held in memory at a time.
STRIP = 512


class Tile:
    """Unit vectors rounded to 8 bits, with the length of what rounding took from each."""

    def __init__(self, ids: bytes, vectors: bytes, kind: type = np.float64):
        self.ids = np.frombuffer(ids, np.int64)
        self.full = np.frombuffer(vectors, kind).astype(np.float64).reshape(len(self.ids), -1)
        self.unit = self.full / np.abs(self.full).max(axis=1, keepdims=True)
        self.unit /= np.sqrt((self.unit * self.unit).sum(axis=1, keepdims=True))
        self.step = np.abs(self.unit).max(axis=1) / 127
        self.rounded = np.rint(self.unit / self.step[:, None]).astype(np.int8)
        self.error = np.sqrt(((self.unit - self.rounded * self.step[:, None]) ** 2).sum(axis=1))


def close_pairs(a: Tile, b: Tile, rows: slice, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a[rows]`` and ``b`` of the vectors with a cosine of at least ``threshold``.

    With x = x' + e and y = y' + f, where x' and y' are the rounded vectors, xy differs from x'y' by at most
    |x'||f| + |e||y|. The whole product is compared only once, with a limit for each row that holds for the largest
    |f|. What passes it is tested with its own bound, and in double precision if that leaves it open.
    The products of 8-bit numbers are exact in 32-bit floats up to 1,040 dimensions; beyond that in 64-bit ones.
    """
    kind = np.float32 if a.full.shape[1] <= 1040 else np.float64
    unit, step, error = a.unit[rows], a.step[rows], a.error[rows]
    near = a.rounded[rows].astype(kind) @ b.rounded.astype(kind).T
    near *= b.step.astype(kind)
    limit = (threshold - (1 + error) * b.error.max() - error - 1e-5) / step
    left, right = np.nonzero(near >= limit[:, None].astype(kind))
    linked = np.empty(len(left), bool)
    for k in range(0, len(left), 65_536):
        x, y = left[k : k + 65_536], right[k : k + 65_536]
        above = near[x, y] * step[x] - threshold
        bound = (1 + error[x]) * b.error[y] + error[x] + 1e-5
        sure = above >= bound
        some = np.flatnonzero(~sure & (above >= -bound))
        sure[some] = np.einsum("ij,ij->i", unit[x[some]], b.unit[y[some]]) >= threshold
        linked[k : k + 65_536] = sure
    return left[linked], right[linked]


def cosine_components(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group them by links.

    Takes ``vec_id`` and ``embedding`` (an array of numbers) and returns, for each distinct id, ``vec_id``,
    ``n_links`` (other ids linked directly, counting a link for each pair of rows), ``component_id`` (the
    smallest id reachable) and ``kept`` (whether that is the vector itself). Vectors that are null, empty or
    all zero, or hold a null or non-finite component, are linked with nothing, and so are vectors of different
    lengths. Rows without an id are left out. Every pair is looked at, so time grows with the square of the
    number of vectors. The vectors are shuffled once: one block of tiles after the other is sent to all tasks,
    which compare it with the tiles they hold, so no pair of tiles is ever written to disk.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    kind, size = (np.float32, 4) if single else (np.float64, 8)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(
        "array<float>" if single else "array<double>").alias("embedding")).filter("vec_id IS NOT NULL")
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = vectors.filter(whole & F.exists("embedding", lambda x: x != 0)).withColumn("width", F.size("embedding"))
    counts = usable.groupBy("width").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    dealt = usable.join(counts, "width").withColumn(
        "tile", F.pmod(F.xxhash64("vec_id", "embedding"), "tiles").cast("int"))

    def pack(table: pa.Table) -> pa.Table:
        numbers = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return pa.table({"width": table.column("width")[:1], "tile": table.column("tile")[:1],
                         "ids": [table.column("vec_id").to_numpy().tobytes()], "vectors": [numbers.tobytes()]})

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tiles = dealt.repartition(tasks, "width", "tile").groupBy("width", "tile").applyInArrow(
        pack, "width int, tile int, ids binary, vectors binary").checkpoint()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                same, *blobs = (c[row].as_py() for c in batch.columns)
                a = Tile(*blobs[:2], kind)
                b = a if same else Tile(*blobs[2:], kind)
                yield links_of(a, b)

    def links_of(a: Tile, b: Tile) -> pa.RecordBatch:
        ids = a.ids if a is b else np.concatenate((a.ids, b.ids))
        shift = 0 if a is b else len(a.ids)
        counts, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for start in range(0, len(a.ids), STRIP):
            left, right = close_pairs(a, b, slice(start, start + STRIP), threshold)
            left += start
            some = (a.ids[left] != b.ids[right]) & ((left < right) | (a is not b))
            if not some.any():
                continue
            left, right = left[some], right[some] + shift
            counts += np.bincount(left, minlength=len(ids)) + np.bincount(right, minlength=len(ids))
            root = local_roots(len(ids), np.concatenate((left, np.arange(len(ids)))), np.concatenate((right, root)))
        some = np.flatnonzero(counts)
        return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(counts[some]), pa.array(ids[root[some]])],
                                          ["vec_id", "n_links", "other_id"])

    block = F.floor(F.col("tile") / F.greatest(F.lit(1), F.floor(BLOCK / (F.col("width") * TILE * size))))
    # of two tiles, the one that stays where it is alternates, which evens out the tasks
    once = (F.col("tile") == F.col("second")) | (
        (F.col("tile") < F.col("second")) == ((F.col("tile") + F.col("second")) % 2 == 0))
    parts = []
    for k in range((tiles.agg(F.max(block)).first()[0] or 0) + 1):
        sent = tiles.filter(block == k).select("width", F.col("tile").alias("second"), F.col("ids").alias("ids_b"),
                                               F.col("vectors").alias("vectors_b"))
        pairs = tiles.join(F.broadcast(sent), "width").filter(once).select(
            (F.col("tile") == F.col("second")).alias("same"), "ids", "vectors", "ids_b", "vectors_b")
        parts.append(pairs.mapInArrow(compare, "vec_id long, n_links long, other_id long").checkpoint())
    found = functools.reduce(DataFrame.unionByName, parts)
    groups = connected_components(found.select("vec_id", "other_id")).withColumnRenamed("id", "vec_id")
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return (vectors.select("vec_id").distinct().join(links, "vec_id", "left").join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    (component == F.col("vec_id")).alias("kept")))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Embeddings grouped by cosine similarities of 0.9 or more."""
    return cosine_components(spark.read.parquet(f"{source_dir}/embeddings.parquet"), 0.9)
