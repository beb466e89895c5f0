"""Whitened principal components of embeddings, from exact integer sums.

Entries are put on a grid of 1/256, so that every sum over the vectors is a
sum of integers. The cross-products of two dimensions come from bit planes:
the values of a dimension, less their smallest one, are cut into bits, and the
same bit of 64 rows fills one machine word. Two planes are multiplied and
summed by counting the bits that both have set, weighted by their places.

These sums are exact, whatever the order or number of tasks, and are centred
as integers before the eigenvectors are taken. Equal vectors count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfeed.llm.storage import saved
from tallyfeed.sources.tables import read_table

STEPS_PER_UNIT = 256
COMPONENTS = 4
#: Rows whose bit planes are held at once.
BLOCK_ROWS = 16_384
#: A sum of any size is carried in four parts of 40 bits, so that Spark can add
#: them up as longs.
_PART_BITS, _PARTS = 40, 4
#: Variances below this share of the greatest are rounding errors of nought.
_LEAST_VARIANCE = 1e-13
_LONG = np.iinfo(np.int64)


def on_grid(entries: np.ndarray) -> np.ndarray:
    """floor(256 * entry) as long; what a long can't hold becomes its nearest."""
    steps = np.floor(entries.astype(np.float64) * STEPS_PER_UNIT)
    # The greatest double below 2**63; larger ones have no long.
    whole = np.clip(steps, float(_LONG.min), np.nextafter(2.0**63, 0)).astype(np.int64)
    return np.where(steps >= 2.0**63, _LONG.max, whole)


def _grid_rows(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and their entries on the grid."""
    lengths = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    right_size = lengths == size
    entries = vectors.filter(pa.array(right_size)).flatten()
    # Nulls become not-a-number, as entries that are none already.
    values = entries.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    finite = np.isfinite(values).all(axis=1)
    right_size[right_size] = finite
    return right_size, on_grid(values[finite])


def pack(rows: np.ndarray) -> list[bytes]:
    """Each row as bytes, in the narrowest of three widths that holds it, so
    that equal rows have equal bytes."""
    packed = np.empty(len(rows), object)
    least, most = rows.min(axis=1, initial=0), rows.max(axis=1, initial=0)
    left = np.ones(len(rows), bool)
    for kind in (np.int16, np.int32, np.int64):
        fits = left & (least >= np.iinfo(kind).min) & (most <= np.iinfo(kind).max)
        packed[fits] = [row.tobytes() for row in rows[fits].astype(kind)]
        left &= ~fits
    return packed.tolist()


def unpack(packed: list[bytes], size: int) -> np.ndarray:
    """The rows of :func:`pack`, in any order of their own."""
    parts = []
    for kind in (np.int16, np.int32, np.int64):
        width = size * np.dtype(kind).itemsize
        same = b"".join(p for p in packed if len(p) == width)
        parts.append(np.frombuffer(same, kind).reshape(-1, size).astype(np.int64))
    return np.concatenate(parts)


def cross_products(rows: np.ndarray) -> np.ndarray:
    """Sums over the rows of the product of each two columns, as exact ints."""
    count, size = rows.shape
    least = rows.min(axis=0)
    shifted = rows.astype(np.uint64) - least.astype(np.uint64)
    depth = [max(1, int(top).bit_length()) for top in shifted.max(axis=0)]
    words = np.zeros((sum(depth), -(-count // 64) * 8), np.uint8)
    starts = np.concatenate([[0], np.cumsum(depth)[:-1]])
    for column, (start, bits) in enumerate(zip(starts, depth)):
        planes = (shifted[:, column] >> np.arange(bits, dtype=np.uint64)[:, None]) & np.uint64(1)
        packed = np.packbits(planes.astype(np.uint8), axis=1)
        words[start:start + bits, :packed.shape[1]] = packed
    words = words.view(np.uint64)

    both = np.zeros((len(words), len(words)), np.int64)
    for i, plane in enumerate(words):
        both[i, i:] = both[i:, i] = np.bitwise_count(words[i:] & plane).sum(axis=1, dtype=np.int64)
    # Python's own ints where the weighted counts would not fit in a long.
    kind = np.int64 if 2 * max(depth) + count.bit_length() < 62 else object
    weight = np.array([1 << bit for bits in depth for bit in range(bits)], kind)
    weighted = both.astype(kind) * weight[:, None] * weight
    products = np.add.reduceat(np.add.reduceat(weighted, starts, axis=0), starts, axis=1).astype(object)

    sums = (np.diagonal(both).astype(kind) * weight)
    sums = np.add.reduceat(sums, starts).astype(object)
    offset = least.astype(object)
    return products + np.outer(offset, sums) + np.outer(sums, offset) + count * np.outer(offset, offset)


def _split(number: int) -> list[int]:
    low = [(number >> (_PART_BITS * i)) & ((1 << _PART_BITS) - 1) for i in range(_PARTS - 1)]
    return [*low, number >> (_PART_BITS * (_PARTS - 1))]


@dataclass(frozen=True)
class Whitening:
    """Exact sums over the vectors fitted, and the components found in them."""

    count: int
    sums: list[int]
    directions: np.ndarray  # one column for each component
    variances: np.ndarray
    explained: list[float | None]

    @classmethod
    def of_products(cls, products: np.ndarray, components: int) -> Whitening:
        """From the cross-products of the vectors with a last entry of one."""
        count, sums = products[-1, -1], products[-1, :-1]
        centred = count * products[:-1, :-1] - np.outer(sums, sums)
        covariance = (centred / (count * count)).astype(np.float64)
        variances, directions = np.linalg.eigh(covariance)
        order = np.argsort(-variances, kind="stable")[:components]
        total = float(np.trace(covariance))
        explained = [float(v) / total if total > 0 else None for v in variances[order]]
        return cls(int(count), [int(s) for s in sums], directions[:, order], variances[order], explained)

    def project(self, rows: np.ndarray) -> np.ndarray:
        """The whitened components of grid rows; not a number where all
        vectors are the same along a component."""
        spread = self.variances > _LEAST_VARIANCE * max(self.variances[0], 0)
        scale = np.sqrt(np.where(spread, self.variances, np.nan))
        mean = np.array([s / self.count for s in self.sums])
        return (rows - mean) @ self.directions / scale

    def deviations(self, rows: np.ndarray) -> list[int]:
        """For each row, the exact sum of (count * entry - sum)**2."""
        top = max(abs(int(rows.max(initial=0))), abs(int(rows.min(initial=0))), 1)
        fits = len(self.sums) * top * max(top, *map(abs, self.sums)) <= _LONG.max
        kind = np.int64 if fits else object
        rows, sums = rows.astype(kind), np.array(self.sums, kind)
        squares, mixed = (rows * rows).sum(axis=1).astype(object), (rows @ sums).astype(object)
        n, own = self.count, sum(s * s for s in self.sums)
        return (n * n * squares - 2 * n * mixed + own).tolist()


def _distinct_rows(vectors: DataFrame, vector_col: str, size: int) -> DataFrame:
    """Each grid row once, packed, in the column ``row``."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(pack(_grid_rows(batch.column(0), size)[1]), pa.binary())], ["row"])

    return vectors.select(vector_col).mapInArrow(packed, "row binary").distinct()


def _all_products(rows: DataFrame, size: int) -> np.ndarray | None:
    """Cross-products over all packed rows with an entry of one put last. Each
    task returns one sum for each two dimensions, however many rows it has."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                block = unpack(batch.column(0).slice(at, BLOCK_ROWS).to_pylist(), size)
                block = np.column_stack([block, np.ones(len(block), np.int64)])
                total = cross_products(block) + (0 if total is None else total)
        if total is not None:
            i, j = np.triu_indices(size + 1)
            parts = zip(*[_split(int(v)) for v in total[i, j]])
            yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), *[pa.array(p, pa.int64()) for p in parts]],
                                  ["i", "j", *[f"part{p}" for p in range(_PARTS)]])

    names = [f"part{p}" for p in range(_PARTS)]
    sums = rows.mapInArrow(of_task, "i int, j int, " + ", ".join(f"{p} long" for p in names))
    found = sums.groupBy("i", "j").agg(*[F.sum(p).alias(p) for p in names]).collect()
    if not found:
        return None
    products = np.zeros((size + 1, size + 1), object)
    for r in found:
        products[r.i, r.j] = products[r.j, r.i] = sum(r[p] << (_PART_BITS * k) for k, p in enumerate(names))
    return products


def _identity_error(rows: DataFrame, size: int, model: Whitening) -> float | None:
    """How far the covariance of the whitened fitted vectors is from the
    identity, in its worst entry."""
    names = [f"c{i}" for i in range(len(model.variances))]

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            projected = model.project(unpack(batch.column(0).to_pylist(), size))
            yield pa.record_batch([pa.array(c, from_pandas=True) for c in projected.T], names)

    table = rows.mapInArrow(whitened, ", ".join(f"{c} double" for c in names))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    found = table.agg(*[F.covar_pop(a, b).alias(f"{a}{b}") for a, b in pairs]).first()
    errors = [abs(found[f"{a}{b}"] - (a == b)) for a, b in pairs if found[f"{a}{b}"] is not None]
    return max(errors, default=None)


def whitened_embeddings(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """One row for each usable vector and component: its id (as ``id_col``),
    ``component`` (from 1, by falling variance), ``n`` (different vectors
    fitted), ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    ``deviation`` is the exact sum of (n * entry - sum of all entries)**2 on
    the grid, as decimal(38,0), null if it has more digits. Left out are null vectors,
    those with a null or non-finite entry, and those of another length than
    most (the longer, if two lengths are as common); empty ones are no
    vectors. Repeated rows and ids each have their rows. Where all vectors are
    the same along a component, ``whitened`` is null; ``explained`` is null if
    they are the same in all. An empty table gives an empty result.
    """
    id_type = vectors.schema[id_col].dataType.simpleString()
    columns = f"`{id_col}` {id_type}, component int, deviation decimal(38,0), whitened double"
    source = vectors.select(F.col(id_col), F.col(vector_col))
    lengths = source.select(F.size(vector_col).alias("length")).where("length > 0").groupBy("length").count()
    commonest = lengths.agg(F.max(F.struct("count", "length"))["length"]).first()[0]
    rows = products = None
    if commonest is not None:
        rows = saved(_distinct_rows(source, vector_col, commonest), "grid-rows")
        products = _all_products(rows, commonest)
    if products is None:
        none = vectors.sparkSession.createDataFrame([], columns)
        return none.select(
            id_col, "component", F.lit(0).cast("long").alias("n"), "deviation", "whitened",
            F.lit(None).cast("double").alias("explained"), F.lit(None).cast("double").alias("identity_error"),
        )
    model = Whitening.of_products(products, components)
    count = len(model.variances)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, grid = _grid_rows(batch.column(1), commonest)
            ids = batch.column(0).filter(pa.array(usable)).take(pa.array(np.repeat(np.arange(len(grid)), count)))
            exact = [d if d < 10**38 else None for d in model.deviations(grid)]
            yield pa.record_batch(
                [
                    ids,
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(grid))),
                    pa.array(exact, pa.decimal128(38, 0)).take(pa.array(np.repeat(np.arange(len(grid)), count))),
                    pa.array(model.project(grid).ravel(), from_pandas=True),
                ],
                [id_col, "component", "deviation", "whitened"],
            )

    explained = F.array(*[F.lit(e).cast("double") for e in model.explained])
    return source.mapInArrow(of_batches, columns).select(
        id_col,
        "component",
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(explained, F.col("component")).alias("explained"),
        F.lit(_identity_error(rows, commonest, model)).cast("double").alias("identity_error"),
    )


def run_whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every embedding. ``deviation`` is
    null where it is beyond a long; ``deviation_exact`` holds it then."""
    found = whitened_embeddings(read_table(spark, tables_dir, "embeddings"))
    return found.select(
        "vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened", "explained",
        "identity_error", F.col("deviation").alias("deviation_exact"),
    )
