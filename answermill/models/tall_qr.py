"""Distributed least squares using tall-and-skinny QR (TSQR) decomposition.

Each task reduces its rows to an upper-triangular R factor with the same Gram matrix, and the
factors are merged by tree reduction (Demmel et al., 2012). The Gram matrix itself is never formed,
as that would square the condition number, so linearly dependent columns can be distinguished from
merely correlated ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answermill.runtime import register_pickle_by_value
from answermill.sources.scratch import checkpoint, observe_metrics

# A column is aliased if projecting out earlier columns leaves at most this fraction of its norm.
ALIAS_TOLERANCE = 1e-7

# Target number of matrix elements per row block, and of R factors merged per task.
BLOCK_CELLS = 2**21
FAN_IN = 16

_R_FACTOR_SCHEMA = "triangle binary"


@dataclass(frozen=True)
class LeastSquaresSolution:
    """A least-squares fit. `estimates` and `variances` (at unit dispersion) are NaN if aliased."""

    is_aliased: np.ndarray
    estimates: np.ndarray
    variances: np.ndarray
    residual_squares: float


def compute_r_factor(
    df: DataFrame, to_matrix: Callable[[pa.RecordBatch], np.ndarray], width: int
) -> np.ndarray:
    """Compute the square R factor of the matrix that `to_matrix` builds from `df`, in one pass."""
    block_rows = max(BLOCK_CELLS // width, width)

    def factorise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            b[n : n + block_rows] for b in batches for n in range(0, len(b), block_rows)
        )
        if (r_factor := _reduce_qr_blocks(map(to_matrix, blocks), width)).any():
            yield pa.record_batch({"triangle": [r_factor.tobytes()]})

    def deserialise_factors(table: pa.Table) -> Iterator[np.ndarray]:
        return (
            np.frombuffer(blob.as_py()).reshape(width, width)
            for blob in table["triangle"]
        )

    def merge_factors(table: pa.Table) -> pa.Table:
        return pa.table(
            {
                "triangle": [
                    _reduce_qr_blocks(deserialise_factors(table), width).tobytes()
                ]
            }
        )

    factors_df = df.mapInArrow(factorise_partition, _R_FACTOR_SCHEMA)
    while True:
        indexed_df = factors_df.withColumn("number", F.monotonically_increasing_id())
        indexed_df, metrics = observe_metrics(indexed_df, n=F.count("*"))
        checkpointed_df = checkpoint(indexed_df)
        n_factors = metrics.get["n"]
        if n_factors <= 1:
            return next(
                deserialise_factors(checkpointed_df.toArrow()), np.zeros((width, width))
            )
        bucket = F.pmod(F.xxhash64("number"), F.lit(-(-n_factors // FAN_IN)))
        factors_df = checkpointed_df.groupBy(bucket).applyInArrow(
            merge_factors, _R_FACTOR_SCHEMA
        )


def solve(
    triangle: np.ndarray, lengths: np.ndarray | None = None
) -> LeastSquaresSolution:
    """Regress the last column of the R factor `triangle` on the others, excluding aliased columns.

    Householder reflections process the columns in order and skip aliased ones, so the later of two
    linearly dependent terms is dropped. If other effects have already been partialled out of the
    columns, `lengths` must hold the original column norms.
    """
    work, pivot_cols = triangle.copy(), []
    lengths = np.linalg.norm(work, axis=0) if lengths is None else lengths
    for column in range(len(work) - 1):
        submatrix = work[len(pivot_cols) :, column:]
        reflector = submatrix[:, 0].copy()
        norm = np.linalg.norm(submatrix[:, 0])
        if norm > ALIAS_TOLERANCE * lengths[column]:
            reflector[0] += np.copysign(norm, reflector[0])
            submatrix -= np.outer(
                reflector,
                2 * np.einsum("i,ij", reflector, submatrix) / (reflector @ reflector),
            )
            pivot_cols.append(column)
    upper = work[: len(pivot_cols), pivot_cols]
    inverse = np.eye(len(pivot_cols))
    for row in reversed(range(len(pivot_cols))):
        inverse[row] -= np.einsum("i,ij", upper[row, row + 1 :], inverse[row + 1 :])
        inverse[row] /= upper[row, row]
    estimates, variances = np.full((2, len(work) - 1), np.nan)
    estimates[pivot_cols] = np.einsum("ij,j", inverse, work[: len(pivot_cols), -1])
    variances[pivot_cols] = np.square(inverse).sum(axis=1)
    residual_ss = float(np.square(work[len(pivot_cols) :, -1]).sum())
    return LeastSquaresSolution(np.isnan(variances), estimates, variances, residual_ss)


def _reduce_qr_blocks(blocks: Iterable[np.ndarray], width: int) -> np.ndarray:
    r_factor = np.zeros((width, width))
    for block in blocks:
        r_factor = np.linalg.qr(np.vstack([r_factor, block]), "r")
    return r_factor


register_pickle_by_value(__name__)
