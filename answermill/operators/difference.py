"""The rows by which two large tables differ, found without shuffling the rows that they share.

Each row has a fingerprint, which is added to a few cells of an invertible Bloom lookup table
(Goodrich and Mitzenmacher, 2011) for the new table and subtracted for the old. Tasks sum their own
cells first, so no task sends more than there are cells. Shared rows cancel, and the fingerprints of
the others are peeled out of what is left. If the cells were too few for that, the next try has
more, so what is shuffled goes with the number of differences.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answermill.functions.text import quote_identifier
from answermill.operators.skew import LookupTable
from answermill.runtime import register_pickle_by_value
from answermill.sources.scratch import checkpoint, observe_metrics

# A fingerprint has 126 bits. They are summed in limbs that 2**42 equal rows cannot overflow. The
# first four limbs each choose a cell in a section of their own, and the other two the shard.
LIMB_BITS = 21
LIMB_COLUMNS = [f"limb_{index}" for index in range(6)]
N_SUBTABLES = 4

# A shard is peeled by one task. It can give up about three fingerprints per cell of a section.
CELLS_PER_SUBTABLE = 1024
KEYS_PER_SHARD = 2 * CELLS_PER_SUBTABLE
MIN_GROWTH_FACTOR = 4

# The two greatest primes below 2**21.
_CHECKSUM_PRIMES = (2_097_143, 2_097_133)

_SUM_COLUMNS = ["surplus", *LIMB_COLUMNS, "check_0", "check_1"]
_DECODED_COLUMNS = ["surplus", *LIMB_COLUMNS, "n_unpeeled"]


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct row that the tables hold unequally often, with `old_count` and `new_count`.

    Both must have the same columns, in any order. Rows are equal if all cells are: text exactly,
    numbers by value, and null only to null. The counts are taken from the rows themselves, which
    are picked out by their fingerprints: by a broadcast if those are few, else by a salted join.
    """
    keys = LookupTable(diff_fingerprints(old, new), LIMB_COLUMNS)
    counts = F.expr("count_if(sign < 0) AS old_count"), F.expr(
        "count_if(sign > 0) AS new_count"
    )
    changed = keys.join_to(_union_signed_rows(old, new)).where("surplus IS NOT NULL")
    counted = changed.groupBy(*(F.col("row")[name] for name in old.columns)).agg(
        *counts
    )
    return counted.toDF(*old.columns, "old_count", "new_count")


def diff_fingerprints(old: DataFrame, new: DataFrame) -> DataFrame:
    """The `LIMBS` of each such row, and its `surplus`: how many more copies the new table has."""
    fingerprints = _union_signed_rows(old, new).drop("row")
    n_shards = 1
    schema = ", ".join(f"{name} bigint" for name in _DECODED_COLUMNS)
    while True:
        peeled, found = observe_metrics(
            sketch(fingerprints, n_shards)
            .groupBy("shard")
            .applyInArrow(_decode_shard, schema),
            n_peeled=F.count("*"),
            n_unpeeled=F.sum("n_unpeeled"),
        )
        peeled, found = checkpoint(peeled), found.get
        if not found["n_unpeeled"]:
            return peeled.drop("n_unpeeled")
        n_shards = max(
            MIN_GROWTH_FACTOR * n_shards,
            math.ceil(sum(found.values()) / KEYS_PER_SHARD),
        )


def sketch(fingerprints: DataFrame, n_shards: int) -> DataFrame:
    """The cells, by `shard` and `cell`, in which signed fingerprints do not cancel."""
    limbs = list(map(F.col, LIMB_COLUMNS))
    shard = (limbs[-2] * 2**LIMB_BITS + limbs[-1]) % n_shards
    shares = (F.col("sign") * value for value in (1, *limbs, *_checksums(limbs)))
    return (
        fingerprints.select(shard, F.array(*_cell_indices(limbs)), *shares)
        .toDF("shard", "cells", *_SUM_COLUMNS)
        .withColumn("cell", F.explode("cells"))
        .groupBy("shard", "cell")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .where(" OR ".join(f"{name} != 0" for name in _SUM_COLUMNS))
    )


def _union_signed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each `row` of both tables with its `sign` and `LIMBS`."""
    if sorted(old.columns) != sorted(new.columns):
        raise ValueError(
            f"the tables have different columns: {old.columns} and {new.columns}"
        )
    row = F.struct(*map(quote_identifier, old.columns)).alias("row")
    rows = old.select(row, F.lit(-1).cast("long").alias("sign")).union(
        new.select(row, F.lit(1))
    )
    # The hash passes over nulls, so it must be told where they are.
    cells = [F.col("row")[name] for name in old.columns]
    hashes = {
        f"hash_{n}": F.xxhash64(F.lit(n), *map(F.isnull, cells), *cells)
        for n in range(2)
    }
    limbs = (
        f"shiftright(hash_{index // 3}, {index % 3 * LIMB_BITS}) & {2**LIMB_BITS - 1} AS {name}"
        for index, name in enumerate(LIMB_COLUMNS)
    )
    return rows.withColumns(hashes).selectExpr("row", "sign", *limbs)


def _cell_indices(limbs):
    """A fingerprint's cell in each section, for columns and for arrays alike."""
    return [
        n * CELLS_PER_SUBTABLE + limbs[n] % CELLS_PER_SUBTABLE
        for n in range(N_SUBTABLES)
    ]


def _checksums(limbs):
    """Not being linear, these tell a fingerprint from a sum of several."""
    a, b, c, d, e, f = limbs
    return [
        (a * b + c * d + e * f) % _CHECKSUM_PRIMES[0],
        (a * f + b * c + d * e) % _CHECKSUM_PRIMES[1],
    ]


def _decode_shard(shard: pa.Table) -> pa.Table:
    """Take out each fingerprint that is alone in a cell, which leaves others alone in theirs."""
    sums = np.zeros((len(_SUM_COLUMNS), N_SUBTABLES * CELLS_PER_SUBTABLE), np.int64)
    sums[:, shard["cell"].to_numpy()] = [
        shard[name].to_numpy() for name in _SUM_COLUMNS
    ]
    found = []
    while True:
        cells = np.flatnonzero(sums[0])
        limbs = sums[1:-2, cells] // sums[0, cells]
        if_alone = sums[0, cells] * np.stack(
            [np.ones_like(cells), *limbs, *_checksums(limbs)]
        )
        is_alone = (if_alone == sums[:, cells]).all(axis=0) & (
            _cell_indices(limbs) == cells
        ).any(axis=0)
        limbs, firsts = np.unique(limbs[:, is_alone], axis=1, return_index=True)
        shares = if_alone[:, is_alone][:, firsts]
        found.append(np.stack([shares[0], *limbs, np.zeros_like(firsts)]))
        if not len(firsts):
            break
        for own_cells in _cell_indices(limbs):
            np.subtract.at(sums, (slice(None), own_cells), shares)
    if sums.any():
        found.append(
            np.array(
                [[0] * (len(_DECODED_COLUMNS) - 1) + [_estimate_key_count(sums[0])]]
            ).T
        )
    return pa.table(dict(zip(_DECODED_COLUMNS, np.hstack(found))))


def _estimate_key_count(surpluses: np.ndarray) -> int:
    """A cell's surplus varies as much as it has keys. Quartiles overlook heavily repeated rows."""
    lower, upper = np.quantile(surpluses, [0.25, 0.75])
    return max(int(CELLS_PER_SUBTABLE * ((upper - lower) / 1.349) ** 2), 1)


register_pickle_by_value(__name__)
