"""Test the succinct data structures and array helpers against plain NumPy arrays."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from answermill.llm.arrays import (
    blocks,
    distinct,
    decode_deltas,
    decode_varints,
    encode_deltas,
    encode_varints,
)
from answermill.llm.bits import DirectlyAddressableCodes, EliasFano, RankedBits
from answermill.llm.chi_square import chi_square_quantile
from answermill.llm.task_files import memory_map_arrays, write_arrays

no_deadline = settings(deadline=None, database=None)
numbers = st.integers(0, 50).flatmap(
    lambda n_bits: st.lists(st.integers(0, 2**n_bits), min_size=1, max_size=700).map(
        np.array
    )
)


@pytest.mark.parametrize("size", [1, 63, 64, 255, 256, 257, 5000])
@pytest.mark.parametrize("density", [0, 0.02, 0.5, 1])
def test_rank_and_select(size, density):
    flags = np.random.default_rng(size).random(size) < density
    bits = RankedBits(RankedBits.encode(flags))
    assert bits.rank(np.arange(size + 1)).tolist() == [0, *np.cumsum(flags)]
    for bit in (0, 1):
        positions = np.flatnonzero(flags == bit)
        assert (
            bits.select(np.arange(len(positions)), bit).tolist() == positions.tolist()
        )


@no_deadline
@given(numbers, numbers)
def test_elias_fano_finds_successors(values, targets):
    values = np.sort(values)
    sequence = EliasFano(EliasFano.encode(values))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    targets = np.concatenate([targets, values, values + 1])
    positions, is_found = sequence.successor(targets)
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert is_found.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_is_compact_on_disk_and_memory_mapped(tmp_path):
    values = np.cumsum(np.random.default_rng(0).integers(0, 2048, 100_000))
    path = str(tmp_path / "sequence")
    assert write_arrays(path, EliasFano.encode(values)) * 8 / len(values) < 13
    stored = memory_map_arrays(path)
    assert not stored["low"]["data"].flags.owndata
    assert (
        EliasFano(stored)[np.array([99_999, 5])].tolist()
        == values[[99_999, 5]].tolist()
    )


@no_deadline
@given(numbers, st.lists(st.integers(1, 17), min_size=1, max_size=3), st.data())
def test_addressable_codes_support_random_access_and_range_reads(values, widths, data):
    codes = DirectlyAddressableCodes(
        DirectlyAddressableCodes.encode(values, tuple(widths))
    )
    assert codes.at(np.arange(len(values))[::-1]).tolist() == values[::-1].tolist()
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert codes.between(start, stop).tolist() == values[start:stop].tolist()


@no_deadline
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=2))
def test_varints_round_trip(values):
    encoded = encode_varints(np.array(values), np.array([0, 1, len(values)]))
    assert decode_varints(encoded).tolist() == values
    assert decode_varints(encoded[1:]).tolist() == values[1:]
    assert (
        decode_deltas(
            encode_deltas(np.array(values), np.array([0, 1, len(values)]))
        ).tolist()
        == values
    )


@no_deadline
@given(numbers, st.sampled_from([1, -1, 2**12]))
def test_distinct_matches_numpy_unique(values, factor):
    expected = np.unique(values * factor, return_inverse=True, return_counts=True)
    assert all(map(np.array_equal, distinct(values * factor), expected))


def test_blocks_are_independent_of_batch_boundaries():
    rows = pa.record_batch({"n": [4, 4, 4, 30, 1, 9, 2]})
    for batches in ([rows], [rows[:1], rows[1:1], rows[1:5], rows[5:]]):
        actual = blocks(batches, lambda batch: batch["n"].to_numpy(), 10)
        assert [block["n"].to_pylist() for block in actual] == [
            [4, 4, 4],
            [30],
            [1, 9],
            [2],
        ]


@pytest.mark.parametrize(
    ("degrees", "tabulated"), [(1, 3.841), (6, 12.592), (11, 19.675)]
)
def test_chi_square_quantiles(degrees, tabulated):
    assert chi_square_quantile(0.95, degrees) == pytest.approx(tabulated, abs=1e-3)
