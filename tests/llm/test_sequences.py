"""Property-based and unit tests for the NumPy helpers."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import min_component_ids
from tillhouse.llm.sequences import difference_cover, hash_ngrams, sliding_argmin
from tillhouse.llm.suffix_array import SuffixSorter
from tillhouse.llm.tasks import rebatch_by_group
from tillhouse.llm.tiles import find_component_roots

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@pytest.mark.parametrize("period", [*range(1, 20), 31, 64, 257])
def test_difference_cover_generates_all_differences(period):
    residues = np.flatnonzero(difference_cover(period))
    assert set(np.subtract.outer(residues, residues).ravel() % period) == set(
        range(period)
    )
    assert len(residues) <= (2 * period) ** 0.5 + 1


@hypothesis_settings
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 12))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(values, length):
    ngrams = [tuple(values[i : i + length]) for i in range(len(values) - length + 1)]
    hashes = hash_ngrams(np.array(values, np.uint64), length).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 12))
def test_sliding_argmin_returns_first_minimum_per_window(values, width):
    expected = [
        values.index(min(values[i : i + width]), i)
        for i in range(len(values) - width + 1)
    ]
    assert (
        sliding_argmin(np.array(values, np.uint64) << np.uint64(32), width).tolist()
        == expected
    )


@hypothesis_settings
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"a" * 70, b"ab" * 45, b"\0" * 130]),
        min_size=1,
        max_size=25,
    ),
    st.sampled_from([1, 5, 64, 65, 200, 400]),
)
def test_concatenated_buckets_form_suffix_array(parts, depth):
    data = b"".join(parts)
    sorter = SuffixSorter(data, depth)
    starts = np.arange(max(len(data) - depth + 1, 0))
    buckets = list(sorter.buckets(starts, 50))
    suffix_array = [start for bucket in buckets for start in bucket.tolist()]
    prefixes = [data[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == starts.tolist()
    assert prefixes == sorted(prefixes)
    assert sum(len(sorter.equal_neighbours(bucket)) for bucket in buckets) == len(
        prefixes
    ) - len(set(prefixes))


def test_buckets_stay_near_target_size_for_random_data():
    data = np.random.default_rng(0).bytes(50_000)
    sizes = [
        len(bucket)
        for bucket in SuffixSorter(data, 400).buckets(np.arange(49_000), 2048)
    ]
    assert len(sizes) > 20 and max(sizes) < 2 * 2048


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_connected_components_match_reference(edges):
    left, right = np.array(edges, np.int32).reshape(-1, 2).T
    assert find_component_roots(left, right, 20).tolist() == min_component_ids(
        range(20), edges
    )


def test_rebatching_does_not_split_groups():
    batches = [
        pa.record_batch({"key": keys})
        for keys in ([1, 1, 2, 2, 2], [2, 2], [2, 3, 4, 4])
    ]
    actual = [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key", 2)]
    assert actual == [[1, 1], [2] * 6, [3], [4, 4]]
