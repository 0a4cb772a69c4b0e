"""Test that binary packing and unpacking preserve array values under arbitrary splitting and rechunking."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from beatwatch.llm.batches import lengths_to_offsets, pack_binary, unpack_binary

RECORD = np.dtype([("key", "<i8"), ("weight", "<u4")])

records = st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 2**32 - 1))


@settings(deadline=None, database=None)
@given(st.lists(st.lists(records, max_size=4), max_size=8))
def test_pack_binary_serializes_each_group_to_one_blob(groups):
    values = np.array([record for group in groups for record in group], RECORD)

    blobs = pack_binary(
        values, lengths_to_offsets(np.array([len(group) for group in groups], np.int64))
    )

    assert blobs.to_pylist() == [np.array(group, RECORD).tobytes() for group in groups]


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.lists(records, max_size=4), max_size=8),
    st.integers(0, 8),
    st.sampled_from([pa.binary(), pa.large_binary()]),
)
def test_unpack_binary_skips_nulls_and_respects_slices(
    groups, split_index, binary_type
):
    blobs = pa.array(
        [
            None if group is None else np.array(group, RECORD).tobytes()
            for group in groups
        ],
        binary_type,
    )

    values = unpack_binary(
        pa.chunked_array([blobs[split_index:], blobs[:split_index]]), RECORD
    )

    assert values.tolist() == [
        record
        for group in groups[split_index:] + groups[:split_index]
        for record in group or ()
    ]
