"""Tests that coalescing Arrow batches changes batch sizes but preserves the rows."""

import pyarrow as pa

from allotra.llm.batches import coalesce_batches


def test_coalesces_small_batches_in_order_up_to_size_limit():
    full_batch = pa.record_batch({"number": pa.array(range(40), pa.int64())})
    batches = [
        full_batch[start:stop]
        for start, stop in ((0, 4), (4, 10), (10, 13), (13, 38), (38, 40))
    ]
    coalesced = list(coalesce_batches(batches, 80))

    assert [len(batch) for batch in coalesced] == [10, 3, 25, 2]
    assert pa.concat_batches(coalesced) == full_batch
    assert list(coalesce_batches([], 80)) == []
