"""Counters that are summed over tasks."""

import numpy as np
import pyarrow as pa
import pytest

from toolscape.llm.tasks import sum_counts

SIZE = 9001
AMOUNTS = {0: 1, 5000: 2**31, SIZE - 1: 2**60 + 1}


@pytest.mark.parametrize("n_rows", [0, 1, 5])
def test_counts_of_any_size_are_summed_exactly(either, n_rows):
    per_row = np.zeros(SIZE, np.int64)
    per_row[list(AMOUNTS)] = list(AMOUNTS.values())

    def add(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        counts += len(batch) * per_row

    assert np.array_equal(
        sum_counts(either.range(n_rows, numPartitions=3), SIZE, add), n_rows * per_row
    )
