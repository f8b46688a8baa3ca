from tests.support import sorted_rows, write_files
from tests.traffic import random_text, traffic
from toolscape.sources.csv import read_csv


def test_multiline_records_are_reassembled_with_minimal_shuffle(spark, tmp_path):
    notes = [f"{random_text(n, 30)}\n\n{random_text(n, 31)}" for n in range(8000)]
    input_dir = write_files(
        tmp_path / "in",
        {"in.csv": ["n,note", *(f'{n},"{note}"' for n, note in enumerate(notes))]},
    )
    with traffic(spark, tmp_path) as metrics:
        rows = sorted_rows(read_csv(spark, input_dir, {"n": "bigint"}))
    assert rows == [(3 * n + 2, n, note) for n, note in enumerate(notes)]
    assert 0 < metrics["shuffled"] < sum(map(len, notes)) / 10
