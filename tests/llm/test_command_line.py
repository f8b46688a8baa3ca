"""Test the command-line entry point for the corpus jobs."""

import pandas as pd

from tests.support import sample_dir
from toolscape.llm.__main__ import main


def test_writes_query_result_to_parquet(spark, tmp_path):
    main(["word_piece_counts", sample_dir("sf0.001"), str(tmp_path / "counts")])
    counts = pd.read_parquet(tmp_path / "counts")
    assert len(counts) == 200 and (counts.n_tokens >= counts.n_words).all()
