"""Test the five pipeline stages, individually and end to end, on a synthetic corpus with a case for each stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, generate_text
from toolscape.llm.sentence_pieces import decode
from toolscape.llm.vocabulary import read_piece_model
from toolscape.sources.scratch import materialize

CLEAN = [(doc_id, generate_text(doc_id)) for doc_id in range(100, 170)]
TOXIC = [
    (doc_id, generate_text(doc_id).replace(".", " Grobnix."))
    for doc_id in range(200, 230)
]
DUPLICATES = [(300, generate_text(100)), (301, generate_text(101).upper())]
CONTAMINATED = [(400, f"{generate_text(400)} {generate_text(999, 20)}")]
WITH_PII = [(500, f"{generate_text(500)} jo@mail.example")]
EXTRA_COLUMNS = [
    "score",
    "fingerprint",
    "document",
    "row",
    "spans",
    "seed",
    "piece_ids",
]
TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}


def write_corpus(output_dir, rows: list[tuple]) -> str:
    schema = pa.schema(TYPES | dict.fromkeys(EXTRA_COLUMNS, pa.string()))
    docs = [
        {"doc_id": doc_id, "text": text} | dict.fromkeys(EXTRA_COLUMNS, "mine")
        for doc_id, text in rows
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id >= 200)}
        for doc_id, _ in CLEAN[5:] + TOXIC[5:]
    ]
    labels += [{"doc_id": None, "toxic": 1}, {"doc_id": 7, "toxic": None}, labels[0]]
    pq.write_table(pa.Table.from_pylist(docs, schema), output_dir / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), output_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1, None], "text": [generate_text(999, 20), None]}),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    rows = CLEAN + TOXIC + DUPLICATES + CONTAMINATED + WITH_PII + EDGE_CASE_ROWS
    corpus_dir = write_corpus(tmp_path, rows)
    docs, before, affected_ids = (
        spark.read.parquet(f"{corpus_dir}/documents.parquet"),
        Counter(rows),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == [*TYPES, *EXTRA_COLUMNS] and docs.select(
            EXTRA_COLUMNS
        ).distinct().collect() == [("mine",) * 7]
        docs = materialize(stage(spark, docs, corpus_dir))
        after = Counter(map(tuple, docs.select("doc_id", "text").collect()))
        affected_ids.append(
            Counter(doc_id for doc_id, _ in (before - after).elements())
        )
        before = after
    assert affected_ids == [
        Counter(range(200, 230)),
        Counter([300, 301, 2, 3, 7, None]),
        {400: 1},
        {500: 1},
        {},
    ]
    decoded = decode(docs, read_piece_model()).collect()
    assert all(
        row.decoded == (row.text or "") and (row.n_chars or 0) == len(row.decoded)
        for row in decoded
    )
    assert (500, f"{generate_text(500)} [EMAIL]") in before


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, None), (2, None)], [(1, [])])]
)
def test_handles_empty_or_all_null_corpus(spark, tmp_path, rows, expected):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, rows))
        .select("doc_id", "piece_ids")
        .collect()
        == expected
    )
