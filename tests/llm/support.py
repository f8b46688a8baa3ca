"""Small test corpora and helpers. All texts, names, numbers and credentials in this directory are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import plan, sample_dir
from toolscape.sources.tables import create_small_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
_SYLLABLES = "ba be co da el fi go hu ka li mo ne or pa ri su te un vo za".split()


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate deterministic text from random pseudo-words, with three sentences per line."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        words.append(word.capitalize() if i % 10 == 0 else word)
        words.append(".\n" if i % 30 == 29 else ". " if i % 10 == 9 else " ")
    return "".join(words).strip()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "two Words"),
    (6, "İß É nbsp \x00 😀 日本語 ▁marker  double  spaces \n"),
    (7, generate_text(7)),
    (7, generate_text(7)),
    (7, generate_text(8)),
    (None, generate_text(9)),
    (None, generate_text(7)),
    (-(2**63), generate_text(10, 40_000)),
    (2**63 - 1, "x" * 20_000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return create_small_table(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns, each set to the literal ``mine``."""
    return df.withColumns(
        {name: lit("mine") for name in (*names, "row", "document", "_salt", "a.b", "_")}
    )


def read_sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{sample_dir(scale)}/{table}.parquet").to_pylist()


def uses_python_udf(df: DataFrame) -> bool:
    return any(keyword in plan(df) for keyword in ("Python", "Pandas", "InArrow"))
