"""Test data builders for small corpora. All texts are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "?!",
    "\x00 \x1c \x7f",
    "Zo\xeb\N{NO-BREAK SPACE}\N{HOUSE BUILDING} \N{LATIN CAPITAL LETTER E WITH ACUTE}",
    "x" * 3000,
]
# Names that collide with the operators' own columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "n_words",
    "Score",
    "spans",
    "position",
    "length",
    "digest",
    "rank",
    "kept",
    "count",
    "a.b`c",
)


def random_words(count: int, seed: int, vocabulary: int = 10**6) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(count: int, seed: int, vocabulary: int = 10**6) -> str:
    return " ".join(random_words(count, seed, vocabulary))


def make_text_table(texts, ids=None, key: str = "doc_id") -> pa.Table:
    ids = range(len(texts)) if ids is None else ids
    return pa.table(
        {key: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )


def documents(spark, texts, ids=None, partitions: int = 3):
    return spark.createDataFrame(make_text_table(texts, ids)).coalesce(partitions)


def make_documents_with_edge_cases(spark, texts):
    """Build a DataFrame of ``texts`` with ids 0, 1, ..., plus extra rows and columns that operators must ignore.

    Document 0 appears three times, once with null text. One row has a null id. The extra columns have colliding names.
    """
    table = make_text_table(
        [*texts, texts[0], None, texts[0]], [*range(len(texts)), 0, 0, None]
    )
    for name in COLLIDING_COLUMNS:
        table = table.append_column(name, pa.array(["other"] * len(table)))
    return spark.createDataFrame(table).coalesce(3)


def write_corpus(folder, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, Path(folder) / f"{name}.parquet")
    return str(folder)
