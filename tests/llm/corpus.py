"""Builders for small test corpora. All text is synthetic."""

import os
import random
import re
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "box digest handle size score rate copies copy keep_id group_size kept spans length place label words vector a.b"
).split()

_SYLLABLES = (
    "an ber con di el for gan hu is jo ka lem mo nu or pra que ri sto tum ul ve".split()
)


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate sentences of random pseudo-words, different for each seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    for position in range(0, n_words, 12):
        words[position] = words[position].capitalize()
        words[position - 1] += "."
        words[position - rng.randint(2, 9) % n_words] += ","
    return " ".join(words)


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the words at ``positions`` with placeholders prefixed by ``mark``."""
    return " ".join(
        f"{mark}{position}" if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in each column; empty, blank, non-ASCII and long texts; and duplicate rows and ids."""
    return [
        (900, None, "a"),
        (901, "", "a"),
        (902, " \t\r\n\x0b\x0c ", None),
        (903, "Ünïcödé 😀 текст 文字\xa0mit Lücken\x00\x1f é", "é"),
        (904, generate_text(904, 30_000), "b"),
        (905, "z" * 50_000, "b"),
        (906, generate_text(906), "a"),
        (906, generate_text(906), "a"),
        (907, generate_text(907), "b"),
        (907, generate_text(908), "b"),
        (None, generate_text(909), "a"),
        (-(2**62) - 1, "one", "B"),
    ]


def make_documents_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text) or (doc_id, text, source) tuples."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    return with_conflicting_columns(
        spark.createDataFrame(make_documents_table(rows)).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def assert_unchanged_columns(result_df: DataFrame, docs_df: DataFrame) -> None:
    assert result_df.dtypes == docs_df.dtypes
    assert result_df.drop(*DOCUMENTS_SCHEMA.names).distinct().collect() == [
        ("mine",) * len(CONFLICTING_COLUMNS)
    ]


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet")
        .select(columns)
        .to_pylist()
    ]


def query_documents(sql: str, table: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        return conn.register("documents", table).sql(sql).to_arrow_table()


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


@cache
def plain_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    encodings = plain_tokenizer(name).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]
