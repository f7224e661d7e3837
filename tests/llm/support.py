"""Synthetic texts and helpers for the corpus operator tests."""

import random
from collections.abc import Hashable, Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barloom.llm.tables import SCHEMAS
from barloom.sources.tables import table_path

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa qué ri so tü va we xi yo zu".split()

# Synthetic texts that tend to break tokenizers and splitters.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n",
    "x",
    "  two  spaces  around  ",
    "tabs\tand\r\nline\x0bends\x0c\n\n\nand more \n mixed\n\n",
    "no break   and   em 　space\u0085 next   line",
    "naïve 漢字テスト 🙂👍🏽 é \U0010ffff \x00\x01 �",
    "▁mark ▁ in▁text <s> </s> <unk> <0x41>",
    "a <|endoftext|> b\n\n<|endoftext|>c<|endoftext|>",
    "it's we're 'tis 1234567890 3.14, -- ... ?!",
    " " * 37 + "indented" + " " * 18,
)


def make_text(seed: int, n_words: int = 120) -> str:
    """Generate clean text from random pseudo-words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    """Return ``text`` with the words at ``positions`` replaced."""
    return " ".join(
        f"{word}{i}" if i in positions else original
        for i, original in enumerate(text.split(" "))
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a small JVM-backed DataFrame, so that reading it does not start a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
    )


def add_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add a string column to ``df`` for each of the space-separated ``names``."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names.split()))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in sorted order, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def run_duckdb_query(query: str, **tables: DataFrame) -> pa.Table:
    """Run ``query`` against the given tables in DuckDB and return the result."""
    with duckdb.connect() as conn:
        for name, df in tables.items():
            conn.register(name, df.toArrow())
        return conn.sql(query).to_arrow_table()


def write_corpus_tables(
    spark: SparkSession, output_dir: object, **tables: Iterable[tuple]
) -> str:
    """Write the rows of each corpus table as Parquet and return the output directory."""
    for name, rows in tables.items():
        spark.createDataFrame(list(rows), SCHEMAS[name]).coalesce(2).write.parquet(
            table_path(output_dir, name)
        )
    return str(output_dir)


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, merging labels one edge at a time."""
    labels = {node: node for node in nodes}
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
