"""Helpers for building small corpora, and edge-case texts for all operators."""

import random
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c ",
    "word",
    "word",
    "  two  spaces   and a tail  ",
    "ÉCOLE İstanbul STRASSE ß \N{KELVIN SIGN}",
    "no\xa0break\x85next\x1cfile \N{LINE SEPARATOR} line",
    "日本語のテキスト 😀👍🏽 \x00 \N{REPLACEMENT CHARACTER}",
    "a\nb\na\n\n\n a\na\r\n",
]


def generate_text(num_words: int, seed: int = 0) -> str:
    """Generate sentences of synthetic words mixed with a few frequent stop words."""
    rng = random.Random(seed)
    syllables = "an ble con der en fi gra hal ing ko lu ment no or pre qui ra st tion ver".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(syllables, k=rng.randint(1, 4)))

    separators = [" "] * 20 + [", ", ". ", ".\n"]
    return "".join(
        generate_word() + rng.choice(separators) for _ in range(num_words)
    ).strip()


def table(spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents, using each text's index as its ``doc_id``."""
    return table(spark, enumerate(texts), "doc_id bigint, text string")


def collect_ordered(df: DataFrame, column: str, sort_key: str = "doc_id") -> list[Any]:
    """Collect the values of ``column``, ordered by ``sort_key``."""
    return df.select(sort_key, column).toArrow().sort_by(sort_key)[column].to_pylist()


def read_sample_rows(tables_dir: str, table_name: str) -> list[dict[str, Any]]:
    """Read the rows of a sample table, sorted by its first column."""
    sample_table = pq.read_table(f"{tables_dir}/{table_name}.parquet")
    return sample_table.sort_by(sample_table.column_names[0]).to_pylist()
