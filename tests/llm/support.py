"""Synthetic documents and shared helpers for the corpus operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.statements import load_sql_statements

SQL_STATEMENTS = load_sql_statements("llm")
TEXT_SCHEMA = "doc_id long, text string"
TEXT_SOURCE_SCHEMA = f"{TEXT_SCHEMA}, source string"

# Edge cases: null and empty text, whitespace variants, non-Latin scripts and control characters.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "a b c a b c",
    "ÄÖÜ İ straße ΣΊΣΥΦΟΣ 漢字かな 🙂👍🏽",
    "no break line\x85next\x1cfile\x00nul",
    "it's we'll I'M  two  spaces \n\n\n 12,345.6 <|endoftext|> ",
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "north": "ka ki ku tsa sko rik vul nyt brak pol".split(),
    "south": "la le lio mé ná são que dor ña fi".split(),
    "east": "жа зи ко ну ры шё ля вэ да пу".split(),
}


def generate_text(seed: int, num_words: int = 120, language: str = "north") -> str:
    """Generate synthetic text with very few repeated phrases."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(word + ("." if rng.random() < 0.1 else "") for word in random_words)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns for testing name collisions, each with its own name as its value.

    Adds the given ``names``, several internal column names and a name containing a dot.
    """
    extra_columns = (*names, "_record", "_salt", "_key", "_part", "odd.name")
    return df.withColumns({name: F.lit(name) for name in extra_columns})


def column_values_preserved(df: DataFrame) -> bool:
    names = ("_record", "_salt", "_key", "_part", "odd.name")
    return all(row[name] == name for row in df.collect() for name in names)


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    rows = df.select("doc_id", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def run_reference_sql(input_dir: Path, query_name: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.read_parquet(
                str(input_dir / f"{table_name}.parquet")
            ).create_view(table_name)
        return connection.sql(SQL_STATEMENTS[query_name]).fetchall()
