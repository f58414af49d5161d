"""Small synthetic tables for the corpus tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "12345 !!! 678",
    "no break space\x1cand\x85more",
    "ÉCOLE İstanbul ΟΔΟΣ 東京 😀 é ́x",
    "nul\x00byte",
    "x" * 70_000,
    "many short words " * 25_000,
]


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, StructType.fromDDL(schema)).repartition(3)


def make_documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame from texts, with IDs from 0 and nulls in the other columns."""
    return make_df(spark, enumerate(texts), DOCUMENTS_SCHEMA)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own, plus one that needs quoting."""
    return df.withColumns(
        {name: F.lit("clash") for name in (*names, "_salt", "odd.name")}
    )


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ko ti mu re sa lin dor"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=3)) for _ in range(num_words)
    )
