"""Helpers that build small DataFrames and texts for the corpus tests. All data is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()


def table(spark: SparkSession, schema: str, rows: Iterable[tuple] = ()) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, and one that needs quoting."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "salt", "a.b")})


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
