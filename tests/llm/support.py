"""Test helpers for building small synthetic corpora and inspecting query plans."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridetally.llm.columns import WORD_PATTERN

TEXT_SCHEMA = "doc_id long, text string"


def table(
    spark, rows: list[tuple], schema: str = TEXT_SCHEMA, partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from tuples with the given schema and number of partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with an operator's column names, plus a dotted name."""
    return df.withColumns({name: lit("mine") for name in (*names, "count", "a.b")})


def random_text(seed: int, n_words: int) -> str:
    """Generate random alphabetic words that rarely repeat within a text or across seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoé", k=6)) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def physical_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def assert_no_python_udfs_or_cross_joins(df: DataFrame, capsys) -> None:
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", physical_plan(df, capsys)
    )
