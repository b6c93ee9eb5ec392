"""Previewing delimited extracts before a full read.

Extracts arrive with misleading names (a tab-separated file called
``.csv``). Reading the header line and a few rows settles the separator
before the full, schema-declared read; only the header line and the
preview rows are ever fetched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Separators tried in this order when guessing; the first with the most
# fields in the header line wins.
CANDIDATE_SEPARATORS = ("\t", ",", ";", "|")


def guess_separator(spark: SparkSession, path: str,
                    candidates: Sequence[str] = CANDIDATE_SEPARATORS) -> str:
    """The candidate that splits the header line into the most fields.

    Only the first line of the extract reaches the driver. A header with
    none of the candidates is a single column, and the first candidate is
    returned.
    """
    first = spark.read.text(path).limit(1).collect()
    header = first[0][0] if first else ""
    counts = [(header.count(sep), -i, sep) for i, sep in enumerate(candidates)]
    best = max(counts)
    return best[2] if best[0] > 0 else candidates[0]


def preview(spark: SparkSession, path: str, sep: str | None = None, n: int = 10,
            schema: T.StructType | None = None) -> DataFrame:
    """The first ``n`` rows of a delimited extract with a header, all as text
    unless a schema is given; the separator is guessed when not given."""
    sep = guess_separator(spark, path) if sep is None else sep
    reader = spark.read.option("header", True).option("sep", sep)
    reader = reader.schema(schema) if schema is not None else reader
    return reader.csv(path).limit(n)
