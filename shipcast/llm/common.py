"""Helpers shared by the corpus operators: stored steps, words, whole-row passing."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipcast.session import run_folder

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Characters that ``lower`` may change although they are not A to Z.
OTHER_UPPER = r"[\p{IsUppercase}\p{Lt}&&[^A-Z]]"


def stored(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` as Parquet in the folder all executors share and read it back.

    This cuts the lineage: a lost executor costs only the tasks it was running,
    and values that depend on the partition layout are fixed from here on.
    """
    spark = df.sparkSession
    folder = run_folder(spark, step)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z lower-cased and every other character unchanged.

    ``lower`` is several times faster than ``translate`` and gives the same where
    the text holds no other upper-case letter.
    """
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .when(~text.rlike(OTHER_UPPER), F.lower(text))
            .otherwise(F.translate(text, UPPER, UPPER.lower())))


def words_of(text: bytes | str | None) -> list[bytes]:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    if isinstance(text, str):
        text = text.encode()
    return text.split() if text else []


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (the finaliser of splitmix64)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))
