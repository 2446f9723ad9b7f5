"""Tell the few rows that need a comparison with others from the many that don't.

Most exported rows have an ID of their own and a known patient. Only narrow keys are
shuffled to find the exceptions. These become a filter of bounded size that every task
gets, so whole rows are shuffled only where it says that they may be an exception. The
filter never misses one; the few other rows that it takes for one are compared in vain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a key's hash that exceptions are counted by.
CODE_BITS = 40
#: The filter has two to this power bits (8 MB) at most; more exceptions let more rows through.
FILTER_BITS = 26


def _code(key: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - CODE_BITS)


def _bit(code: Column) -> Column:
    return F.shiftrightunsigned(code, CODE_BITS - FILTER_BITS)


def key_codes(rows: DataFrame, key: Column) -> DataFrame:
    """The codes of the keys that ``rows`` have."""
    return rows.select(_code(key).alias("_code"))


def repeated_keys(rows: DataFrame, key: Column) -> DataFrame:
    """The codes of all keys, NULL included, that more than one row has."""
    return rows.groupBy(_code(key).alias("_code")).count().filter("count > 1").select("_code")


def missing_keys(rows: DataFrame, key: Column, parent: DataFrame, parent_key: str) -> DataFrame:
    """The codes of all keys that no row of ``parent`` has, NULL included."""
    known = parent.select(F.col(parent_key).alias("_key"))
    return key_codes(rows.select(key.alias("_key")).distinct().join(known, "_key", "left_anti"), F.col("_key"))


def split_rows(rows: DataFrame, *exceptions: tuple[Column, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those that may have one of the exceptional keys, and those that surely have none.

    Each of ``exceptions`` is a key of ``rows`` with the codes to look for. Both parts
    read ``rows`` again, so these should be cheap to read.
    """
    marked, found = rows, F.lit(False)
    for i, (key, codes) in enumerate(exceptions):
        bit = codes.select(_bit(F.col("_code")).alias("_bit"))
        words = bit.groupBy(F.shiftright("_bit", 6).alias(f"_word_{i}")).agg(F.expr("bit_or(shiftleft(1L, cast(_bit & 63 as int)))").alias(f"_bits_{i}"))
        own = _bit(_code(key))
        marked = marked.join(F.broadcast(words), F.shiftright(own, 6) == F.col(f"_word_{i}"), "left")
        found = found | (F.coalesce(F.getbit(f"_bits_{i}", own.bitwiseAND(F.lit(63)).cast("int")), F.lit(0)) == 1)
    return marked.filter(found).select(rows.columns), marked.filter(~found).select(rows.columns)
