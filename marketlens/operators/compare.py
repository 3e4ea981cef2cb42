"""What differs between two states of one table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OLD, NEW = 1, 2


def changed_keys(old: DataFrame, new: DataFrame, key: str, ignore: Sequence[str] = ()) -> DataFrame:
    """A row for each key whose rows differ: key, change (added, removed or changed) and changed_columns.

    Columns are compared by the set of different values that a key's rows hold, with
    null as a value; so repeated rows and their order don't matter. Rows are taken
    apart into hashed cells, which are reduced before the shuffle, so that a
    key with very many rows is never gathered.
    """
    columns = [c for c in new.columns if c != key and c not in ignore]

    def cells(table: DataFrame, side: int) -> DataFrame:
        values = [F.struct(F.lit(i).alias("column"), F.xxhash64(F.lit(i), F.col(c).isNull(), c).alias("value")) for i, c in enumerate(columns)]
        return table.select(key, F.inline(F.array(*values))).withColumn("side", F.lit(side))

    sides = cells(old, OLD).union(cells(new, NEW)).groupBy(key, "column", "value").agg(F.bit_or("side").alias("sides"))
    differing = F.sort_array(F.collect_set(F.when(F.col("sides") != OLD | NEW, F.col("column"))))
    found = sides.groupBy(key).agg(F.bit_or("sides").alias("sides"), differing.alias("differing")).filter(F.size("differing") > 0)
    names = F.array(*map(F.lit, columns))
    change = F.when(F.col("sides") == NEW, "added").when(F.col("sides") == OLD, "removed").otherwise("changed")
    listed = F.array_join(F.transform("differing", lambda i: names[i]), ", ")
    return found.select(key, change.alias("change"), F.when(change == "changed", listed).alias("changed_columns"))
