"""What differs between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_diff(before: DataFrame, after: DataFrame, ignore: Sequence[str] = ("created_at", "updated_at")) -> DataFrame:
    """``id, change, columns`` for every id whose rows differ: added, removed, or changed in the columns named.

    Values compare exactly, and null equals null. Columns in ``ignore`` are not compared.
    """
    names = sorted(c for c in before.columns if c not in ("id", *ignore))
    old, new = (df.select("id", F.struct(*names).alias(side)) for df, side in ((before, "_old"), (after, "_new")))
    differing = F.filter(
        F.array(*(F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in names)), lambda c: c.isNotNull())
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    rows = old.join(new, "id", "full").select("id", change.alias("change"), differing.alias("columns")).where("size(columns) > 0 OR change != 'changed'")
    return rows.withColumn("columns", F.when(F.col("change") == "changed", F.col("columns")).otherwise(F.array().cast("array<string>")))
