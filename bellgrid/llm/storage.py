"""Written intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellgrid.session import new_output_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and return it as read back.

    A lost executor then re-reads the table instead of repeating the work behind it, and the planner
    sees the table's real size.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


# Bytes of text whose word hashes one task can sort with ease.
GROUP_BYTES = 32 << 20


def groups_for(docs: DataFrame) -> int:
    """Into how many groups to deal what is derived from the texts, so that a group stays small at any size of the table.

    There are at least two for each shuffle partition, which keeps all tasks busy.
    """
    held = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-held // GROUP_BYTES))
