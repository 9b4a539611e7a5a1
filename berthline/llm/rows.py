"""Documents as (id, text, rest), so that extra columns never clash with an operator's own, and saved steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthline.session import fresh_dir

#: Stands for a missing id, so that joins on ids keep such rows without a null filter.
NO_ID = -(2**63)


def packed(docs: DataFrame) -> DataFrame:
    """A never-null ``id``, the ``text``, and all other columns in one struct ``rest``."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text", F.struct(*rest).alias("rest"))


def unpacked(rows: DataFrame, columns: list[str], *more: str) -> DataFrame:
    """The original ``columns`` in their order, then the columns ``more``, which replace any of their names."""
    return rows.select(*(F.col("text") if c == "text" else F.col(f"rest.`{c}`") for c in columns if c not in more), *more)


def saved(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once to the shared folder and read back, for steps that several later ones use."""
    folder = fresh_dir(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def one_text_each(rows: DataFrame) -> DataFrame:
    """``packed`` rows in which an id that stands for different texts counts as missing, since it can't name a place in one."""
    text = F.xxhash64("text")
    texts = rows.where(F.col("id") != NO_ID).groupBy("id").agg(F.min(text).alias("low"), F.max(text).alias("high"))
    mixed = saved(texts.where("low != high").select("id", F.lit(True).alias("mixed")), "mixed-ids")
    if mixed.isEmpty():
        return rows
    return rows.join(mixed, "id", "left").select(F.when(F.col("mixed"), NO_ID).otherwise(F.col("id")).alias("id"), "text", "rest")
