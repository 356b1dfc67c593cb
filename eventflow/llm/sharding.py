"""Dealing rows out to shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone. When a
shard is appended, only the rows that now belong to it move, a share of one
in the new number of shards; no ring table is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventflow.llm import documents

#: Rows of a shard are numbered in so many blocks, each of which fits a task's sort.
SLOT_BLOCKS = 4096


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of a key.

    A key starts in shard 0 and jumps ahead: from shard b, a uniform draw r of
    the key's own series takes it to floor((b + 1) / r), until that lies beyond
    the last shard. Every jump gains a shard at least, so ``shards`` steps do.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def step(state: Column, draw: Column) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(key, draw), 11) + 1) / F.lit(float(2**53))
        ahead = F.least(F.floor((state["next"] + 1) / unit), F.lit(shards)).cast("int")
        on = state["next"] < shards
        return F.struct(F.when(on, state["next"]).otherwise(state["shard"]).alias("shard"),
                        F.when(on, ahead).otherwise(state["next"]).alias("next"))

    start = F.struct(F.lit(0).alias("shard"), F.lit(0).alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step, lambda state: state["shard"])


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to rows.

    ``slot`` numbers the rows of a shard from 0 without gaps; ``grown_shard``
    is the shard after one more is appended. Rows with equal or null keys share
    a shard but have slots of their own. Columns of these names are replaced.
    A shard is numbered in blocks by a hash of the whole row: each block is a
    window of its own, so neither a large shard nor a repeated key gathers in
    one task, and only the few block counts are added up across blocks.
    """
    rows = rows.drop("shard", "slot", "grown_shard")
    own = list(rows.columns)
    dealt = rows.withColumns({
        "shard": jump_shard(F.col(key), shards),
        "grown_shard": jump_shard(F.col(key), shards + 1),
        "_block": F.pmod(F.xxhash64(*own), F.lit(SLOT_BLOCKS)),
    })
    sizes = dealt.groupBy("shard", "_block").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("shard", "_block").orderBy(key)
    numbered = dealt.withColumn("_at", F.row_number().over(inside) - 1)
    return (numbered.join(starts, ["shard", "_block"])
            .select(*own, "shard", (F.col("_start") + F.col("_at")).alias("slot"), "grown_shard"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt to 16 shards by id, with size and checksum for the shard manifest.

    ``size`` is the text's UTF-8 length plus 1 for a separator. A null text
    counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.read(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return assign_shards(rows, "doc_id", 16)
