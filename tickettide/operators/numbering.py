"""Dense 1..n numbering in a total order without a single-partition window.

Rows are range-partitioned and sorted by the order; a row's number is its place inside its
partition plus the sizes of the partitions before it.  Range partitions follow the rows, not
any key of theirs, so they stay even when all rows share a prefix, a label or a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickettide.session import ensure_checkpoint_dir

# Copies of one row are expanded in pieces of at most this many rows per task.
EXPAND_CHUNK = 1 << 16


def number_in_order(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row when sorted by ``order``.

    ``order`` must be a total order (ties broken).  The sorted rows are checkpointed, since
    their places must not change between counting and numbering.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # The id holds the partition in its upper bits and the place within it in the lower 33.
    placed = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_place", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_place", 33)
    # One row per partition.
    offsets = (placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_cnt"))
               .select("_part", F.coalesce(F.sum("_cnt").over(
                   Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset")))
    inside = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn(name, F.col("_offset") + inside + 1)
            .drop("_place", "_part", "_offset"))


def expand_counted(df: DataFrame, count: str, start: str, name: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Expand rows carrying ``count`` copies into that many rows numbered start..start+count-1.

    A row with a huge count is first split into chunks that are spread over tasks, so a
    group of copies holding a large share of the table is not written by one task.
    """
    pieces = (df.withColumn("_piece", F.explode(F.sequence(
        F.lit(0), F.floor((F.col(count) - 1) / chunk).cast("long"))))
        .repartition("_piece", start))
    first = F.col(start) + F.col("_piece") * chunk
    last = F.least(F.col(start) + F.col(count) - 1, first + chunk - 1)
    return (pieces.withColumn(name, F.explode(F.sequence(first, last)))
            .drop("_piece"))


def shuffle_and_number(df: DataFrame, seed: int, id_col: str = "id", prefix: str = "S",
                       width: int = 6, hex_digits: int = 4) -> DataFrame:
    """Seeded shuffle, then ids prefix + number padded to ``width`` digits, dense from 1.

    The order is the SHA-256 of the seed and all other columns, so the result depends only
    on the seed and the multiset of rows.  Exact copies are counted once and expanded
    afterwards, so a row repeated many times never sits in a single window partition.
    """
    cols = [c for c in df.columns if c != id_col]
    content = F.to_json(F.struct(*[F.col(c) for c in cols]))
    distinct = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
                .withColumn("_key", F.sha2(F.concat(F.lit(f"{seed}|"), content), 256)))
    bucket = F.conv(F.substring("_key", 1, hex_digits), 16, 10).cast("long")
    keyed = distinct.withColumn("_bucket", bucket)
    counts = keyed.groupBy("_bucket").agg(F.sum("_copies").alias("_cnt"))
    offsets = counts.select(
        "_bucket",
        F.sum("_cnt").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"))
    w = Window.partitionBy("_bucket").orderBy("_key", *cols).rowsBetween(Window.unboundedPreceding, -1)
    started = (keyed.join(F.broadcast(offsets), "_bucket")
               .withColumn("_start", F.coalesce(F.col("_offset"), F.lit(0))
                           + F.coalesce(F.sum("_copies").over(w), F.lit(0)) + 1))
    numbered = expand_counted(started, "_copies", "_start", "_n")
    digits = F.format_string(f"%0{width}d", F.col("_n"))
    return numbered.select(F.concat(F.lit(prefix), digits).alias(id_col), *cols)
