"""Tiling for pairwise comparison of two row sets within arbitrarily large groups, keeping task size bounded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_blocks(total: Column, block_size: int) -> Column:
    """Return the number of blocks needed to hold ``total``, with a minimum of one."""
    return F.greatest(F.ceil(total / block_size), F.lit(1)).cast("int")


def replicate_to_tiles(
    df: DataFrame, group_col: str, key_col: str, on_left: Column, on_right: Column
) -> DataFrame:
    """Replicate rows so that every left/right pair within a group appears in exactly one ``tile``.

    A group's left and right rows are hash-partitioned by ``key_col`` into the number of blocks given by the
    ``left_blocks`` and ``right_blocks`` columns. A tile pairs one left block with one right block. A row may be on both
    sides; ``is_left`` and ``is_right`` give its role in each tile. Rows in a single-tile group are not duplicated.
    """
    left_block = F.when(on_left, F.pmod(F.hash(key_col, F.lit("left")), "left_blocks"))
    right_block = F.when(
        on_right, F.pmod(F.hash(key_col, F.lit("right")), "right_blocks")
    )

    def build_tiles(condition: Column, count_col: str, to_tile) -> Column:
        return F.when(
            condition, F.transform(F.sequence(F.lit(0), F.col(count_col) - 1), to_tile)
        ).otherwise(F.array())

    def make_tile(left: Column, right: Column) -> Column:
        return F.struct(left.alias("left_block"), right.alias("right_block"))

    left_tiles = build_tiles(
        on_left, "right_blocks", lambda block: make_tile(left_block, block)
    )
    right_tiles = build_tiles(
        on_right, "left_blocks", lambda block: make_tile(block, right_block)
    )
    right_only_tiles = F.filter(
        right_tiles, lambda tile: ~tile["left_block"].eqNullSafe(left_block)
    )
    return df.select("*", F.inline(F.concat(left_tiles, right_only_tiles))).withColumns(
        {
            "tile": F.xxhash64(group_col, "left_block", "right_block"),
            "is_left": left_block.eqNullSafe(F.col("left_block")),
            "is_right": right_block.eqNullSafe(F.col("right_block")),
        }
    )
