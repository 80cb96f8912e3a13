"""Column expressions that partition a large group into blocks, so that each task processes only two of them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def block_count(group_size: Column, block_size: int) -> Column:
    """Return the number of blocks needed for a group of the given size."""
    return F.ceil(group_size / block_size).cast("int")


def assign_block(key: Column | str, num_blocks: Column | int) -> Column:
    """Assign a row to a block by hashing its key, so the assignment is deterministic across task retries."""
    return F.pmod(F.xxhash64(key), F.lit(num_blocks)).cast("int")


def explode_blocks(num_blocks: Column | int) -> Column:
    """Generate one row per block index, replicating the input row for each block on the other side."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks) - 1))
