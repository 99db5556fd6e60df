"""SimHash fingerprints (Charikar, 2002) and multi-index Hamming search (Norouzi, Punjani and Fleet, 2012).

Implemented with built-in column expressions and a single equi-join.
"""

from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import prevent_inlining

_BLOCKS = 4
_BLOCK_BITS = 64 // _BLOCKS


def with_simhash(windows: DataFrame, max_hashes: int) -> DataFrame:
    """Replace the `hashes` array (odd length, at most `max_hashes`) with its bitwise majority, `fingerprint`.

    Full adders count all 64 bit positions in parallel, using expressions that support Spark codegen. Inputs are
    padded to 2^k - 1 values with all-zero and all-one pairs that cancel out, so the majority is the most
    significant bit of the count.
    """
    passthrough_cols = windows.drop("hashes").columns
    width = max_hashes.bit_length()
    col_names = (f"bits_{i}" for i in count())
    input_cols = {
        next(col_names): F.expr(f"coalesce(get(hashes, {i}), {-(i % 2)}L)")
        for i in range(2**width - 1)
    }
    # A generator expression starts a new codegen method. One method with both loads and adders would be too large to JIT.
    windows = windows.withColumns(input_cols).withColumn(
        "bits_0", prevent_inlining(F.col("bits_0"))
    )
    cols_by_bit = [list(input_cols), *([] for _ in range(width - 1))]
    while not cols_by_bit[-1]:
        adder_exprs = []
        for bit in reversed(range(width - 1)):
            for _ in range(len(cols_by_bit[bit]) // 3):
                a, b, c, *rest = cols_by_bit[bit]
                sum_col = next(col_names)
                carry_col = next(col_names)
                adder_exprs.append(f"{a} ^ {b} ^ {c} AS {sum_col}")
                adder_exprs.append(f"({a} & {b}) | ({c} & ({a} | {b})) AS {carry_col}")
                cols_by_bit[bit] = [*rest, sum_col]
                cols_by_bit[bit + 1].append(carry_col)
        windows = windows.selectExpr("*", *adder_exprs)
    return windows.select(
        *passthrough_cols, F.col(cols_by_bit[-1][0]).alias("fingerprint")
    )


def build_hamming_index(df: DataFrame, radius: int) -> DataFrame:
    """Index each row by `size` under every key within `radius // _BLOCKS` bits of one of its `fingerprint` blocks.

    Fingerprints within Hamming distance `radius` must be that close in at least one block, so no match is missed.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_flips in range(radius // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), num_flips)
    ]
    return (
        df.withColumn("key", _block_keys())
        .withColumn("flip", F.explode(F.lit(flip_masks)))
        .selectExpr(
            "key ^ flip AS key",
            "fingerprint AS indexed",
            *df.drop("size", "fingerprint").columns,
        )
    )


def join_within_radius(df: DataFrame, index: DataFrame, radius: int) -> DataFrame:
    """Join each row to indexed rows of the same `size` within Hamming distance `radius`, once per matching block."""
    candidates = df.withColumn("key", _block_keys()).join(index, "key")
    return candidates.where(f"bit_count(fingerprint ^ indexed) <= {radius}").drop(
        "key", "indexed"
    )


def _block_keys() -> Column:
    """Explode the fingerprint into one join key per block, encoding the window size, block index and block bits."""
    keys = (
        f"shiftleft(size * {_BLOCKS}L + {block}, {_BLOCK_BITS})"
        f" | (shiftright(fingerprint, {block * _BLOCK_BITS}) & {2**_BLOCK_BITS - 1})"
        for block in range(_BLOCKS)
    )
    return F.expr(f"explode(array({', '.join(keys)}))")
