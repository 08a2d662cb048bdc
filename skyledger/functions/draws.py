"""Deterministic pseudorandom values derived from a seed and a row key.

`rand(seed)` depends on partitioning and row order, so a retried task could produce different values.
Hashing the row key gives the same value on every run and every cluster.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger.functions import evaluate_once, quoted

DEFAULT_SEED = 42
SHUFFLE_ROUNDS = 4


@dataclass(frozen=True)
class KeyedRandom:
    """Uniform random SQL expressions for the row identified by `key`. Different salts give independent values."""

    seed: int
    key: str

    def bits(self, salt: str) -> str:
        """Generate a random 64-bit integer."""
        return f"xxhash64(bigint({self.seed:d}), {quoted(salt)}, {self.key})"

    def integer(self, salt: str, low: int, high: int) -> str:
        """Generate a random integer between `low` and `high`, inclusive."""
        return f"({low} + pmod({self.bits(salt)}, {high - low + 1}))"

    def amount(self, salt: str, low: int, high: int) -> str:
        """Generate a random decimal with scale 2 between `low` and `high`, inclusive."""
        return f"(int({self.integer(salt, low * 100, high * 100)}) * 0.01)"

    def chance(self, salt: str, probability: float) -> str:
        """Generate a boolean that is true with the given probability."""
        num_buckets = 2**53
        return f"({self.integer(salt, 0, num_buckets - 1)} < {int(probability * num_buckets)})"

    def word(self, salt: str, words: Sequence[str]) -> str:
        """Select a random element of `words`."""
        return f"array({', '.join(map(quoted, words))})[int({self.integer(salt, 0, len(words) - 1)})]"

    def code(self, salt: str, alphabet: str, length: int) -> str:
        """Generate a string of `length` characters sampled independently from `alphabet`."""
        positions = [
            self.integer(f"{salt} {index}", 1, len(alphabet)) for index in range(length)
        ]
        characters = [
            f"substr({quoted(alphabet)}, int({position}), 1)" for position in positions
        ]
        return f"concat({', '.join(characters)})"

    def shuffle(self, df: DataFrame, column: str, size: int) -> DataFrame:
        """Randomly permute the positions 1 to `size` in `column`. Rows with the same key use the same permutation.

        Avoids a sort by using a Feistel network over exactly `size` values. Positions are mapped to a square grid,
        whose last row may be incomplete, and its columns and rows are alternately rotated by random offsets.
        """
        width = math.isqrt(size) + 1
        moduli = {
            "_file": f"least({width}, {size} - _line * {width})",
            "_line": f"({size - 1} - _file) div {width} + 1",
        }
        coordinates = (
            f"({column} - 1) div {width} AS _line",
            f"({column} - 1) % {width} AS _file",
        )
        df = df.selectExpr(
            f"* EXCEPT ({column})", f"{self.bits(column)} AS _salt", *coordinates
        )
        for round_index in range(SHUFFLE_ROUNDS):
            rotated_axis, fixed_axis = (
                ("_file", "_line") if round_index % 2 else ("_line", "_file")
            )
            offset = f"shiftright(xxhash64(_salt, {round_index}, {fixed_axis}), 1)"
            df = df.withColumn(
                rotated_axis,
                expr(f"pmod({rotated_axis} + {offset}, {moduli[rotated_axis]})"),
            )
        return df.selectExpr(
            "* EXCEPT (_salt, _line, _file)",
            evaluate_once(f"1 + _line * {width} + _file", column),
        )
