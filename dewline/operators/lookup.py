"""Join a large, skewed table to a lookup table, choosing the join strategy by measured size."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructType

from dewline.session import BROADCAST_BYTES
from dewline.sources.files import materialize

NUM_SALTS = 32

_BYTES_PER_FIELD = 16


@dataclass(frozen=True)
class Lookup:
    """The smaller side of an equi-join, with an upper bound on its size."""

    rows: DataFrame
    keys: tuple[str, ...]
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> Self:
        """Create a lookup by materializing ``df`` and estimating its size."""
        return cls.of_stored(materialize(df), *keys)

    @classmethod
    def of_stored(cls, df: DataFrame, *keys: str) -> Self:
        """Create a lookup from a DataFrame that is cheap to rescan, estimating its size."""
        return cls(df, keys, df.agg(estimate_total_bytes(df)).first()[0])

    def part(self, df: DataFrame, *keys: str) -> Self:
        """Create a lookup that reuses this size bound; ``df`` must be no larger than this lookup."""
        return replace(self, rows=df, keys=keys)

    @property
    def is_empty(self) -> bool:
        """Whether the measured DataFrame had no rows."""
        return self.size_bytes == 0

    @property
    def fits(self) -> bool:
        """Whether the lookup is within the broadcast threshold."""
        return self.size_bytes <= BROADCAST_BYTES.of(self.rows.sparkSession)

    def join(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Join ``facts`` (the left side) to this lookup on its join keys.

        Within the broadcast threshold, a broadcast join avoids shuffling the facts. Above it, each
        key is salted across ``NUM_SALTS`` tasks, and adaptive query execution splits any that are
        still skewed. The salt is derived from the input partition id, so a retried task sends its
        rows to the same shuffle partitions.
        """
        if self.fits:
            return facts.join(broadcast(self.rows), list(self.keys), how)
        salted_lookup = self.rows.withColumn(
            "_salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
        )
        salted_facts = facts.withColumn("_salt", spark_partition_id() % NUM_SALTS)
        return salted_facts.join(
            salted_lookup.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate estimating the memory used by string, fixed-width and struct columns."""
    return zeroifnull(F.sum(_estimate_row_bytes(df.schema)))


def _estimate_row_bytes(schema: StructType, prefix: str = "") -> Column:
    size_bytes = lit(_BYTES_PER_FIELD * len(schema))
    for field in schema:
        field_path = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StringType):
            size_bytes += zeroifnull(octet_length(field_path))
        elif isinstance(field.dataType, StructType):
            size_bytes += _estimate_row_bytes(field.dataType, f"{field_path}.")
    return size_bytes
