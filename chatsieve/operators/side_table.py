"""The smaller side of a join: broadcast when it has been measured as small, shuffled otherwise."""

from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    NumericType,
    StringType,
    StructType,
)

from chatsieve.operators.skew import SaltedJoin
from chatsieve.sources.workspace import checkpoint_with_metrics

BROADCAST_LIMIT_SETTING = "spark.chatsieve.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def _estimated_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's uncompressed size, including offset and padding overhead."""
    match data_type:
        case StringType() | BinaryType():
            return f"16L + coalesce(octet_length({expr}), 0)"
        case ArrayType(elementType=NumericType() as element_type):
            return f"24L + {4 if element_type == FloatType() else 8}L * coalesce(array_size({expr}), 0)"
        case ArrayType():
            item_size = _estimated_size_sql("item", data_type.elementType)
            return f"24L + coalesce(aggregate({expr}, 0L, (total, item) -> total + {item_size}), 0)"
        case StructType():
            return " + ".join(
                [
                    "16L",
                    *(
                        _estimated_size_sql(f"{expr}.{field.name}", field.dataType)
                        for field in data_type
                    ),
                ]
            )
    return "8L"


@dataclass(frozen=True)
class SideTable:
    """Checkpointed rows, flagged as `small` if they can be broadcast. `n_rows` is the row count at checkpoint time."""

    rows: DataFrame
    n_rows: int
    small: bool

    @classmethod
    def of(cls, df: DataFrame, limit: int | None = None) -> "SideTable":
        """Checkpoint and measure `df` in one pass, checking its size against `limit` bytes or the broadcast limit."""
        row_bytes = " + ".join(
            _estimated_size_sql(field.name, field.dataType) for field in df.schema
        )
        checkpointed, metrics = checkpoint_with_metrics(
            df, n_rows="count(*)", n_bytes=f"sum({row_bytes})"
        )
        limit = broadcast_limit(df.sparkSession) if limit is None else limit
        return cls(checkpointed, metrics["n_rows"], (metrics["n_bytes"] or 0) <= limit)

    def reshaped(self, df: DataFrame, *other_sources: "SideTable") -> "SideTable":
        """Wrap a DataFrame derived from this table and `other_sources`. It is `small` only if all of them are."""
        return replace(
            self, rows=df, small=all(table.small for table in (self, *other_sources))
        )

    def select(self, *columns: Column | str) -> "SideTable":
        return self.reshaped(self.rows.select(*columns))

    def where(self, condition: Column | str) -> "SideTable":
        return self.reshaped(self.rows.where(condition))

    def for_join(self) -> DataFrame:
        """Return the rows, with a broadcast hint if small. Use when the other side of the join has no hot keys."""
        return broadcast(self.rows) if self.small else self.rows

    def join_onto(self, df: DataFrame, join_key: str, how: str = "inner") -> DataFrame:
        """Join this table onto `df`, using a broadcast join if small, otherwise a shuffle join with hot keys salted."""
        if self.small:
            return df.join(self.for_join(), join_key, how)
        return SaltedJoin(df, [join_key]).join(self.rows, how)

    def to_arrow(self, *columns: str) -> pa.Table:
        """Collect the given columns into a local Arrow table, to be broadcast in another form."""
        if not self.small:
            raise ValueError("only a table that was measured as small may be collected")
        return self.rows.select(*columns).toArrow()
