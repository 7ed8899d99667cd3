"""Column expressions and naming helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allotra.functions.names import rename_reserved_columns


class PassthroughColumns:
    """Passes input columns through an operator without name collisions.

    ``table`` is the input with temporary aliases for all columns except ``used_columns``.
    """

    def __init__(self, df: DataFrame, *used_columns: str):
        self._names = df.columns
        self._neutral = [
            name.lower() if name.lower() in used_columns else f"_carried_{index}"
            for index, name in enumerate(self._names)
        ]
        self.table = df.toDF(*self._neutral)

    def restore(self, df: DataFrame, **outputs: Column) -> DataFrame:
        """Select the input columns with their names restored, followed by ``outputs``."""
        names = rename_reserved_columns(self._names, outputs)
        return df.select(*self._neutral, *outputs.values()).toDF(*names, *outputs)


def doc_key() -> Column:
    """Build the document key as a struct, so joins and sorts work even if ``doc_id`` is null."""
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id: long, version: long>"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a nested lambda references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def optimization_barrier(value: Column) -> Column:
    """Evaluate ``value`` in its own plan node to block projection collapse and filter pushdown."""
    return F.explode(F.array(value))


def index_range(start: Column | int, stop: Column) -> Column:
    """Return an array of the integers in ``[start, stop)``, empty if ``start >= stop``."""
    start = F.lit(start)
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(
        F.array().cast("array<int>")
    )
