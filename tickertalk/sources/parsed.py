"""Common result type for parsers."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertalk.functions import ColumnOrName
from tickertalk.workspace import materialize


@dataclass(frozen=True)
class ParseResult:
    """Input `rows` split into valid and rejected rows by a rejection `reason`, which is null for valid rows."""

    rows: DataFrame
    reason: Column
    typed: Sequence[ColumnOrName]
    raw: Sequence[str]

    @property
    def good(self) -> DataFrame:
        """The `typed` columns of the valid rows."""
        return self.rows.filter(self.reason.isNull()).select(*self.typed)

    @property
    def rejected(self) -> DataFrame:
        """The `raw` columns of the rejected rows, with the rejection `reason`."""
        return self.rows.filter(self.reason.isNotNull()).select(
            *self.raw, self.reason.alias("reason")
        )

    def read_once(self, *columns: ColumnOrName) -> Self:
        """Parse eagerly and checkpoint the rejected rows and the given `columns` of the valid rows (default: all).

        Without this, `good` and `rejected` each parse the input separately. That needs no scratch space,
        and costs no more than a checkpoint when the selected columns are about as large as the input.
        """
        failure = F.when(
            self.reason.isNotNull(), F.struct(*self.raw, self.reason.alias("reason"))
        )
        parsed_df = self.rows.select(*self.typed, failure.alias("failure"))
        materialized_df = materialize(
            parsed_df.select(*columns, "failure") if columns else parsed_df
        )
        raw_cols = [f"failure.{name}" for name in self.raw]
        return type(self)(
            materialized_df,
            F.col("failure.reason"),
            materialized_df.drop("failure").columns,
            raw_cols,
        )
