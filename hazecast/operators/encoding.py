"""Label and one-hot encoding with a dictionary that stays a DataFrame, however large it is."""

from dataclasses import dataclass, replace
from typing import Literal

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazecast.operators.joins import fits_broadcast, join_dimension
from hazecast.operators.series import Series
from hazecast.sources.scratch import pin

_SPARSE_VECTOR_TYPE = 0

Order = Literal["alphabet", "frequency"]


@dataclass(frozen=True)
class Dictionary:
    """The codes 0 to ``size - 1`` of a column's values, compared as exact text.

    ``codes`` has the value, its ``n_rows`` at fitting time, and ``<column>_code``. A freshly
    fitted dictionary takes those counts to describe the rows that it encodes (``has_own_rows``).
    """

    column: str
    codes: DataFrame
    size: int
    has_own_rows: bool = False

    @classmethod
    def fit(
        cls, rows: DataFrame, column: str = "district", order: Order = "alphabet"
    ) -> "Dictionary":
        """Number the non-null values by code point, or commonest first with ties by code point."""
        counts = (
            rows.where(F.isnotnull(column))
            .groupBy(column)
            .agg(F.count("*").alias("n_rows"))
        )
        codes = _assign_category_codes(pin(counts), column, order)
        return cls(column, codes, codes.count(), has_own_rows=True)

    @classmethod
    def from_codes(cls, codes: DataFrame, column: str = "district") -> "Dictionary":
        """A dictionary for new rows, from ``codes`` that were fitted earlier."""
        return cls(column, codes, codes.count())

    def reordered(self, order: Order) -> "Dictionary":
        """The same values numbered in another order, without reading the rows again."""
        return replace(
            self, codes=_assign_category_codes(self.codes, self.column, order)
        )

    @property
    def code_column(self) -> str:
        """The name of the column that ``encode`` adds."""
        return f"{self.column}_code"

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add each row's code. Unknown and null values get ``size``."""
        if self.has_own_rows:
            coded = join_dimension(
                rows, self.codes, [self.column], "left", size="n_rows"
            )
        else:
            coded = join_dimension(
                rows, self.codes.drop("n_rows"), [self.column], "left"
            )
        return coded.withColumn(
            self.code_column, F.coalesce(self.code_column, F.lit(self.size))
        )

    def encode_pinned(self, rows: DataFrame) -> DataFrame:
        """``encode`` pinned rows for several passes, none of which then needs a shuffle."""
        coded = self.encode(rows)
        return coded if fits_broadcast(self.codes.drop("n_rows")) else pin(coded)

    def one_hot(self, rows: DataFrame, name: str = "indicators") -> DataFrame:
        """Add the code and a sparse ML vector with one indicator per value, all 0 if unknown.

        A row stores only the position of its 1, so its width does not grow with the dictionary.
        """
        vectors = self.codes.withColumn(
            name, _sparse_indicator_vector(self.size, F.array(self.code_column))
        )
        encoded = replace(self, codes=vectors).encode(rows)
        return encoded.withColumn(
            name, F.coalesce(name, _sparse_indicator_vector(self.size, F.array()))
        )

    def indicator_names(self, prefix: str = "District_") -> DataFrame:
        """Each indicator's ``position`` in the vector, from 0, and its ``name``."""
        return self.codes.select(
            F.col(self.code_column).alias("position"),
            F.concat(F.lit(prefix), self.column).alias("name"),
        )


def describe_indicators(name: str = "indicators") -> dict[str, Column]:
    """Length, sum and position of the 1 of the vectors that ``Dictionary.one_hot`` adds."""
    vector = F.unwrap_udt(name)
    total = F.aggregate(
        vector["values"], F.lit(0.0), lambda so_far, value: so_far + value
    )
    return {
        "n_indicators": vector["size"],
        "indicator_sum": total.cast("int"),
        "hot_index": F.get(vector["indices"], 0),
    }


def _sparse_indicator_vector(size: int, indices: Column) -> Column:
    """An ML vector that is 1 at ``indices``.

    JSON is the only built-in way from a struct to a vector. ML's own encoder lists every indicator
    in the plan, which does not scale with the dictionary.
    """
    vector = F.struct(
        F.lit(_SPARSE_VECTOR_TYPE).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        F.array_repeat(F.lit(1.0), F.size(indices)).alias("values"),
    )
    text = F.to_json(F.struct(vector.alias("vector")))
    return F.from_json(text, StructType().add("vector", VectorUDT()))["vector"]


def _assign_category_codes(counts: DataFrame, column: str, order: Order) -> DataFrame:
    orders = {"alphabet": [column], "frequency": ["rarity", column]}
    if order not in orders:
        raise ValueError(f"order must be one of {sorted(orders)}, not {order!r}")
    series = Series.of(counts.withColumn("rarity", -F.col("n_rows")), [], orders[order])
    code = (F.col("rank") - 1).cast("int").alias(f"{column}_code")
    return pin(
        series.with_row_numbers("rank", "size").rows.select(column, "n_rows", code)
    )
