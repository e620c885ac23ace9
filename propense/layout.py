"""Schema, feature columns and label column of a labelled table."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType


@dataclass(frozen=True)
class TableLayout:
    """The schema of a labelled table, with fields in the same order as in the input files.

    ``required`` lists the fields that an input line must have to be usable. A row is positive if its ``label`` column
    equals ``positive`` exactly; ``negative`` is the label used for negative predictions.
    """

    schema: StructType
    label: str
    required: tuple[str, ...] = ()
    positive: str = "yes"
    negative: str = "no"

    @property
    def fields(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def features(self) -> list[str]:
        return [name for name in self.fields if name != self.label]

    @property
    def numeric(self) -> list[str]:
        return [
            name
            for name in self.features
            if isinstance(self.schema[name].dataType, NumericType)
        ]

    @property
    def categorical(self) -> list[str]:
        return [name for name in self.features if name not in self.numeric]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.dataType.simpleString() for field in self.schema}

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.types.items()
        )

    def target(self) -> Column:
        """Return the binary target: 1 for positive rows and 0 for all others."""
        return F.col(self.label).eqNullSafe(self.positive).cast("int").alias("target")
