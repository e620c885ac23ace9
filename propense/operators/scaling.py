"""Scale and impute numeric columns using statistics that are fitted once and can be applied to any table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propense.operators.frequencies import value_of


@dataclass(frozen=True)
class ColumnMoments:
    """Mean and population standard deviation of each column's non-null values; ``None`` if it has none."""

    means: dict[str, float | None]
    deviations: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "ColumnMoments":
        values = [value_of(df, name).cast("double") for name in columns]
        means, stddevs = df.agg(
            F.array(*map(F.avg, values)), F.array(*map(F.stddev_pop, values))
        ).first()
        return cls(dict(zip(columns, means)), dict(zip(columns, stddevs)))

    def standardize(self, df: DataFrame) -> DataFrame:
        """Standardize each column as ``(x - mean) / stddev``. Constant columns are only centred; nulls stay null."""
        return df.withColumns(
            {
                name: (value_of(df, name).cast("double") - F.lit(mean))
                / (self.deviations[name] or 1.0)
                for name, mean in self.means.items()
            }
        )

    def impute(self, df: DataFrame) -> DataFrame:
        """Replace nulls with the unrounded mean."""
        return df.withColumns(
            {
                name: F.coalesce(value_of(df, name).cast("double"), F.lit(mean))
                for name, mean in self.means.items()
            }
        )
