"""Read and write Parquet and CSV tables."""

import uuid
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from propense.sources.documents import exists

# RFC 4180 quoting, preserving leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_table(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    csv_types: Mapping[str, str] | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read a Parquet or CSV table, raising ``FileNotFoundError`` if the path does not exist.

    CSV column names come from the header and their types from ``csv_types``; unlisted columns are read as strings.
    Without ``csv_types`` the schema is inferred, which costs an extra pass. Pass ``line_breaks=False`` when no value
    contains a line break, so Spark can split large files across tasks.
    """
    if not exists(spark, path):
        raise FileNotFoundError(f"No table at {path}")
    if file_format == "parquet":
        return spark.read.parquet(path)
    if file_format != "csv":
        raise ValueError(f"Unknown table format {file_format!r}; use parquet or csv")
    if csv_types is None:
        return spark.read.options(
            **_CSV_OPTIONS, multiLine=line_breaks, inferSchema=True
        ).csv(path)
    column_names = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    schema = ", ".join(
        f"`{name}` {csv_types.get(name, 'string')}" for name in column_names
    )
    return _csv_reader(spark, schema).csv(path, multiLine=line_breaks)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads from it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV directory at ``path``. Nulls are written as empty fields and empty strings as ``""``."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS, lineSep="\n").csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, line_breaks: bool = True
) -> DataFrame:
    """Read the output of :func:`write_csv` losslessly. A header that does not match ``schema`` is an error.

    Pass ``line_breaks=False`` when no value contains a line break, so Spark can split large files across tasks.
    """
    return _csv_reader(spark, schema).csv(path, multiLine=line_breaks, lineSep="\n")


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a job summary, from local rows. Keys not in ``schema`` are ignored."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def collect_as_dicts(report_df: DataFrame) -> list[dict]:
    """Collect a report as dicts. Its size must depend on the number of columns, folds or models, not on data volume."""
    return [row.asDict(recursive=True) for row in report_df.collect()]


def compute_fingerprint(df: DataFrame) -> str:
    """Return an order-independent fingerprint of ``df``, made of its row count and a checksum of its rows."""
    row_count, checksum = df.agg(
        F.count("*"), F.sum(F.xxhash64(F.struct("*")).cast("decimal(38,0)"))
    ).first()
    return f"{row_count}:{checksum}"


def _csv_reader(spark: SparkSession, schema: StructType | str) -> DataFrameReader:
    # The default nullValue also parses "" as null. A random sentinel keeps empty strings distinct from nulls.
    return spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex, enforceSchema=False
    )
