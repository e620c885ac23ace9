from pyspark.sql.types import StructType

from propense.layout import TableLayout
from propense.plans.transformation import EncodedTable


def test_train_test_split_is_stored_as_parquet(spark):
    df = spark.range(50).selectExpr(
        "id", "int(id % 9) AS `a.b c`", "if(id % 5 = 0, 'yes', 'no') AS y"
    )
    split = EncodedTable.of(
        df, "id", TableLayout(StructType(df.schema.fields[1:]), "y")
    ).split()
    assert split.rows.inputFiles() and all(
        path.endswith(".parquet") for path in split.rows.inputFiles()
    )
    assert sorted(row[:3] for row in split.rows.collect()) == [
        (n, n % 9, int(n % 5 == 0)) for n in range(50)
    ]
    assert (split.part("train").count(), split.part("test").count()) == (40, 10)
