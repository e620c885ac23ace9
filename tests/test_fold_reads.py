from propense.models.learners import BoostingLearner
from propense.models.selection import StratifiedFolds


def test_unordered_folds_scan_source_once_and_match_ordered_folds(spark):
    rows_read = spark.sparkContext.accumulator(0)
    learner = BoostingLearner(3, 2, 0.1, 0.8)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def fit_trees(folds: StratifiedFolds) -> list[bytes]:
        folds.boost_together([learner], folds.numbers)
        return [
            tree.tobytes()
            for fold in folds.numbers
            for tree in folds.fit(learner, fold).model.trees
        ]

    df = spark.range(200, numPartitions=2).selectExpr(
        "string(id) row_id", "id % 9 x", "int(id % 18 > 11) target"
    )
    unordered_trees = fit_trees(
        StratifiedFolds(
            df.mapInArrow(count_rows_read, df.schema), 3, learner.needs_order
        )
    )
    assert rows_read.value == 200 and unordered_trees == fit_trees(
        StratifiedFolds(df, 3)
    )
