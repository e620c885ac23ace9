from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext, cloudpickle
from pyspark.sql import functions as F

from propense.contacts import CONTACTS_LAYOUT
from propense.functions.classification import CONFUSION_CELLS
from propense.models import selection
from propense.models.boosting import fit_boosted
from propense.models.classifier import Classifier
from propense.models.ensembles import LEAF
from propense.models.examples import arrange
from propense.models.learners import BoostingLearner, RandomForestLearner
from propense.models.spec import MODEL_DEFAULTS, TUNING_GRIDS, TrainingSpec
from propense.models.tree_growth import BoostingSettings, GradientState, TreeGrower
from propense.operators.evaluation import ThresholdCurve
from propense.operators.neighbours import nearest_neighbours
from propense.plans.transformation import EncodedTable
from propense.queries import modelling, shared_sql
from propense.sources.tables import compute_fingerprint, create_local_df
from tests.helpers import (
    CONTACT_SCHEMA,
    assert_rows_equal,
    generate_contacts,
    collect_tuples,
)


@pytest.fixture(scope="module")
def splits(spark):
    encoded = EncodedTable.of(
        create_local_df(spark, generate_contacts(800), CONTACT_SCHEMA), "contact_id"
    ).split()
    return arrange(encoded.examples("train")), arrange(encoded.examples("test"))


def make_small_spec(model_name: str) -> TrainingSpec:
    is_ensemble = "n_estimators" in MODEL_DEFAULTS[model_name]
    return TrainingSpec(
        model_name, parameters={"n_estimators": 6} if is_ensemble else {}
    )


def fit_and_score(learner, train_df, test_df) -> list[tuple]:
    return collect_tuples(
        Classifier.fit(learner, train_df).score(test_df).select("target", "probability")
    )


@pytest.mark.parametrize("model_name", MODEL_DEFAULTS)
def test_model_is_accepted_and_scores_match_after_reload(
    model_name, spark, splits, tmp_path
):
    train_df, test_df = splits
    classifier = Classifier.fit(make_small_spec(model_name).learner(), train_df)
    assert selection.measure(classifier, test_df)["accepted"]
    classifier.save(spark, str(tmp_path / "model"))
    reloaded = Classifier.load(spark, str(tmp_path / "model"))
    assert_rows_equal(
        reloaded.score(test_df),
        collect_tuples(classifier.score(test_df)),
        tolerance=1e-12,
    )
    if model_name != "logistic_regression":
        ranking = classifier.importances()
        assert (ranking[0]["feature"], ranking[-1]["importance"]) == ("duration", 0)
        assert sum(entry["importance"] for entry in ranking) == pytest.approx(1)


def test_model_trained_on_noise_is_rejected(spark):
    noise_df = create_local_df(
        spark, generate_contacts(800, learnable=False), CONTACT_SCHEMA
    )
    encoded = EncodedTable.of(noise_df, "contact_id").split()
    classifier = Classifier.fit(
        make_small_spec("decision_tree").learner(), arrange(encoded.examples("train"))
    )
    assert not selection.measure(classifier, encoded.examples("test"))["accepted"]


def test_model_trained_on_negatives_only_predicts_zero_probability(splits):
    train_df, test_df = splits
    classifier = Classifier.fit(
        make_small_spec("random_forest").learner(), train_df.where("target = 0")
    )
    assert collect_tuples(
        classifier.score(test_df).select("probability").distinct()
    ) == [(0.0,)]


def test_spec_parses_string_parameters_and_rejects_invalid_options(spark, tmp_path):
    parameters = {"max_depth": "None", "n_estimators": "7", "class_weight": "balanced"}
    spec = TrainingSpec("random_forest", "smote", parameters)
    spec.save(spark, str(tmp_path / "spec.json"), test_metrics={"f1_score": 0.5})
    assert TrainingSpec.load(
        spark, str(tmp_path / "spec.json")
    ).learner() == RandomForestLearner(7, 30, 2, 1, balanced=True)
    for invalid_args in (
        ("oracle",),
        ("decision_tree", "random"),
        ("decision_tree", "smote", {"num_leaves": 3}),
    ):
        with pytest.raises(ValueError):
            TrainingSpec(*invalid_args)
    with pytest.raises(ValueError, match="max_depth"):
        TrainingSpec("random_forest", parameters={"max_depth": 31}).learner()


def brute_force_leaf_values(
    bins: np.ndarray, targets: np.ndarray, settings: BoostingSettings
) -> np.ndarray:
    """Return each row's leaf value in the first boosted tree, grown best-first by exhaustive split search."""

    def newton_step(rows: np.ndarray) -> float:
        return (targets[rows] - 0.5).sum() / (len(rows) / 4 + 1)

    def score_leaf(rows: np.ndarray) -> float:
        return newton_step(rows) * (targets[rows] - 0.5).sum()

    leaves = [(0, np.arange(len(targets)))]
    while len(leaves) != settings.leaves:
        candidate_splits = [
            (sum(map(score_leaf, children)) - score_leaf(rows), leaf_index, children)
            for leaf_index, (depth, rows) in enumerate(leaves)
            for feature_bins in bins[rows].T
            for children in (
                (rows[feature_bins <= threshold], rows[feature_bins > threshold])
                for threshold in np.unique(feature_bins)
            )
            if depth < settings.depth
            and min(map(len, children)) >= settings.min_leaf_rows
        ]
        gain, leaf_index, children = max(
            candidate_splits, key=lambda split: split[0], default=(0, None, None)
        )
        if gain < 1e-9:
            break
        leaves[leaf_index : leaf_index + 1] = [
            (leaves[leaf_index][0] + 1, rows) for rows in children
        ]
    leaf_values = np.zeros(len(targets))
    for _, rows in leaves:
        leaf_values[rows] = settings.rate * newton_step(rows)
    return leaf_values


@pytest.mark.parametrize(
    "depth, leaves", [(0, None), (3, None), (30, 2), (30, 12), (4, 12), (30, 31)]
)
def test_level_wise_growth_matches_best_first_growth(depth, leaves):
    rng = np.random.default_rng(1)
    bin_counts = np.array([9, 2, 6, 1])
    bins = rng.integers(bin_counts, size=(3_000, 4))
    targets = rng.random(3_000) < 0.5 + 0.4 * np.sin(
        bins[:, 0] * bins[:, 2] + bins[:, 1]
    )
    settings = BoostingSettings(1, depth, 0.5, leaves=leaves, min_leaf_rows=40)
    grower = TreeGrower(settings, bin_counts)
    gradients = GradientState(bins, bin_counts, targets, np.zeros(3_000))
    while len(grower.wanted):
        grower.take(gradients.histograms(grower.tree, grower.wanted))
    leaf_nodes = (tree := grower.finish())[tree["feature"] == LEAF]
    expected = brute_force_leaf_values(bins, targets, settings)
    assert np.sort(np.repeat(leaf_nodes["value"], leaf_nodes["rows"])) == pytest.approx(
        np.sort(expected)
    )


def test_data_parallel_and_trial_parallel_boosting_produce_identical_trees(
    splits, setting
):
    examples_df = splits[0].withColumn("fold", F.pmod(F.hash("row_id"), F.lit(3)) + 1)
    trials = [
        BoostingLearner(3, 2, 0.3, 0.8).trial(2),
        BoostingLearner(2, 4, 0.1, leaves=5).trial(None),
        BoostingLearner(11, 1, 1).trial(1),
    ]
    broadcast_models = fit_boosted(examples_df, trials)
    setting("spark.propense.broadcastBytes", -1)
    for broadcast_model, partitioned_model in zip(
        broadcast_models, fit_boosted(examples_df.repartition(3), trials), strict=True
    ):
        assert [tree.tobytes() for tree in broadcast_model.trees] == [
            tree.tobytes() for tree in partitioned_model.trees
        ]


def test_boosting_subsamples_rows_per_tree(splits):
    row_count = splits[0].count()
    full_sizes, half_sizes = (
        {
            tree["rows"][0]
            for tree in BoostingLearner(8, 1, 0.1, subsample).fit(splits[0]).trees
        }
        for subsample in (1, 0.5)
    )
    assert (
        full_sizes == {row_count}
        and len(half_sizes) > 1
        and all(0.4 * row_count < size < 0.6 * row_count for size in half_sizes)
    )


def test_truncated_ensemble_matches_model_fitted_with_fewer_trees(splits):
    train_df, test_df = splits
    large_learner = BoostingLearner(5, 2, 0.3, 0.8)
    small_learner = BoostingLearner(3, 2, 0.3, 0.8)
    scores_df = selection.score_variants(
        Classifier.fit(large_learner, train_df), [large_learner, small_learner], test_df
    )
    assert_rows_equal(
        scores_df.where("variant = 1").drop("variant"),
        fit_and_score(small_learner, train_df, test_df),
    )


def test_forest_variant_scores_match_separately_fitted_forests(splits):
    train_df, test_df = splits
    full_learner = RandomForestLearner(4, 30, 2, 1, balanced=True)
    variants = [
        full_learner,
        replace(full_learner, min_split_rows=40),
        replace(full_learner, trees=1, depth=1),
    ]
    scores_df = selection.score_variants(
        Classifier.fit(full_learner, train_df), variants, test_df
    ).checkpoint()
    full_df, pruned_df, stump_df = (
        scores_df.where(f"variant = {index}").drop("variant") for index in range(3)
    )
    for variant_df, variant in zip((full_df, pruned_df, stump_df), variants):
        assert_rows_equal(variant_df, fit_and_score(variant, train_df, test_df))
    assert sorted(collect_tuples(full_df)) != sorted(collect_tuples(pruned_df))
    assert stump_df.select("probability").distinct().count() <= 2


def test_balanced_class_weights_equalize_class_priors(splits):
    train_df, test_df = splits
    unweighted_prior, balanced_prior = (
        fit_and_score(RandomForestLearner(20, 0, balanced=flag), train_df, test_df)[0][
            1
        ]
        for flag in (False, True)
    )
    assert unweighted_prior < 0.3 and balanced_prior == pytest.approx(0.5, abs=0.03)


def test_forest_trains_on_max_rows_sample_and_scores_all_rows(splits):
    train_df = splits[0]
    learner = (
        make_small_spec("random_forest")
        .with_parameters({"max_rows": 100, "max_bins": 8})
        .learner()
    )
    classifier = Classifier.fit(learner, train_df)
    assert (
        {tree["rows"][0] for tree in classifier.model.trees}
        == {learner.rows_used(train_df.count())}
        == {100}
    )
    assert (
        classifier.score(train_df).where("probability BETWEEN 0 AND 1").count()
        == train_df.count()
    )


def test_forest_trees_stay_in_shared_storage_after_fit_and_reload(
    spark, splits, tmp_path
):
    noise_df = splits[0].withColumn("target", F.pmod(F.hash("row_id"), F.lit(2)))
    classifier = Classifier.fit(RandomForestLearner(12, 30), noise_df)
    classifier.save(spark, str(tmp_path / "model"))
    tree_bytes = [tree.tobytes() for tree in classifier.model.trees]
    for model in (
        classifier.model,
        Classifier.load(spark, str(tmp_path / "model")).model,
    ):
        pickled_model = cloudpickle.dumps(model)
        assert [tree.tobytes() for tree in model.trees] == tree_bytes and len(
            set(tree_bytes)
        ) == 12
        assert not any(tree in pickled_model for tree in tree_bytes)


def test_results_are_independent_of_default_parallelism(spark, monkeypatch):
    features = {
        name: F.pmod(F.hash("id", F.lit(name)), F.lit(10_000)) for name in "abc"
    }
    target = (F.col("a") + F.col("b") > F.col("c") + 7_000).cast("int")
    examples_df = (
        spark.range(90_000)
        .withColumns(features)
        .withColumn("target", target)
        .withColumnRenamed("id", "row_id")
    )

    def fingerprint_results(parallelism: int) -> list[str]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        classifier = Classifier.fit(
            TrainingSpec("decision_tree", parameters={"max_depth": 4}).learner(),
            arrange(examples_df),
        )
        neighbours_df = nearest_neighbours(
            examples_df, "row_id", list(features), k=1, reach=0.3
        )
        return [
            compute_fingerprint(classifier.score(examples_df)),
            compute_fingerprint(neighbours_df),
        ]

    assert fingerprint_results(2) == fingerprint_results(8)


@pytest.mark.parametrize(
    "model_name, settings, fits",
    [("random_forest", 48, 4), ("boosting_subsampled", 24, 12)],
)
def test_grid_candidates_share_fitted_models(model_name, settings, fits):
    grid = selection.expand_param_grid(TUNING_GRIDS[model_name])
    learner_groups = selection.group_by_covering_learner(
        [TrainingSpec(model_name, parameters=params).learner() for params in grid]
    )
    assert (sum(map(len, learner_groups.values())), len(learner_groups)) == (
        settings,
        fits,
    )


def test_grid_search_matches_standalone_cross_validation(splits):
    # Boosting starts from the base rate, so a single tree needs a learning rate of 1.0 to predict any positives.
    spec = TrainingSpec("gradient_boosting", parameters={"learning_rate": 1.0})
    grid = {"n_estimators": [1, 3], "max_depth": [0, 2]}
    search = selection.grid_search(spec, grid, splits[0])
    standalone_folds = selection.cross_validate(
        spec.with_parameters({"n_estimators": 1, "max_depth": 2}), splits[0], folds=3
    )
    f1_means = [candidate["cv_f1_mean"] for candidate in search.settings]
    assert f1_means[:2] == pytest.approx(
        [0, selection.summarize_fold_f1(standalone_folds)["cv_f1_mean"]]
    )
    assert [
        candidate["cv_f1_mean"] for candidate in search.settings if candidate["is_best"]
    ] == [max(f1_means)]
    assert search.spec.parameters["max_depth"] == 2


def test_compare_models_matches_standalone_evaluation(splits):
    (train_df, test_df), specs = splits, [
        make_small_spec("gradient_boosting"),
        make_small_spec("random_forest"),
    ]
    results = selection.compare_models({"original": train_df}, test_df, specs, folds=2)
    for spec, actual in zip(specs, results, strict=True):
        expected = selection.measure(Classifier.fit(spec.learner(), train_df), test_df)
        expected |= selection.summarize_fold_f1(
            selection.cross_validate(spec, train_df, folds=2)
        )
        assert (
            actual["model_name"] == spec.model_name
            and {name: actual[name] for name in expected} == expected
        )
    with pytest.raises(ValueError, match="no test rows"):
        selection.evaluate_models(train_df, test_df.limit(0), specs[:1], folds=2)


def test_oversampling_does_not_affect_validation_folds(splits):
    train_df = splits[0]
    folds = selection.cross_validate(
        TrainingSpec("decision_tree", "smote", {"max_depth": 2}), train_df, folds=2
    )
    assert (
        sum(fold[cell] for fold in folds for cell in CONFUSION_CELLS)
        == train_df.count()
    )
    assert (
        sum(fold["tp"] + fold["fn"] for fold in folds)
        == train_df.where("target = 1").count()
    )


def test_decision_tree_on_history_is_accepted_and_predicts_leaf_positive_rates(
    spark, data_dir
):
    scored_df = modelling.decision_tree(spark, data_dir)
    assert ThresholdCurve(scored_df.where("split = 'test'")).metrics().first().accepted
    for probability, positive_rate in collect_tuples(
        scored_df.where("split = 'train'").groupBy("probability").avg("target")
    ):
        assert probability == pytest.approx(positive_rate)


def test_logistic_regression_objective_matches_newton_method_optimum(
    spark, data_dir, database
):
    history_pdf = (
        database.sql(f"FROM {shared_sql.ENCODED_HISTORY}").df().assign(intercept=1)
    )
    terms = [*CONTACTS_LAYOUT.features, "intercept"]
    x = history_pdf[terms].to_numpy(float)
    sign = 2 * history_pdf.target.to_numpy() - 1
    penalty_mask = np.array([term != "intercept" for term in terms], float)
    newton_weights = np.zeros(len(terms))
    for _ in range(30):
        error_prob = 1 / (1 + np.exp(sign * (x @ newton_weights)))
        hessian = x.T @ (x * (error_prob * (1 - error_prob))[:, None]) + np.diag(
            penalty_mask
        )
        newton_weights += np.linalg.solve(
            hessian, x.T @ (sign * error_prob) - penalty_mask * newton_weights
        )

    def objective(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -sign * (x @ weights)).sum()
            + (penalty_mask * weights**2).sum() / 2
        )

    result_pdf = (
        modelling.logistic_weights(spark, data_dir).toPandas().set_index("term")
    )
    assert result_pdf.objective.to_numpy() == pytest.approx(
        objective(result_pdf.weight[terms].to_numpy()), rel=1e-12
    )
    assert result_pdf.objective.iloc[0] == pytest.approx(
        objective(newton_weights), rel=1e-9
    )
