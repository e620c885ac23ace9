import numpy as np
import pytest

from propense.llm import queries
from propense.llm.language import fit_language_model
from tests.helpers import assert_rows_equal, table, collect_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
)

LABELLED_SCHEMA = "lang string, text string"

# Syllables used to generate text in each synthetic language.
SYLLABLES = {
    "aa": "ta ri mon el ush ka po len dri os",
    "bb": "zu gäh wi bex ta qua",
    "cc": "ño vé ri cy jaf ig",
}


def predictions(model, docs):
    return docs.select("doc_id", model.predict("text").alias("prediction")).select(
        "doc_id", "prediction.*"
    )


@pytest.fixture(scope="module")
def labelled(spark):
    class_sizes = {"aa": 200, "bb": 20, "cc": 20}
    rows = [
        (lang, generate_text(seed, 40, SYLLABLES[lang]))
        for lang in SYLLABLES
        for seed in range(class_sizes[lang])
    ]
    edge_case_rows = [
        (None, generate_text(0, 40)),
        ("aa", None),
        ("dd", ""),
        ("ee", "123"),
        *rows[:1] * 150,
    ]
    return with_extra_columns(
        table(spark, LABELLED_SCHEMA, *rows, *edge_case_rows), "draw count bag score"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, max_training_rows=60, steps=300)


def test_small_training_sample_covers_every_language(spark, model):
    docs = documents(
        spark,
        [
            *(generate_text(1000, 12, syllables) for syllables in SYLLABLES.values()),
            LONG_TEXT.upper(),
        ],
    )
    assert model.languages == list(SYLLABLES)
    expected = [(doc_id, lang, False) for doc_id, lang in enumerate([*SYLLABLES, "aa"])]
    assert_rows_equal(predictions(model, docs).drop("score"), expected)


def test_model_is_independent_of_partitioning(labelled, model):
    refit_model = fit_language_model(
        labelled.repartition(3), max_training_rows=60, steps=300
    )
    assert np.array_equal(refit_model.weights, model.weights)


def test_texts_without_letters_are_undetermined(spark, model):
    for doc_id, lang, score, rejected in collect_tuples(
        predictions(model, documents(spark, EDGE_CASE_TEXTS))
    ):
        if any(map(str.isalpha, EDGE_CASE_TEXTS[doc_id] or "")):
            assert lang in SYLLABLES and 0 < score <= 1
        else:
            assert (lang, score, rejected) == ("und", 0, True)


def test_rejects_unknown_script(spark, model):
    prediction = predictions(
        model, documents(spark, ["это совсем другой язык " * 20])
    ).first()
    assert (
        prediction.rejected
        and prediction.score < 0.5
        and prediction.lang_pred in SYLLABLES
    )


def test_rejects_indistinguishable_languages(spark):
    rows = [(["aa", "bb"][seed % 2], generate_text(seed, 40)) for seed in range(300)]
    model = fit_language_model(table(spark, LABELLED_SCHEMA, *rows), steps=300)
    scored = predictions(
        model, documents(spark, [generate_text(seed, 40) for seed in range(1000, 1100)])
    ).toPandas()
    assert scored.score.mean() < 0.65 and scored.rejected.mean() > 0.8


def test_handles_empty_training_and_prediction_inputs(spark):
    model = fit_language_model(table(spark, LABELLED_SCHEMA))
    assert collect_tuples(predictions(model, documents(spark, ["some words"]))) == [
        (0, "und", 0, True)
    ]
    assert predictions(model, documents(spark, [])).count() == 0


def test_accuracy_on_held_out_corpus(spark, data_dir):
    labels_df = queries.documents(spark, data_dir).dropna().select("doc_id", "lang")
    held_out = (
        queries.predicted_languages(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (
        held_out.lang == held_out.lang_pred
    ).mean() >= 0.98 and held_out.rejected.mean() <= 0.02
