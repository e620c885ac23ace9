import pytest

import corpus_pipeline
from propense.llm import queries
from propense.sources.workspace import store
from tests.helpers import table, collect_tuples
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, with_extra_columns

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def test_pipeline_drops_low_quality_duplicate_and_contaminated_docs(
    spark, data_dir, database
):
    tokens_df = corpus_pipeline.run(spark, data_dir)
    assert tokens_df.filter("NOT decodes_exactly OR n_tokens = 0").count() == 0
    retained_ids = {doc_id for (doc_id,) in collect_tuples(tokens_df.select("doc_id"))}

    def retention_rate(sql_clause: str) -> float:
        ids = database.sql(
            f"SELECT doc_id FROM documents d LEFT JOIN labels USING (doc_id) {sql_clause}"
        ).fetchall()
        return sum(doc_id in retained_ids for (doc_id,) in ids) / len(ids)

    assert retention_rate("WHERE quality = 0") <= 0.02
    assert retention_rate("QUALIFY doc_id > min(doc_id) OVER (PARTITION BY text)") == 0
    assert retention_rate("JOIN benchmark b ON contains(d.text, b.text)") == 0
    assert retention_rate("WHERE quality = 1") >= 0.75


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    name, stage, spark, data_dir
):
    labels_df = queries.load(spark, data_dir, "labels").filter("quality = 1")
    high_quality_df = (
        queries.documents(spark, data_dir)
        .join(labels_df, "doc_id")
        .filter("length(text) BETWEEN 500 AND 2000")
    )
    normal_rows = collect_tuples(
        high_quality_df.select("doc_id", "text", "lang").orderBy("doc_id").limit(40)
    )
    edge_case_rows = [
        (-1 - i, text, None) for i, text in enumerate([*EDGE_CASE_TEXTS, LONG_TEXT])
    ]
    docs = table(
        spark,
        LABELLED_SCHEMA,
        *normal_rows,
        normal_rows[0],
        *edge_case_rows,
        (None, None, None),
    )
    docs = with_extra_columns(docs, "rejected kept digest row coded n_tokens")
    result = store(stage(spark, docs, data_dir), name)
    if name == "tokens":
        assert result.filter("decodes_exactly").count() == docs.count()
    else:
        assert (
            result.columns == docs.columns
            and result.exceptAll(docs).count() == 0
            and result.count() >= 30
        )
    assert stage(spark, table(spark, LABELLED_SCHEMA), data_dir).count() == 0
