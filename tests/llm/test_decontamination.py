from propense.llm import queries
from propense.llm.decontamination import (
    build_contamination_report,
    find_contamination,
    drop_contaminated_docs,
)
from tests.helpers import assert_rows_equal, table, collect_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"

# Synthetic benchmark questions.
QUESTION_TEMPLATE = "{} walks {} {} to the market and meets {} there, who came {} {} by bus; how much further than {} did {} travel?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ada", 3, "miles", "Ben", 12, "miles", "Ada", "Ben"
)
SHORT = "which river feeds this lake?"
ARITHMETIC = "12 + 13 * 14 - 15 equals 179"


def benchmark(spark):
    rows = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, SHORT),
        (3, ARITHMETIC),
        (4, None),
        (5, ""),
        (6, "one"),
    ]
    return with_extra_columns(
        table(spark, ITEMS_SCHEMA, *rows, (7, generate_text(5, 60))),
        "doc_id window tokens",
    )


def test_flags_copies_and_consistent_substitutions_but_not_near_misses(spark):
    cases = {
        f"{generate_text(1, 30)} {ORIGINAL_QUESTION}\n{generate_text(2, 30)}": (
            [1],
            False,
        ),
        ORIGINAL_QUESTION.upper(): ([1], False),
        ORIGINAL_QUESTION.lower().replace(" ", "  \n").replace(",", ""): ([1], False),
        f"{LONG_TEXT} {SHORT} {ARITHMETIC}": ([2, 3], False),
        " ".join(generate_text(5, 60).split()[20:33]): ([7], False),
        QUESTION_TEMPLATE.format(
            "Mary Jo", "1,250.5", "km", "Óscar", 7, "km", "Mary Jo", "Óscar"
        ): ([1], True),
        QUESTION_TEMPLATE.format("Cy", 4, "km", "Di", 7, "km", "Ed", "Di"): ([], False),
        QUESTION_TEMPLATE.format("Cy", 4, "km", "Cy", 7, "km", "Cy", "Cy"): ([], False),
        QUESTION_TEMPLATE.format("Cy", 4, "km", "Di", 7, "hours", "Cy", "Di"): (
            [],
            False,
        ),
        QUESTION_TEMPLATE.format(4, "Cy", "km", 7, "Di", "km", 4, 7): ([], False),
        "1 + 2 * 3 - 4 equals 3": ([], False),
        " ".join(generate_text(5, 60).split()[20:32]): ([], False),
        **dict.fromkeys(EDGE_CASE_TEXTS, ([], False)),
    }
    docs = with_extra_columns(
        documents(spark, list(cases)), "item_id window tokens row coverage"
    )
    report = build_contamination_report(
        docs, find_contamination(docs, benchmark(spark))
    )
    expected = [
        (doc_id, bool(item_ids), item_ids, altered)
        for doc_id, (item_ids, altered) in enumerate(cases.values())
    ]
    assert_rows_equal(report.drop("coverage"), expected)


def test_rows_sharing_an_id_are_filtered_by_text_without_broadcast(
    spark, as_on_a_cluster
):
    clean_rows = [(1, "fine"), (1, "fine"), (None, "fine"), (2, None)]
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        *clean_rows,
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (None, SHORT),
    )
    docs = with_extra_columns(docs, "row text_hash")
    clean_df = drop_contaminated_docs(
        docs,
        find_contamination(
            docs, table(spark, ITEMS_SCHEMA, (1, ORIGINAL_QUESTION), (None, SHORT))
        ),
    )
    assert_rows_equal(clean_df, [(*row, "extra", "extra") for row in clean_rows])


def test_numeric_sequences_match_only_on_equal_values(spark):
    def number_sequence(start: int, count: int) -> str:
        return " ".join(map(str, range(start, start + count)))

    # Joining on token shape alone would produce two billion window pairs.
    items_df = table(
        spark,
        ITEMS_SCHEMA,
        *[(item_id, number_sequence(1_000 * item_id, 200)) for item_id in range(100)],
    )
    docs = documents(
        spark,
        [
            number_sequence(500_000, 100_000),
            f"{generate_text(1, 20)} {number_sequence(7_050, 50)}",
        ],
    )
    assert_rows_equal(
        find_contamination(docs, items_df).drop("text_hash"), [(1, 7, 0.25, True)]
    )


def test_empty_inputs_have_no_contamination(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).count() == 0
    assert (
        find_contamination(
            documents(spark, [ORIGINAL_QUESTION]), table(spark, ITEMS_SCHEMA)
        ).count()
        == 0
    )


def test_flags_corpus_documents_containing_benchmark_items(spark, data_dir, database):
    report = queries.benchmark_contamination(spark, data_dir)
    assert "Python" not in report._jdf.queryExecution().executedPlan().toString()
    exact_match_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    exact_matches = set(database.sql(exact_match_sql).fetchall())
    flagged = set(collect_tuples(report.filter("contaminated").select("doc_id")))
    assert (
        exact_matches
        and exact_matches <= flagged
        and len(flagged) <= 1.1 * len(exact_matches)
    )
