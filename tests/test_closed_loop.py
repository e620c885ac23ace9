from datetime import date, datetime
from types import SimpleNamespace

from pyspark.sql import functions as F

from propense.contacts import STREAM_SCHEMAS
from propense.plans import closed_loop
from propense.plans.closed_loop import RetrainingLoop
from propense.sources.tables import create_local_df
from tests.helpers import (
    CONTACT_SCHEMA,
    RULES,
    generate_contacts,
    table,
    collect_tuples,
)


def test_date_ranges_cover_each_subsequent_day_exactly_once():
    def get_day_ranges(initial_days: int, last_day: int) -> list[tuple[int, int]]:
        date_ranges = closed_loop._doubling_date_ranges(
            date(2025, 3, 1), date(2025, 3, last_day), initial_days
        )
        return [(start.day, end.day) for start, end in date_ranges]

    assert get_day_ranges(7, 30) == [(2, 8), (9, 22), (23, 30)]
    assert get_day_ranges(0, 4) == [(2, 2), (3, 4)]
    assert get_day_ranges(7, 1) == []


def test_model_replaced_after_cooldown_does_not_score_later_days(
    spark, project, monkeypatch
):
    rows = [
        contact
        | dict.fromkeys(["observed_at", "arrived_at"], datetime(2025, 3, day, 12))
        for day in (1, 2, 3)
        for contact in generate_contacts(20)
    ]
    contacts_df = create_local_df(
        spark,
        rows,
        f"{CONTACT_SCHEMA}, observed_at timestamp_ntz, arrived_at timestamp_ntz",
    )
    predictions_df = table(
        spark, STREAM_SCHEMAS["prediction_log"], (1, 1, datetime(2025, 3, 1), 0.9)
    )
    outcomes_df = table(
        spark, STREAM_SCHEMAS["outcomes"], (1, datetime(2025, 3, 1, 12), "no")
    )

    def fake_attempt(_, today: date):
        summary = {
            "published": True,
            "model_version": str(today.day),
            "input_rows": 20,
            "f1_score": 1.0,
        }
        return SimpleNamespace(table=contacts_df, complete=lambda: summary, today=today)

    def score_as_false_positives(_, attempt, version, contacts_df):
        is_serving = F.datediff("observed_at", F.lit(attempt.today)) <= 1
        probability = (
            F.when(is_serving, 0.9)
            .otherwise(F.raise_error("Scored by a replaced model"))
            .alias("probability")
        )
        dated_df = contacts_df.checkpoint().withColumn(
            "report_date", F.to_date("observed_at")
        )
        return dated_df.select("report_date", F.lit(0).alias("target"), probability)

    monkeypatch.setattr(RetrainingLoop, "_attempt", fake_attempt)
    monkeypatch.setattr(RetrainingLoop, "_scored_by", score_as_false_positives)
    history_df = RetrainingLoop(
        contacts_df, predictions_df, outcomes_df, RULES, None, project, rest_days=1
    ).run(contacts_df)
    actual = collect_tuples(
        history_df.orderBy("report_date").select(
            "action", "f1_score", "serving_version"
        )
    )
    assert actual == [("published", 0.0, version) for version in "123"]
