from propense.queries import modelling
from propense.sources.tables import create_local_df
from tests.helpers import CONTACT_SCHEMA, generate_contacts


def test_boosting_trains_on_stored_split_without_sorting(spark, tmp_path, monkeypatch):
    create_local_df(spark, generate_contacts(100), CONTACT_SCHEMA).write.parquet(
        str(tmp_path / "contact_history.parquet")
    )
    monkeypatch.setattr(modelling, "arrange", None)
    scored_rows = modelling.gradient_boosting(spark, str(tmp_path)).collect()
    assert sorted(row.contact_id for row in scored_rows) == list(range(100))
    assert all(
        row.prediction == row.target for row in scored_rows if row.split == "train"
    )
