"""A star schema that grows with streamed transactions."""

import uuid

import pytest
from compare import differences, normalized_rows
from paystar.operators import staging, warehouse
from paystar.plans import jobs, star_store
from paystar.schemas import LANDING_SCHEMA
from paystar.sources.commits import read_parts
from pyspark.sql import functions as F


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_star_with_streamed_rows_equals_its_sql(spark, data_dir, tables):
    star = jobs.star_with_streamed_rows(spark, f"{data_dir}/{tables}")
    assert differences(star, f"{data_dir}/{tables}", star_store.GROWN_STAR_SQL) == []


def _row(number, kind, sender, recipient, time="2025-03-02 10:00:00"):
    return (number, 1, kind, float("nan"), sender, 0.0, 0.0, recipient, 0.0, 0.0, 0, 0, time)


def _state(spark, store):
    tables = [star_store.FACT, *warehouse.DIMENSIONS]
    return {t: normalized_rows(read_parts(spark, store, t).collect()) for t in tables}


@pytest.fixture
def store(spark, data_dir, tmp_path):
    folder = f"{tmp_path}/{uuid.uuid4().hex}"
    staged = staging.stage(spark.read.parquet(f"{data_dir}/odd/raw_fraud.parquet").where("type IS NOT NULL").limit(300))
    star_store.create_star(staged, folder)
    return folder


def test_loads_keep_ids_and_repeat_without_effect(spark, store):
    before = _state(spark, store)
    # Made-up transactions: new and known names, a missing type, a time that does not parse.
    rows = [_row(-1, "TRANSFER", "Z2", "Z1"), _row(-2, "NEW", "Z10", "Z1", "soon"), _row(-3, None, "A0", "Z3"), _row(-1, "TRANSFER", "Z2", "Z1")]
    landing = spark.createDataFrame(rows, LANDING_SCHEMA)
    assert star_store.add_transactions(landing, store) == 3
    after = _state(spark, store)
    assert all(not before[t] - after[t] for t in before)
    assert sum((after["fact"] - before["fact"]).values()) == 2
    largest = read_parts(spark, store, "sender").where(~F.col("name_sender").isin("Z2", "Z10", "A0")).agg(F.max("id_sender")).first()[0]
    # The missing type's NULL comes first among new values; text order follows.
    assert set(after["sender"] - before["sender"]) == {(largest + 1, "A0"), (largest + 2, "Z10"), (largest + 3, "Z2")}
    assert {t for _, t in after["payment_type"] - before["payment_type"]} == {None, "NEW"}
    assert star_store.add_transactions(landing, store) == 0
    assert _state(spark, store) == after


def test_a_load_that_fails_leaves_the_last_state(spark, store, monkeypatch):
    before = _state(spark, store)
    landing = spark.createDataFrame([_row(-1, "NEW", "Z2", "Z1")], LANDING_SCHEMA)

    def lost(*_):
        raise RuntimeError("lost before the manifest")

    with monkeypatch.context() as patch:
        patch.setattr(star_store, "commit", lost)
        with pytest.raises(RuntimeError):
            star_store.add_transactions(landing, store)
    assert _state(spark, store) == before
    assert star_store.add_transactions(landing, store) == 1
    assert star_store.star_with_payment_type(spark, store).where("payment_type = 'NEW'").count() == 1
