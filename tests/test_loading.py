"""Rejected rows, checks made while loading, and publishing of versions."""

import pytest
from pyspark.sql import functions as F

from ordersight import jobs
from ordersight.plans import loading
from ordersight.plans import orchestration as P
from ordersight.plans import quality as Q
from ordersight.plans.loaders import LOAD_REJECTS_SQL, Marketplace
from ordersight.schemas import CLEAN_SOURCE, LOAD_ORDER, RAW_SCHEMAS
from ordersight.sources.store import Store
from reference_sql import assert_same
from test_pipeline import fresh_store


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_rejects_match_sql_and_no_row_gets_lost(spark, data_dir, folder):
    raw = f"{data_dir}/{folder}"
    assert_same(jobs.load_rejects(spark, raw), LOAD_REJECTS_SQL, raw)
    store = Store.for_input(spark, raw)
    for table in LOAD_ORDER:
        export = spark.read.schema(RAW_SCHEMAS[CLEAN_SOURCE[table]]).parquet(f"{raw}/{CLEAN_SOURCE[table]}.parquet")
        rejected = loading.rejected_rows(store, table)
        assert export.count() == loading.read_clean(store, table).count() + rejected.count()
        assert rejected.drop("reason", "missing_id").exceptAll(export).count() == 0  # whole raw rows


def test_rejects_by_hand(spark, tmp_path, data_dir):
    """Rows made up for the test: every reason, with identical and different copies."""
    tables = {name: spark.createDataFrame([], schema) for name, schema in RAW_SCHEMAS.items()}

    def rows(name, *values):
        schema = RAW_SCHEMAS[name]
        tables[name] = spark.createDataFrame([(*v, *[None] * (len(schema) - len(v))) for v in values], schema).coalesce(1)

    rows("customers", ("c1", "u1"), ("c1", "u1"), ("c2", "u2"))
    rows("sellers", ("s1",))
    rows("products", ("p1",), ("p1", "other"))
    rows("order_headers", ("o1", "c1"), ("o2", "C1"), ("o2", "c1"), ("o3", "c2"))
    rows("order_items", ("o1", 1, "p1", "s1"), ("o1", 1, "p1", "s1"), ("o2", 1, "p9", "s9"), ("o3", 1, "p9", "s9"), ("o3", 2, "p1", "s9"))
    rows("order_reviews", ("r1", "o2"), ("r1", "o1"), ("r2", "o1"))
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert sorted(tuple(r) for r in jobs.load_rejects(spark, str(tmp_path)).na.fill("-").collect()) == [
        ("customers", "c1", "repeated_key", "-"), ("order_items", "o2", "unknown_order", "o2"), ("order_items", "o3", "unknown_product", "p9"),
        ("order_items", "o3", "unknown_seller", "s9"), ("order_reviews", "r1", "repeated_key", "-"), ("order_reviews", "r1", "unknown_order", "o2"),
        ("orders", "o2", "repeated_key", "-"), ("orders", "o2", "unknown_customer", "C1"), ("products", "p1", "repeated_key", "-")]


def test_checks_made_while_loading_equal_the_queries(spark, data_dir):
    raw, store = f"{data_dir}/odd", fresh_store(spark)
    P.full_refresh_load(spark, raw, store)
    found = {tuple(r)[:3]: r.violations for r in store.read("loaded/_validation").collect()}
    want = {tuple(r)[:3]: r.violations for r in Q.data_quality_scorecard(Marketplace(spark, raw)).where("check != 'foreign_key'").collect()}
    assert found == want and sum(found.values()) > 0


def test_each_export_is_cleaned_once(spark, data_dir, monkeypatch):
    written = []
    stage = Store.stage
    monkeypatch.setattr(Store, "stage", lambda self, df, name, *rest: written.append((name, df)) or stage(self, df, name, *rest))
    P.full_refresh_load(spark, f"{data_dir}/sf0.001", fresh_store(spark))
    exports = {name: {f.split("/")[-1].removesuffix(".parquet") for f in df.inputFiles()} & set(RAW_SCHEMAS) for name, df in written}
    assert exports == {f"loaded/{t}": {CLEAN_SOURCE[t]} for t in LOAD_ORDER} | {"loaded/_validation": set()}


def test_a_stop_while_writing_leaves_the_last_version(spark):
    store = fresh_store(spark)
    reader = store.replace(spark.range(5), "numbers")
    fail = F.when(F.col("id") > 700, F.raise_error(F.lit("stopped for the test"))).otherwise(F.col("id"))
    with pytest.raises(Exception, match="stopped for the test"):
        store.replace(spark.range(1000).select(fail.cast("long").alias("id")), "numbers")
    assert store.read("numbers").count() == 5
    store.stage(spark.range(7), "numbers")  # written, but not published
    assert store.read("numbers").count() == 5
    assert store.replace(spark.range(9), "numbers").count() == 9
    assert reader.count() == 5 and len(store.versions("numbers")) == 2


def test_strict_mode_leaves_published_tables(spark, data_dir):
    store = fresh_store(spark)
    before = P.full_refresh_load(spark, f"{data_dir}/sf0.001", store).collect()
    with pytest.raises(ValueError, match="nothing was published"):
        P.full_refresh_load(spark, f"{data_dir}/odd", store, strict=True)
    assert [(t, loading.read_clean(store, t).count()) for t in sorted(LOAD_ORDER)] == [tuple(r) for r in before]
