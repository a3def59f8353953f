import tempfile

from ordersight.plans import orchestration as P
from ordersight.sources.catalog import register_clean_tables
from ordersight.sources.store import Store


def test_registered_tables_match_the_store(spark, data_dir):
    store = Store(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    counts = dict(P.full_refresh_load(spark, f"{data_dir}/sf0.001", store).collect())
    names = register_clean_tables(spark, store, prefix="test_")
    names_again = register_clean_tables(spark, store, prefix="test_")
    assert names == names_again
    for name in names:
        table = name[len("test_"):]
        assert spark.table(name).count() == counts[table]
        assert spark.catalog.tableExists(name)
    cols = {c.name: c for c in spark.catalog.listColumns("test_order_items")}
    assert cols["price"].dataType == "decimal(10,2)"
    assert cols["price"].description == "Item price in currency units"


def test_literal_rows_are_coerced_and_appended(spark, data_dir):
    from ordersight.sources.catalog import insert_rows, literal_rows
    rows = [("o-lit", "c-lit", "delivered", "2018-03-12 10:30:00", None, None,
             "2018-03-19 14:00:00", "2018-03-21 23:59:59")]
    df = literal_rows(spark, "orders", rows)
    r = df.first()
    assert r.purchase_timestamp.day == 12 and r.approved_at is None
    store = Store(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    P.full_refresh_load(spark, f"{data_dir}/sf0.001", store)
    register_clean_tables(spark, store, prefix="lit_")
    before = spark.table("lit_orders").count()
    assert insert_rows(spark, "lit_orders", "orders", rows) == 1
    assert spark.table("lit_orders").count() == before + 1
    items = literal_rows(spark, "order_items", [("o-lit", 1, "p", "s", None, "189.90", "25.5")]).first()
    assert str(items.price) == "189.90" and str(items.freight_value) == "25.50"


def test_catalogue_lists_the_columns_of_named_tables(spark, data_dir):
    from ordersight import jobs
    raw_dir = f"{data_dir}/sf0.001"
    rows = jobs.clean_table_catalog(spark, raw_dir).collect()
    assert rows == jobs.clean_table_catalog(spark, raw_dir).collect()
    for table in ["customers", "orders", "order_items"]:
        loaded = getattr(jobs, f"load_{table}")(spark, raw_dir)
        listed = sorted((r.position, r.column_name, r.data_type) for r in rows if r.table_name == table)
        assert listed == [(i, *c) for i, c in enumerate(loaded.dtypes, 1)]
        assert {r.row_count for r in rows if r.table_name == table} == {loaded.count()}
        assert all(r.table_comment for r in rows)


def test_a_table_that_owns_its_data_gives_way_but_stays(spark, data_dir):
    store = Store(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    spark.range(3).write.saveAsTable("own_sellers")
    counts = dict(P.full_refresh_load(spark, f"{data_dir}/sf0.001", store).collect())
    register_clean_tables(spark, store, prefix="own_")
    assert spark.table("own_sellers").count() == counts["sellers"]
    kept = [t.name for t in spark.catalog.listTables() if t.name.startswith("own_sellers_replaced_")]
    assert [spark.table(t).count() for t in kept] == [3]
