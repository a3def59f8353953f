"""CSV exports load to the same clean tables as the Parquet exports."""

import os
import tempfile

import pyarrow.csv as pacsv
import pyarrow.parquet as pq

from ordersight.plans import loaders as L
from ordersight.plans.documents import build_documents, flatten_documents
from ordersight.sources.csv import DATAFRAME_NULL_TOKENS, read_csv_export

TABLES = ["customers", "sellers", "products", "order_headers", "order_items", "order_reviews",
          "order_payments"]


def _to_csv(src, dst):
    """Write each export as CSV: NULL as a blank field, empty text as a quoted "" ."""
    for t in TABLES:
        tab = pq.read_table(os.path.join(src, f"{t}.parquet"))
        pacsv.write_csv(tab, os.path.join(dst, f"{t}.csv"))


def test_csv_and_parquet_give_the_same_clean_tables(spark, data_dir):
    src = f"{data_dir}/odd"
    dst = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    _to_csv(src, dst)
    from_csv = L.Marketplace(spark, dst, reader=read_csv_export)
    from_parquet = L.Marketplace(spark, src)
    for t in ["customers", "sellers", "products", "orders", "order_items", "order_reviews"]:
        a, b = from_csv.clean(t), from_parquet.clean(t)
        assert a.count() == b.count(), t
        assert a.exceptAll(b).count() == 0, t
    a = flatten_documents(build_documents(from_csv))
    b = flatten_documents(build_documents(from_parquet))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quoted_newlines_tokens_and_zip_codes(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    # made-up rows for the test: a review with a quoted line break and doubled quotes
    with open(os.path.join(folder, "order_reviews.csv"), "w") as f:
        f.write('review_id,order_id,review_score,review_comment_title,review_comment_message,'
                'review_creation_date,review_answer_timestamp,extra\n')
        f.write('r1,o1,5,NA,"linha um\nlinha ""dois""",2021-01-02 00:00:00,,x\n')
        f.write('r2,o2,,null,texto,2021-01-03 00:00:00,2021-01-04 10:00:00,y\n')
    with open(os.path.join(folder, "customers.csv"), "w") as f:
        f.write("customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n")
        f.write("c1,u1,01310,sao paulo,SP\n")
    rows = read_csv_export(spark, folder, "order_reviews", null_tokens=DATAFRAME_NULL_TOKENS)
    rows = rows.orderBy("_src_row").collect()
    assert len(rows) == 2
    assert rows[0].review_comment_message == 'linha um\nlinha "dois"'
    assert rows[0].review_comment_title is None and rows[0].review_answer_timestamp is None
    assert rows[1].review_score is None and rows[1].review_answer_timestamp.hour == 10
    assert read_csv_export(spark, folder, "customers").first().customer_zip_code_prefix == "01310"
    plain = read_csv_export(spark, folder, "order_reviews").orderBy("_src_row").first()
    assert plain.review_comment_title == "NA"


def test_ingested_csv_gives_the_same_clean_tables(spark, data_dir):
    from ordersight.sources.csv import ingest_csv_exports
    src = f"{data_dir}/odd"
    csv_dir = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    raw_dir = tempfile.mkdtemp(prefix="raw-", dir="/tmp")
    _to_csv(src, csv_dir)
    counts = dict(ingest_csv_exports(spark, csv_dir, raw_dir).collect())
    assert counts["order_items"] == pq.read_metadata(os.path.join(src, "order_items.parquet")).num_rows
    a, b = L.Marketplace(spark, raw_dir), L.Marketplace(spark, src)
    for t in ["customers", "products", "orders", "order_reviews"]:
        assert a.clean(t).exceptAll(b.clean(t)).count() == 0, t
        assert b.clean(t).exceptAll(a.clean(t)).count() == 0, t


def test_files_with_different_column_orders(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    os.mkdir(os.path.join(folder, "customers.csv"))
    # made-up customers for the test; the second file has other columns first
    with open(os.path.join(folder, "customers.csv", "a.csv"), "w") as f:
        f.write("customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\nc1,u1,01310,sao paulo,SP\n")
    with open(os.path.join(folder, "customers.csv", "b.csv"), "w") as f:
        f.write("customer_state,customer_city,customer_zip_code_prefix,customer_id,customer_unique_id\nNA,natal,00020,c2,u2\n")
    rows = read_csv_export(spark, folder, "customers").orderBy("customer_id").drop("_src_file", "_src_row").collect()
    assert [tuple(r) for r in rows] == [("c1", "u1", "01310", "sao paulo", "SP"), ("c2", "u2", "00020", "natal", "NA")]
