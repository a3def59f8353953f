"""Each job against its DuckDB reference SQL, on the small tables and on the odd
tables (nulls, repeated rows, repeated keys)."""

import pytest

from ordersight import jobs
from ordersight.plans import documents as DOC

from reference_sql import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_match_sql(spark, data_dir, folder):
    raw = f"{data_dir}/{folder}"
    docs = jobs.order_documents(spark, raw)
    assert_same(DOC.flatten_documents(docs), DOC.DOCUMENTS_FLAT_SQL, raw)
    assert docs.schema == DOC.DOCUMENT_SCHEMA or [f.name for f in docs.schema] == [
        f.name for f in DOC.DOCUMENT_SCHEMA]
    assert docs.select("order_id").distinct().count() == docs.count()


def test_master_join_sorted_nulls_last(spark, data_dir):
    rows = jobs.master_join(spark, f"{data_dir}/odd").select("purchase_timestamp").collect()
    values = [r[0] for r in rows]
    non_null = [v for v in values if v is not None]
    assert non_null == sorted(non_null)
    assert values[len(non_null):] == [None] * (len(values) - len(non_null))
