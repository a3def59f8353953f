"""Each stage of the corpus pipeline on its own input, and the whole run."""

from corpus_pipeline import STAGES, redact_personal_data, run


def test_stages_and_run(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert [name for name, _ in STAGES] == ["quality", "near_copies", "decontamination", "personal_data", "packing"]
    left, sizes = docs, [docs.count()]
    for name, stage in STAGES[:-1]:
        left = stage(spark, left, folder).cache()
        sizes.append(left.count())
        assert left.columns == docs.columns, name
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > 0.4 * sizes[0]
    assert left.where("text rlike '[a-z0-9]@[a-z0-9]+[.][a-z]'").count() == 0
    packed = run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in left.select("doc_id").collect()}


def test_redaction_leaves_other_columns_alone(spark, data_dir):
    """Columns named like those that the search adds; the addresses are made up for the test."""
    docs = spark.createDataFrame([(1, "write to a.b@made-up.example", "x", 3, "y"), (2, None, None, None, None)],
                                 "doc_id long, text string, spans string, proposed int, `row` string")
    out = redact_personal_data(spark, docs, data_dir)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect())) == [(1, "write to <EMAIL>", "x", 3, "y"), (2, None, None, None, None)]


def test_odd_rows(spark, data_dir):
    assert run(spark, f"{data_dir}/odd").count() > 0
