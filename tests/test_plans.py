"""Plan shape: filters reach the scan, no Python runs per row, lookups prune."""

import pytest

from sentvault.plans import ingest_jobs, replay_jobs, report_jobs, search_jobs, store_jobs
from sentvault.sources import tables

from tablecheck import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df):
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        df.write.format("noop").mode("overwrite").save()
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        df.sparkSession.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "job",
    [
        ingest_jobs.ingest_documents,
        ingest_jobs.read_text_lines,
        ingest_jobs.ingest_text_versions,
        replay_jobs.sentence_history,
        replay_jobs.call_effects,
        report_jobs.rebuild_document_text,
        report_jobs.approx_distinct_sentences,
        ingest_jobs.tag_source,
        replay_jobs.stale_tail_report,
        report_jobs.input_hygiene_report,
    ],
)
def test_no_python_in_plans(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_overtaken_calls_use_no_python(spark):
    plan = _plan(report_jobs.out_of_order_calls(spark, data_dir("sf0.001")))
    assert "Pandas" not in plan and "Python" not in plan and "CartesianProduct" not in plan


def test_many_rows_made_of_few_are_not_broadcast(spark):
    """Rows for each bit of a call and each shortened name outgrow Spark's estimates by far."""
    plans = _plan(report_jobs.out_of_order_calls(spark, data_dir("sf0.001"))) + _plan(search_jobs.name_suggestions(spark, data_dir("sf0.001")))
    joins = [line for line in plans.split("== Initial Plan ==")[0].splitlines() if "BroadcastHashJoin" in line]
    assert not [line for line in joins if "bit#" in line or "form#" in line]


def test_file_rows_filter_is_pushed_to_the_scan(spark):
    plan = _plan(store_jobs.file_rows(spark, data_dir("sf0.001"), filename="some/name.txt"))
    assert "PushedFilters: [IsNotNull(filename), EqualTo(filename,some/name.txt)]" in plan


def test_range_lookup_pushes_name_and_bounds(spark):
    plan = _plan(store_jobs.range_lookup(spark, data_dir("sf0.001"), filename="n", start=2, stop=5))
    assert "EqualTo(filename,n)" in plan
    assert "GreaterThanOrEqual(linenum,2)" in plan and "LessThanOrEqual(linenum,5)" in plan


def test_slice_reads_only_the_needed_columns_and_document(spark):
    plan = _plan(ingest_jobs.document_range_slice(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert "EqualTo(doc_id,1)" in plan


def test_conform_binds_types(spark):
    df = spark.createDataFrame([(1, "7", 3)], "f int, n string, l int")
    out = tables.conform(df, "f", "n", "l")
    assert [(f.name, f.dataType.simpleString()) for f in out.schema.fields] == [
        ("filename", "string"),
        ("linenum", "bigint"),
        ("line", "string"),
    ]
    assert out.collect()[0].asDict() == {"filename": "1", "linenum": 7, "line": "3"}


def test_numbering_reads_the_text_once(spark):
    plan = _plan(ingest_jobs.read_text_lines(spark, data_dir("sf0.001")))
    # only one scan reads the line text; block totals come from a materialised table
    assert plan.count("ReadSchema: struct<call_id:bigint,file_path:string,line_start:bigint,value:string>") == 1
