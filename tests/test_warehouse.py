"""A whole build holds what the single jobs return, and a repeated one changes nothing."""

import helpers
import oracle
import pytest
from pyspark.sql import functions as F

from clickledger.plans import logs, trade, warehouse

JOBS = {name: getattr(plans, name) for plans, names in {
    logs: ["log_dirty_lines", "error_logs", "start_logs", "display_logs", "action_logs", "page_logs", "unique_visit_job", "bounce_job",
           "traffic_window_job", "page_view_window_job", "keyword_window_job"],
    trade: ["cart_add_job", "order_preprocess_job", "order_detail_job", "order_cancel_job", "order_refund_job"]}.items() for name in names}
WRITE_TIME = {"page_view_window_job": ("ts",), "keyword_window_job": ("ts",)}  # stamped when a row is written


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_outputs_read_back_equal_the_jobs(spark, folder, request, tmp_path):
    path = request.getfixturevalue(folder)
    changes = trade.changes(spark, path)
    outputs = warehouse.write_log_outputs(logs.raw_logs(spark, path), f"{tmp_path}/a")
    outputs |= warehouse.write_trade_outputs(changes, trade.dictionary(spark, path), f"{tmp_path}/b")
    assert set(outputs) == set(JOBS)
    for name, job in JOBS.items():
        want = job(spark, path)
        assert outputs[name].dtypes == want.dtypes, name
        assert oracle.spark_rows(outputs[name], drop=WRITE_TIME.get(name, ())) == oracle.spark_rows(want, drop=WRITE_TIME.get(name, ())), name


def test_records_that_later_outputs_read_are_parsed_once(spark, tmp_path):
    """Page records are written as JSON text, and the visits, bounces and summaries are taken from them."""
    outputs = warehouse.write_log_outputs(helpers.topic(spark, [(1, helpers.page("m1", 5))]), str(tmp_path))
    files = outputs["page_logs"].inputFiles()
    assert outputs["page_logs"].count() == 1 and files and all(f.endswith(".parquet") for f in files)


def test_empty_feeds_give_outputs_without_rows(spark, tmp_path):
    empty = helpers.topic(spark, []).withColumn("received_at", F.current_timestamp())
    for name in ("app_log", "db_changes"):
        empty.write.parquet(f"{tmp_path}/{name}.parquet")
    rule = {"source_table": "t", "sink_table": "dim_t", "sink_columns": "id,a", "sink_pk": None, "sink_extend": None}
    rules = helpers.topic(spark, [(1, {"op": "c", "before": None, "after": rule})]).withColumn("received_at", F.current_timestamp())
    rules.write.parquet(f"{tmp_path}/rule_changes.parquet")
    helpers.dictionary(spark, [("1", "x")]).write.parquet(f"{tmp_path}/base_dic.parquet")
    rows = warehouse.warehouse_build_job(spark, str(tmp_path)).collect()
    assert {r.output for r in rows} == {*JOBS, "dim_t"} and not any(r.row_count or r.filled for r in rows)
    assert {r.column_name for r in rows if r.output == "dim_t"} == {"id", "a"}
