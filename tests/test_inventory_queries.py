"""Queries that show a capability by repeating a job: retries add nothing, listings follow a drop."""

from collections import Counter

import pytest

from sluice.plans import runs
from tests.compare import norm


def _rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_retried_publish_holds_each_message_once(spark, data_root, scale):
    folder = str(data_root / scale)
    assert _rows(runs.exactly_once_publish(spark, folder)) == _rows(runs.csv_to_topic(spark, folder))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rerun_on_the_same_checkpoint_adds_nothing(spark, data_root, scale):
    folder = str(data_root / scale)
    assert _rows(runs.checkpointed_ingest(spark, folder)) == _rows(runs.topic_to_table(spark, folder))


def test_published_records_carry_unique_positions(spark, data_root):
    records = runs.topic_publish(spark, str(data_root / "sf0.001"))
    assert records.count() == records.select("partition", "offset").distinct().count()
    assert records.where("key IS NOT NULL OR topic <> 'draws.avro' OR timestampType <> 0").count() == 0


def test_topic_scan_reads_only_the_draw_topic(spark, data_root):
    import duckdb

    folder = data_root / "odd"
    want = duckdb.sql(
        f"SELECT count(*) FROM '{folder}/topic_messages.parquet' WHERE topic = 'draws.avro'"
    ).fetchall()[0][0]
    assert runs.topic_scan(spark, str(folder)).count() == want


def test_listing_before_and_after_drop(spark, data_root):
    got = runs.table_list_drop(spark, str(data_root / "sf0.001")).collect()
    tables = {(r.phase, r.name) for r in got if r.kind == "table"}
    assert ("before", "lottery") in tables and ("after", "lottery") not in tables
