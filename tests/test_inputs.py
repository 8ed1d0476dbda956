"""Input that looks almost right: text that is not JSON, sealed text that does not fit, one store only."""

import json

import pytest
from pyspark.sql import functions as F

from habitlens.functions.expressions import provider_of
from habitlens.plans import snapshot
from habitlens.sources import tables
from habitlens.sources.tables import STREAKS, SchemaMismatch, read_table
from habitlens.streaming.jobs import stream_table
from tests.conftest import data_dir

KEY = bytes(range(1, 33))  # made up for the tests


@pytest.mark.parametrize("text, provider", [
    ('{"provider":"google"}', "google"), (' {"a": [1], "provider": "g\\u00fc"} ', "gü"), ('{"provider":null}', None), ("{}", None), (None, None), ("", None),
    ("{'provider':'google'}", None), ('{"provider":"google"} xyz', None), ('{"provider":"google"},{"provider":"apple"}', None), ('{"a":NaN,"provider":"google"}', None),
    ('{"provider":"google"', None), ('["google"]', None)])
def test_provider_needs_one_valid_json_object(spark, text, provider):
    assert spark.createDataFrame([(text,)], "raw string").select(provider_of("raw")).first()[0] == provider


def test_one_store_is_refreshed_alone(spark, tmp_path):
    work = str(tmp_path / "run")
    location = data_dir("sf0.001")
    before = {r.section: json.loads(r.payload) for r in snapshot.read_previous_snapshot(spark, location).collect()}
    snapshot.scheduled_refresh(spark, location, available=["ios_review_pages"], work=work)
    after = {r.section: json.loads(r.payload) for r in spark.read.parquet(f"{work}/snapshot_plain").collect()}
    assert after["stores"]["play"] == before["stores"]["play"] and after["stores"]["ios"] != before["stores"].get("ios")


@pytest.mark.parametrize("spoil", [lambda df: df.drop("longest_streak"), lambda df: df.withColumn("longest_streak", F.col("longest_streak").cast("string"))])
def test_one_part_file_with_other_columns_fails_the_read(spark, tmp_path, spoil):
    streaks = read_table(spark, data_dir("sf0.001"), "streaks")
    path = f"{tmp_path}/streaks.parquet"
    for _ in range(3):
        streaks.coalesce(1).write.mode("append").parquet(path)
    assert read_table(spark, str(tmp_path), "streaks").count() == 3 * streaks.count()
    spoil(streaks).coalesce(1).write.mode("append").parquet(path)
    for read in (read_table, stream_table):
        with pytest.raises(SchemaMismatch, match="longest_streak"):
            read(spark, str(tmp_path), "streaks")


def test_partition_columns_need_not_be_in_the_files(spark, tmp_path):
    logs = read_table(spark, data_dir("sf0.001"), "activity_logs").where("activity_date >= '2026-06-01'")
    logs.write.partitionBy("activity_date").parquet(f"{tmp_path}/activity_logs.parquet")
    assert read_table(spark, str(tmp_path), "activity_logs").exceptAll(logs).count() == 0


def test_each_file_is_checked_once_on_any_storage(spark, tmp_path, monkeypatch):
    streaks = read_table(spark, data_dir("sf0.001"), "streaks")
    path = f"{tmp_path}/streaks.parquet"
    land = lambda rows: rows.coalesce(1).write.mode("append").parquet(path)
    asked = []

    class OnlySpark:
        @staticmethod
        def from_uri(uri):
            asked.append(uri)
            raise OSError("native library missing")

    monkeypatch.setattr(tables, "FileSystem", OnlySpark)
    for _ in range(2):
        land(streaks)
    for _ in range(3):
        assert read_table(spark, str(tmp_path), "streaks").count() == 2 * streaks.count()
    assert len(asked) == 1
    land(streaks.drop("longest_streak"))
    with pytest.raises(SchemaMismatch, match="longest_streak"):
        read_table(spark, str(tmp_path), "streaks")


def test_ranges_without_bounds_are_refused(spark):
    with pytest.raises(ValueError, match="bound"):
        tables.read_jdbc_table(spark, "jdbc:none", "users", partition_column="id", num_partitions=4)
