import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

TABLES = ["users", "auth_users", "activity_logs", "subscriptions", "subscription_periods", "user_devices", "streaks", "location_cache",
          "commit_pages", "ios_review_pages", "play_review_pages", "sheet_rows", "vitals_rows",
          "snapshot_sections"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    work = tempfile.mkdtemp(prefix="habitlens-tests-")
    s = (SparkSession.builder.master("local[4]").appName("habitlens-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield s


@pytest.fixture(scope="session")
def duck():
    import duckdb

    def connect(location: str):
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            path = os.path.join(location, f"{t}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        return con
    return connect
