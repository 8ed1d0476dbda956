"""Readers for the product tables and landed feed pages, each with a fixed schema.

A table is stored as Parquet at ``{location}/{name}.parquet``. Reading checks the
stored schema of every part file against the expected one first (footers only) and
fails on a missing column or a column of another type, so a broken export never
turns into silent NULLs. Only the expected columns are selected, which lets
Catalyst prune everything else at the scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type


class SchemaMismatch(ValueError):
    """A stored table lacks a required column or stores it with another type."""


def _s(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_STR, _LONG, _INT, _TS, _DATE = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.DateType()

USERS = _s(("id", _LONG), ("created_at", _TS), ("language", _STR))
AUTH_USERS = _s(("id", _LONG), ("raw_app_meta_data", _STR), ("created_at", _TS),
                ("last_sign_in_at", _TS))
ACTIVITY_LOGS = _s(("log_id", _LONG), ("user_id", _LONG), ("activity_date", _DATE),
                   ("category", _STR), ("status", _STR), ("created_at", _TS))
SUBSCRIPTIONS = _s(("subscription_id", _LONG), ("user_id", _LONG), ("status", _STR),
                   ("product_id", _STR), ("updated_at", _TS))
SUBSCRIPTION_PERIODS = _s(("period_id", _LONG), ("subscription_id", _LONG), ("user_id", _LONG),
                          ("status", _STR), ("started_at", _TS), ("ended_at", _TS))
USER_DEVICES = _s(("user_id", _LONG), ("platform", _STR), ("app_version", _STR), ("last_seen_at", _TS))
STREAKS = _s(("user_id", _LONG), ("current_streak", _INT), ("longest_streak", _INT),
             ("updated_at", _TS))
LOCATION_CACHE = _s(("location_key", _STR), ("response", _STR), ("created_at", _TS))

_COMMIT = T.StructType([
    T.StructField("sha", _STR),
    T.StructField("commit", T.StructType([
        T.StructField("author", T.StructType([T.StructField("name", _STR),
                                              T.StructField("date", _STR)])),
        T.StructField("message", _STR)])),
])
COMMIT_PAGES = _s(("page_id", _LONG), ("run_id", _LONG), ("repo", _STR), ("page_no", _INT),
                  ("fetched_at", _TS), ("commits", T.ArrayType(_COMMIT)))

_IOS_REVIEW = T.StructType([
    T.StructField("id", _STR),
    T.StructField("attributes", T.StructType([
        T.StructField("rating", _INT), T.StructField("title", _STR),
        T.StructField("body", _STR), T.StructField("territory", _STR),
        T.StructField("createdDate", _STR)])),
])
IOS_REVIEW_PAGES = _s(("page_id", _LONG), ("run_id", _LONG), ("page_no", _INT),
                      ("fetched_at", _TS), ("data", T.ArrayType(_IOS_REVIEW)),
                      ("links", T.StructType([T.StructField("next", _STR)])))

_USER_COMMENT = T.StructType([
    T.StructField("starRating", _INT), T.StructField("text", _STR),
    T.StructField("lastModified", T.StructType([T.StructField("seconds", _LONG)])),
    T.StructField("deviceMetadata", T.StructType([T.StructField("productName", _STR)])),
])
_PLAY_REVIEW = T.StructType([
    T.StructField("reviewId", _STR), T.StructField("authorName", _STR),
    T.StructField("comments", T.ArrayType(T.StructType([
        T.StructField("userComment", _USER_COMMENT),
        T.StructField("developerComment", T.StructType([T.StructField("text", _STR)]))]))),
])
PLAY_REVIEW_PAGES = _s(("page_id", _LONG), ("run_id", _LONG), ("fetched_at", _TS),
                       ("reviews", T.ArrayType(_PLAY_REVIEW)))

SHEET_ROWS = _s(("row_id", _LONG), ("fetched_at", _TS), ("cells", T.ArrayType(_STR)))

_METRIC = T.StructType([
    T.StructField("metric", _STR),
    T.StructField("decimalValue", T.StructType([T.StructField("value", _STR)])),
    T.StructField("value", _STR),
])
VITALS_ROWS = _s(("row_id", _LONG), ("metric_set", _STR), ("fetched_at", _TS),
                 ("start_time", T.StructType([T.StructField("year", _INT),
                                              T.StructField("month", _INT),
                                              T.StructField("day", _INT)])),
                 ("metrics", T.ArrayType(_METRIC)))

SNAPSHOT_SECTIONS = _s(("section", _STR), ("refreshed_at", _TS), ("payload", _STR))

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "auth_users": AUTH_USERS,
    "activity_logs": ACTIVITY_LOGS,
    "subscriptions": SUBSCRIPTIONS,
    "subscription_periods": SUBSCRIPTION_PERIODS,
    "user_devices": USER_DEVICES,
    "streaks": STREAKS,
    "location_cache": LOCATION_CACHE,
    "commit_pages": COMMIT_PAGES,
    "ios_review_pages": IOS_REVIEW_PAGES,
    "play_review_pages": PLAY_REVIEW_PAGES,
    "sheet_rows": SHEET_ROWS,
    "vitals_rows": VITALS_ROWS,
    "snapshot_sections": SNAPSHOT_SECTIONS,
}


def _strip(dt: T.DataType) -> T.DataType:
    """The type with every nullability flag set, for comparison."""
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _strip(f.dataType), True) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(_strip(dt.keyType), _strip(dt.valueType), True)
    return dt


def check_schema(actual: T.StructType, expected: T.StructType, name: str = "table") -> None:
    """Raise :class:`SchemaMismatch` unless every expected column exists with its type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in expected.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif _strip(have[f.name]) != _strip(f.dataType):
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def _footer_problem(path: str, expected: T.StructType, name: str) -> str | None:
    """What is wrong with one part file's columns. Those named in its path are partition columns."""
    files, at = FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    have = pq.read_schema(at, filesystem=files)
    wanted = T.StructType([f for f in expected.fields if f"/{f.name}=" not in path])
    try:
        check_schema(T.StructType([T.StructField(f.name, from_arrow_type(have.field(f.name).type))
                                   for f in wanted.fields if f.name in have.names]), wanted, name)
    except SchemaMismatch as exc:
        return f"{exc} in {path}"


# Part files already checked by this process. They never change once written, so a job that
# reads the same tables again, or a table with new files, only pays for what is new.
_CHECKED: set[int] = set()


def check_part_files(raw: DataFrame, expected: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` if any part file lacks a column or stores another type.

    Spark takes a table's schema from one part file and fills what others lack with NULLs.
    The tasks of a small job read the footers of all files not seen before, no data. Storage
    that only Spark can open is checked through Spark, several files at a time.
    """
    files = raw.inputFiles()
    if len(files) < 2:
        return
    mark = {path: hash((path, expected.json())) for path in files}
    files = [path for path in files if mark[path] not in _CHECKED]
    if not files:
        return
    spark = raw.sparkSession

    def problems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_footer_problem(path, expected, name) for path in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_pydict({"problem": pa.array([x for x in found if x], pa.string())})

    def through_spark(path: str) -> None:
        own = [f for f in expected.fields if f"/{f.name}=" not in path]
        check_schema(spark.read.parquet(path).schema, T.StructType(own), f"{name} in {path}")

    try:
        FileSystem.from_uri(files[0].replace("s3a://", "s3://", 1))
        opens = True
    except (pa.ArrowException, OSError):  # an unknown scheme, or HDFS without its native library
        opens = False
    if opens:
        paths = spark.createDataFrame([(f,) for f in files], "path string").repartition(-(-len(files) // 100))
        wrong = paths.mapInArrow(problems, "problem string").take(1)
        if wrong:
            raise SchemaMismatch(wrong[0].problem)
    else:
        with ThreadPoolExecutor(16) as pool:
            list(pool.map(through_spark, files))
    _CHECKED.update(mark[path] for path in files)


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


CATALOG = "catalog:"


def read_table(spark: SparkSession, location: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one stored table with its expected schema, failing on a mismatch.

    ``location`` is a folder of Parquet tables, or ``catalog:<database>`` (or just
    ``catalog:``) for tables registered in the session catalog, such as
    partitioned tables of a metastore.
    """
    expected = schema or SCHEMAS[name]
    if location.startswith(CATALOG):
        database = location[len(CATALOG):].strip(".")
        raw = spark.table(f"{database}.{name}" if database else name)
    else:
        raw = spark.read.parquet(table_path(location, name))
    check_schema(raw.schema, expected, name)
    check_part_files(raw, expected, name)
    return raw.select(*[raw[f.name] for f in expected.fields])


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str | None = None,
                    schema: T.StructType | None = None, partition_column: str | None = None,
                    lower: int | None = None, upper: int | None = None,
                    num_partitions: int | None = None,
                    options: dict[str, str] | None = None) -> DataFrame:
    """Read a table straight from the product database over JDBC.

    With ``partition_column`` (a numeric or date column such as the id) Spark
    reads ``num_partitions`` ranges between ``lower`` and ``upper`` in parallel
    instead of one connection pulling every row. The result is checked against
    the expected schema like a stored table (``name`` picks it from
    :data:`SCHEMAS`), and only the expected columns are kept.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        if lower is None or upper is None:
            raise ValueError(f"reading {table} by ranges of {partition_column} needs its lower and upper bound")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions or 1)))
    raw = reader.load()
    expected = schema or SCHEMAS[name or table]
    check_schema(raw.schema, expected, table)
    return raw.select(*[raw[f.name] for f in expected.fields])


def read_activity_logs(spark: SparkSession, location: str) -> DataFrame:
    """The check-in log, every stored row unchanged (repeats included)."""
    return read_table(spark, location, "activity_logs")


class Tables:
    """Lazy access to the stored tables under one location.

    ``available`` names the tables that may be used; None allows all.
    """

    def __init__(self, spark: SparkSession, location: str, available=None):
        self.available = None if available is None else set(available)
        self.spark = spark
        self.location = location
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.location, name)
        return self._cache[name]

    def offers(self, name: str) -> bool:
        return self.available is None or name in self.available

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)
