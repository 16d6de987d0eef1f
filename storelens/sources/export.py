"""The daily web-analytics export: declared schemas and validated readers.

An export directory holds one Parquet dataset per table, ``<dir>/<table>.parquet`` (a file
or a directory of part files). Each table has a declared Spark schema; ``read_table``
checks the files' own schema against it (a footer read, no data scan) and fails on any
missing column or changed type, then reads with the declared schema so that downstream
plans never depend on inference.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """The files of an export table do not carry the declared schema."""


S, L, D, B, TS = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PARAM_VALUE = _struct(("string_value", S), ("int_value", L), ("float_value", D), ("double_value", D))
EVENT_PARAM = _struct(("key", S), ("value", PARAM_VALUE))
ITEM = _struct(
    ("item_id", S), ("item_name", S), ("item_category", S), ("price_in_usd", D),
    ("quantity", L), ("item_list_name", S), ("item_list_index", S),
)

GA_EVENTS = _struct(
    ("event_date", S),
    ("event_timestamp", TS),
    ("event_name", S),
    ("event_params", T.ArrayType(EVENT_PARAM, True)),
    ("batch_page_id", L),
    ("batch_event_index", L),
    ("user_id", S),
    ("user_pseudo_id", S),
    ("user_first_touch_timestamp", TS),
    ("device", _struct(("category", S), ("operating_system", S), ("operating_system_version", S),
                       ("browser", S), ("language", S))),
    ("geo", _struct(("continent", S), ("country", S), ("region", S), ("city", S))),
    ("traffic_source", _struct(("name", S), ("medium", S), ("source", S))),
    ("stream_id", S),
    ("platform", S),
    ("ecommerce", _struct(("transaction_id", S), ("purchase_revenue_in_usd", D),
                          ("total_item_quantity", L), ("unique_items", L))),
    ("items", T.ArrayType(ITEM, True)),
)

GA_USERS = _struct(
    ("user_pseudo_id", S),
    ("last_updated_date", S),
    ("stream_id", S),
    ("user_id", S),
    ("user_info", _struct(("last_active_timestamp_micros", L), ("user_first_touch_timestamp_micros", L))),
    ("device", _struct(("category", S), ("operating_system", S), ("browser", S), ("language", S))),
    ("geo", _struct(("country", S), ("region", S), ("city", S))),
    ("audiences", T.ArrayType(_struct(("id", L), ("name", S), ("membership_start_timestamp_micros", L)), True)),
)

SORT_EXPOSURES = _struct(
    ("exposure_id", L), ("experiment_id", S), ("variant", S), ("user_pseudo_id", S),
    ("ga_session_id", L), ("category_path", S), ("exposed_at", TS), ("logged_at", TS),
)

PRODUCT_CATALOG = _struct(
    ("item_id", S), ("item_name", S), ("item_brand", S), ("item_category", S), ("item_category2", S),
    ("category_path", S), ("price_in_usd", D), ("is_active", B), ("listed_at", TS),
)

EXPORT_SCHEMAS: dict[str, T.StructType] = {
    "ga_events": GA_EVENTS,
    "ga_users": GA_USERS,
    "sort_exposures": SORT_EXPOSURES,
    "product_catalog": PRODUCT_CATALOG,
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _shape(dt: T.DataType):
    """A data type with nullability stripped, for comparison."""
    if isinstance(dt, T.StructType):
        return ("struct", tuple((f.name, _shape(f.dataType)) for f in dt.fields))
    if isinstance(dt, T.ArrayType):
        return ("array", _shape(dt.elementType))
    if isinstance(dt, T.MapType):
        return ("map", _shape(dt.keyType), _shape(dt.valueType))
    return dt.simpleString()


def check_schema(found: T.StructType, declared: T.StructType, table: str) -> None:
    """Raise SchemaMismatch unless every declared column exists with the declared type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif _shape(have[f.name]) != _shape(f.dataType):
            problems.append(f"{f.name}: expected {f.dataType.simpleString()}, found {have[f.name].simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def check_files(spark: SparkSession, paths: Sequence[str], table: str, at_once: int = 16) -> None:
    """Raise SchemaMismatch unless every file below ``paths`` has the declared schema of ``table``.

    Reading several files together would fill a column that one of them lacks with NULL. Only footers are read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "[!_.]*").load(list(paths)).select("path")

    def problem(path: str) -> str | None:
        try:
            check_schema(spark.read.parquet(path).schema, EXPORT_SCHEMAS[table], path)
        except SchemaMismatch as e:
            return str(e)
        return None

    with ThreadPoolExecutor(at_once) as pool:
        problems = [p for p in pool.map(problem, sorted(r["path"] for r in files.collect())) if p]
    if problems:
        raise SchemaMismatch("\n".join(problems))


def read_table(spark: SparkSession, data_dir: str, table: str, validate: bool = True) -> DataFrame:
    """Read one export table with its declared schema."""
    path = table_path(data_dir, table)
    return read_path(spark, path, table, validate)


def read_path(spark: SparkSession, path, table: str, validate: bool = True) -> DataFrame:
    """Read Parquet files at ``path`` (a path or list of paths) as export table ``table``."""
    declared = EXPORT_SCHEMAS[table]
    paths = [path] if isinstance(path, str) else list(path)
    if validate:
        check_schema(spark.read.parquet(*paths).schema, declared, table)
    return spark.read.schema(declared).parquet(*paths)
