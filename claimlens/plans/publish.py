"""Publishing: curated Parquet (flat and partitioned), the star files, and the warehouse tables.

Layout under a publish folder (each dataset is a root of versions, see
``claimlens.sources.versions``; a publish adds one new version to each)::

    curated/v=.../                   flat curated Parquet
    curated_by_type_state/v=.../     provider_type=.../state=.../part-*.parquet
    star/dim_provider/v=..., star/dim_procedure/v=..., star/fact_claims/v=...
    _report/v=.../                   row and column counts of the curated table
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens import schemas
from claimlens.operators import curate, reports, star
from claimlens.session import checkpoint_root, new_work_dir
from claimlens.sources.files import stamp
from claimlens.sources.rawcsv import read_csv_inferred, read_csv_typed, write_csv
from claimlens.sources.sinks import read_dataset, read_partitioned, write_dataset, write_partitioned
from claimlens.sources.tables import read_raw_claims, table_path
from claimlens.sources.versions import complete_children, current_version, new_version

WAREHOUSE_DATABASE = "claims_warehouse"


def curated_path(out_dir: str) -> str:
    return os.path.join(out_dir, "curated")


def partitioned_path(out_dir: str) -> str:
    return os.path.join(out_dir, "curated_by_type_state")


def star_path(out_dir: str, table: str) -> str:
    return os.path.join(out_dir, "star", table)


def publish_curated(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Curate ``raw`` and publish every output; returns the curated rows as published.

    The curated table is written once (its row count observed during that
    same write) and every other output is derived from the written copy, so
    the raw input is scanned once and all outputs agree.
    """
    seen = Observation("curated")
    curated = curate.curate(raw).observe(seen, F.count(F.lit(1)).alias("rows"))
    written = write_dataset(curated, curated_path(out_dir))
    published = spark.read.schema(schemas.CURATED_SCHEMA).parquet(written)
    write_partitioned(published, partitioned_path(out_dir), schemas.PARTITION_KEYS)
    write_dataset(star.dim_provider(published), star_path(out_dir, "dim_provider"))
    write_dataset(star.dim_procedure(published), star_path(out_dir, "dim_procedure"))
    write_dataset(star.fact_claims(published), star_path(out_dir, "fact_claims"))
    report = spark.createDataFrame([(int(seen.get["rows"]), len(published.columns))], "rows bigint, columns int")
    write_dataset(report, os.path.join(out_dir, "_report"))
    return published


def read_curated(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_dataset(spark, curated_path(out_dir), schemas.CURATED_SCHEMA)


def read_star(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    return read_dataset(spark, star_path(out_dir, table))


def curate_and_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_work_dir(spark, "publish")
    return publish_curated(spark, read_raw_claims(spark, data_dir), out_dir)


def partitioned_claims_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the curated claims partitioned by provider type then state and read them back whole."""
    out_dir = out_dir or new_work_dir(spark, "partitioned")
    curated = curate.curate(read_raw_claims(spark, data_dir))
    write_partitioned(curated, partitioned_path(out_dir), schemas.PARTITION_KEYS)
    return read_partitioned(spark, partitioned_path(out_dir), schemas.CURATED_SCHEMA)


def raw_csv_roundtrip(spark: SparkSession, data_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Land the raw claims as CSV with a header and read them back by header name, typed."""
    landed = new_version(raw_dir or new_work_dir(spark, "rawcsv"))
    write_csv(read_raw_claims(spark, data_dir), landed)
    return read_csv_typed(spark, landed, schemas.RAW_SCHEMA)


def csv_scan_inferred(spark: SparkSession, data_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Land the raw claims as CSV and scan them back with types inferred from the data."""
    landed = new_version(raw_dir or new_work_dir(spark, "rawcsv"))
    write_csv(read_raw_claims(spark, data_dir), landed)
    return read_csv_inferred(spark, landed)


# Warehouse -------------------------------------------------------------------


def _compatible(declared: T.DataType, found: T.DataType) -> bool:
    if declared == found:
        return True
    widening = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    return isinstance(declared, T.LongType) and isinstance(found, widening)


def check_star_file(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The current version's rows under the declared schema; raises on a missing or incompatible column."""
    path = current_version(spark, root)
    df = spark.read.parquet(path)
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in found:
            problems.append(f"missing {f.name}")
        elif not _compatible(f.dataType, found[f.name]):
            problems.append(f"{f.name} is {found[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{path}: " + "; ".join(problems))
    return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])


def load_warehouse(
    spark: SparkSession, star_dir: str, table_dir: str, database: str = WAREHOUSE_DATABASE
) -> DataFrame:
    """Validate all three star files, load their rows, then replace the tables.

    No table is touched until every file has passed its check and all rows are
    written at a new location under ``table_dir``. A load that stops before
    leaves the old tables as they were; no files are deleted.
    """
    checked = {name: check_star_file(spark, os.path.join(star_dir, name), s) for name, s in schemas.STAR_SCHEMAS.items()}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    loaded = {name: write_dataset(rows, os.path.join(table_dir, name)) for name, rows in checked.items()}
    for name, location in loaded.items():
        _point_table(spark, database, name, location)
    counts = [(name, spark.table(f"{database}.{name}").count()) for name in loaded]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def _point_table(spark: SparkSession, database: str, name: str, location: str) -> None:
    """Recreate a table with its declared schema over the rows at ``location``."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.STAR_SCHEMAS[name].fields)
    spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
    spark.sql(f"CREATE TABLE {database}.{name} ({cols}) USING parquet LOCATION '{location}'")


def _table_location(spark: SparkSession, table: str) -> str | None:
    if not spark.catalog.tableExists(table):
        return None
    return spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first().data_type


def warehouse_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_work_dir(spark, "warehouse")
    publish_curated(spark, read_raw_claims(spark, data_dir), out_dir)
    return load_warehouse(spark, os.path.join(out_dir, "star"), os.path.join(out_dir, "tables"))


def attach_warehouse(spark: SparkSession, table_dir: str, database: str = WAREHOUSE_DATABASE) -> None:
    """Point the session's tables to those loaded last under ``table_dir``; nothing is rewritten."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in schemas.STAR_SCHEMAS:
        location = current_version(spark, os.path.join(table_dir, name))
        # A version's folder name is its own, whatever form the catalog gives the path.
        if os.path.basename(location) != os.path.basename(_table_location(spark, f"{database}.{name}") or ""):
            _point_table(spark, database, name, location)


# Which drug and non-drug procedures are billed in facilities and offices, and what a service earns there.
PAYMENT_PER_SERVICE_STATEMENT = f"""
SELECT d.drug_indicator, d.place_of_service, count(DISTINCT d.hcpcs_code) AS procedures,
       round(sum(f.total_medicare_payment) / sum(f.total_services), 2) AS payment_per_service
FROM {WAREHOUSE_DATABASE}.dim_procedure d
JOIN {WAREHOUSE_DATABASE}.fact_claims f USING (hcpcs_code)
GROUP BY d.drug_indicator, d.place_of_service
"""


def query_warehouse(spark: SparkSession, table_dir: str, statement: str = PAYMENT_PER_SERVICE_STATEMENT) -> DataFrame:
    """Run ``statement`` over tables that were loaded before."""
    attach_warehouse(spark, table_dir)
    return spark.sql(statement)


def loaded_tables(spark: SparkSession, data_dir: str) -> str:
    """The folder with the tables that were loaded from these raw claims; loads them if no session has done so yet."""
    source = "-".join(map(str, stamp(spark, table_path(data_dir, "raw_claims"))))
    out_dir = os.path.join(checkpoint_root(spark), "claimlens", "loaded", hashlib.sha256(source.encode()).hexdigest())
    table_dir = os.path.join(out_dir, "tables")
    if any(not complete_children(spark, os.path.join(table_dir, name), "v=") for name in schemas.STAR_SCHEMAS):
        warehouse_load(spark, data_dir, out_dir)
    return table_dir


def leading_procedures_by_type(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The ten procedures that earn each provider type most, from the tables as they are loaded."""
    attach_warehouse(spark, table_dir or loaded_tables(spark, data_dir))
    fact, provider, procedure = (
        spark.table(f"{WAREHOUSE_DATABASE}.{name}") for name in ("fact_claims", "dim_provider", "dim_procedure")
    )
    return reports.leading_procedures(fact, provider, procedure)


def warehouse_sql(
    spark: SparkSession, data_dir: str, statement: str = PAYMENT_PER_SERVICE_STATEMENT, out_dir: str | None = None
) -> DataFrame:
    """Load the star tables from the raw claims, then run ``statement`` over them."""
    out_dir = out_dir or new_work_dir(spark, "warehouse")
    warehouse_load(spark, data_dir, out_dir)
    return query_warehouse(spark, os.path.join(out_dir, "tables"), statement)
