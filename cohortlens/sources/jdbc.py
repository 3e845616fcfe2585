"""Reading the record extracts from a relational database over JDBC.

Where the extracts sit in a database rather than in Parquet deliveries, each
table is read in parallel: the person key's range is cut into
``num_partitions`` strides and every stride is one query on its own
connection, so no single task streams a whole table (rows with a NULL key go
with the first stride).  The declared column types are imposed with
``customSchema`` and then checked exactly as for Parquet, and the result is
the same ``Extracts`` the study is built on, so every query runs unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.tables import RECORD_TABLES, SCHEMAS, Extracts, check_schema

# the column each record table is split on; the code list is read in one piece
PARTITION_COLUMNS = {name: "alf_pe" for name in RECORD_TABLES}


def reader_options(
    url: str,
    table: str,
    name: str,
    properties: dict[str, str] | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 64,
    fetch_size: int = 10_000,
) -> dict[str, str]:
    """Options of one JDBC read of table ``table`` holding extract ``name``.

    ``bounds`` is the (min, max) of the partition column; without it the
    table is read by one query.
    """
    opts = dict(properties or {})
    opts.update({
        "url": url,
        "dbtable": table,
        "fetchsize": str(fetch_size),
        "preferTimestampNTZ": "true",
        "customSchema": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[name].fields),
    })
    column = PARTITION_COLUMNS.get(name)
    if column and bounds is not None and bounds[0] is not None and bounds[1] is not None:
        lo, hi = int(bounds[0]), int(bounds[1])
        opts.update({
            "partitionColumn": column,
            "lowerBound": str(lo),
            "upperBound": str(max(hi, lo + 1)),
            "numPartitions": str(max(1, num_partitions)),
        })
    return opts


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties=None) -> tuple:
    """(min, max) of ``column``, computed by the database in one small query."""
    opts = dict(properties or {})
    opts.update({"url": url, "query": f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"})
    row = spark.read.format("jdbc").options(**opts).load().first()
    return (row["lo"], row["hi"]) if row is not None else (None, None)


def read_extract(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 64,
) -> DataFrame:
    """One extract read in parallel strides of its person key, with its declared schema checked."""
    column = PARTITION_COLUMNS.get(name)
    bounds = key_bounds(spark, url, table, column, properties) if column else None
    opts = reader_options(url, table, name, properties, bounds, num_partitions)
    df = spark.read.format("jdbc").options(**opts).load()
    df = df.select(*[F.col(f.name) for f in SCHEMAS[name].fields])
    return check_schema(df, SCHEMAS[name], name)


def load_extracts_jdbc(
    spark: SparkSession,
    url: str,
    tables: dict[str, str] | None = None,
    properties: dict[str, str] | None = None,
    num_partitions: int = 64,
) -> Extracts:
    """The five extracts and the code list from a database.

    ``tables`` maps extract names (``gp_event``, ``hosp_diag``, ``ed_attend``,
    ``death_reg``, ``person_demog``, ``code_list``) to table names in the
    database; by default they are the same.  Credentials go in
    ``properties`` (``user``, ``password``, ``driver``), never in the URL.
    """
    names = {n: n for n in (*RECORD_TABLES, "code_list")} | dict(tables or {})

    def read(n: str) -> DataFrame:
        return read_extract(spark, url, names[n], n, properties, num_partitions)

    return Extracts(
        gp=read("gp_event"),
        hospital=read("hosp_diag"),
        emergency=read("ed_attend"),
        deaths=read("death_reg"),
        demographics=read("person_demog"),
        codes=read("code_list"),
    )


def register_views(extracts: Extracts, prefix: str = "") -> list[str]:
    """Register the extracts as temporary views under their table names, for ``spark.sql``."""
    views = {
        "gp_event": extracts.gp,
        "hosp_diag": extracts.hospital,
        "ed_attend": extracts.emergency,
        "death_reg": extracts.deaths,
        "person_demog": extracts.demographics,
        "code_list": extracts.codes,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + n for n in views]
