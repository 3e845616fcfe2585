"""Declared schemas of the record extracts and loaders that check them.

Every extract is read with column pruning left to Catalyst: callers select the
columns they need and Parquet only decodes those.  ``load`` checks the stored
schema against the declared one and fails on a mismatch instead of letting a
renamed or retyped column flow silently into the cohort.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _D, _F = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # primary-care events; corrected records are re-sent under the same event_id
    "gp_event": _schema(
        ("event_id", _L), ("alf_pe", _L), ("event_cd", _S), ("event_val", _F),
        ("event_dt", _D), ("prac_cd", _S), ("load_ts", _TS),
    ),
    # hospital diagnoses, one row per diagnosis of an episode
    "hosp_diag": _schema(
        ("spell_num", _L), ("alf_pe", _L), ("prov_unit_cd", _S), ("admis_dt", _D),
        ("epi_num", _I), ("start_date", _D), ("diag_num", _I), ("diag_cd_1234", _S),
        ("load_ts", _TS),
    ),
    # emergency department attendances
    "ed_attend": _schema(
        ("attend_id", _L), ("alf_pe", _L), ("site_cd", _S), ("arr_ts", _TS),
        ("disch_ts", _TS), ("diag_cd_1", _S), ("diag_cd_2", _S), ("complaint_txt", _S),
        ("load_ts", _TS),
    ),
    # death registrations; amended registrations add a row
    "death_reg": _schema(
        ("alf_pe", _L), ("death_dt", _D), ("reg_dt", _D),
        ("deathcause_diag_underlying_cd", _S),
        *[(f"deathcause_diag_{i}_cd", _S) for i in range(1, 7)],
        ("load_ts", _TS),
    ),
    # registrations with demographics; a person may have several rows
    "person_demog": _schema(
        ("alf_pe", _L), ("wob", _D), ("gndr_cd", _I), ("lsoa2011_cd", _S),
        ("reg_start_dt", _D), ("reg_end_dt", _D),
    ),
    # concept definitions: concept, source, match kind ('prefix'/'exact'), code
    "code_list": _schema(("concept", _S), ("source", _S), ("match", _S), ("code", _S)),
}

RECORD_TABLES = ("gp_event", "hosp_diag", "ed_attend", "death_reg", "person_demog")


class SchemaMismatch(ValueError):
    """Raised when a stored table does not have its declared columns and types."""


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    """Fail unless ``df`` has exactly the declared column names and types, in order."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if got != want:
        missing = [n for n, _ in want if n not in dict(got)]
        extra = [n for n, _ in got if n not in dict(want)]
        wrong = [
            f"{n}: {dict(got)[n].simpleString()} != {t.simpleString()}"
            for n, t in want
            if n in dict(got) and dict(got)[n] != t
        ]
        raise SchemaMismatch(
            f"table {name!r} does not match its declared schema; "
            f"missing={missing} extra={extra} wrong_type={wrong}"
        )
    return df


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one extract from ``base_dir/<name>.parquet`` and check its schema."""
    df = spark.read.parquet(table_path(base_dir, name))
    if check and name in SCHEMAS:
        check_schema(df, SCHEMAS[name], name)
    return df


@dataclass(frozen=True)
class Extracts:
    """The five record extracts and the code list of one delivery."""

    gp: DataFrame
    hospital: DataFrame
    emergency: DataFrame
    deaths: DataFrame
    demographics: DataFrame
    codes: DataFrame


def load_extracts(spark: SparkSession, base_dir: str) -> Extracts:
    """All tables of a delivery; their schemas are read side by side."""
    tables = {
        "gp": "gp_event", "hospital": "hosp_diag", "emergency": "ed_attend", "deaths": "death_reg",
        "demographics": "person_demog", "codes": "code_list",
    }
    with ThreadPoolExecutor(len(tables)) as pool:
        return Extracts(**dict(zip(tables, pool.map(lambda name: load(spark, base_dir, name), tables.values()))))
