import datetime as dt

import duckdb
import pandas as pd

TABLES = ["gp_event", "hosp_diag", "ed_attend", "death_reg", "person_demog", "code_list"]


def duck(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _v(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return v.date().isoformat() if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) or hasattr(v, "item"):
        f = float(v)
        return round(f, 6) + 0.0
    return str(v)


def rows(pdf):
    return sorted((tuple(_v(x) for x in r) for r in pdf.astype(object).itertuples(index=False)), key=repr)


def same(spark_df, duck_df):
    a = spark_df.toPandas()
    b = duck_df[list(a.columns)]
    return rows(a) == rows(b), len(a), len(b)
