import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlens.plans.study import ALL_FLAGS, CohortStudy
from cohortlens.sources import incremental, ingest
from cohortlens.sources.tables import SchemaMismatch, check_schema, load, SCHEMAS
from cohortlens.streaming import flags as streams


def test_schema_mismatch_fails(spark, sf0001):
    df = load(spark, sf0001, "gp_event").withColumnRenamed("event_cd", "code")
    with pytest.raises(SchemaMismatch):
        check_schema(df, SCHEMAS["gp_event"], "gp_event")


def test_incremental_merge_stop_resume_equals_latest(spark, sf0001):
    target = tempfile.mkdtemp(prefix="cohortlens-merge-")
    src = load(spark, sf0001, "gp_event")
    incremental.merge_batches(src, target, max_days=40)
    part = incremental.committed_state(spark, target)
    out = incremental.merge_batches(src, target)
    expected = ingest.latest_version(src, "event_id", "load_ts")
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0
    whole = incremental.committed_state(spark, target)
    assert whole.last_load > part.last_load and whole.version > part.version
    # merging again changes nothing
    assert incremental.merge_batches(src, target).count() == out.count()
    assert incremental.committed_state(spark, target) == whole


def test_flag_stream_resumes_to_batch_result(spark, sf0001):
    root = tempfile.mkdtemp(prefix="cohortlens-stream-")
    inbox = os.path.join(root, "inbox")
    tables = ["hosp_diag", "ed_attend", "gp_event"]
    for t in tables:
        os.makedirs(os.path.join(inbox, f"{t}.parquet"))
    shutil.copyfile(os.path.join(sf0001, "code_list.parquet"), os.path.join(inbox, "code_list.parquet"))
    # deliver each extract in two parts, the second after a stop
    for part in (0, 1):
        for t in tables:
            df = load(spark, sf0001, t)
            piece = df.filter((F.hour("load_ts") % 2) == part)
            tmp = os.path.join(root, f"tmp-{t}-{part}")
            piece.coalesce(1).write.parquet(tmp)
            for f in os.listdir(tmp):
                if f.endswith(".parquet"):
                    shutil.copyfile(os.path.join(tmp, f), os.path.join(inbox, f"{t}.parquet", f"part{part}-{f}"))
        got = streams.run_factor_flags_stream(
            spark, inbox, os.path.join(root, "out"), os.path.join(root, "ckpt"), ALL_FLAGS, max_files=1
        )
    # the fold of the first run is read instead of its updates
    assert len(os.listdir(os.path.join(root, "out", "current"))) == 2
    batch = CohortStudy.from_dir(spark, sf0001).factor_flags().select("alf_pe", *ALL_FLAGS)
    assert got.select("alf_pe", *ALL_FLAGS).exceptAll(batch).count() == 0
    assert batch.exceptAll(got.select("alf_pe", *ALL_FLAGS)).count() == 0


def _delivery_of_small_files(spark, root):
    """Made-up records, three of each extract, each in a file of its own."""
    inbox = os.path.join(root, "inbox")
    # person, code and date of each record
    records = {
        "gp_event": [(1, "H33..", "2015-03-01"), (1, "H331.", "2012-05-09"), (2, "137R.", None)],
        "hosp_diag": [(2, "J459", "2019-01-02"), (3, "U071", "2020-04-01"), (None, "J459", "2011-01-01")],
        "ed_attend": [(3, "OB1", "2018-01-01"), (1, "OB1", "2018-01-01"), (4, "XX9", "2018-01-01")],
    }
    for table, rows in records.items():
        _, code, date = streams.STREAM_SOURCES[table]
        for person, cd, day in rows:
            known = {"alf_pe": F.lit(person), code: F.lit(cd), date: F.lit(day)}
            row = spark.range(0, 1, 1, 1).select(
                *[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[table]]
            )
            row.write.mode("append").parquet(os.path.join(inbox, f"{table}.parquet"))
    codes = [
        ("asthma", "gp", "prefix", "H33"), ("asthma", "hospital", "prefix", "J45"), ("covid", "hospital", "exact", "U071"),
        ("smoking", "gp", "exact", "137R."), ("obesity", "emergency", "exact", "OB1"), ("gerd", "hospital", "prefix", "U07"),
    ]
    spark.createDataFrame(codes, SCHEMAS["code_list"]).write.parquet(os.path.join(inbox, "code_list.parquet"))
    return inbox


def _batches(out):
    return len([d for d in os.listdir(os.path.join(out, "updates")) if d.startswith("batch=")])


def test_flag_stream_takes_small_files_together(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="cohortlens-stream-")
    inbox = _delivery_of_small_files(spark, root)
    # all files fit one batch; with a limit of one byte each batch takes one file of each extract
    for limit, batches in ((streams.BATCH_BYTES, 1), (1, 3)):
        monkeypatch.setattr(streams, "BATCH_BYTES", limit)
        out, ckpt = os.path.join(root, f"out{batches}"), os.path.join(root, f"ckpt{batches}")
        got = streams.run_factor_flags_stream(spark, inbox, out, ckpt, ["smoking", "obesity", "gerd"])
        assert sorted(map(tuple, got.collect())) == [(1, 0, 1, 0), (2, 1, 0, 0), (3, 0, 1, 1)]
        assert _batches(out) == batches


def test_onset_stream_equals_the_batch_result(spark, sf0001):
    root = tempfile.mkdtemp(prefix="cohortlens-stream-")
    how = (os.path.join(root, "out"), os.path.join(root, "ckpt"), ["asthma", "covid"])
    got = streams.run_first_onset_stream(spark, sf0001, *how)
    study = CohortStudy.from_dir(spark, sf0001)
    want = {(r[0], c): r[1] for c, df in (("asthma", study.index_dates()), ("covid", study.exposure_dates())) for r in df.collect()}
    assert {(r.alf_pe, r.concept): r.first_dt for r in got.collect()} == want
    # nothing new: the next run finds the same
    assert streams.run_first_onset_stream(spark, sf0001, *how).exceptAll(got).count() == 0


def test_onset_stream_takes_small_files_together(spark):
    root = tempfile.mkdtemp(prefix="cohortlens-stream-")
    inbox, out = _delivery_of_small_files(spark, root), os.path.join(root, "out")
    got = streams.run_first_onset_stream(spark, inbox, out, os.path.join(root, "ckpt"), ["asthma", "covid"])
    assert sorted((r.alf_pe, r.concept, str(r.first_dt)) for r in got.collect()) == [
        (1, "asthma", "2012-05-09"), (2, "asthma", "2019-01-02"), (3, "covid", "2020-04-01")
    ]
    assert _batches(out) == 1


def test_jdbc_reads_are_split_on_the_person_key():
    from cohortlens.sources import jdbc

    opts = jdbc.reader_options("jdbc:postgresql://db/records", "public.gp_event", "gp_event",
                               {"user": "reader"}, bounds=(10, 5_000_000), num_partitions=32)
    assert opts["partitionColumn"] == "alf_pe"
    assert (opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == ("10", "5000000", "32")
    assert opts["preferTimestampNTZ"] == "true" and opts["user"] == "reader"
    assert opts["customSchema"].startswith("event_id bigint, alf_pe bigint, event_cd string")
    # the code list is small and read by one query; an empty table has no bounds
    assert "partitionColumn" not in jdbc.reader_options("jdbc:x", "code_list", "code_list")
    assert "partitionColumn" not in jdbc.reader_options("jdbc:x", "t", "death_reg", bounds=(None, None))


def test_registered_views_answer_sql(spark, sf0001):
    from cohortlens.sources import jdbc
    from cohortlens.sources.tables import load_extracts

    names = jdbc.register_views(load_extracts(spark, sf0001), prefix="t_")
    assert "t_gp_event" in names
    n = spark.sql("SELECT count(*) AS n FROM t_code_list").first().n
    assert n == load(spark, sf0001, "code_list").count()


def test_small_batches_leave_the_base_as_it_is(spark):
    # made-up rows: the second delivery updates key 1, has a stale row of key 2, a copy, a new and a NULL key
    schema = "event_id long, load_ts string, v string"
    first = [(i, f"2020-01-0{1 + i % 3} 08:00:00", f"v{i}") for i in range(40)]
    later = [(1, "2020-02-01 08:00:00", "new"), (2, "2019-01-01 08:00:00", "stale"), (99, "2020-02-01 08:00:00", "n"),
             (99, "2020-02-01 08:00:00", "n"), (None, "2020-02-02 08:00:00", "none"), (5, None, "no time")]
    target = tempfile.mkdtemp(prefix="cohortlens-merge-")
    states = []
    for rows in (first, first + later):
        df = spark.createDataFrame(rows, schema).withColumn("load_ts", F.to_timestamp_ntz("load_ts"))
        out = incremental.merge_batches(df, target)
        states.append(incremental.committed_state(spark, target))
    assert states[0].base == states[1].base and not states[0].changes and len(states[1].changes) == 1
    want = {r[0]: r[2] for r in first} | {1: "new", 99: "n", None: "none"}
    assert sorted(((r.event_id, r.v) for r in out.collect()), key=repr) == sorted(want.items(), key=repr)


def test_merge_applies_rows_that_arrive_later_on_a_committed_day(spark):
    # made-up events: the second delivery adds a correction and a new event on the day already merged
    schema = "event_id long, load_ts string, v string"
    first = [(1, "2020-01-01 08:00:00.000001", "a"), (2, "2020-01-02 09:00:00", "b")]
    later = first + [(1, "2020-01-02 10:00:00", "a2"), (3, "2020-01-02 11:00:00", "c")]
    target = tempfile.mkdtemp(prefix="cohortlens-merge-")
    for rows, want in ((first, {1: "a", 2: "b"}), (later, {1: "a2", 2: "b", 3: "c"})):
        df = spark.createDataFrame(rows, schema).withColumn("load_ts", F.to_timestamp_ntz("load_ts"))
        out = incremental.merge_batches(df, target)
        assert {r.event_id: r.v for r in out.collect()} == want
    assert incremental.committed_state(spark, target).last_load == "2020-01-02 11:00:00"
