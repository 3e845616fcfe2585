from pyspark.sql import functions as F

from cohortlens.operators.codes import CodeLookup, effective_code_list, match_codes

CODES = [
    ("depression", "gp", "prefix", "E2B."),
    ("sleep_apnea", "gp", "prefix", "Fy03"),
    ("depression", "hospital", "prefix", "F32"),
    ("depression", "hospital", "exact", "F32A"),
    ("anxiety", "hospital", "exact", "E20"),
    ("other", "hospital", "prefix", "E2"),
]
SCHEMA = "concept string, source string, match string, code string"


def _lookup(spark):
    return CodeLookup(spark.createDataFrame(CODES, SCHEMA))


def test_dot_is_literal_and_case_sensitive(spark):
    recs = spark.createDataFrame(
        [(1, "E2B.1"), (2, "E2BX1"), (3, "Fy03."), (4, "FY03."), (5, None), (6, "E2B")],
        "alf_pe long, code string",
    )
    out = match_codes(recs, "code", "gp", _lookup(spark)).select("alf_pe", "concept").collect()
    assert sorted((r.alf_pe, r.concept) for r in out) == [(1, "depression"), (3, "sleep_apnea")]


def test_one_row_per_record_and_concept(spark):
    recs = spark.createDataFrame(
        [(1, "F32A"), (1, "F32A"), (2, "E20"), (3, "F329"), (4, "f32a")], "alf_pe long, code string"
    )
    out = match_codes(recs, "code", "hospital", _lookup(spark)).select("alf_pe", "concept").collect()
    got = sorted((r.alf_pe, r.concept) for r in out)
    # repeated input rows stay repeated; a code may match two concepts
    assert got == [(1, "depression"), (1, "depression"), (2, "anxiety"), (2, "other"), (3, "depression")]


def test_dominated_entries_removed(spark):
    eff = effective_code_list(spark.createDataFrame(CODES, SCHEMA)).collect()
    codes = {(r.concept, r.code) for r in eff}
    assert ("depression", "F32A") not in codes
    assert ("depression", "F32") in codes
    assert ("anxiety", "E20") in codes


def test_driver_and_distributed_reductions_agree(spark):
    from cohortlens.operators.codes import _effective_rows

    df = spark.createDataFrame(CODES, SCHEMA)
    small = CodeLookup(df)
    large = CodeLookup(df, limit=1)
    assert small.is_local and not large.is_local
    distributed = sorted(tuple(r) for r in effective_code_list(df).collect())
    assert sorted(_effective_rows([tuple(r) for r in df.collect()])) == distributed
    assert sorted(tuple(r) for r in large.frame().collect()) == distributed
    assert small.prefix_lengths(["hospital"]) == large.prefix_lengths(["hospital"])


def test_plan_is_map_side(spark):
    recs = spark.range(100).select(F.col("id").alias("alf_pe"), F.lit("F321").alias("code"))
    plan = match_codes(recs, "code", "hospital", _lookup(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan


def test_code_filter_reaches_every_scan(spark, sf0001):
    from cohortlens.plans.study import CohortStudy

    study = CohortStudy.from_dir(spark, sf0001)
    for source in ("hospital", "emergency", "gp"):
        plan = study.matches([source], ["asthma", "anxiety"])._jdf.queryExecution().toString()
        pushed = plan[plan.rindex("PushedFilters"):]
        assert "StringStartsWith" in pushed or "In(" in pushed or "EqualTo" in pushed, source


def test_code_filter_keeps_every_match_of_a_long_list(spark):
    from cohortlens.operators import codes

    entries = [("exact", f"A{i:03d}") for i in range(500)] + [("prefix", "Bx")]
    records = spark.createDataFrame([("A007",), ("A499",), ("Bxy",), ("Cxy",), (None,)], "code string")
    kept = {r.code for r in records.filter(codes.may_match("code", entries)).collect()}
    assert {"A007", "A499", "Bxy"} <= kept and "Cxy" not in kept
    assert codes.may_match("code", [("prefix", "")]) is None
    assert records.filter(codes.may_match("code", [])).count() == 0
