"""Lookups and case-name rules on worked examples."""

from rows import insurers_df, master_df, patients_df

from tablesync.operators import lookups


def test_service_lookup_miss_keeps_existing(spark):
    facts = spark.createDataFrame([("Known", "Original"), ("Unknown", "Keep Me")], "AppointmentReason1 string, Service string")
    master = spark.createDataFrame([("Known", "Mapped", None, None, 2)], "Reason string, Service string, Status string, Active string, _ord long")
    out = lookups.lookup_service(facts, lookups.load_service_lookup(master))
    assert sorted(r.Service for r in out.collect()) == ["Keep Me", "Mapped"]


def test_done_without_master_uses_builtin(spark):
    facts = spark.createDataFrame([("Check-Out",), ("Scheduled",), ("Whatever",), (None,)], "ConfirmationStatus string")
    empty = spark.createDataFrame([], "Reason string, Service string, Status string, Active string, _ord long")
    out = lookups.lookup_done(facts, lookups.load_done_catalog(empty))
    assert {r.ConfirmationStatus: r.Done for r in out.collect()} == {"Check-Out": 1, "Scheduled": 0, "Whatever": 0, None: 0}


def test_done_master_overrides_and_keeps_values(spark):
    master = spark.createDataFrame(
        [
            (None, None, "Completed", "1", 2),
            (None, None, "Check-Out", "0", 3),
            (None, None, "Pending", "2", 4),
            (None, None, "Arrived", "yes", 5),
            (None, None, "Completed", "1.9", 6),
            (None, None, "", "1", 7),
        ],
        "Reason string, Service string, Status string, Active string, _ord long",
    )
    got = {r.ConfirmationStatus: r.Done for r in lookups.load_done_catalog(master).collect()}
    assert got == {"Check-Out": 0, "Check-out": 1, "Completed": 1, "Pending": 2, "Arrived": 0}


def test_fill_case_name_and_selfpay(spark):
    facts = spark.createDataFrame(
        [("1", None, "Insurance"), ("2", "", "Insurance"), ("x", None, "Self Pay"), ("1", "-", None), ("1.0", None, None), ("3", "Own", None)],
        "PatientID string, PatientCaseName string, PatientCasePayerScenario string",
    )
    pats = spark.createDataFrame([(1, "Ins1", 2), (2, "Ins2", 3), (1, "Old", 1)], "ID long, PrimaryInsurancePolicyCompanyName string, _ord long")
    out = lookups.fill_case_name(facts, lookups.load_patients(pats)).collect()
    got = sorted((r.PatientID, r.PatientCaseName) for r in out)
    assert got == sorted([("1", "Ins1"), ("2", "Ins2"), ("x", "Selfpay"), ("1", "Selfpay"), ("1.0", "Ins1"), ("3", "Own")])


def test_case_id_lookup_normalizes_and_misses_give_null(spark):
    ins = spark.createDataFrame(
        [("Plan 0", "100.0", 2), ("Plan 1", "200", 3), ("Plan 1", "201", 4), (None, "777", 5), ("Blank", "", 6)],
        "CaseName string, InsuranceID string, _ord long",
    )
    facts = spark.createDataFrame([("Plan 0", "9"), ("Plan 1", None), ("Plan 2", "5"), (None, "1"), ("Blank", "3")], "PatientCaseName string, CaseNameID string")
    got = {r.PatientCaseName: r.CaseNameID for r in lookups.lookup_case_id(facts, lookups.load_insurers(ins)).collect()}
    assert got == {"Plan 0": "100", "Plan 1": "201", "Plan 2": None, None: None, "Blank": None}


def test_small_lookups_are_broadcast(spark):
    facts = spark.range(100).selectExpr("cast(id as string) as AppointmentReason1")
    plan = lookups.lookup_service(facts, lookups.load_service_lookup(master_df(spark)))._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan


def test_fixture_dimensions_load(spark):
    assert lookups.load_patients(patients_df(spark)).count() == 3
    assert lookups.load_insurers(insurers_df(spark)).count() == 3
