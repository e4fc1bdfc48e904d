"""Lookup dimensions and the joins that enrich appointments from them.

The master sheet holds two unrelated lookups side by side (reason to service and
status to done).  The master and insurer sheets are small and do not grow with the
data; they are broadcast only after a bounded row count confirms it.  The patient
dimension grows with the data, so it is joined with a shuffle and left to adaptive
execution, which splits the partition of the shared patient record that holds
about a tenth of all appointments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync import preset
from tablesync.functions.numbers import coerce_number, truncated_int
from tablesync.functions.text import blank_to_null, normalize_id, trim

# Dimensions up to this many rows are broadcast.
BROADCAST_MAX_ROWS = 200_000
# Bits of the bitmap that tells likely keys; its broadcast has at most one row for each 64.
KEY_BITS = 1 << 25


def latest_by_ord(df: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """One row per non-null key: the values of the row with the greatest ``_ord``.

    ``max`` over a struct led by ``_ord`` combines map-side, so a key repeated on
    many rows never gathers in one task.
    """
    packed = F.max(F.struct(F.col("_ord"), *[F.col(c) for c in value_cols])).alias("_w")
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(packed)
        .select(key, *[F.col(f"_w.{c}").alias(c) for c in value_cols])
    )


class Checked:
    """A dimension whose size has been checked, with the outcome."""

    def __init__(self, df: DataFrame, small: bool):
        self.df = df
        self.small = small

    def hinted(self) -> DataFrame:
        return F.broadcast(self.df) if self.small else self.df


def check_size(dim: DataFrame | Checked, max_rows: int = BROADCAST_MAX_ROWS) -> Checked:
    """Check once whether ``dim`` holds at most ``max_rows`` rows; the check reads
    at most ``max_rows + 1`` rows."""
    if isinstance(dim, Checked):
        return dim
    return Checked(dim, dim.limit(max_rows + 1).count() <= max_rows)


def check_sizes(dims: list[DataFrame], max_rows: int = BROADCAST_MAX_ROWS) -> list[Checked]:
    """Check several dimensions in one job: each contributes at most ``max_rows +
    1`` rows to a single union that is counted per dimension."""
    if not dims:
        return []
    parts = [d.limit(max_rows + 1).select(F.lit(i).alias("_d")) for i, d in enumerate(dims)]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = {r._d: r.n for r in union.groupBy("_d").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [Checked(d, counts.get(i, 0) <= max_rows) for i, d in enumerate(dims)]


def bounded(dim: DataFrame | Checked, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast-hint ``dim`` if it holds at most ``max_rows`` rows, else leave the
    join strategy to the planner (a shuffle join, which adaptive execution may
    still turn into a broadcast once the real size is known)."""
    return check_size(dim, max_rows).hinted()


def flag_likely(df: DataFrame, key: Column, keys: DataFrame, flag: str) -> DataFrame:
    """Add the boolean column ``flag``: true for every row whose ``key`` is in the only column of
    ``keys``, and by chance for some others; false for null keys.

    The keys are broadcast as a bitmap of their hashes, whose size is bounded however many there
    are.  So the rows that a join with ``keys`` can't match are told apart without a shuffle.
    """

    def place(k: Column) -> Column:
        return F.when(k.isNotNull(), F.pmod(F.xxhash64(k), F.lit(KEY_BITS)))

    bits = keys.select(place(F.col(keys.columns[0])).alias("_at")).where("_at is not null")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("_at") % 64).cast("int"))
    words = bits.groupBy(F.shiftright("_at", 6).alias("_word")).agg(F.bit_or(one).alias("_bits"))
    placed = df.withColumn("_at", place(key))
    joined = placed.join(F.broadcast(words), F.shiftright("_at", 6) == F.col("_word"), "left")
    hit = F.getbit("_bits", (F.col("_at") % 64).cast("int")) == 1
    return joined.select(*df.columns, F.coalesce(hit, F.lit(False)).alias(flag))


def frame(dim: DataFrame | Checked) -> DataFrame:
    return dim.df if isinstance(dim, Checked) else dim


def _replace(joined: DataFrame, columns: list[str], new: dict) -> DataFrame:
    """The original ``columns`` of a joined frame, some replaced, new ones appended,
    in one projection."""
    out = [new[c].alias(c) if c in new else F.col(c) for c in columns]
    out += [v.alias(k) for k, v in new.items() if k not in columns]
    return joined.select(*out)


def load_service_lookup(master: DataFrame) -> DataFrame:
    """Reason to service: empty text as null, null reasons dropped, whole-row
    repeats counted once, the greatest ``_ord`` winning per exact reason."""
    cleaned = master.select(
        blank_to_null("Reason").alias("AppointmentReason1"),
        blank_to_null("Service").alias("Service"),
        "_ord",
    )
    return latest_by_ord(cleaned, "AppointmentReason1", ["Service"])


def load_done_catalog(master: DataFrame | None, builtin: dict[str, int] = preset.BUILTIN_DONE) -> DataFrame:
    """Status to done flag: the built-in entries, overridden and extended by the
    master's Status/Active columns (greatest ``_ord`` wins per exact status).
    Active is read as a number and truncated; unreadable or null gives 0."""
    from pyspark.sql import SparkSession

    spark = master.sparkSession if master is not None else SparkSession.active()
    base = spark.createDataFrame(
        [(k, v) for k, v in builtin.items()], "ConfirmationStatus string, Done int"
    ).withColumn("_layer", F.lit(0)).withColumn("_ord", F.lit(0).cast("long"))
    if master is None or not {"Status", "Active"}.issubset(master.columns):
        return base.select("ConfirmationStatus", "Done")
    sheet = master.select(
        blank_to_null("Status").alias("ConfirmationStatus"),
        truncated_int(blank_to_null("Active")).alias("Done"),
        F.lit(1).alias("_layer"),
        "_ord",
    ).where(F.col("ConfirmationStatus").isNotNull())
    layered = base.unionByName(sheet)
    best = F.max(F.struct("_layer", "_ord", "Done")).alias("_w")
    return layered.groupBy("ConfirmationStatus").agg(best).select("ConfirmationStatus", F.col("_w.Done").alias("Done"))


def load_patients(patients: DataFrame) -> DataFrame:
    """One row per patient ID: the insurer of its greatest ``_ord`` row, empty
    text as null."""
    cleaned = patients.select(
        "ID", blank_to_null("PrimaryInsurancePolicyCompanyName").alias("PrimaryInsurancePolicyCompanyName"), "_ord"
    )
    return latest_by_ord(cleaned, "ID", ["PrimaryInsurancePolicyCompanyName"])


def load_insurers(insurers: DataFrame) -> DataFrame:
    """Case name to insurer id, exact names, greatest ``_ord`` wins; ids unchanged."""
    cleaned = insurers.select(
        blank_to_null("CaseName").alias("CaseName"), blank_to_null("InsuranceID").alias("InsuranceID"), "_ord"
    )
    return latest_by_ord(cleaned, "CaseName", ["InsuranceID"])


def lookup_service(df: DataFrame, services: "DataFrame | Checked", reason: str = "AppointmentReason1") -> DataFrame:
    """Map the reason to its service; a miss keeps the existing ``Service``."""
    dim = bounded(services).select(F.col("AppointmentReason1").alias("_reason"), F.col("Service").alias("_service"))
    joined = df.join(dim, F.col(reason) == F.col("_reason"), "left")
    existing = F.col("Service") if "Service" in df.columns else F.lit(None).cast("string")
    return _replace(joined, df.columns, {"Service": F.coalesce(F.col("_service"), existing)})


def lookup_done(df: DataFrame, catalog: "DataFrame | Checked", status: str = "ConfirmationStatus") -> DataFrame:
    """Map the status to the done flag by exact match; unknown or null gives 0."""
    dim = bounded(catalog).select(F.col("ConfirmationStatus").alias("_status"), F.col("Done").alias("_done"))
    joined = df.join(dim, F.col(status) == F.col("_status"), "left")
    return _replace(joined, df.columns, {"Done": F.coalesce(F.col("_done"), F.lit(0)).cast("int")})


def patient_value(c: str = "PatientID"):
    """A patient reference as an exact decimal; text such as ``x`` gives null."""
    return F.when(coerce_number(c).isNotNull(), trim(c).try_cast("decimal(38,9)"))


def patient_number(c: str = "PatientID"):
    """A patient reference read as a whole number: ``'100000007.0'`` reads as
    100000007, and a fractional value gives null."""
    n = patient_value(c)
    return F.when(n == F.floor(n), n.try_cast("long"))


def case_name_rules(name, insurer, scenario):
    """A null or empty case name takes the insurer; then a dash, or a payer
    scenario containing ``Self`` (case-sensitive; null never does), gives
    Selfpay."""
    filled = F.when(name.isNull() | (name == ""), insurer).otherwise(name)
    is_self = F.coalesce(scenario.contains(preset.SELFPAY_SCENARIO_MARK), F.lit(False))
    return (
        F.when(is_self, F.lit(preset.SELFPAY_NAME))
        .when(filled == preset.SELFPAY_DASH, F.lit(preset.SELFPAY_NAME))
        .otherwise(filled)
    )


def join_key(key, spread, buckets: int = 1 << 16):
    """Two join-key columns ``(_kf, _kv)`` for a left join that some rows must skip.

    Rows with a key get ``(false, key)``.  Rows without one get ``(true, bucket)``,
    which matches no dimension row (those are all ``false``) and is spread over
    ``buckets`` values by ``spread``, so skipped rows never gather in one shuffle
    partition and no second pass over the input is needed.
    """
    bucket = F.pmod(F.xxhash64(spread), F.lit(buckets)).cast("string")
    return key.isNull().alias("_kf"), F.coalesce(key.cast("string"), bucket).alias("_kv")


def fill_case_name(df: DataFrame, patients: DataFrame | None, only_missing: bool = False) -> DataFrame:
    """Fill a null or empty case name with the patient's insurer, then apply the
    self-pay rules.

    ``patients`` is :func:`load_patients` output, one row per ID, so the left join
    never multiplies rows.  Only rows that can use an insurer (a numeric patient
    reference, and with ``only_missing`` a missing case name) take part in the
    join key; the rest are spread out and match nothing.  With ``patients=None``
    only the rules apply.
    """
    scenario = F.col("PatientCasePayerScenario")
    name = F.col("PatientCaseName")
    if patients is None:
        return df.withColumn("PatientCaseName", case_name_rules(name, F.lit(None).cast("string"), scenario))
    ref = patient_number("PatientID")
    if only_missing:
        ref = F.when(name.isNull() | (name == ""), ref)
    kf, kv = join_key(ref, F.struct(*[F.col(c) for c in df.columns]))
    facts = df.select("*", kf, kv)
    dim = patients.select(
        F.lit(False).alias("_kf"),
        F.col("ID").cast("string").alias("_kv"),
        F.col("PrimaryInsurancePolicyCompanyName").alias("_insurer"),
    )
    joined = facts.join(dim, ["_kf", "_kv"], "left")
    return _replace(joined, df.columns, {"PatientCaseName": case_name_rules(name, F.col("_insurer"), scenario)})


def lookup_case_id(df: DataFrame, insurers: "DataFrame | Checked") -> DataFrame:
    """Map the case name to its insurer id (exact match, normalized as an
    identifier); a miss or a null name gives null, overwriting any earlier value."""
    dim = bounded(insurers).select(F.col("CaseName").alias("_case"), F.col("InsuranceID").alias("_iid"))
    joined = df.join(dim, F.col("PatientCaseName") == F.col("_case"), "left")
    return _replace(joined, df.columns, {"CaseNameID": normalize_id("_iid")})
