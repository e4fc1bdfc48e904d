"""The ledger as a base and the changes of each sync.

A sync changes few of the ledger's rows, so it writes only those, as a change set.  Readers
see the base with the newest change of every key as one table.  Once there are many change
sets, they are compacted with the base into a new one, and reading starts from there.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablesync.functions.render import export_text
from tablesync.operators import merge
from tablesync.operators.dedupe import keep_greatest
from tablesync.plans import snapshot
from tablesync.schema import EXPORT_COLUMNS, EXPORT_SCHEMA, KEY, LEDGER_TEXT_SCHEMA, NON_KEY_COLUMNS
from tablesync.sources.runs import Run

CHANGE_SCHEMA = StructType([*EXPORT_SCHEMA.fields, StructField("change", StringType()), StructField("change_set", StringType())])


def to_ledger_text(df: DataFrame) -> DataFrame:
    """Typed rows in the ledger's text forms."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[export_text(c, types[c]).alias(c) for c in EXPORT_COLUMNS])


@dataclass(frozen=True)
class LedgerLog:
    """A base table and the folders of its change sets, oldest first.

    Adding or compacting returns a new log and leaves this one readable.
    """

    base: DataFrame
    change_sets: tuple[str, ...] = ()

    def changes(self) -> DataFrame:
        """All typed changes, with the folder of their change set."""
        return self.base.sparkSession.read.schema(CHANGE_SCHEMA).parquet(*self.change_sets)

    def read(self) -> DataFrame:
        """The ledger as text.  A changed key has one row with its newest values; it keeps the
        smallest row number it had in the base, or has none if it is new."""
        if not self.change_sets:
            return self.base
        age = F.array_position(F.array(*map(F.lit, self.change_sets)), F.col("change_set"))
        newest = keep_greatest(self.changes(), KEY, [age], NON_KEY_COLUMNS)
        merged = merge.upsert_rows(self.base, to_ledger_text(newest))
        return merged.select(*LEDGER_TEXT_SCHEMA.fieldNames())

    def versions(self) -> DataFrame:
        """All rows of base and change sets as text; ``_age`` counts the change sets up to a row's own.

        Unlike :meth:`read` this needs no shuffle: of each key, the rows with the greatest age hold.
        """
        base = self.base.select("_ord", *EXPORT_COLUMNS, F.lit(0).alias("_age"))
        if not self.change_sets:
            return base
        changes = self.changes()
        types = {f.name: f.dataType for f in changes.schema.fields}
        age = F.array_position(F.array(*map(F.lit, self.change_sets)), F.col("change_set")).cast("int")
        texts = [export_text(c, types[c]).alias(c) for c in EXPORT_COLUMNS]
        return base.unionByName(changes.select(F.lit(None).cast("long").alias("_ord"), *texts, age.alias("_age")))

    def add(self, extract_run_rows: DataFrame, run: Run, lookups: snapshot.Lookups, path: str) -> LedgerLog:
        """Reconcile a run's complete extract with the ledger and write what changed to ``path``."""
        delta = snapshot.find_delta(extract_run_rows, self.versions(), run, lookups)
        delta.withColumn("change_set", F.lit(path)).write.mode("errorifexists").parquet(path)
        return replace(self, change_sets=(*self.change_sets, path))

    def compact(self, path: str) -> LedgerLog:
        """Write base and changes to ``path`` as a new base without change sets."""
        self.read().write.mode("errorifexists").parquet(path)
        return LedgerLog(self.base.sparkSession.read.schema(LEDGER_TEXT_SCHEMA).parquet(path))
