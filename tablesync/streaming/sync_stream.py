"""Continuous sync: apply each complete extract, in run order, as runs land.

Landed rows arrive as a stream, but deletion is detected by absence, so a run may
only be applied whole.  Each micro-batch therefore only tells which runs have
landed rows.  Every succeeded run not yet applied is synced, in clock order, from
the full landed table filtered to that run, never from the batch's part of it.
Rows that land late for a run already applied make the sync replay from that run.
Progress (the chain of applied runs and where their changes and warehouse were
written) is kept in a small progress table, so a restart neither loses nor
repeats a run.  The ledger is kept as a base and the changes of each run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

from tablesync import preset
from tablesync.operators import reconcile
from tablesync.plans import snapshot
from tablesync.plans.ledger_log import CHANGE_SCHEMA, LedgerLog
from tablesync.plans.sync import SyncResult, sync_run
from tablesync.schema import EXPORT_COLUMNS, EXTRACT_SCHEMA, LEDGER_TEXT_SCHEMA, RUNS_SCHEMA
from tablesync.sources.runs import resolve_run
from tablesync.streaming.monitors import landed_stream, stream_path

COMPACT_AFTER = 16  # change sets that readers of the ledger merge at most
COUNTS = ["extracted", "new_rows", "changed_rows", "deleted_rows", "recent_rows", "warehouse_inserted", "warehouse_updated"]

PROGRESS_SCHEMA = StructType(
    [
        StructField("generation", LongType()),
        StructField("seq", LongType()),
        StructField("extract_id", LongType()),
        StructField("ledger_path", StringType()),
        StructField("warehouse_path", StringType()),
        StructField("delta_path", StringType()),
        StructField("counts", MapType(StringType(), LongType())),
    ]
)


class StreamSync:
    """State of one continuous sync: its folders and its chain of applied runs.

    The chain lists the applied runs in clock order, each with the folders of its changes,
    of the warehouse after it and, where the changes were compacted, of a new ledger base,
    and with the counts of what it did.  It is stored as generations in a small
    progress table; the latest generation is the current chain.  When rows arrive
    for a run already in the chain (late rows), the chain is cut back to just
    before that run and the runs from there on are applied again, so the final
    state equals one sync per succeeded run over all of its rows, whatever the
    arrival order.  Every run's output stays in its own folder, so cutting back only
    rewrites the progress table.

    ``runs`` is the table of runs, or the path of a folder in which their states land; then
    a run whose rows came first is applied once its success is known.  Without a
    ``warehouse`` only the ledger is kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        landed_path: str,
        runs: DataFrame | str,
        ledger: DataFrame,
        warehouse: DataFrame | None,
        lookups: snapshot.Lookups,
        out_dir: str,
        max_files_per_trigger: int | None = None,
    ):
        self.spark = spark
        self.landed_path = landed_path
        self.runs_path = runs if isinstance(runs, str) else None
        self.runs = runs if self.runs_path is None else spark.read.schema(RUNS_SCHEMA).parquet(runs)
        self.ledger0 = ledger
        self.warehouse0 = warehouse
        self.lookups = lookups
        self.out = out_dir
        self.max_files = max_files_per_trigger
        self.progress_path = f"{out_dir}/progress"

    def chain(self) -> list:
        """The current chain of applied runs, in order."""
        try:
            rows = self.spark.read.schema(PROGRESS_SCHEMA).parquet(self.progress_path).collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        if not rows:
            return []
        latest = max(r.generation for r in rows)
        return sorted((r for r in rows if r.generation == latest and r.extract_id is not None), key=lambda r: r.seq)

    def _save(self, chain: list, generation: int) -> None:
        data = [(generation, i + 1, *r) for i, r in enumerate(chain)] or [(generation, 0, *[None] * 5)]
        self.spark.createDataFrame(data, PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(self.progress_path)

    def current(self) -> tuple[DataFrame, DataFrame | None]:
        log, warehouse = self._tables([tuple(r)[2:] for r in self.chain()])
        return log.read(), warehouse

    def _tables(self, chain: list) -> tuple[LedgerLog, DataFrame | None]:
        """Ledger and warehouse after the runs of ``chain``."""
        base, changes, warehouse = self.ledger0, [], self.warehouse0
        for _, ledger_path, warehouse_path, delta_path, _ in chain:
            changes.append(delta_path)
            if ledger_path:
                base, changes = self.spark.read.schema(LEDGER_TEXT_SCHEMA).parquet(ledger_path), []
            if warehouse_path:
                warehouse = self.spark.read.parquet(warehouse_path)
        return LedgerLog(base, tuple(changes)), warehouse

    def changes(self) -> DataFrame:
        """Everything that the applied runs changed: extract_id, kind and the typed row."""
        parts = {r.delta_path: r.extract_id for r in self.chain()}
        if not parts:
            return self.spark.createDataFrame([], CHANGE_SCHEMA).select(F.lit(0).cast("long").alias("extract_id"), F.col("change").alias("kind"), *EXPORT_COLUMNS)
        runs = self.spark.createDataFrame(list(parts.items()), "change_set string, extract_id long")
        changed = self.spark.read.schema(CHANGE_SCHEMA).parquet(*parts).join(F.broadcast(runs), "change_set")
        return changed.select("extract_id", F.col("change").alias("kind"), *EXPORT_COLUMNS)

    def history(self) -> DataFrame:
        """What each applied run did, as counted when it was synced."""
        data = [(r.extract_id, *(r.counts.get(c, 0) for c in COUNTS)) for r in self.chain()]
        return self.spark.createDataFrame(data, "extract_id long, " + ", ".join(f"{c} long" for c in COUNTS))

    def _count(self, result: SyncResult, landed: DataFrame) -> dict[str, int]:
        delta = self.spark.read.parquet(result.delta_path)
        kinds = {"new_rows": "new", "changed_rows": "changed", "deleted_rows": "deleted"}
        counts = delta.agg(*(F.count_if(F.col("change") == kind).alias(name) for name, kind in kinds.items())).first().asDict()
        return counts | {
            "extracted": landed.where(F.col("extract_id") == F.lit(result.run.extract_id)).count(),
            "recent_rows": reconcile.filter_recent(delta, result.run).count(),
            "warehouse_inserted": result.merged["warehouse_inserts"],
            "warehouse_updated": result.merged["warehouse_updates"],
        }

    def _generation(self) -> int:
        try:
            top = self.spark.read.schema(PROGRESS_SCHEMA).parquet(self.progress_path).agg(F.max("generation")).first()[0]
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return 0
            raise
        return (top or 0) + 1

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        arrived = {r.extract_id for r in batch.where("landed").select("extract_id").distinct().collect()}
        if self.runs_path:
            self.runs = self.spark.read.schema(RUNS_SCHEMA).parquet(self.runs_path)
        ok = self.runs.where(F.col("status") == preset.SUCCEEDED)
        landed = self.spark.read.schema(EXTRACT_SCHEMA).parquet(self.landed_path)
        landed_ids = {r.extract_id for r in landed.select("extract_id").distinct().collect()}
        order = [r.extract_id for r in ok.where(F.col("extract_id").isin(sorted(landed_ids))).orderBy("as_of", "extract_id").collect()]
        chain = [tuple(r)[2:] for r in self.chain()]
        applied = [c[0] for c in chain]
        # Keep the longest prefix of the chain that is still right: in clock order,
        # and with no new rows for any of its runs.
        keep = 0
        while keep < len(chain) and keep < len(order) and applied[keep] == order[keep] and applied[keep] not in arrived:
            keep += 1
        if keep == len(chain) and len(chain) == len(order):
            return
        chain = chain[:keep]
        generation = self._generation()
        for extract_id in order[keep:]:
            ledger, warehouse = self._tables(chain)
            run = resolve_run(self.runs, extract_id=extract_id)
            out = f"{self.out}/run-{run.extract_id}-{uuid.uuid4().hex}"
            result = sync_run(
                self.spark,
                landed,
                self.runs,
                ledger,
                warehouse,
                self.lookups,
                run=run,
                out_dir=out,
            )
            compacted = None
            if len(ledger.change_sets) + 1 >= COMPACT_AFTER:
                compacted = f"{out}/ledger"
                result.ledger.compact(compacted)
            # A stream stopped later than this goes on from here; what a stopped run has
            # written lies in a folder of its own and is left unused.
            chain.append((run.extract_id, compacted, result.warehouse_path, result.delta_path, self._count(result, landed)))
            self._save(chain, generation)
            generation += 1
        if not order[keep:]:
            self._save(chain, generation)

    def run(self, available_now: bool = True) -> tuple[DataFrame, DataFrame | None]:
        """Process what has landed (or keep running) and return the final
        ``(ledger, warehouse)``."""
        stream = landed_stream(self.spark, self.landed_path, self.max_files).select("extract_id", F.lit(True).alias("landed"))
        if self.runs_path:
            states = self.spark.readStream.schema(RUNS_SCHEMA).parquet(stream_path(self.runs_path))
            stream = stream.union(states.select("extract_id", F.lit(False).alias("landed")))
        writer = stream.writeStream.option("checkpointLocation", f"{self.out}/checkpoint").foreachBatch(self.apply_batch)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 minutes")
        writer.start().awaitTermination()
        return self.current()
