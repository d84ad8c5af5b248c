"""Storage of the cumulative payment history that keeps the daily job small.

Closed rows never change.  They are written once, in a folder per day they closed
(``closed/end_day=D``); the open rows (one per member and site) form a versioned table
that each daily run replaces.  Applying a new day D reads the current open version and
writes the rows that closed on D plus the next open version, so the daily cost follows
the number of open rows and payers, not the length of the history.  Every file is
written once and never rewritten in place.

Redoing a day that was already applied (the latest or an older one) rewrites the whole
history into a new generation folder, since rows that later runs closed or opened must
disappear.  A small commit log records each applied day with its generation; readers
use the newest generation.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.functions.dates import open_end
from edupulse.operators.history import HISTORY_COLUMNS, advance_history, rewind_history
from edupulse.operators.members import MemberSet
from edupulse.sinks.tables import VersionedTable, erase_rows

ROW_SCHEMA = ("uid bigint, dn string, paymoney decimal(20,4), vip_level string, "
              "start_time date, end_time date")


class PaymentHistoryStore:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self._state: tuple[int, str | None] | None = None
        self._opens: dict[int, VersionedTable] = {}

    @property
    def _generations(self) -> str:
        return f"{self.base}/_generations"

    def state(self) -> tuple[int, str | None]:
        """``(generation, latest applied day)``; generation 0 and no day when empty.

        The generation log is written only when a day is redone; the latest day is the
        tag of the current open version.
        """
        if self._state is None:
            try:
                g = (self.spark.read.schema("generation bigint").json(self._generations)
                     .agg(F.max("generation")).first()[0])
            except AnalysisException:
                g = None
            g = int(g) if g is not None else 0
            self._state = (g, self._open(g).current_tag())
        return self._state

    def _commit(self, generation: int, day: str) -> None:
        g, _ = self.state()
        if generation != g:
            (self.spark.createDataFrame([(generation,)], "generation bigint").coalesce(1)
             .write.mode("append").json(self._generations))
        self._state = (generation, day)

    def _path(self, g: int) -> str:
        return f"{self.base}/g{g:04d}"

    def _open(self, g: int) -> VersionedTable:
        if g not in self._opens:
            self._opens[g] = VersionedTable(self.spark, f"{self._path(g)}/open")
        return self._opens[g]

    def _closed(self, g: int) -> DataFrame | None:
        try:
            return (self.spark.read.schema(ROW_SCHEMA + ", end_day string")
                    .parquet(f"{self._path(g)}/closed").select(*HISTORY_COLUMNS))
        except AnalysisException:
            return None

    def read(self) -> DataFrame:
        """The whole history of the current generation."""
        g, _ = self.state()
        open_rows = self._open(g).read()
        out = (self.spark.createDataFrame([], ROW_SCHEMA) if open_rows is None
               else open_rows.select(*HISTORY_COLUMNS))
        closed = self._closed(g)
        return out if closed is None else out.unionByName(closed)

    def erase(self, members: MemberSet) -> None:
        """Remove members from open and closed rows of every generation."""
        for g in range(self.state()[0] + 1):
            self._open(g).erase(members)
            erase_rows(self.spark, f"{self._path(g)}/closed", ROW_SCHEMA + ", end_day string", ("end_day",), members)

    def _write(self, g: int, rows: DataFrame, day: str | None) -> None:
        """Store rows: the open ones as the next open version, the closed ones in the
        folder of ``day`` (or, for a whole rewrite, in a folder per closing day)."""
        closed = rows.where(F.col("end_time") != open_end())

        def write_closed():
            if day is None:
                (closed.withColumn("end_day", F.date_format("end_time", "yyyyMMdd"))
                 .write.mode("overwrite").partitionBy("end_day")
                 .parquet(f"{self._path(g)}/closed"))
            else:
                closed.write.mode("overwrite").parquet(f"{self._path(g)}/closed/end_day={day}")

        # The closed rows and the open version are disjoint outputs; write them together
        # and make the open version current only after both are written.
        table = self._open(g)
        with ThreadPoolExecutor(max_workers=1) as pool:
            pending = pool.submit(write_closed)
            version = table.write_version(rows.where(F.col("end_time") == open_end()),
                                          rebalance=False)
            pending.result()
        table.commit(version, self._day)

    def apply_day(self, delta: DataFrame, day: str) -> None:
        """Apply one day's deltas (``uid, dn, paymoney, vip_level``); idempotent."""
        date = _dt.datetime.strptime(day, "%Y%m%d").date()
        g, latest = self.state()
        self._day = day
        if latest is not None and day <= latest:
            history = rewind_history(self.read(), date)
            self._write(g + 1, advance_history(history, delta, date), None)
            self._commit(g + 1, day)
            return
        open_rows = self._open(g).read()
        if open_rows is None:
            open_rows = self.spark.createDataFrame([], ROW_SCHEMA)
        self._write(g, advance_history(open_rows.select(*HISTORY_COLUMNS), delta, date), day)
        self._commit(g, day)
