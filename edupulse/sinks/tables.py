"""Path-based Parquet tables.

* Partitioned detail and wide tables are written with dynamic partition overwrite:
  reloading a day replaces that day's ``(dt, dn)`` partitions and leaves the others.
* ``VersionedTable`` replaces a whole table that is derived from itself (a history, a
  lookup): each replacement is a new version folder, and a one-row commit record makes
  it current.  Readers never see a half-written version and a reader of version n is
  not disturbed by the writer of n + 1.
* ``ChangeLogTable`` is a keyed serving table kept merge-on-read: each micro-batch
  writes the absolute values of the keys it changed into its own ``_batch`` partition,
  and readers take the newest row per key.  Rewriting a batch's partition makes a
  replayed batch harmless; no batch rewrites rows it did not touch.  Compaction folds
  the changes into a base split by key, of which only changed parts are written, and later
  batches go to that base's own folder, so readers list one base and the batches after it,
  however long the stream has run.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edupulse.operators.members import MemberSet


def compact(df: DataFrame, partition_by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Rebalance rows before a write so each output partition gets few, well-sized files.

    Adaptive execution splits skewed partitions and merges small ones; unlike
    ``coalesce(1)`` it keeps the upstream work parallel.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df.hint("rebalance")


def write_partitions(df: DataFrame, path: str, partition_by=("dt", "dn"),
                     max_records_per_file: int | None = None, rebalance: bool = True) -> None:
    """Overwrite only the partitions present in ``df``.

    ``rebalance=False`` writes the rows as they are partitioned, for inputs already
    clustered by the partition columns.
    """
    df = compact(df, tuple(partition_by)) if rebalance else df
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.partitionBy(*partition_by).parquet(path)


def erase_rows(spark: SparkSession, path: str, schema: str, partition_by: tuple[str, ...], members: MemberSet) -> None:
    """Remove the rows of ``members`` for good; only partitions that hold some are written anew.

    ``schema`` names the partition columns too.  Nothing happens where no table is.  A stopped
    run can be repeated: a partition is replaced only when its remaining rows are all written.
    """
    def folders_with_members() -> list[str]:
        """At most one a partition."""
        rows = members.rows_of(table.select("*", F.col("_metadata.file_path").alias("_file")))
        return [unquote(r[0]) for r in rows.select(F.regexp_replace("_file", "/[^/]*$", "")).distinct().collect()]

    reader = spark.read.schema(schema)
    try:
        table = reader.parquet(path)
    except AnalysisException:
        return
    folders = folders_with_members()
    if not folders:
        return
    # Rows are written by the tasks that read them, so there are no more files than before.
    write_partitions(members.removed_from(reader.option("basePath", path).parquet(*folders)), path, partition_by,
                     rebalance=False)
    # No row is left of some partitions, so the write above did not touch them.
    table = reader.parquet(path)
    none = table.drop(*partition_by).limit(0)
    for folder in folders_with_members():
        none.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)


class AppendedTable:
    """A partitioned table to which every run appends once.

    A run's rows lie in a folder of their own, partitioned like the table.  Repeating a run
    replaces that folder, and readers name the runs that count, so neither a run that
    stopped halfway nor one that was repeated adds a row too many.
    """

    RUN = "_run"

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: tuple[str, ...] = ("dt", "dn")):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by

    def append(self, df: DataFrame, run: str) -> None:
        compact(df, self.partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static") \
            .partitionBy(*self.partition_by).parquet(f"{self.path}/{self.RUN}={run}")

    def read(self, runs: list[str]) -> DataFrame:
        """The rows of the given runs; other runs are not scanned."""
        stored = f"{self.schema}, {self.RUN} string"
        try:
            df = self.spark.read.schema(stored).parquet(self.path)
        except AnalysisException:
            df = self.spark.createDataFrame([], stored)
        return df.where(F.col(self.RUN).isin(runs)).drop(self.RUN)

    def erase(self, members: MemberSet) -> None:
        """Remove members from all runs."""
        erase_rows(self.spark, self.path, f"{self.schema}, {self.RUN} string", (self.RUN, *self.partition_by), members)


def read_partitioned(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a partitioned table; partition values stay text (``dt`` is not a number)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


class VersionedTable:
    """A table replaced as a whole, one immutable version folder per replacement."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._version: int | None = None
        self._tag: str | None = None

    @property
    def _log(self) -> str:
        return f"{self.path}/_versions"

    def current_version(self) -> int | None:
        """The newest committed version (remembered after this object's own commits)."""
        if self._version is not None:
            return self._version
        try:
            row = (self.spark.read.schema("version bigint").json(self._log)
                   .agg(F.max("version").alias("v")).first())
        except AnalysisException:
            return None
        return None if row is None or row["v"] is None else int(row["v"])

    def version_path(self, version: int) -> str:
        return f"{self.path}/v{version:08d}"

    def read(self) -> DataFrame | None:
        version = self.current_version()
        if version is None:
            return None
        return self.spark.read.parquet(self.version_path(version))

    def current_tag(self) -> str | None:
        """The tag stored with the current version's commit record, if any."""
        version = self.current_version()
        if version is None:
            return None
        if self._tag is not None:
            return self._tag
        row = (self.spark.read.schema("version bigint, tag string").json(self._log)
               .where(F.col("version") == version).first())
        return None if row is None else row["tag"]

    def write_version(self, df: DataFrame, partition_by: tuple[str, ...] = (),
                      rebalance: bool = True) -> int:
        """Write ``df`` as the next version without making it current yet."""
        version = (self.current_version() or 0) + 1
        writer = (compact(df, partition_by) if rebalance else df).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(version))
        return version

    def commit(self, version: int, tag: str | None = None) -> None:
        """Make a written version current; ``tag`` is kept in the commit record."""
        (self.spark.createDataFrame([(version, tag)], "version bigint, tag string").coalesce(1)
         .write.mode("append").json(self._log))
        self._version = version
        self._tag = tag

    def replace(self, df: DataFrame, partition_by: tuple[str, ...] = (),
                rebalance: bool = True, tag: str | None = None) -> int:
        """Write ``df`` as the next version and make it current; returns the version.

        ``tag`` is kept in the commit record (for example the day a version reflects).
        """
        version = self.write_version(df, partition_by, rebalance)
        self.commit(version, tag)
        return version

    def erase(self, members: MemberSet) -> None:
        """Go on without the rows of ``members``, and empty older versions that hold any."""
        rows = self.read()
        if rows is None:
            return
        if not members.rows_of(rows).isEmpty():
            self.replace(members.removed_from(rows), tag=self.current_tag())
        for version in range(1, self.current_version()):
            old = self.spark.read.parquet(self.version_path(version))
            if not members.rows_of(old).isEmpty():
                self.spark.createDataFrame([], old.schema).write.mode("overwrite").parquet(self.version_path(version))


# Streaming applications fold their change sets into a compacted base this often.
COMPACT_EVERY = 100


class ChangeLogTable:
    """Keyed serving table kept as per-batch change sets, read as newest row per key.

    The compacted base is split by a hash of the key; each part lies in the version folder
    of the last compaction that changed one of its keys.
    """

    BATCH = "_batch"
    PART = "_part"

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str, parts: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.parts = parts
        self._writing_after: int | None = None

    @property
    def _base(self) -> str:
        return f"{self.path}_base"

    @property
    def _stored(self) -> str:
        return f"{self.schema}, {self.BATCH} bigint"

    def _versions(self) -> dict[int, int]:
        """The version folder of every part of the base (at most ``parts`` rows)."""
        try:
            rows = (self.spark.read.schema("version int, part int").json(f"{self._base}/_versions")
                    .groupBy("part").agg(F.max("version")).collect())
        except AnalysisException:
            return {}
        return dict(map(tuple, rows))

    def _changes_after(self, version: int) -> str:
        """Folder of the batches written since base ``version`` (0: no base yet)."""
        return f"{self.path}/after_{version:08d}"

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Store the absolute values of the keys changed in one batch (idempotent per id).

        A table has one writer, so the base version is looked up once.
        """
        if self._writing_after is None:
            self._writing_after = max(self._versions().values(), default=0)
        (compact(df.withColumn(self.BATCH, F.lit(int(batch_id)).cast("bigint")))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.BATCH).parquet(self._changes_after(self._writing_after)))

    def _read(self, *paths: str) -> DataFrame:
        try:
            return self.spark.read.schema(self._stored).parquet(*paths)
        except AnalysisException:
            return self.spark.createDataFrame([], self._stored)

    def changes(self, version: int) -> DataFrame:
        """Change sets written since base ``version``; none before the first batch."""
        return self._read(self._changes_after(version))

    def _part_paths(self, versions: dict[int, int]) -> list[str]:
        return [f"{self._base}/v{version:08d}/{self.PART}={part}" for part, version in sorted(versions.items())]

    def _newest(self, df: DataFrame) -> DataFrame:
        """For each key its row of the newest batch."""
        w = Window.partitionBy(*self.keys).orderBy(F.col(self.BATCH).desc())
        return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")

    def read(self) -> DataFrame:
        """Current rows; an empty table with the same columns before the first batch."""
        versions = self._versions()
        df = self.changes(max(versions.values(), default=0))
        if versions:
            df = self._read(*self._part_paths(versions)).unionByName(df)
        return self._newest(df).drop(self.BATCH)

    def compact(self) -> int:
        """Fold the change sets into the base, so reads stop growing with the number of
        batches.  Only parts with a changed key are written anew; older change sets and
        versions stay in place, where no reader looks.  Returns the base version."""
        versions = self._versions()
        current = max(versions.values(), default=0)
        part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")
        changes = self.changes(current).withColumn(self.PART, part)
        changed = [r[0] for r in changes.select(self.PART).distinct().collect()]
        if not changed:
            return current
        touched = {p: v for p, v in versions.items() if p in changed}
        if touched:
            old = self._read(*self._part_paths(touched)).withColumn(self.PART, part)
            changes = old.unionByName(changes)
        (compact(self._newest(changes), (self.PART,)).write.mode("overwrite").partitionBy(self.PART)
         .parquet(f"{self._base}/v{current + 1:08d}"))
        (self.spark.createDataFrame([(current + 1, p) for p in changed], "version int, part int").coalesce(1)
         .write.mode("append").json(f"{self._base}/_versions"))
        self._writing_after = current + 1
        return current + 1

    def erase(self, members: MemberSet) -> None:
        """Remove members from every change set and every version of the base."""
        for version in range(max(self._versions().values(), default=0) + 1):
            erase_rows(self.spark, self._changes_after(version), self._stored, (self.BATCH,), members)
            erase_rows(self.spark, f"{self._base}/v{version:08d}", f"{self._stored}, {self.PART} int", (self.PART,), members)
