"""A keyed table that batches update, each applied exactly once and each writing only its own rows.

Every batch is a folder of its own, committed by Spark's ``_SUCCESS`` marker, and has a number that rises from batch to
batch.  Readers take each key's row from the latest committed batch; a deleted key leaves a marker row.

Folders have levels.  Once ``merge_every`` folders of a level have come together, they are merged into one of the next
level.  So a row is copied once per level, a read opens fewer than ``merge_every`` folders per level, and the number of
levels grows with the logarithm of the number of batches.  Folders lie in groups, of which only the last ones are listed,
however long the table lives.  A batch that comes again after a restart is skipped if it was committed and rewritten if it
wasn't.

Nothing is deleted here: folders that a higher level has taken in can be removed by whoever owns the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from mendspark.sources.storage import is_committed, numbered_folders, write_table

INITIAL = -1
GROUP = 256  # numbers of batches that lie in one folder


class KeyedTable:
    """Table at ``path`` with one current row per ``key``; within a batch a key has one row."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: StructType, merge_every: int = 16):
        self.spark, self.path, self.key, self.schema, self.merge_every = spark, path.rstrip("/"), key, schema, merge_every
        self.stored = StructType([*schema.fields, StructField("_batch", LongType()), StructField("_kept", BooleanType())])

    def _folder(self, level: int, batch: int) -> str:
        return f"{self.path}/level_{level}/{batch // GROUP}/{batch}"

    def _live(self) -> list[list[int]]:
        """Per level, the committed folders that no higher level has taken in; each is named by its last batch."""
        levels = len(numbered_folders(self.spark, f"{self.path}/levels"))
        live: list[list[int]] = []
        merged = None
        for level in reversed(range(levels)):
            groups = numbered_folders(self.spark, f"{self.path}/level_{level}", None if merged is None else merged // GROUP)
            batches = [n for group in groups for n in numbered_folders(self.spark, f"{self.path}/level_{level}/{group}", merged)]
            live.append([n for n in batches if (merged is None or n > merged) and is_committed(self.spark, self._folder(level, n))])
            merged = max([*live[-1], *([] if merged is None else [merged])], default=None)
        return live[::-1]

    def committed(self) -> int | None:
        """The number of the last committed batch, None for an empty table."""
        return max((n for level in self._live() for n in level), default=None)

    def _latest(self, folders: list[str]) -> DataFrame:
        """Each key's row from the latest batch in ``folders``, markers of deleted keys included."""
        latest = F.max_by(F.struct("_batch", "_kept", *self.schema.fieldNames()), F.struct("_batch", "_kept")).alias("row")
        return (self.spark.read.schema(self.stored).parquet(*folders).groupBy(F.col(self.key).alias("_key")).agg(latest)
                .select(*(F.col("row")[name].alias(name) for name in self.stored.fieldNames())))

    def read(self) -> DataFrame:
        """The current rows."""
        folders = [self._folder(level, n) for level, batches in enumerate(self._live()) for n in batches]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self._latest(folders).where("_kept").select(*self.schema.fieldNames())

    def _write(self, rows: DataFrame, level: int, batch: int) -> None:
        if level >= len(numbered_folders(self.spark, f"{self.path}/levels")):
            self.spark.range(0).write.mode("overwrite").parquet(f"{self.path}/levels/{level}")  # makes the level known
        write_table(rows, self._folder(level, batch))

    def upsert(self, rows: DataFrame, batch: int, removed: DataFrame | None = None) -> bool:
        """Apply one batch: replace the keys of ``rows`` and drop those of ``removed`` that ``rows`` lacks.

        Returns False when the batch had already been applied.
        """
        live = self._live() or [[]]
        if any(batch <= n for level in live for n in level):
            return False
        written = rows.select(*self.schema.fieldNames(), F.lit(batch).cast("long").alias("_batch"), F.lit(True).alias("_kept"))
        if removed is not None:
            written = written.unionByName(removed.select(self.key, F.lit(batch).cast("long").alias("_batch"),
                                                         F.lit(False).alias("_kept")), allowMissingColumns=True)
        self._write(written, 0, batch)
        together = [*live[0], batch]
        for level in range(len(live)):
            if len(together) < self.merge_every:
                break
            merged = self._latest([self._folder(level, n) for n in together])
            if not any(live[level + 1:]):
                merged = merged.where("_kept")  # nothing older is left that a marker would hide
            self._write(merged, level + 1, batch)
            together = [*(live[level + 1] if level + 1 < len(live) else []), batch]
        return True

    def initialize(self, rows: DataFrame) -> None:
        """Write the starting rows before any batch; does nothing when the table already has some."""
        if self.committed() is None:
            self.upsert(rows, INITIAL)
