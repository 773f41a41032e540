"""Incrementally maintained tables whose update cost scales with batch size rather than table size."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, pmod, unix_micros

from scanloom.filesystem import get_file_sizes
from scanloom.sinks.table import Table

NUM_BUCKETS = 8
MAX_SMALL_FILES = 16
MERGE_BYTES = 256 << 20
# Maximum number of keys to push down to the scan for row group pruning.
MAX_PUSHDOWN_KEYS = 1_000
DAY_MICROS = 86_400_000_000


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table: changes are appended per batch and reduced with `merge` at read time.

    `merge` must return the same result on partially merged input, as a sum or latest-row selection does. Rows are
    bucketed by a hash of `key`. Once a bucket has `max_small_files` files of similar size, only those are compacted.
    """

    spark: SparkSession
    path: str
    key: str
    merge: Callable[[DataFrame], DataFrame]
    max_small_files: int = MAX_SMALL_FILES

    @property
    def table(self) -> Table:
        return Table(self.spark, self.path, partition_by=("bucket",))

    def read(self) -> DataFrame:
        return self.merge(self.table.read().drop("bucket"))

    def read_touched(self, label: str) -> DataFrame:
        """Return the merged rows for the keys changed by a batch. Must be called before `tidy`."""
        keys = self.table.read_commit(label).select(self.key).distinct()
        df = self.table.read(self._buckets(label)).drop("bucket")
        pushdown_keys = [key for (key,) in keys.take(MAX_PUSHDOWN_KEYS + 1)]
        if len(pushdown_keys) <= MAX_PUSHDOWN_KEYS:
            return self.merge(df.filter(col(self.key).isin(pushdown_keys)))
        return self.merge(df.join(keys, self.key, "semi"))

    def append(self, df: DataFrame, label: str, tidy: bool = True) -> bool:
        changes = (
            self._bucketed(df)
            .hint("rebalance", "bucket")
            .sortWithinPartitions("bucket", self.key)
        )
        was_written = self.table.append(changes, label)
        if tidy:
            self.tidy(label)
        return was_written

    def tidy(self, label: str) -> None:
        """Compact small files in each bucket that a batch wrote to, if it has at least `max_small_files` of them."""
        if files := [
            name
            for bucket in self._buckets(label)
            for name in self._small_files(bucket)
        ]:
            merged = self._bucketed(self.table.read(files).drop("bucket")).repartition(
                "bucket"
            )
            self.table.replace(
                merged.sortWithinPartitions("bucket", self.key), parts=files
            )

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return self.merge(df).withColumn(
            "bucket", pmod(F.hash(self.key), lit(NUM_BUCKETS))
        )

    def _buckets(self, label: str) -> list[str]:
        return sorted({name.partition("/")[0] for name in self.table.files_of(label)})

    def _small_files(self, bucket: str) -> list[str]:
        """Select files to compact. Each is at most half their total size, keeping write amplification logarithmic."""
        sizes = get_file_sizes(self.spark, self.path, [bucket])
        names = sorted(sizes, key=sizes.get)
        running_totals = enumerate(
            zip(names, accumulate(map(sizes.get, names))), start=1
        )
        count = max(
            (
                n
                for n, (name, total) in running_totals
                if 2 * sizes[name] <= total <= MERGE_BYTES
            ),
            default=0,
        )
        return names[:count] if count >= self.max_small_files else []


def epoch_day(timestamp_col: str) -> Column:
    """Return the number of UTC days since the Unix epoch."""
    micros = unix_micros(timestamp_col)
    return call_function("div", micros - pmod(micros, lit(DAY_MICROS)), lit(DAY_MICROS))


def collect_distinct_days(df: DataFrame) -> set[int]:
    return {day for (day,) in df.select("day").distinct().collect()}


@dataclass(frozen=True)
class DailyTable:
    """A table partitioned by `day`, so that each batch reads only the partitions it needs."""

    spark: SparkSession
    path: str

    @property
    def table(self) -> Table:
        return Table(self.spark, self.path, partition_by=("day",))

    def days(self) -> set[int]:
        return {int(part.removeprefix("day=")) for part in self.table.parts()}

    def days_added(self, label: str) -> set[int]:
        """Return the days written to by the commit with this label."""
        return {
            int(name.partition("/")[0].removeprefix("day="))
            for name in self.table.files_of(label)
        }

    def read(self, days: Iterable[int]) -> DataFrame:
        return self.table.read([f"day={day}" for day in self.days().intersection(days)])

    def append_unseen(
        self, df: DataFrame, id_col: str, days: Iterable[int], label: str
    ) -> None:
        """Append one row per ID not yet in the table. Duplicates must share the same day, which must be in `days`."""
        if self.table.exists():
            df = df.join(self.read(days).select(id_col), id_col, "anti").select(
                df.columns
            )
        self.table.append(df.distinct().hint("rebalance", "day"), label)

    def retire_before(self, cutoff_day: int) -> None:
        expired_partitions = [f"day={day}" for day in self.days() if day < cutoff_day]
        self.table.retire(
            list(get_file_sizes(self.spark, self.path, expired_partitions))
        )
