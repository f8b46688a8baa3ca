"""Tables with one current row per key, where the cost of an upsert scales with the batch size."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    pmod,
    struct,
    xxhash64,
)

from toolscape.functions.numeric import in_integers
from toolscape.operators.columns import union_all
from toolscape.operators.dedup import last_per_key
from toolscape.operators.joins import filter_by_keys, sparse_join
from toolscape.sources.batches import SEED_BATCH, BatchTable, list_partition_values
from toolscape.sources.files import Folder
from toolscape.sources.scratch import Stored, store

_MIN_BUCKETS = 16
# Maximum number of keys for predicate pushdown, which lets the scan skip Parquet pages that cannot match.
_MAX_PUSHED_KEYS = 1000
# An empty bucket included in every read to provide the schema.
_SCHEMA_BUCKET = -1


class BucketedKeyedTable:
    """A merge-on-read table: a snapshot bucketed and sorted by key hash, plus a changelog of later batches.

    Each batch reads only the buckets containing its keys and writes only the changed rows. After
    ``compact_after`` batches, compaction rewrites only the modified buckets. A new table gets one
    bucket per shuffle partition. Batch ids must be strictly increasing, and only a single writer is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 32,
    ):
        self._keys = list(keys)
        self._compact_after = compact_after
        self._snapshot = _Snapshot(Folder(spark, f"{path}/snapshots"))
        self._changes = BatchTable(spark, f"{path}/changes")

    def exists(self) -> bool:
        return bool(self._snapshot.batch_ids() or self._changes.batch_ids())

    def has(self, batch_id: int) -> bool:
        return self._changes.has(batch_id)

    def seed(self, df: DataFrame) -> None:
        """Write the initial snapshot unless the table already exists. ``df`` must have one row per key."""
        if not self.exists():
            self._snapshot.replace_buckets(SEED_BATCH, self._hashed(df))

    def put(self, batch_id: int, df: DataFrame) -> None:
        """Upsert rows without comparing versions. ``df`` must have one row per key."""
        if not self.has(batch_id):
            self._commit(batch_id, df.withColumn("sign", lit(1)))

    def merge(self, batch_id: int, df: DataFrame, version_cols: Sequence[str]) -> None:
        """Upsert the latest row per key, ordered by ``version_cols``, if it is newer than the stored row."""
        if self.has(batch_id):
            return
        incoming = store(last_per_key(df, self._keys, version_cols))
        existing = [self._versions_of(incoming, exact=False)] if self.exists() else []
        # Each key has at most one row per batch, so there are no hot keys to skew the window.
        history = union_all(
            [incoming.rows.withColumn("batch", lit(batch_id)), *existing]
        )
        new, old = (struct(*df.columns, lit(sign).alias("sign")) for sign in (1, -1))
        with_previous = history.withColumn(
            "_old", lag(old).over(Window.partitionBy(*self._keys).orderBy("batch"))
        )
        is_newer = struct(*version_cols) > struct(
            *(col("_old")[name].alias(name) for name in version_cols)
        )
        upserts = with_previous.filter(
            (col("batch") == batch_id) & (isnull("_old") | is_newer)
        ).withColumn("_new", new)
        self._commit(
            batch_id,
            upserts.select(inline(array("_new", "_old"))).filter(isnotnull("sign")),
        )

    def changes(self, batch_id: int) -> DataFrame:
        """Return a batch's changelog: ``sign`` is 1 for upserted rows and -1 for rows replaced by a merge."""
        return self._changes.read([batch_id]).drop("_hash")

    def lookup(self, lookup_keys: Stored) -> DataFrame:
        """Return the current rows for the keys in ``lookup_keys``."""
        return last_per_key(self._versions_of(lookup_keys), self._keys, ["batch"]).drop(
            "batch"
        )

    def read(self) -> DataFrame:
        """Return the current row for every key."""
        return self._current().drop("_hash")

    def _commit(self, batch_id: int, changelog: DataFrame) -> None:
        latest_batch_id = max(self._changes.batch_ids(), default=SEED_BATCH)
        if batch_id <= latest_batch_id:
            raise ValueError(
                f"Batch numbers must rise, but {batch_id} follows {latest_batch_id}"
            )
        self._changes.append(
            batch_id, self._hashed(changelog).sortWithinPartitions("_hash")
        )
        if len(self._unfolded()) >= self._compact_after:
            self._snapshot.replace_buckets(
                batch_id, self._current(self._snapshot.buckets_of(self._changed()))
            )

    def _hashed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", xxhash64(*self._keys))

    def _unfolded(self) -> list[int]:
        last_compacted_id = max(self._snapshot.batch_ids(), default=SEED_BATCH)
        return [
            batch_id
            for batch_id in self._changes.batch_ids()
            if batch_id > last_compacted_id
        ]

    def _changed(self) -> DataFrame:
        """Return the rows upserted since the latest snapshot."""
        return (
            self._changes.read_numbered(self._unfolded())
            .filter("sign = 1")
            .drop("sign")
        )

    def _versions(self, buckets: Collection[int]) -> DataFrame:
        """Union the given snapshot buckets with all uncompacted upserts, including the ``batch`` column."""
        if not self._snapshot.batch_ids():
            return self._changed()
        return union_all(
            [
                self._snapshot.read(buckets),
                *([self._changed()] if self._unfolded() else []),
            ]
        )

    def _versions_of(self, lookup_keys: Stored, exact: bool = True) -> DataFrame:
        """Return the row versions for ``lookup_keys``. Unless ``exact``, a few other keys may be included."""
        hashed = self._hashed(lookup_keys.rows)
        if lookup_keys.row_count <= _MAX_PUSHED_KEYS:
            bucket_by_hash = dict(
                hashed.select("_hash", self._snapshot.bucket).collect()
            )
            candidates = self._versions(set(bucket_by_hash.values())).filter(
                in_integers("_hash", bucket_by_hash)
            )
        else:
            candidates = self._versions(self._snapshot.buckets_of(hashed))
        return filter_by_keys(candidates.drop("_hash"), lookup_keys, self._keys, exact)

    def _current(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Return the latest row per key from ``buckets`` and the changelog, without shuffling unchanged rows."""
        if not self._unfolded():
            return self._snapshot.read(buckets).drop("batch")
        changed = self._changed()
        latest = last_per_key(changed, self._keys, ["batch"])
        if not self._snapshot.batch_ids():
            return latest.drop("batch")
        changed_keys = changed.select(*self._keys).distinct()
        unchanged = sparse_join(
            self._snapshot.read(buckets),
            changed_keys,
            self._keys,
            "anti",
            match_nulls=True,
        )
        return unchanged.unionByName(latest).drop("batch")


class _Snapshot:
    """A snapshot stored as ``buckets=<count>/batch=<N>/_bucket=<B>``. Reads use each bucket's latest version."""

    def __init__(self, root: Folder):
        shuffle_partitions = int(root.spark.conf.get("spark.sql.shuffle.partitions"))
        self._count = min(
            list_partition_values(root, "buckets"),
            default=max(shuffle_partitions, _MIN_BUCKETS),
        )
        self._folder = root / f"buckets={self._count}"
        self._written_here: set[int] = set()

    @property
    def bucket(self) -> Column:
        return pmod("_hash", lit(self._count))

    def batch_ids(self) -> list[int]:
        return list_partition_values(self._folder, "batch")

    def buckets_of(self, hashed: DataFrame) -> set[int]:
        return set(hashed.agg(collect_set(self.bucket)).first()[0])

    def read(self, buckets: Collection[int] | None) -> DataFrame:
        paths = [
            f"{self._folder.path}/batch={batch_id}/_bucket={bucket}"
            for bucket, batch_id in self._newest().items()
            if buckets is None or bucket in buckets or bucket == _SCHEMA_BUCKET
        ]
        if not paths:
            raise FileNotFoundError(f"No table at {self._folder.parent.path}")
        return (
            self._folder.spark.read.option("basePath", self._folder.path)
            .parquet(*paths)
            .drop("_bucket")
        )

    def replace_buckets(self, batch_id: int, df: DataFrame) -> None:
        """Atomically replace the buckets present in ``df``. Delete old versions only if this instance wrote them."""
        previous_batches = self._newest()
        version_folder = self._folder / f"batch={batch_id}"
        bucketed = df.withColumn("_bucket", self.bucket).repartitionById(
            self._count, col("_bucket").cast("int")
        )
        with version_folder.staged() as staged:
            sorted_df = bucketed.sortWithinPartitions("_bucket", "_hash")
            sorted_df.write.partitionBy("_bucket").parquet(
                staged.path, compression="zstd"
            )
            df.limit(0).write.parquet(f"{staged.path}/_bucket={_SCHEMA_BUCKET}")
        for bucket in list_partition_values(version_folder, "_bucket"):
            if previous_batches.get(bucket) in self._written_here:
                (
                    self._folder / f"batch={previous_batches[bucket]}/_bucket={bucket}"
                ).remove()
        self._written_here.add(batch_id)

    def _newest(self) -> dict[int, int]:
        """Map each bucket to the id of the last batch that wrote it."""
        return {
            bucket: batch_id
            for batch_id in self.batch_ids()
            for bucket in list_partition_values(
                self._folder / f"batch={batch_id}", "_bucket"
            )
        }
