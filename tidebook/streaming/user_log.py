"""A changelog that tracks the latest value a stream emitted for each user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by

from tidebook.operators.joins import filter_by_keys
from tidebook.sources.records import get_user_cities
from tidebook.storage.scratch import materialize
from tidebook.storage.stored_table import VersionedTable
from tidebook.streaming.sinks import is_batch_committed

BATCHES_PER_COMPACTION = 100


class UserLog:
    """A per-user changelog with columns ``user_id``, ``city``, ``value`` and ``batch`` (the batch ID).

    A streaming aggregation emits only the new value for each updated user, so this log supplies the
    previous value. Each micro-batch appends only its own users, and periodic compaction drops
    superseded rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(
            spark, path, "user_id bigint, city int, value bigint, batch bigint"
        )

    def record(
        self, updates_df: DataFrame, profiles: DataFrame, batch_id: int
    ) -> DataFrame:
        """Append the ``user_id`` and ``value`` updates for users with a profile, and return those rows.

        Only the updated users are looked up in ``profiles``. The append is idempotent if a batch is replayed.
        """
        updates_df = materialize(updates_df)
        user_cities_df = filter_by_keys(
            get_user_cities(profiles), updates_df, "user_id"
        )
        entries_df = materialize(
            updates_df.join(user_cities_df, "user_id").withColumn(
                "batch", lit(batch_id)
            )
        )
        if not is_batch_committed(self.table, batch_id):
            if len(self.table.folders()) >= BATCHES_PER_COMPACTION:
                self.table.replace(
                    _get_latest_per_user(self.table.read()).orderBy("user_id"),
                    batch_id - 1,
                )
            self.table.append(entries_df.sortWithinPartitions("user_id"), batch_id)
        return entries_df

    def before(self, users_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the latest row before ``batch_id``, if any, for each user in ``users_df``."""
        return _get_latest_per_user(
            filter_by_keys(
                self.table.read().filter(col("batch") < batch_id), users_df, "user_id"
            )
        )

    def current_in(self, cities_df: DataFrame) -> DataFrame:
        """Return the latest row for each user whose current city is in ``cities_df``."""
        log_df = self.table.read()
        city_matches = col("city").eqNullSafe(col("chosen"))
        cities_df = cities_df.select(col("city").alias("chosen"))
        candidates_df = log_df.join(cities_df, city_matches, "left_semi")
        return _get_latest_per_user(
            log_df.join(candidates_df, "user_id", "left_semi")
        ).join(cities_df, city_matches, "left_semi")


def _get_latest_per_user(log_df: DataFrame) -> DataFrame:
    return log_df.groupBy("user_id").agg(
        *[max_by(name, "batch").alias(name) for name in ("city", "value", "batch")]
    )
