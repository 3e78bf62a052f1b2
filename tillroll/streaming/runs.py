"""Configure and run streaming queries."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.scratch import scratch_scope
from tillroll.session import using_settings

# State that grows with the data must stay off-heap. A provider already configured on the session takes precedence.
_STATE_STORE_CONFIG_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONFIG = {
    _STATE_STORE_CONFIG_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the stored keys would cost one more lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location (on shared storage) and trigger configuration for a streaming query.

    By default, a run processes all available data and blocks until it is written. If `every` is set to an interval such
    as '1 minute', it returns immediately and the query runs until stopped. `settings` apply only to this query.
    """

    checkpoint: str
    every: str | None = None
    settings: Mapping[str, str] = field(default_factory=dict, hash=False)

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `process_batch` with each micro-batch and its id. The last batch may be replayed after a restart."""

        def process_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch, batch_id)

        spark = stream.sparkSession
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch_with_cleanup)
            .trigger(**trigger)
        )
        state_store_config = (
            {}
            if spark.conf.get(_STATE_STORE_CONFIG_KEY, None)
            else _ROCKSDB_STATE_CONFIG
        )
        with using_settings(spark, {**state_store_config, **self.settings}):
            query = writer.start(checkpointLocation=self.checkpoint)
        if not self.every:
            query.awaitTermination()
        return query
