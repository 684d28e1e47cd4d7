"""Streaming jobs that monitor webhook deliveries. They count redeliveries and never drop late data."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, window

from orderlake.functions.json_values import text_at
from orderlake.functions.times import parse_iso_timestamp
from orderlake.ingest.events import is_authentic, lacks_event_id
from orderlake.ingest.webhook_orders import with_order_record
from orderlake.storage.warehouse import Warehouse
from orderlake.streaming.live_tables import live_table
from orderlake.streaming.runs import StreamJob


class Monitor(StreamJob):
    """A stateful streaming aggregation. Each micro-batch writes its updated groups without reading any table."""

    def __init__(self, warehouse: Warehouse, secret: str, table_name: str):
        self._secret = secret
        self._groups = live_table(warehouse, table_name)

    def process(self, batch_df: DataFrame, label: str) -> None:
        if self._groups.has_write(label):
            # The state store only commits if the replayed micro-batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._groups.write(batch_df, label)


class DeliveryHealth(Monitor):
    """Hourly counts of total, invalid and delayed deliveries.

    The aggregation has no watermark: its state is one small row per hourly window, regardless of volume.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        secret: str,
        delay_threshold: timedelta = timedelta(minutes=5),
    ):
        super().__init__(warehouse, secret, "delivery_health")
        self._delayed_after = delay_threshold

    def transform(self, deliveries: DataFrame) -> DataFrame:
        authentic = col("authentic")
        record = col("record")
        verified = deliveries.withColumn(
            "authentic", is_authentic(deliveries, self._secret)
        )
        delay = col("received_at") - parse_iso_timestamp(text_at(record, "updatedAt"))
        by_hour = with_order_record(verified, only_if=authentic).groupBy(
            window("received_at", "1 hour")
        )
        return (
            by_hour.agg(
                count("*").alias("delivery_count"),
                count_if(~authentic).alias("unauthorized"),
                count_if(authentic & lacks_event_id()).alias("without_event_id"),
                count_if(authentic & record.isNull()).alias("unparseable"),
                count_if(delay > lit(self._delayed_after)).alias("delayed"),
            )
            .withColumn("hour_start", col("window.start"))
            .drop("window")
        )

    def read(self) -> DataFrame:
        return self._groups.read()


class UpdateBursts(Monitor):
    """Detect bursts of deliveries for one order, at most ``gap`` apart, as caused by update loops and retry storms.

    Deliveries in one tumbling window of length ``gap`` always share a burst, so the stream aggregates per window. This
    limits state to one row per order and window, regardless of volume. Windows are sessionized into bursts on read,
    so a late delivery that bridges two bursts updates one row and requires no retractions.
    """

    def __init__(
        self, warehouse: Warehouse, secret: str, gap: timedelta = timedelta(minutes=10)
    ):
        super().__init__(warehouse, secret, "update_slots")
        self._gap = gap

    def transform(self, deliveries: DataFrame) -> DataFrame:
        parsed = with_order_record(
            deliveries.filter(is_authentic(deliveries, self._secret))
        )
        order_deliveries = parsed.select(
            text_at(col("record"), "id").alias("order_gid"), "received_at"
        ).dropna()
        tumbling_window = window(
            "received_at", f"{self._gap // timedelta(microseconds=1)} microseconds"
        )
        return (
            order_deliveries.groupBy("order_gid", tumbling_window)
            .agg(
                F.min("received_at").alias("burst_start"),
                F.max("received_at").alias("burst_end"),
                count("*").alias("delivery_count"),
            )
            .withColumn("slot_start", col("window.start"))
            .drop("window")
        )

    def read(self, min_deliveries: int = 3) -> DataFrame:
        """Return bursts with at least ``min_deliveries`` deliveries, including those still in progress."""
        bursts = (
            self._with_joint_starts(self._groups.read())
            .groupBy("order_gid", "burst_start")
            .agg(
                F.max("burst_end").alias("burst_end"),
                F.sum("delivery_count").alias("delivery_count"),
            )
        )
        return bursts.filter(col("delivery_count") >= min_deliveries)

    def _with_joint_starts(self, intervals: DataFrame) -> DataFrame:
        """Sessionize the intervals by setting ``burst_start`` to the start of the burst each belongs to."""
        order_window = Window.partitionBy("order_gid").orderBy("burst_start")
        previous_end = F.max("burst_end").over(
            order_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_burst = coalesce(
            col("burst_start") - previous_end > lit(self._gap), lit(True)
        )
        with_boundaries = intervals.withColumn(
            "opening", when(is_new_burst, col("burst_start"))
        )
        return with_boundaries.withColumn(
            "burst_start", F.max("opening").over(order_window)
        ).drop("opening")
