"""Run the streaming jobs to completion over the deliveries recorded in a snapshot directory.

Deliveries are landed in batches, and the job restarts from its checkpoint after each one. All state is kept in
scratch storage, and the results do not depend on batch boundaries.
"""

from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import demo
from orderlake.plans.layouts import ORDER, keep_as_text
from orderlake.sources.snapshot import Snapshot
from orderlake.streaming.monitors import DeliveryHealth, UpdateBursts

_LEDGER = "meta_webhook_events"
_DELIVERIES = "webhook_deliveries"
_PLANNED_STOP = "stopped on purpose before the ledger was written"


def _raise_planned_stop(_events: DataFrame, _label: str) -> None:
    raise InterruptedError(_PLANNED_STOP)
