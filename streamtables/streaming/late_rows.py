"""How many rows a watermark would drop as too late, logged while the stream runs.

A watermark trails the largest event time of all earlier steps by a fixed
delay. Steps are slices of arrival time, not micro-batches, so the log comes
out the same however the stream is cut into batches and wherever it restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtables.operators.windows import slot_of
from streamtables.streaming.batch_log import BatchLog, newest, summed


class LateRowLog:
    """One row per step with messages: its watermark, its rows and those too late.

    Each batch stores how many rows it brought per (step, event time). From
    the first step that it touches onward, steps are then counted anew, because a
    message that comes in late can raise the watermark of all steps after its
    own. In a stream that is in order, that is the newest step alone.
    """

    def __init__(self, spark: SparkSession, work: str, step_ms: int = 15_000,
                 delay: str = "5 seconds", fold_every: int = 100):
        self.work = work.rstrip("/")
        self.step_ms = step_ms
        self.delay = delay
        self.times = BatchLog(spark, f"{self.work}/times", "step long, time timestamp, rows long",
                              summed("rows", "step", "time"), fold_every)
        self.steps = BatchLog(
            spark, f"{self.work}/steps",
            "step long, latest timestamp, watermark timestamp, rows long, dropped long",
            newest("step"), fold_every)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch callback over rows with ``timestamp`` (arrival) and ``time``."""
        self.times.write(batch.groupBy(slot_of(F.col("timestamp"), self.step_ms).alias("step"), "time")
                         .agg(F.count(F.lit(1)).alias("rows")), batch_id)
        times = self.times.read(batch_id + 1)
        first = times.where(F.col("batch") == batch_id).agg(F.min("step")).first()[0]
        if first is None:
            return
        before = (self.steps.read(batch_id).where(F.col("step") < first)
                  .agg(F.unix_micros(F.max("latest"))).first()[0])
        carried = F.timestamp_micros(F.lit(before).cast("long"))
        times = times.where(F.col("step") >= first)
        # One row per step: few next to the messages, so one task can put them in order.
        so_far = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
        marks = (times.groupBy("step").agg(F.max("time").alias("latest"))
                 .select("step", "latest", (F.greatest(carried, F.max("latest").over(so_far))
                                            - F.expr(f"INTERVAL {self.delay}")).alias("watermark")))
        late = F.when(F.col("time") <= F.col("watermark"), F.col("rows")).otherwise(0)
        self.steps.write(times.join(marks, "step").groupBy("step", "latest", "watermark")
                         .agg(F.sum("rows").alias("rows"), F.sum(late).alias("dropped")), batch_id)

    def read(self) -> DataFrame:
        """The log so far: window_end, watermark, rows, dropped."""
        return newest("step")(self.steps.read()).select(
            F.timestamp_millis((F.col("step") + 1) * self.step_ms).alias("window_end"),
            "watermark", "rows", "dropped")


def start_late_row_log(rows: DataFrame, log: LateRowLog, available_now: bool = False,
                       processing_time: str = "15 seconds") -> StreamingQuery:
    """Log late rows of a stream that holds each message once; resumes where it stopped."""
    writer = (rows.select("timestamp", "time").writeStream.foreachBatch(log.handle)
              .option("checkpointLocation", f"{log.work}/checkpoint"))
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return writer.trigger(**trigger).start()
