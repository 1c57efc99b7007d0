"""Answer advice requests as they arrive.

Requests are read as a stream, parsed with the batch parser, and client retries
are collapsed by ``request_id``.  A request may arrive any time after newer ones,
so no watermark drops old ones: the ids answered so far are kept for good, in a
state store on disk that is checkpointed with the query.

Each micro-batch is validated and answered in ``foreachBatch`` and written to
``responses/batch=<id>`` and ``rejects/batch=<id>``; a batch re-run after a
failure overwrites its own folders, so restarting from the checkpoint loses
no request and answers none twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surplus_spark.operators import requests as rq

ADVICE_SCHEMA = ("request_id bigint, received_at timestamp, sent_at timestamp, household_id bigint, "
                 "channel string, payload string")

DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def answer_batch(out_dir: str, start_year: int):
    def apply(batch: DataFrame, batch_id: int) -> None:
        checked = rq.validate(batch.select(*rq.REQUEST_COLUMNS)).persist()
        rq.answer(checked.filter(F.col("accepted")), start_year).write.mode("overwrite").parquet(
            f"{out_dir}/responses/batch={batch_id}")
        checked.filter(~F.col("accepted")).select("request_id", "errors").write.mode("overwrite").parquet(
            f"{out_dir}/rejects/batch={batch_id}")
        checked.unpersist()
    return apply


def run_recommend_stream(spark: SparkSession, requests_path: str, out_dir: str, checkpoint_dir: str,
                         start_year: int = 2026,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         processing_time: str | None = None):
    reader = spark.readStream.schema(ADVICE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(requests_path).select("request_id", "household_id", "received_at", "payload")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", DISK_STATE)
    unique = raw.dropDuplicates(["request_id"])
    parsed = rq.parse_requests(unique)
    writer = (parsed.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(answer_batch(out_dir, start_year)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds")
    return writer.start()


def read_responses(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/responses").select(*rq.RESPONSE_COLUMNS)


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/rejects").select("request_id", "errors")
