"""Declared schemas of the inputs and a reader for a folder of Parquet tables.

Each input carries ``seq``, its row position in the source file, because
several rules pick the first or last row of a group. ``received_at`` is a wall-clock
time without a zone, so date rules give the same result in every session time
zone; results that publish it cast it to a timestamp.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

INVOICE_COLUMNS = ["invoice_id", "vendor", "po_number", "invoice_date", "due_date", "currency", "amount"]
PAYMENT_COLUMNS = ["payment_id", "payment_date", "payer_name", "currency", "amount", "reference", "received_at"]
NOTE_COLUMNS = ["source", "text"]

INVOICE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_id", T.StringType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("po_number", T.StringType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("amount", MONEY),
    ]
)
PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("payment_id", T.StringType()),
        T.StructField("payment_date", T.DateType()),
        T.StructField("payer_name", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("reference", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
NOTE_SCHEMA = T.StructType([T.StructField("source", T.StringType()), T.StructField("text", T.StringType())])

REPLY_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("item_no", T.IntegerType()),
        T.StructField("key", T.StringType()),
        T.StructField("explanation", T.StringType()),
        T.StructField("batch_status", T.StringType()),
    ]
)
DECISION_SCHEMA = T.StructType(
    [
        T.StructField("decision_id", T.LongType()),
        T.StructField("payment_id", T.StringType()),
        T.StructField("invoice_id", T.StringType()),
        T.StructField("decision", T.StringType()),
        T.StructField("decided_at", T.TimestampType()),
        T.StructField("reviewer", T.StringType()),
    ]
)


def wall_clock(time: dt.datetime) -> Column:
    """Constant to compare ``received_at`` with; ``time`` has no zone."""
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def _with_seq(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("seq", T.LongType())])


@dataclass(frozen=True)
class Tables:
    """The inputs of one reconciliation run."""

    invoices: DataFrame
    payments: DataFrame
    notes: DataFrame
    rewrite_replies: DataFrame | None = None
    review_decisions: DataFrame | None = None

    def with_payments(self, payments: DataFrame) -> "Tables":
        return Tables(self.invoices, payments, self.notes, self.rewrite_replies, self.review_decisions)


def _read(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    # A declared schema binds columns by name and spares a schema-inference job.
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read ``invoices``, ``payments``, ``notes`` and, when present, the replies
    and review decisions from ``<data_dir>/<name>.parquet``."""
    invoices = _read(spark, data_dir, "invoices", _with_seq(INVOICE_SCHEMA))
    payments = _read(spark, data_dir, "payments", _with_seq(PAYMENT_SCHEMA))
    notes = _read(spark, data_dir, "notes", _with_seq(NOTE_SCHEMA))
    optional = {}
    for name, schema in (("rewrite_replies", REPLY_SCHEMA), ("review_decisions", DECISION_SCHEMA)):
        try:
            optional[name] = _read(spark, data_dir, name, schema)
        except Exception as exc:  # the table is optional
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            optional[name] = None
    return Tables(invoices, payments, notes, **optional)
