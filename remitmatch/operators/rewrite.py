"""Explanation rewrite: requests, batched calls to a caller-supplied rewriter,
checking of replies and merging them back.

The rewriter only changes wording. Status and action never depend on it, and
a failed, malformed or missing reply falls back to the rule-based text for the
cases it covered and no others.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitmatch.config import DEFAULT_CONFIG, ReconConfig
from remitmatch.functions.rules import action_for
from remitmatch.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

REPLY_SCHEMA = "batch_id long, item_no int, key string, explanation string, batch_status string"


def rewrite_requests(cases: DataFrame) -> DataFrame:
    """One request per case: key (payment id, else invoice id), status,
    rule-based reason and the note text (empty when there is none)."""
    return cases.select(
        "payment_seq",
        "invoice_id",
        F.coalesce("payment_id", "invoice_id").alias("key"),
        F.col("status").alias("flag"),
        F.col("explanation").alias("rule_reason"),
        F.coalesce("note_text", F.lit("")).alias("note_text"),
    )


def accepted_replies(replies: DataFrame) -> DataFrame:
    """Replies from well-formed successful batches, one per key.

    A batch counts only when every row is ``ok`` with a key and an
    explanation; one bad item discards the whole batch. Per key the highest
    batch, then the highest item number, wins.
    """
    good = (
        replies.groupBy("batch_id")
        .agg(
            F.bool_and(
                F.coalesce(F.col("batch_status") == "ok", F.lit(False))
                & F.col("key").isNotNull()
                & F.col("explanation").isNotNull()
            ).alias("_ok")
        )
        .where("_ok")
        .select("batch_id")
    )
    return (
        replies.join(good, "batch_id", "left_semi")
        .groupBy("key")
        .agg(F.max_by(F.struct("explanation", "batch_id"), F.struct("batch_id", "item_no")).alias("_r"))
        .select("key", F.col("_r.explanation").alias("explanation"), F.col("_r.batch_id").alias("batch_id"))
    )


def known_keys(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every case key that can exist: payment ids and invoice ids."""
    return (
        payments.select(F.col("payment_id").alias("key"))
        .union(invoices.select(F.col("invoice_id").alias("key")))
        .where(F.col("key").isNotNull())
        .distinct()
    )


def rewrite_reply_check(replies: DataFrame, payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Accepted replies restricted to keys of known payments or invoices."""
    return accepted_replies(replies).join(known_keys(payments, invoices), "key", "left_semi")


def merge_rewrites(requests: DataFrame, accepted: DataFrame | None, config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Attach accepted rewrites to requests by key; fall back to the rule reason.

    ``accepted`` is None when no rewriter ran.
    """
    if accepted is None:
        accepted = requests.limit(0).select("key", F.col("rule_reason").alias("explanation"))
    rw = accepted.select("key", F.col("explanation").alias("_rw"))
    return requests.join(rw, "key", "left").select(
        "payment_seq",
        "invoice_id",
        "key",
        F.col("flag").alias("status"),
        action_for(F.col("flag"), config.actions).alias("suggested_action"),
        F.col("_rw").isNotNull().alias("rewritten"),
        F.coalesce("_rw", "rule_reason").alias("explanation"),
    )


Rewriter = Callable[[list[dict]], list[dict]]


def _check_reply(reply, batch_keys: set) -> list[tuple[str, str]] | None:
    """Validate a rewriter reply; None when its shape is wrong. Keys that were not asked for are ignored."""
    if isinstance(reply, str):
        try:
            reply = json.loads(reply)
        except ValueError:
            return None
    if isinstance(reply, dict):
        reply = reply.get("items")
    if not isinstance(reply, list):
        return None
    items = []
    for item in reply:
        if not isinstance(item, dict):
            return None
        key, text = item.get("key"), item.get("explanation")
        if not isinstance(key, str) or not isinstance(text, str):
            return None
        if key in batch_keys:
            items.append((key, text))
    return items


def rewrite_batches(requests: DataFrame, rewriter: Rewriter, batch_size: int = DEFAULT_CONFIG.rewrite_batch_size
                    ) -> DataFrame:
    """Send requests in bounded batches to ``rewriter`` from the executors.

    ``rewriter`` receives a list of request dicts (key, flag, rule_reason,
    note_text) and returns a list of ``{"key", "explanation"}`` dicts (or a
    JSON string of it, or ``{"items": [...]}``). A batch whose call raises or
    whose reply is malformed yields one row with null key and explanation and
    its status, so the outcome is logged in the same shape as the reply log.
    Batch ids are unique across partitions. The result should be written out
    or checkpointed before reuse so that later actions do not call again.
    """
    cols = ["key", "flag", "rule_reason", "note_text"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = count()
        for pdf in batches:
            if pdf.empty:
                continue
            part = int(pdf["_part"].iloc[0])
            rows = [dict(zip(cols, values)) for values in zip(*(pdf[c].tolist() for c in cols))]
            out = []
            for start in range(0, len(rows), batch_size):
                chunk = rows[start:start + batch_size]
                batch_id = (part << 32) | next(number)
                try:
                    items = _check_reply(rewriter(chunk), {r["key"] for r in chunk})
                    status = "ok" if items is not None else "error"
                except Exception:  # a failing call only affects its own batch
                    items, status = None, "error"
                if items is None:
                    out.append((batch_id, 0, None, None, status))
                else:
                    out += [(batch_id, i, k, t, "ok") for i, (k, t) in enumerate(items)]
            yield pd.DataFrame(out, columns=["batch_id", "item_no", "key", "explanation", "batch_status"])

    tagged = requests.select(*cols).withColumn("_part", F.spark_partition_id())
    return tagged.mapInPandas(run, REPLY_SCHEMA)


def template_rewriter(requests: list[dict]) -> list[dict]:
    """Offline rewriter: restates the rule reason for an operator, quoting the note.

    Deterministic and dependency-free; useful as a default and in tests. A
    hosted language model can be plugged in through the same signature.
    """
    out = []
    for r in requests:
        text = f"{r['flag']}: {r['rule_reason']}"
        if r.get("note_text"):
            text += f" (from the operations note: {r['note_text']})"
        out.append({"key": r["key"], "explanation": text})
    return out
