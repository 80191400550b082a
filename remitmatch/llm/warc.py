"""Pages as WARC archives: writing them, and reading them back safely.

An archive is a chain of records: each header states the length of its block,
and so where the next record starts. Tasks read an archive piece by piece, split
at the text every record begins with. That text can also occur inside a page, so
a piece is only a candidate. Each candidate states where its successor would
start, and only those that a chain of successors reaches from the start of the
file are records. Chains are followed by pointer jumping, which doubles the
distance covered in every round; stretches in which each candidate leads to the
next one are contracted first, so rounds depend on false starts, not on records.

Equal payloads are stored once. The page with the smallest id holds the
response record, and the others are revisit records that name it.

Defined results: a null page is an empty payload, a null url an empty target.
Pages without an id are responses of their own. Repeated rows each get a record
with an id of its own; the page's id is in the field ``Page-ID``.
An empty table gives an empty result. Archives that hold no record at the start
of a file yield nothing from that file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from remitmatch.llm.tables import sized
from remitmatch.session import checkpoint_root, materialize

MAGIC = "WARC/1.1\r\n"
#: Payloads below this many bytes are always stored.
REVISIT_BYTES = 100


def _digest(payload: Column) -> Column:
    return F.sha2(payload.cast("binary"), 256)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", date: dt.datetime | None = None) -> None:
    """Write one record for each page to ``path``, an archive for each partition.

    ``date`` is when the pages were fetched, in UTC; now by default.
    """
    fetched = F.lit((date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ"))
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(key).cast("long").alias("id"), F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\r\n]", "").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", _digest(F.col("payload")))
    facts = rows.select("id", "digest", F.octet_length("payload").alias("n"))
    facts, _ = materialize(facts.where((F.col("n") >= REVISIT_BYTES) & F.col("id").isNotNull()), pages.sparkSession, "warc-digests")
    first = facts.groupBy("digest").agg(F.min("id").alias("original"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    revisits, _ = materialize(
        facts.join(first, "digest").where("id <> original").select("id", "digest", "original").distinct(), pages.sparkSession, "warc-revisits")
    # A page crawled again under its id may hold another payload, so the id alone doesn't tell a revisit.
    told = rows.join(sized(revisits), ["id", "digest"], "left")
    again = F.col("original").isNotNull()
    header = F.concat_ws(
        "\r\n",
        F.lit(MAGIC[:-2]),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), F.uuid(), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), fetched),
        F.concat(F.lit("Page-ID: "), F.col("id").cast("string")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.concat(F.lit("WARC-Payload-Length: "), F.octet_length("payload").cast("string")),
        F.when(again, F.concat(F.lit("WARC-Refers-To-Date: "), fetched)),
        F.when(again, F.concat(F.lit("Refers-To-Page-ID: "), F.col("original").cast("string"))),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("Content-Length: "), F.when(again, F.lit(0)).otherwise(F.octet_length("payload")).cast("string")),
    )
    # The text writer ends every row with the last byte of the record's closing line breaks.
    told.select(F.concat(header, F.lit("\r\n\r\n"), F.when(again, "").otherwise(F.col("payload")), F.lit("\r\n\r")).alias("value")).write.text(path)


def _field(name: str) -> Column:
    return F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)", 1)


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """Pieces that follow the magic text, in order, with their place in the file."""
    pieces = spark.read.option("lineSep", MAGIC).text(path)
    head = F.concat(F.lit("\r\n"), F.substring_index("value", "\r\n\r\n", 1))
    return pieces.select(
        F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id")).alias("place"),
        F.octet_length("value").alias("n"), F.xxhash64("value").alias("print"), head.alias("header"), F.col("value").cast("binary").alias("value"))


def _reachable(chain: DataFrame) -> DataFrame:
    """Stretches of ``chain`` (file, stretch, next_stretch, next_entry) on the path
    from stretch 0 of each file, with the place where the path enters them."""
    jumps = chain.checkpoint()
    reached = jumps.select("file").distinct().select("file", F.lit(0).cast("long").alias("stretch"), F.lit(0).cast("long").alias("entry")).checkpoint()
    while not jumps.isEmpty():
        ahead = reached.join(jumps, ["file", "stretch"]).select("file", F.col("next_stretch").alias("stretch"), F.col("next_entry").alias("entry"))
        reached = reached.unionByName(ahead).distinct().checkpoint()
        onward = jumps.select("file", F.col("stretch").alias("next_stretch"), F.col("next_stretch").alias("far"), F.col("next_entry").alias("far_entry"))
        jumps = jumps.join(onward, ["file", "next_stretch"]).select("file", "stretch", F.col("far").alias("next_stretch"), F.col("far_entry").alias("next_entry")).checkpoint()
    return reached


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives in ``path``: page_id, url, record_type, payload_bytes,
    payload_digest, refers_to and ``intact``, which says whether a response's
    payload has the digest its header states."""
    checkpoint_root(spark)
    pieces = _candidates(spark, path)
    start = F.octet_length("header") - 2 + 4
    length = F.regexp_extract("header", r"\r\nContent-Length: (\d{1,18})(?:\r\n|$)", 1)
    stated = F.when(length != "", length.cast("long"))
    body = F.expr("substring(value, cast(octet_length(header) + 3 as int), cast(least(content, 2147483647) as int))")
    facts = pieces.withColumn("content", stated).select(
        "file", "place", "n", "print", "content", start.alias("skip"),
        F.when(F.col("content") + start <= F.col("n"), _digest(body)).alias("digest"),
        F.when(F.col("content").isNotNull(), F.struct(
            _field("WARC-Type").alias("type"), _field("Page-ID").alias("id"), _field("WARC-Target-URI").alias("url"),
            _field("Refers-To-Page-ID").alias("refers"), _field("WARC-Payload-Digest").alias("digest"), _field("WARC-Payload-Length").alias("length"))).alias("told"))
    facts, _ = materialize(facts, spark, "warc-pieces")
    in_file = Window.partitionBy("file").orderBy("place")
    size = F.col("n") + len(MAGIC)
    # A piece starts after a magic text; the first of a file holds what comes before any.
    placed = facts.select("*", F.sum(size).over(in_file).alias("end"), F.row_number().over(in_file).alias("no")).where("no > 1").select(
        "file", (F.col("no") - 2).cast("long").alias("no"), (F.col("end") - size - len(MAGIC)).alias("at"), "n", "content", "skip", "digest", "told")
    placed = placed.withColumn("next", F.col("at") + len(MAGIC) + F.col("skip") + F.col("content") + 4)
    leads_on = F.coalesce(F.lag("next").over(Window.partitionBy("file").orderBy("no")) == F.col("at"), F.lit(False))
    placed = placed.withColumn("starts", (~leads_on).cast("long")).withColumn(
        "stretch", F.sum("starts").over(Window.partitionBy("file").orderBy("no")) - 1).drop("starts")
    placed, _ = materialize(placed, spark, "warc-chain")
    exits = placed.groupBy("file", "stretch").agg(F.max_by("next", "no").alias("at")).where("at is not null")
    chain = exits.join(placed.select("file", "at", F.col("stretch").alias("next_stretch"), F.col("no").alias("next_entry")), ["file", "at"]).select(
        "file", "stretch", "next_stretch", "next_entry")
    first = placed.where("no = 0 and at = 0").select("file")
    reached = _reachable(chain).unionByName(first.select("file", F.lit(0).cast("long").alias("stretch"), F.lit(0).cast("long").alias("entry"))).distinct()
    reached = reached.join(first, "file", "left_semi")
    records = placed.join(reached, ["file", "stretch"]).where("no >= entry and told is not null").drop("entry")
    split = records.where("digest is null").select("file", "at", "next", "skip", "content")
    whole = _payloads_in_pieces(pieces, facts, split) if not split.isEmpty() else None
    if whole is not None:
        records = records.join(whole, ["file", "at"], "left").withColumn("digest", F.coalesce("digest", "joined"))
    revisit = F.col("told.type") == "revisit"
    stated_digest = F.regexp_replace("told.digest", "^sha256:", "")
    return records.select(
        F.col("told.id").try_cast("long").alias("page_id"),
        F.when(revisit, F.col("told.length").try_cast("long")).otherwise(F.col("content")).alias("payload_bytes"),
        F.when(revisit, stated_digest).otherwise(F.col("digest")).alias("payload_digest"),
        F.col("told.type").alias("record_type"),
        F.col("told.refers").try_cast("long").alias("refers_to"),
        F.col("told.url").alias("url"),
        (revisit | (stated_digest == F.col("digest"))).alias("intact"))


def _payloads_in_pieces(pieces: DataFrame, facts: DataFrame, records: DataFrame) -> DataFrame:
    """Digests of the payloads that hold magic texts and so were read in pieces.

    The archives are read again for these. Their pieces are told by length and hash,
    as the order of pieces depends on how a read deals files to tasks. The pieces of
    one record are put together in one task; it holds one page.
    """
    in_file = Window.partitionBy("file").orderBy("place")
    size = F.col("n") + len(MAGIC)
    spans = facts.select("file", "n", "print", (F.sum(size).over(in_file) - size - len(MAGIC)).alias("piece_at"))
    hit = spans.join(records, "file").where("piece_at >= at and piece_at < next").select("file", "n", "print", "piece_at", "at", "skip", "content")
    hit, _ = materialize(hit, pieces.sparkSession, "warc-split-records")
    same = ["file", "n", "print"]
    values = pieces.select(*same, "value").join(sized(hit.select(*same).distinct()), same, "left_semi").dropDuplicates(same)
    parts = values.join(hit, same)
    joined = parts.groupBy("file", "at", "skip", "content").agg(F.sort_array(F.collect_list(F.struct("piece_at", "value"))).alias("parts"))
    text = F.array_join(F.transform("parts", lambda p: F.hex(p["value"])), MAGIC.encode().hex().upper())
    body = F.expr("substring(block, cast(skip + 1 as int), cast(content as int))")
    return joined.withColumn("block", F.unhex(text)).select("file", "at", F.sha2(body, 256).alias("joined"))
