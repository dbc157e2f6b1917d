"""WARC archives of web pages: writing with revisit records, and reading by boundary chains.

A reader may start anywhere in an archive, and a payload may hold what looks
like the start of a record.  So tasks first note every place where a record
could start and where the next one would follow; only places on the chain from
the start of the file are records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attribly.llm.common import small_side, stored

MAGIC = "WARC/1.1\r\n"
BLANK = "\r\n\r\n"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32, as WARC digests are written."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Writes a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to files under ``path``.

    Of pages with equal payloads of at least ``least_bytes``, that with the
    largest id is a response and the others are revisits of it; all smaller
    ones are responses.  A null html is an empty payload, a null url an empty
    address.  Rows with a null id are responses, and so are repeated rows of a
    response.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
        html.alias("html"), base32_sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("bytes"),
    )
    repeated = rows.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = rows.join(small_side(stored(repeated.drop("n"), "payloads")), "digest", "left")
    revisit = F.coalesce((F.col("kept") != F.col("page_id")) & (F.col("bytes") >= least_bytes), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit(BLANK))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"),
        F.lit("\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Target-URI: "), "url",
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"), "kept", F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit(BLANK), block,
    )
    rows.select(record.alias("value")).write.option("lineSep", BLANK).text(path)


def candidates(spark: SparkSession, path: str) -> DataFrame:
    """Text between record marks: ``file``, ``block`` and ``line`` for its order there, ``value``.
    The text source splits large files and cuts them at each mark."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"), "value"
    )


def placed(parts: DataFrame) -> DataFrame:
    """Adds ``at``, where the mark before each part starts in its file (below 0 for the text before the first)."""
    order = Window.partitionBy("file").orderBy("block", "line").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("at", F.coalesce(F.sum(F.col("bytes") + len(MAGIC)).over(order), F.lit(0)) - len(MAGIC))


def field(head: Column, name: str, pattern: str) -> Column:
    found = F.regexp_extract(head, rf"(?:^|\r\n){name}: *{pattern}", 1)
    return F.when(found != "", found)


def described(value: Column) -> dict[str, Column]:
    """What a record's text after its mark says; ``next_after`` counts from that text's start."""
    head = F.substring_index(value, BLANK, 1)
    block = F.octet_length(head) + len(BLANK)
    length = F.try_to_number(field(head, "Content-Length", r"(\d{1,15})\b"), F.lit("999999999999999")).cast("bigint")
    http = F.substring_index(value.substr(F.length(head) + len(BLANK) + 1, F.length(value)), BLANK, 1)
    skipped = F.octet_length(http) + len(BLANK)
    payload = F.substring(value.cast("binary"), (block + skipped + 1).cast("int"), (length - skipped).cast("int"))
    kind = field(head, "WARC-Type", r"(\w+)")
    return {
        "next_after": block + length + len(BLANK),
        "record_type": kind,
        "page_id": field(head, "WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("bigint"),
        "refers_to": field(head, "WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("bigint"),
        "payload_bytes": F.when(kind == "revisit", field(http, "Content-Length", r"(\d+)").cast("bigint")).otherwise(length - skipped),
        "payload_digest": F.when(kind == "revisit", field(head, "WARC-Payload-Digest", r"sha1:(\w+)")).otherwise(base32_sha1(payload)),
    }


def reachable(runs: DataFrame) -> DataFrame:
    """Of ``runs`` (``file``, ``run``, ``to_run``, ``entry``), those on the chain from run 0 of
    their file, with the ``entry`` at which the chain gets there.  Each turn doubles
    the length of the jumps, and so the part of the chain that is known."""
    jumps = runs.where("to_run is not null").select("file", "run", "to_run", "entry")
    known = runs.where("run = 0").select("file", "run", F.lit(0).cast("bigint").alias("entry")).distinct()
    count = known.count()
    while True:
        ahead = known.select("file", "run").join(jumps, ["file", "run"]).select("file", F.col("to_run").alias("run"), "entry")
        known = stored(known.unionByName(ahead).groupBy("file", "run").agg(F.min("entry").alias("entry")), "chain")
        if (now := known.count()) == count:
            return known
        count = now
        onward = jumps.select("file", F.col("run").alias("to_run"), F.col("to_run").alias("_run"), F.col("entry").alias("_entry"))
        jumps = stored(jumps.join(onward, ["file", "to_run"]).select("file", "run", F.col("_run").alias("to_run"), F.col("_entry").alias("entry")), "jumps")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` of
    the records in the files under ``path``.  A revisit has the size and digest
    of the payload it stands for."""
    raw = candidates(spark, path)
    parts = raw.select("file", "block", "line", F.octet_length("value").alias("bytes"), *(c.alias(n) for n, c in described(F.col("value")).items()))
    parts = placed(stored(parts, "records"))
    order = Window.partitionBy("file").orderBy("at")
    end = F.col("at") + len(MAGIC) + F.col("next_after")
    parts = parts.where("at >= 0").withColumn("end", end).withColumn("following", F.lead("at").over(order))
    # Where each candidate leads to the one after it, they form a run; the chain enters a run once and stays to its end.
    parts = parts.withColumn("whole", F.coalesce(F.col("end") == F.col("following"), F.col("following").isNull() & (F.col("next_after") == F.col("bytes")), F.lit(False)))
    breaks = F.sum(F.when(F.col("whole"), 0).otherwise(1)).over(order.rowsBetween(Window.unboundedPreceding, -1))
    parts = stored(parts.withColumn("run", F.coalesce(breaks, F.lit(0))), "runs")
    broken = stored(parts.where(~F.col("whole")).select("file", "run", F.col("end").alias("entry")), "breaks")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    if broken.isEmpty():
        return parts.select(columns)
    targets = parts.select("file", F.col("run").alias("to_run"), F.col("at").alias("entry"))
    firsts = parts.select("file", "run").distinct()
    runs = stored(firsts.join(broken.join(targets, ["file", "entry"]), ["file", "run"], "left"), "run_links")
    chain = reachable(runs)
    records = parts.join(small_side(chain), ["file", "run"]).where(F.col("at") >= F.col("entry"))
    # Records whose payload holds a mark lie in several parts; their files are read again.
    split = stored(records.where(~F.col("whole")).select("file", F.col("at").alias("first"), "end"), "split_records").withColumnRenamed("file", "of")
    again = placed(candidates(spark, path).join(small_side(split.select(F.col("of").alias("file")).distinct()), "file", "left_semi").withColumn("bytes", F.octet_length("value")))
    pieces = again.join(split, (F.col("file") == F.col("of")) & (F.col("at") >= F.col("first")) & (F.col("at") < F.col("end")))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda x: x["value"]), MAGIC)
    joined = pieces.groupBy("file", "first").agg(text.alias("value"))
    return records.where("whole").select(columns).unionByName(joined.select(*(c.alias(n) for n, c in described(F.col("value")).items())).select(columns))
