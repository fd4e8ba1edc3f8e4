"""Web archives (WARC 1.1): writing pages as records, and reading records back from any cut of the files.

A file is read in pieces that start after each place where a record's first line stands. Such a line may also stand inside a
payload, so a piece is only a candidate. Each candidate says where the next record would start, and only those that can be
reached from the start of their file by such steps are records. Reachability is found by pointer jumping: every round doubles
the number of steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.lookup import bounded_broadcast
from ..session import run_dir, shared_dir

MAGIC = "WARC/1.1\r\n"
BLANK = "\r\n\r\n"
#: Shorter payloads are stored each time.
REVISIT_BYTES = 1000
RECORDS_PER_FILE = 2000


def write_archives(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z", least: int = REVISIT_BYTES) -> None:
    """Write page_id, url and html as WARC files in the new folder `path`.

    Of pages with equal payloads of at least `least` bytes, that with the greatest page_id is a response record and the
    others are revisit records without a payload, which refer to it. A null html is an empty payload, a null url leaves
    out the target, and a page without page_id is always a response that no other refers to.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    digests = pages.select("page_id", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("bytes"))
    digests = digests.where(f"bytes >= {least} and page_id is not null")
    kept = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("_low")).where("_low < refers_to")
    revisits = digests.join(kept, "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct()

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n"))

    joined = pages.select("page_id", "url", payload.alias("html")).join(bounded_broadcast(revisits), "page_id", "left")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.octet_length("html").cast("string")), F.lit("\r\n"))
    block = F.octet_length(http) + F.when(revisit, 0).otherwise(F.octet_length("html"))
    record = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.uuid()), F.lit(">"))),
        line("WARC-Date", captured),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]+", "%20")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1(F.col("html").cast("binary")))),
        F.when(revisit, F.concat(line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))))).otherwise(""),
        line("Content-Type", "application/http; msgtype=response"),
        line("Content-Length", block.cast("string")),
        F.lit("\r\n"), http, F.when(revisit, "").otherwise(F.col("html")), F.lit("\r\n\r"),  # the writer adds the last \n
    )
    joined.select(record.alias("value")).write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The texts after each magic line, in file order: file, block, place, value. The first of a file is what stands before
    its first magic line.

    How Spark cuts files into blocks depends on the cores at hand, so the pieces are written once with their keys, and all
    later steps read them from there.
    """
    rows = spark.read.option("lineSep", MAGIC).text(path)
    keys = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place")
    written = run_dir(spark, "pieces")
    rows.select(*keys, "value").write.option("compression", "zstd").parquet(written)
    return spark.read.parquet(written)


def _header(head: Column, name: str) -> Column:
    return F.nullif(F.regexp_extract(head, f"(?imd)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in `path`: page_id, url, record_type, payload_bytes and payload_digest (SHA-1, of the
    full payload also for revisits), refers_to, and payload (null for revisits)."""
    shared_dir(spark)
    pieces = _pieces(spark, path)
    head = F.substring_index("value", BLANK, 1)
    length = _header(head, "Content-Length").cast("long")
    size = F.octet_length("value").cast("long") + len(MAGIC)
    narrow = pieces.select("file", "block", "place", size.alias("size"), (F.octet_length(head) + 4 + length).alias("span")).checkpoint()
    # Where a piece starts: the sizes of the file's earlier blocks, and of the block's earlier pieces.
    blocks = narrow.groupBy("file", "block").agg(F.sum("size").alias("total"))
    blocks = blocks.select("file", "block", (F.sum("total").over(Window.partitionBy("file").orderBy("block")) - F.col("total")).alias("before"))
    within = F.sum("size").over(Window.partitionBy("file", "block").orderBy("place")) - F.col("size")
    placed = narrow.withColumn("within", within).join(blocks, ["file", "block"])
    start = F.col("before") + F.col("within") - len(MAGIC)
    placed = placed.select("file", "block", "place", "size", "span", start.alias("at"), (start + len(MAGIC) + F.col("span") + 4).alias("next"))

    # Most records are followed by the next piece. Such runs are passed in one step, to where their last record points.
    in_file = Window.partitionBy("file").orderBy("at")
    ends = F.coalesce(F.col("next") != F.lead("at").over(in_file), F.lit(True))
    placed = placed.withColumn("ends", ends.cast("int"))
    placed = placed.withColumn("run", F.sum("ends").over(in_file) - F.col("ends")).checkpoint()
    exits = placed.where("ends = 1").select("file", "run", F.col("next").alias("exit"))
    entries = exits.select("file", F.col("exit").alias("at")).union(placed.where("at = 0").select("file", "at")).distinct()
    entries = entries.join(placed.select("file", "at", "run"), ["file", "at"])
    steps = entries.join(exits, ["file", "run"]).select("file", "at", F.col("exit").alias("next")).checkpoint()
    reached = placed.where("at = 0").select("file", "at")
    number, before = reached.count(), -1
    while number != before:
        further = reached.join(steps, ["file", "at"]).select("file", F.col("next").alias("at"))
        reached = reached.union(further.join(entries.select("file", "at"), ["file", "at"], "left_semi")).distinct().checkpoint()
        ahead = steps.select("file", F.col("at").alias("next"), F.col("next").alias("_next"))
        steps = steps.join(ahead, ["file", "next"]).select("file", "at", F.col("_next").alias("next")).checkpoint()
        before, number = number, reached.count()

    entered = reached.join(entries, ["file", "at"]).groupBy("file", "run").agg(F.min("at").alias("entry"))
    known = placed.join(entered, ["file", "run"], "left").withColumn("record", F.coalesce(F.col("at") >= F.col("entry"), F.lit(False)))
    # Few pieces are not one whole record: a file's start, records cut by blocks or by magic lines in them, and these lines.
    whole = F.coalesce(F.col("size") == F.col("span") + len(BLANK) + len(MAGIC), F.lit(False))
    others = known.where(~(F.col("record") & whole)).select("file", "block", "place", "at", "next", "record").checkpoint()
    cut = others.where("record").select("file", F.col("at").alias("start"), "next")
    parts = cut.join(placed.select("file", "block", "place", "at"), "file").where("start <= at and at < next")
    joined = pieces.join(bounded_broadcast(parts.drop("next")), ["file", "block", "place"]).groupBy("file", "start").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts"))
    joined = joined.select(F.array_join("parts.value", MAGIC).alias("value"))
    values = pieces.join(bounded_broadcast(others.select("file", "block", "place")), ["file", "block", "place"], "left_anti").select("value").union(joined)

    body = F.octet_length(F.substring_index("value", BLANK, 2)) + 4
    http = F.substring_index(F.substring_index("value", BLANK, 2), BLANK, -1)
    block = _header(head, "Content-Length").cast("int") - F.octet_length(http) - 4
    page = lambda name: F.regexp_extract(_header(F.col("head"), name), r"^<urn:page:(-?\d+)>", 1).try_cast("long")
    found = values.select(head.alias("head"), http.alias("http"), F.substring(F.col("value").cast("binary"), body + 1, block).alias("payload"))
    revisit = _header(F.col("head"), "WARC-Type") == "revisit"
    return found.select(
        page("WARC-Record-ID").alias("page_id"),
        _header(F.col("head"), "WARC-Target-URI").alias("url"),
        _header(F.col("head"), "WARC-Type").alias("record_type"),
        _header(F.col("http"), "Content-Length").cast("long").alias("payload_bytes"),
        F.when(revisit, F.regexp_replace(_header(F.col("head"), "WARC-Payload-Digest"), "^sha1:", "")).otherwise(F.sha1("payload")).alias("payload_digest"),
        F.when(revisit, page("WARC-Refers-To")).alias("refers_to"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
