"""Write pages as WARC archives and read archives back by verified record chains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bloomscan.llm.common import cut_lineage, new_folder, read_table, text_or_empty

MAGIC = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
#: Equal payloads of at least this many bytes are stored once.
REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) below ``folder``.

    Of equal payloads of ``REVISIT_BYTES`` or more, the row with the largest
    ``page_id`` is written as a response with its payload; the others become
    revisit records that name it and carry the payload's digest and length.
    Null html is an empty payload.  Rows that repeat the largest id with the
    same payload are all responses.
    """
    spark = pages.sparkSession
    payload = text_or_empty("html")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    digests = rows.select("page_id", F.octet_length("payload").alias("bytes"), F.sha1(F.col("payload").cast("binary")).alias("digest"))
    repeated = (
        digests.where(F.col("bytes") >= REVISIT_BYTES)
        .groupBy(F.unhex("digest").alias("key")).agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("key", "refers_to")
    )
    # Stored first: its size is then known, and the payloads are shuffled only
    # if the repeated digests are too many to broadcast.
    path = new_folder(spark, "repeated-payloads")
    repeated.write.parquet(path)
    repeated = spark.read.parquet(path)
    digest = F.sha1(F.col("payload").cast("binary"))
    rows = (
        rows.withColumn("digest", digest).withColumn("bytes", F.octet_length("payload"))
        .withColumn("key", F.when(F.col("bytes") >= REVISIT_BYTES, F.unhex("digest")))
        .join(repeated, "key", "left")
    )
    revisit = F.coalesce(F.col("refers_to") != F.col("page_id"), F.col("refers_to").isNotNull())
    block = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    record = F.concat(
        F.lit(MAGIC),
        _header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _header("WARC-Record-ID", _record_id(F.col("page_id"))),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Payload-Length", F.col("bytes")),
        _header("WARC-Refers-To", F.when(revisit, _record_id(F.col("refers_to")))),
        _header("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        _header("Content-Length", F.octet_length(block)),
        F.lit("\r\n"),
        block,
    )
    rows.select(record.alias("value")).write.option("lineSep", RECORD_END).text(folder)


def _field(header: str, name: str) -> Column:
    found = F.regexp_extract(header, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The archives cut at every occurrence of the magic line, by file split.

    ``piece`` orders the pieces of one split; the text before a file's first
    magic line is a piece as well.
    """
    return spark.read.option("lineSep", MAGIC).text(folder).select(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("split"),
        F.monotonically_increasing_id().alias("piece"),
        F.col("value").cast("binary").alias("value"),
    )


def _candidates(pieces: DataFrame) -> DataFrame:
    """A row per magic line: where it stands and where its record's successor should."""
    value = F.col("value")
    head = F.substring_index(value.cast("string"), RECORD_END, 1)
    head_bytes = F.octet_length("head") + len(RECORD_END)
    complete = head_bytes <= F.octet_length("value")
    length = F.regexp_extract("head", r"(?im)^Content-Length:[ \t]*(\d{1,18})[ \t]*\r?$", 1).try_cast("long")
    return (
        pieces.withColumn("head", head).withColumn("head_bytes", F.when(complete, head_bytes))
        .withColumn("length", length)
        .select(
            "file", "split", "piece", "head", "head_bytes", "length",
            F.octet_length("value").cast("long").alias("bytes"), F.xxhash64("value").alias("print"),
            # Final for every payload that holds no magic line.
            F.sha1(F.substring(value, F.col("head_bytes") + 1, F.col("length").cast("int"))).alias("digest"),
        )
    )


def _with_offsets(rows: DataFrame) -> DataFrame:
    """Byte offsets from the lengths: those within a split, plus the earlier splits of the file."""
    magic = len(MAGIC)
    step = F.col("bytes") + magic
    within = Window.partitionBy("file", "split").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = rows.groupBy("file", "split").agg(F.sum(step).alias("_all")).select(
        "file", "split", F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_earlier")
    )
    start = F.col("_earlier") + F.coalesce(F.sum(step).over(within), F.lit(0)) - magic
    return rows.join(splits, ["file", "split"]).withColumn("offset", start).drop("_earlier")


def reachable_records(candidates: DataFrame) -> DataFrame:
    """The candidates (``file``, ``offset``, ``successor``) on the chain from each file's start.

    Neighbours that point at each other form runs, which are followed as one
    step; a pointer into a run begins a new one.  Pointer jumping then doubles
    the reach over the runs in every round, so the rounds grow with the
    logarithm of the false candidates, not with the records.
    """
    by_file = Window.partitionBy("file").orderBy("offset")
    rows = candidates.select("file", "offset", "successor").withColumn(
        "adjacent", F.coalesce(F.lag("successor").over(by_file) == F.col("offset"), F.lit(False))
    ).withColumn("next_offset", F.lead("offset").over(by_file))
    landings = rows.where(
        F.col("successor").isNotNull() & ~F.coalesce(F.col("successor") == F.col("next_offset"), F.lit(False))
    ).select("file", F.col("successor").alias("offset"), F.lit(True).alias("landing")).distinct()
    head = ~F.col("adjacent") | F.coalesce("landing", F.lit(False))
    runs = cut_lineage(
        rows.join(landings, ["file", "offset"], "left")
        .withColumn("run", F.max(F.when(head, F.col("offset"))).over(by_file))
        .select("file", "offset", "successor", "run")
    )
    # Each run's last record points at the head of another run, or at nothing.
    nodes = runs.groupBy("file", "run").agg(F.max_by("successor", "offset").alias("to"))
    heads = nodes.select("file", F.col("run").alias("to"))
    jumps = cut_lineage(nodes.join(heads, ["file", "to"]).select("file", "run", "to"))
    reached = nodes.where("run = 0").select("file", "run")
    while not jumps.isEmpty():
        further = reached.join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"))
        reached = cut_lineage(reached.union(further).distinct())
        onward = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("onward"))
        jumps = cut_lineage(jumps.join(onward, ["file", "to"]).select("file", "run", F.col("onward").alias("to")))
    return runs.join(reached, ["file", "run"], "left_semi").select("file", "offset")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record of the uncompressed WARC files below ``folder``.

    Files are read in splits: each magic line is a candidate record, and only
    the candidates on the chain of record lengths from the file's start are
    records, so a magic line inside a payload is payload.  Returns ``record_id``,
    ``record_type``, ``refers_to``, ``payload_bytes`` and ``payload_digest``
    (SHA-1 in hex); for revisit records the last two are those of the payload
    that they refer to.
    """
    pieces = _pieces(spark, folder)
    placed = _with_offsets(_candidates(pieces)).where("offset >= 0").withColumn(
        "successor", F.col("offset") + len(MAGIC) + F.col("head_bytes") + F.col("length") + len(RECORD_END)
    )
    placed = cut_lineage(placed)
    reached = reachable_records(placed).withColumn("is_record", F.lit(True))
    by_file = Window.partitionBy("file").orderBy("offset")
    owned = placed.join(reached, ["file", "offset"], "left").withColumn(
        "record", F.last(F.when(F.col("is_record"), F.col("offset")), ignorenulls=True).over(by_file)
    )
    owned = cut_lineage(owned)
    records = owned.where("is_record")
    parts = _joined_payloads(pieces, owned)
    parsed = records.join(parts, ["file", "offset"], "left").select(
        _field("head", "WARC-Record-ID").alias("record_id"),
        _field("head", "WARC-Type").alias("record_type"),
        _field("head", "WARC-Refers-To").alias("refers_to"),
        F.coalesce("joined_digest", "digest").alias("block_digest"),
        F.regexp_replace(_field("head", "WARC-Payload-Digest"), "^sha1:", "").alias("stated_digest"),
        _field("head", "WARC-Payload-Length").cast("long").alias("stated_length"),
        "length",
    )
    revisit = F.col("record_type") == "revisit"
    return parsed.select(
        "record_id", "record_type", "refers_to",
        F.when(revisit, F.col("stated_length")).otherwise(F.col("length")).alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(F.col("block_digest")).alias("payload_digest"),
    )


def _joined_payloads(pieces: DataFrame, owned: DataFrame) -> DataFrame:
    """Digests of the payloads that hold magic lines, put together from their pieces.

    Files may be split differently when they are read again, so pieces are found by
    their own length and hash, wherever they stand.
    """
    spark = pieces.sparkSession
    broken = owned.where("is_record and head_bytes + length > bytes").select(
        "file", "record", F.col("head_bytes").alias("skip"), F.col("length").alias("take")
    )
    # Stored first: its size is then known, and the texts are shuffled only if
    # the list is too long to broadcast.
    path = new_folder(spark, "broken-payloads")
    owned.select("file", "record", "offset", "bytes", "print").join(broken, ["file", "record"]).write.parquet(path)
    listed, key = spark.read.parquet(path), ["bytes", "print"]
    values = pieces.select(F.octet_length("value").cast("long").alias("bytes"), F.xxhash64("value").alias("print"), "value")
    values = values.join(listed.select(*key).distinct(), key, "left_semi").groupBy(*key).agg(F.first("value").alias("value"))
    joined = listed.join(values, key).groupBy("file", "record", "skip", "take").agg(
        F.array_sort(F.collect_list(F.struct("offset", "value"))).alias("parts")
    )
    magic = F.lit(MAGIC).cast("binary")
    whole = F.aggregate("parts", F.lit("").cast("binary"), lambda done, part: F.concat(done, magic, part["value"]))
    body = F.substring(whole, F.col("skip") + len(MAGIC) + 1, F.col("take").cast("int"))
    return joined.select("file", F.col("record").alias("offset"), F.sha1(body).alias("joined_digest"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and describe each page's record."""
    folder = new_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)

    def page(ref: str) -> Column:
        return F.regexp_extract(ref, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"),
    )
