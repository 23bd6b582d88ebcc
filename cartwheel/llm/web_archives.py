"""Web archives (WARC files): writing pages as records, and reading them back in order.

Each record is a gzip member of its own, so a reader can start at any record.
Pages with equal content are stored once; further ones are short revisit
records that refer to the first.

The reader goes through an archive from start to end.  It unpacks one member at
a time in small steps, finds where a record's block ends from its declared
length, and checks the digests on the way.
"""

import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.batches import small_batches
from cartwheel.sinks import materialize, new_table_path

#: Content below this many bytes is always stored, as a revisit record would hardly be shorter.
MIN_REVISIT_BYTES = 100

#: A file is closed once it holds this many bytes.
ARCHIVE_BYTES = 64 << 20

#: Bytes that are read or unpacked at a time.
STEP = 1 << 16

#: Content is frequent if it makes up one part in so many of all repeats; there can be no more frequent ones than that.
FREQUENT = 1_000

END = b"\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Web addresses keep all printable characters; line ends and other control characters are written as percent codes.
PRINTABLE = "".join(map(chr, range(33, 127)))

RECORDS_DDL = "file string, intact boolean, record_type string, page_id long, url string, refers_to long, payload_bytes long, payload_digest string, payload binary"


class Record(NamedTuple):
    """A record's header fields, its content without HTTP headers, the declared length of that content, and whether all checks passed."""

    fields: dict[str, str]
    payload: bytes
    payload_bytes: int
    intact: bool


def _member(page) -> bytes:
    """One page as a packed record."""
    payload = page.payload
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    revisit = not pd.isna(page.refers_to)
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if pd.isna(page.page_id) else int(page.page_id)}>",
        "WARC-Date": page.date,
        "WARC-Target-URI": None if page.url is None else quote(page.url, safe=PRINTABLE),
        "WARC-Payload-Digest": f"sha256:{page.digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Refers-To": f"<urn:page:{int(page.refers_to)}>" if revisit else None,
        "WARC-Profile": IDENTICAL if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None) + "\r\n"
    pack = zlib.compressobj(wbits=31)
    return pack.compress(head.encode() + block + END) + pack.flush()


def _archives(batches: Iterator[pd.DataFrame], date: str) -> Iterator[pd.DataFrame]:
    members, size = [], 0
    for batch in batches:
        for page in batch.assign(date=date).itertuples(index=False):
            members.append(_member(page))
            size += len(members[-1])
            if size >= ARCHIVE_BYTES:
                yield pd.DataFrame({"archive": [b"".join(members)]})
                members, size = [], 0
    if members:
        yield pd.DataFrame({"archive": [b"".join(members)]})


def _with_first_copy(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: the smallest page id with the same content, or null for that page itself and for short content.

    Frequent content is looked up in a small table that every task holds, so its
    many pages need not meet in one task.
    """
    long_enough = F.octet_length("payload") >= MIN_REVISIT_BYTES
    copies = pages.where(long_enough).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    repeated = materialize(copies.where("copies > 1"), "repeated_pages")
    share = F.col("copies") * FREQUENT >= F.lit(repeated.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0])
    frequent = repeated.where(share).select("digest", F.col("first").alias("frequent_first"))
    others = repeated.where(~share).select(F.col("digest").alias("key"), F.col("first").alias("other_first"))
    # Pages that need no further look-up get a key of their own, which spreads them.
    key = F.when(long_enough & F.col("frequent_first").isNull(), F.col("digest")).otherwise(F.concat(F.lit("page "), F.coalesce(F.col("page_id"), F.lit(0)).cast("string")))
    found = pages.join(F.broadcast(frequent), "digest", "left").withColumn("key", key).join(others, "key", "left")
    first = F.coalesce("frequent_first", "other_first")
    return found.withColumn("refers_to", F.when(~first.eqNullSafe(F.col("page_id")), first))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date: datetime | None = None) -> None:
    """Write every page as a record of compressed WARC files in a new ``folder``.

    A page without content gives an empty record.  Repeated rows are records of
    their own.  ``date`` is the time of capture; it is now by default.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    with small_batches(pages.sparkSession):
        archives = _with_first_copy(rows).select("page_id", "url", "payload", "digest", "refers_to").mapInPandas(lambda batches: _archives(batches, stamp), "archive binary")
        # The text writer puts a string's bytes into the file as they are.  The line end it adds is a zero byte, which gzip allows as padding.
        archives.select(F.col("archive").cast("string")).write.option("maxRecordsPerFile", 1).option("lineSep", "\0").text(folder)


class _Members:
    """The unpacked bytes of an archive, one gzip member after the other."""

    def __init__(self, archive: BinaryIO):
        self._archive, self._packed = archive, b""

    def next(self) -> bool:
        """Go on to the next member; false at the end, where zero bytes may follow."""
        self._packed = self._packed.lstrip(b"\0")
        while not self._packed:
            step = self._archive.read(STEP)
            if not step:
                return False
            self._packed = step.lstrip(b"\0")
        self._unpack = zlib.decompressobj(wbits=31)
        return True

    def read(self) -> bytes:
        """Some more bytes of this member; empty at its end."""
        while not self._unpack.eof:
            step = self._packed or self._archive.read(STEP)
            found = self._unpack.decompress(step, STEP)
            self._packed = self._unpack.unused_data if self._unpack.eof else self._unpack.unconsumed_tail
            if found:
                return found
            if not step and not self._unpack.eof:
                raise ValueError("the archive ends inside a record")
        return b""


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines[1:]) if colon}


def _until(members: _Members, mark: bytes) -> tuple[bytes, bytes]:
    """What comes before and after the first ``mark``."""
    found = bytearray()
    while (at := found.find(mark)) < 0:
        step = members.read()
        if not step:
            raise ValueError("a record has no end of header")
        found += step
    return bytes(found[:at]), bytes(found[at + len(mark) :])


def _fits(digest: str | None, content: bytes) -> bool:
    """Whether a digest is that of the content; other kinds than SHA-256 are not checked."""
    return not (digest or "").startswith("sha256:") or digest == f"sha256:{hashlib.sha256(content).hexdigest()}"


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Every record of a compressed archive, in order; one record is held at a time.

    A record is not intact if a digest differs or its length is wrong.  Raises
    ``ValueError`` or ``zlib.error`` where the archive can't be read any further.
    """
    members = _Members(archive)
    while members.next():
        head, rest = _until(members, END)
        fields = _fields(head)
        length = int(fields.get("content-length", -1))
        rest = bytearray(rest)
        while step := members.read():
            rest += step
        body, tail = bytes(rest[:length]), rest[length:]
        http, payload = b"", body
        if fields.get("content-type", "").startswith("application/http"):
            http, _, payload = body.partition(END)
        declared = int(_fields(http).get("content-length", len(payload)))
        whole = head.startswith(b"WARC/") and length >= 0 and tail == END and _fits(fields.get("warc-block-digest"), body)
        if fields.get("warc-type") != "revisit":
            whole &= declared == len(payload) and _fits(fields.get("warc-payload-digest"), payload)
        yield Record(fields, payload, declared, whole)


def _page_number(uri: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
    return int(found[1]) if found else None


def _records(batches: Iterator[pd.DataFrame], with_payload: bool) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for file, content in zip(batch["path"], batch["content"]):
            rows, held = [], 0
            try:
                for record in read_records(io.BytesIO(content)):
                    fields = record.fields
                    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
                    kept = record.payload if with_payload else None
                    rows.append((file, record.intact, fields.get("warc-type"), _page_number(fields.get("warc-record-id")), fields.get("warc-target-uri"), _page_number(fields.get("warc-refers-to")), record.payload_bytes, digest, kept))
                    held += len(kept or b"") + 256
                    if held >= 128 * STEP:
                        yield _frame(rows)
                        rows, held = [], 0
            except (ValueError, zlib.error):
                rows.append((file, False, *[None] * 7))
            yield _frame(rows)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[part.split()[0] for part in RECORDS_DDL.split(", ")])
    whole = ["page_id", "refers_to", "payload_bytes"]
    return frame.astype(dict.fromkeys(whole, "Int64"))


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the compressed WARC files in ``folder``, with its content if wanted.

    ``intact`` is false for a record whose length or digests don't fit.  Where a
    file can't be read any further, a last row holds only its name and ``intact``
    false.  ``payload_bytes`` and ``payload_digest`` describe the whole content,
    also for a revisit record, which doesn't hold it.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    with small_batches(spark):
        return materialize(files.mapInPandas(lambda batches: _records(batches, with_payload), RECORDS_DDL), "archive_records")


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write all pages as archives in the session's shared folder and return their records, read back, without content."""
    folder = new_table_path(pages.sparkSession, "web_archives")
    write_archives(pages, folder)
    return read_archives(pages.sparkSession, folder, with_payload=False).select("page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")
