"""Web archives (WARC): writing pages, and reading archives in parallel from any offset.

An archive has no index, and the bytes that begin a record can also occur inside a
payload, for instance when a page quotes an archive.  Reading therefore verifies the chain
of records:

1. Files are cut into parts.  For each place in a part that looks like the beginning of a
   record, a task notes where that record would end, which is where its successor would
   begin, and where the chain from there leaves the part.
2. Pointer jumping from the start of each file over these exits finds the one place where
   the true chain enters each part; every round doubles the length of the jumps.
3. The chain is followed inside each part from its entry.  All other places are dropped.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.storage import file_system, materialise, new_file
from fleetlake.session import fresh_workspace

BEGINNING = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")
UNSAFE = re.compile(r"[^\x21-\x7e\x80-\U0010ffff]")
#: At least this much is read beyond a part, where its last record ends.
STEP = 1 << 18
RECORD_SCHEMA = ("record_type string, record_id string, url string, refers_to string, payload_digest string, "
                 "payload_bytes long, payload binary")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One response, or one revisit (headers without the payload) if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest(payload)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url:
        lines.append("WARC-Target-URI: " + UNSAFE.sub(lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url))
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str | None = None, revisit_from: int = 0, compress: bool = True,
                   date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) and return the files (file, size).

    The payload is the html in UTF-8, empty if null.  Of the rows with equal payloads of at
    least ``revisit_from`` bytes, the one with the largest page_id is the response and the
    others are revisits of it; rows that share the largest id, or have none, are
    responses.  With ``compress`` every record is a gzip member of its own.
    """
    folder = folder or fresh_workspace(pages.sparkSession, "archives")
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         payload.alias("payload")).withColumn("same", F.sha1("payload"))
    firsts = (pages.filter(F.length("payload") >= revisit_from).groupBy("same")
              .agg(F.max("page_id").alias("first"), F.count("*").alias("rows")).filter("rows > 1").drop("rows"))

    def write(batches):
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        with new_file(folder, ".warc.gz" if compress else ".warc") as (name, stream):
            size = 0
            for batch in (b for many in ([first], batches) for b in many):
                for page_id, url, body, other in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "payload", "first"))):
                    refers_to = f"urn:page:{other}" if other is not None and page_id not in (None, other) else None
                    data = record(f"urn:page:{'' if page_id is None else page_id}", url, body, refers_to, date)
                    if compress:
                        packer = zlib.compressobj(1, wbits=31)
                        data = packer.compress(data) + packer.flush()
                    stream.write(data)
                    size += len(data)
        yield pa.record_batch({"file": [f"{folder}/{name}"], "size": [size]})

    return materialise(pages.join(firsts, "same", "left").select("page_id", "url", "payload", "first")
                       .mapInArrow(write, "file string, size long"), "archive-list")


class _Part:
    """Bytes of a file from ``start`` on, read further when a record needs it."""

    def __init__(self, source, start: int, end: int, size: int):
        self.source, self.start, self.size = source, start, size
        source.seek(start)
        self.data = source.read(min(end + STEP, size) - start)

    def more(self) -> bool:
        """Read on, twice as far each time; False at the end of the file."""
        at = self.start + len(self.data)
        if at >= self.size:
            return False
        self.source.seek(at)
        self.data += self.source.read(max(len(self.data), STEP))
        return True

    def record_at(self, at: int) -> tuple[int, bytes] | None:
        """Where the record that begins at ``at`` ends, and its bytes; None if there is no whole record."""
        if self.data[at:at + 1] != b"\x1f":
            return self._plain(at)
        unpacker, out, fed = zlib.decompressobj(wbits=31), [], at
        while not unpacker.eof:
            if fed == len(self.data) and not self.more():
                return None
            piece = self.data[fed:fed + STEP]
            fed += len(piece)
            try:
                out.append(unpacker.decompress(piece))
            except zlib.error:
                return None
            if out[0] and not out[0].startswith(b"WARC/1."):
                return None
        return fed - len(unpacker.unused_data), b"".join(out)

    def _plain(self, at: int) -> tuple[int, bytes] | None:
        while (head := self.data.find(b"\r\n\r\n", at)) < 0:
            if not self.more():
                return None
        length = LENGTH.search(self.data, at, head + 2)
        if not length:
            return None
        end = head + 8 + int(length[1])
        if self.start + end > self.size:
            return None
        while len(self.data) < end:
            self.more()
        return (end, self.data[at:end]) if self.data[end - 4:end] == b"\r\n\r\n" else None


def parse(data: bytes) -> dict | None:
    """The fields of one record; a revisit has the digest and size of the payload it stands for."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    if not fields.get("content-length", "").isdigit():
        return None
    http, _, payload = block[:int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields.get("warc-type") == "revisit"
    length = LENGTH.search(http)
    return {"record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id", "").strip("<>"),
            "url": fields.get("warc-target-uri"), "refers_to": fields["warc-refers-to"].strip("<>") if revisit and
            "warc-refers-to" in fields else None,
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else digest(payload),
            "payload_bytes": int(length[1]) if revisit and length else len(payload), "payload": None if revisit else payload}


def read_archives(files: DataFrame, payloads: bool = True, part_bytes: int = 32 << 20) -> DataFrame:
    """Every record of the archives in ``files`` (file, size), each as a row of ``RECORD_SCHEMA``.

    Digest and size are those of the payload as read; ``payloads=False`` leaves the payload
    itself out.  A file that breaks off yields the records before the break.
    """
    fields = pa.schema([("file", pa.string()), ("part", pa.int64()), ("start", pa.int64()), ("next", pa.int64()),
                        ("leaves", pa.int64()), ("record", pa.struct([
                            *((n, pa.string()) for n in ("record_type", "record_id", "url", "refers_to", "payload_digest")),
                            ("payload_bytes", pa.int64()), ("payload", pa.binary())]))])

    def scan(batches):
        for batch in batches:
            for path, size, number in zip(*(batch[c].to_pylist() for c in ("file", "size", "part"))):
                system, name = file_system(path)
                start, end, rows = number * part_bytes, min((number + 1) * part_bytes, size), []
                with system.open_input_file(name) as source:
                    part = _Part(source, start, end, size)
                    # A beginning may straddle the end of the part.
                    for match in BEGINNING.finditer(part.data[:end - start + 16]):
                        at = match.start()
                        found = part.record_at(at) if at < end - start else None
                        parsed = parse(found[1]) if found else None
                        if parsed:
                            if not payloads:
                                parsed["payload"] = None
                            rows.append({"file": path, "part": number, "start": start + at, "next": start + found[0],
                                         "record": parsed})
                leaves = {}
                for row in reversed(rows):
                    leaves[row["start"]] = row["leaves"] = leaves.get(row["next"], row["next"])
                yield pa.RecordBatch.from_pylist(rows, schema=fields)

    parts = files.select("file", "size", F.explode(F.expr(f"sequence(0L, (size - 1) div {part_bytes})")).alias("part"))
    parts = parts.filter("size > 0")
    # A row stands for many bytes, so each part is a task of its own instead of being merged by size.
    parts = parts.repartition(max(parts.count(), 1), "file", "part")
    places = materialise(parts.mapInArrow(scan, "file string, part long, start long, next long, leaves long, "
                                                f"record struct<{RECORD_SCHEMA.replace(' ', ':').replace(',:', ',')}>"), "places")

    jumps = places.select("file", F.col("start").alias("at"), F.col("leaves").alias("to"))
    entries = files.select("file", F.lit(0).cast("long").alias("at"))
    while not jumps.isEmpty():
        ahead = entries.join(jumps, ["file", "at"]).select("file", F.col("to").alias("at"))
        entries = materialise(entries.unionByName(ahead), "entries")
        onward = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("beyond"))
        jumps = materialise(jumps.join(onward, ["file", "to"]).select("file", "at", F.col("beyond").alias("to")), "jumps")

    def follow(places: pa.Table, entries: pa.Table) -> pa.Table:
        after, kept = dict(zip(places["start"].to_pylist(), places["next"].to_pylist())), set()
        for at in entries["at"].to_pylist():
            while at in after:
                kept.add(at)
                at = after[at]
        return places.filter(pa.array([s in kept for s in places["start"].to_pylist()], pa.bool_())).select(["file", "start"])

    entries = entries.withColumn("part", F.expr(f"at div {part_bytes}"))
    true = (places.select("file", "part", "start", "next").groupBy("file", "part")
            .cogroup(entries.groupBy("file", "part")).applyInArrow(follow, "file string, start long"))
    return places.join(true, ["file", "start"], "left_semi").select("record.*")
