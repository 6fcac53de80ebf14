"""ZIP archives opened on the executors.

Archives do not split: one archive is read by one task.  Its bytes never
leave that task; members are streamed line by line and emitted in bounded
Arrow batches, so memory stays near one archive plus one batch of lines.
"""

from __future__ import annotations

import io
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The functions below run in Python workers on the executors.  Pickling this
# module by value ships them with each job, so executors need no install of
# this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Member roles, tested in this order on the member's base name (case-sensitive).
ROLE_MARKERS = (("dictionary", "Dicionario"), ("patients", "Pacientes"), ("exams", "Exames"))
DATA_ROLES = ("patients", "exams")
LINES_PER_BATCH = 8192

MEMBER_STRUCT = "struct<member:string,member_index:int,base_name:string,role:string,chosen:boolean>"


def member_role(base_name: str) -> str | None:
    """dictionary, patients or exams by marker in the base name (first match), else None."""
    for role, marker in ROLE_MARKERS:
        if marker in base_name:
            return role
    return None


def list_members(data: bytes | None) -> list[tuple[str, int, str, str | None, bool]] | None:
    """(member, index, base_name, role, chosen) per member; None when not a readable ZIP.

    The chosen member of a data role is the one with the highest index.
    """
    if not data:
        return None
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as z:
            names = [info.filename for info in z.infolist()]
    except (zipfile.BadZipFile, zipfile.LargeZipFile, OSError, ValueError, EOFError):
        return None
    rows = []
    last = {}
    for i, name in enumerate(names):
        base = name.rsplit("/", 1)[-1]
        role = member_role(base)
        if role in DATA_ROLES:
            last[role] = i
        rows.append([name, i, base, role, False])
    for i in last.values():
        rows[i][4] = True
    return [tuple(r) for r in rows]


_MEMBER_ARROW = pa.struct([("member", pa.string()), ("member_index", pa.int32()), ("base_name", pa.string()),
                           ("role", pa.string()), ("chosen", pa.bool_())])

# One schema for both kinds of record: an `archive` record per object
# (readable and its members) and a `line` record per line of a chosen member.
RECORD_SCHEMA = (f"kind string, path string, readable boolean, members array<{MEMBER_STRUCT}>, "
                 "member string, role string, line_no bigint, line binary")
_RECORD_ARROW = pa.schema([
    ("kind", pa.string()), ("path", pa.string()), ("readable", pa.bool_()), ("members", pa.list_(_MEMBER_ARROW)),
    ("member", pa.string()), ("role", pa.string()), ("line_no", pa.int64()), ("line", pa.binary()),
])


class _RecordBuffer:
    """Column buffers flushed as bounded Arrow batches."""

    def __init__(self):
        self.cols = {f.name: [] for f in _RECORD_ARROW}

    def add(self, kind, path, readable=None, members=None, member=None, role=None, line_no=None, line=None):
        for name, value in (("kind", kind), ("path", path), ("readable", readable), ("members", members),
                            ("member", member), ("role", role), ("line_no", line_no), ("line", line)):
            self.cols[name].append(value)

    def __len__(self):
        return len(self.cols["kind"])

    def flush(self) -> pa.RecordBatch:
        out = pa.RecordBatch.from_pydict(self.cols, schema=_RECORD_ARROW)
        for v in self.cols.values():
            v.clear()
        return out


def _chosen_readable(data: bytes, members: list[tuple]) -> bool:
    """Whether the members to load decompress to the end and match their checksums."""
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as z:
            for name, *_, chosen in members:
                if chosen:
                    with z.open(name) as fh:
                        while fh.read(1 << 20):
                            pass
    except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError):
        return False
    return True


def _records(batches: Iterator[pa.RecordBatch], with_lines: bool) -> Iterator[pa.RecordBatch]:
    buf = _RecordBuffer()
    for batch in batches:
        paths = batch.column("path")
        contents = batch.column("content")
        for i in range(batch.num_rows):
            path = paths[i].as_py()
            data = contents[i].as_py()
            members = list_members(data)
            if with_lines and members and not _chosen_readable(data, members):
                members = None
            buf.add("archive", path, readable=members is not None, members=[
                {"member": m, "member_index": idx, "base_name": b, "role": r, "chosen": c}
                for m, idx, b, r, c in (members or [])])
            if with_lines and members:
                with zipfile.ZipFile(io.BytesIO(data)) as z:
                    for name, _, _, role, chosen in members:
                        if not chosen:
                            continue
                        with z.open(name) as fh:
                            for n, line in enumerate(split_lines(fh)):
                                buf.add("line", path, member=name, role=role, line_no=n, line=line)
                                if len(buf) >= LINES_PER_BATCH:
                                    yield buf.flush()
            del data
            if len(buf) >= LINES_PER_BATCH:
                yield buf.flush()
    if len(buf):
        yield buf.flush()


def _archive_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _records(batches, with_lines=True)


def _archive_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _records(batches, with_lines=False)


def archive_records(landing: DataFrame) -> DataFrame:
    """One pass over archive bytes: an `archive` record per object and a `line` record per chosen-member line.

    line_no is 0-based within the member (the header is line 0); line bytes
    are kept undecoded so invalid UTF-8 survives.  Archives are dealt over the
    whole cluster first: a table of them may lie in a single block of one file,
    and expanding takes far longer than moving the packed bytes.
    """
    tasks = 3 * landing.sparkSession.sparkContext.defaultParallelism
    return landing.select("path", "content").repartition(tasks, "path").mapInArrow(_archive_records, RECORD_SCHEMA)


def summaries_of(records: DataFrame) -> DataFrame:
    """(path, readable, members) from archive records."""
    return records.where(F.col("kind") == "archive").select("path", "readable", "members")


def lines_of(records: DataFrame) -> DataFrame:
    """(path, member, role, line_no, line) from archive records."""
    return records.where(F.col("kind") == "line").select("path", "member", "role", "line_no", "line")


def inspect_archives(landing: DataFrame) -> DataFrame:
    """One row per landing object: readable, and its members with role and choice (no lines read)."""
    return summaries_of(landing.select("path", "content").mapInArrow(_archive_summaries, RECORD_SCHEMA))


def manifest(landing: DataFrame) -> DataFrame:
    """One row per member of every readable archive."""
    inspected = inspect_archives(landing)
    return inspected.select("path", F.explode("members").alias("m")).select("path", "m.*")


def split_lines(stream) -> Iterator[bytes]:
    """Lines of a binary stream: split at LF, drop one CR before it, no empty last line."""
    for raw in stream:
        if raw.endswith(b"\n"):
            raw = raw[:-1]
            if raw.endswith(b"\r"):
                raw = raw[:-1]
        yield raw


def expand_chosen_lines(landing: DataFrame) -> DataFrame:
    """Numbered byte lines of the chosen patients and exams members of each archive."""
    return lines_of(archive_records(landing))
