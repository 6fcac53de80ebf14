"""Archive queries against a plain-Python reading of the landing table."""

import datetime as dt
import io
import re
import zipfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from lablake.plans import ingest, landing
from tests.helpers import rows_of

MONTHS = ("janeiro", "fevereiro", "marco", "abril", "maio", "junho", "julho", "agosto", "setembro",
          "outubro", "novembro", "dezembro")
ROOT = "file:/lake"


def _objects(folder):
    t = pq.read_table(f"{folder}/deliveries.parquet").to_pylist()
    return [(r["path"], r["modification_time"], r["content"]) for r in t]


def _admitted(path):
    rel = path[len(ROOT):] if path.startswith(ROOT) else path
    low = rel.lower()
    return low.startswith("/input/") and ".zip" in low and any(m in low for m in MONTHS)


def _members(content):
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            return [i.filename for i in z.infolist()]
    except Exception:
        return None


def _role(base):
    for role, marker in (("dictionary", "Dicionario"), ("patients", "Pacientes"), ("exams", "Exames")):
        if marker in base:
            return role
    return None


def _names(base):
    if "_" not in base:
        return None, None, None
    after = base.split("_", 1)[1]
    obj = re.split(r"[_.]", after, maxsplit=1)[0].lower()
    if obj not in ("pacientes", "exames"):
        return None, None, obj
    return base.split("_", 1)[0], after.split(".", 1)[0], obj


def _chosen(members):
    last = {}
    for i, m in enumerate(members):
        r = _role(m.rsplit("/", 1)[-1])
        if r in ("patients", "exams"):
            last[r] = i
    return last


def _lines(data):
    out = data.split(b"\n")
    if out and out[-1] == b"":
        out = out[:-1]
    return [line[:-1] if line.endswith(b"\r") else line for line in out]


def _valid_date(t):
    if not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", t):
        return False
    d, m, y = map(int, t.split("/"))
    try:
        dt.date(y, m, d)
        return True
    except ValueError:
        return False


def _malformed(text, obj):
    fields = text.split("|")
    if "�" in text:
        return "bad_encoding"
    if len(fields) < (7 if obj == "pacientes" else 8):
        return "short"
    if obj == "exames" and fields[1] != "" and not _valid_date(fields[1]):
        return "bad_date"
    return None


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_manifest_and_lines(spark, folder):
    manifest, lines = Counter(), Counter()
    for path, _, content in _objects(folder):
        members = _members(content)
        if members is None:
            continue
        chosen = _chosen(members)
        for i, m in enumerate(members):
            base = m.rsplit("/", 1)[-1]
            manifest[(path, m, i, base, _role(base), i in chosen.values())] += 1
        if _admitted(path):
            with zipfile.ZipFile(io.BytesIO(content)) as z:
                for i in chosen.values():
                    for n, line in enumerate(_lines(z.read(members[i]))):
                        lines[(path, members[i], n, line)] += 1
    assert rows_of(landing.zip_manifest(spark, folder)) == manifest
    assert rows_of(landing.zip_expand_lines(spark, folder)) == lines


def test_completeness_and_ledger(spark, folder):
    status, facts = {}, {}
    for path, mtime, content in _objects(folder):
        if not _admitted(path):
            status[path] = ("not_admitted", None)
            continue
        members = _members(content)
        chosen = _chosen(members) if members else {}
        p = members[chosen["patients"]] if "patients" in chosen else None
        e = members[chosen["exams"]] if "exams" in chosen else None
        ent = _names(p.rsplit("/", 1)[-1])[0] if p else None
        reason = ("not_zip" if members is None else "no_patients" if p is None else "no_exams" if e is None
                  else "no_entity" if ent is None else None)
        facts[path] = (members is not None, p is not None, e is not None, ent is not None, reason is None, reason)
        if reason:
            status[path] = ("refused", None)
            continue
        counts = [0, 0, 0]
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            for member, obj, slot in ((p, "pacientes", 0), (e, "exames", 1)):
                for line in _lines(z.read(member))[1:]:
                    bad = _malformed(line.decode("utf-8", errors="replace"), obj)
                    counts[2 if bad else slot] += 1
        dp, de = _names(p.rsplit("/", 1)[-1])[1], _names(e.rsplit("/", 1)[-1])[1]
        status[path] = ("candidate", (ent, dp, de, *counts, mtime, dp.rsplit("_", 1)[-1]))
    best = {}
    for path, (s, info) in status.items():
        if s == "candidate":
            key = (info[0], info[-1])
            if key not in best or (info[6], path) > best[key]:
                best[key] = (info[6], path)
    want = Counter()
    for path, (s, info) in status.items():
        if s == "candidate":
            s = "ingested" if best[(info[0], info[-1])][1] == path else "superseded"
            want[(path, s, *info[:6])] += 1
        else:
            want[(path, s, None, None, None, None, None, None)] += 1
    got = rows_of(ingest.ingest_deliveries(spark, folder))
    assert got == want
    assert rows_of(landing.delivery_completeness(spark, folder)) == Counter(
        {(path, *f): 1 for path, f in facts.items()})


def test_member_name_fields(spark, folder):
    names = set()
    for _, _, content in _objects(folder):
        for m in _members(content) or []:
            base = m.rsplit("/", 1)[-1]
            if _role(base) != "dictionary":
                names.add(base)
    for r in pq.read_table(f"{folder}/member_lines.parquet", columns=["path"]).to_pylist():
        names.add(r["path"].rsplit("/", 1)[-1])
    want = Counter({(n, *_names(n)): 1 for n in names})
    assert rows_of(landing.member_name_fields(spark, folder)) == want
