"""Objects written again, loads started by arrivals, daily backfills and erased patients."""

import datetime as dt
from collections import Counter

import pytest

from lablake import schemas
from lablake.plans import ingest as I
from tests.golden import EXAMS, LOAD_DATE, PATIENTS, archive, golden_archive

ROOT = "file:/lake"
HEADER_ONLY = EXAMS.splitlines()[0] + "\n"
DAY = 86_400


def landing(spark, *objects):
    """Landing rows (name, content, days since 2021-01-01)."""
    start = dt.datetime(2021, 1, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(f"{ROOT}/input/{name}", start + dt.timedelta(days=day), len(content), content) for name, content, day in objects]
    return spark.createDataFrame(rows, schemas.LANDING_OBJECT)


def rows(frame, *without):
    return Counter(map(repr, map(tuple, frame.drop(*without).collect())))


@pytest.fixture(scope="module")
def history(spark):
    """Two providers; LABA sends its first delivery three times, once damaged."""
    corrected = EXAMS.replace("p03|05/08/2020|LAB|PCR|a04|Detectado||\n", "", 1).replace("4/8/2020", "04/08/2020")
    return landing(
        spark, ("A_maio.zip", golden_archive("LABA"), 0), ("B_maio.zip", golden_archive("LABB"), 0),
        ("A_maio_2.zip", archive(PATIENTS, corrected), 2), ("A_maio_3.zip", golden_archive()[:90], 3),
        ("A_maio_4.zip", archive(PATIENTS, HEADER_ONLY), 5), ("notes.txt", b"made-up note", 5))


def events(spark, folder, *names):
    """Made-up notifications, one file each: (name, generation)."""
    for n, (name, generation) in enumerate(names):
        now = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
        row = (f"lake{name}/{generation}", "lake", name, generation, 1, 5, "application/zip", now, now, now, "")
        spark.createDataFrame([row], schemas.ARRIVAL_EVENT).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(schemas.ARRIVAL_EVENT).parquet(folder)


def made_up_patients(spark, deliveries):
    """One made-up patient in each of so many deliveries."""
    row = dict.fromkeys(schemas.RAW_PATIENTS.fieldNames()) | {"id_paciente": "P1", "id_entidade": "LABA"}
    return spark.createDataFrame([row | {"delivery": f"Pacientes_{i}"} for i in range(deliveries)], schemas.RAW_PATIENTS)


def test_rows_of_a_stopped_load_are_not_counted_twice(spark, tmp_path, monkeypatch):
    """A run that stopped before its ledger was written is followed by one with another archive."""
    lake, first = str(tmp_path / "lake"), ("A_maio.zip", golden_archive(), 0)
    with monkeypatch.context() as m, pytest.raises(ZeroDivisionError):
        m.setattr(I, "load_counts", lambda *a: 1 / 0)
        I.ingest_archives(landing(spark, first), lake, LOAD_DATE, ROOT)
    I.ingest_archives(landing(spark, first, ("B_maio.zip", golden_archive("LABB"), 0)), lake, LOAD_DATE, ROOT)
    assert [t.count() for t in I.read_raw(spark, lake)] == [20, 24]
    assert I.read_quarantine(spark, lake).count() == 6
