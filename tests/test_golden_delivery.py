"""End to end from real ZIP archives on disk to raw, curated and service tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lablake.plans import ingest as I
from tests.golden import LOAD_DATE, golden_archive, write_object


def test_loose_files_keep_blank_lines_and_bad_bytes(spark, tmp_path):
    from lablake.plans.ingest import ingest_loose
    from lablake.sources.loose import read_loose_files
    folder = tmp_path / "avulsos"
    folder.mkdir()
    # Made-up member files: CRLF endings, a blank line, a Latin-1 byte, an empty file.
    (folder / "LABA_Pacientes_3.csv").write_bytes(b"H|E|A|D\r\np01|F|1980|SP|X|01310|BR\r\n\r\np02|M|19\xe70|SP|X|1|BR\r\n")
    (folder / "LABA_Exames_3.csv").write_bytes(b"")
    lines = read_loose_files(spark, str(folder))
    got = sorted((r.path.rsplit("/", 1)[-1], r.line_no, r.line) for r in lines.collect())
    assert got == [("LABA_Pacientes_3.csv", 0, "H|E|A|D"), ("LABA_Pacientes_3.csv", 1, "p01|F|1980|SP|X|01310|BR"),
                   ("LABA_Pacientes_3.csv", 2, ""), ("LABA_Pacientes_3.csv", 3, "p02|M|19�0|SP|X|1|BR")]
    ledger = ingest_loose(lines, str(tmp_path / "lake"), LOAD_DATE)
    row = ledger.collect()[0]
    assert (row.status, row.data_rows, row.malformed_rows) == ("ingested", 1, 2)


def test_loose_file_loaded_again_has_one_ledger_row(spark, tmp_path):
    from lablake.plans.ingest import ingest_loose, read_raw
    lake, schema = str(tmp_path / "lake"), "path string, line_no long, line string"
    head = ("/x/LABA_Pacientes_3.csv", 0, "H")
    first = [head, ("/x/LABA_Pacientes_3.csv", 1, "p01|F|1980|SP|X|01310|BR")]
    more = [*first, ("/x/LABA_Pacientes_3.csv", 2, "p02|M|1981|SP|X|01310|BR"),
            ("/x/LABB_Pacientes_3.csv", 0, "H"), ("/x/LABB_Pacientes_3.csv", 1, "p03|M|1982|SP|X|01310|BR")]
    ingest_loose(spark.createDataFrame(first, schema), lake, LOAD_DATE)
    ledger = ingest_loose(spark.createDataFrame(more, schema), lake, LOAD_DATE)
    assert sorted((r.member, r.data_rows) for r in ledger.collect()) == [("LABA_Pacientes_3.csv", 2), ("LABB_Pacientes_3.csv", 1)]
    assert sorted(r.id_paciente for r in read_raw(spark, lake)[0].collect()) == ["p01", "p02", "p03"]


def test_command_line_refresh_and_query(spark, tmp_path, sf0001):
    from lablake.__main__ import main
    landing_dir = str(tmp_path / "lake")
    write_object(landing_dir, "input/LABAAgosto.zip", golden_archive("LABA", 1))
    out = str(tmp_path / "out")
    main(["refresh", "--landing", landing_dir, "--lake", out, "--load-date", "2021-06-12"])
    assert spark.read.parquet(f"{out}/service/exames_por_paciente_sp").count() == 4
    main(["query", "reports:daily_exam_volume", "--folder", sf0001, "--out", str(tmp_path / "q")])
    assert spark.read.parquet(str(tmp_path / "q")).count() > 0


def test_command_line_ingest_and_stream_ingest(spark, tmp_path):
    from lablake.__main__ import main
    landing_dir = str(tmp_path / "lake")
    write_object(landing_dir, "input/LABAAgosto.zip", golden_archive("LABA", 1))
    main(["ingest", "--landing", landing_dir, "--lake", str(tmp_path / "batch"), "--load-date", "2021-06-12"])
    main(["stream-ingest", "--landing", landing_dir, "--lake", str(tmp_path / "stream"), "--load-date", "2021-06-12"])
    for name in ("batch", "stream"):
        ledger = I.read_ledger(spark, str(tmp_path / name)).collect()
        assert [(r.status, r.patient_rows, r.exam_rows) for r in ledger] == [("ingested", 10, 12)]


def _keys(rows):
    return sorted(map(tuple, rows.drop("data_carga").collect()), key=repr)
