"""The golden delivery: two small member files packed into ZIP archives at test time.

All rows are made up for the tests.  Spaces inside fields are significant.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

PATIENTS = """ID_PACIENTE|IC_SEXO|AA_NASCIMENTO|CD_UF|CD_MUNICIPIO|CD_CEPREDUZIDO|CD_PAIS
p01|F|1980|SP|SAO PAULO|01310|BR
p02|M|AAAA|SP|MMMM|CCCC|BR
p03|F|1995|RJ|NITEROI|24020|BR
p04|M|2001||MMMM||BR
p05|F|1970|sp|SANTOS|11010|BR|extra
p06|M|1980.0|SP|"OSASCO"|06010|BR
|F|1960|SP|SANTOS|11010|BR
p08|M||SP|SANTOS|11010|BR
p09|F|1988|MG||30110|BR
p10|M|1975|SP|SANTOS|11010|
p11|F|1990
"""

EXAMS = """ID_PACIENTE|DT_COLETA|DE_ORIGEM|DE_EXAME|DE_ANALITO|DE_RESULTADO|CD_UNIDADE|DE_VALOR_REFERENCIA
p01|03/08/2020|HOSP|PCR|a01|  NÃO   Detectado ||Não detectado
p01|4/8/2020|LAB|Glicose|a02|98,5|mg/dL|70 a 99
p02||LAB|PCR|a03|DETECTADO||
p03|05/08/2020|LAB|PCR|a04|Detectado||
p03|05/08/2020|LAB|PCR|a04|Detectado||
p08|06/08/2020|LAB|PCR|a06|Detectado||
p99|06/08/2020|LAB|PCR|a07|Detectado||
p01|07/08/2020||PCR|a08|Detectado||
p01|07/08/2020|LAB||a09|Detectado||
|07/08/2020|LAB|PCR|a10|Detectado||
p01|08/08/2020|LAB|PCR|a11|   ||
p01|08/08/2020||PCR|a12|||
p01|31/02/2020|LAB|PCR|a13|Detectado||
p01|09/08/2020|LAB
"""

LOAD_DATE = dt.date(2021, 6, 12)
AS_OF_YEAR = 2021


def zip_bytes(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def golden_archive(entity: str = "LABA", number: int = 1, crlf: bool = False) -> bytes:
    def enc(text):
        if crlf:
            text = text.replace("\n", "\r\n")
        return text.encode("utf-8")
    return zip_bytes({
        f"{entity}_Pacientes_{number}.csv": enc(PATIENTS),
        f"{entity}_Exames_{number}.csv": enc(EXAMS),
        f"{entity}_Dicionario_{number}.xlsx": b"not a spreadsheet",
    })


def archive(patients: str, exams: str, entity: str = "LABA", number: int = 1) -> bytes:
    """An archive with the given member texts."""
    return zip_bytes({f"{entity}_Pacientes_{number}.csv": patients.encode(), f"{entity}_Exames_{number}.csv": exams.encode()})


def write_object(root: str, rel: str, data: bytes, mtime: float | None = None) -> str:
    path = os.path.join(root, rel.lstrip("/"))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path
