"""Object and member name fields of landing archives."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lablake.functions._util import as_col

# The twelve Portuguese month names, unaccented and lower-case, January to
# December.  An archive is admitted only when its name carries one of them.
MONTHS_PT = (
    "janeiro", "fevereiro", "marco", "abril", "maio", "junho",
    "julho", "agosto", "setembro", "outubro", "novembro", "dezembro",
)

LANDING_FOLDER = "/input/"
ARCHIVE_EXTENSION = ".zip"


def _quote(s: str) -> str:
    return r"\Q" + s + r"\E"


def relative_name(path, root: str) -> Column:
    """path with a leading lake root removed; other paths are returned as they are."""
    p = as_col(path)
    return F.regexp_replace(p, "^" + _quote(root), "")


def is_admitted(rel_name) -> Column:
    """Admission of a landing object by its name below the lake root.

    Case-insensitive: the name starts with /input/, contains .zip anywhere
    and contains an unaccented month name.  Never NULL.
    """
    low = F.lower(as_col(rel_name))
    months = "(" + "|".join(MONTHS_PT) + ")"
    return F.coalesce(
        low.startswith(LANDING_FOLDER) & low.contains(ARCHIVE_EXTENSION) & low.rlike(months),
        F.lit(False),
    )


def base_name(c) -> Column:
    """Text after the last '/'."""
    return F.substring_index(as_col(c), "/", -1)


def member_object(base) -> Column:
    """Lower-cased text between the first '_' and the next '_' or '.'; NULL without '_'."""
    b = as_col(base)
    return F.when(b.contains("_"), F.lower(F.regexp_extract(b, r"^[^_]*_([^_.]*)", 1)))


def _is_data_object(base) -> Column:
    return member_object(base).isin("pacientes", "exames")


def member_entity(base) -> Column:
    """Provider: text before the first '_' of a patients or exams member, else NULL."""
    b = as_col(base)
    return F.when(_is_data_object(b), F.substring_index(b, "_", 1))


def member_delivery(base) -> Column:
    """Delivery label: from the first '_' to the first '.' after it, e.g. Exames_2."""
    b = as_col(base)
    return F.when(_is_data_object(b), F.regexp_extract(b, r"^[^_]*_([^.]*)", 1))


def delivery_number(delivery) -> Column:
    """Text after the last '_' of a delivery label: Pacientes_7 -> 7."""
    return F.substring_index(as_col(delivery), "_", -1)


def archive_stem(name) -> Column:
    """Object name with every /input/ and every .zip removed (case-sensitive)."""
    n = as_col(name)
    return F.replace(F.replace(n, F.lit(LANDING_FOLDER), F.lit("")), F.lit(ARCHIVE_EXTENSION), F.lit(""))


def run_token(ts) -> Column:
    """A run time to the microsecond: yyyy_MM_dd_HH_mm_ss_SSSSSS."""
    return F.date_format(as_col(ts), "yyyy_MM_dd_HH_mm_ss_SSSSSS")


def archived_path(path, token, processed_dir: str) -> Column:
    """processed_dir/ + base name with '_' + token inserted before its first .zip (any case)."""
    b = base_name(path)
    pattern = r"(?s)^(.*?)(\.[zZ][iI][pP].*)\z"
    has_zip = b.rlike(pattern)
    renamed = F.when(
        has_zip,
        F.concat(F.regexp_extract(b, pattern, 1), F.lit("_"), as_col(token), F.regexp_extract(b, pattern, 2)),
    ).otherwise(F.concat(b, F.lit("_"), as_col(token)))
    return F.concat(F.lit(processed_dir.rstrip("/") + "/"), renamed)


def object_name_fields(path, lake_root: str) -> Column:
    """struct(bucket, name, file_name, stem) of a landing object path.

    bucket is the last segment of the lake root, name the path below the
    root (with its leading '/'), file_name the name without its first
    character and stem the name without /input/ and .zip.
    """
    name = relative_name(path, lake_root)
    bucket = lake_root.rstrip("/").rsplit("/", 1)[-1]
    return F.struct(F.lit(bucket).alias("bucket"), name.alias("name"), F.substring(name, 2, 1 << 30).alias("file_name"),
                    archive_stem(name).alias("stem"))
