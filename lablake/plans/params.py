"""Default run parameters of the packaged queries."""

import datetime as dt

# Year at which patient ages are derived.
AS_OF_YEAR = 2021
# Load date stamped on rows ingested by the packaged ingest queries.
LOAD_DATE = dt.date(2022, 1, 3)
# Run time used for archive names by the packaged retire query.
RUN_TIME = dt.datetime(2022, 1, 3, 4, 5, 6, 789012)
# Root of the landing lake in object paths.
LAKE_ROOT = "file:/lake"
