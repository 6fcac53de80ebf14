"""Jobs and queries over a folder of lake tables.

Each public function here takes (spark, folder) -- the folder holding the
tables as `<name>.parquet` -- and returns a DataFrame.  Jobs that write
tables write them below the session's shared checkpoint folder.
"""
