"""Structured Streaming jobs.

Each job reads new files as a stream and handles every micro-batch in a
foreachBatch function that writes its output to a partition named after the
batch's epoch, with dynamic overwrite.  A retried batch therefore replaces
its own output, and the checkpoint's offset and commit logs make a restart
resume after the last committed batch: nothing is loaded twice or lost.
Counts are written as per-batch partial aggregates and summed when read, so
results do not depend on arrival order or batch size and need no unbounded
state.  Arrival notifications keep per-name state in the stream's state store
(applyInPandasWithState), so each batch touches only the names it carries.
"""
