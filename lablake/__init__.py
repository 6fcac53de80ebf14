"""lablake: a Spark-native lake for lab-exam deliveries.

Providers drop zipped, pipe-delimited patient and exam files in a landing
folder.  lablake admits them, expands and parses them on the executors,
cleans the records, splits them into accepted ("hot") and rejected tables by
declared quality rules, joins patients with their exams on composite keys and
publishes service tables by state.  Every step is a DataFrame transformation;
the jobs in :mod:`lablake.plans` and :mod:`lablake.streaming` compose them.
"""

__version__ = "0.1.0"
