"""Hiding details of people until at least k of them share every combination of attributes.

All work is done on distinct combinations with their number of people, so a
combination that a large share of all people has is one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lablake.operators.curation import HIDDEN
from lablake.operators.reports import ATTRIBUTES
from lablake.session import shared_root

# Hidden one after another, the most telling detail first.
HIDING_ORDER = ("cd_cepreduzido", "cd_municipio", "aa_nascimento", "cd_uf")


def _with_sizes(combinations: DataFrame) -> DataFrame:
    """`combinations` with the number of people who show the same attributes."""
    sizes = combinations.groupBy("shown").agg(F.sum("people").alias("size"))
    return combinations.join(sizes, "shown")


def shown_attributes(people: DataFrame, k: int, order: Sequence[str] = HIDING_ORDER) -> DataFrame:
    """(own, shown, people, size): what is shown of people with the attributes `own`, and how many people show the same.

    Each column of `order` in turn is hidden for everyone who shares what is
    shown with fewer than `k` people, themselves included.  NULL equals NULL,
    as it does inside structs.  Groups whose size is still below `k` must not
    be released.
    """
    shared_root(people.sparkSession)
    own = F.struct(*ATTRIBUTES)
    combinations = people.groupBy(own.alias("own")).agg(F.count(F.lit(1)).alias("people")).withColumn("shown", F.col("own"))
    for column in order:
        hidden = F.when(F.col("size") < k, F.col("shown").withField(column, F.lit(HIDDEN))).otherwise(F.col("shown"))
        # Stored, since each round reads the one before it twice.
        combinations = _with_sizes(combinations).select("own", "people", hidden.alias("shown")).checkpoint()
    return _with_sizes(combinations).select("own", "shown", "people", "size").checkpoint()
