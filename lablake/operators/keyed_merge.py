"""Keyed merge of two tables into flat rows.

Keys pair by position and may be named differently on each side.  Key values
match null-safely (NULL matches NULL).  On a name collision between columns
one side wins, even with a NULL value: the right side for left, inner and
outer merges, the left side for right merges.  m matching rows on the left
and n on the right give m * n rows.  Unmatched rows keep their own values and
get NULL for the other side's columns.  Two empty key lists pair every row
with every row.

Matched pairs come from a salted inner join (see lablake.operators.skew);
unmatched rows from anti joins against the other side's distinct keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lablake.operators.skew import BIG, SMALL, heavy_keys, salted_pairs, unmatched

JOIN_TYPES = ("left", "right", "inner", "outer")


def validate_merge_args(side_names: tuple[str, str], join_type, join_keys) -> None:
    """Raise TypeError / ValueError for malformed merge arguments."""
    if not isinstance(join_keys, dict):
        raise TypeError("join_keys must be a dict of side name -> list of key columns")
    if not join_keys:
        raise ValueError("join_keys must name the key columns of both sides")
    if len(join_keys) != 2 or set(join_keys) != set(side_names):
        raise ValueError(f"join_keys must name exactly the two sides {side_names}, got {sorted(map(str, join_keys))}")
    for name in side_names:
        if not isinstance(join_keys[name], (list, tuple)):
            raise TypeError(f"keys of side {name!r} must be a list")
    if len(join_keys[side_names[0]]) != len(join_keys[side_names[1]]):
        raise ValueError("both sides need the same number of key columns")
    if join_type not in JOIN_TYPES:
        raise ValueError(f"unknown join type {join_type!r}; expected one of {list(JOIN_TYPES)}")


def _output_columns(left: DataFrame, right: DataFrame) -> list[str]:
    return list(left.columns) + [c for c in right.columns if c not in set(left.columns)]


def keyed_merge(
    left: DataFrame,
    right: DataFrame,
    join_type: str,
    join_keys: dict,
    left_name: str = "left",
    right_name: str = "right",
    salt_side: str = "right",
    min_share: float | None = None,
) -> DataFrame:
    """Merge `left` and `right` on positional key lists given per side name.

    Output columns: the left columns in order (a collision stays at its left
    position), then the right-only columns in order.  `salt_side` names the
    side whose hot keys are spread over several tasks ('left' or 'right').
    """
    validate_merge_args((left_name, right_name), join_type, join_keys)
    if salt_side not in ("left", "right"):
        raise ValueError(f"salt_side must be 'left' or 'right', got {salt_side!r}")
    lkeys = list(join_keys[left_name])
    rkeys = list(join_keys[right_name])
    for k in lkeys:
        if k not in left.columns:
            raise ValueError(f"key {k!r} not in side {left_name!r}")
    for k in rkeys:
        if k not in right.columns:
            raise ValueError(f"key {k!r} not in side {right_name!r}")

    out_cols = _output_columns(left, right)
    right_wins = join_type != "right"

    if not lkeys:
        return _all_pairs(left, right, join_type, right_wins, out_cols)

    sides = [(right, rkeys), (left, lkeys)]
    (big, big_keys), (small, small_keys) = sides if salt_side == "right" else sides[::-1]
    heavy = heavy_keys(big, big_keys, min_share, other=small, other_keys=small_keys)
    if heavy is None:
        return _plain_merge(left, right, lkeys, rkeys, join_type, right_wins, out_cols)
    if salt_side == "right":
        joined = salted_pairs(right, left, rkeys, lkeys, heavy)
        lref, rref = SMALL, BIG
    else:
        joined = salted_pairs(left, right, lkeys, rkeys, heavy)
        lref, rref = BIG, SMALL

    def lc(c):
        return F.col(f"{lref}.`{c}`")

    def rc(c):
        return F.col(f"{rref}.`{c}`")

    pair_cols = []
    for c in out_cols:
        if c in left.columns and c in right.columns:
            pair_cols.append((rc(c) if right_wins else lc(c)).alias(c))
        elif c in left.columns:
            pair_cols.append(lc(c).alias(c))
        else:
            pair_cols.append(rc(c).alias(c))
    result = joined.select(*pair_cols)

    if join_type in ("left", "outer"):
        result = result.unionByName(_padded(unmatched(left, right, lkeys, rkeys), right, out_cols))
    if join_type in ("right", "outer"):
        result = result.unionByName(_padded(unmatched(right, left, rkeys, lkeys), left, out_cols))
    return result


def _plain_merge(left: DataFrame, right: DataFrame, lkeys, rkeys, join_type: str, right_wins: bool,
                 out_cols: list[str]) -> DataFrame:
    """One Spark join when no key holds a large share of the rows."""
    mark = "__lablake_present"
    l = left.withColumn(mark, F.lit(True)).alias("__l")
    r = right.withColumn(mark, F.lit(True)).alias("__r")
    cond = None
    for a, b in zip(lkeys, rkeys):
        term = F.col(f"__l.`{a}`").eqNullSafe(F.col(f"__r.`{b}`"))
        cond = term if cond is None else cond & term
    how = {"inner": "inner", "left": "left", "right": "right", "outer": "full"}[join_type]
    joined = l.join(r, cond, how)
    winner_present = F.col(f"__r.{mark}" if right_wins else f"__l.{mark}").isNotNull()
    cols = []
    for c in out_cols:
        if c in left.columns and c in right.columns:
            lv, rv = F.col(f"__l.`{c}`"), F.col(f"__r.`{c}`")
            win, lose = (rv, lv) if right_wins else (lv, rv)
            cols.append(F.when(winner_present, win).otherwise(lose).alias(c))
        elif c in left.columns:
            cols.append(F.col(f"__l.`{c}`").alias(c))
        else:
            cols.append(F.col(f"__r.`{c}`").alias(c))
    return joined.select(*cols)


def _padded(rows: DataFrame, other: DataFrame, out_cols: list[str]) -> DataFrame:
    """rows with NULLs (typed as in `other`) for the columns they lack."""
    types = {f.name: f.dataType for f in other.schema.fields}
    return rows.select(*[F.col(f"`{c}`") if c in rows.columns else F.lit(None).cast(types[c]).alias(c)
                         for c in out_cols])


def _all_pairs(left: DataFrame, right: DataFrame, join_type: str, right_wins: bool, out_cols: list[str]) -> DataFrame:
    """Empty key lists: every row pairs with every row of the other side.

    The output is |left| x |right| rows by definition; Spark chooses a
    broadcast nested loop when one side is small and a cartesian product
    otherwise.  Outer types also keep the rows of a side when the other is
    empty.
    """
    mark = "__lablake_present"
    l = left.withColumn(mark, F.lit(True)).alias("__l")
    r = right.withColumn(mark, F.lit(True)).alias("__r")
    how = {"inner": "inner", "left": "left", "right": "right", "outer": "full"}[join_type]
    joined = l.crossJoin(r) if how == "inner" else l.join(r, F.lit(True), how)
    winner_present = F.col(f"__r.{mark}" if right_wins else f"__l.{mark}").isNotNull()
    cols = []
    for c in out_cols:
        if c in left.columns and c in right.columns:
            lv, rv = F.col(f"__l.`{c}`"), F.col(f"__r.`{c}`")
            win, lose = (rv, lv) if right_wins else (lv, rv)
            cols.append(F.when(winner_present, win).otherwise(lose).alias(c))
        elif c in left.columns:
            cols.append(F.col(f"__l.`{c}`").alias(c))
        else:
            cols.append(F.col(f"__r.`{c}`").alias(c))
    return joined.select(*cols)
