"""As-of join for two feeds with unaligned timestamps."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, when

from barloom.columns import KEYS, ColumnNames
from barloom.operators.cells import with_nearest_known


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: ColumnNames = KEYS,
    order: ColumnNames = ("ts",),
    prefix: str = "matched_",
    max_age: timedelta | None = None,
    same_instant: bool = True,
) -> DataFrame:
    """Left-join each ``left`` row to its key's latest ``right`` row, adding the non-key columns with ``prefix``.

    Both inputs must have the ``order`` columns, starting with the timestamp. Among right rows with equal timestamps,
    the last in that order is used. Rows at or before the left timestamp match, or only strictly earlier ones if
    ``same_instant`` is false. The added columns are null if there is no match, the match is older than ``max_age``,
    or the join key or timestamp is null.

    The two feeds are unioned into one ordering and partitioned into cells, so no row pairs are generated and a heavily
    skewed key is distributed across all tasks.
    """
    (ts, *tiebreakers), value_cols = order, [
        col for col in right.columns if col not in keys
    ]
    if conflicting_cols := {prefix + col for col in value_cols} & set(left.columns):
        raise ValueError(
            f"The left table already has {sorted(conflicting_cols)}; choose another prefix"
        )
    # Null keys compare equal inside a struct, so their rows are preserved by the join with the cell boundaries.
    join_key = struct(*keys).alias("_key")
    right_side = lit(-1 if same_instant else 1).alias("_side")
    tagged_left_df = left.select(
        join_key, lit(0).alias("_side"), *left.drop(*keys).columns
    )
    tagged_right_df = right.dropna(subset=[*keys, ts]).select(
        join_key, right_side, *order, struct(*value_cols).alias("_offer")
    )
    union_df = tagged_left_df.unionByName(tagged_right_df, allowMissingColumns=True)
    joined_df = with_nearest_known(
        union_df, "_offer", ["_key"], [ts, "_side", *tiebreakers]
    ).filter("_side = 0")

    latest = F.col("_before._value")
    match = (
        latest
        if max_age is None
        else when(F.col(ts) - latest[ts] <= lit(max_age), latest)
    )
    return joined_df.select("*", "_key.*").select(
        *left.columns, *(match[col].alias(prefix + col) for col in value_cols)
    )
