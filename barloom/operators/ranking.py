"""Exact ranks, medians and top-N lists for groups of tickers that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions.expressions import aggregate, derive, project
from barloom.operators.sizing import broadcast_if_small
from barloom.sources.scratch import materialize

_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def with_rank_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], slices: int = 1
) -> DataFrame:
    """Rank each row within its group. The grouping keys must not be null.

    Adds ``<column>_count``, the number of non-null values in the group, and ``<column>_below``, the number that
    are strictly smaller than the row's value (null if that value is null). With ``slices`` above 1, each group is
    split into at least that many value ranges that are ranked in parallel; the result is the same.
    """
    if slices > 1:
        return _rank_counts_by_range(materialize(df, "unranked"), keys, columns, slices)
    rank_exprs = {}
    for column in columns:
        window = f"PARTITION BY {', '.join(keys)} ORDER BY {column} NULLS LAST"
        rank_exprs[f"{column}_below"] = (
            f"if({column} IS NULL, NULL, rank() OVER ({window}) - 1L)"
        )
        rank_exprs[f"{column}_count"] = (
            f"count({column}) OVER ({window} {_UNBOUNDED_FRAME})"
        )
    return derive(df, **rank_exprs)


def _rank_counts_by_range(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], slices: int
) -> DataFrame:
    """Rank within value ranges, then offset each rank by the row count of the lower ranges.

    A value frequent enough to fill a range is always a cut point. Each cut point gets its own odd-numbered slice
    (-1 is for nulls). All rows in such a slice tie, so it can be salted across tasks without affecting ranks.
    """
    group_keys = ", ".join(keys)
    bucketed = with_quantile_buckets(
        df, keys, columns, halvings=(slices - 1).bit_length()
    )
    slice_exprs = {
        f"_{column}_slice": f"if({column} IS NULL, -1, 2 * {column}_cuts_below"
        f" + int(get({column}_cuts, {column}_cuts_below) <=> {column}))"
        for column in columns
    }
    ranked = project(bucketed, *df.columns, **slice_exprs)
    unpivoted = ranked.unpivot(list(keys), list(slice_exprs), "ranked_by", "slice")
    slice_sizes = materialize(
        aggregate(unpivoted, [*keys, "ranked_by", "slice"], size="count(*)"),
        "slice-sizes",
    )
    for column, slice_column in zip(columns, slice_exprs):
        non_null_count = "if(slice < 0, 0, size)"
        offset_exprs = {
            slice_column: "slice",
            "_lower": f"sum({non_null_count}) OVER (PARTITION BY {group_keys} ORDER BY slice) - {non_null_count}",
            f"{column}_count": f"sum({non_null_count}) OVER (PARTITION BY {group_keys})",
        }
        offsets = project(
            slice_sizes.filter(f"ranked_by = '{slice_column}'"), *keys, **offset_exprs
        )
        salt = f"if({slice_column} % 2 = 0, 0, pmod(xxhash64(ticker), {slices}))"
        local_rank = f"rank() OVER (PARTITION BY {group_keys}, {slice_column}, {salt} ORDER BY {column})"
        ranked = ranked.join(broadcast_if_small(offsets), [*keys, slice_column])
        ranked = derive(
            ranked,
            **{
                f"{column}_below": f"if({column} IS NULL, NULL, _lower + {local_rank} - 1)"
            },
        )
        ranked = ranked.drop(slice_column, "_lower")
    return ranked


def with_quantile_buckets(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], halvings: int
) -> DataFrame:
    """Split each group into ``2 ** halvings`` buckets of roughly equal size, using a mergeable quantile sketch.

    Adds ``<column>_cuts``, the sorted cut points, and ``<column>_cuts_below``, the number of cut points strictly
    below the row's value, found by binary search. The input is scanned twice and never shuffled by group.
    """
    num_buckets = 2**halvings
    quantiles = ", ".join(f"{i / num_buckets}D" for i in range(1, num_buckets))
    accuracy = max(1000, 8 * num_buckets)
    sketches = {
        f"{column}_cuts": f"percentile_approx({column}, array({quantiles}), {accuracy})"
        for column in columns
    }
    # Sketches depend on merge order. Materialize the cut points so that retried tasks all see the same values.
    cut_points = materialize(aggregate(df, keys, **sketches), "cut-points")
    bucketed = df.join(broadcast_if_small(cut_points), list(keys))
    bucketed = derive(bucketed, **{f"{column}_cuts_below": "0" for column in columns})
    for stride in (num_buckets >> depth for depth in range(1, halvings + 1)):
        search_step_exprs = {
            f"{column}_cuts_below": f"{column}_cuts_below"
            f" + if(get({column}_cuts, {column}_cuts_below + {stride - 1}) < {column}, {stride}, 0)"
            for column in columns
        }
        bucketed = derive(bucketed, **search_step_exprs)
    return bucketed


def exact_medians(
    df: DataFrame, keys: Sequence[str], column: str, slices: int = 1
) -> DataFrame:
    """Compute each group's ``size`` and ``median`` from ranks, so that no task has to hold a whole group."""
    ranked = with_rank_counts(
        df.filter(f"{column} IS NOT NULL"), keys, [column], slices
    )
    lower = f"max({column}) FILTER (WHERE {column}_below <= ({column}_count - 1) DIV 2)"
    upper = f"max({column}) FILTER (WHERE {column}_below <= {column}_count DIV 2)"
    return aggregate(ranked, keys, size="count(*)", median=f"({lower} + {upper}) / 2")


def top_tickers(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int, count_column: str
) -> DataFrame:
    """Return the top ``limit`` rows per group with their ``position``, and the group size in ``count_column``.

    Each group is salted into as many buckets as there are shuffle partitions. Only the top rows of each bucket
    are sent to a single task for the final ranking.
    """
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_window = f"PARTITION BY {', '.join(keys)}, _heat ORDER BY {order_by}"
    group_window = f"PARTITION BY {', '.join(keys)} ORDER BY {order_by}"
    candidates = derive(
        derive(df, _heat=f"pmod(xxhash64(ticker), {num_buckets})"),
        _place=f"row_number() OVER ({bucket_window})",
        _entrants=f"count(*) OVER ({bucket_window} {_UNBOUNDED_FRAME})",
    ).filter(f"_place <= {limit}")
    rank_exprs = {
        "position": f"row_number() OVER ({group_window})",
        count_column: f"sum(if(_place = 1, _entrants, 0)) OVER ({group_window} {_UNBOUNDED_FRAME})",
    }
    return (
        derive(candidates, **rank_exprs)
        .filter(f"position <= {limit}")
        .drop("_heat", "_place", "_entrants")
    )
