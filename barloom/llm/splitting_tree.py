"""Allocate exact quotas to shards using a tree of multivariate hypergeometric draws.

The result has the same distribution as shuffling all blocks and splitting them into equal shards, but only counts
are processed: each tree node samples, without replacement, the blocks for the first half of its shards.
"""

from pyspark.sql import DataFrame

from barloom.functions.expressions import aggregate, derive, project
from barloom.llm.frames import deterministic_uniform

_LEVELS_PER_STAGE = 5
_SOURCES_PER_GROUP = 64
# A draw deviates from its mean by more than this multiple of sqrt(size) with probability below 1e-21 (Hoeffding).
_SAMPLING_RADIUS = 5


def split_quotas(quotas: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Return a range of ``blocks`` consecutive draws starting at ``first_draw`` for each ``shard`` and ``source_no``.

    ``quotas`` has one ``quota`` per ``source_no``, numbered consecutively from 0; each node stores one count per
    source. A source's ranges are disjoint and cover its quota exactly, and shard totals differ by at most one.
    """
    nodes = aggregate(
        quotas,
        [],
        counts="sort_array(collect_list(struct(source_no, cast(quota AS bigint) AS n))).n",
    )
    nodes = derive(
        nodes, shard="0", shards=str(num_shards), starts="transform(counts, n -> 0L)"
    )
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, seed)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                quotas.sparkSession.sparkContext.defaultParallelism, "shard"
            )
    ranges = nodes.selectExpr(
        "shard", "posexplode(arrays_zip(counts, starts)) AS (source_no, run)"
    )
    return project(
        ranges, "shard", "source_no", first_draw="run.starts", blocks="run.counts"
    ).filter("blocks > 0")


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node's shards and block counts between two child nodes.

    Sampling is done across source groups and then within each group, as its cost is quadratic in the category count.
    """
    nodes = derive(nodes, half="cast(shards DIV 2 AS int)")
    rng_key = f"{seed}, shard, shards"
    source_counts = (
        f"slice(counts, group_no * {_SOURCES_PER_GROUP} + 1, {_SOURCES_PER_GROUP})"
    )
    group_counts = f"transform(sequence(0, int(size(counts) DIV {_SOURCES_PER_GROUP})), group_no -> {_array_sum(source_counts)})"
    group_draws = _sample_multivariate_hypergeometric(
        group_counts, f"{_array_sum('counts')} * half DIV shards", f"{rng_key}, -1"
    )
    source_draws = _sample_multivariate_hypergeometric(
        source_counts, "group_draws", f"{rng_key}, group_no"
    )
    sampled_counts = (
        f"flatten(transform({group_draws}, (group_draws, group_no) -> {source_draws}))"
    )
    children = """inline(array(
        named_struct('shard', shard, 'shards', half, 'counts', drawn, 'starts', starts),
        named_struct(
            'shard', shard + half,
            'shards', shards - half,
            'counts', zip_with(counts, drawn, (n, taken) -> n - taken),
            'starts', zip_with(starts, drawn, (start, taken) -> start + taken))))"""
    return derive(nodes, drawn=sampled_counts).selectExpr(children).filter("shards > 0")


def _array_sum(counts: str) -> str:
    return f"aggregate({counts}, 0L, (total, n) -> total + n)"


def _sample_multivariate_hypergeometric(counts: str, draws: str, rng_key: str) -> str:
    """Build a SQL expression that samples per-category counts without replacement, one category at a time."""
    category_draws = _sample_hypergeometric(
        "marked", "(rest.urn - marked)", "rest.draws", f"{rng_key}, size(rest.drawn)"
    )
    return f"""aggregate(
        {counts},
        named_struct('drawn', cast(array() AS array<bigint>), 'urn', {_array_sum(counts)}, 'draws', {draws}),
        (rest, marked) -> transform(array({category_draws}), taken -> named_struct(
            'drawn', concat(rest.drawn, array(taken)), 'urn', rest.urn - marked, 'draws', rest.draws - taken))[0]
    ).drawn"""


def _sample_hypergeometric(
    successes: str, failures: str, draws: str, rng_key: str
) -> str:
    """Build a SQL expression that samples the number of successes drawn, using the Gumbel-max trick."""
    mean = f"{successes} / greatest({successes} + {failures}, 1) * {draws}"
    radius = f"{_SAMPLING_RADIUS} * sqrt(least({successes}, {draws}))"
    lower_bound = f"greatest(0L, {draws} - {failures}, floor({mean} - {radius}))"
    upper_bound = f"least({successes}, {draws}, ceil({mean} + {radius}))"
    pmf_ratio = f"({successes} - outcome) / (outcome + 1) * ({draws} - outcome) / ({failures} - {draws} + outcome + 1)"
    candidate = f"named_struct('score', race.weight - ln(-ln({deterministic_uniform(rng_key, 'outcome')})), 'outcome', outcome)"
    return f"""aggregate(
        sequence({lower_bound}, {upper_bound}),
        named_struct('weight', 0D, 'best', named_struct('score', double('-inf'), 'outcome', 0L)),
        (race, outcome) -> named_struct('weight', race.weight + ln({pmf_ratio}), 'best', greatest(race.best, {candidate}))
    ).best.outcome"""
