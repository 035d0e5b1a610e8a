"""Filter URLs with allow and block rules, falling back to host link-graph scores when no rule matches.

Trust is personalized PageRank seeded from allowed hosts and propagated along links (Gyöngyi et al., VLDB 2004).
Distrust is seeded from blocked hosts and propagated along reversed links, so a host is penalized for linking
to spam but not for being linked from it (Krishnan and Raj, AIRWeb 2006).
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.expressions import aggregate, derive, literal, project, union_all
from barloom.llm.hot_keys import HotKeys
from barloom.sources.literals import literal_frame
from barloom.sources.scratch import materialize

_URL_PATTERN = literal("://([^/?#]*)([^?#]*)")
_HREF_HOST_PATTERN = literal(
    r"""(?i)<a\s[^<>]*?(?<![\w-])href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_SEED_VERDICTS = {"trust": "allow", "distrust": "block"}


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Pairs such as ``("block", "example.com/en/")`` as a frame of ``verdict`` and ``rule``."""
    rows = [{"verdict": verdict, "rule": rule} for verdict, rule in rules]
    if any(row["verdict"] not in ("allow", "block") for row in rows):
        raise ValueError("a rule's verdict must be allow or block")
    return literal_frame(spark, "verdict string, rule string", rows)


def url_host(url: str) -> str:
    """Return a SQL expression for the URL's ASCII-lowercased host, or an empty string if it has none.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``.
    """
    return _ascii_lower(f"regexp_extract(coalesce({url}, ''), {_URL_PATTERN}, 1)")


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    max_distrust: float = 1.0,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    A rule matches its host and all subdomains by path prefix. The longest rule takes precedence, and ties resolve
    to block. A host's seed weights for trust and distrust are the fractions of its pages that rules allow and
    block, respectively. Both scores are relative to the average host. A page with no matching rule is blocked
    if its host's distrust exceeds both ``max_distrust`` and its trust.

    A null URL or one without ``://`` has an empty host and path, scores of 0 and is allowed. Null HTML has no links.
    Each input row produces one output row. Columns other than ``page_id``, ``url`` and ``html`` are ignored.
    """
    path = f"regexp_extract(coalesce(url, ''), {_URL_PATTERN}, 2)"
    href_hosts = f"array_distinct(regexp_extract_all(html, {_HREF_HOST_PATTERN}, 1))"
    linked_hosts = f"transform({href_hosts}, name -> {_ascii_lower('name')})"
    parsed = materialize(
        project(pages, "page_id", host=url_host("url"), path=path, linked=linked_hosts),
        "page-links",
    )
    hosts = materialize(aggregate(parsed, ["host"], pages="count(*)"), "hosts")
    hot_hosts = HotKeys(hosts, ["host"], "pages")
    candidates = hot_hosts.join(
        parsed, _match_rules_to_hosts(hosts, rules), "page_id", "left"
    )
    matches = derive(
        candidates,
        best="array_max(filter(rules, candidate -> startswith(path, candidate.prefix)))",
    )
    page_rules = materialize(
        matches.select("page_id", "host", "path", "best.rule", "best.verdict"),
        "ruled-pages",
    )

    links = (
        project(parsed, "host", target="explode(linked)")
        .filter("host NOT IN ('', target)")
        .distinct()
    )
    weights = {
        name: f"avg(if(verdict <=> '{verdict}', 1D, 0D))"
        for name, verdict in _SEED_VERDICTS.items()
    }
    scores = compute_host_scores(
        links,
        aggregate(page_rules.filter("host <> ''"), ["host"], **weights),
        damping,
        tolerance,
    )

    scored_pages = hot_hosts.join(page_rules, scores, "page_id", "left").fillna(
        0.0, list(_SEED_VERDICTS)
    )
    is_suspect = f"distrust > greatest({literal(float(max_distrust))}, trust)"
    scored_pages = derive(
        scored_pages, verdict=f"coalesce(verdict, if({is_suspect}, 'block', 'allow'))"
    )
    return scored_pages.select(
        "page_id", "host", "path", "rule", "verdict", *_SEED_VERDICTS
    )


def compute_host_scores(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each host's ``trust`` and ``distrust`` from distinct links (``host``, ``target``) and seed weights.

    Seed mass propagates iteratively, scaled by ``damping`` at each step, until the remaining iterations combined
    could not change any score by more than ``tolerance``. The average host scores 1. Normalizing the accumulated
    mass is equivalent to teleporting from dangling hosts to the seeds.

    Each iteration is materialized. Only the mass moves between iterations, not the edges, and the edges of
    high-degree hosts are split across tasks to limit skew.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be in [0, 1) and tolerance above 0")
    links = materialize(links, "host-links")
    seeds = materialize(seeds, "host-seeds")
    edges = links.selectExpr(
        "stack(2, 'trust', host, target, 'distrust', target, host) AS (kind, host, target)"
    )
    degrees = materialize(
        aggregate(edges, ["kind", "host"], degree="count(*)"), "host-degrees"
    )
    hot_hosts = HotKeys(degrees, ["kind", "host"], "degree")
    edges = materialize(hot_hosts.join(edges, degrees, "target"), "host-steps")
    hosts = [seeds.select("host"), degrees.select("host")]
    host_count = union_all(hosts).distinct().count()

    deltas = [
        seeds.unpivot("host", list(_SEED_VERDICTS), "kind", "mass").filter("mass > 0")
    ]
    residual_mass = totals = _sum_mass_by_kind(deltas[0])
    # In the worst case, all remaining mass propagates to a single host.
    error_factor = host_count * damping / (1 - damping)
    propagated_mass = f"sum(mass / degree) * {literal(float(damping))}"
    with hot_hosts.repeated_join(edges, "target") as join_edges:
        while any(
            mass * error_factor > tolerance * totals[kind]
            for kind, mass in residual_mass.items()
        ):
            delta = aggregate(
                join_edges(deltas[-1]), ["kind", "target AS host"], mass=propagated_mass
            )
            deltas.append(materialize(delta, "wave"))
            residual_mass = _sum_mass_by_kind(deltas[-1])
            totals = {
                kind: total + residual_mass.get(kind, 0.0)
                for kind, total in totals.items()
            }

    shares = {
        kind: f"sum(if(kind = '{kind}', mass, 0D)) / {literal(totals.get(kind, 1.0))}"
        for kind in _SEED_VERDICTS
    }
    ranks = materialize(
        aggregate(union_all(deltas + hosts), ["host"], **shares), "host-ranks"
    )
    return derive(ranks, **{kind: f"{kind} * {host_count}" for kind in _SEED_VERDICTS})


def _match_rules_to_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` matching each ``host`` or a parent domain, using a join to support large rule sets."""
    rules = derive(
        rules.select("verdict", "rule"),
        domain=_ascii_lower("substring_index(rule, '/', 1)"),
    )
    rule_struct = "struct(length(rule) AS precedence, verdict, rule, substring(rule, length(domain) + 1) AS prefix)"
    rules = materialize(project(rules, "domain", ranked=rule_struct), "url-rules")
    suffixes = "transform(sequence(1, size(split(host, '[.]'))), labels -> substring_index(host, '.', -labels))"
    domains = derive(hosts.filter("host <> ''"), domain=f"explode({suffixes})")
    host_counts = materialize(
        aggregate(domains, ["domain"], hosts="count(*)"), "domain-sizes"
    )
    matches = HotKeys(host_counts, ["domain"], "hosts").join(domains, rules, "host")
    return materialize(
        aggregate(matches, ["host"], rules="collect_set(ranked)"), "host-rules"
    )


def _sum_mass_by_kind(delta: DataFrame) -> dict[str, float]:
    return dict(aggregate(delta, ["kind"], mass="cast(sum(mass) AS double)").collect())


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
