"""Allow or block web pages by URL rules, falling back to host reputation where no rule matches.

The rules mark some hosts as trusted and some as blocked. Trust propagates along links by personalised PageRank
(TrustRank, Gyöngyi et al., 2004), and distrust propagates backwards, to the hosts that link to blocked ones
(Anti-TrustRank, Krishnan and Raj, 2006). Only built-in expressions, aggregations and joins are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from hearthbook.llm.tables import coalesce_to_empty
from hearthbook.toolkit.frames import union_by_name
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.scratch import materialize, materialize_all, tidy_scratch

ALLOW = "allow"
BLOCK = "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Captures the host of an anchor whose href is absolute or protocol-relative.
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SCORE_COLUMNS = ("trust", "distrust", "exposure")


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for score propagation. Every seed host starts with a mass of 1.

    A host retains `1 - damping` of its incoming mass and distributes the rest in proportion to the number of linking
    pages. So the more hosts link to a blocked one, the less distrust each receives. Exposure is not diluted this way:
    it is weighted by the share of a host's own outgoing links that lead there, regardless of who else links there.

    Iteration stops once all remaining hops together cannot add more than `tolerance` to any score. A host is blocked
    if its distrust or its exposure reaches `min_distrust`, and its distrust exceeds its trust.
    """

    damping: float = 0.85
    tolerance: float = 1e-4
    min_distrust: float = 0.01

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1 or not self.tolerance > 0:
            raise ValueError(f"Out of range: {self}")


def _lower_ascii(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(coalesce_to_empty(url), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return _lower_ascii(host).alias("host"), path.alias("path")


def build_host_graph(pages: DataFrame) -> DataFrame:
    """Build (source, target, weight) edges that count the pages (url, html) on one host that link to another host."""
    host, _ = _parse_host_and_path(col("url"))
    targets = array_distinct(
        transform(regexp_extract_all("html", lit(_LINK_HOST_PATTERN)), _lower_ascii)
    )
    links = pages.select(host.alias("source"), explode(targets).alias("target"))
    cross_host_links = links.filter(
        (col("source") != "") & (col("source") != col("target"))
    )
    return cross_host_links.groupBy("source", "target").agg(count("*").alias("weight"))


def _build_transitions(links: DataFrame) -> DataFrame:
    """Return (score, host, next_host, share). Trust follows the links; distrust and exposure follow them in reverse."""

    def select_edges(
        score: str, host_col: str, next_host_col: str, normalize_by: str
    ) -> DataFrame:
        selected = links.select(
            lit(score), host_col, next_host_col, normalize_by, "weight"
        )
        return selected.toDF("score", "host", "next_host", "share_of", "weight")

    edges = union_by_name(
        select_edges("trust", "source", "target", normalize_by="source"),
        select_edges("distrust", "target", "source", normalize_by="target"),
        select_edges("exposure", "target", "source", normalize_by="source"),
    )
    totals = edges.groupBy("score", "share_of").agg(F.sum("weight").alias("total"))
    share = (col("weight") / col("total")).alias("share")
    return join_lookup(edges, totals, ["score", "share_of"]).select(
        "score", "host", "next_host", share
    )


def _materialize_hop(hop: DataFrame) -> tuple[DataFrame, float]:
    """Materialize a hop and return it with an upper bound on what it and all later hops can add to any host's score.

    Trust and distrust are split among hosts and could all accumulate in one, so their bound is the total mass.
    Exposure is averaged, so its bound is the maximum mass.
    """
    bound_aggs = {"trust": F.sum, "distrust": F.sum, "exposure": F.max}
    metrics = [
        agg(when(col("score") == name, col("mass"))).alias(name)
        for name, agg in bound_aggs.items()
    ]
    observation = Observation()
    materialized = materialize(hop.observe(observation, *metrics))
    return materialized, max(mass or 0.0 for mass in observation.get.values())


def _propagate_host_scores(
    links: DataFrame, seeds: DataFrame, propagation: PropagationConfig
) -> DataFrame:
    """Return (host, trust, distrust, exposure). Each hop is written to shared storage with only the hosts it reached."""
    seed_scores = when(col("trusted"), lit(["trust"])).otherwise(
        lit(["distrust", "exposure"])
    )
    initial_mass = seeds.select(
        "host", explode(seed_scores).alias("score"), lit(1.0).alias("mass")
    )
    transitions, (hop, residual) = materialize(
        _build_transitions(links)
    ), _materialize_hop(initial_mass)
    hops = [hop]
    retained_mass = (1 - propagation.damping) * col("mass")
    while propagation.damping * residual > propagation.tolerance:
        active_edges = join_lookup(transitions, hops[-1], ["score", "host"], "inner")
        propagated_mass = F.sum(propagation.damping * col("mass") * col("share")).alias(
            "mass"
        )
        hop, residual = _materialize_hop(
            active_edges.groupBy("score", col("next_host").alias("host")).agg(
                propagated_mass
            )
        )
        hops.append(hop)
    score_sums = [
        F.sum(when(col("score") == name, retained_mass).otherwise(0.0)).alias(name)
        for name in _SCORE_COLUMNS
    ]
    return union_by_name(*hops).groupBy("host").agg(*score_sums)


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return (host, trust, distrust) for the hosts connected to the seeds (host, trusted) by `build_host_graph` edges."""
    return _propagate_host_scores(links, seeds, propagation).drop("exposure")


def _match_url_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching `rule` and its `ruling`. Hosts are equi-joined to rules on their domain suffixes."""
    valid_rules = rules.filter(
        col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
    ).select(
        _lower_ascii(col("host")).alias("domain"),
        coalesce_to_empty("path").alias("prefix"),
        col("verdict").alias("ruling"),
    )
    max_depth = valid_rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(
            *[substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)]
        )
    )
    url_domains = urls.select("host", "path", explode(domains).alias("domain"))
    matches = join_lookup(
        url_domains,
        valid_rules,
        ["domain"],
        "inner",
        where=col("path").startswith(col("prefix")),
    )
    rule = concat("domain", "prefix")
    best = F.max(
        struct(length(rule), length("domain"), "ruling", rule.alias("rule"))
    ).alias("best")
    best_matches = (
        matches.groupBy("host", "path")
        .agg(best)
        .select("host", "path", "best.rule", "best.ruling")
    )
    return join_lookup(urls, best_matches, ["host", "path"])


def _derive_seed_hosts(urls_with_rules: DataFrame) -> DataFrame:
    """Label a host blocked if rules block most of its pages, or else trusted if they allow more than they block."""
    n_allowed, n_blocked = (
        count_if(col("ruling") == verdict) for verdict in (ALLOW, BLOCK)
    )
    is_trusted = when(2 * n_blocked > count("*"), False).when(
        n_allowed > n_blocked, True
    )
    return (
        urls_with_rules.groupBy("host")
        .agg(is_trusted.alias("trusted"))
        .filter(col("trusted").isNotNull())
    )


@tidy_scratch
def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `trust` and `distrust` for each (page_id, url, html) row.

    A rule (host, path, verdict) matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule wins; ties go to the longer host, and then to `block`. A rule without a host or a valid verdict is
    ignored, and one without a path matches every path. If no rule matches, `rule` is null and the host's scores decide.

    A URL that is null or has no `://` has an empty host and path, and is allowed. Null html has no links. Null and
    duplicate ids pass through, pages of any length are scanned in full, and an empty input returns no rows.
    """
    urls = pages.select("page_id", *_parse_host_and_path(col("url")))
    urls_with_rules, links = materialize_all(
        _match_url_rules(urls, rules), build_host_graph(pages)
    )
    scored = join_lookup(
        urls_with_rules,
        materialize(
            _propagate_host_scores(
                links, _derive_seed_hosts(urls_with_rules), propagation
            )
        ),
        ["host"],
    )
    trust, distrust, exposure = (coalesce(name, lit(0.0)) for name in _SCORE_COLUMNS)
    is_suspect = greatest(distrust, exposure) >= propagation.min_distrust
    reputation_verdict = when(is_suspect & (distrust > trust), BLOCK).otherwise(ALLOW)
    verdict = coalesce("ruling", reputation_verdict).alias("verdict")
    return scored.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict,
        trust.alias("trust"),
        distrust.alias("distrust"),
    )
