"""URL filtering by static rules, then by empirical Bayes host reputation, in pure Spark SQL.

Bad-page rates follow a hierarchical beta-binomial model: each host shrinks towards its registered
domain, each domain towards its suffix, and each suffix towards the global rate. The prior strength
at each level is estimated from the data. The prior therefore dominates for hosts with few labelled
pages, and the host's own labels dominate when it has many. A host is blocked only if the lower
bound of its posterior exceeds the threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import Workspace, ascii_lower, null_to_empty
from tillhouse.operators.skew import salted_left_join

# Two-label public suffixes: a second-level label under a country code, such as co.uk, or a large
# hosting service. All other hosts are treated as having a single-label suffix.
SECOND_LEVEL_LABELS = "ac co com edu gob gov mil net org".split()
HOSTING_SUFFIXES = "blogspot.com github.io netlify.app pages.dev wordpress.com".split()

# Gambling and pharmacy spam keywords.
SPAM_WORDS = "bets betting casino cialis jackpot pills poker viagra".split()

# Cap on the effective page count that a host or domain contributes to its parent, so that one very
# large site cannot dominate the prior of its siblings.
_MAX_POOLING_WEIGHT = 50.0

# Bounds on the prior strength, in page pseudo-counts.
_WEAKEST, _STRONGEST = 2.0, 200.0

# Posterior integration grid: the number of steps on each side of the mode, and the step size.
_GRID_REACH, _GRID_STEP = 160, 1 / 16


@dataclass(frozen=True)
class Rule:
    """An `allow` or `block` rule for a host and its subdomains, limited to the `path` prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to host reputation.

    `labels` has `url` and `bad` (boolean; null if unlabelled). Returns `page_id`, `host`, `path`,
    `rule`, `verdict`, and the host's `bad_share` and `lower_bound`.

    A null URL, or one without `://`, has an empty host and path; all such pages share the empty
    host's reputation. Ties on rule length go to the first rule listed. Ids may be null or
    duplicated, and labels are not deduplicated. Without labels, only rules can block a page. Empty
    `pages` returns an empty DataFrame.
    """
    parsed_urls = pages.select(
        "page_id", _extract_host().alias("host"), _extract_path().alias("path")
    )
    unlabelled_urls = pages.select("url", F.lit(None).cast("boolean").alias("bad"))
    reputation = compute_host_reputation(
        labels.select("url", "bad").union(unlabelled_urls), confidence
    )
    host_scores = reputation.select("host", "bad_share", "lower_bound")
    scored_pages = salted_left_join(
        parsed_urls, host_scores, "host", spread_by="page_id"
    )
    reputation_verdict = F.when(
        F.col("lower_bound") > max_bad_share, "block"
    ).otherwise("allow")
    return scored_pages.withColumn("fit", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        F.coalesce("fit.verdict", reputation_verdict).alias("verdict"),
        "bad_share",
        "lower_bound",
    )


def compute_host_reputation(labels: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Return each host's `domain`, `suffix`, `n_labelled`, `n_bad` and posterior bad-page rate.

    `bad_share` is the posterior mean, and `lower_bound` is the value that the true rate exceeds
    with probability `confidence`.
    """
    scratch = Workspace(labels.sparkSession)
    host_counts = labels.groupBy(_extract_host().alias("host")).agg(
        F.count("bad").alias("n"), F.count_if("bad").alias("bad")
    )
    hosts = scratch.stage(_with_domain_and_suffix(host_counts))
    domains = scratch.stage(_aggregate_by_parent(hosts, "suffix", "domain"))
    suffixes = scratch.stage(_aggregate_by_parent(domains, "suffix"))
    global_rate = (
        _aggregate_by_parent(suffixes)
        .selectExpr("(nvl(bad, 0) + 0.1) / (nvl(n, 0) + 1)")
        .first()[0]
    )

    posteriors = _with_beta_posterior(
        suffixes.withColumn("prior", F.lit(global_rate)), scratch
    )
    for children, child_col, parent_col in (
        (domains, "domain", "suffix"),
        (hosts, "host", "domain"),
    ):
        priors = posteriors.select(parent_col, F.col("bad_share").alias("prior"))
        posteriors = _with_beta_posterior(
            salted_left_join(children, priors, parent_col, spread_by=child_col), scratch
        )

    return with_lower_bound(posteriors, confidence).selectExpr(
        "host",
        "domain",
        "suffix",
        "n AS n_labelled",
        "bad AS n_bad",
        "round(bad_share, 6) AS bad_share",
        "round(lower_bound, 6) AS lower_bound",
    )


def with_lower_bound(posteriors: DataFrame, confidence: float) -> DataFrame:
    """Add `lower_bound`, the `1 - confidence` quantile of Beta(`alpha`, `beta`).

    The posterior of a host with few pages is too skewed for a normal approximation, so the log-odds
    density is integrated numerically on a grid that is fine at the mode and coarser in the tails.
    """
    if not 0 < confidence < 1:
        raise ValueError("confidence must lie between 0 and 1")
    alpha, beta = (F.greatest(col_name, F.lit(1e-12)) for col_name in ("alpha", "beta"))

    def log_odds(step: Column) -> Column:
        return F.col("peak") + F.col("spread") * F.sinh(step * _GRID_STEP)

    def log_density(x: Column) -> Column:
        slope = F.when(x < 0, alpha).otherwise(-beta)
        return slope * x - (alpha + beta) * F.log1p(F.exp(-F.abs(x)))

    def cell_mass(step: Column) -> Column:
        return F.exp(log_density(log_odds(step)) - F.col("top")) * F.cosh(
            step * _GRID_STEP
        )

    def advance_to_quantile(acc: Column, mass: Column) -> Column:
        covers_cell = acc["left"] > mass
        consumed = F.least(acc["left"], mass)
        cell_fraction = (
            F.when(covers_cell, 1.0).when(consumed > 0, consumed / mass).otherwise(0.0)
        )
        return F.struct(
            (acc["left"] - consumed).alias("left"),
            (acc["step"] + cell_fraction).alias("step"),
        )

    steps = F.sequence(F.lit(-_GRID_REACH), F.lit(_GRID_REACH))
    tail_mass = (1 - confidence) * F.aggregate(
        "masses", F.lit(0.0), lambda acc, mass: acc + mass
    )
    initial = F.struct(tail_mass.alias("left"), F.lit(-_GRID_REACH - 0.5).alias("step"))
    quantile = log_odds(F.aggregate("masses", initial, advance_to_quantile)["step"])
    return (
        posteriors.withColumn("peak", F.log(alpha / beta))
        .withColumn("spread", F.least(F.sqrt(1 / alpha + 1 / beta), F.lit(1.0)))
        .withColumn("top", log_density(F.col("peak")))
        .withColumn("masses", F.transform(steps, cell_mass))
        .select(
            *posteriors.columns, ((1 + F.tanh(quantile / 2)) / 2).alias("lower_bound")
        )
    )


def derive_weak_labels(pages: DataFrame) -> DataFrame:
    """Derive heuristic labels for an unlabelled crawl: `url` and `bad` (null if `html` is null).

    A page is bad if symbols and exclamation marks make up more than 10% of its visible text, or if
    its URL contains a gambling or pharmacy spam keyword.
    """
    markup_pattern = r"(?is)<(script|style)\b.*?(</\1>|\z)|<[^<>]*>"
    texts_df = pages.select(
        "url", F.regexp_replace("html", markup_pattern, "").alias("text")
    )
    is_noisy = 10 * F.regexp_count("text", F.lit("[#*$%&|!]")) > F.length("text")
    is_spam = null_to_empty("url").rlike(rf"(?i)\b({'|'.join(SPAM_WORDS)})\b")
    return texts_df.select(
        "url", F.when(F.col("text").isNotNull(), is_spam | is_noisy).alias("bad")
    )


def _extract_host() -> Column:
    return ascii_lower(F.regexp_extract(null_to_empty("url"), "://([^/?#]*)", 1))


def _extract_path() -> Column:
    return F.regexp_extract(null_to_empty("url"), "://[^/?#]*([^?#]*)", 1)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _with_domain_and_suffix(hosts: DataFrame) -> DataFrame:
    """Add `domain` and `suffix`. An IP address is its own domain and has an empty suffix."""
    hostname = F.regexp_replace("host", r"(?s)^.*@|\.?(:\d*)?\z", "")
    last_two_labels = F.substring_index(hostname, ".", -2)
    has_country_suffix = last_two_labels.rlike(
        rf"^({'|'.join(SECOND_LEVEL_LABELS)})\.[a-z]{{2}}\z"
    )
    has_two_label_suffix = has_country_suffix | last_two_labels.isin(HOSTING_SUFFIXES)

    def extract_last_labels(name: Column, count: int, ip_fallback: Column) -> Column:
        extended_labels, base_labels = (
            F.substring_index(name, ".", -n) for n in (count + 1, count)
        )
        is_ip = name.rlike(r"^([\d.]+|\[.*\])\z")
        return (
            F.when(is_ip, ip_fallback)
            .when(has_two_label_suffix, extended_labels)
            .otherwise(base_labels)
        )

    # Derive the suffix from the domain alone, so that every domain has exactly one parent.
    hosts_with_domain = hosts.withColumn(
        "domain", extract_last_labels(hostname, 2, hostname)
    )
    return hosts_with_domain.withColumn(
        "suffix", extract_last_labels(F.col("domain"), 1, F.lit(""))
    )


def _aggregate_by_parent(children: DataFrame, *parent_cols: str) -> DataFrame:
    weight = _MAX_POOLING_WEIGHT / (F.col("n") + _MAX_POOLING_WEIGHT)
    weighted_sums = [
        F.sum(weight * F.col(col_name)).alias(col_name) for col_name in ("n", "bad")
    ]
    return children.groupBy(*parent_cols).agg(*weighted_sums)


def _with_beta_posterior(counts_df: DataFrame, scratch: Workspace) -> DataFrame:
    """Add the posterior `alpha`, `beta` and mean `bad_share`, given `n`, `bad` and `prior`.

    The prior strength is estimated by the method of moments: the variance of `bad` is the binomial
    variance times the overdispersion factor 1 + (n - 1) / (strength + 1).
    """
    overdispersion_expr = (
        "(pow(bad - n * prior, 2) / (n * prior * (1 - prior)) - 1) / (n - 1)"
    )
    weight_expr = f"least(n - 1, {_MAX_POOLING_WEIGHT}D)"
    correlation_expr = f"sum(IF(n > 1, {weight_expr} * {overdispersion_expr}, NULL)) / sum(IF(n > 1, {weight_expr}, NULL))"
    counts_df, metrics = scratch.stage_measured(counts_df, correlation=correlation_expr)
    # If no group has more than one label, there is no evidence for pooling: use the weakest prior.
    correlation = 1.0 if metrics["correlation"] is None else metrics["correlation"]
    strength = max(_WEAKEST, 1 / max(correlation, 1 / (_STRONGEST + 1)) - 1)
    concentration = F.col("n") + strength
    alpha = F.col("bad") + strength * F.col("prior")
    posterior_cols = {
        "alpha": alpha,
        "beta": concentration - alpha,
        "bad_share": alpha / concentration,
    }
    return counts_df.withColumns(posterior_cols)
