"""Classify URLs with rules, and propagate the labels to other URLs of the same host through path templates.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from scanloom.llm.frames import materialize, materialize_table

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
UUID_OR_DIGEST = r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}"
VARIABLE, MERGED = "*", "{any}"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule. `target` is a host and path prefix, like `example.org/es/`, and also matches subdomains."""

    verdict: str
    target: str

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {self.verdict!r}")

    def fits(self, host: Column, path: Column) -> Column:
        domain, slash, path_prefix = self.target.partition("/")
        return concat(lit("."), host).endswith(f".{domain.lower()}") & path.startswith(
            slash + path_prefix
        )


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for generalising a host's path tree and for blocking a template.

    A segment is variable if it is one of at least `min_fanout` siblings that each have under `min_pages` pages. A
    branch is tested against its siblings once it has `min_labels` labels, and counts as different beyond `max_z`
    standard errors. Purity is smoothed with a pseudo-count of `smoothing` labels.
    """

    min_pages: int = 5
    min_fanout: int = 10
    min_labels: int = 10
    max_z: float = 1.96
    smoothing: float = 4.0
    min_purity: float = 0.8


def url_host(url: Column) -> Column:
    host = regexp_extract(coalesce(url, lit("")), HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    return regexp_extract(coalesce(url, lit("")), HOST_AND_PATH, 2)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the target and verdict of the longest matching rule. Block rules win ties."""
    matches = [
        when(
            rule.fits(col("host"), col("path")),
            struct(lit(rule.target), lit(rule.verdict)),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.target), rule.verdict, rule.target),
            reverse=True,
        )
    ]
    return coalesce(*matches, lit(None)).cast("struct<target:string,verdict:string>")


def _join_group_totals(
    df: DataFrame, keys: list[str], **aggregates: Column
) -> DataFrame:
    """Join per-group aggregates back onto the rows. Unlike a window, this never needs a whole group in one task."""
    totals = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return df.join(materialize_table(totals, "url-totals").lookup, keys)


def _explode_segments(leaves: DataFrame) -> DataFrame:
    """Return one row per segment of each leaf's template. `parent` is a hash of the host and the preceding segments."""
    segments = posexplode(split("template", "/")).alias("depth", "segment")
    exploded = leaves.select(
        "leaf", xxhash64("host").alias("root"), "pages", "labelled", "blocked", segments
    )
    prefix_window = (
        Window.partitionBy("leaf")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return exploded.withColumn(
        "parent",
        xxhash64("root", bit_xor(xxhash64("depth", "segment")).over(prefix_window)),
    )


def _find_wildcard_branches(segments: DataFrame, settings: TreeSettings) -> DataFrame:
    """Find the branches to replace with a wildcard: variable segments, and those similar to their reference sibling.

    The reference (`trunk`) is the sibling with the most labels. Branches whose block rate passes a two-proportion
    z-test against it are merged with it. If no sibling fails the test, those with too few labels are merged as well.
    """
    counts = [F.sum(name).alias(name) for name in ("pages", "labelled", "blocked")]
    branches = materialize(
        segments.groupBy("parent", "segment").agg(*counts), "url-branches"
    )
    labelled = col("labelled")
    blocked = col("blocked")
    reference = col("trunk")
    is_rare = (col("pages") < settings.min_pages) & ~col("segment").isin(
        VARIABLE, MERGED
    )
    branches = _join_group_totals(
        branches,
        ["parent"],
        rare=count_if(is_rare),
        trunk=F.max(struct(labelled, blocked)),
    )

    pooled_rate = try_divide(blocked + reference.blocked, labelled + reference.labelled)
    std_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / labelled + 1 / reference.labelled)
    )
    rate_diff = F.abs(blocked / labelled - reference.blocked / reference.labelled)
    is_similar = col("similar")
    is_testable = labelled >= max(1, settings.min_labels)
    branches = materialize(
        branches.withColumn(
            "similar", when(is_testable, rate_diff <= settings.max_z * std_error)
        ),
        "url-tests",
    )
    branches = _join_group_totals(
        branches, ["parent"], alike=count_if(is_similar), unanimous=F.min(is_similar)
    )

    is_variable = is_rare & (col("rare") >= settings.min_fanout)
    is_merged = (
        (col("rare") < settings.min_fanout)
        & (col("alike") > 1)
        & coalesce(is_similar, "unanimous")
    )
    changes = branches.select(
        "parent",
        "segment",
        when(is_variable, VARIABLE).when(is_merged, MERGED).alias("wildcard"),
    )
    return changes.filter(col("wildcard") != col("segment"))


def _generalise_templates(leaves: DataFrame, settings: TreeSettings) -> DataFrame:
    """Replace each leaf's topmost eligible segment with a wildcard until convergence, merging the subtrees below it."""
    while (
        wildcards := materialize_table(
            _find_wildcard_branches(_explode_segments(leaves), settings),
            "url-wildcards",
        )
    ).count:
        changes = _explode_segments(leaves).join(
            wildcards.lookup, ["parent", "segment"]
        )
        topmost_changes = changes.groupBy("leaf").agg(
            F.min(struct("depth", "wildcard")).alias("change")
        )
        segments = transform(
            split("template", "/"),
            lambda segment, depth: when(
                depth == col("change.depth"), col("change.wildcard")
            ).otherwise(segment),
        )
        rewritten = leaves.join(topmost_changes, "leaf", "left").withColumn(
            "template", concat_ws("/", segments)
        )
        leaves = materialize(rewritten.drop("change"), "url-leaves")
    return leaves


def _infer_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the `template` and its `purity` for each host and normalised path (`shape`)."""
    leaves = urls.groupBy("host", "shape").agg(
        count("*").alias("pages"),
        count("label").alias("labelled"),
        count_if("label").alias("blocked"),
    )
    leaves = materialize(
        leaves.withColumn("template", col("shape")), "url-leaves", number="leaf"
    )
    leaves = _generalise_templates(leaves, settings)

    leaves = materialize(
        _join_group_totals(
            leaves, ["host"], prior=F.sum("blocked") / (F.sum("pages") + 1)
        ),
        "url-leaves",
    )
    leaves = _join_group_totals(
        leaves, ["host", "template"], labels=F.sum("labelled"), blocks=F.sum("blocked")
    )
    purity = try_divide(
        col("blocks") + settings.smoothing * col("prior"),
        col("labels") + settings.smoothing,
    )
    return leaves.select("host", "shape", "template", purity.alias("purity"))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    block_label: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity` for every row's `url`.

    The longest matching rule sets a URL's verdict and label. `block_label` may label other URLs: true, false or null.
    Numbers and ids in paths become placeholders, and each host's tree of normalised paths is generalised into
    templates. A template's purity is the block rate of its labels, smoothed towards the blocked fraction of the host's
    pages. A URL that matches no rule is blocked if its template's purity reaches `settings.min_purity`.

    To handle host skew, pages are counted by host and normalised path before any shuffle, and sibling and host totals
    are attached with broadcast or skew joins.

    A null URL, or one without `://`, has an empty host and path. Hosts without labels are allowed. Every row is counted
    and returned, including duplicates and rows with a null id. Other columns are ignored.
    """
    url = col("url").cast("string")
    label = (lit(None) if block_label is None else block_label).cast("boolean")
    urls = pages.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        label.alias("label"),
    )
    normalised_path = regexp_replace(
        regexp_replace("path", UUID_OR_DIGEST, "{id}"), "[0-9]+", "{n}"
    )
    urls = urls.withColumns(
        {"rule": _match_longest_rule(rules), "shape": normalised_path}
    )
    urls = urls.withColumn("label", coalesce(col("rule.verdict") == "block", "label"))

    templates = materialize_table(_infer_templates(urls, settings), "url-templates")
    inferred_verdict = when(col("purity") >= settings.min_purity, "block").otherwise(
        "allow"
    )
    verdict_columns = col("rule.target").alias("rule"), coalesce(
        "rule.verdict", inferred_verdict
    ).alias("verdict")
    joined = urls.join(templates.lookup, ["host", "shape"], "left")
    return joined.select(
        "page_id", "host", "path", *verdict_columns, "template", "purity"
    )
