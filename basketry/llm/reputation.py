"""Filter urls by rules and, where none fits, by the reputation of their host.

Reputation comes from labelled pages. The share of bad pages of a host is uncertain if few
are labelled, so it is shrunk towards its registered domain's, that towards its suffix's
and that towards the share of all pages. Each step is a beta-binomial model whose prior
strength is estimated from how much the groups differ. A host is blocked if the lower
bound of its posterior exceeds the accepted share.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.links import saved

#: Public suffixes of two labels, known without a list of suffixes.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "gov.uk", "org.uk")
#: A host with more than one in so many pages is busy; its pages are joined in this many parts.
BUSY_SHARE, BUSY_PARTS = 1000, 64
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, and for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _levels(hosts: DataFrame, suffixes: DataFrame | None) -> DataFrame:
    """Rows of ``hosts`` with the public suffix of their host and its registered domain, one label longer.

    The suffix is the longest one of ``suffixes`` (column suffix) that the host ends with, else its last label.
    """
    labels = F.split("host", r"\.")
    if suffixes is None:
        length = F.when(F.substring_index("host", ".", -2).isin(*TWO_LABEL_SUFFIXES), 2).otherwise(1)
        hosts = hosts.withColumn("length", length)
    else:
        listed = suffixes.select(F.translate("suffix", UPPER, LOWER).alias("suffix")).distinct()
        lengths = F.explode(F.sequence(F.lit(1), F.size(labels)))
        ends = hosts.select("host", lengths.alias("length"))
        ends = ends.withColumn("suffix", F.expr("substring_index(host, '.', -length)"))
        longest = ends.join(listed, "suffix").groupBy("host").agg(F.max("length").alias("length"))
        hosts = hosts.join(longest, "host", "left").withColumn("length", F.coalesce("length", F.lit(1)))
    return hosts.withColumns({
        "suffix": F.expr("substring_index(host, '.', -length)"),
        "domain": F.expr("substring_index(host, '.', -length - 1)"),
    }).drop("length")


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits; null if none does. Of equal rules a block wins."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block"))
    whens = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in ordered
    ]
    return F.coalesce(*whens, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _strength(groups: DataFrame) -> float:
    """Prior strength in pages, by the method of moments, from rows (n, bad, prior share)."""
    spread, noise, room = groups.agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2)),
        F.sum(F.col("n") * F.col("prior") * (1 - F.col("prior"))),
        F.sum(F.col("n") * (F.col("n") - 1) * F.col("prior") * (1 - F.col("prior"))),
    ).first()
    if not room or spread <= noise:
        return 1000.0
    share = min(1.0, (spread - noise) / room)
    return min(1000.0, max(1.0, 1 / share - 1))


def _grouped(hosts: DataFrame, level: str) -> tuple[DataFrame, float]:
    """Counts of each group at a level with its prior share, and the strength of that prior."""
    groups = hosts.groupBy(level).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.max("prior").alias("prior"))
    return groups, _strength(groups)


def _shrunk(strength: float) -> Column:
    """Posterior mean share of bad pages."""
    return (F.col("bad") + F.col("prior") * strength) / (F.col("n") + strength)


def host_reputation(outcomes: DataFrame, suffixes: DataFrame | None = None) -> DataFrame:
    """Posterior of each host's share of bad pages, from rows (url, bad: 0 or 1).

    Returns (host, n_labelled, bad_share, bad_share_sd). Rows with a null outcome or
    without a host are left out. Counts are combined before each shuffle, so a host with
    many pages costs no more than others; the counts per host are saved, and all levels
    start from them. ``suffixes`` is a list of public suffixes, one to a row in the column
    suffix, without wildcards; without it common ones of two labels are known.
    """
    hosts = outcomes.where("bad is not null").groupBy(url_host(F.col("url")).alias("host"))
    hosts = hosts.agg(F.count("*").alias("n"), F.sum(F.col("bad").cast("double")).alias("bad")).where("host <> ''")
    hosts = saved(_levels(hosts, suffixes))
    total = hosts.agg(F.sum("n"), F.sum("bad")).first()
    overall = (total[1] + 0.5) / (total[0] + 1) if total[0] else 0.5
    known = hosts.select("*", F.lit(overall).alias("prior"))
    for level in ("suffix", "domain"):
        groups, strength = _grouped(known, level)
        known = known.drop("prior").join(groups.select(level, _shrunk(strength).alias("prior")), level)
    groups, strength = _grouped(known, "host")
    share = _shrunk(strength)
    sd = F.sqrt(share * (1 - share) / (F.col("n") + strength + 1))
    return groups.select("host", F.col("n").alias("n_labelled"), share.alias("bad_share"), sd.alias("bad_share_sd"))


def _join_by_host(pages: DataFrame, known: DataFrame) -> DataFrame:
    """Left join on the host; pages of a busy host are spread over ``BUSY_PARTS`` keys.

    Under ``BUSY_SHARE`` hosts can be busy, so their names fit in the query.
    """
    counts = saved(pages.groupBy("host").count())
    n_pages = counts.agg(F.sum("count")).first()[0] or 0
    busy = [row["host"] for row in counts.where(F.col("count") * BUSY_SHARE > n_pages).collect()]
    is_busy = F.col("host").isin(busy)
    part = F.when(is_busy, F.monotonically_increasing_id() % BUSY_PARTS).otherwise(0)
    parts = F.when(is_busy, F.array(*map(F.lit, range(BUSY_PARTS)))).otherwise(F.array(F.lit(0)))
    spread = known.withColumn("host_part", F.explode(parts))
    return pages.withColumn("host_part", part).join(spread, ["host", "host_part"], "left")


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    accepted_share: float = 0.5,
    bound: float = 1.645,
    url_column: str = "url",
    suffixes: DataFrame | None = None,
) -> DataFrame:
    """All columns of ``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``bad_share``.

    The longest rule that fits decides. Else a host is blocked if its posterior share of
    bad pages, less ``bound`` standard deviations (1.645: 95 % sure), exceeds
    ``accepted_share``. Pages of hosts without a labelled page, and urls that are null or
    have no host, are allowed unless a rule says otherwise. Columns with the new names are
    replaced; repeated rows are kept. For ``suffixes`` see ``host_reputation``.
    """
    named = pages.withColumns({"host": url_host(F.col(url_column)), "path": url_path(F.col(url_column))})
    named = named.drop("rule", "verdict", "bad_share")
    known = host_reputation(outcomes, suffixes).select(
        "host", "bad_share", (F.col("bad_share") - bound * F.col("bad_share_sd") > accepted_share).alias("is_bad")
    )
    fitting = fitting_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.coalesce("is_bad", F.lit(False)), "block").otherwise("allow")
    return _join_by_host(named, known).select(
        *named.columns, fitting["rule"].alias("rule"), F.coalesce(fitting["verdict"], by_host).alias("verdict"), "bad_share"
    )
