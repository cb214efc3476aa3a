"""Filter pages by URL: apply site rules first, then fall back to a weighted term blocklist."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from marketlens.llm.corpus import iter_arrow_values, text_or_empty
from marketlens.operators.joins import lookup_join
from marketlens.operators.staging import stage

# Terms typical of adult, gambling, drug-selling, piracy, ad and link-spam sites. A single strict
# term blocks a URL. Soft terms also have harmless uses, so they only block in combination.
STRICT_TERMS = (
    "casino",
    "casinos",
    "cialis",
    "hentai",
    "keygen",
    "linkfarm",
    "porn",
    "porno",
    "sexcam",
    "sportsbook",
    "viagra",
    "warez",
    "xxx",
)
SOFT_TERMS = {
    "ads": 0.6,
    "adult": 0.6,
    "backlinks": 0.6,
    "bet": 0.5,
    "bets": 0.75,
    "betting": 0.75,
    "bonus": 0.4,
    "buy": 0.25,
    "cams": 0.5,
    "cheap": 0.4,
    "crack": 0.5,
    "dating": 0.5,
    "download": 0.25,
    "escort": 0.7,
    "free": 0.25,
    "girls": 0.4,
    "hot": 0.3,
    "jackpot": 0.7,
    "loans": 0.4,
    "nude": 0.7,
    "payday": 0.6,
    "pharmacy": 0.5,
    "pills": 0.6,
    "poker": 0.6,
    "replica": 0.6,
    "roulette": 0.6,
    "sex": 0.7,
    "slots": 0.6,
    "spam": 0.6,
    "torrent": 0.6,
    "track": 0.4,
    "tracker": 0.4,
    "win": 0.3,
}

_HITS_TYPE = pa.struct(
    dict(
        n_strict=pa.int32(),
        n_soft=pa.int32(),
        soft_weight=pa.float64(),
        terms=pa.string(),
    )
)
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class SiteRule:
    """An allow or block ``verdict`` for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = ""


def _find_bounded_terms(url: str, automaton: ahocorasick.Automaton) -> set[str]:
    """Return the terms that span a whole run of letters, alone or concatenated with other terms.

    For example, "cheappills" has two hits, while "sussex" and "winter" have none.
    """
    spans = sorted(
        (end + 1 - len(term), end + 1, term) for end, term in automaton.iter(url)
    )
    boundaries, left_anchored = set(), []
    for start, end, term in spans:
        if start in boundaries or not url[start - 1 : start].isalpha():
            boundaries.add(end)
            left_anchored.append((start, end, term))
    boundaries, matched_terms = set(), set()
    for start, end, term in reversed(left_anchored):
        if end in boundaries or not url[end : end + 1].isalpha():
            boundaries.add(start)
            matched_terms.add(term)
    return matched_terms


def find_vocabulary_hits(
    url: Column, strict: Collection[str], soft: Mapping[str, float]
) -> Column:
    """Return a struct summarising the distinct terms in the percent-decoded, lowercased URL."""
    strict = {term.lower() for term in strict}
    soft = {term.lower(): weight for term, weight in soft.items()}

    @F.arrow_udf(from_arrow_type(_HITS_TYPE))
    def count_terms(urls: pa.Array) -> pa.Array:
        automaton, rows = ahocorasick.Automaton(), []
        for term in (*strict, *soft):
            automaton.add_word(term, term)
        automaton.make_automaton()
        for raw_url in iter_arrow_values(urls):
            decoded_url = unquote(raw_url or "").lower()
            terms = (
                sorted(_find_bounded_terms(decoded_url, automaton))
                if len(automaton)
                else []
            )
            weights = [soft[term] for term in terms if term not in strict]
            n_soft = len(weights)
            rows.append(
                (len(terms) - n_soft, n_soft, round(sum(weights), 9), " ".join(terms))
            )
        return pa.array(rows, _HITS_TYPE)

    return count_terms(F.make_valid_utf8(url))


def _match_rules_inline(parts: DataFrame, rules: Sequence[SiteRule]) -> DataFrame:
    """Add ``fit``, the best matching rule and its verdict, by testing rules in precedence order."""

    def precedence(rule: SiteRule) -> tuple:
        return len(rule.host + rule.path), rule.verdict == "block", len(rule.host)

    host, path = F.col("host"), F.col("path")
    match_exprs = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=precedence, reverse=True)
    )
    return parts.withColumn(
        "fit", F.coalesce(*match_exprs, F.lit(None).cast("array<string>"))
    )


def _match_rules_by_join(parts: DataFrame, rules: DataFrame) -> DataFrame:
    """Like :func:`_match_rules_inline`, but for a rules table of any size, using only equi-joins.

    Each URL is joined on its host and parent domains, then only on path prefixes whose length
    matches a rule for that domain. This avoids a cross product of a site's pages and its rules.
    """
    valid_rules = rules.where("host IS NOT NULL AND verdict IN ('allow', 'block')")
    prefix_rules = valid_rules.select(
        "verdict", F.col("host").alias("domain"), text_or_empty("path").alias("prefix")
    )
    staged_rules = stage(
        prefix_rules.distinct(), dots=F.expr("max(regexp_count(domain, '[.]'))")
    )
    domains = staged_rules.frame.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )

    depths = f"sequence(1, least(regexp_count(host, '[.]'), {staged_rules.totals['dots'] or 0}) + 1)"
    domain = F.expr(
        f"explode(transform({depths}, n -> substring_index(host, '.', -n)))"
    )
    prefix = F.expr(
        "explode(transform(filter(lengths, n -> n <= len(path)), n -> left(path, n)))"
    )
    url_domains = parts.select("host", "path").distinct().withColumn("domain", domain)
    candidates = lookup_join(url_domains, domains, ["domain"], "inner").withColumn(
        "prefix", prefix
    )
    matches = lookup_join(
        candidates.drop("lengths"), staged_rules, ["domain", "prefix"], "inner"
    )

    precedence = "struct(len(domain || prefix), verdict = 'block', len(domain))"
    best_match = F.expr(
        f"max_by(array(domain || prefix, verdict), {precedence}) AS fit"
    )
    return lookup_join(
        parts, matches.groupBy("host", "path").agg(best_match), ["host", "path"]
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] | DataFrame = (),
    strict: Collection[str] = STRICT_TERMS,
    soft: Mapping[str, float] = SOFT_TERMS,
    min_soft_terms: int = 2,
    min_soft_weight: float = 1.0,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and term hits per input row.

    The host follows the first "://" and has A-Z lowercased; the path follows it up to "?" or "#".
    Both are empty for a null ``url`` or one without "://". The longest matching rule applies; ties
    go to block, then to the longer host. If no rule matches, the URL is blocked when it contains a
    strict term, or at least ``min_soft_terms`` distinct soft terms whose total weight reaches
    ``min_soft_weight``. Rows are classified independently, even if their id is null or duplicated.

    A list of ``rules`` needs no shuffle and suits up to a few hundred rules. For a blocklist of any
    size, pass a DataFrame of ``verdict``, ``host`` and ``path``. Its null paths are treated as
    empty, and rows with a null host or a verdict other than allow or block are ignored.
    """
    url = text_or_empty("url")
    parts = pages.select(
        "page_id",
        F.translate(
            F.regexp_extract(url, _URL_PARTS_PATTERN, 1),
            _ASCII_UPPERCASE,
            _ASCII_UPPERCASE.lower(),
        ).alias("host"),
        F.regexp_extract(url, _URL_PARTS_PATTERN, 2).alias("path"),
        find_vocabulary_hits(url, strict, soft).alias("hits"),
    )
    with_rules = (
        _match_rules_by_join if isinstance(rules, DataFrame) else _match_rules_inline
    )(parts, rules)
    best_match, hits = F.col("fit"), F.col("hits")
    meets_soft_thresholds = (hits["n_soft"] >= min_soft_terms) & (
        hits["soft_weight"] >= min_soft_weight
    )
    term_verdict = F.when(
        (hits["n_strict"] > 0) | meets_soft_thresholds, "block"
    ).otherwise("allow")
    verdict = F.coalesce(best_match[1], term_verdict).alias("verdict")
    return with_rules.select(
        "page_id", "host", "path", best_match[0].alias("rule"), verdict, "hits.*"
    )
