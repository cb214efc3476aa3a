"""Test site rules and blocklist term matching on synthetic URLs."""

import random
from dataclasses import astuple
from urllib.parse import urlsplit

from marketlens.llm.queries import SITE_RULES, url_verdicts
from marketlens.llm.urls import SiteRule, classify_urls
from tests.llm.support import to_sorted_tuples, create_df, with_conflicting_columns
from tests.support import read_rows

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "verdict string, host string, path string"


def evaluate_urls(spark, urls, *columns, **options):
    pages_df = with_conflicting_columns(create_df(spark, enumerate(urls), PAGES_SCHEMA))
    rows = (
        classify_urls(pages_df, **options).orderBy("page_id").select(*columns).collect()
    )
    return dict(zip(urls, map(tuple, rows)))


def test_sample_url_parsing_matches_urlsplit(spark, data_dir):
    pages = [
        (row["page_id"], urlsplit(row["url"])) for row in read_rows(data_dir, "pages")
    ]
    result_df = url_verdicts(spark, data_dir).select("page_id", "host", "path")
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (i, url.netloc.lower(), url.path) for i, url in pages
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/casino": ("example.org", "/ES/casino", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://É.telecom/de/a://b\n": ("É.telecom", "/de/a://b\n", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        evaluate_urls(
            spark, expected, "host", "path", "rule", "verdict", rules=SITE_RULES
        )
        == expected
    )


def test_terms_match_only_at_token_boundaries(spark):
    expected = {
        "http://x.test/Casino7": ("casino", "block"),
        "http://x.test/%63asino": ("casino", "block"),
        "http://cheappills.test/": ("cheap pills", "block"),
        "http://freecasinos.test/": ("casinos free", "block"),
        "http://x.test/pills/pills-pills": ("pills", "allow"),
        "http://x.test/free-download": ("download free", "allow"),
        "http://sussex.test/specialist/winter/alphabet/freesexton": ("", "allow"),
        f"http://x.test/{'win' * 50_000}z-porn": ("porn", "block"),
    }
    assert evaluate_urls(spark, expected, "terms", "verdict") == expected


def test_tied_rules_duplicate_rows_and_empty_inputs(spark):
    pages_df = create_df(
        spark, [(None, "x://a.test/"), (1, "x://xxx"), (1, "x://xxx")], PAGES_SCHEMA
    )
    rules = [SiteRule("allow", "a.test"), SiteRule("block", "a.test")]
    result_df = classify_urls(pages_df, rules, strict=(), soft={}).select(
        "page_id", "verdict"
    )
    assert to_sorted_tuples(result_df) == [(1, "allow"), (1, "allow"), (None, "block")]
    assert classify_urls(pages_df.limit(0)).collect() == []


def test_list_and_dataframe_rules_match_brute_force(spark, either_size):
    rng = random.Random(4)

    def generate_site(depth):
        host = ".".join(rng.choices(["a", "b", "ab", "é", ""], k=rng.randint(1, depth)))
        return host, "".join(
            ["/", *rng.choices("xy/😀", k=4)][: rng.randint(0, depth + 1)]
        )

    def resolve_rule(host, path):
        matches = [
            r
            for r in rules
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        matches.sort(
            key=lambda r: (len(r.host + r.path), r.verdict == "block", len(r.host))
        )
        return (
            (matches[-1].host + matches[-1].path, matches[-1].verdict)
            if matches
            else (None, "allow")
        )

    rules = [
        SiteRule(rng.choice(["allow", "block"]), *generate_site(2)) for _ in range(60)
    ]
    sites = (
        [generate_site(4) for _ in range(600)]
        + [("a.b", "/x")] * 300
        + [("a." * 50_000 + "b", "/y")]
    )
    page_rows = [
        (i % 500 or None, f"x://{host}{path}") for i, (host, path) in enumerate(sites)
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, page_rows, PAGES_SCHEMA)
    ).repartition(3)
    rules_df = with_conflicting_columns(
        create_df(spark, [*map(astuple, rules * 2)], RULES_SCHEMA)
    )
    expected = to_sorted_tuples((*site, *resolve_rule(*site)) for site in sites)
    for rule_source in (rules, rules_df):
        assert (
            to_sorted_tuples(
                classify_urls(pages_df, rule_source).select(
                    "host", "path", "rule", "verdict"
                )
            )
            == expected
        )


def test_rules_dataframe_with_incomplete_or_no_rows(spark):
    rules = [
        ("block", "a.test", None),
        ("block", None, "/"),
        (None, "test", ""),
        ("?", "test", ""),
    ]
    rules_df = create_df(spark, rules, RULES_SCHEMA)
    urls = ["x://w.a.test/1", "x://b.test/", None]
    assert [*evaluate_urls(spark, urls, "rule", rules=rules_df).values()] == [
        ("a.test",),
        (None,),
        (None,),
    ]
    assert set(
        evaluate_urls(spark, urls, "verdict", rules=rules_df.limit(0)).values()
    ) == {("allow",)}
