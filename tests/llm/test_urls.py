"""All URLs in these tests are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from scorebook.llm.links import extract_alias_references, resolve_url
from scorebook.llm.recipe import URL_RULES
from scorebook.llm.urls import RULE_SCHEMA, filter_urls, match_url_rules
from tests.llm.support import table, with_clashing_columns
from tests.support import collect_sorted_rows


def make_canonical_link(target):
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_longest_rule_takes_precedence_and_malformed_urls_are_allowed(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?next=/es/": ("example.org", "", None, "allow"),
        "x://É.com/de/\n?u=http://a.org/": ("É.com", "/de/\n", "com/de/", "block"),
        "http://a.com:8080/de/": ("a.com:8080", "/de/", None, "allow"),
        "http://tie.net/": ("tie.net", "/", "tie.net", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules_df = spark.createDataFrame(
        [*URL_RULES, ("block", "tie.net", ""), ("allow", "TIE.net", None)], RULE_SCHEMA
    )
    pages_df = with_clashing_columns(
        table(spark, "pages", [*enumerate(cases), (9, None)]), "host", "rule", "targets"
    )
    actual = collect_sorted_rows(
        filter_urls(pages_df, rules_df), "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == [*cases.values(), cases[None]]


@pytest.mark.parametrize("shielded", [False, True])
def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, shielded):
    rules_df = spark.createDataFrame(
        [("block", "bad.test", "/"), ("allow", "good.test", "/")], RULE_SCHEMA
    )
    pages = [
        (0, "http://mirror.test/a", make_canonical_link("https://bad.test/a")),
        (
            1,
            "http://mirror.test/x/b",
            "<META HTTP-EQUIV=Refresh CONTENT='0; URL=../a#top'>",
        ),
        (2, "https://MIRROR.test:443/a#end", None),
        (3, "http://short.test/0", ""),
        (4, "http://mirror.test/a?page=2", ""),
        (5, "http://good.test/c", make_canonical_link("//bad.test/c")),
        (6, "http://bad.test/c", ""),
        (7, "http://mirror.test/c", make_canonical_link("http://good.test/c")),
    ]
    hops = [(f"http://short.test/{n}", f"/{n + 1}") for n in range(40)] + [
        (None, "/x"),
        ("http://short.test/9", None),
    ]
    redirects_df = spark.createDataFrame(
        [*hops, ("http://bad.test/z", "http://short.test/40")],
        "url string, target string",
    )
    result_df = filter_urls(
        table(spark, "pages", pages),
        rules_df,
        redirects_df,
        allow_shields_aliases=shielded,
    )
    assert collect_sorted_rows(result_df, "page_id", "verdict", "blocked_alias") == [
        *((page_id, "block", "https://bad.test/a") for page_id in (0, 1, 2)),
        (3, "block", "http://bad.test/z"),
        (4, "allow", None),
        (5, "allow", None),
        (6, "block", None),
        (7, "allow", None) if shielded else (7, "block", "http://bad.test/c"),
    ]


def test_extracts_aliases_only_from_active_head_tags(spark):
    cases = {
        "<link href=/a?x=1&amp;y=2 rel='alternate Canonical'>": ["/a?x=1&y=2"],
        '<meta content="5;url=\'/b\'" http-equiv="refresh"><meta http-equiv=refresh content=30>': [
            "/b"
        ],
        "<!-- <link rel=canonical href=/c> --><script>'<link rel=canonical href=/d>'</script>": [],
        "<body>" + make_canonical_link("/e"): [],
        "<link rel=stylesheet href=canonical.css>" + "x" * 1_000_000: [],
    }
    pages_df = spark.createDataFrame(
        list(enumerate(cases)), "n int, html string"
    ).orderBy("n")
    assert [
        row[0] for row in pages_df.select(extract_alias_references("html")).collect()
    ] == list(cases.values())


def test_resolves_references_against_base_url(spark):
    cases = {
        "g": "http://a/b/c/g",
        "./g/..": "http://a/b/c/",
        "../../../g?y#z": "http://a/g?y#z",
        "?y": "http://a/b/c/d?y",
        "#s": "http://a/b/c/d?q",
        "mailto:x": None,
    }
    result_df = spark.range(1).select(
        *(
            resolve_url(F.lit("http://a/b/c/d?q"), F.lit(reference))
            for reference in cases
        )
    )
    assert list(result_df.first()) == list(cases.values())


def test_rejects_rule_with_unknown_action(spark):
    with pytest.raises(ValueError):
        filter_urls(
            table(spark, "pages", []),
            spark.createDataFrame([("deny", "a.test", "/")], RULE_SCHEMA),
        )


def test_rule_matching_agrees_with_brute_force(spark):
    rng = random.Random(0)
    hosts = ["test", "a.test", "b.a.test", "ba.test", "other"]

    def random_path():
        return "/" + "".join(rng.choices("aé/", k=rng.randrange(5)))

    rules = [
        (rng.choice(["allow", "block"]), rng.choice(hosts[:4]), random_path())
        for _ in range(120)
    ]
    urls = {(rng.choice(hosts), random_path()) for _ in range(400)}
    expected = []
    for host, url_path in urls:
        matching_rules = [
            (len(domain + prefix), action == "allow", domain + prefix, action)
            for action, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and url_path.startswith(prefix)
        ]
        if matching_rules:
            expected.append((f"http://{host}{url_path}", *max(matching_rules)[2:]))
    urls_df = spark.createDataFrame(
        [(f"http://{host}{url_path}",) for host, url_path in urls], "url string"
    )
    assert collect_sorted_rows(
        match_url_rules(urls_df, spark.createDataFrame(rules, RULE_SCHEMA))
    ) == sorted(expected)


def test_handles_skewed_host_with_many_urls_and_rules(spark):
    urls_df = spark.range(200_000).selectExpr(
        "concat('http://hot.test/user/', id, '/post') AS url"
    )
    rules_df = spark.range(0, 200_000, 2).selectExpr(
        "'block'", "'hot.test'", "concat('/user/', id, '/')"
    )
    assert (
        match_url_rules(urls_df, rules_df.toDF("action", "host", "path")).count()
        == 100_000
    )
