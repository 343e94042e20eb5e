"""Test URL rule matching against a brute-force check of every rule on every URL."""

import random

from metropanel.llm import queries, queries_sql
from metropanel.llm.urls import apply_url_rules
from tests.builders import make_df, sort_rows, largest_partition_share, collect_sorted
from tests.compare import assert_matches_sql
from tests.llm.corpus import with_extra_columns, get_executed_plan


def make_pages(urls):
    return make_df("page_id long, url string", enumerate(urls))


def rules(rows=queries.URL_RULES):
    return make_df("host string, path string, verdict string", rows)


def test_parses_and_matches_edge_case_urls():
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/1": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "https://example.org": ("example.org", "", None, "allow"),
        "https://example.org?to=/es/": ("example.org", "", None, "allow"),
        "HTTP://WWW.ÉX.Example.ORG/es/A?b#c": (
            "www.Éx.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://example.org/en/19#x://a.com/de/": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "https://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "a\nb://com/de/\nx": ("com", "/de/\nx", "com/de/", "block"),
        f"x://{'a.' * 50_000}com/fr/": (
            f"{'a.' * 50_000}com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
    }
    verdicts_df = apply_url_rules(with_extra_columns(make_pages(cases)), rules())
    assert verdicts_df.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert collect_sorted(verdicts_df) == [
        (page_id, *expected) for page_id, expected in enumerate(cases.values())
    ]


def test_rule_matching_agrees_with_brute_force(configure):
    configure("spark.sql.shuffle.partitions", "13")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(1)

    def make_random_address():
        labels = rng.choices(["a", "b", "ab", "a-b", "1", "é"], k=rng.randint(1, 4))
        return ".".join(labels), "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rule_rows = [
        (*make_random_address(), rng.choice(["allow", "block"])) for _ in range(200)
    ]
    addresses = [make_random_address() for _ in range(1500)]

    def get_expected_match(host, path):
        matching_rules = [
            rule
            for rule in rule_rows
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (
            (best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (None, "block")
        )

    verdicts_df = apply_url_rules(
        make_pages(f"http://{host}{path}" for host, path in addresses),
        rules(rule_rows),
        default="block",
    )
    assert collect_sorted(verdicts_df) == [
        (page_id, *address, *get_expected_match(*address))
        for page_id, address in enumerate(addresses)
    ]


def test_handles_incomplete_rules_duplicate_pages_and_empty_inputs():
    duplicate_pages_df = make_df(
        "page_id long, url string", [(None, "http://a.b/c")] * 2
    )
    incomplete_rules_df = rules(
        [(None, "/c", "allow"), ("a.b", "/c", None), ("B", None, "block")]
    )
    assert collect_sorted(
        apply_url_rules(duplicate_pages_df, incomplete_rules_df)
    ) == sort_rows([(None, "a.b", "/c", "b", "block")] * 2)
    assert (
        collect_sorted(
            apply_url_rules(duplicate_pages_df, rules([])), "rule", "verdict"
        )
        == [(None, "allow")] * 2
    )
    assert collect_sorted(apply_url_rules(make_pages([]), rules())) == []


def test_hot_host_avoids_partition_skew_without_broadcast():
    verdicts_df = apply_url_rules(
        make_pages(["https://example.org/es/"] * 3000), rules()
    )
    assert largest_partition_share(verdicts_df) < 0.3
    assert set(collect_sorted(verdicts_df, "verdict")) == {("block",)}
    assert "Broadcast" not in get_executed_plan(verdicts_df)


def test_query_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        queries.url_verdicts(spark, medium_data), medium_data, queries_sql.URL_VERDICTS
    )
