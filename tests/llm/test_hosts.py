from itertools import product

import numpy as np
import pytest

from tests.llm.support import collect_by_id, pages
from tests.support import values
from tillhouse.llm import hosts
from tillhouse.llm.queries import URL_RULES


def outcomes(spark, host_counts):
    rows = [
        (f"https://{host}/{i}", None if not n_labeled else i < n_bad)
        for host, (n_bad, n_labeled) in host_counts.items()
        for i in range(max(n_labeled, 1))
    ]
    return spark.createDataFrame(rows, "url string, bad boolean")


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "http://example.com/de/\n"
        + "x"
        * 9999: (
            "example.com",
            "/de/\n" + "x" * 9999,
            "example.com/de/",
            "block",
        ),
        "a/b://org/fr/://net/": ("org", "/fr/://net/", "org/fr/", "allow"),
        "://É.example#/": ("É.example", "", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = pages(spark, [(i, url, None) for i, url in enumerate(expected)])
    results = collect_by_id(
        hosts.classify_urls(pages_df, hosts.derive_weak_labels(pages_df), URL_RULES)
    )
    assert [results[i][1:5] for i in range(len(expected))] == list(expected.values())


def test_hosts_with_few_labels_shrink_toward_domain_prior(spark):
    host_counts = {f"h{i}.good{i % 4}.example": (i % 3, 30) for i in range(20)}
    host_counts |= {f"h{i}.spam.example": (28 + i % 3, 30) for i in range(8)}
    host_counts |= {"unlucky.good1.example": (1, 1), "rogue.good2.example": (380, 400)}
    query_hosts = ["unlucky.good1", "rogue.good2", "new.spam", "new.good3", "h2.good2"]
    pages_df = pages(
        spark,
        [(i, f"http://{name}.example/", "") for i, name in enumerate(query_hosts)],
    )
    results = collect_by_id(hosts.classify_urls(pages_df, outcomes(spark, host_counts)))
    assert [results[i].verdict for i in range(5)] == [
        "allow",
        "block",
        "block",
        "allow",
        "allow",
    ]
    assert results[3].bad_share < results[0].bad_share < 0.5
    assert results[1].bad_share == pytest.approx(0.95, abs=0.05)


def test_lower_bound_approximates_sampled_beta_quantile(spark):
    beta_params = [
        (n_pages * bad_rate, n_pages * (1 - bad_rate))
        for n_pages, bad_rate in product(
            [2, 3, 8, 50, 1e9], [1e-6, 0.02, 0.3, 0.6, 0.8, 0.95, 0.9999]
        )
    ]
    params_df = spark.createDataFrame(beta_params, "alpha double, beta double")
    rng = np.random.default_rng(0)
    for a, b, bound in hosts.with_lower_bound(params_df, 0.95).collect():
        assert bound == pytest.approx(
            np.quantile(rng.beta(a, b, 1_000_000), 0.05), abs=0.005
        )


def test_registered_domains_and_suffixes(spark):
    expected = {
        "a.b.example.co.uk": ("example.co.uk", "co.uk"),
        "shop.example.com.sg": ("example.com.sg", "com.sg"),
        "www.example.github.io": ("example.github.io", "github.io"),
        "me@www.example.org.:8080": ("example.org", "org"),
        "192.0.2.7": ("192.0.2.7", ""),
        "localhost": ("localhost", "localhost"),
    }
    reputation_df = hosts.compute_host_reputation(
        outcomes(spark, dict.fromkeys(expected, (0, 0)))
    )
    assert {
        host: (row.domain, row.suffix)
        for host, row in collect_by_id(reputation_df).items()
    } == expected


def test_weak_labels_use_visible_text(spark):
    rows = [
        (1, "http://a.example/", "<script>$$$$$$$$</script><p>Plain words!</p>"),
        (2, "http://b.example/", "<p>Buy!!! now!!!</p>"),
        (3, "http://casino.example/", ""),
        (4, None, None),
    ]
    labels_df = hosts.derive_weak_labels(pages(spark, rows))
    assert [is_bad for _, is_bad in values(labels_df)] == [None, False, True, True]


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    pages_df = pages(spark, [(1, "x://net/", "")] * 2 + [(None, "x://net/", None)])
    result_df = hosts.classify_urls(pages_df, outcomes(spark, {}), URL_RULES)
    assert values(result_df, "page_id", "verdict") == [
        (None, "block"),
        (1, "block"),
        (1, "block"),
    ]
    assert hosts.classify_urls(pages(spark, []), outcomes(spark, {})).count() == 0
