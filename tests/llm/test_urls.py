"""Tests for URL rule matching against a brute-force reference that tries every rule on every URL."""

from __future__ import annotations

import re
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_executed_plan, make_df
from tillhouse.llm.urls import RULES_SCHEMA, apply_url_rules

HOSTS = [
    "test",
    "a.test",
    "b.a.test",
    "aa.test",
    "c.b.a.test",
    "a.test.example",
    "É.test",
]
PATHS = ["", "/", "/x", "/x/", "/xy/z", "/X/", "/é/z"]


def lower(host: str) -> str:
    return host.encode().lower().decode()


def reference_verdict(url: str | None, rules: list[tuple]) -> tuple:
    address = re.split("[?#]", (url or "").partition("://")[2])[0]
    host = lower(address.partition("/")[0])
    path = "".join(address.partition("/")[1:])
    matches = [
        (
            len(domain + path_prefix),
            verdict == "block",
            len(domain),
            domain + path_prefix,
            verdict,
        )
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return url, host, path, *(max(matches)[3:] if matches else (None, "allow"))


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_longest_matching_rule_wins_despite_hash_prefix_collisions(spark, prefix_bytes):
    rng = Random(1)
    host_paths = list(product(HOSTS, PATHS))
    rules = [
        (rng.choice(["allow", "block"]), *host_path)
        for host_path in rng.choices(host_paths, k=25)
    ]
    ignored_rules = [
        ("block", None, "/"),
        (None, "test", "/"),
        ("block", "tes", "t/"),
        ("block", "", ""),
    ]
    urls = [
        f"https://{host}{path}{suffix}"
        for host, path in host_paths
        for suffix in ("", "?/x/", "#a://b")
    ]
    urls += [
        None,
        None,
        "",
        "a.test/x",
        "://",
        "HTTP://B.A.TEST/x/",
        "x://a.test:80/x\n/",
    ]
    urls += ["http://" + "b." * 20_000 + "a.test" + "/x" * 20_000]

    pages = make_df(spark, "url string", zip(urls)).withColumns(
        {name: F.lit("mine") for name in ("Host", "verdict", "digest", "winner")}
    )
    result = apply_url_rules(
        pages,
        make_df(spark, RULES_SCHEMA, rules + ignored_rules),
        prefix_bytes=prefix_bytes,
    )
    assert_rows_equal(
        result.drop("digest", "winner"), [reference_verdict(url, rules) for url in urls]
    )
    plan = get_executed_plan(result)
    assert re.search(r"Join \[prefix#\d+\], \[prefix#\d+\]", plan)
    assert not re.search("Python|NestedLoop|Cartesian", plan)


def test_handles_empty_pages_or_rules(spark):
    pages = make_df(spark, "url string", [("x://a.test",)])
    rules = [("allow", "TEST", None)]
    assert (
        apply_url_rules(pages, make_df(spark, RULES_SCHEMA, []), "block")
        .first()
        .verdict
        == "block"
    )
    assert (
        apply_url_rules(pages, make_df(spark, RULES_SCHEMA, rules), "block")
        .first()
        .rule
        == "test"
    )
    assert (
        apply_url_rules(pages.limit(0), make_df(spark, RULES_SCHEMA, rules)).collect()
        == []
    )
