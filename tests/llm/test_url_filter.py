"""Address rules against plain string tests, and the learned verdicts on held-out pages."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from careledger.llm.url_filter import RULES, Rule, entropy, judge_urls, page_verdicts, split_url

#: Made-up addresses with hosts and paths that just fit a rule or just miss it.
ADDRESSES = [
    "http://example.org/es/1", "https://A.Example.ORG/es/", "http://example.org/en/1", "http://example.org/en/2", "http://badexample.org/es/",
    "http://example.org", "http://example.org?x=/es/", "http://org/", "http://x.com/fr/a?b=1#c", "http://x.com/de/", "http://x.com/DE/", "http://com/de",
    "http://x.net/de/", "x.org/es/", "", None, "://", "://.org/", "http://x.com/de/://y.org/", "http://ÉX.org/é", "http://x.com:80/de/", "a\nb://x.com/de/\n"]


def plain_rule(url):
    """Host, path and the name of the rule of one address."""
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [r for r in RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    return host, path, max((r.name for r in fitting), key=len, default=None)


def test_rules_fit_hosts_and_subdomains(spark, scratch_dir):
    rows = [(i, url, "x") for i, url in enumerate(ADDRESSES)] + [(0, ADDRESSES[0], "x"), (None, "http://a.net/", "x")]
    spark.createDataFrame(rows, "page_id long, url string, rule string").write.parquet(f"{scratch_dir}/pages.parquet")
    found = page_verdicts(spark, scratch_dir).collect()
    verdicts = {rule.name: rule.verdict for rule in RULES}
    expected = Counter((page, *plain_rule(url)) for page, url, _ in rows)
    assert Counter((r.page_id, r.host, r.path, r.rule) for r in found) == expected
    assert all(r.verdict == verdicts[r.rule] if r.rule else r.verdict in ("allow", "block") for r in found)


@pytest.mark.parametrize(("verdict", "others"), [("allow", "allow"), ("block", "block")])
def test_rules_of_one_kind_decide_the_rest(spark, verdict, others):
    pages = spark.createDataFrame([(1, "http://a.org/"), (2, "http://a.net/")], "page_id long, url string")
    assert {r.verdict for r in judge_urls(pages, [Rule("org", "/", verdict)]).collect()} == {others}


def test_without_labels_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages).collect()] == ["allow"]
    assert judge_urls(pages.limit(0)).collect() == []


def test_model_judges_unlabelled_pages_like_labelled_ones(spark):
    """Made-up pages: long addresses full of digits are bad, whatever the host; rules know half of the hosts."""
    rng = random.Random(5)
    rows, bad = [], set()
    for i in range(1500):
        spam = rng.random() < 0.4
        host = f"{'s' if spam else 'g'}{rng.randrange(2) * 10 + rng.randrange(10):02d}.site"
        tail = "".join(rng.choices("0123456789", k=30)) + "?a=1&b=2&c=3" if spam else "".join(rng.choices("abcdef", k=8))
        rows.append((i, f"http://www.{host}/page/{tail}"))
        bad |= {i} if spam else set()
    rules = [Rule(f"{kind}{k:02d}.site", "/", verdict) for kind, verdict in (("s", "block"), ("g", "allow")) for k in range(10)]
    judged = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule is null").collect()
    right = sum((r.verdict == "block") == (r.page_id in bad) for r in judged)
    assert len(judged) > 500 and right / len(judged) > 0.95


def test_entropy_of_characters(spark):
    texts = ["", "a", "aaaa", "abab", "🙂a🙂b", "a\n\n", "x" * 20_000 + "y"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", entropy(F.col("t")).alias("e")).collect()
    for text, bits in found:
        assert bits == pytest.approx(-sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()), abs=1e-9)


def test_null_addresses_have_no_host(spark):
    assert spark.range(1).select(*split_url(F.lit(None).cast("string"))).first()[:] == ("", "")
