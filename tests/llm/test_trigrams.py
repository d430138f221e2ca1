"""Trigram queries against texts that match, and work that grows with the input on extreme texts and pages."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatledger.llm import main_text, secret_scan
from chatledger.llm.trigrams import mandatory_trigrams

PATTERNS = [r.pattern for r in secret_scan.BASE_RULES + secret_scan.MORE_RULES] + [
    "(abc|de.fgh|ijklm+)n", "x(foo){2,3}bar?baz", "(?i)Key-[A-C0-2]{2}end", "a*bcd|efg", "(one|two|three)?four", r"\bid=\d+;name=xyz", "(ab(cd|ef)+gh)+", "[^a]bcde|[a-z]xyz"]


@pytest.mark.parametrize("pattern", PATTERNS)
def test_every_match_satisfies_the_query(pattern):
    query = mandatory_trigrams(pattern)

    @settings(max_examples=60, deadline=None, database=None)
    @given(st.from_regex(re.compile(pattern, re.ASCII)))
    def holds(text):
        lower = text.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
        assert all(any(all(t in lower for t in part) for part in clause) for clause in query)

    holds()


def test_queries():
    assert mandatory_trigrams("gh[ps]_[a-z]+") == [[["ghp", "hp_"], ["ghs", "hs_"]]]
    assert mandatory_trigrams(r"\bab(?=c)cd") == [[["abc", "bcd"]]]
    assert mandatory_trigrams("Abcd.*(xyz|uvw)") == [[["abc", "bcd"]], [["uvw"], ["xyz"]]]
    # Nothing is sure of these; the last four are Java's alone, or mean something else there.
    for pattern in ("", "ab.cd", "(abc)?", "abc|d", "[a-z]{30}", r"\Qabc\E", "[a-z&&[^b]]cde", "(?iu)skype", r"\p{L}abc"):
        assert mandatory_trigrams(pattern) == []


def test_a_rule_without_trigrams_or_matches(spark):
    # Made-up texts; the second rule can only be searched for in full.
    docs = spark.createDataFrame([(1, "pin 12-34 and code:xyz"), (2, "code xyz"), (3, None)], "doc_id long, text string")
    rules = (secret_scan.SecretRule("code", "code:[a-z]+"), secret_scan.SecretRule("pin", "[0-9]{2}-[0-9]{2}"))
    found = {r["doc_id"]: [(s["start"], s["end"], s["kind"]) for s in r["secrets"]] for r in secret_scan.find_secrets(docs, rules).collect()}
    assert found == {1: [(4, 9, "pin"), (14, 22, "code")], 2: [], 3: []}


@pytest.mark.parametrize("n", [127, 128, 129, 40_000])
def test_many_secrets_in_one_text(spark, n):
    docs = spark.createDataFrame([(1, "token=abcdef token=abc " * n)], "doc_id long, text string")
    began = time.time()
    spans = secret_scan.find_secrets(docs, secret_scan.BASE_RULES).select(F.explode("secrets").alias("s")).select("s.start", "s.end").collect()
    assert [tuple(s) for s in spans] == [(23 * i, 23 * i + 12) for i in range(n)]
    assert time.time() - began < 30  # copying the list for each match would take minutes


@pytest.mark.parametrize("tag", ["div", "header"])
def test_deeply_nested_pages(tag):
    began = time.time()
    assert main_text.extract(f"<{tag}>" * 50_000 + "x" + "</b>" * 50_000) == ("x" if tag == "div" else "")
    assert time.time() - began < 20
