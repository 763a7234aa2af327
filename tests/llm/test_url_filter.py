"""Tests for URL rule matching and the propagation of block verdicts to aliases."""

import random

import pytest

from cabcart.llm.components import connected_components
from cabcart.llm.queries import URL_RULES
from cabcart.llm.url_filter import classify_urls, extract_page_redirects
from cabcart.workspace import ScratchDir
from tests.comparison import assert_same_rows

PAGE_SCHEMA = "page_id bigint, url string, html string, host string, verdict string"
BLOCKED = "http://example.org/es/1"
ALLOWED = "http://example.org/fr/1"


def make_canonical_link_html(target):
    return f'<head><link rel="canonical" href="{target}"></head>'


@pytest.fixture
def judge(frame):
    def classify_pages(pages, rules=URL_RULES, redirects=None):
        return classify_urls(
            frame(PAGE_SCHEMA, [(*page, "clash", "clash") for page in pages]),
            frame("verdict string, host string, path string", rules),
            redirects and frame("url string, target string", redirects),
        )

    return classify_pages


def test_longest_matching_rule_takes_precedence(judge):
    cases = {
        "https://A.Example.ORG/es/x?y#z": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://example.org?to=/es/": ("example.org", "", None, "allow"),
        "https://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x://Ä.com/de/://b": ("Ä.com", "/de/://b", "com/de/", "block"),
        "://"
        + "a." * 500
        + "com/de/": ("a." * 500 + "com", "/de/", "com/de/", "block"),
        "http://tie.net/a": ("tie.net", "/a", "tie.net/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [
        *URL_RULES,
        ("block", "tie.net", "/"),
        ("allow", "TIE.net", "/"),
        ("block", None, ""),
    ]
    pages = [(page_id, url, None) for url in cases for page_id in (1, 1, None)]
    expected = [(page_id, *cases[url], url, None) for page_id, url, _ in pages]
    assert_same_rows(judge(pages, rules), expected)


def test_block_propagates_to_aliases_unless_explicitly_allowed(judge, no_broadcast):
    pages = [
        (1, "http://a.net/1", make_canonical_link_html(BLOCKED + "#part")),
        (
            2,
            "http://a.net/dir/2",
            "<META HTTP-EQUIV=Refresh content=\"0; URL='../1'\">",
        ),
        (3, "HTTP://A.net/1#top", ""),
        (4, ALLOWED, make_canonical_link_html(BLOCKED)),
        (5, "http://b.net/behind-the-allowed", make_canonical_link_html(ALLOWED)),
        (6, "http://hop.net/40", None),
        (7, "http://c.net/7", make_canonical_link_html("/8")),
        (8, "http://c.net/8", make_canonical_link_html("/7")),
        (9, "http://c.net/9", make_canonical_link_html("http://[broken")),
        (10, None, make_canonical_link_html(BLOCKED)),
    ]
    redirect_chain = [(f"http://hop.net/{hop + 1}", f"/{hop}") for hop in range(40)]
    verdicts_df = judge(
        pages, redirects=[(BLOCKED, "http://hop.net/0"), (None, None), *redirect_chain]
    )
    assert_same_rows(
        verdicts_df.select("page_id", "verdict", "blocked_via"),
        [(page_id, "block", BLOCKED) for page_id in (1, 2, 3, 5, 6)]
        + [(page_id, "allow", None) for page_id in (4, 7, 8, 9, 10)],
    )


def test_redirect_extraction_ignores_comments_scripts_and_unrelated_tags(frame):
    html = (
        f"<!-- {make_canonical_link_html('/comment')} --><script>'{make_canonical_link_html('/script')}'</script>"
        '<link rel=stylesheet href="/canonical"><a rel="canonical" href="/anchor">'
        + "<p>filler" * 50_000
        + "<link data-href='/no' href='/yes?a=1&amp;b=2' REL='nofollow Canonical'/>"
    )
    redirects_df = extract_page_redirects(
        frame("url string, html string", [("u", html)])
    )
    assert_same_rows(redirects_df, [("u", "/yes?a=1&b=2")])


def test_handles_empty_pages_or_rules(judge):
    assert judge([]).isEmpty()
    assert judge([(1, BLOCKED, "")], rules=[]).first().verdict == "allow"


def test_connected_components_match_naive_set_merging(spark, frame, no_broadcast):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1100), 100)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    edges += [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(2000, 2200))]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    with ScratchDir(spark, "test") as scratch:
        result_df = connected_components(
            frame("a int, b int", [*edges, (1, None)]), scratch
        )
        assert_same_rows(
            result_df,
            [(n, min(nodes)) for n, nodes in components.items() if n > min(nodes)],
        )
