from threadpulse.llm.url_rules import PLACE_RULES, SPAM_RULES, RuleIndex, UrlRule, judge_urls, split_address


def plain_place(host, path, rules):
    """Longest fitting place rule, tried one by one."""
    best = None
    for r in rules:
        if r.place is None:
            continue
        name, _, rest = r.place.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + rest):
            if best is None or len(r.place) > len(best.place):
                best = r
    return best


URLS = [
    "http://A.Example.com/en/1?x#y", "https://www.example.com/en/", "https://x.www.example.com/en/2", "http://notexample.com/en/",
    "http://b.net/es/9", "http://b.net/ES/9", "http://net/fr/", "http://b.net/frx/", "no scheme", "", None, "x://", "http://com",
    "http://example.com?/en/", "a://b.net/fr/://c.com/", "http://cheap-pills.org/a", "http://shop.org/Online_Pharmacy/1",
    "http://cheaper-pills.org/a", "http://casino.com/a", "http://\u00c9.com/en/", "http://h.com:80/en/" + "x" * 50_000,
]


def test_place_rules_match_a_plain_search(spark):
    rows = spark.createDataFrame([(i, u, i) for i, u in enumerate(URLS * 2)], "page_id long, url string, host long")
    got = {r["page_id"]: r for r in judge_urls(rows).collect()}
    assert len(got) == 2 * len(URLS)
    for i, url in enumerate(URLS * 2):
        host, path = split_address(url)
        best = plain_place(host, path, PLACE_RULES)
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, best.place if best else None)
        if best:
            assert got[i]["verdict"] == best.verdict
    verdict = {u: got[i]["verdict"] for i, u in enumerate(URLS)}
    assert verdict["http://cheap-pills.org/a"] == verdict["http://shop.org/Online_Pharmacy/1"] == "block"
    assert verdict["http://cheaper-pills.org/a"] == verdict[None] == "allow"
    assert split_address("HTTP://EX.com?q") == ("ex.com", "")


def test_index_changes_no_verdict():
    """Filing under a rare word, a common word or none finds the same rules."""
    rules = PLACE_RULES + SPAM_RULES + (UrlRule("block", r"\d{9}", ()),)
    plain = RuleIndex([UrlRule(r.verdict, r.pattern, (), r.place) for r in rules], {})
    for counts in ({}, {"com": 0, "example": 9, "en": 5}, {"com": 9}):
        index = RuleIndex(rules, counts)
        for url in [*URLS, "http://a.org/123456789"]:
            assert index.judge(*split_address(url)) == plain.judge(*split_address(url))


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
