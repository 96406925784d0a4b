"""URL parts, the curated list, and rules learned from it. The addresses are made up for the test."""

from strata.llm.url_filter import judge_urls

RULES = {("good.test", "/"): "allow", ("good.test", "/ads/"): "block", ("bad.test", "/"): "block"}


def test_parts_and_longest_rule(spark):
    urls = ["http://A.Good.test/ads/1?x=1", "https://good.test/news#a", "good.test/ads/", None, "x://", "http://notgood.test/ads/", "https://good.test", "a://b://c/d"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule) for r in judge_urls(pages, RULES).collect()}
    assert found == {0: ("a.good.test", "/ads/1", "good.test/ads/"), 1: ("good.test", "/news", "good.test/"), 2: ("", "", None), 3: ("", "", None),
                     4: ("", "", None), 5: ("notgood.test", "/ads/", None), 6: ("good.test", "", None), 7: ("b:", "//c/d", None)}


def test_learned_rules_judge_the_rest(spark):
    rows = [f"http://h{i % 7}.bad.test/pills/{i}" for i in range(60)] + [f"http://h{i % 7}.good.test/news/{i}" for i in range(60)]
    rows += ["http://other.example/pills/9", "http://other.example/news/9", "http://other.example/new"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(rows)], "page_id long, url string, verdict string")
    found = {r.page_id: r for r in judge_urls(pages, RULES).collect()}
    assert found[120].verdict == "block" and "path:pills" in found[120].learned and found[121].verdict == "allow"
    assert found[122].verdict == "allow" and found[122].learned is None
    assert len(found) == len(rows)


def test_without_pages_or_labels(spark):
    pages = spark.createDataFrame([(1, "http://nobody.example/a"), (1, None)], "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages, RULES).collect()] == ["allow", "allow"]
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_many_tokens_that_come_together_are_mined_as_one(spark):
    """A shop's addresses share 40 query keys; an address with any of them is judged alike."""
    keys = "&".join(f"k{chr(97 + i // 26)}{chr(97 + i % 26)}=1" for i in range(40))
    rows = [f"http://bad.test/shop/{i}?{keys}" for i in range(30)] + [f"http://good.test/news/{i}" for i in range(30)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*rows, "http://x.example/?kbb=2", "http://x.example/?new=2"])], "page_id long, url string")
    found = {r.page_id: r for r in judge_urls(pages, RULES).collect()}
    assert (found[60].verdict, found[60].learned) == ("block", ["key:kbb"]) and (found[61].verdict, found[61].learned) == ("allow", None)
