from vaultline.llm import queries, url_filter

RULES = [("org/", "allow"), ("bad.org/", "block"), ("bad.org/good", "allow"), ("com/shop", "block")]


def test_hosts_paths_and_longest_rule(spark):
    urls = ["http://A.Org/x?q#f", "https://www.bad.org", "https://bad.org/", "https://bad.org/goods?/", "x://notbad.org/y",
            None, "", "no scheme/org/", "https://a.com/shop/1#://b.org/", "https://É.com?x"]
    rows = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id BIGINT, url STRING"), RULES)
    found = {r.page_id: (r.host, r.path, r.rule) for r in rows.collect()}
    assert found == {0: ("a.org", "/x", "org/"), 1: ("www.bad.org", "", None), 2: ("bad.org", "/", "bad.org/"),
                     3: ("bad.org", "/goods", "bad.org/good"), 4: ("notbad.org", "/y", "org/"), 5: ("", "", None),
                     6: ("", "", None), 7: ("", "", None), 8: ("a.com", "/shop/1", "com/shop"), 9: ("É.com", "", None)}


def test_unruled_urls_are_judged_by_how_they_read(spark):
    rows = []
    for i in range(400):
        rows += [(4 * i, f"http://garden{i % 9}.org/plants/rose-{i}"), (4 * i + 1, f"http://x{i % 7}.com/shop/cheap-pills-{i}"),
                 (4 * i + 2, f"http://meadow.net/plants/tulip-{i}"), (4 * i + 3, f"http://zz.net/cheap-pills/{i}")]
    pages = spark.createDataFrame([*rows, rows[2]], "page_id BIGINT, url STRING")
    judged = url_filter.filter_urls(pages, RULES).where("rule IS NULL").collect()
    right = [r.verdict == ("allow" if r.page_id % 4 == 2 else "block") for r in judged]
    assert len(right) == 801 and sum(right) / len(right) > 0.95


def test_nothing_to_learn_from_and_empty_table(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id BIGINT, url STRING")
    assert [r.verdict for r in url_filter.filter_urls(pages, RULES).collect()] == ["allow"]
    assert url_filter.filter_urls(pages.where("page_id = 2"), RULES).count() == 0


def test_the_rules_for_pages_block_and_allow_as_listed(spark, tmp_path):
    # Made-up URLs, one or two for each rule.
    verdicts = {"https://a.org/x": "allow", "https://example.org/es/x": "block", "https://example.org/en/1": "block",
                "https://www.example.org/en/12": "block", "https://example.org/en/2": "allow", "https://a.com/fr/x": "allow",
                "https://a.com/de/x": "block"}
    spark.createDataFrame(list(enumerate(verdicts)), "page_id BIGINT, url STRING").write.parquet(f"{tmp_path}/pages.parquet")
    found = queries.filter_page_urls(spark, str(tmp_path)).where("rule IS NOT NULL").collect()
    assert {r.page_id: r.verdict for r in found} == dict(enumerate(verdicts.values()))
