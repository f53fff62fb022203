"""Revisions of pages, refreshed exports, watched listings and fresh golden checks, on made-up and on stored pages."""
import datetime as dt
import random

import pytest

from quarry.operators import listing as L
from quarry.operators import store as S
from quarry.plans import exports, listings

DAY = dt.timedelta(days=1)
START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
PAGES = "page_id long, url string, fetched_at timestamp, etag string, last_modified string, html string"


def made_up_page(title, date, cves, body, extra=""):
    items = "".join(f'<li><a href="https://www.cve.org/CVERecord?id={c}">{c}</a> flaw' for c in cves)
    return f'<main {extra}><h1>{title}</h1><div class="date">{date}</div><ul>{items}</ul><p>{body}</main>'


def test_a_table_is_replaced_in_one_step(spark, scratch):
    table = f"{scratch}/table"
    assert S.current_table(spark, table) is None
    S.replace_table(spark.range(3), table)
    spark.range(9).write.parquet(f"{table}/version-2/_temporary/0")  # a write that was cut short
    assert S.current_table(spark, table).count() == 3
    assert S.replace_table(S.current_table(spark, table).where("id > 0"), table).count() == 2


def test_watch_ignores_crawls_that_found_nothing(spark):
    found = spark.createDataFrame([(1, "a", "u"), (1, "a", "v"), (2, "a", "u"), (4, "a", "u"), (4, "a", "w"), (1, "b", "u")], "crawl_id long, section string, url string")
    # crawl 3 of section a failed; crawls 2 and 4 have one time, so the number decides
    times = spark.createDataFrame([(c, s, START + d * DAY) for c, s, d in [(1, "a", 5), (2, "a", 7), (3, "a", 9), (4, "a", 7), (1, "b", 1)]], "crawl_id long, section string, at timestamp")
    got = {(r.section, r.url): (r.first_crawl_id, r.last_crawl_id, r.n_crawls, r.listed_now) for r in L.watch(found, times).collect()}
    assert got == {("a", "u"): (1, 4, 3, True), ("a", "v"): (1, 1, 1, False), ("a", "w"): (4, 4, 1, True), ("b", "u"): (1, 1, 1, True)}


def test_watch_covers_all_discovered_urls(spark, odd):
    watched = {(r.section, r.url): r.n_crawls for r in listings.advisory_watch(spark, odd).collect()}
    crawls = {}
    for r in listings.discovered_urls(spark, odd).collect():
        crawls.setdefault((r.section, r.url), set()).add(r.crawl_id)
    assert watched == {k: len(v) for k, v in crawls.items()} and watched


def test_card_file_has_four_columns(spark, odd, scratch):
    rows = listings.listing_cards_export(spark, odd, f"{scratch}/cards")
    lines = spark.read.text(f"{scratch}/cards", wholetext=True).collect()
    assert {r.value.split("\n")[0] for r in lines} == {"title,date,summary,url"}
    assert set(rows.columns) >= {"crawl_id", "section", "page_num", "card_pos", "title", "date", "summary", "url"}
