"""Listing walks, card rows and quote rows against a brute-force walk over html.parser trees."""
import re
from collections import Counter
from urllib.parse import urljoin

import pyarrow.parquet as pq
import pytest

from quarry.operators import listing as L
from quarry.plans import listings
from quarry.sources.tables import read_table
from tests.html_reference import parse

ROOT = "https://www.advisories.example"
ALLOW = re.compile(r"https://www\.advisories\.example/news-events/"
                   r"(alerts|cybersecurity-advisories|ics-advisories)/[0-9]{4}/[0-9]{2}/[0-9]{2}/.+", re.S)


def _inside(node, tag, cls):
    p = node.parent
    while p is not None:
        if p.tag == tag and cls in p.classes():
            return True
        p = p.parent
    return False


def _has_next(root, page_num):
    for a in root.walk():
        if a.tag != "a":
            continue
        if _inside(a, "li", "c-pager__item") and a.attrs.get("href") == f"?page={page_num + 1}":
            return True
        if _inside(a, "li", "pager__item--next") or _inside(a, "li", "next"):
            return True
    return False


def _first(node, pred):
    return next((n for n in node.walk() if pred(n)), None)


def _pages(table_dir, name, keys):
    rows = pq.read_table(f"{table_dir}/{name}.parquet").to_pylist()
    out = {}
    for r in rows:
        out[tuple(r[k] for k in keys)] = r["html"]
    return out


def _walk(pages, listing_keys, start, stop_of):
    """Pages kept per listing: consecutive from start, usable html, until a stop page."""
    by_listing = {}
    for key, html in pages.items():
        by_listing.setdefault(key[:-1], {})[key[-1]] = html
    kept = {}
    for lst, pg in by_listing.items():
        n, state = start, {}
        while n in pg and pg[n] is not None:
            stop = stop_of(lst, n, pg[n], state)
            kept.setdefault(lst, []).append((n, state.get("last")))
            if stop:
                break
            n += 1
    return kept


@pytest.fixture(scope="module")
def listing_pages(sf001):
    return _pages(sf001, "listing_html", ["crawl_id", "section", "page_num"])


def test_discovery_walk(spark, sf001, listing_pages):
    found = {}

    def stop_of(lst, n, html, state):
        root = parse(html)
        seen = state.setdefault("seen", [])
        new = 0
        for card in root.walk():
            if (card.tag == "div" and "views-row" in card.classes()) or card.tag == "article":
                a = _first(card, lambda x: x.tag == "a" and "href" in x.attrs)
                if a is None:
                    continue
                url = urljoin(ROOT, a.attrs["href"])
                if ALLOW.fullmatch(url) and url not in seen:
                    seen.append(url)
                    found[lst + (url,)] = (n, len(seen))
                    new += 1
        state["last"] = "no_new_url" if new == 0 else ("no_next" if not _has_next(root, n) else "")
        return new == 0 or not _has_next(root, n)

    kept = _walk(listing_pages, 2, 0, stop_of)
    got = {(r.crawl_id, r.section, r.url): (r.first_page, r.seq) for r in listings.discovered_urls(spark, sf001).collect()}
    assert got == found
    got_pages = {(r.crawl_id, r.section, r.page_num): r.stop for r in listings.pagination_prefix(spark, sf001).collect()}
    want_pages = {}
    for lst, pages in kept.items():
        for i, (n, reason) in enumerate(pages):
            last = i == len(pages) - 1
            want_pages[lst + (n,)] = (reason or "gap") if last else ""
    assert got_pages == want_pages


def test_card_rows(spark, sf001, listing_pages):
    rows = {}

    def stop_of(lst, n, html, state):
        root = parse(html)
        views = [c for c in root.walk() if c.tag == "div" and "views-row" in c.classes()]
        cards = views or [c for c in root.walk() if c.tag == "article"]
        count = 0
        for pos, card in enumerate(cards, 1):
            a = _first(card, lambda x: x.tag == "a")
            if a is None or "href" not in a.attrs:
                continue
            t = _first(card, lambda x: x.tag == "time") or _first(
                card, lambda x: x.tag == "span" and "date-display-single" in x.classes())
            s = _first(card, lambda x: x.tag == "p") or _first(
                card, lambda x: x.tag == "div" and "field--name-body" in x.classes())
            href = a.attrs["href"]
            rows[lst + (n, pos)] = (a.glued(), t.glued() if t else "", s.glued() if s else "",
                                    href if href.startswith("http") else ROOT + href)
            count += 1
        return count == 0 or not _has_next(root, n)

    _walk(listing_pages, 2, 0, stop_of)
    got = {(r.crawl_id, r.section, r.page_num, r.card_pos): (r.title, r.date, r.summary, r.url)
           for r in listings.listing_cards_export(spark, sf001).collect()}
    assert got == rows


def test_quote_rows(spark, sf001):
    pages = _pages(sf001, "quote_html", ["crawl_id", "page_num"])
    rows = {}

    def stop_of(lst, n, html, state):
        root = parse(html)
        kept = 0
        for block in [b for b in root.walk() if b.tag == "div" and "quote" in b.classes()]:
            text = _first(block, lambda x: x.tag == "span" and "text" in x.classes())
            author = _first(block, lambda x: x.tag == "small" and "author" in x.classes())
            if text is None or author is None:
                continue
            kept += 1
            tags = [a.glued() for a in block.walk() if a.tag == "a" and "tag" in a.classes() and _inside(a, "div", "tags")]
            about = _first(block, lambda x: x.tag == "a" and (x.attrs.get("href") or "").startswith("/author/"))
            rows[lst + (n, kept)] = (text.glued(), author.glued(), ", ".join(tags),
                                     "https://quotes.example" + about.attrs["href"] if about else "")
        nxt = any(a.tag == "a" and _inside(a, "li", "next") for a in root.walk())
        return kept == 0 or not nxt

    _walk(pages, 1, 1, stop_of)
    got = {(r.crawl_id, r.page_num, r.quote_pos): (r.quote, r.author, r.tags, r.author_about)
           for r in listings.quotes_export(spark, sf001).collect()}
    assert got == rows


def _cards(root):
    return [n for n in root.walk() if (n.tag == "div" and "views-row" in n.classes()) or n.tag == "article"]


def test_cards_per_page_and_next_links(spark, sf001, listing_pages):
    want_counts, want_next = {}, {}
    for key, html in listing_pages.items():
        if html is None:
            continue
        root = parse(html)
        views = sum(1 for n in root.walk() if n.tag == "div" and "views-row" in n.classes())
        arts = sum(1 for n in root.walk() if n.tag == "article")
        want_counts[key] = (views, arts, views if views > 0 else arts)
        want_next[key] = _has_next(root, key[2])
    got_counts = {(r.crawl_id, r.section, r.page_num): (r.n_views_rows, r.n_articles, r.cards)
                  for r in listings.cards_per_page(spark, sf001).collect()}
    got_next = {(r.crawl_id, r.section, r.page_num): r.has_next
                for r in listings.listing_has_next(spark, sf001).collect()}
    assert got_counts == want_counts
    assert got_next == want_next


def test_card_gaps(spark, sf001, listing_pages):
    want = set()
    for key, html in listing_pages.items():
        if html is None:
            continue
        for pos, card in enumerate(_cards(parse(html)), start=1):
            a = _first(card, lambda n: n.tag == "a")
            if a is None:
                want.add(key + (pos, "no_link"))
            elif "href" not in a.attrs:
                want.add(key + (pos, "no_href"))
            elif not ALLOW.fullmatch(urljoin(ROOT, a.attrs["href"])):
                want.add(key + (pos, "not_allowed"))
    got = {(r.crawl_id, r.section, r.page_num, r.card_pos, r.problem)
           for r in listings.listing_card_gaps(spark, sf001).collect()}
    assert got == want


def test_cap_keeps_first_urls_of_each_listing(spark, sf001):
    found = {(r.crawl_id, r.section, r.seq): r.url for r in listings.discovered_urls(spark, sf001).collect()}
    capped = {(r.crawl_id, r.section, r.seq): r.url for r in listings.cap_urls(spark, sf001, 3).collect()}
    uncapped = {(r.crawl_id, r.section, r.seq): r.url for r in listings.cap_urls(spark, sf001).collect()}
    assert capped == {k: v for k, v in found.items() if k[2] <= 3}
    assert uncapped == found


def test_frontier_against_stored_pages(spark, sf001):
    found = [(r.crawl_id, r.section, r.seq, r.url) for r in listings.discovered_urls(spark, sf001).collect()]
    pages = pq.read_table(f"{sf001}/advisory_html.parquet", columns=["page_id", "url", "fetched_at", "html"]).to_pylist()
    latest = {}
    for p in pages:
        if p["html"]:
            best = latest.get(p["url"])
            if best is None or (p["fetched_at"], p["page_id"]) > (best["fetched_at"], best["page_id"]):
                latest[p["url"]] = p
    want_pages = {(c, s, q, u, latest[u]["page_id"]) for c, s, q, u in found if u in latest}
    got_pages = {(r.crawl_id, r.section, r.seq, r.url, r.page_id)
                 for r in listings.frontier_pages(spark, sf001).collect()}
    assert got_pages == want_pages
    listings_of = {}
    for c, s, _, u in found:
        listings_of.setdefault(u, set()).add((c, s))
    want_missing = {(u, len(ls)) for u, ls in listings_of.items() if u not in latest}
    got_missing = {(r.url, r.n_listings) for r in listings.frontier_missing(spark, sf001).collect()}
    assert got_missing == want_missing


@pytest.mark.parametrize("cap", [0, 1, 3])
def test_walks_end_at_the_page_cap(spark, sf001, cap):
    listing, quote = (read_table(spark, sf001, name) for name in ("listing_html", "quote_html"))
    pages = max(cap, 1)  # the first page is always read
    for walk, table, last in ((L.listing_cards, listing, pages - 1), (L.quotes, quote, pages)):
        full = walk(table)
        want = Counter(map(str, full.filter(full.page_num <= last).collect()))
        assert want and Counter(map(str, walk(table, max_pages=cap).collect())) == want
    found = L.discovery(listing)[1]
    kept, capped = L.discovery(listing, max_pages=cap)
    assert {tuple(r) for r in capped.collect()} == {tuple(r) for r in found.filter(found.first_page < pages).collect()}
    assert {r.stop for r in kept.filter(kept.page_num == pages - 1).collect()} >= {"page_cap"}
