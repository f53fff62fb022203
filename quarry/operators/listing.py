"""Listing and quote pages: cards, pager links, discovery with the stop rules, quote blocks.

Pages are keyed by their listing and page number. Fields of a card or block ("its first a", "its
first time element") are found with one forward-looking window: for every token, the next
element of a kind at or after it; a card's field is that element when it starts before the card
ends. Walking a listing (stop at a gap, at a page without new URLs or without a next link) is a
window over one summary row per page, and first-seen numbering is a running sum of per-page
counts plus a rank inside the page, so no listing is ever sorted as a whole in one task.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import QUOTES_ROOT, SITE_ROOT, allowlisted, resolve_url
from quarry.operators.html import (element_texts, has_class, inside_any, materialized, owner, page_nodes,
                                   text_at, texts_by_start)

LISTING_KEY = ["crawl_id", "section", "page_num"]
LISTING = ["crawl_id", "section"]
QUOTE_KEY = ["crawl_id", "page_num"]
QUOTE_LISTING = ["crawl_id"]

_UNB, _CUR = Window.unboundedPreceding, Window.currentRow


def usable(pages: DataFrame, keys: list[str]) -> DataFrame:
    """One row per page key (copies collapse map-side), html present."""
    return pages.filter(F.col("html").isNotNull()).dropDuplicates(keys)


def _open(tag: str) -> Column:
    return (F.col("kind") == "open") & (F.col("tag") == tag)


def views_row() -> Column:
    return _open("div") & has_class("views-row")


def article() -> Column:
    return _open("article")


def _next(flag: Column, keys: list[str], what: Column) -> Column:
    """For every token: ``what`` of the first token at or after it selected by ``flag``.

    A running frame in reverse document order (the latest selected token seen so far), so each
    page is swept once; a frame reaching to the page end would be re-aggregated for every row.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("pos").desc()).rowsBetween(_UNB, _CUR)
    return F.last(F.when(flag, what), ignorenulls=True).over(w)


def _in_card(nxt: str) -> Column:
    return F.when(F.col(nxt)["p"] < F.col("end"), F.col(nxt))


def pager_next(nodes: DataFrame, keys: list[str], page_col: str = "page_num") -> DataFrame:
    """Per page: whether it links to the next page (a in li.c-pager__item with href '?page=N+1',
    or any a in li.pager__item--next or li.next)."""
    li = _open("li")
    n = (nodes.withColumn("_in_item", inside_any(li & has_class("c-pager__item"), keys))
         .withColumn("_in_next", inside_any(li & (has_class("pager__item--next") | has_class("next")), keys)))
    target = F.concat(F.lit("?page="), (F.col(page_col) + 1).cast("string"))
    hit = _open("a") & ((F.col("_in_item") & (F.col("a_href") == target)) | F.col("_in_next"))
    return n.groupBy(*keys).agg(F.max(hit).alias("has_next"))


def quote_next(nodes: DataFrame, keys: list[str]) -> DataFrame:
    """Per page: whether an a sits inside li.next."""
    n = nodes.withColumn("_in_next", inside_any(_open("li") & has_class("next"), keys))
    return n.groupBy(*keys).agg(F.max(_open("a") & F.col("_in_next")).alias("has_next"))


def card_counts(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy(*LISTING_KEY).agg(
        F.count(F.when(views_row(), 1)).cast("int").alias("n_views_rows"),
        F.count(F.when(article(), 1)).cast("int").alias("n_articles"))


def discovery_links(nodes: DataFrame) -> DataFrame:
    """Card links of every page: per card (views-row or article, document order) the href of its
    first a having one, resolved against the site root, allowlisted. Columns: keys, card_pos, url."""
    card = views_row() | article()
    n = nodes.withColumn("_na", _next(_open("a") & F.col("a_href").isNotNull(), LISTING_KEY,
                                      F.struct(F.col("pos").alias("p"), F.col("a_href").alias("h"))))
    cards = n.filter(card).withColumn("_a", _in_card("_na"))
    w = Window.partitionBy(*LISTING_KEY).orderBy("pos")
    cards = cards.withColumn("card_pos", F.row_number().over(w).cast("int"))
    urls = cards.filter(F.col("_a").isNotNull()).select(*LISTING_KEY, "card_pos", resolve_url(F.col("_a")["h"]).alias("url"))
    return urls.filter(allowlisted("url"))


def card_gaps(nodes: DataFrame) -> DataFrame:
    """Cards of both forms that cannot be followed: no a, first a without href, or a resolved
    href outside the allowlist."""
    card = views_row() | article()
    n = nodes.withColumn("_na", _next(_open("a"), LISTING_KEY,
                                      F.struct(F.col("pos").alias("p"), F.col("a_href").alias("h"))))
    cards = n.filter(card).withColumn("_a", _in_card("_na"))
    w = Window.partitionBy(*LISTING_KEY).orderBy("pos")
    cards = cards.withColumn("card_pos", F.row_number().over(w).cast("int"))
    problem = (F.when(F.col("_a").isNull(), F.lit("no_link"))
               .when(F.col("_a")["h"].isNull(), F.lit("no_href"))
               .when(~allowlisted(resolve_url(F.col("_a")["h"])), F.lit("not_allowed")))
    return cards.select(*LISTING_KEY, "card_pos", problem.alias("problem")).filter(F.col("problem").isNotNull())


def walk(pages: DataFrame, listing: list[str], stop: Column, start: int, max_pages: int | None = None) -> DataFrame:
    """Pages a walk keeps: consecutive page numbers from ``start`` while no earlier kept page
    met ``stop``; the stopping page itself is kept. ``pages`` has one row per usable page.

    ``max_pages`` ends a walk after that many pages. The first page is always read, also with 0."""
    within = F.lit(True) if max_pages is None else F.col("_rn") <= max(max_pages, 1)
    w = Window.partitionBy(*listing).orderBy("page_num")
    earlier = F.max(stop.cast("int")).over(w.rowsBetween(_UNB, -1))
    return (pages.withColumn("_rn", F.row_number().over(w))
            .withColumn("_earlier_stop", F.coalesce(earlier, F.lit(0)))
            .filter((F.col("page_num") == F.col("_rn") - 1 + start) & (F.col("_earlier_stop") == 0) & within)
            .drop("_rn", "_earlier_stop"))


def mark_last(kept: DataFrame, listing: list[str]) -> DataFrame:
    w = Window.partitionBy(*listing)
    return kept.withColumn("is_last", F.col("page_num") == F.max("page_num").over(w))


def first_seen(links: DataFrame) -> DataFrame:
    """Per listing and URL: the page and card where it first appears (any usable page)."""
    return (links.groupBy(*LISTING, "url")
            .agg(F.min(F.struct("page_num", "card_pos")).alias("_f"))
            .select(*LISTING, "url", F.col("_f.page_num").alias("first_page"), F.col("_f.card_pos").alias("first_card")))


def discovery(listing_pages: DataFrame, max_pages: int | None = None):
    """Walk every listing, up to ``max_pages`` pages each. Returns (kept pages with n_new, has_next,
    stop; discovered URLs with first_page and seq)."""
    pages = usable(listing_pages, LISTING_KEY).select(*LISTING_KEY, "html")
    nodes = materialized(page_nodes(pages, LISTING_KEY))
    links = discovery_links(nodes)
    nxt = pager_next(nodes, LISTING_KEY)
    seen = first_seen(links)
    new_per_page = (seen.groupBy(*LISTING, F.col("first_page").alias("page_num"))
                    .agg(F.count(F.lit(1)).cast("int").alias("n_new")))
    summary = (pages.select(*LISTING_KEY).join(nxt, LISTING_KEY, "left").join(new_per_page, LISTING_KEY, "left")
               .select(*LISTING_KEY, F.coalesce("n_new", F.lit(0)).alias("n_new"),
                       F.coalesce("has_next", F.lit(False)).alias("has_next")))
    stop = (F.col("n_new") == 0) | ~F.col("has_next")
    kept = mark_last(walk(summary, LISTING, stop, 0, max_pages), LISTING)
    capped = F.lit(False) if max_pages is None else F.col("page_num") + 1 >= max_pages
    reason = (F.when(~F.col("is_last"), F.lit("")).when(F.col("n_new") == 0, F.lit("no_new_url"))
              .when(~F.col("has_next"), F.lit("no_next"))
              .when(capped, F.lit("page_cap")).otherwise(F.lit("gap")))
    kept = kept.withColumn("stop", reason)
    # seq = URLs first seen on earlier kept pages + rank of the card within its page.
    w_pages = Window.partitionBy(*LISTING).orderBy("page_num").rowsBetween(_UNB, -1)
    offsets = kept.select(*LISTING, "page_num", F.coalesce(F.sum("n_new").over(w_pages), F.lit(0)).alias("_off"))
    found = seen.join(offsets.withColumnRenamed("page_num", "first_page"), LISTING + ["first_page"])
    w_in = Window.partitionBy(*LISTING, "first_page").orderBy("first_card")
    found = found.withColumn("seq", (F.col("_off") + F.row_number().over(w_in)).cast("int"))
    return kept, found.select(*LISTING, "url", "first_page", "seq")


def listing_cards(listing_pages: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Card rows (title, date, summary, url) of the pages each listing walk keeps."""
    pages = usable(listing_pages, LISTING_KEY).select(*LISTING_KEY, "html")
    # The node table feeds card fields, texts, counts and pager links: built once.
    nodes = materialized(page_nodes(pages, LISTING_KEY))
    counts = card_counts(nodes)
    k = LISTING_KEY
    pos_of = F.col("pos").alias("p")
    n = (nodes.join(counts.select(*k, "n_views_rows"), k)
         .withColumn("_card", F.when(F.col("n_views_rows") > 0, views_row()).otherwise(article()))
         .withColumn("_na", _next(_open("a"), k, F.struct(pos_of, F.col("a_href").alias("h"))))
         .withColumn("_nt", _next(_open("time"), k, F.struct(pos_of)))
         .withColumn("_ns", _next(_open("span") & has_class("date-display-single"), k, F.struct(pos_of)))
         .withColumn("_np", _next(_open("p"), k, F.struct(pos_of)))
         .withColumn("_nb", _next(_open("div") & has_class("field--name-body"), k, F.struct(pos_of))))
    w = Window.partitionBy(*k).orderBy("pos")
    cards = (n.filter(F.col("_card")).withColumn("card_pos", F.row_number().over(w).cast("int"))
             .select(*k, "card_pos", _in_card("_na").alias("a"), _in_card("_nt")["p"].alias("t"),
                     _in_card("_ns")["p"].alias("s"), _in_card("_np")["p"].alias("pp"), _in_card("_nb")["p"].alias("b"))
             .filter(F.col("a").isNotNull() & F.col("a")["h"].isNotNull()))
    texts = texts_by_start(element_texts(nodes, k, {
        "a": _open("a"), "time": _open("time"), "span": _open("span") & has_class("date-display-single"),
        "p": _open("p"), "body": _open("div") & has_class("field--name-body")}), k)
    cards = cards.join(texts, k, "left").select(
        "*", text_at("a", F.col("a")["p"]).alias("a_text"), text_at("time", F.col("t")).alias("time_text"),
        text_at("span", F.col("s")).alias("span_text"), text_at("p", F.col("pp")).alias("p_text"),
        text_at("body", F.col("b")).alias("body_text"))
    blank = F.lit("")
    date = F.when(F.col("t").isNotNull(), F.coalesce("time_text", blank)).when(
        F.col("s").isNotNull(), F.coalesce("span_text", blank)).otherwise(blank)
    summary = F.when(F.col("pp").isNotNull(), F.coalesce("p_text", blank)).when(
        F.col("b").isNotNull(), F.coalesce("body_text", blank)).otherwise(blank)
    href = F.col("a")["h"]
    url = F.when(href.startswith("http"), href).otherwise(F.concat(F.lit(SITE_ROOT), href))
    rows = cards.select(*k, "card_pos", F.coalesce("a_text", blank).alias("title"), date.alias("date"),
                        summary.alias("summary"), url.alias("url"))
    per_page = rows.groupBy(*k).agg(F.count(F.lit(1)).alias("_rows"))
    summary_pages = (pages.select(*k).join(pager_next(nodes, k), k, "left").join(per_page, k, "left")
                     .select(*k, F.coalesce("_rows", F.lit(0)).alias("_rows"),
                             F.coalesce("has_next", F.lit(False)).alias("has_next")))
    kept = walk(summary_pages, LISTING, (F.col("_rows") == 0) | ~F.col("has_next"), 0, max_pages).select(*k)
    return rows.join(kept, k, "left_semi")


def quotes(quote_pages: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Quote rows (quote, author, tags, about link) of the pages each crawl walk keeps."""
    k = QUOTE_KEY
    pages = usable(quote_pages, k).select(*k, "html")
    nodes = materialized(page_nodes(pages, k))
    block = _open("div") & has_class("quote")
    text_el = _open("span") & has_class("text")
    author_el = _open("small") & has_class("author")
    about = _open("a") & F.coalesce(F.col("a_href").startswith("/author/"), F.lit(False))
    tag_el = _open("a") & has_class("tag")
    pos_of = F.col("pos").alias("p")
    n = (nodes.withColumn("_nt", _next(text_el, k, F.struct(pos_of)))
         .withColumn("_na", _next(author_el, k, F.struct(pos_of)))
         .withColumn("_nab", _next(about, k, F.struct(pos_of, F.col("a_href").alias("h"))))
         .withColumn("_in_tags", inside_any(_open("div") & has_class("tags"), k))
         .withColumn("_block", owner(block, k)))
    blocks = (n.filter(block)
              .select(*k, F.col("pos").alias("block"), _in_card("_nt")["p"].alias("t"),
                      _in_card("_na")["p"].alias("au"), _in_card("_nab")["h"].alias("about_href"))
              .filter(F.col("t").isNotNull() & F.col("au").isNotNull()))
    texts = texts_by_start(element_texts(nodes, k, {"text": text_el, "author": author_el, "tag": tag_el}), k)
    tags = (n.filter(tag_el & F.col("_in_tags") & F.col("_block").isNotNull())
            .select(*k, F.col("_block").alias("block"), F.col("pos").alias("tag_pos"))
            .groupBy(*k, "block")
            .agg(F.sort_array(F.collect_list("tag_pos")).alias("_tag_pos")))
    blocks = (blocks.join(tags, k + ["block"], "left").join(texts, k, "left")
              .select("*", text_at("text", F.col("t")).alias("text_text"),
                      text_at("author", F.col("au")).alias("author_text"),
                      F.transform("_tag_pos", lambda p: F.coalesce(text_at("tag", p), F.lit(""))).alias("_tags")))
    w = Window.partitionBy(*k).orderBy("block")
    tag_list = F.coalesce(F.col("_tags"), F.array().cast("array<string>"))
    rows = blocks.select(
        *k, F.row_number().over(w).cast("int").alias("quote_pos"),
        F.coalesce("text_text", F.lit("")).alias("quote"), F.coalesce("author_text", F.lit("")).alias("author"),
        tag_list.alias("tag_list"),
        F.when(F.col("about_href").isNotNull(), F.concat(F.lit(QUOTES_ROOT), F.col("about_href"))).otherwise(F.lit(""))
        .alias("author_about"))
    per_page = rows.groupBy(*k).agg(F.count(F.lit(1)).alias("_rows"))
    summary_pages = (pages.select(*k).join(quote_next(nodes, k), k, "left").join(per_page, k, "left")
                     .select(*k, F.coalesce("_rows", F.lit(0)).alias("_rows"),
                             F.coalesce("has_next", F.lit(False)).alias("has_next")))
    kept = walk(summary_pages, QUOTE_LISTING, (F.col("_rows") == 0) | ~F.col("has_next"), 1, max_pages).select(*k)
    return rows.join(kept, k, "left_semi")


def watch(found: DataFrame, times: DataFrame) -> DataFrame:
    """Presence of discovered URLs (crawl_id, section, url) over each section's crawls, ordered by ``times``
    (crawl_id, section, at) and then by crawl_id. Grouped minima and maxima, so no URL's crawls are gathered."""
    crawl = F.struct("at", "crawl_id")
    seen = found.select(*LISTING, "url").distinct().join(times, LISTING)
    latest = seen.groupBy("section").agg(F.max(crawl).alias("latest"))
    per_url = seen.groupBy("section", "url").agg(F.min(crawl).alias("first"), F.max(crawl).alias("last"), F.count(F.lit(1)).alias("n_crawls"))
    return per_url.join(latest, "section").select(
        "section", "url", F.col("first.crawl_id").alias("first_crawl_id"), F.col("first.at").alias("first_seen_at"),
        F.col("last.crawl_id").alias("last_crawl_id"), F.col("last.at").alias("last_seen_at"), "n_crawls",
        (F.col("last") == F.col("latest")).alias("listed_now"))
