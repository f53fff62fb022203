"""Advisory fields from the page model: scope, title, type, release date, CVEs, links, body.

Every function takes the pages of ``advisory_nodes``: one row per page with an array of its nodes and its main scope. What
a page gives is computed from its own row, so no function here moves, joins or sorts rows. ``*_list`` functions are
columns over such a row, for jobs that take several of them at once.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import (CVE_RE, CVE_RECORD_URL, MONTHS, WS, cve_matches, iso_text, let, normalize_date,
                                   resolve_url, strip_ws, url_type)
from quarry.operators.html import first_node, inside, joined, joined_pieces, page_trees, without

KEY = ["page_id"]

# Link keywords that mark a reference link (KEV, directives, criteria, guidance, CVE records).
LINK_KEYWORDS = ["kev", "bod", "binding", "criteria", "guidance", "cve.org"]
DISCLAIMER = "this product is provided subject to"
TYPE_REJECT = ["RELEASE", "DATE"]
LABEL_DATE_RE = (r"(?i)(?:Release Date|Published|Date)" + WS + r"*:?" + WS +
                 r"*([A-Za-z]+" + WS + r"+[0-9]{1,2},?" + WS + r"+[0-9]{4}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4})")
LABEL_PREFIX_RE = r"(?i)^(?:Release Date|Published|Date)" + WS + r"*:?" + WS + r"*"
EARLY_DATE_RE = (r"\b(?:" + "|".join(MONTHS) + r")" + WS + r"+[0-9]{1,2},?" + WS + r"+[0-9]{4}\b")
META_DATE_PROPERTIES = ["article:published_time"]
META_DATE_NAMES = ["date", "publish-date"]


def with_html(stored: DataFrame) -> DataFrame:
    """Stored fetches whose html is neither null nor empty."""
    return stored.filter(F.col("html").isNotNull() & (F.col("html") != ""))


def dealt(pages: DataFrame) -> DataFrame:
    """The pages, dealt by page_id over all shuffle partitions.

    Spark would merge partitions of few bytes. But taking a page apart takes far longer than moving it, so the cores
    would wait for the last of a few long tasks.
    """
    return pages.repartition(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), *KEY)


def usable_pages(advisory_html: DataFrame) -> DataFrame:
    """Stored fetches with html, one row per page_id."""
    return dealt(with_html(advisory_html)).dropDuplicates(KEY)


def advisory_nodes(pages: DataFrame, keep: Sequence[str] = KEY) -> DataFrame:
    """Pages (one row each) with their nodes and main scope, and the columns ``keep``."""
    return scoped(page_trees(pages, list(keep)))


def scoped(pages: DataFrame) -> DataFrame:
    """Pages of ``page_trees`` or ``read_nodes`` with their main scope: ``container`` names its rule, ``main`` tells where it is.

    The scope is what the first element in document order holds that matches a container rule; without one, the whole page.
    """
    def rule(n: Column) -> Column:
        return (F.when(n["tag"] == "main", F.lit("main")).when(n["a_id"] == "main", F.lit("#main"))
                .when(n["tag"] == "article", F.lit("article"))
                .when((n["tag"] == "div") & has_class(n, "main-content"), F.lit("div.main-content")))

    first = first_node(F.col("nodes"), lambda n: rule(n).isNotNull())
    main = let(first, lambda n: F.struct(
        F.coalesce(rule(n), F.lit("page")).alias("container"), F.coalesce(n["pos"], F.lit(0)).alias("pos"),
        F.coalesce(n["end"], F.size("nodes") + 1).alias("end")))
    return pages.withColumn("main", main).withColumn("container", F.col("main")["container"])


def scope() -> Column:
    """The nodes inside the main scope."""
    return inside(F.col("nodes"), F.col("main"))


def has_class(n: Column, name: str) -> Column:
    return F.array_contains(n["classes"], name)


def page_fields(nodes: DataFrame, keep: Sequence[str] = KEY) -> DataFrame:
    """Per page: container, title, type label and the release-date candidates."""
    return with_field_places(nodes).select(*keep, *field_columns())


def with_field_places(nodes: DataFrame) -> DataFrame:
    """Pages with the elements and the text that ``field_columns`` reads."""
    marked = F.filter(scope(), lambda n: n["a_class"].isNotNull() | n["tag"].isin("h1", "time"))
    places = let(marked, lambda m: F.struct(
        first_node(m, lambda n: n["tag"] == "h1").alias("h1"),
        # 'alert-type' and 'advisory-type' hold the word, too.
        first_node(m, lambda n: n["a_class"].contains("type")).alias("label"),
        first_node(m, lambda n: (n["tag"] == "div") & has_class(n, "date")).alias("div_date"),
        first_node(m, lambda n: (n["tag"] == "span") & has_class(n, "date")).alias("span_date"),
        first_node(m, lambda n: n["tag"] == "time").alias("time")))
    meta = first_node(F.col("nodes"), lambda n: (n["tag"] == "meta") & (
        n["a_property"].isin(*META_DATE_PROPERTIES) | n["a_name"].isin(*META_DATE_NAMES)))
    labelled = first_node(scope(), lambda n: n["text"].rlike("(?i)Release Date"))
    return nodes.select("*", places.alias("_places"), meta["a_content"].alias("meta_date"), labelled["parent"].alias("_rd_parent"))


def field_columns() -> list[Column]:
    """The fields of ``page_fields`` from the columns that ``with_field_places`` adds."""
    found, nodes, around = F.col("_places"), F.col("nodes"), F.col("_rd_parent")

    def field(place: str, text: str) -> list[Column]:
        element = found[place]
        return [element.isNotNull().alias("has_" + place),
                F.coalesce(joined_pieces(inside(nodes, element)), F.lit("")).alias(text)]

    # The innermost element around the first 'Release Date' text; the whole scope if none is around it.
    parent = F.when(around > 0, inside(nodes, F.get(nodes, around - 1))).when(around == 0, scope())
    return ["container", *field("h1", "title"), *field("label", "label_text"), *field("div_date", "div_date_text"),
            *field("span_date", "span_date_text"), *field("time", "time_text"), around.isNotNull().alias("has_rd_label"),
            F.coalesce(joined_pieces(parent), F.lit("")).alias("rd_parent_text"), "meta_date",
            F.substring(joined(scope()), 1, 1000).alias("early_text")]


def type_columns() -> list[Column]:
    """advisory_type and source from page-field columns (has_label, label_text) and url: the type
    label upper-cased, unless it holds RELEASE or DATE or has 30+ characters; else the URL's type."""
    label = F.upper(F.col("label_text"))
    rejected = F.lit(False)
    for word in TYPE_REJECT:
        rejected = rejected | label.contains(word)
    rejected = rejected | (F.char_length(label) >= 30)
    use_label = F.col("has_label") & ~rejected
    return [F.when(use_label, label).otherwise(url_type("url")).alias("advisory_type"),
            F.when(use_label, F.lit("label")).otherwise(F.lit("url")).alias("source")]


def advisory_type(fields: DataFrame) -> DataFrame:
    """Type of each page. ``fields`` carries its url, too."""
    return fields.select(*KEY, *type_columns())


def strip_prefix(c: Column) -> Column:
    """Remove a leading 'Release Date:', 'Published:' or 'Date:' label."""
    return F.regexp_replace(c, LABEL_PREFIX_RE, "")


def date_columns() -> list[Column]:
    """Release date from page-field columns: label text, then div.date / span.date / time, then
    meta tags, then the first English date in the first 1,000 characters of the main text.
    Columns: release_original, release_dt, release_iso, date_source."""
    def found(text: Column, source: str) -> Column:
        return let(text, lambda t: F.when(t != "", F.struct(t.alias("text"), F.lit(source).alias("source"))))

    def read(first: Column) -> Column:
        return let(F.coalesce(strip_ws(first["text"]), F.lit("")), lambda original: let(normalize_date(original), lambda dt: F.struct(
            original.alias("release_original"), dt.alias("release_dt"), iso_text(dt).alias("release_iso"),
            first["source"].alias("date_source"))))

    label = F.when(F.col("has_rd_label"), F.regexp_extract("rd_parent_text", LABEL_DATE_RE, 1))
    elements = [F.when(F.col("has_" + e), strip_prefix(F.col(e + "_text"))) for e in ("div_date", "span_date", "time")]
    # Each is only searched if those before it give nothing.
    first = F.coalesce(found(label, "label"), *[found(e, "element") for e in elements], found(F.col("meta_date"), "meta"),
                       found(F.regexp_extract("early_text", EARLY_DATE_RE, 0), "text"))
    date = let(first, read)
    return [date[c].alias(c) for c in ("release_original", "release_dt", "release_iso", "date_source")]


def release_date(fields: DataFrame) -> DataFrame:
    return fields.select(*KEY, *date_columns())


def _first_of_each(items: Column, name: str) -> Column:
    """The items whose field ``name`` no earlier item has."""
    return let(F.transform(items, lambda x: x[name]), lambda names: F.filter(
        items, lambda x, i: F.array_position(names, x[name]) == i + 1))


def _rows(nodes: DataFrame, items: Column, number: str, columns: Sequence[str]) -> DataFrame:
    """One row per item of each page's list, numbered from 1."""
    found = nodes.select(*KEY, F.posexplode(items).alias("_i", "_x"))
    return found.select(*KEY, (F.col("_i") + 1).alias(number), *[F.col("_x")[c].alias(c) for c in columns])


def link_list() -> Column:
    """Usable links of the main scope (non-empty href and text), resolved against the site root, in page order."""
    usable = F.filter(scope(), lambda n: (n["tag"] == "a") & (n["a_href"] != ""))
    links = F.transform(usable, lambda n: F.struct(joined_pieces(inside(F.col("nodes"), n)).alias("text"), resolve_url(n["a_href"]).alias("url")))
    return F.filter(links, lambda x: x["text"] != "")


def outbound_link_list() -> Column:
    """Reference links: resolved URL holds one of the keywords; first occurrence per URL."""
    hit = F.filter(link_list(), lambda x: F.lower(x["url"]).rlike("|".join(k.replace(".", "[.]") for k in LINK_KEYWORDS)))
    return let(hit, lambda links: _first_of_each(links, "url"))


def page_links(nodes: DataFrame) -> DataFrame:
    return _rows(nodes, link_list(), "pos", ["text", "url"])


def outbound_links(nodes: DataFrame) -> DataFrame:
    return _rows(nodes, outbound_link_list(), "pos", ["text", "url"])


def mention_list() -> Column:
    """CVE IDs of a page in page order, each at its first occurrence: those of links; of the text only when no link has one.

    Fields: cve_id, url, source, and item, the nearest list item around the link."""
    def linked(n: Column) -> Column:
        cve = F.coalesce(F.get(cve_matches(joined(inside(F.col("nodes"), n))), 0), F.get(cve_matches(n["a_href"]), 0))
        return F.struct(cve.alias("cve_id"), n["a_href"].alias("url"), F.lit("link").alias("source"), n["item"].alias("item"))

    def texted(cve: Column) -> Column:
        return F.struct(cve.alias("cve_id"), F.concat(F.lit(CVE_RECORD_URL), cve).alias("url"), F.lit("text").alias("source"),
                        F.lit(0).alias("item"))

    to_cve = F.filter(scope(), lambda n: (n["tag"] == "a") & (n["a_href"].contains("cve.org") | n["a_href"].contains("CVE-")))
    links = F.filter(F.transform(to_cve, linked), lambda m: m["cve_id"].isNotNull())
    either = let(links, lambda found: F.when(F.size(found) > 0, found).otherwise(F.transform(cve_matches(joined(scope())), texted)))
    return let(either, lambda mentions: _first_of_each(mentions, "cve_id"))


def described_mention_list() -> Column:
    """``mention_list`` with the description beside each linked CVE: the text of its nearest list item (nested lists included)
    without that of links, and with every 'ID [-–—:]' label removed; '' when the link is in no list item."""
    def described(m: Column, unlinked: Column) -> Column:
        text = joined_pieces(inside(unlinked, F.get(F.col("nodes"), m["item"] - 1)))
        label = F.concat(F.lit(r"\Q"), m["cve_id"], F.lit(r"\E" + WS + "*[-–—:]?" + WS + "*"))
        beside = F.when(m["item"] > 0, strip_ws(F.regexp_replace(text, label, F.lit(""))))
        return F.struct(*[m[c].alias(c) for c in ("cve_id", "url", "source")], F.coalesce(beside, F.lit("")).alias("description"))

    return let(without(F.col("nodes"), lambda n: n["tag"] == "a"),
               lambda unlinked: F.transform(mention_list(), lambda m: described(m, unlinked)))


def cve_mentions(nodes: DataFrame) -> DataFrame:
    return _rows(nodes, mention_list(), "pos", ["cve_id", "url", "source"])


def cve_descriptions(nodes: DataFrame) -> DataFrame:
    return _rows(nodes, described_mention_list(), "pos", ["cve_id", "url", "source", "description"])


def boilerplate(n: Column) -> Column:
    # Most elements have no class, and texts have neither a class nor a tag.
    named = (has_class(n, "breadcrumb") | has_class(n, "social-links") | has_class(n, "return-to-top")
             | n["a_class"].contains("survey") | n["a_class"].contains("feedback"))
    return n["tag"].isNotNull() & (n["tag"].isin("nav", "footer") | (n["a_class"].isNotNull() & named))


def paragraph_list() -> Column:
    """Clean paragraphs in page order: each p of the main scope outside boilerplate, its glued
    text without boilerplate; disclaimers, empties and bare CVE IDs dropped."""
    def read(clean: Column) -> Column:
        paragraphs = F.filter(inside(clean, F.col("main")), lambda n: n["tag"] == "p")
        own = F.transform(paragraphs, lambda p: inside(clean, p))
        wanted = F.filter(own, lambda texts: ~F.lower(joined(texts)).contains(DISCLAIMER))
        return F.filter(F.transform(wanted, joined_pieces), lambda text: (text != "") & ~text.rlike("^" + CVE_RE + "$"))

    return let(without(F.col("nodes"), boilerplate), read)


def paragraphs(nodes: DataFrame) -> DataFrame:
    found = nodes.select(*KEY, F.posexplode(paragraph_list()).alias("_i", "text"))
    return found.select(*KEY, (F.col("_i") + 1).alias("p_no"), "text")


def body_text() -> Column:
    """Clean paragraphs joined by a blank line, in page order; '' without any."""
    return F.array_join(paragraph_list(), "\n\n")


def extract_nodes(advisory_html: DataFrame) -> DataFrame:
    """The usable pages with their url and nodes."""
    return advisory_nodes(usable_pages(advisory_html.select(*KEY, "url", "html")), [*KEY, "url"])
