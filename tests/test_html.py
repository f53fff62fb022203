"""The Spark HTML model against a brute-force tree built with Python's html.parser."""
import re
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.operators import advisory as A
from quarry.operators.html import PLACE, attributes, place_elements, places, places_in_turn, read_nodes, written_nodes
from tests.html_reference import container, parse

ROOT = "https://www.advisories.example"


@pytest.fixture(scope="module")
def pages(sf001):
    t = pq.read_table(f"{sf001}/advisory_html.parquet", columns=["page_id", "html"]).to_pylist()
    return {r["page_id"]: r["html"] for r in t if r["html"]}


def _url_type(url):
    if "/alerts/" in url:
        return "ALERT"
    if "/ics-advisories/" in url:
        return "ICS ADVISORY"
    return "ADVISORY"


def _type(html, url):
    _, scope = container(parse(html))
    label = next((n for n in scope.walk()
                  if {"alert-type", "advisory-type"} & set(n.classes()) or "type" in (n.attrs.get("class") or "")), None)
    text = label.glued().upper() if label is not None else None
    if text is not None and not ("RELEASE" in text or "DATE" in text or len(text) >= 30):
        return text, "label"
    return _url_type(url), "url"


def _boiler(n):
    cls = n.attrs.get("class") or ""
    return (n.tag in ("nav", "footer") or {"breadcrumb", "social-links", "return-to-top"} & set(n.classes())
            or "survey" in cls or "feedback" in cls)


def _under_boiler(n):
    while n is not None:
        if _boiler(n):
            return True
        n = n.parent
    return False


def _clean_texts(node):
    for c in node.children:
        if hasattr(c, "tag"):
            if not _boiler(c):
                yield from _clean_texts(c)
        else:
            yield c


_MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
           "October", "November", "December"]


def _texts_with_parent(node):
    for c in node.children:
        if hasattr(c, "tag"):
            yield from _texts_with_parent(c)
        else:
            yield c, node


def _iso(text):
    import datetime as dt
    t = re.sub(r"\s+", " ", text.strip())
    m = re.fullmatch(r"(" + "|".join(_MONTHS) + r") ([0-9]{1,2}), ([0-9]{4})", t)
    parts = None
    if m:
        parts = (int(m.group(3)), _MONTHS.index(m.group(1)) + 1, int(m.group(2)))
    elif re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", t):
        mo, d, y = t.split("/")
        parts = (int(y), int(mo), int(d))
    elif re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", t):
        y, mo, d = t.split("-")
        parts = (int(y), int(mo), int(d))
    try:
        return dt.date(*parts).isoformat() if parts else ""
    except ValueError:
        return ""


def _found_date(html):
    label_date = re.compile(r"(?:Release Date|Published|Date)\s*:?\s*([A-Za-z]+\s+[0-9]{1,2},?\s+[0-9]{4}"
                            r"|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4})", re.I)
    prefix = re.compile(r"^(?:Release Date|Published|Date)\s*:?\s*", re.I)
    early = re.compile(r"\b(?:" + "|".join(_MONTHS) + r")\s+[0-9]{1,2},?\s+[0-9]{4}\b")
    root = parse(html.replace("\r\n", "\n").replace("\r", "\n"))
    _, scope = container(root)
    first = next(((t, parent) for t, parent in _texts_with_parent(scope) if re.search("release date", t, re.I)), None)
    if first is not None:
        m = label_date.search(first[1].glued())
        if m and m.group(1):
            return m.group(1).strip()
    for pred in (lambda n: n.tag == "div" and "date" in n.classes(),
                 lambda n: n.tag == "span" and "date" in n.classes(), lambda n: n.tag == "time"):
        el = next((n for n in scope.walk() if pred(n)), None)
        if el is not None and prefix.sub("", el.glued()):
            return prefix.sub("", el.glued()).strip()
    meta = next((n for n in root.walk() if n.tag == "meta" and (
        n.attrs.get("property") == "article:published_time" or n.attrs.get("name") in ("date", "publish-date"))), None)
    if meta is not None and meta.attrs.get("content"):
        return meta.attrs["content"].strip()
    m = early.search("".join(scope.texts())[:1000])
    return m.group(0).strip() if m else ""


def _title(html):
    _, scope = container(parse(html))
    return next((n.glued() for n in scope.walk() if n.tag == "h1"), "")


@pytest.mark.parametrize("clean, odd", [
    ("<h1>One</h1><p>x</p>", "</p></main></ul><h1>One</h2></i></h1></h1><p>x</p>"),
    ("<main><div class=type>Alert</div><h1>One</h1></main><h1>Two</h1>", "<main><div class=type>Alert</div><h1>One</main><h1>Two"),
    ("<ul><li><h1>One</h1><p>a</p></li><li>b</li></ul>", "<ul><li><h1>One<p>a<li>b</ul></li>"),
    ("<h1><b>One</b></h1><p>July 1, 2024</p>", "<h1><b>One</h1></b><p>July 1, 2024"),
])
def test_faulty_end_tags_change_no_field(spark, clean, odd):
    # made-up pages: the same content with balanced and with missing, stray or crossed end tags
    pages = spark.createDataFrame([(1, clean), (2, odd)], "page_id long, html string")
    one, two = (tuple(r)[1:] for r in A.page_fields(A.advisory_nodes(pages)).orderBy("page_id").collect())
    assert one == two


def test_node_table_holds_the_tree_and_is_read_without_moving_rows(spark, pages, sf001):
    def numbered(node, parent, rows):
        for child in node.children:
            rows.append((len(rows) + 1, parent, getattr(child, "tag", None), None if hasattr(child, "tag") else child))
            if hasattr(child, "tag"):
                numbered(child, len(rows), rows)
        return rows

    stored = spark.createDataFrame([(i, h) for i, h in pages.items()][:300], "page_id long, html string")
    table = written_nodes(stored, ["page_id"])
    got = {}
    for r in table.filter("text is null or text != ''").orderBy("page_id", "pos").collect():
        got.setdefault(r.page_id, []).append((r.pos, r.parent, r.tag, r.text))
    assert got == {i: numbered(parse(re.sub("(?i)<!doctype[^>]*>", "", pages[i])), 0, []) for i in got} and len(got) == 300
    scoped = A.scoped(read_nodes(table, ["page_id"]))
    for found in (A.paragraphs(scoped), A.page_fields(scoped)):
        assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    texts = {(r.page_id, r.p_no): r.text for r in A.paragraphs(scoped).collect()}
    assert texts == {(r.page_id, r.p_no): r.text for r in A.paragraphs(A.advisory_nodes(stored)).collect()}


def test_attributes_in_written_order(spark):
    # made-up tag: no value, entities, other case, a repeated name
    stored = spark.createDataFrame([(1, "<a HREF='/x?a&amp;b' hidden id=k href=no>t &lt; 1 < 2</a>")], "page_id long, html string")
    first, text = written_nodes(stored, ["page_id"]).filter("parent = 1 or pos = 1").orderBy("pos").collect()
    assert [tuple(a) for a in first.attributes] == [("href", "/x?a&b"), ("hidden", ""), ("id", "k")]
    assert text.text == "t < 1 < 2"


def _text_without_anchors(node):
    for c in node.children:
        if hasattr(c, "tag"):
            if c.tag != "a":
                yield from _text_without_anchors(c)
        else:
            yield c


def test_page_without_elements_or_text_has_a_row(spark):
    # made-up pages: a comment only, a script only
    pages = spark.createDataFrame([(1, "<!-- moved -->"), (2, "<script>x()</script>")], "page_id long, html string")
    fields = A.page_fields(A.advisory_nodes(pages)).collect()
    assert sorted((r.page_id, r.container, r.title, r.has_h1) for r in fields) == [(1, "page", "", False), (2, "page", "", False)]


def test_places_of_a_long_batch_take_little_memory():
    page = ["html", "body", *["p", "", "/p"] * 60, "/body", "/html", None]
    batch = pa.array([page] * 3000)
    tracemalloc.start()
    found = places(batch)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5_000_000  # all pages at once take over 60 MB
    assert len(found) == 3000
    expected = dict(zip(PLACE, place_elements(page)))
    assert found[0].as_py() == found[2999].as_py() == expected
    assert len(places(batch.slice(0, 0))) == 0


def test_places_are_handed_on_before_the_batch_is_done():
    page = ["main", *["p", "", "/p"] * 60, "/main", None]
    batches = [pa.array([page] * 2000), pa.array([["p"]]), pa.array([], pa.list_(pa.string()))]
    before, most, found = pa.total_allocated_bytes(), 0, []
    for part in places_in_turn(iter(batches)):
        most = max(most, pa.total_allocated_bytes() - before)
        found += [part[0].as_py(), part[-1].as_py()]
        rows = len(part)
        del part
    assert most < 1_000_000  # those of the whole batch take over 5 MB
    assert found[0] == found[-3] == dict(zip(PLACE, place_elements(page))) and rows == 1
    assert found[-1] == {"pos": [1], "end": [2], "parent": [0], "item": [0]}


def test_pages_are_taken_apart_in_all_shuffle_partitions(spark):
    stored = spark.range(1000).selectExpr("id AS page_id", "'<p>made up</p>' AS html")
    tasks = A.usable_pages(stored).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))  # by their few bytes, one task would take all


def test_fields_are_found_without_moving_or_sorting_nodes(spark):
    # made-up page: a link inside a link, boilerplate inside a paragraph and around one, an item inside a link
    html = ("<main><h1>T</h1><p>a<span class=survey>b<i>c</i></span>d</p><div class=feedback><p>e</p></div><p>f</p>"
            "<a href=/kev>one <a href=/bod>two</a> three</a><ul><li>x <a href=/CVE-2024-1000>CVE-2024-1000</a>: y<ul><li>z</ul></ul></main>")
    nodes = A.advisory_nodes(spark.createDataFrame([(1, html)], "page_id long, html string"))
    found = [A.page_fields(nodes), A.paragraphs(nodes), A.page_links(nodes), A.outbound_links(nodes), A.cve_descriptions(nodes)]
    for df in found:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(step in plan for step in ("Exchange", "Sort", "Window", "Join")) and plan.count("ArrowEvalPython") == 1
    assert [(r.p_no, r.text) for r in found[1].collect()] == [(1, "ad"), (2, "f")]
    assert [(r.pos, r.text) for r in found[2].collect()] == [(1, "onetwothree"), (2, "two"), (3, "CVE-2024-1000")]
    assert [r.url for r in found[3].collect()] == [ROOT + "/kev", ROOT + "/bod"]
    assert [(r.cve_id, r.description) for r in found[4].collect()] == [("CVE-2024-1000", "x: yz")]


def test_only_wanted_attributes_are_read(spark):
    # made-up tag: a wanted name inside another attribute's value, one in upper case, one without a value
    tag = "<a title=\"x id=3\" HREF = '/a/' hreflang=en name data-id=4 id=5/>"
    row = spark.createDataFrame([(tag,)], "raw string").select(
        attributes(F.col("raw"), ["id", "href", "name"]).alias("some"), attributes(F.col("raw")).alias("every")).first()
    assert [tuple(a) for a in row.some] == [("href", "/a/"), ("name", ""), ("id", "5")]
    assert [a.name for a in row.every] == ["title", "href", "hreflang", "name", "data-id", "id"]


def test_release_date_is_searched_once(spark):
    # Spark may compute each column on its own, so none of them may hold the search twice.
    fields = "has_rd_label boolean, has_div_date boolean, has_span_date boolean, has_time boolean, rd_parent_text string, " \
             "div_date_text string, span_date_text string, time_text string, meta_date string, early_text string"
    # made-up page: a date in its text alone
    page = spark.createDataFrame([(False, False, True, False, "", "", "Date: ", "", "", "On March 4, 2024 it was found")], fields)
    for column in A.date_columns():
        plan = page.select(column)._jdf.queryExecution().analyzed().toString()
        assert plan.count("regexp_extract(early_text") == 1
    assert [str(v) for v in page.select(*A.date_columns()).first()] == ["March 4, 2024", "2024-03-04", "2024-03-04", "text"]
