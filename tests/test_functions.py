"""Column helpers against Python's own implementations of the same rules."""
import html
from datetime import datetime
from urllib.parse import urljoin

from pyspark.sql import functions as F

from quarry.functions import text as X

ROOT = "https://www.advisories.example"


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_decode_entities_matches_html_unescape(spark):
    values = ["a &amp; b", "&lt;p&gt;", "&amp;lt;", "caf&eacute; &#233; &#xE9; &#x1F600;", "no refs",
              "&nbsp;x&ndash;y&mdash;z", "&copy; 2026 &middot; &quot;q&quot; &apos;s&apos;", "&unknown; &amp"]
    got = _one(spark, values, X.decode_entities)
    want = [html.unescape(v) for v in values[:-1]] + ["&unknown; &amp"]
    assert got == want


def test_strip_ws_matches_python_strip(spark):
    values = ["  a b  ", "\t\nx\r\n", " y ", " z　", "", "   ", "in ner"]
    assert _one(spark, values, X.strip_ws) == [v.strip() for v in values]


def test_resolve_url_matches_urljoin_for_relative_links(spark):
    hrefs = ["/news-events/alerts/x", "resources/Guidance/index.html", "?criteria=kev", "#top",
             "//cdn.advisories.example/files/g.pdf", "https://vendor.example/support",
             "/a/b/../c", "./a/./b", "../../x", "/a/b/..", "mailto:someone@example.org", ""]
    got = _one(spark, hrefs, X.resolve_url)
    assert got == [urljoin(ROOT, h) for h in hrefs]


def test_allowlist(spark):
    urls = [ROOT + "/news-events/alerts/2025/11/04/al25-308a-x",
            ROOT + "/news-events/ics-advisories/2025/11/04/",
            "https://WWW.ADVISORIES.EXAMPLE/news-events/alerts/2025/11/04/x",
            ROOT + "/news-events/news/2025/11/04/x",
            ROOT + "/news-events/cybersecurity-advisories/25/11/04/x"]
    assert _one(spark, urls, X.allowlisted) == [True, False, False, False, False]


def _py_date(t: str):
    t = " ".join(t.split())
    for fmt in ("%B %d, %Y", "%m/%d/%Y", "%Y-%m-%d"):
        try:
            return datetime.strptime(t, fmt).date()
        except ValueError:
            pass
    return None


def test_normalize_date_matches_strptime(spark):
    values = ["February 3, 2026", "February 03, 2026", "  March  9,  2025 ", "2/3/2026", "12/31/2025",
              "2026-02-03", "2026-2-3", "February 30, 2026", "February 3 2026", "TBD", "",
              "2026-02-03T10:00:00Z", "13/01/2025"]
    assert _one(spark, values, X.normalize_date) == [_py_date(v) for v in values]


def test_split_ids(spark):
    values = ["CVE-2024-1, CVE-2024-2", " ,CVE-1, ,CVE-1 ", None, "", "a,\tb\n"]
    want = [["CVE-2024-1", "CVE-2024-2"], ["CVE-1", "CVE-1"], [], [], ["a", "b"]]
    assert _one(spark, values, X.split_ids) == want


def test_url_key_and_hash(spark):
    import hashlib
    values = ["https://x.example/a", "ünï"]
    assert _one(spark, values, X.url_key) == [hashlib.sha256(v.encode()).hexdigest()[:16] for v in values]
    assert _one(spark, values, X.content_hash) == [hashlib.sha256(v.encode()).hexdigest() for v in values]
