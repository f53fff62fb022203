"""Column helpers built only from Spark's built-in functions (they stay inside generated code).

Conventions that must hold across all jobs:
  * white space is Python's notion of it (``str.strip``), not Spark's ``trim`` (blanks only);
  * regular expressions use ASCII digits, so ``\\d`` is never used for ID patterns;
  * dates are parsed with ``try_`` functions, so ANSI mode never throws on bad text.
"""
from __future__ import annotations

import html.entities
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Java's \s plus the other Unicode white space.
WS = (r"[\s\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
      r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

# CVE identifier: 'CVE-', four ASCII digits, '-', four or more ASCII digits (greedy: longest run).
CVE_RE = r"CVE-[0-9]{4}-[0-9]{4,}"

SITE_ROOT = "https://www.advisories.example"
QUOTES_ROOT = "https://quotes.example"
CVE_RECORD_URL = "https://www.cve.org/CVERecord?id="

# Dated advisory sections that discovery accepts (whole-URL match, case-sensitive).
ALLOWLIST_RE = (r"(?s)^https://www\.advisories\.example/news-events/"
                r"(alerts|cybersecurity-advisories|ics-advisories)/[0-9]{4}/[0-9]{2}/[0-9]{2}/.+$")

# English month names, as accepted by the 'Month d, yyyy' date form.
MONTHS = ["January", "February", "March", "April", "May", "June", "July",
          "August", "September", "October", "November", "December"]


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` needs it for each element of an array."""
    return F.get(F.transform(F.array(value), use), 0)


def strip_ws(c) -> Column:
    """Python-style strip: remove leading and trailing Unicode white space."""
    return F.regexp_replace(col_(c), rf"^{WS}+|{WS}+$", "")


def collapse_ws(c) -> Column:
    """Strip, then turn every inner run of white space into one blank."""
    return F.regexp_replace(strip_ws(c), rf"{WS}+", " ")


def blank_to_null(c) -> Column:
    c = col_(c)
    return F.when(c != "", c)


# --- HTML character references -------------------------------------------------------------

# Named references: the HTML 4 table shipped with Python's standard library, plus '&apos;'.
_NAMED = dict(html.entities.name2codepoint)
_NAMED["apos"] = 39
ENTITY_RE = r"&(?:#[0-9]{1,8}|#[xX][0-9a-fA-F]{1,8}|[A-Za-z][A-Za-z0-9]{1,31});"


# They are searched from the first on, so the most frequent ones come first.
_FREQUENT = ["amp", "nbsp", "lt", "gt", "quot", "apos"]
_NAMES = _FREQUENT + sorted(set(_NAMED) - set(_FREQUENT))
_CODES = [_NAMED[k] for k in _NAMES]


def _code_point_char(cp: Column) -> Column:
    ok = (cp > 0) & (cp <= 0x10FFFF) & ~((cp >= 0xD800) & (cp <= 0xDFFF))
    as_char = F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")
    return F.when(ok, as_char).otherwise(F.lit("�"))


def _code_point(body: Column) -> Column:
    """Code point of a reference body ('#233', '#xE9' or a name); null for unknown names."""
    idx = F.array_position(F.lit(_NAMES), body)
    return (F.when(body.rlike("^#[0-9]+$"), F.substring(body, 2, 16).cast("bigint"))
            .when(body.rlike("^#[xX]"), F.conv(F.substring(body, 3, 16), 16, 10).cast("bigint"))
            .when(idx > 0, F.element_at(F.lit(_CODES), idx.cast("int")).cast("bigint")))


def decode_entities(c) -> Column:
    """Replace character references in one left-to-right pass ('&amp;lt;' gives '&lt;')."""
    c = col_(c)
    pieces = F.split(c, ENTITY_RE, -1)
    ents = F.regexp_extract_all(c, F.lit(ENTITY_RE), 0)
    codes = F.transform(ents, lambda e: _code_point(F.regexp_replace(F.substring(e, 2, 64), ";$", "")))
    chars = F.zip_with(ents, codes, lambda e, cp: F.when(cp.isNull(), e).otherwise(_code_point_char(cp)))
    joined = F.array_join(
        F.zip_with(pieces, F.concat(chars, F.array(F.lit(""))), lambda p, d: F.concat(p, F.coalesce(d, F.lit("")))),
        "")
    return F.when(F.instr(c, "&") > 0, joined).otherwise(c)


# --- URLs ------------------------------------------------------------------------------------

def _remove_dot_segments(path: Column) -> Column:
    """RFC 3986 section 5.2.4 on an absolute path, exactly, with a stack of segments."""
    segs = F.split(F.substring(path, 2, 1 << 30), "/", -1)
    stack = F.aggregate(
        segs, F.array().cast("array<string>"),
        lambda acc, s: F.when(s == ".", acc)
        .when(s == "..", F.when(F.size(acc) > 0, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc))
        .otherwise(F.concat(acc, F.array(s))))
    last = F.element_at(segs, -1)
    trailing = F.when(last.isin(".", "..") & (F.size(stack) > 0), F.lit("/")).otherwise(F.lit(""))
    cleaned = F.concat(F.lit("/"), F.array_join(stack, "/"), trailing)
    return F.when(path.rlike(r"(^|/)\.\.?(/|$)"), cleaned).otherwise(path)


def resolve_url(href, base: str = SITE_ROOT) -> Column:
    """Resolve a link against a site root with an empty path (RFC 3986 section 5.2).

    Absolute links are kept as they are, '//host/x' takes the root's scheme, '?q' and '#f' are
    appended to the bare root, and paths are merged under '/' with dot segments removed.
    """
    h = col_(href)
    scheme = base.split(":", 1)[0]
    path = F.regexp_extract(h, r"^([^?#]*)", 1)
    rest = F.substring(h, F.length(path) + 1, 1 << 30)
    rooted = F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path))
    return (F.when(h.isNull(), F.lit(None).cast("string"))
            .when(h.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), h)
            .when(h.startswith("//"), F.concat(F.lit(scheme + ":"), h))
            .when(h == "", F.lit(base))
            .when(h.startswith("?") | h.startswith("#"), F.concat(F.lit(base), h))
            .otherwise(F.concat(F.lit(base), _remove_dot_segments(rooted), rest)))


def allowlisted(url) -> Column:
    """Whole-URL match of the dated advisory sections."""
    return F.coalesce(col_(url).rlike(ALLOWLIST_RE), F.lit(False))


def url_type(url) -> Column:
    """Advisory type implied by the URL's section path."""
    u = col_(url)
    return (F.when(u.contains("/alerts/"), F.lit("ALERT"))
            .when(u.contains("/ics-advisories/"), F.lit("ICS ADVISORY"))
            .otherwise(F.lit("ADVISORY")))


def url_key(url) -> Column:
    """Page-store key: first 16 hex characters of SHA-256 of the URL's UTF-8 bytes."""
    return F.substring(F.sha2(col_(url), 256), 1, 16)


def content_hash(c) -> Column:
    """64 lower-case hex characters of SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(col_(c), 256)


# --- CVE ID lists ------------------------------------------------------------------------------

def split_ids(c, sep: str = ",") -> Column:
    """Pieces of a joined ID list, each stripped, empties dropped, order and repeats kept."""
    parts = F.split(F.coalesce(col_(c), F.lit("")), sep, -1)
    return F.filter(F.transform(parts, strip_ws), lambda x: x != "")


def cve_matches(c) -> Column:
    return F.regexp_extract_all(F.coalesce(col_(c), F.lit("")), F.lit(CVE_RE), 0)


# --- dates -----------------------------------------------------------------------------------

def _ymd(y: Column, m: Column, d: Column) -> Column:
    text = F.format_string("%04d-%02d-%02d", y.cast("int"), m.cast("int"), d.cast("int"))
    return F.try_to_date(text, "yyyy-MM-dd")


def iso_date(c) -> Column:
    """Date of a strict yyyy-mm-dd text after stripping white space; null if not a valid date."""
    t = strip_ws(c)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  _ymd(F.substring(t, 1, 4), F.substring(t, 6, 2), F.substring(t, 9, 2)))


def normalize_date(c) -> Column:
    """Date read from free text by the first whole-text format that matches.

    Formats, in order: 'Month d, yyyy' (English month name, case-sensitive), 'm/d/yyyy',
    'yyyy-m-d'. Inner white space is collapsed first. Invalid calendar dates give null.
    """
    month_re = "(" + "|".join(MONTHS) + ")"
    long_re = rf"^{month_re} ([0-9]{{1,2}}), ([0-9]{{4}})$"
    slash_re = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    dash_re = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"

    def read(t: Column) -> Column:
        month_no = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.regexp_extract(t, long_re, 1))
        return (F.when(t.rlike(long_re), _ymd(F.regexp_extract(t, long_re, 3), month_no,
                                             F.regexp_extract(t, long_re, 2)))
                .when(t.rlike(slash_re), _ymd(F.regexp_extract(t, slash_re, 3), F.regexp_extract(t, slash_re, 1),
                                              F.regexp_extract(t, slash_re, 2)))
                .when(t.rlike(dash_re), _ymd(F.regexp_extract(t, dash_re, 1), F.regexp_extract(t, dash_re, 2),
                                             F.regexp_extract(t, dash_re, 3))))

    return let(collapse_ws(F.coalesce(col_(c), F.lit(""))), read)


def iso_text(d) -> Column:
    """A date as 'yyyy-mm-dd', '' when null."""
    return F.coalesce(F.date_format(col_(d), "yyyy-MM-dd"), F.lit(""))


def parse_iso_timestamp(c) -> Column:
    """ISO-8601 text with an offset ('+00:00' or 'Z'), microseconds kept; null if unparseable."""
    t = strip_ws(c)
    return F.coalesce(
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSSSSXXX")),
    )


def shorten(c, n: int = 60) -> Column:
    """First n characters followed by '...' (always appended)."""
    return F.concat(F.substring(F.coalesce(col_(c), F.lit("")), 1, n), F.lit("..."))
