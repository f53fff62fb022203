"""HTML as tables: tokens, element spans and element text.

A page is one row. ``page_tokens`` splits it with one regular expression into ordered tokens
(open tag, close tag, text; comments, script, style and declarations are dropped as whole
tokens). Where each element ends depends on everything that is open around it, which no join or
window states for crossed, missing and stray end tags. So one short function walks over each page's
tag names with a stack, in batches inside the tasks; everything else is built-in functions.

There are two forms of a page. ``page_trees`` keeps it as one row with an array of its nodes, numbered in document
order: what an element holds is a slice of that array, so that fields are found without moving or sorting rows.
``page_nodes`` has a row for each node, and the page key columns are the window partition. There, nothing builds
pairs of tokens: containment tests are running maxima and "latest start" sweeps in document order.
"""
from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import WS, decode_entities, let, strip_ws
from quarry.session import run_folder

# One token per match: comment | script | style | declaration | tag (quoted values may hold '>') | text.
TOKEN_RE = "|".join([
    r"(?is)<!--.*?(?:-->|\z)",
    r"<script\b[^>]*>.*?(?:</script\s*>|\z)",
    r"<style\b[^>]*>.*?(?:</style\s*>|\z)",
    r"<[!?][^>]*>?",
    r"</?[a-z][^\s/>]*[^>\"'=]*+(?:(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[\"'=])[^>\"'=]*+)*+>",
    r"(?:[^<]|<(?![a-z/!?]))[^<]*+(?:<(?![a-z/!?])[^<]*+)*+",
])
ATTR_RE = r"[^\s\"'>/=]+(?:\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]*))?"
ATTR_VALUE_RE = r"(?s)^[^=]*=\s*(?:\"([^\"]*)\"|'([^']*)'|(.*))$"

# Elements without content.
VOID_TAGS = ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "param", "source", "track", "wbr"]
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Start tags that end an open paragraph.
BLOCKS = frozenset(["address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer",
                    "form", "header", "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul",
                    *HEADINGS])
# What is known of each token's place on its page.
PLACE = ["pos", "end", "parent", "item"]
# Pages whose tokens are Python objects at once: these bound a task's memory, not the length of an Arrow batch.
PAGES_AT_ONCE = 32
# Attributes the extraction jobs read.
ATTRS = ["id", "class", "href", "name", "property", "content"]
# A node of ``page_trees``. Texts have no tag.
NODE = ("struct<pos:int,end:int,parent:int,item:int,tag:string,text:string,"
        + ",".join(f"a_{a}:string" for a in ATTRS) + ",classes:array<string>>")

_UNB = Window.unboundedPreceding
_CUR = Window.currentRow


def _attr(attrs: Column, name: str) -> Column:
    return F.get(F.filter(attrs, lambda a: a["name"] == name), 0)["value"]


def _tag_names(raw: Column) -> Column:
    """For each token the name of its tag: 'b' or '/b', 'b/' if it closes itself, '' for text, null for the rest."""
    def name(t: Column) -> Column:
        tag = F.lower(F.regexp_extract(t, r"^<(/?[A-Za-z][^\s/>]*)", 1))
        skipped = t.rlike(r"(?i)^<(?:!|\?|script\b|style\b)")
        return (F.when(~t.startswith("<"), F.lit("")).when(skipped, F.lit(None))
                .when(t.endswith("/>"), F.regexp_replace(tag, "(.)$", "$1/")).otherwise(tag))
    return F.transform(raw, name)


def place_elements(tags: list[str | None]) -> tuple[list, list, list, list]:
    """Where the elements and texts of one page stand, by keeping the open elements in a stack.

    ``tags`` are the tag names of the page's tokens. An end tag closes the latest open element of its
    name with everything inside it, and is ignored if there is none. ``BLOCKS`` end an open ``p``; ``p``,
    ``li`` and ``table`` end an open heading; ``li`` ends the open item of its own list.

    Elements and texts are numbered together from 1, other tokens have nulls. Returned for each token: its
    number, the first number beyond its element (its own for an element without content), the number of
    the innermost element around it (0 if none), and that of the innermost open list item, which may be itself.
    """
    numbers, ends, parents, items = ([None] * len(tags) for _ in range(4))
    around: list[tuple[str, int]] = []
    opened: Counter[str] = Counter()
    open_items = [0]
    count = 0

    def close(names: Collection[str], within: Collection[str] = ()) -> None:
        if any(map(opened.get, names)):
            for i in range(len(around) - 1, -1, -1):
                if around[i][0] in within:
                    return
                if around[i][0] in names:
                    for name, start in around[i:]:
                        ends[start] = count + 1
                        opened[name] -= 1
                        if name == "li":
                            open_items.pop()
                    del around[i:]
                    return

    for at, tag in enumerate(tags):
        if tag is None:
            continue
        if not tag:
            count += 1
            numbers[at], parents[at], items[at] = count, numbers[around[-1][1]] if around else 0, open_items[-1]
            continue
        name = tag.strip("/")
        if tag[:1] == "/":
            close((name,))
            continue
        if name in BLOCKS:
            close(("p",))
        if name in ("p", "li", "table"):
            close(HEADINGS)
        if name == "li":
            close(("li",), within=("ul", "ol"))
        count += 1
        numbers[at], parents[at] = count, numbers[around[-1][1]] if around else 0
        if tag[-1] == "/" or name in VOID_TAGS:
            ends[at] = count
        else:
            around.append((name, at))
            opened[name] += 1
            if name == "li":
                open_items.append(count)
        items[at] = open_items[-1]
    for _, start in around:
        ends[start] = count + 1
    return numbers, ends, parents, items


def places(tags: pa.Array) -> pa.Array:
    """``place_elements`` for each page of an Arrow batch. Only ``PAGES_AT_ONCE`` are Python objects at a time."""
    numbers = pa.list_(pa.int32())
    done = [pa.array([], pa.struct([(n, numbers) for n in PLACE]))]
    for begin in range(0, len(tags), PAGES_AT_ONCE):
        placed = zip(*(place_elements(list(page)) for page in tags.slice(begin, PAGES_AT_ONCE).to_pandas()))
        done.append(pa.StructArray.from_arrays([pa.array(column, numbers) for column in placed], PLACE))
    return pa.concat_arrays(done)


def places_in_turn(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """``places``, handed on for ``PAGES_AT_ONCE`` pages at a time, so that a task never holds those of a whole Arrow batch."""
    for tags in batches:
        for begin in range(0, len(tags), PAGES_AT_ONCE):
            yield places(tags.slice(begin, PAGES_AT_ONCE))


_places = F.arrow_udf(places_in_turn, T.StructType([T.StructField(n, T.ArrayType(T.IntegerType())) for n in PLACE]))


def _placed(pages: DataFrame, keys: list[str], html: str) -> DataFrame:
    """Each page as one row: keys, and for its tokens the arrays ``raw`` and ``tag`` and their places ``_at``."""
    # An empty text ends every page, so that one of only comments or scripts still has a row.
    raw = F.concat(F.regexp_extract_all(F.col(html), F.lit(TOKEN_RE), 0), F.array(F.lit("")))
    split = pages.select(*keys, raw.alias("raw"))
    split = split.select(*keys, "raw", _tag_names(F.col("raw")).alias("tag"))
    return split.select(*keys, "raw", "tag", _places("tag").alias("_at"))


def page_tokens(pages: DataFrame, keys: list[str], html: str = "html") -> DataFrame:
    """Elements and texts of each page: keys, raw token, tag ('' for text), pos, end, parent and item.

    Rows alike in ``keys`` are copies of one page.
    """
    placed = _placed(pages, keys, html)
    names = ["raw", "tag", *PLACE]
    # Pages are dealt out by key once, as arrays; Spark keeps that through the explode, so no window or
    # aggregate over a page's tokens moves them again. Python steps don't keep it, so this comes after.
    rows = placed.select(*keys, "raw", "tag", "_at.*").dropDuplicates(keys)
    rows = rows.select(*keys, F.explode(F.arrays_zip(*names)).alias("t"))
    return rows.filter(F.col("t.pos").isNotNull()).select(*keys, *[F.col("t")[n].alias(n) for n in names])


def attributes(raw: Column, names: Collection[str] = ()) -> Column:
    """Attributes of an open tag in written order: ``name`` in lower case, and ``value`` as written ('' without one).

    With ``names``, only those that have one of them.
    """
    found = F.regexp_extract_all(F.regexp_replace(raw, r"^<[A-Za-z][^\s/>]*|/>$", ""), F.lit(ATTR_RE), 0)
    if names:
        found = F.filter(found, lambda a: a.rlike(rf"(?i)^(?:{'|'.join(names)})(?:[\s=]|\z)"))
    return F.transform(
        found,
        lambda a: F.struct(
            F.lower(F.regexp_extract(a, r"^([^\s=]+)", 1)).alias("name"),
            F.when(a.contains("="), F.regexp_replace(a, ATTR_VALUE_RE, "$1$2$3"))
            .otherwise(F.lit("")).alias("value")))


def _decoded(attrs: Column) -> Column:
    return F.transform(attrs, lambda a: F.struct(a["name"].alias("name"), decode_entities(a["value"]).alias("value")))


def page_nodes(pages: DataFrame, keys: list[str], html: str = "html") -> DataFrame:
    """Elements and texts of each page in document order, with the attributes that jobs read.

    ``pos`` counts both from 1. An element holds what stands after its own ``pos`` and before its ``end``.
    """
    t = page_tokens(pages, keys, html)
    is_open = F.col("tag") != ""
    attrs = _decoded(attributes(F.col("raw"), ATTRS))
    t = t.withColumn("attrs", F.when(is_open, attrs))
    t = t.select(*keys, "pos", F.when(is_open, F.lit("open")).otherwise(F.lit("text")).alias("kind"),
                 F.when(is_open, F.regexp_replace("tag", "/$", "")).alias("tag"), "end",
                 *[_attr(F.col("attrs"), a).alias("a_" + a) for a in ATTRS],
                 F.when(~is_open, decode_entities(F.regexp_replace("raw", "\r\n?", "\n"))).alias("text"))
    return t.select(*keys, "pos", "kind", "tag", "end", *["a_" + a for a in ATTRS],
                    class_tokens(F.col("a_class")).alias("classes"), "text")


def _one_newline(text: Column) -> Column:
    return F.when(text.contains("\r"), F.regexp_replace(text, "\r\n?", "\n")).otherwise(text)


def _node(n: Column, attrs: Column | None = None, **known: Column) -> Column:
    """A node of ``page_trees`` from its place, tag and text in ``n``, or as ``known``."""
    none = F.lit(None).cast("string")
    values = {a: none if attrs is None else _attr(attrs, a) for a in ATTRS}
    classes = F.lit(None).cast("array<string>") if attrs is None else class_tokens(values["class"])
    return F.struct(*[known.get(c, n[c]).alias(c) for c in (*PLACE, "tag", "text")],
                    *[v.alias("a_" + a) for a, v in values.items()], classes.alias("classes"))


def page_trees(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """Each page as one row: the columns ``keep``, and ``nodes``, an array of its elements and texts (``NODE``).

    Node number ``pos`` stands at that place of the array. An element holds what stands after it and before its ``end``.
    """
    placed = _placed(pages, keep, html).select(*keep, "raw", "tag", "_at.*")
    tokens = F.filter(F.arrays_zip("raw", "tag", *PLACE), lambda t: t["pos"].isNotNull())

    def read(t: Column) -> Column:
        none, tag = F.lit(None).cast("string"), F.rtrim(t["tag"], F.lit("/"))
        plain = F.char_length(t["raw"]) <= F.char_length(t["tag"]) + 2
        # Most nodes are texts or tags without attributes, so nothing is looked up for these.
        return (F.when(t["tag"] == "", _node(t, tag=none, text=decode_entities(_one_newline(t["raw"]))))
                .when(plain, _node(t, tag=tag, text=none))
                .otherwise(let(_decoded(attributes(t["raw"], ATTRS)), lambda attrs: _node(t, attrs, tag=tag, text=none))))

    return placed.select(*keep, F.transform(tokens, read).alias("nodes"))


def first_node(nodes: Column, flag: Callable[[Column], Column]) -> Column:
    return F.get(F.filter(nodes, flag), 0)


def inside(nodes: Column, element: Column) -> Column:
    """What an element holds, from all nodes of its page."""
    return F.slice(nodes, element["pos"] + 1, F.greatest(element["end"] - element["pos"] - 1, F.lit(0)))


def joined(nodes: Column) -> Column:
    """The texts among ``nodes``, joined unchanged."""
    return F.array_join(F.transform(nodes, lambda n: n["text"]), "")


def joined_pieces(nodes: Column) -> Column:
    """The texts among ``nodes``, each stripped, joined with nothing between them."""
    def stripped(text: Column) -> Column:
        # Most texts have no white space at their edges, and a search through all of them takes long.
        edges = F.concat(F.substring(text, 1, 1), F.substring(text, -1, 1))
        return F.when(edges.rlike(WS), strip_ws(text)).otherwise(text)

    return F.array_join(F.transform(nodes, lambda n: stripped(n["text"])), "")


def without(nodes: Column, flag: Callable[[Column], Column]) -> Column:
    """``nodes`` of a page with nulls in place of the elements that ``flag`` selects and of all they hold.

    The others keep their places. Each outermost selected element gives one cut, so no pairs of nodes are compared.
    """
    none = F.struct(F.array().cast("array<struct<start:int,cut:int,end:int>>").alias("cuts"), F.lit(1).alias("next"))

    def add(done: Column, n: Column) -> Column:
        end = F.greatest(n["end"], n["pos"] + 1)
        cut = F.struct(done["next"].alias("start"), n["pos"].alias("cut"), end.alias("end"))
        more = F.struct(F.concat(done["cuts"], F.array(cut)).alias("cuts"), end.alias("next"))
        return F.when(n["pos"] >= done["next"], more).otherwise(done)

    def pieces(found: Column) -> Column:
        kept = F.transform(found["cuts"], lambda c: F.concat(
            F.slice(nodes, c["start"], c["cut"] - c["start"]), F.array_repeat(F.lit(None).cast(NODE), c["end"] - c["cut"])))
        return F.concat(F.flatten(kept), F.slice(nodes, found["next"], F.size(nodes) - found["next"] + 1))

    return let(F.aggregate(F.filter(nodes, flag), none, add), pieces)


def written_nodes(pages: DataFrame, keys: list[str], html: str = "html") -> DataFrame:
    """Every page taken apart once, into a new table that later jobs read instead of the html.

    Columns: keys, pos, parent, tag, attributes, text, end, item. The table is stored in buckets by
    ``keys``, sorted by page and position, so that jobs read a page's nodes together without moving them.
    A text is kept with its white space, entities decoded; of a repeated attribute only the first is kept.
    """
    spark = pages.sparkSession
    t = page_tokens(pages, keys, html)
    is_open = F.col("tag") != ""
    first = F.filter(attributes(F.col("raw")), lambda a, i: F.array_position(
        F.transform(attributes(F.col("raw")), lambda b: b["name"]), a["name"]) == i + 1)
    rows = t.select(*keys, "pos", "parent", F.when(is_open, F.regexp_replace("tag", "/$", "")).alias("tag"),
                    F.when(is_open, _decoded(first)).alias("attributes"),
                    F.when(~is_open, decode_entities(F.col("raw"))).alias("text"), "end", "item")
    path = run_folder(spark, "page_nodes")
    name = "page_nodes_" + path.rsplit("-", 1)[-1]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.write.bucketBy(buckets, *keys).sortBy(*keys, "pos").format("parquet").option("path", path).saveAsTable(name))
    return spark.table(name)


def read_nodes(table: DataFrame, keys: list[str]) -> DataFrame:
    """The pages of a table that ``written_nodes`` made, in the form of ``page_trees``."""
    parts = table.select(*keys, F.struct("pos", "end", "parent", "item", "tag", _one_newline(F.col("text")).alias("text"),
                                         "attributes").alias("n"))
    pages = parts.groupBy(*keys).agg(F.sort_array(F.collect_list("n")).alias("nodes"))
    return pages.select(*keys, F.transform("nodes", lambda n: _node(n, n["attributes"])).alias("nodes"))


def class_tokens(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(f"[^{WS[1:]}+"), F.lit(0))


def has_class(name: str) -> Column:
    return F.coalesce(F.array_contains(F.col("classes"), name), F.lit(False))


def inside_any(flag: Column, keys: list[str]) -> Column:
    """True for a token strictly inside any element selected by ``flag`` (nesting allowed).

    Running maximum of the selected elements' ends over earlier tokens: an earlier selected
    element contains the token exactly when its end lies beyond the token.
    """
    w = Window.partitionBy(*keys).orderBy("pos").rowsBetween(_UNB, -1)
    reach = F.max(F.when(flag, F.col("end"))).over(w)
    return F.coalesce(reach > F.col("pos"), F.lit(False))


def owner(flag: Column, keys: list[str]) -> Column:
    """Start of the latest element selected by ``flag`` that contains the token, for selections
    whose elements do not nest inside each other (anchors, headings, paragraphs, list fields)."""
    w = Window.partitionBy(*keys).orderBy("pos").rowsBetween(_UNB, -1)
    last = F.last(F.when(flag, F.struct(F.col("pos").alias("s"), F.col("end").alias("e"))),
                  ignorenulls=True).over(w)
    return F.when(last["e"] > F.col("pos"), last["s"])


def glued(piece_col: str = "piece", order_col: str = "pos") -> Column:
    """Aggregate: stripped text pieces in document order, empties dropped, joined with ''."""
    items = F.sort_array(F.collect_list(F.when(F.col(piece_col) != "", F.struct(order_col, piece_col))))
    return F.array_join(F.transform(items, lambda s: s[piece_col]), "")


def element_texts(nodes: DataFrame, keys: list[str], selections: dict[str, Column]) -> DataFrame:
    """Glued text of selected elements: one row per (keys, sel, start) with ``text``.

    ``selections`` maps a name to a flag over open tags; elements of one selection must not nest.
    All selections are swept in one ordered window and aggregated in one grouped pass.
    """
    names = list(selections)
    for i, name in enumerate(names):
        nodes = nodes.withColumn(f"_own{i}", F.when(F.col("kind") == "text", owner(selections[name], keys)))
    owned = [F.when(F.col(f"_own{i}").isNotNull(),
                    F.struct(F.lit(name).alias("sel"), F.col(f"_own{i}").alias("start")))
             for i, name in enumerate(names)]
    rows = (nodes.select(*keys, "pos", strip_ws(F.col("text")).alias("piece"),
                         F.filter(F.array(*owned), lambda x: x.isNotNull()).alias("_own"))
            .filter(F.size("_own") > 0)
            .select(*keys, "pos", "piece", F.explode("_own").alias("_o"))
            .select(*keys, "pos", "piece", F.col("_o.sel").alias("sel"), F.col("_o.start").alias("start")))
    return rows.groupBy(*keys, "sel", "start").agg(glued().alias("text"))


def texts_by_start(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Per page: a map from ``sel:start`` to the glued text of that element (one row per page,
    bounded by the page's size), so one join on the page key attaches any number of fields."""
    entry = F.struct(F.concat_ws(":", F.col("sel"), F.col("start").cast("string")), F.col("text"))
    return texts.groupBy(*keys).agg(F.map_from_entries(F.collect_list(entry)).alias("_texts"))


def text_at(sel: str, start: Column) -> Column:
    """Glued text of the ``sel`` element starting at ``start`` from the ``_texts`` map (null if
    there is no such element or it has no text)."""
    return F.when(start.isNotNull(),
                  F.try_element_at(F.col("_texts"), F.concat_ws(":", F.lit(sel), start.cast("string"))))


_filled: ContextVar[list[DataFrame] | None] = ContextVar("filled", default=None)


@contextmanager
def caches_released() -> Iterator[None]:
    """Free, at the end of the block, the tables that ``materialized`` filled inside it. For jobs
    that write their result, so that nothing is read from those tables afterwards."""
    filled: list[DataFrame] = []
    token = _filled.set(filled)
    try:
        yield
    finally:
        _filled.reset(token)
        for df in filled:
            df.unpersist()


def materialized(df: DataFrame) -> DataFrame:
    """``df`` persisted and filled now, for node tables that several jobs branch from.

    Plans built over a filled cache know its hash partitioning (the page key), so every per-page
    window and aggregate on top of it runs without an exchange. Over a cache that is not filled
    yet, the cached adaptive plan reports no partitioning and every branch re-shuffles its tokens.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if (filled := _filled.get()) is not None:
        filled.append(df)
    df.count()
    return df
