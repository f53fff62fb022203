"""A small tree builder on Python's html.parser, used as a brute-force reference in tests.

It applies the same element rules as the Spark model: void elements have no content, an
unclosed p ends at the next block, an unclosed heading at the next p, li or table, an unclosed li
at the next li of its list, and a close tag closes every element opened after its matching open.
"""
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
HEADINGS = ["h1", "h2", "h3", "h4", "h5", "h6"]
BLOCKS = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form",
          "header", "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul", *HEADINGS}


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent, self.children = tag, attrs, parent, []

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def walk(self):
        for c in self.children:
            if isinstance(c, Node):
                yield c
                yield from c.walk()

    def texts(self):
        for c in self.children:
            if isinstance(c, Node):
                yield from c.texts()
            else:
                yield c

    def glued(self):
        return "".join(t.strip() for t in self.texts() if t.strip())


class Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.stack = [self.root]
        self.skip = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
            return
        first = {}
        for k, v in attrs:
            first.setdefault(k, v if v is not None else "")
        if tag in BLOCKS:
            self._close_open({"p"}, stop={"#root"})
        if tag in ("p", "li", "table"):
            self._close_open(set(HEADINGS), stop={"#root"})
        if tag == "li":
            self._close_open({"li"}, stop={"ul", "ol", "#root"})
        node = Node(tag, first, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, dict((k, v or "") for k, v in attrs), self.stack[-1])
        self.stack[-1].children.append(node)

    def _close_open(self, tags, stop):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in stop:
                return
            if self.stack[i].tag in tags:
                del self.stack[i:]
                return

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        if not self.skip:
            self.stack[-1].children.append(data)


def parse(html: str) -> Node:
    b = Builder()
    b.feed(html)
    b.close()
    return b.root


def container(root: Node):
    for n in root.walk():
        if n.tag == "main":
            return "main", n
        if n.attrs.get("id") == "main":
            return "#main", n
        if n.tag == "article":
            return "article", n
        if n.tag == "div" and "main-content" in n.classes():
            return "div.main-content", n
    return "page", root
