"""A small tree-building HTML reader used as an independent check of the page extraction.

It builds an element tree with the standard library parser (a new ``li`` closes an open
``li`` of the same list, as browsers do) and answers the same questions as the Spark job
by walking the tree. It is slow and runs only in tests, on one machine.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {"img", "br", "meta", "link", "input", "hr", "source", "area", "base", "col", "wbr"}


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent = tag, dict(attrs), parent
        self.children: list = []

    @property
    def classes(self):
        return (self.attrs.get("class") or "").split()

    def text(self):
        return "".join(c if isinstance(c, str) else c.text() for c in self.children)

    def descendants(self):
        for c in self.children:
            if isinstance(c, Node):
                yield c
                yield from c.descendants()

    def find(self, tag, css=None):
        for d in self.descendants():
            if d.tag == tag and (css is None or css in d.classes):
                return d
        return None

    def find_all(self, tag, css=None):
        return [d for d in self.descendants() if d.tag == tag and (css is None or css in d.classes)]


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", [], None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag == "li":
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t in ("ul", "ol"):
                    break
                if t == "li":
                    del self.stack[i:]
                    break
        node = Node(tag, attrs, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Node(tag, attrs, self.stack[-1]))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> Node:
    b = TreeBuilder()
    b.feed(html)
    b.close()
    return b.root


def _int(text):
    try:
        return int(text.strip())
    except ValueError:
        return None


def listing_cards(fetch_id, page_no, fetched_at, status, html):
    if status != 200 or html is None or "</html>" not in html:
        return []
    out = []
    root = parse(html)
    pos = 0
    for region in root.find_all("div", "thumbnail_list"):
        for ul in [c for c in region.children if isinstance(c, Node) and c.tag == "ul"]:
            for li in [c for c in ul.children if isinstance(c, Node) and c.tag == "li"]:
                item_pos, pos = pos, pos + 1
                a = li.find("a")
                name = li.find("div", "ellipsis")
                if a is None or a.attrs.get("href") is None or name is None:
                    continue
                pid = _int(a.attrs["href"].split("/")[-1])
                if pid is None:
                    continue
                brand = li.find("div", "brand")
                price = li.find("span", "discount_price")
                count = li.find("div", "review_count")
                price_v = _int(price.text().replace(",", "")) if price is not None else None
                count_v = _int(count.text().replace(",", "")) if count is not None else None
                out.append((fetch_id, page_no, item_pos, str(pid), name.text(),
                            brand.text() if brand is not None else None, price_v,
                            count_v if count_v is not None else 0, fetched_at))
    return out


def review_page(fetch_id, url, fetched_at, status, html):
    """(reason, rows) of one product fetch; reason is None for accepted pages."""
    if status != 200 or html is None:
        return "failed", []
    if "</html>" not in html:
        return "incomplete", []
    root = parse(html)
    blocks = root.find_all("div", "pdt_review--score")
    answers = []
    for b in blocks:
        h5 = b.find("h5")
        for per in b.find_all("div", "pdt_review--per"):
            answers.append((h5, per.find("strong"), per.find("em")))
    if any(b.find("h5") is None for b in blocks):
        return "missing_question", []
    if any(s is None or e is None for _, s, e in answers):
        return "missing_answer", []
    if any(_int(e.text()[:-1]) is None for _, _, e in answers):
        return "bad_percent", []
    pdt_id = url.split("/")[-1]
    rows = [(fetch_id, pdt_id, h.text(), s.text(), float(_int(e.text()[:-1])), i, fetched_at)
            for i, (h, s, e) in enumerate(answers)]
    return None, rows
