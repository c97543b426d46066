"""Pure-Python reference page parsers built on ``html.parser``, sharing no code with the library."""

from __future__ import annotations

import re
from datetime import datetime
from functools import cache
from html.parser import HTMLParser

DATE_FORMATS = {
    r"[A-Z][a-z]{2} \d\d?, \d{4}": "%b %d, %Y",
    r"[A-Z][a-z]+ \d\d?, \d{4}": "%B %d, %Y",
    r"[A-Z][a-z]+ \d\d? \d{4} \d\d:\d\d [AP]M": "%B %d %Y %I:%M %p",
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d": "%Y-%m-%dT%H:%M:%S",
}


class Node:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.children = []

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.walk()

    def is_a(self, selector):
        """Return whether the node matches ``tag``, ``tag.class``, ``tag#id`` or ``tag=exact class``."""
        tag, operator, value = re.fullmatch(r"(\w*)([.#=]?)(.*)", selector).groups()
        classes = self.attributes.get("class") or ""
        candidates = {
            "": [""],
            ".": classes.split(),
            "=": [classes],
            "#": [self.attributes.get("id")],
        }
        return tag in ("", self.tag) and value in candidates[operator]

    def all(self, selector, *descendant_selectors):
        matches = [
            node
            for node in self.walk()
            if isinstance(node, Node) and node.is_a(selector)
        ]
        if not descendant_selectors:
            return matches
        return list(
            dict.fromkeys(
                descendant
                for node in matches
                for descendant in node.all(*descendant_selectors)
            )
        )

    def one(self, *selectors):
        return next(iter(self.all(*selectors)), None)

    def later_siblings(self):
        siblings = [child for child in self.parent.children if isinstance(child, Node)]
        return siblings[siblings.index(self) + 1 :]

    @property
    def text(self):
        return "".join(child for child in self.walk() if isinstance(child, str))

    @property
    def joined(self):
        return "".join(child.strip() for child in self.walk() if isinstance(child, str))


class _Parser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.open = Node("", {}, None)

    def handle_starttag(self, tag, attrs):
        node = Node(tag, attrs, self.open)
        self.open.children.append(node)
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.open = node

    def handle_endtag(self, tag):
        node = self.open
        while node and node.tag != tag:
            node = node.parent
        if node:
            self.open = node.parent

    def handle_data(self, data):
        if self.open.tag not in ("script", "style"):
            self.open.children.append(data)


def parse_html(html):
    parser = _Parser()
    parser.feed(html)
    parser.close()
    return parser.root


def stripped(node):
    return node and node.text.strip()


def parse_integer(text, pattern=r"[+-]?[0-9]+"):
    if (
        text is not None
        and re.fullmatch(pattern, text)
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    return None


def number(text):
    return None if text is None else parse_integer(text.replace(",", "").strip())


def date(text):
    for pattern, date_format in DATE_FORMATS.items():
        if re.fullmatch(pattern, text or "", re.ASCII):
            try:
                return datetime.strptime(text, date_format)
            except ValueError:
                return None
    return None


@cache
def search_page(html):
    """Parse a search page and return ``(error_code, runs)``."""
    if html is None:
        return "no_html", []
    blocks = parse_html(html).all("div=row", "div=col-12 col-lg-9", "div")
    if len(blocks) < 2:
        return "no_list", []
    runs = [_parse_run(entry) for entry in blocks[1].all("div=col-12 list-col")]
    for error_code in ("bad_id", "no_model"):
        if any(run[error_code] for run in runs):
            return error_code, []
    return None, [{**run, "pos": pos} for pos, run in enumerate(runs, start=1)]


def _parse_run(entry):
    def extract_value(css_class, label_text):
        for label in entry.all(f"span.{css_class}"):
            for sibling in label.later_siblings()[:1]:
                if label_text in label.text and sibling.tag == "span":
                    return stripped(sibling)
        return None

    def extract_score(label_text):
        return parse_integer(
            (extract_value("list-col-subtitle-score", label_text) or "").replace(
                ",", ""
            ),
            "[0-9]+",
        )

    links = [
        a for a in entry.all("a") if a.attributes.get("href", "").startswith("/v6/cpu/")
    ]
    result_id = (
        parse_integer(links[0].attributes["href"].rpartition("/")[2]) if links else None
    )
    model = stripped(entry.one("span.list-col-model"))
    lines = filter(None, map(str.strip, (model or "").splitlines()))
    name, frequency, cores = (next(lines, None) for _ in range(3))
    date_text = (
        (extract_value("list-col-subtitle", "Uploaded") or "")
        .partition("\n")[0]
        .strip()
    )
    has_cores = "core" in (cores or "")
    return {
        "bad_id": links and result_id is None,
        "no_model": model is None,
        "cpu_result_id": result_id,
        "system": stripped(links[0]) if links else None,
        "cpu_model": name,
        "frequency": frequency,
        "cores": (
            parse_integer(re.sub(r"cores?|\(|\)", "", cores).strip())
            if has_cores
            else None
        ),
        "date_text": date_text,
        "uploaded": date(date_text),
        "platform": extract_value("list-col-subtitle", "Platform"),
        "single_core_score": extract_score("Single-Core Score"),
        "multi_core_score": extract_score("Multi-Core Score"),
    }


def total_pages(html):
    pagination = parse_html(html).one("ul.pagination")
    labels = (
        map(stripped, pagination.all("li.page-item", "a.page-link"))
        if pagination
        else []
    )
    return max(
        (int(text) for text in labels if re.fullmatch("[0-9]{1,9}", text)), default=1
    )


@cache
def latest_page(html):
    """Parse a latest-results page and return ``(error_code, model_names)``."""
    if html is None:
        return "no_html", []
    models = [
        stripped(e.one("span.list-col-model"))
        for e in parse_html(html).all("div.list-col-inner")
    ]
    return None, [model and model.partition("\n")[0].strip() for model in models]


@cache
def ranking_page(html):
    """Parse a ranking page and return ``(error_code, score_rows, model_names)``."""
    if html is None:
        return "no_html", [], []
    page = parse_html(html)
    link_texts = [
        stripped(cell.one("a")) for cell in page.all("tbody", "tr", "td.name")
    ]
    names = [] if None in link_texts else link_texts
    rows = []
    for section in ("single-core", "multi-core"):
        block = page.one(f"div#{section}")
        table = block and block.one("table.table")
        section_start = len(rows)
        for row in table.all("tbody", "tr") if table else []:
            cell, score = row.one("td.name"), stripped(row.one("td.score"))
            if score is not None and number(score) is None:
                return "bad_score", [], names
            if name := cell and stripped(cell.one("a")):
                description = cell.text.replace(name, "")
                frequencies = re.findall(r"[0-9.]+\s*GHz", description)
                core_counts = re.findall(r"\(([0-9]+) cores?\)", description)
                rows.append(
                    {
                        "section": section,
                        "pos": len(rows) - section_start + 1,
                        "cpu_model": name,
                        "frequency": frequencies[0] if frequencies else None,
                        "cores": parse_integer(core_counts[0]) if core_counts else None,
                        "score": number(score),
                    }
                )
    return "no_link" if None in link_texts else None, rows, names


@cache
def detail_page(html):
    """Parse a detail page and return ``(error_code, content)``."""
    if html is None:
        return "no_html", None
    page = parse_html(html)
    tables = page.all("table.system-table")
    if len(tables) < 4:
        return "few_tables", None

    def extract_value(label):
        cells = [cell for cell in page.all("td.system-name") if cell.text == label]
        values = (
            [cell for cell in cells[0].later_siblings() if cell.tag == "td"]
            if cells
            else []
        )
        return values[0].joined if values else None

    sections = {name: {} for name in ("system", "cpu", "memory", "single", "multi")}
    for name, table in zip(("system", "cpu", "memory"), tables[1:]):
        cells = (
            [cell.joined for cell in row.all("td")] for row in table.all("tbody", "tr")
        )
        sections[name].update(pair for pair in cells if len(pair) == 2)
    for name, table in zip(("single", "multi"), page.all("table.benchmark-table")):
        for row in table.all("tbody", "tr"):
            label, score, description = map(
                row.one, ("td.name", "td.score", "span.description")
            )
            if label and score:
                leading_text = [
                    child for child in score.children[:1] if isinstance(child, str)
                ]
                sections[name][label.joined] = {
                    "score": "".join(leading_text).strip(),
                    "description": description.joined if description else "",
                }
    single_score, multi_score = [
        *map(stripped, page.all(".score-container", ".score")),
        None,
        None,
    ][:2]
    return None, {
        "title": stripped(page.one("title")),
        "upload_date": date(extract_value("Upload Date")),
        "views": number(extract_value("Views")),
        "cpu_codename": sections["cpu"].get("Codename"),
        "single_core_score": number(single_score),
        "multi_core_score": number(multi_score),
        **sections,
    }
