"""HTML builders that mimic the results site's layout. All names and scores are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from html import escape

# Markup that looks like content but that a browser would not render.
DECOY_MARKUP = (
    '<script>show(\'<div class="list-col-inner"><td class="name">\');</script>'
    '<!-- <div class="col-12 list-col"><div class="list-col-inner">gone</div></div> -->'
)


def fetch(page_id: int, html: str | None, **overrides) -> dict:
    """Build a row for any of the page tables."""
    fetched_at = datetime(2025, 12, 20) + timedelta(minutes=page_id)
    defaults = {
        "crawl_id": 1,
        "page": 1,
        "fetched_at": fetched_at,
        "url": f"page/{page_id}",
    }
    return {"page_id": page_id, "html": html, **defaults, **overrides}


def entry(
    result_id=1,
    uploaded="Dec 20, 2025",
    model="Acme Z8\n3200 MHz\n(8 cores)",
    system="Tower",
    platform="Linux",
    single="2,100",
    multi="11500",
) -> str:
    """Render the listing entry for a benchmark run. Pass ``None`` to omit an element."""
    parts = ['<a href="/user/someone" title="a > b < c">someone</a>']
    if result_id is not None:
        parts.append(f'<a href="/v6/cpu/{result_id}">{escape(system)}</a>')
    if model is not None:
        parts.append(f'<span class="list-col-model wide">\n{escape(model)}\n</span>')
    fields = [
        ("list-col-subtitle", "Uploaded", uploaded),
        ("list-col-subtitle", "Platform", platform),
        ("list-col-subtitle-score", "Single-Core Score", single),
        ("list-col-subtitle-score", "Multi-Core Score", multi),
    ]
    for css_class, label, value in fields:
        value_html = "" if value is None else f"<span>{escape(value)}</span>"
        parts.append(
            f'<div><span class="{css_class}">{label}</span>\n{value_html}</div>'
        )
    return f'<div class="col-12 list-col"><div class="list-col-inner">{"".join(parts)}</div></div>'


def render_listing_page(*entries: str, labels=(), side_bar: str = "") -> str:
    links = "".join(
        map('<li class="page-item"><a class="page-link">{}</a></li>'.format, labels)
    )
    return (
        f'<!DOCTYPE html><body><div class="row"><div class="col-12 col-lg-9"><div>Runs<br></div>'
        f'<div>{DECOY_MARKUP}{"".join(entries)}</div></div><div class="col-12 col-lg-3">{side_bar}</div>'
        f'</div><ul class="pagination">{links}</ul></body>'
    )


def ranked(name="Acme Z8", score="2,050", description="3.2 GHz (8 cores)") -> str:
    link = "" if name is None else f"<a>\n{escape(name)}\n</a>"
    score_cell = "" if score is None else f'<td class="score">{score}</td>'
    return f'<tr><td class="name">{link}<div>{description}</div></td>{score_cell}</tr>'


def ranking(single=(), multi=(), other=()) -> str:
    sections = {"single-core": single, "multi-core": multi, "thrift": other}
    return DECOY_MARKUP + "".join(
        f'<div id="{name}"><table class="table wide"><tbody>{"".join(rows)}</tbody></table></div>'
        for name, rows in sections.items()
        if rows
    )


def detail(
    title=" A tower ",
    metadata=(("Upload Date", "March 5 2024 04:30 PM"), ("Views", "1,204")),
    specs=([("Model", "Tower")], [("Codename", "Birch")], [("Size", "32 <b>GB</b>")]),
    workloads=([("HDR", '2,200<br><span class="description">10.8 <i>fps</i></span>')],),
    scores=("2100", "11,500"),
) -> str:
    def render_table(css_class, rows, name_class, value_class):
        body = "".join(
            f'<tr><td class="{name_class}">{name}</td>'
            + "".join(f'<td class="{value_class}">\n{value}\n</td>' for value in values)
            + "</tr>"
            for name, *values in rows
        )
        head = "<thead><tr><td>Name</td><td>Value</td></tr></thead>"
        return f'<table class="table {css_class}">{head}<tbody>{body}</tbody></table>'

    return "".join(
        [
            "" if title is None else f"<title>{title}</title>",
            DECOY_MARKUP,
            *(
                f'<div class="score-container"><p class="score">{text}</p></div>'
                for text in scores
            ),
            *(
                render_table("system-table", rows, "system-name", "value")
                for rows in (metadata, *specs)
            ),
            *(
                render_table("benchmark-table", rows, "name", "score")
                for rows in workloads
            ),
        ]
    )
