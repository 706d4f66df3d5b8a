"""Builders of small landed tables for tests. All pages here are made up for the tests."""

import datetime as dt

from akinita import schema

T0 = dt.datetime(2026, 6, 1, 12, 0, 0)


def ad_html(table, lists=(), title="Δυάρι 50 τ.μ.", description=("Περιγραφή", " (Φωτεινό) "),
            href="https://maps.example.net/place/35.33,25.13", extra_cells=()):
    rows = "".join(f'<tr><td class="title">{k}</td><td class="value">{v}</td></tr>' for k, v in table)
    cells = "".join(f'<td class="value">{c}</td>' for c in extra_cells)
    dls = "".join('<dl class="attribute">' + "".join(f"<dt>{k}</dt><dd>{v}</dd>" for k, v in items)
                  + "</dl>" for items in lists)
    h1 = f"<h1>{title}</h1>" if title is not None else ""
    desc = ""
    if description is not None:
        desc = '<div class="classi-text mrg-top-md">' + "".join(f"<p>{p}</p>" for p in description) + "</div>"
    link = f'<a class="btn btn-secondary" href="{href}">Χάρτης</a>' if href else ""
    return f"<html><body>{h1}<table>{rows}{cells}</table>{dls}{desc}{link}</body></html>"


BASE_TABLE = [("Κωδ. Αγγελίας", "1001"), ("Τύπος", "Ενοικίαση"), ("Τιμή", "<b>500</b> &euro;"),
              ("Εμβαδόν", "50"), ("Τιμή / τ.μ.", "10 €")]


def with_changes(table=BASE_TABLE, drop=(), **changes):
    """The base table with labels replaced or removed; new labels appended."""
    out, seen = [], set()
    for k, v in table:
        if k in drop:
            continue
        if k in changes:
            v = changes[k]
        out.append((k, v))
        seen.add(k)
    out += [(k, v) for k, v in changes.items() if k not in seen]
    return out


def ad_pages_df(spark, pages):
    """pages: list of (seq, html) or (seq, html, status, url, crawl_id)."""
    rows = []
    for p in pages:
        seq, html = p[0], p[1]
        status = p[2] if len(p) > 2 else 200
        url = p[3] if len(p) > 3 else f"https://ads.example.com/ad/{seq}"
        crawl = p[4] if len(p) > 4 else 1
        rows.append((url, crawl, seq, status, T0 + dt.timedelta(seconds=seq), html))
    return spark.createDataFrame(rows, schema.AD_PAGES)


def index_html(hrefs):
    cards = "".join(
        '<article class="classi-list-item"><div class="classi-list-item-body">'
        + (f'<a class="image-content" href="{h}"></a>' if h is not None else "")
        + "</div></article>" for h in hrefs)
    return f'<html><body><div class="classi-list">{cards}</div></body></html>'
