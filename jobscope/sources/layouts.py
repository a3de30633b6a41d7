"""Layout descriptions of the job sites and the extractor that applies them.

A layout says where postings sit in a page and where each field sits in a
posting; :func:`extract_items` and :func:`extract_fields` apply it to one
parsed page. Adding a site means writing a new layout, not new code.

Listing layout keys:

- ``container``: optional selector; only its first match is searched.
- ``item``: selector of one posting.
- ``skip_if``: items containing any of these selectors are skipped (ads).
- ``require``: items without this selector are skipped (empty items).
- ``require_fields``: items where these fields came out empty are skipped.
- ``fields``: name -> field spec (below).
- ``labels``: routing of labelled list entries to fields (below).

Field specs (all optional keys):

- ``self_attr``: attribute of the item element itself.
- ``select`` + ``index`` (default 0): the element to read; ``join`` joins the
  text of all matches instead; ``attr`` reads an attribute instead of text.
- ``absolute``: ``"page"`` or ``"root"`` resolves a link against the page url
  or the site root.
- ``number``: keep the first digit run as an integer.
- ``regex``: keep group 1 of the first match among the selected elements.
- ``keyword_parent``: text pieces matching this pattern are tried in order;
  the first whose parent's text contains one of ``parent_words`` gives the value.
- ``text_number``: the first non-zero digit run among text pieces matching
  this pattern.
- ``term``: ``<dt>`` containing this word; the value is the next ``<dd>``.

Label routing: ``{"select": ..., "rules": [...]}``. Each selected entry goes to
the first rule whose test (``startswith`` or ``contains`` on the entry text)
matches; ``take`` is ``links`` (link texts joined by ", "), ``first_link``,
or ``rest`` (text after the label). ``after`` adds a second field: the text
after the last occurrence of the marker, then after its last ``:``. A later
entry overwrites an earlier one.
"""

from __future__ import annotations

import re

from jobscope.sources.html import Node, absolute, first_number, select, select_one, squash

# Board listing page: one posting per li.post-id with a content block.
BOARD_LISTING = {
    "source": "board",
    "item": "li.post-id",
    "require": "div.col-sm-10",
    "fields": {
        "post_id": {"self_attr": "id"},
        "title": {"select": "div.col-sm-10 a.titreJob"},
        "url": {"select": "div.col-sm-10 a.titreJob", "attr": "href", "absolute": "page"},
        "likes": {"select": "div.col-sm-10 a.addlikebtns span", "number": True},
        "company": {"select": "div.col-sm-10 div.info span", "index": 0, "first_block": "div.info"},
        "mission_desc": {"select": "div.col-sm-10 div.info span", "index": 1, "first_block": "div.info"},
        "date_posted": {"select": "div.col-sm-10 em.date span", "index": 0},
        "pub_end": {"select": "div.col-sm-10 em.date span", "index": 1},
        "posts_proposed": {"select": "div.col-sm-10 em.date span", "index": 2},
    },
    "labels": {
        "select": "div.col-sm-10 div.info ul li",
        "rules": [
            {"test": "startswith", "label": "Secteur", "field": "sector", "take": "links"},
            {"test": "startswith", "label": "Fonction", "field": "fonction", "take": "links"},
            {"test": "contains", "label": "Expérience requise", "field": "experience", "take": "first_link"},
            {"test": "contains", "label": "Niveau d'étude", "field": "education_level", "take": "first_link"},
            {"test": "contains", "label": "Type de contrat proposé", "field": "contract_type",
             "take": "first_link", "after": ("Télétravail", "telework")},
            {"test": "contains", "label": "Lieu de travail", "field": "location", "take": "first_link"},
            {"test": "contains", "label": "Localisation", "field": "location", "take": "first_link"},
        ],
    },
}

# Board detail page.
BOARD_DETAIL = {
    "source": "board",
    "fields": {
        "description": {"select": "div.job-description"},
        "requirements": {"select": "div.requirements"},
        "salary": {"keyword_parent": r"(?i)salaire|rémunération|MAD|DH", "parent_words": ["salaire", "rémunération"]},
        "view_count": {"text_number": r"(?i)vu"},
    },
}

# Classified listing page: li items of the first ul.cars-list, ads skipped.
CLASSIFIED_LISTING = {
    "source": "classified",
    "container": "ul.cars-list",
    "item": "li",
    "skip_if": ["div.ad-item"],
    "require_fields": ["title"],
    "fields": {
        "ad_id": {"self_attr": "id"},
        "title": {"select": "a[href]"},
        "url": {"select": "a[href]", "attr": "href", "absolute": "root"},
        "company": {"select": "div.company-name"},
        "location": {"select": "span.location"},
        "date_posted": {"select": "span.date"},
        "time_posted": {"select": "span.time"},
    },
}

# Classified detail page.
CLASSIFIED_DETAIL = {
    "source": "classified",
    "fields": {
        "description": {"select": "div.description", "raw": True},
        "advertiser": {"term": "Annonceur", "select": "div.infoannonce dt"},
        "view_count": {"select": "ul.info-holder li", "regex": r"Vue:\s*(\d+)", "number": True},
    },
    "labels": {
        "select": "ul.extraQuestionName li",
        "rules": [
            {"test": "startswith", "label": "Domaine :", "field": "sector", "take": "rest"},
            {"test": "startswith", "label": "Fonction :", "field": "fonction", "take": "rest"},
            {"test": "startswith", "label": "Contrat :", "field": "contract_type", "take": "rest"},
            {"test": "startswith", "label": "Entreprise :", "field": "company_type", "take": "rest"},
            {"test": "startswith", "label": "Salaire :", "field": "salary", "take": "rest"},
            {"test": "startswith", "label": "Niveau d'études :", "field": "education_level", "take": "rest"},
        ],
    },
}

LISTING_LAYOUTS = {"board": BOARD_LISTING, "classified": CLASSIFIED_LISTING}
DETAIL_LAYOUTS = {"board": BOARD_DETAIL, "classified": CLASSIFIED_DETAIL}


def _field(scope: Node, spec: dict, page_url: str, item: Node | None = None):
    if "self_attr" in spec:
        value = (item or scope).attrs.get(spec["self_attr"])
        return value if value else None
    if "keyword_parent" in spec:
        pattern = re.compile(spec["keyword_parent"])
        for piece, parent in scope.texts():
            if parent.tag in ("script", "style", "title") or not pattern.search(piece):
                continue
            parent_text = squash(parent.text())
            if any(w in parent_text.lower() for w in spec["parent_words"]):
                return parent_text
        return None
    if "text_number" in spec:
        pattern = re.compile(spec["text_number"])
        for piece, parent in scope.texts():
            if parent.tag in ("script", "style", "title") or not pattern.search(piece):
                continue
            n = first_number(piece)
            if n:
                return n
        return None
    if "term" in spec:
        for dt in select(scope, spec["select"]):
            if spec["term"] in dt.text():
                dd = dt.next_element_sibling()
                if dd is not None and dd.tag == "dd":
                    return dd.text().strip()
        return None
    if "first_block" in spec:
        block = select_one(scope, "div.col-sm-10 " + spec["first_block"]) or select_one(scope, spec["first_block"])
        spans = select(block, "span")
        idx = spec.get("index", 0)
        return squash(spans[idx].text()) if len(spans) > idx else None
    found = select(scope, spec["select"])
    if "regex" in spec:
        pattern = re.compile(spec["regex"])
        for el in found:
            m = pattern.search(el.text())
            if m:
                return int(m.group(1)) if spec.get("number") else m.group(1)
        return None
    if spec.get("join"):
        return spec["join"].join(squash(el.text()) for el in found) if found else None
    idx = spec.get("index", 0)
    if len(found) <= idx:
        return None
    el = found[idx]
    if "attr" in spec:
        value = el.attrs.get(spec["attr"])
        if value is not None and spec.get("absolute"):
            value = absolute(value, page_url, spec["absolute"])
        return value
    if spec.get("raw"):
        return el.text().strip()
    text = squash(el.text())
    return first_number(text) if spec.get("number") else text


def _labels(scope: Node, spec: dict, out: dict) -> None:
    for entry in select(scope, spec["select"]):
        text = entry.text().strip()
        for rule in spec["rules"]:
            hit = text.startswith(rule["label"]) if rule["test"] == "startswith" else rule["label"] in text
            if not hit:
                continue
            links = select(entry, "a")
            if rule["take"] == "links":
                out[rule["field"]] = ", ".join(squash(a.text()) for a in links)
            elif rule["take"] == "first_link":
                if links:
                    out[rule["field"]] = squash(links[0].text())
            else:
                out[rule["field"]] = text[len(rule["label"]):].strip() if rule["test"] == "startswith" \
                    else text.split(rule["label"], 1)[1].strip()
            if "after" in rule and rule["after"][0] in text:
                marker, name = rule["after"]
                out[name] = squash(text.split(marker)[-1].split(":")[-1])
            break


def extract_items(root: Node | None, page_url: str, layout: dict) -> list[dict]:
    """Postings of one listing page, in page order."""
    if root is None:
        return []
    scope = root
    if layout.get("container"):
        scope = select_one(root, layout["container"])
        if scope is None:
            return []
    out = []
    for item in select(scope, layout["item"]):
        if any(select_one(item, s) is not None for s in layout.get("skip_if", [])):
            continue
        if layout.get("require") and select_one(item, layout["require"]) is None:
            continue
        rec = {name: _field(item, spec, page_url, item) for name, spec in layout["fields"].items()}
        if "labels" in layout:
            _labels(item, layout["labels"], rec)
        if any(not rec.get(f) for f in layout.get("require_fields", [])):
            continue
        out.append(rec)
    return out


def extract_fields(root: Node | None, page_url: str, layout: dict) -> dict | None:
    """Fields of one detail page; ``None`` when the page could not be read."""
    if root is None:
        return None
    rec = {name: _field(root, spec, page_url) for name, spec in layout["fields"].items()}
    if "labels" in layout:
        _labels(root, layout["labels"], rec)
    return rec


def page_links(root: Node | None, page_url: str, container: str = "span.jobs", inner: str = "select option",
               attr: str = "value") -> list[str]:
    """Values of the page selector's options, in document order."""
    block = select_one(root, container)
    if block is None:
        return []
    select_el = select_one(block, "select")
    if select_el is None:
        return []
    return [o.attrs.get(attr, "") for o in select(select_el, "option")]
