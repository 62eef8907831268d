"""XBRL and inline XBRL documents to one row per fact with its context.

Both forms are parsed by one tolerant streaming parser (the standard
library's ``html.parser``, which lower-cases tags and keeps namespace
prefixes).  Contexts and units are resolved inside each document, so a
document is the unit of work: documents are spread over tasks by
``mapInPandas`` and never gathered.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

from lodestar.operators.udf import short_frames

_FACT_FIELDS = ("position int, concept string, prefix string, value double, value_text string, unit string, "
               "context_id string, entity string, period_start string, period_end string, segment string")

_SKIP_PREFIXES = {"xbrli", "link", "xlink", "ix", "xbrldi", "html", "dei_skip"}


def _num(text: str, scale: str | None, sign: str | None) -> float | None:
    cleaned = text.replace(",", "").replace(" ", "").replace("$", "")
    if cleaned.startswith("(") and cleaned.endswith(")"):
        cleaned, sign = cleaned[1:-1], "-"
    try:
        value = float(cleaned)
    except ValueError:
        return None
    if scale:
        try:
            value *= 10 ** int(scale)
        except ValueError:
            pass
    return -value if sign == "-" else value


class _XbrlParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.contexts: dict[str, dict] = {}
        self.units: dict[str, str] = {}
        self.facts: list[dict] = []
        self.path: list[str] = []
        self.ctx: dict | None = None
        self.unit: dict | None = None
        self.fact: dict | None = None
        self.text: list[str] = []

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        self.path.append(tag)
        self.text = []
        if tag == "xbrli:context":
            self.ctx = {"id": a.get("id"), "entity": None, "start": None, "end": None, "members": []}
        elif tag == "xbrli:unit":
            self.unit = {"id": a.get("id"), "num": [], "den": [], "in_den": False}
        elif tag == "xbrli:unitdenominator" and self.unit is not None:
            self.unit["in_den"] = True
        elif tag in ("ix:nonfraction", "ix:nonnumeric") or ("contextref" in a and ":" in tag
                                                             and tag.split(":")[0] not in _SKIP_PREFIXES):
            name = a.get("name") if tag.startswith("ix:") else tag
            prefix, _, local = (name or "").rpartition(":")
            self.fact = {"concept": local or name, "prefix": prefix or None, "context": a.get("contextref"),
                         "unit": a.get("unitref"), "scale": a.get("scale"), "sign": a.get("sign"),
                         "numeric": tag != "ix:nonnumeric", "tag": tag, "buf": []}

    def handle_data(self, data):
        self.text.append(data)
        if self.fact is not None:
            self.fact["buf"].append(data)

    def handle_endtag(self, tag):
        text = "".join(self.text).strip()
        if self.ctx is not None:
            if tag == "xbrli:identifier":
                self.ctx["entity"] = text
            elif tag in ("xbrli:startdate",):
                self.ctx["start"] = text
            elif tag in ("xbrli:enddate", "xbrli:instant"):
                self.ctx["end"] = text
            elif tag in ("xbrldi:explicitmember", "xbrldi:typedmember"):
                self.ctx["members"].append(text)
            elif tag == "xbrli:context":
                self.contexts[self.ctx["id"]] = self.ctx
                self.ctx = None
        if self.unit is not None:
            if tag == "xbrli:measure":
                measure = text.split(":")[-1]
                (self.unit["den"] if self.unit["in_den"] else self.unit["num"]).append(measure)
            elif tag == "xbrli:unit":
                u = "*".join(self.unit["num"]) + ("/" + "*".join(self.unit["den"]) if self.unit["den"] else "")
                self.units[self.unit["id"]] = u
                self.unit = None
        if self.fact is not None and tag == self.fact["tag"]:
            f = self.fact
            raw = "".join(f["buf"]).strip()
            f["text"] = raw
            f["value"] = _num(raw, f["scale"], f["sign"]) if f["numeric"] else None
            self.facts.append(f)
            self.fact = None
        if self.path and self.path[-1] == tag:
            self.path.pop()


def parse_facts(content: str | None) -> list[tuple]:
    if not content:
        return []
    parser = _XbrlParser()
    parser.feed(content)
    parser.close()
    out = []
    for f in parser.facts:
        ctx = parser.contexts.get(f["context"] or "", {})
        members = ctx.get("members") or []
        out.append((f["concept"], f["prefix"], f["value"], f["text"], parser.units.get(f["unit"] or "", f["unit"]),
                    f["context"], ctx.get("entity"), ctx.get("start"), ctx.get("end"),
                    "|".join(members) if members else None))
    return out


def extract_facts(docs: DataFrame, key: str = "doc_id", content: str = "content") -> DataFrame:
    """One row per fact: its place in the document, concept, numeric value, unit, context, entity, period and segment."""
    key_type = docs.schema[key].dataType.simpleString()
    cols = ["position", "concept", "prefix", "value", "value_text", "unit", "context_id", "entity", "period_start",
            "period_end", "segment"]

    def run(batches):
        for pdf in short_frames(batches):
            rows = [(k, place, *fact) for k, c in zip(pdf[key], pdf[content]) for place, fact in enumerate(parse_facts(c))]
            frame = pd.DataFrame(rows, columns=["doc_id", *cols])
            frame["value"] = frame["value"].astype("float64")
            yield frame

    return docs.select(key, content).mapInPandas(run, f"doc_id {key_type}, {_FACT_FIELDS}")
