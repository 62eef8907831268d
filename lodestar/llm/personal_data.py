"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words score them.

Emails, IPv4 addresses, payment cards and international phone numbers are always reported
once their pattern and checks hold; nearby words only change their score.  IBANs (confirmed by
their mod-97 checksum) and phone numbers without a country code (only beside a word that names
a phone) are found as well.  Positions count code points; ends are exclusive.  Within a kind,
spans are the leftmost that don't overlap.  Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
SPANS_SCHEMA = "doc_id long, spans array<struct<kind:string,start:long,end:long,score:double>>"
#: Characters before and after a span in which words count as its context.
CONTEXT = 50

# Runs are entered at their first character only: a later start in the same run fails alike.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN_START = re.compile(r"\b[A-Z]{2}[0-9]{2}(?=\x20?[A-Z0-9]{4})")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(.-])\(?[0-9]{2,5}\)?[\x20/-][0-9]{3,4}[\x20-]?[0-9]{3,5}(?![0-9.-])")

#: Characters of an IBAN, by length: the countries that use it.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
_IBAN_OF = {country: re.compile(rf"[A-Z0-9]{{4}}(?:\x20?[A-Z0-9]{{4}}){{{size // 4 - 1}}}"
                                + (rf"\x20?[A-Z0-9]{{{size % 4}}}" if size % 4 else "") + r"\b")
            for size, countries in IBAN_COUNTRIES.items() for country in countries.split()}

#: Words whose presence makes a kind likelier, in the languages of the corpus.
CONTEXT_WORDS = {
    "email": r"e-?mail|contact|kontakt|correo|courriel|write|reply",
    "ip": r"ip|host|server|address|client|login",
    "card": r"card|credit|visa|mastercard|payment|karte|carte|tarjeta",
    "phone": r"phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    "iban": r"iban|account|bank|konto|compte|cuenta",
}
_CONTEXT = {kind: re.compile(rf"\b(?:{words})\b", re.IGNORECASE) for kind, words in CONTEXT_WORDS.items()}
#: Score of a confirmed span without context; a context word moves it halfway to 1.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9}


def luhn(digits: str) -> bool:
    """Whether a digit string passes the checksum of payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an account number without spaces passes the IBAN checksum."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
            at = text.find("@", done)
        else:
            at = text.find("@", at + 1)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Spans that pass the checksum at their country's length; for other countries, up to the last group that does."""
    done = 0
    for found in _IBAN_START.finditer(text):
        start, country = found.start(), found[0][:2]
        if start < done or not (m := _IBAN_OF.get(country, _IBAN).match(text, start)):
            continue
        number = m[0]
        while len(number) > 12 and country not in _IBAN_OF and not mod97(number.replace(" ", "")):
            number = number.rpartition(" ")[0]
        if len(number) >= 12 and mod97(number.replace(" ", "")):
            done = start + len(number)
            yield start, done


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Confirmed spans of one text as (kind, start, end, score), by kind, then start."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text)
              if 13 <= len(digits := _digits(m[0])) <= 19 and luhn(digits)]
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    taken = [(start, end) for _, start, end in found]
    extra = [("iban", *span) for span in _ibans(text)]
    extra += [("local_phone", *m.span()) for m in _LOCAL_PHONE.finditer(text)
              if _CONTEXT["phone"].search(text, max(0, m.start() - CONTEXT), m.start())
              and not any(start < m.end() and m.start() < end for start, end in taken)]
    scored = []
    for kind, start, end in found + extra:
        named = "phone" if kind == "local_phone" else kind
        near = text[max(0, start - CONTEXT):start] + "\n" + text[end:end + CONTEXT]
        scored.append((kind, start, end, (1 + PRIOR[named]) / 2 if _CONTEXT[named].search(near) else PRIOR[named]))
    return scored


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and its spans (kind, start, end, score)."""
    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spans = [[dict(zip(("kind", "start", "end", "score"), span)) for span in find_spans(text or "")]
                     for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "spans": spans})

    return docs.select("doc_id", "text").mapInPandas(scan, SPANS_SCHEMA)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_job(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, tables, "documents"))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
              for kind in BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
