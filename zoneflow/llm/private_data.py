"""Personal data in texts: fixed formats, and identifiers found by their context.

Addresses, card and phone numbers of a fixed format are seeds.  The words
before a seed are patterns that may announce further identifiers of its
kind.  Spark scores the graph of patterns and the identifiers that follow
them in rounds: a pattern is trusted when most distinct identifiers behind it
are of one kind, and an identifier behind a trusted pattern counts as one of
that kind in the next round.  Only identifiers that no format covers are
found this way, so the context adds spans and never takes one away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.session import stage

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
#: Distinct identifiers of one kind that a pattern needs, and their least share of all behind it.
SUPPORT = 5
PRECISION = 0.9

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_GROUP = r"[+(\[]*+[0-9][0-9()\[\]./+-]*+(?![^\s,;:!?\"'>}])"
#: Groups of digits on one line, joined by spaces, brackets, dots or hyphens.
_NUMBER = re.compile(rf"(?:(?<![^\s\"'<{{])|(?<=[^\W\d_]:)){_GROUP}(?:[ \t\xa0]{{1,2}}(?:[./-][ \t\xa0])?{_GROUP})*+")
#: A spelt-out ``@``, and what follows it.
_SPELT_AT = re.compile(r"[ ]?[(\[{<] ?at ?[)\]}>] ?(?=\w)", re.IGNORECASE)
_HOST = re.compile(r"\S++(?: ?[(\[{<] ?dot ?[)\]}>] ?\w\S*+)*+", re.IGNORECASE)
#: A word with at least four digits, an inner ``@`` or a host name may be an identifier.
_WORD = re.compile(r"(?<!\S)(?=\S*(?:[0-9@]|\.\w))\S++")
_ADDRESS = re.compile(r"\w@\w|[^\W\d_]\.[^\W\d_]{2}")
_EDGES = "\"'()[]{}<>,;:.!?*|#$%&="

SPAN = "struct<kind:string,start:int,end:int>"
CANDIDATE = "struct<kind:string,start:int,end:int,value:string,before:array<string>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every address holds one ``@``, so the part before it is looked up backwards."""
    end = 0
    for domain in _DOMAIN.finditer(text):
        at = start = domain.start()
        while start > end and not _NOT_LOCAL.match(text[start - 1]):
            start -= 1
        if start < at:
            end = domain.end()
            yield start, end


def _luhn(digits: str) -> bool:
    double = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (double + sum(map(int, digits[-1::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost non-overlapping matches of every kind that pass its test, by kind and start."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _NOT_DIGIT.sub("", m.group())) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
            found.append(("phone", *m.span()))
    return found


def _before(text: str, start: int) -> list[str]:
    """The last word and the last two words before a span, on its line."""
    words = text[max(0, start - 60) : start].rpartition("\n")[2].lower().split()[-2:]
    return [" ".join(words[-n:]) for n in range(1, len(words) + 1)]


def _numbers(text: str, covered: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Runs of digit groups between the covered spans."""
    at = 0
    for a, b in [*covered, (len(text), len(text))]:
        for m in _NUMBER.finditer(text, at, max(at, a)):
            if m.end() == len(text) or m.end() < a or text[a].isspace():
                yield m.span()
        at = max(at, b)


def _spelt_addresses(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for m in _SPELT_AT.finditer(text):
        start = m.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        if end <= start < m.start():
            end = _HOST.match(text, m.end()).end()
            yield start, end


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without punctuation at its edges, but with a bracket that closes inside."""
    value = text[start:end].rstrip(_EDGES)
    end = start + len(value)
    start = end - len(value.lstrip(_EDGES))
    if start and text[start - 1] in "([" and start > end - len(value) and {"(": ")", "[": "]"}[text[start - 1]] in text[start:end]:
        start -= 1
    return start, end


def _free(spans: Iterator[tuple[int, int]], covered: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans that touch no covered one; both are in order."""
    free, at = [], 0
    for a, b in spans:
        while at < len(covered) and covered[at][1] <= a:
            at += 1
        if at == len(covered) or covered[at][0] >= b:
            free.append((a, b))
    return free


def _candidates(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple]:
    for kind, a, b in spans:
        yield kind, a, b, text[a:b], _before(text, a)
    covered = sorted((a, b) for _, a, b in spans)
    spelt = _free(_spelt_addresses(text), covered)
    covered = sorted(covered + spelt)
    numbers = list(_numbers(text, covered))
    words = _free((m.span() for m in _WORD.finditer(text)), sorted(covered + numbers))
    for a, b in sorted(spelt + numbers + words):
        start, end = _trimmed(text, a, b)
        value = text[start:end]
        if sum(c.isdigit() for c in value) >= 4 or _ADDRESS.search(value) or _SPELT_AT.search(value):
            yield None, start, end, value, _before(text, start)


def _find(texts: pd.Series) -> pd.Series:
    names = ("kind", "start", "end", "value", "before")
    return pd.Series([[dict(zip(names, c)) for c in _candidates(t, base_spans(t))] if t else [] for t in texts])


def _learn(edges: DataFrame, rounds: int) -> DataFrame:
    """``(pattern, kind)`` of trusted patterns from distinct ``(pattern, value, kind)``, NULL where unknown."""
    known = edges.where("kind is not null").select("value", F.col("kind").alias("known")).distinct()
    trusted = None
    for _ in range(rounds):
        behind = edges.join(known, "value", "left").groupBy("pattern", "known").agg(F.count_distinct("value").alias("n"))
        size = edges.groupBy("pattern").agg(F.count_distinct("value").alias("size"))
        good = behind.join(size, "pattern").where((F.col("n") >= SUPPORT) & (F.col("n") >= PRECISION * F.col("size")))
        trusted = stage(good.where("known is not null").select("pattern", F.col("known").alias("kind")))
        found = edges.where("kind is null").drop("kind").join(trusted, "pattern").select("value", F.col("kind").alias("known"))
        known = stage(known.unionByName(found).distinct())
    return trusted


def find_private_data(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``(doc_id, base, added)``: the spans of every document, by kind and start.

    ``base`` are the spans of fixed formats, ``added`` those found by context;
    both count code points from 0, end exclusive.  NULL and empty texts have
    none.  Repeated rows stay repeated.  Other columns are not read.
    """
    find = F.pandas_udf(_find, f"array<{CANDIDATE}>")
    found = stage(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", find("text").alias("found")))
    single = found.select("row", F.explode("found").alias("c")).select("row", "c.*")
    edges = stage(single.select(F.explode("before").alias("pattern"), "value", "kind").distinct())
    trusted = _learn(edges, rounds)
    added = (
        single.where("kind is null")
        .select("row", "start", "end", F.explode("before").alias("pattern"))
        .join(trusted, "pattern")
        .groupBy("row", "start", "end")
        .agg(F.min("kind").alias("kind"))
        .groupBy("row")
        .agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))
    )
    spans = lambda c: F.transform(c, lambda s: F.struct(s["kind"], s["start"], s["end"]))
    base = F.filter("found", lambda s: s["kind"].isNotNull())
    return found.join(added, "row", "left").select(
        "doc_id",
        in_order(spans(base)).cast(f"array<{SPAN}>").alias("base"),
        in_order(F.coalesce("added", F.array().cast(f"array<{SPAN}>"))).cast(f"array<{SPAN}>").alias("added"),
    )


def in_order(spans):
    """Spans by kind as listed, then by start."""
    kinds = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda s: F.struct(F.array_position(kinds, s["kind"]).alias("k"), s["start"].alias("start"), s["end"].alias("end")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(F.get(kinds, s["k"].cast("int") - 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
