"""Finding credentials in texts, single ones and those that only count together.

Some secrets are plain from their form: assignments to names such as
``password``, access identifiers and long hexadecimal keys.  Others look like
any random token.  Such a weak candidate is reported only where another part of
the same credential stands near it: an access identifier or an endpoint.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.sources.tables import read_table

#: Parts further apart than this many characters are not linked.
SCOPE = 300

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
ADDRESS = re.compile(r"\b[a-z][a-z0-9+]{1,15}://[^\s\"'<>]+")
#: Endings of host names that name a service without an address.
HOST_ENDING = re.compile(r"\.(?:amazonaws\.com|internal|cloud)\b")
WEAK = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])")
#: Kinds of spans, in the order of spans that start together.
KINDS = ("assign", "access", "hex", "linked", "endpoint")
_HOST_START = re.compile(r"\b[a-z0-9-]")
_HOST_LETTERS = frozenset("abcdefghijklmnopqrstuvwxyz0123456789-.")
_ASSIGN_HINT = re.compile(r"passw|secret|token|api_?key", re.IGNORECASE | re.ASCII)
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def _plain_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of each kind that counts by itself, in text order."""
    assign = ASSIGN.finditer(text) if _ASSIGN_HINT.search(text) else ()
    return {
        "assign": [m.span() for m in assign if len(m[2]) >= 6],
        "access": [m.span() for m in ACCESS.finditer(text) if m.end() - m.start() >= 20],
        "hex": [m.span() for m in HEX.finditer(text)],
    }


def endpoint_spans(text: str) -> list[tuple[int, int]]:
    """Addresses and names of hosts, in text order.

    A host is found by its ending and followed back to its start, never past the
    host before it, so the time grows with the text's length however many dots it has.
    """
    addresses, hosts, last = [m.span() for m in ADDRESS.finditer(text)], [], 0
    for ending in HOST_ENDING.finditer(text):
        start = ending.start()
        while start > last and text[start - 1] in _HOST_LETTERS and text[start - 1 : start + 1] != "..":
            start -= 1
        if hosts and start == last == hosts[-1][1]:
            hosts[-1] = (hosts[-1][0], ending.end())
        elif begin := _HOST_START.search(text, start, ending.start()):
            hosts.append((begin.start(), ending.end()))
        last = ending.end()
    apart = ~_near(hosts, addresses, -1)
    return sorted(addresses + [x for x, free in zip(hosts, apart, strict=True) if free])


def _looks_random(token: str) -> bool:
    """Upper case, lower case and digits mixed, as in a generated key."""
    return any("A" <= c <= "Z" for c in token) and any("a" <= c <= "z" for c in token) and sum("0" <= c <= "9" for c in token) >= 2


def _near(spans: list[tuple[int, int]], parts: list[tuple[int, int]], scope: int) -> np.ndarray:
    """Which of ``spans`` have one of ``parts`` within ``scope`` characters; -1 asks for an overlap.

    An interval join of two lists: once the parts are in order of their start,
    only the furthest end before a span and the next start after it matter.
    """
    if not spans or not parts:
        return np.zeros(len(spans), dtype=bool)
    (start, end), ordered = np.array(spans).T, np.array(sorted(parts))
    after = np.searchsorted(ordered[:, 0], start)
    far = 1 << 60
    ended = np.concatenate([[-far], np.maximum.accumulate(ordered[:, 1])])[after]
    begins = np.concatenate([ordered[:, 0], [far]])[after]
    return np.minimum(start - ended, begins - end) <= scope


def secret_spans(text: str | None, scope: int = SCOPE) -> list[dict]:
    """All credential spans of a text as code-point ranges, by start and then kind.

    ``linked`` spans are weak candidates that an access identifier or an
    endpoint stands near; ``endpoint`` spans are the endpoints near an access
    identifier or such a candidate.  A null or empty text has no spans.
    """
    if not text:
        return []
    spans = _plain_spans(text)
    endpoints = endpoint_spans(text)
    if spans["access"] or endpoints:
        known = endpoints + [x for kind in spans.values() for x in kind]
        weak = [m.span() for m in WEAK.finditer(text) if _looks_random(m[0])]
        weak = [x for x, taken in zip(weak, _near(weak, known, -1), strict=True) if not taken]
        linked = _near(weak, spans["access"] + endpoints, scope)
        spans["linked"] = [x for x, near in zip(weak, linked, strict=True) if near]
        confirmed = _near(endpoints, spans["access"] + spans["linked"], scope)
        spans["endpoint"] = [x for x, near in zip(endpoints, confirmed, strict=True) if near]
    found = [(start, KINDS.index(kind), end) for kind, ranges in spans.items() for start, end in ranges]
    return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(found)]


def find_secrets(text: Column | str, scope: int = SCOPE) -> Column:
    """The credential spans of a text column, as an array of ``(kind, start, end)``; see ``secret_spans``."""

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([secret_spans(x.as_py(), scope) for x in texts], pa.list_(_SPAN))

    return scan.asNondeterministic()(text)  # keeps Spark from scanning a text again for each use of the result


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each of its spans replaced by its kind in angle brackets; overlapping spans become one."""
    state = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def step(done: Column, x: Column) -> Column:
        before = F.substr(text, (done["at"] + 1).cast("int"), (x["start"] - done["at"]).cast("int"))
        fresh = F.struct(F.concat(done["out"], before, F.lit("<"), x["kind"], F.lit(">")).alias("out"), x["end"].alias("at"))
        inside = F.struct(done["out"].alias("out"), F.greatest(done["at"], x["end"]).alias("at"))
        return F.when(x["start"] >= done["at"], fresh).otherwise(inside)

    rest = lambda done: F.concat(done["out"], F.substr(text, (done["at"] + 1).cast("int")))
    return F.when(F.size(spans) > 0, F.aggregate(spans, state, step, rest)).otherwise(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every document: counts by kind, and where they stand."""
    found = read_table(spark, data_dir, "documents").select("doc_id", find_secrets("text").alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")
    plain = F.filter("found", lambda x: x["kind"].isin(*KINDS[:3]))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )
