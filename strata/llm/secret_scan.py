"""Find credentials left in text, with the positions of each.

Three fixed patterns find what looks like an assigned secret, a cloud access key
or a long hexadecimal string.  Besides these, long mixed strings on a line with a word
such as ``bearer`` or ``credential`` are measured by novelty: how many bytes
zstandard needs to add the string to the text before it, with a dictionary of
common identifiers at hand.  Names compress well there; random keys do not.
A string that is novel in one place is reported in all.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable

import pandas as pd
import zstandard
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Executors get this module's functions by value, so they need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_SENSITIVE = re.compile(r"auth|bearer|credential|private|session|signature|passphrase|pwd|secret|token|key", re.I | re.A)
_LONG = re.compile(r"(?<![A-Za-z0-9+/_.@-])[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]={0,2}", re.A)
_CUES = (b"auth", b"bearer", b"credential", b"private", b"session", b"signature", b"passphrase", b"pwd", b"secret", b"token", b"key")
#: Words that identifiers are made of; the compressor starts out knowing them.
IDENTIFIERS = """access account address application argument array attribute authorization bearer boolean buffer build
cache callback certificate channel class client column config configuration connection constant container content context
controller counter create credential current cursor data database default delete description descriptor destination
directory document element encoding endpoint environment error event example exception execute expression factory field
file filter format function generator group handler header identifier implementation index input instance integer
interface internal iterator keyboard language length library listener location manager message method module name namespace
network node number object operation option output package parameter parent password path pattern private process
property protocol provider public query queue record reference register request resource response result return schema
secret security selector sequence server service session settings signature source string subject system table target
template thread timeout timestamp token transaction transform type update username value variable version window"""
_HEX_DIGITS = bytes(48 if chr(i) in "0123456789abcdef" else 32 for i in range(256))
_CONTEXT = 200  # characters before a string that the compressor sees


def novelty(compressor: zstandard.ZstdCompressor, before: str, candidate: str) -> float:
    """Bytes that the candidate adds to the compressed text, for each of its characters."""
    known = before.encode("utf-8", "replace")
    return (len(compressor.compress(known + candidate.encode())) - len(compressor.compress(known))) / len(candidate)


def compressor() -> zstandard.ZstdCompressor:
    words = IDENTIFIERS.split()
    text = " ".join(words + [w.capitalize() for w in words]).encode()
    return zstandard.ZstdCompressor(level=6, dict_data=zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT))


def apart(places: Iterable[re.Match], spans: list[tuple[int, int]]) -> list[re.Match]:
    """The places that no span overlaps; both come by start and are walked once."""
    kept, at, covered = [], 0, 0
    for m in places:
        while at < len(spans) and spans[at][0] < m.end():
            covered = max(covered, spans[at][1])
            at += 1
        if covered <= m.start():
            kept.append(m)
    return kept


def scan(text: str, compress: zstandard.ZstdCompressor, least_novelty: float = 0.65) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each secret, in code points, by start and then kind; kind ``novel`` comes last.

    Cheap searches for the fixed parts of each pattern decide which patterns can match at all.
    """
    raw = text.encode("utf-8", "replace")
    lower = raw.lower()
    found = []
    if any(cue in lower for cue in (b"passw", b"secret", b"token", b"apikey", b"api_key")):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"AKIA" in raw:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    if b"0" * 24 in raw.translate(_HEX_DIGITS):
        found += [("hex", *m.span()) for m in _HEX.finditer(text) if len(m[0]) >= 24]
    if any(cue in lower for cue in _CUES):
        places = apart((m for m in _LONG.finditer(text) if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])),
                       sorted(span[1:] for span in found))
        secrets, line_end, sensitive = set(), -1, False
        for m in places:
            start, end = m.span()
            if start > line_end:
                line_end = (text.find("\n", end) + 1 or len(text) + 1) - 1
                sensitive = _SENSITIVE.search(text, text.rfind("\n", 0, start) + 1, line_end)
            if sensitive and m[0] not in secrets and novelty(compress, text[max(0, start - _CONTEXT):start], m[0]) >= least_novelty:
                secrets.add(m[0])
        found += [("novel", *m.span()) for m in places if m[0] in secrets]
    order = {kind: i for i, kind in enumerate((*KINDS, "novel"))}
    return sorted(found, key=lambda span: (span[1], order[span[0]], span[2]))


def find_secrets(documents: DataFrame, least_novelty: float = 0.65) -> DataFrame:
    """``doc_id``, ``spans``: an array of ``kind``, ``start``, ``end`` for every document; empty for NULL and clean texts."""
    @F.pandas_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def spans(texts: pd.Series) -> pd.Series:
        compress = compressor()
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in scan(t or "", compress, least_novelty)] for t in texts],
                         dtype=object)

    return documents.select("doc_id", spans(F.col("text").cast("string")).alias("spans"))


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
