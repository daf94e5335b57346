"""Positions of secrets against plain patterns on made-up texts, and time on very long lines."""

import random
import re
import time

from text_tables import documents
from strata.llm import secret_scan

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def plain(text):
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def test_fixed_patterns_on_random_texts(documents):
    rng = random.Random(1)
    # Invented pieces of credentials and of what surrounds them.
    pieces = ["password", "Api_Key", "token", ' = "', ": ", "=", "'", "é𝒳 ", "\n", "AKIA", "ABCD0123456789EFGH", "deadbeef01", "x" * 7, "0" * 12, " the ", "."]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 60))) for _ in range(600)]
    rows = [*enumerate(texts), (900, None), (901, ""), (None, "token: abcdefgh")]
    found = {r.doc_id: [tuple(s) for s in r.spans if s.kind in secret_scan.KINDS] for r in secret_scan.find_secrets(documents(*rows)).collect()}
    assert found == {i: plain(t or "") for i, t in rows} and sum(map(len, found.values())) > 300
    assert secret_scan.find_secrets(documents(*rows).where("false")).count() == 0


def test_novel_strings_clear_of_other_spans():
    # Invented keys: the first is covered by an assignment, the second is not.
    text = "token=q8Zr1LmX0vPk7TsW2dYb\nprivate session Xk29dLq0ZpWm4RtY7uBv end"
    spans = secret_scan.scan(text, secret_scan.compressor())
    assert [k for k, *_ in spans] == ["assign", "novel"] and text[spans[1][1]:spans[1][2]] == "Xk29dLq0ZpWm4RtY7uBv"


def test_long_lines_take_linear_time():
    rng = random.Random(2)
    strings = ["".join(rng.choice("0123456789abcdefXYZ") for _ in range(20)) for _ in range(6000)]
    hashes = ["%032x" % rng.getrandbits(128) for _ in range(20_000)]
    started = time.time()
    assert not secret_scan.scan(" ".join(strings) + " ke", secret_scan.compressor())
    assert len(secret_scan.scan("key " + " ".join(hashes), secret_scan.compressor())) == len(hashes)
    assert time.time() - started < 20
