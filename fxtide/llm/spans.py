"""Character spans found in texts: pattern detectors and their text form."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: (kind, start, end) in code points, end exclusive.
Span = tuple[str, int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_KEYWORD = re.compile(r"passw|secret|token|api_?key")


def emails(text: str) -> Iterator[Span]:
    """Looks at the text around each @ only; what comes before it is the
    longest run of permitted characters since the last match."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    total = sum(int(d) if k % 2 == 0 else int(d) * 2 - 9 * (d > "4") for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def personal_spans(text: str) -> list[Span]:
    """Mail addresses, IPv4 addresses, card numbers (Luhn) and phone numbers."""
    found = list(emails(text))
    found += (("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(d := p.lstrip("0")) < 4 and int(d or 0) <= 255 for p in m[0].split(".")))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    found += (("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15)
    return found


def secret_spans(text: str) -> list[Span]:
    """Assigned passwords and tokens, cloud access keys and long hex strings."""
    found: list[Span] = []
    if _KEYWORD.search(text.lower()):
        found += (("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12)
    found += (("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18)
    found += (("hex", *m.span()) for m in _HEX.finditer(text))
    return found


def covered(text: str, spans: list[Span]) -> bytearray:
    """One byte for each character of ``text``: 1 where a span lies."""
    out = bytearray(len(text))
    for _, a, b in spans:
        out[a:b] = b"\1" * (b - a)
    return out


def written(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` by start, then by the order of ``kinds``, comma-joined."""
    order = {k: n for n, k in enumerate(kinds)}
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], order[s[0]], s[2])))
