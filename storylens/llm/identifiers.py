"""Personal identifiers in texts, disguised ones included.

Plain identifiers are found in the text as it stands.  Disguised ones are found in
a normalised copy: look-alike letters and digits become ASCII, invisible signs go,
spelled digits become figures, and "at" and "dot" become signs where they stand
for them.  Each normalised character remembers the stretch of the source it came
from, so what is found there is reported in source positions.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is only entered at its start: from inside it the pattern would fail alike.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int]


def _emails(text: str) -> list[Span]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((start, match.end()))
        free = match.end() if match else at + 1
        at = text.find("@", free)
    return found


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    digits = text.replace(" ", "").replace("-", "")
    return 13 <= len(digits) <= 19 and _luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= sum(c.isdigit() for c in text) <= 15


def plain_identifiers(text: str) -> dict[str, list[Span]]:
    """Spans of each kind: leftmost, not overlapping, and valid."""
    return {
        "email": _emails(text),
        "ip": [m.span() for m in _IP.finditer(text) if _is_ip(m[0])],
        "card": [m.span() for m in _CARD.finditer(text) if _is_card(m[0])],
        "phone": [m.span() for m in _PHONE.finditer(text) if _is_phone(m[0])] if "+" in text else [],
    }


#: Cyrillic and Greek letters that look like Latin ones
LOOK_ALIKES = dict(
    zip("аеорсухікмтнвѕјԁԛԝαορυικνΑΒΕΖΗΙΚΜΝΟΡΤΥΧАВЕКМНОРСТУХІЅЈ", "aeopcyxikmthbsjdqwaopuikvABEZHIKMNOPTYXABEKMHOPCTYXISJ", strict=True)
)
#: names of the digits in English, French, German and Spanish
DIGIT_NAMES = {
    "0": "zero oh zéro null cero",
    "1": "one un eins uno",
    "2": "two deux zwei zwo dos",
    "3": "three trois drei tres",
    "4": "four quatre vier cuatro",
    "5": "five cinq fünf cinco",
    "6": "six sechs seis",
    "7": "seven sept sieben siete",
    "8": "eight huit acht ocho",
    "9": "nine neuf neun nueve",
}
_DIGIT_OF = {name: digit for digit, names in DIGIT_NAMES.items() for name in names.split()}
_NAMES = "|".join(sorted(_DIGIT_OF, key=len, reverse=True))
_AT, _DOT = "at|arroba|arobase|chez|ät", "dot|punto|point|punkt"
_OPEN, _CLOSE = r"\s*[(\[{<]\s*", r"\s*[)\]}>]\s*"
_SEEN = r"[A-Za-z0-9_%+-]"

#: Disguises and what they stand for, first match first: bracketed signs, then bare words in the shape of an address, then numbers.
_RULES = re.compile(
    rf"(?P<at>{_OPEN}(?:{_AT}|@){_CLOSE}|(?<={_SEEN})\s+(?:@|at|arroba|arobase)\s+(?={_SEEN}+(?:\s*(?:[(\[{{<]\s*)?(?:\.|\b(?:dot|punto|punkt)\b)))|(?<={_SEEN})_at_(?={_SEEN})|(?<={_SEEN})\s*@\s+(?={_SEEN})|(?<={_SEEN})\s+@(?={_SEEN}))"
    rf"|(?P<dot>{_OPEN}(?:{_DOT}|\.){_CLOSE}|(?<={_SEEN})\s+(?:dot|punto|punkt)\s+(?={_SEEN})|(?<={_SEEN})_dot_(?={_SEEN}))"
    rf"|(?P<plus>\bplus\b\s*(?=[0-9(]|(?:{_NAMES})\b))"
    rf"|(?P<digit>(?<![^\W_])(?:{_NAMES})(?![^\W_])(?:[\s,-]{{1,3}}(?=(?:{_NAMES})(?![^\W_])))?)"
    r"|(?P<zero>(?<=[0-9])[Oo](?=[0-9Oo .-]*[0-9]))"
    r"|(?P<one>(?<=[0-9])[lI|](?=[0-9lI| .-]*[0-9]))",
    re.IGNORECASE,
)
_SIGNS = {"at": "@", "dot": ".", "plus": "+", "zero": "0", "one": "1"}
_NAME = re.compile(rf"(?:{_NAMES})(?![^\W_])", re.IGNORECASE)
_BETWEEN = r"[\s().,+-]+"
#: Without any of these in a lowered text between blanks, no rule can complete an identifier.  Each starts with a rare sign.
_HINTS = (
    # at and dot: in brackets, as words or beside blanks
    re.compile(rf"[(\[{{<]\s*(?:{_AT}|{_DOT}|@|\.)\s*[)\]}}>]"),
    re.compile(r"\s(?:at|arroba|arobase)\s+[a-z0-9_%+-]+\s*(?:\.[a-z0-9-]|[(\[{<]\s*\.|(?:[(\[{<]\s*)?(?:dot|punto|punkt)\b)"),
    re.compile(r"_(?:at|dot)_"),
    re.compile(r"\s(?:dot|punto|punkt)\s"),
    re.compile(r"\s@|@\s"),
    # plus before figures; before a spelled digit, that one has a neighbour too
    re.compile(r"plus\s*[0-9(]"),
    # a spelled digit with another digit beside it, or one that no plain address can hold
    re.compile(rf"[\W_](?:{_NAMES}){_BETWEEN}(?:[0-9]|(?:{_NAMES})(?![^\W_]))"),
    re.compile(rf"[0-9]{_BETWEEN}(?:{_NAMES})(?![^\W_])"),
    re.compile("|".join(name for name in _DIGIT_OF if not name.isascii())),
    # letters for zero and one
    re.compile(r"[0-9][oli|]"),
)


def _may_hide(text: str) -> bool:
    if not text.isascii() and any(_plain_sign(c) != c for c in set(text) if c >= "\x80"):
        return True
    lowered = f" {text.lower()} "
    return any(hint.search(lowered) for hint in _HINTS)


@lru_cache(maxsize=4096)
def _plain_sign(sign: str) -> str:
    """The ASCII sign that another stands for, nothing for an invisible one, or itself."""
    if sign in LOOK_ALIKES:
        return LOOK_ALIKES[sign]
    if unicodedata.category(sign) == "Cf":
        return ""
    if (digit := unicodedata.decimal(sign, None)) is not None:
        return str(digit)
    folded = unicodedata.normalize("NFKC", sign)
    return folded if len(folded) == 1 and folded.isascii() and not folded.isspace() else sign


def normalised(text: str) -> tuple[str, Callable[[int], Span]]:
    """The text without disguises, and what gives the source span of each of its characters."""
    cleaned, spans = text, None
    if not text.isascii() and any(_plain_sign(c) != c for c in set(text) if c >= "\x80"):
        signs, spans = [], []
        for i, sign in enumerate(text):
            plain = sign if sign < "\x80" else _plain_sign(sign)
            if plain:
                signs.append(plain)
                spans.append((i, i + 1))
        cleaned = "".join(signs)
    out, places, stretches, at, length = [], [], [], 0, 0
    for match in _RULES.finditer(cleaned):
        start, end = match.span()
        kind = match.lastgroup
        sign = _SIGNS.get(kind) or _DIGIT_OF[_NAME.match(match[0])[0].lower()]
        name = end if kind != "digit" else start + len(match[0].rstrip(" \t\r\n,-"))
        out += [cleaned[at:start], sign]
        length += start - at + 1
        places.append(length - 1)
        stretches.append((start, name, end))
        at = end

    def origin(place: int) -> Span:
        last = bisect_right(places, place) - 1
        if last >= 0 and places[last] == place:
            start, end, _ = stretches[last]
        else:
            start = place if last < 0 else stretches[last][2] + place - places[last] - 1
            end = start + 1
        return (start, end) if spans is None else (spans[start][0], spans[end - 1][1])

    return "".join([*out, cleaned[at:]]), origin


def disguised_identifiers(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Spans that show only in the normalised text and reach beyond the plain ones."""
    if not _may_hide(text):
        return {kind: [] for kind in KINDS}
    copy, origin = normalised(text)
    found = {}
    for kind, spans in plain_identifiers(copy).items():
        source = ((origin(a)[0], origin(b - 1)[1]) for a, b in spans)
        found[kind] = [(a, b) for a, b in source if not any(p <= a and b <= q for p, q in plain[kind])]
    return found


def find_identifiers(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``plain`` and ``disguised``: arrays of (kind, start, end).

    Positions count code points, ends exclusive; spans are sorted by kind
    (email, ip, card, phone), then start.  Every row of ``docs(doc_id, text)``
    gets one; a null text has no spans.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: tuple[list, list] = ([], [])
            for text in batch.column("text").to_pylist():
                plain = plain_identifiers(text or "")
                for row, found in zip(rows, (plain, disguised_identifiers(text or "", plain))):
                    row.append([{"kind": k, "start": a, "end": b} for k in KINDS for a, b in sorted(found[k])])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(r, span) for r in rows)], ["doc_id", "plain", "disguised"])

    kind, spans = docs.schema["doc_id"].dataType.simpleString(), "array<struct<kind:string,start:int,end:int>>"
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(find, f"doc_id {kind}, plain {spans}, disguised {spans}")
