"""Personal data in texts, found by anchors and local parsers.

An Aho-Corasick automaton passes once over a text and stops at anchors: at-signs,
plus signs and digits that belong to numbers, address schemes, and words that
announce an account or a secret.  A small parser for each kind then expands the
anchor to the boundaries of the whole item and validates it.

The kinds ``email``, ``ip``, ``card`` and ``phone`` are the leftmost,
non-overlapping matches of their patterns, minus those that fail validation
(address parts over 255, wrong check digit, wrong number of digits).  ``url``
(an address that carries a user name, or a mailto: or tel: link), ``account``
and ``secret`` come in addition.  A word such as "account" or "secret" is no more
than an anchor: the value behind it must pass a check of its own.

NULL and empty texts have no spans.  Positions count code points, the end is
exclusive.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelcat.llm import tables

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account", "secret")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
URL = re.compile(r"(?:mailto:|tel:)[^\s<>\"']+|[A-Za-z][A-Za-z0-9+.-]*://[^\s<>\"'/@]+@[^\s<>\"']+")
#: Words that announce an account number, and those that announce a secret.
ACCOUNT_CUES = ("iban", "account", "acct", "konto", "compte", "cuenta", "passport", "ssn")
SECRET_CUES = ("password", "passwd", "api_key", "apikey", "secret", "token")
#: What may stand between such a word and an account number.  Only after one of the
#: signs or words here may the number be written in groups.
ACCOUNT_LEAD = re.compile(r"(?:%s)(?![a-z])(?: ?(number|no|nr)\b\.?)? {0,2}([:=#]?) {0,2}" % "|".join(ACCOUNT_CUES), re.IGNORECASE)
ACCOUNT = re.compile(r"[A-Z]{0,3}[0-9]{2,20}(?:[ -][0-9]{2,8}){0,6}(?![A-Za-z0-9])")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
YEARS_OR_DATE = re.compile(r"(?:19|20)[0-9]{2}(?:[ -](?:19|20)[0-9]{2}|-[0-9]{2}(?:-[0-9]{2})?)?")
SECRET = re.compile(r"[a-z_]{1,30} ?[=:] ?[\"']?([^\s,;\"']{8,})", re.IGNORECASE)

Span = tuple[str, int, int]


def _email(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    start = at
    while start > free and text[start - 1] in LOCAL_PART:
        start -= 1
    found = DOMAIN.match(text, at)
    return (start, found.end(), True) if found and start < at else None


def _ip(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    while at > free and text[at - 1] in "0123456789":
        at -= 1
    found = IP.match(text, at)
    if not found:
        return None
    parts = (p.lstrip("0") for p in found[0].split("."))
    return at, found.end(), all(len(p) < 4 and int(p or 0) <= 255 for p in parts)


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _card(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = CARD.match(text, at)
    if not found:
        return None
    digits = found[0].replace(" ", "").replace("-", "")
    return at, found.end(), 12 <= len(digits) <= 19 and passes_luhn(digits)


def _phone(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = PHONE.match(text, at)
    return (at, found.end(), 9 <= sum(c in "0123456789" for c in found[0]) <= 15) if found else None


def _url(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    if text[at] == ":":  # the anchor is the "://" behind the scheme's name
        while at > free and text[at - 1].isascii() and (text[at - 1].isalnum() or text[at - 1] in "+.-"):
            at -= 1
    found = URL.match(text, at)
    return (at, at + len(found[0].rstrip(".,;:!?)")), True) if found else None


def is_iban(value: str) -> bool:
    """Whether the check digits are right."""
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _account(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    """An IBAN with right check digits, or a number of at least six digits that is
    neither a date nor years."""
    lead = None if at and text[at - 1].isalnum() else ACCOUNT_LEAD.match(text, at)
    if not lead:
        return None
    start = lead.end()
    if found := IBAN.match(text, start):
        for end in range(found.end(), start + 14, -1):  # the next word may look like a part of it
            if not text[end:end + 1].isalnum() and is_iban(text[start:end].replace(" ", "")):
                return start, end, True
    found = ACCOUNT.match(text, start)
    if not found:
        return None
    grouped = " " in found[0] or "-" in found[0]
    return start, found.end(), (sum(c in "0123456789" for c in found[0]) >= 6 and not YEARS_OR_DATE.fullmatch(found[0])
                                and (not grouped or any(lead.groups())))


def _secret(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    """A value with both letters and digits, as words of a language don't have."""
    found = None if at and text[at - 1].isalnum() else SECRET.match(text, at)
    if not found:
        return None
    value = found[1].rstrip(".!?)")
    mixed = any(c.isalpha() for c in value) and any(c.isdigit() for c in value)
    return found.start(1), found.start(1) + len(value), mixed and len(value) >= 8


PARSERS = {"email": _email, "ip": _ip, "card": _card, "phone": _phone, "url": _url,
           "account": _account, "secret": _secret}


@functools.cache
def anchors() -> ahocorasick.Automaton:
    """One automaton for all kinds; each entry names its kind and its length."""
    cues: dict[str, list[str]] = {"@": ["email"], "://": ["url"], "mailto:": ["url"], "tel:": ["url"]}
    for a in "0123456789":
        cues[f"+{a}"] = ["phone"]
        for b in "0123456789":
            cues[f"{a}.{b}"] = ["ip"]
            cues |= {f"{a}{sep}{b}": ["card"] for sep in ("", " ", "-")}
    for kind, words in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        cues |= {form: [kind] for w in words for form in (w, w.capitalize(), w.upper())}
    automaton = ahocorasick.Automaton()
    for cue, kinds in cues.items():
        automaton.add_word(cue, (kinds[0], len(cue)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[Span]:
    """All personal data of a text as (kind, start, end), by start and kind."""
    free = dict.fromkeys(KINDS, 0)  # where the last match of a kind ended
    spans = []
    for last, (kind, length) in anchors().iter(text):
        at = last - length + 1
        if at < free[kind]:
            continue
        if found := PARSERS[kind](text, at, free[kind]):
            start, end, valid = found
            free[kind] = end
            if valid:
                spans.append((kind, start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str) -> str:
    """The text with every span replaced by its kind in brackets; spans that
    overlap become one, named for the first."""
    parts, done = [], 0
    for kind, start, end in find_spans(text):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with redacted texts; ``n_chars``, if there, follows the text.
    All other columns pass unchanged, and NULL texts stay NULL."""
    def redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.slices(batches):
            old = batch.column("text").to_pylist()
            new = [x and redact(x) for x in old]
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns["text"] = pa.array(new, batch.schema.field("text").type)
            if "n_chars" in columns:
                sizes = columns["n_chars"]
                columns["n_chars"] = pa.array([n if a == b else len(b) for n, a, b in
                                               zip(sizes.to_pylist(), old, new, strict=True)], sizes.type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema)

    return docs.mapInArrow(redacted, docs.schema)


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


REPORT = pa.schema([("doc_id", pa.int64()), *((f"n_{k}", pa.int64()) for k in BASE_KINDS),
                    ("base_sha256", pa.string()), ("spans", pa.string())])


def report_spans(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each base kind, a digest of the base
    spans, and the list of all spans as ``kind:start:end``."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.slices(batches):
            rows = [find_spans(text) for text in tables.texts(batch)]
            base = [[s for s in spans if s[0] in BASE_KINDS] for spans in rows]
            yield tables.with_columns(
                batch, ["doc_id"], REPORT, spans=[listed(spans) for spans in rows],
                base_sha256=[hashlib.sha256(listed(spans).encode()).hexdigest() for spans in base],
                **{f"n_{k}": [sum(s[0] == k for s in spans) for spans in base] for k in BASE_KINDS})

    return docs.select("doc_id", "text").mapInArrow(found, "doc_id long, n_email long, n_ip long, n_card long, "
                                                           "n_phone long, base_sha256 string, spans string")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of every document in ``documents``."""
    return report_spans(tables.read(spark, folder, "documents"))
