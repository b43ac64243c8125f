"""Finds personal data in whole texts, also where it is disguised.

Plain identifiers are found by four patterns. Disguised ones are found in a
normalised copy of the text: look-alike letters become Latin ones, spelled
digits become digits, and "(at)", "[dot]" or "name at host dot org" become the
signs they stand for, in any mix within one address. Every rewritten piece
remembers which source characters it came from, so each span is reported in the
source text's own code points."""

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pulseline.llm.batches import pieces
from pulseline.sources import read_table

KINDS = ("email", "ip", "card", "phone")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like the Latin letters beneath them.
LOOKALIKE_FROM = "АВЕКМНОРСТХасеорхуіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧο"
LOOKALIKE_TO = "ABEKMHOPCTXaceopxyijsABEZHIKMNOPTYXo"
# Full-width forms stand at a fixed distance from their ASCII characters.
PLAIN = str.maketrans(LOOKALIKE_FROM, LOOKALIKE_TO) | {c + 0xFEE0: c for c in range(0x21, 0x7F)}
LOOKALIKE = re.compile(f"[{LOOKALIKE_FROM}！-～]")

DIGIT_WORDS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
ONE_DIGIT = "(?:" + "|".join(DIGIT_WORDS) + ")"
SPELLED = re.compile(rf"\b{ONE_DIGIT}(?:[ ,-]+{ONE_DIGIT}){{6,}}\b", re.I)
# Spelled digits of any number, and what parts them from written digits.
PARTLY_SPELLED = re.compile(rf"((?<=[0-9])[ ,-]++)?((?<![^\W\d]){ONE_DIGIT}(?:[ ,-]+{ONE_DIGIT})*+(?![^\W\d]))([ ,-]++(?=[0-9]))?", re.I)
STRAY_DIGIT = re.compile(rf"[ ,-]*{ONE_DIGIT}[ ,-]*", re.I)
PLUS_SPELLED = re.compile(r"\bplus[ ]+(?=[0-9])", re.I)
BRACKETED = re.compile(r"[ ]?[\[({<][ ]?(?:(at|@)|(?:dot|\.))[ ]?[\])}>][ ]?", re.I)
SPOKEN_IP = re.compile(r"(?<![0-9])[0-9]++(?:(?:\.| dot )[0-9]++){3}", re.I)
NAME = "[A-Za-z0-9._%+-]"
# "at" before an IP address says where something is.
SPOKEN = re.compile(rf"(?<!{NAME}){NAME}++(?: dot {NAME}++){{0,8}}(@| at (?![0-9]++(?:\.[0-9]++){{3}}))[A-Za-z0-9-]++(?:(?:\.| dot )[A-Za-z0-9-]++)+", re.I)
DOT = re.compile(" dot ", re.I)
DISGUISED = re.compile(rf"[\[({{<] ?(?:at|@|dot|\.) ?[\])}}>]| dot |\bplus +[0-9]|{ONE_DIGIT}[ ,.()-]{{0,3}}(?:[0-9]|{ONE_DIGIT}\b)|[0-9][ ,.()-]{{0,3}}{ONE_DIGIT}\b", re.I)

Span = tuple[str, int, int]


def emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    at = text.find("@")
    while at >= 0:
        found = DOMAIN.match(text, at)
        name = text[last:at]
        start = last + len(name.rstrip(LOCAL))
        if found and start < at:
            yield start, found.end()
            last = found.end()
        else:
            last = at + 1
        at = text.find("@", last)


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers as they are written: leftmost, without overlap in a kind."""
    spans = [("email", *s) for s in emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.groups()):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() <= 40 else ""
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append(("phone", *m.span()))
    return spans


class Rewritten:
    """A text with pieces replaced, and the way back to the source characters."""

    def __init__(self, text: str):
        self.text = text
        self.starts, self.sources = [0], [(0, 0)]  # of runs: start here; source start, source length (0: unchanged)

    def replace(self, edits: list[tuple[int, int, str]]) -> "Rewritten":
        """Puts in the edits (start, end, new), which are in order and apart."""
        out = Rewritten("")
        out.starts, out.sources = [], []
        parts, size, last = [], 0, 0

        def keep(start, end):
            nonlocal size
            while start < end:  # one run for each earlier run that it touches
                k = bisect_right(self.starts, start) - 1
                stop = min(end, self.starts[k + 1] if k + 1 < len(self.starts) else end)
                source, length = self.sources[k]
                out.starts.append(size)
                out.sources.append((source, length) if length else (source + start - self.starts[k], 0))
                size += stop - start
                start = stop

        for start, end, new in edits:
            keep(last, start)
            parts += (self.text[last:start], new)
            if new:
                source = self.source(start, end)
                out.starts.append(size)
                out.sources.append((source[0], source[1] - source[0]))
                size += len(new)
            last = end
        keep(last, len(self.text))
        out.text = "".join([*parts, self.text[last:]])
        return out

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source characters behind [start, end)."""
        first, last = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        (a, a_length), (b, b_length) = self.sources[first], self.sources[last]
        return a if a_length else a + start - self.starts[first], b + b_length if b_length else b + end - self.starts[last]


def digits(words: str) -> str:
    return "".join(DIGIT_WORDS[w.lower()] for w in re.split("[ ,-]+", words))


def normalised(text: str) -> Iterator[Rewritten]:
    """The text with look-alikes, spelled digits, and at and dot disguises written
    plainly: first with long runs of spelled digits only, then with all of them. A
    number that a stray "one" follows shows in the first, a partly spelled one in
    the second."""
    out = Rewritten(text)
    out.text = text.translate(PLAIN)  # one character for one
    out = signs(out.replace([(*m.span(), digits(m[0])) for m in SPELLED.finditer(out.text)]))
    yield out
    edits = []
    for m in PARTLY_SPELLED.finditer(out.text):
        edits += [(*m.span(k), digits(m[k]) if k == 2 else " ") for k in (1, 2, 3) if m[k]]
    if edits:
        yield signs(out.replace(edits))


def signs(out: Rewritten) -> Rewritten:
    """Spoken and bracketed signs written plainly."""
    out = out.replace([(*m.span(), "+") for m in PLUS_SPELLED.finditer(out.text)])
    out = out.replace([(*m.span(), "@" if m[1] else ".") for m in BRACKETED.finditer(out.text)])
    out = out.replace([(*d.span(), ".") for m in SPOKEN_IP.finditer(out.text) for d in DOT.finditer(out.text, *m.span())])
    edits = []
    for m in SPOKEN.finditer(out.text):
        dots = [(*d.span(), ".") for d in DOT.finditer(out.text, *m.span())]
        if m[1] == "@":
            edits += dots
        elif dots or any(end - start > 1 for start, end in (out.source(i, i + 1) for i in range(*m.span()) if out.text[i] == ".")):
            edits += sorted([(*m.span(1), "@"), *dots])
    return out.replace(edits)


def disguised_spans(text: str, known: list[Span]) -> list[Span]:
    """Identifiers that only the normalised text shows. One that meets known
    spans counts only where it holds them whole and reaches further, by more than
    one spelled digit: "call +1 555 010 9999 one day" has a whole number."""
    if not (DISGUISED.search(text) or not text.isascii() and LOOKALIKE.search(text)):
        return []
    found = []
    for plain in normalised(text):
        if plain.text == text:
            continue
        taken = sorted((s, e) for _, s, e in known + found)
        new, held = [], set()
        for kind, start, end in plain_spans(plain.text):
            s, e = plain.source(start, end)
            near = [(a, b) for a, b in taken[max(0, bisect_right(taken, (s,)) - 2 * len(KINDS)) : bisect_right(taken, (e,))] if b > s]
            if text[s:e] != plain.text[start:end] and all(s <= a and b <= e and (a, b) != (s, e) and not STRAY_DIGIT.fullmatch(text[s:a] + text[b:e]) for a, b in near):
                new.append((kind, s, e))
                held.update(near)
        found = [f for f in found if f[1:] not in held] + new
    return found


def listed(spans: list[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (x[1], KINDS.index(x[0]), x[2])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``; ``n_email``, ``n_ip``,
    ``n_card`` and ``n_phone``, the plainly written identifiers; ``base_sha256``,
    a digest of their spans; ``spans``, all spans including disguised ones as
    kind:start:end in code points; and ``masked``, the text with every span
    replaced by its kind in angle brackets.

    A null text counts as empty. Other columns are not read."""

    def run(batches):
        for part in pieces(batches):
            rows = []
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                text = text or ""
                base = plain_spans(text)
                spans = base + disguised_spans(text, base)
                counts = [sum(k == kind for k, _, _ in base) for kind in KINDS]
                rows.append((doc_id, *counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans), mask(text, spans)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [part["doc_id"].type, *[pa.int64()] * 4, *[pa.string()] * 3])], names)

    names = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "masked"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, masked string")


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind; overlapping spans become one
    replacement, named for the first."""
    out, last = [], 0
    for kind, start, end in sorted(spans, key=lambda x: (x[1], -x[2])):
        if start >= last:
            out += (text[last:start], f"<{kind}>")
        last = max(last, end)
    return "".join([*out, text[last:]]) if out else text


def masked_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind
    in angle brackets. All rows and columns stay; a null text stays null."""

    def run(batches):
        for part in pieces(batches):
            texts = []
            for text in part["text"].to_pylist():
                base = plain_spans(text) if text else []
                texts.append(text and mask(text, base + disguised_spans(text, base)))
            yield part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, part["text"].type))

    return docs.mapInArrow(run, docs.schema)


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds e-mail addresses, IP addresses, card numbers
    and phone numbers, without the texts themselves."""
    return find_personal_data(read_table(spark, tables_dir, "documents")).drop("masked")
