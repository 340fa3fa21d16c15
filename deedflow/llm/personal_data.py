"""Find personal data in texts: e-mail addresses, IP addresses, payment card
and phone numbers.

Plain patterns find what is written as usual.  A linear-chain conditional
random field finds more: ``jane (at) example (dot) org``, ``(555) 010-4477``,
``4111.1111.1111.1111``.  It reads word shapes (how long a number is, which
sign stands there, whether white space comes before) around each token, is
trained from a small labelled table and decoded with Viterbi for many
stretches of text at once.  What it finds must also be possible: four numbers
up to 255 for an IP address, a valid check digit for a card.

The field is decoded wherever there is a digit, an ``@`` or a written-out
``at`` or ``dot``, with the text around it; no data of these kinds is without.

Edge cases: a null or empty text holds nothing; repeated rows are handled one
by one; texts of any length are read whole, in time proportional to length.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm.tokens import slices

KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, base: boolean>>"
#: Rows of a labelled table that are used at most; it is held by the driver.
MOST_EXAMPLES = 5000

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int]


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(d - 9 if d > 9 else d for d in doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: each domain, and what stands before its ``@``."""
    after = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > after and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            yield start, domain.end()
            after = domain.end()


def _is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def base_spans(text: str) -> list[Span]:
    """What the plain patterns find, by kind and start.

    Matches of a kind are leftmost and do not overlap; one that fails its
    check (an IP part over 255, a card without 16 to 19 digits or with a wrong
    check digit, a phone number without 8 to 15 digits) is dropped."""
    found = [("email", a, b) for a, b in _emails(text)]
    if not re.search("[0-9]", text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if _is_ip(m[0])]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := digits_of(m[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]


# --------------------------------------------------------------------------
# labelled table
# --------------------------------------------------------------------------

# All names, numbers and addresses are made up.  {email} and the like stand
# for data of a kind, {none} for numbers that are none.
_SENTENCES = (
    "write to {email} for details", "{email}", "mail: {email}, or come by", "contact {email} before noon.",
    "call {phone} today", "tel. {phone}, ask for the desk", "{phone}", "reach us under {phone} or {email}.",
    "the host {ip} did not answer", "{ip}", "blocked {ip}, then {ip}", "ping {ip}: no reply",
    "paid with {card} last week", "card {card}", "{card}", "charge {card}, please.",
    "the year {none} was dry", "{none}", "see {none} and {none}.", "| {none} | {none} | total |", "about {none} people came",
    "version {none}, as before", "key = {none} in the file", "we met at noon, dot and all", "they sat at the table for {none} days",
    "a dot at the end of line {none}", "licensed under {none}.", "at {none} the gate opens", "ref. {none}, page {none}",
)
_BEFORE = ("", "", "It rained all day. ", "and so on, ", "Nobody came, the end. ", "He left. ")
_AFTER = ("", "", " It rained.", " and went on, as ever.", ", then home")
_NAMES = ("jane.roe", "k_lund", "info", "sam", "ann-marie", "T.Okoye", "li22", "desk")
_HOSTS = ("example.org", "mail.example.com", "sample.net", "ex-ample.co.uk", "test.info")


def _number(draw: random.Random, digits: int) -> str:
    return str(draw.randrange(10 ** (digits - 1), 10**digits))


def _made_up(kind: str, draw: random.Random) -> str:
    if kind == "email":
        at, dot = draw.choice([("@", "."), (" at ", " dot "), (" (at) ", " (dot) "), ("(at)", "."), ("[at]", "[dot]"), (" [at] ", "."), (" @ ", "."), (" AT ", " DOT ")])
        return draw.choice(_NAMES) + at + draw.choice(_HOSTS).replace(".", dot)
    if kind == "ip":
        return draw.choice([".", ".", "[.]", " . ", "(.)"]).join(str(draw.randrange(256)) for _ in range(4))
    if kind == "card":
        digits = "4" + _number(draw, 14)
        digits += next(d for d in "0123456789" if passes_luhn(digits + d))
        return draw.choice(["", " ", "-", ".", "/", "  "]).join(digits[i : i + 4] for i in range(0, 16, 4))
    if kind == "phone":
        a, b, c = _number(draw, 3), _number(draw, 3), _number(draw, 4)
        return draw.choice(["({}) {}-{}", "{}-{}-{}", "+1 ({}) {}-{}", "+44 {} {} {}", "{}.{}.{}", "+{}{}{}", "({}) {} {}"]).format(a, b, c)
    wrong = _number(draw, 16)
    wrong = wrong if not passes_luhn(wrong) else wrong[:-1] + str((int(wrong[-1]) + 1) % 10)
    return draw.choice([
        _number(draw, draw.randrange(1, 9)), f"{_number(draw, 2)}.{_number(draw, 1)}", f"{_number(draw, 1)}.0.", f"{_number(draw, 1)}.{_number(draw, 1)}.{_number(draw, 2)}",
        f"20{_number(draw, 2)}-0{draw.randrange(1, 10)}-{draw.randrange(10, 29)}", f"{draw.randrange(10, 24)}:{draw.randrange(10, 60)}", wrong,
        f"{_number(draw, 1)},{_number(draw, 3)},{_number(draw, 3)}", f"{_number(draw, 2)} %", "%040x" % draw.randrange(16**40), "".join(draw.choices("ABCDEFGH234567", k=20)),
        f"{_number(draw, 4)}-{_number(draw, 4)}", f"{_number(draw, 2)}/{_number(draw, 2)}/{_number(draw, 4)}",
    ])


def made_up_examples(n: int = 450, seed: int = 7) -> list[tuple[str, list[Span]]]:
    """Sentences with made-up personal data and where it lies."""
    draw, examples = random.Random(seed), []
    for _ in range(n):
        text, spans = "", []
        for part in re.split(r"(\{\w+\})", draw.choice(_BEFORE) + draw.choice(_SENTENCES) + draw.choice(_AFTER)):
            kind = part.strip("{}")
            if part.startswith("{"):
                part = _made_up(kind, draw)
                if kind in KINDS:
                    spans.append((kind, len(text), len(text) + len(part)))
            text += part
        examples.append((text, spans))
    return examples


def labelled_table(spark: SparkSession) -> DataFrame:
    """``text, spans``: the made-up examples as a table to train from."""
    return spark.createDataFrame(made_up_examples(), "text string, spans array<struct<kind: string, start: int, end: int>>")


# --------------------------------------------------------------------------
# conditional random field
# --------------------------------------------------------------------------

_TOKENS = re.compile(r"[^\W\d_]+|[0-9]+|\S")
_AROUND = 3  # tokens to either side whose shapes count
_CUES = re.compile(r"[0-9]+|@|\b(?:dot|DOT)\b|[(\[](?:at|AT)[)\]]")
_CONTEXT = 40  # characters around a cue
_LONGEST_ADDRESS = 400  # mail servers take 254, some more for written-out signs
TAGS = ["", *[f"{p}{k}" for k in KINDS for p in "BI"]]


def _shape(token: str) -> str:
    if "0" <= token[0] <= "9":
        return f"number {len(token)}" if len(token) <= 4 else "number" if len(token) < 13 else f"long number {passes_luhn(token[-19:])}"
    if token[0].isalpha():
        low = token.lower() if len(token) <= 3 else ""
        return low if low in ("at", "dot") else "capitals" if token.isupper() else "word"
    return token if token < "\x7f" else "sign"


def _tokens(text: str) -> tuple[list[tuple[int, int]], list[str]]:
    """Spans and shapes of the tokens; a shape tells whether white space comes before."""
    spans = [m.span() for m in _TOKENS.finditer(text)]
    return spans, [(" " if a == 0 or text[a - 1].isspace() else "") + _shape(text[a:b]) for a, b in spans]


def _padded(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Shape numbers with 0 around each row, and which places hold a token."""
    sizes = np.array(list(map(len, rows)))
    held = np.arange(sizes.max())[None] < sizes[:, None]
    shapes = np.zeros((len(rows), held.shape[1] + 2 * _AROUND), np.int64)
    shapes[:, _AROUND : shapes.shape[1] - _AROUND][held] = np.concatenate([np.array(r, np.int64) for r in rows])
    return shapes, held


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Field:
    """Weights of tags given the shapes around a token, and of tag pairs."""

    def __init__(self, shapes: list[str]):
        self.number = {s: i + 1 for i, s in enumerate(shapes)}
        self.weights = np.zeros((2 * _AROUND + 1, len(shapes) + 1, len(TAGS)))
        self.pairs = np.zeros((len(TAGS), len(TAGS)))
        for i, tag in enumerate(TAGS):
            if tag.startswith("I"):  # the inside of a span follows its start or inside only
                self.pairs[[j for j, before in enumerate(TAGS) if before[1:] != tag[1:]], i] = -1e4

    def scores(self, shapes: np.ndarray) -> np.ndarray:
        n = shapes.shape[1] - 2 * _AROUND
        return sum(self.weights[i][shapes[:, i : i + n]] for i in range(2 * _AROUND + 1))

    def fit(self, rows: list[list[int]], tags: list[list[int]], rounds: int = 60, rate: float = 0.15, decay: float = 1e-3) -> "Field":
        """Raise the likelihood of ``tags`` by gradient steps (Adam)."""
        shapes, held = _padded(rows)
        right = np.zeros(held.shape, np.int64)
        right[held] = np.concatenate([np.array(t, np.int64) for t in tags])
        n, length, k = *held.shape, len(TAGS)
        one = np.eye(k)[right] * held[..., None]
        pairs_right = np.einsum("nti,ntj->ij", one[:, :-1], one[:, 1:])
        allowed = self.pairs > -1e3
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (self.weights, self.pairs)]
        for step in range(1, rounds + 1):
            scores = self.scores(shapes)
            forward, backward = np.empty_like(scores), np.zeros_like(scores)
            forward[:, 0] = scores[:, 0] + self.pairs[0]
            for t in range(1, length):
                forward[:, t] = _log_sum(forward[:, t - 1, :, None] + self.pairs, 1) + scores[:, t]
            for t in range(length - 2, -1, -1):
                ahead = _log_sum(self.pairs + (scores[:, t + 1] + backward[:, t + 1])[:, None], 2)
                backward[:, t] = np.where(held[:, t + 1, None], ahead, 0)
            total = _log_sum(forward[:, 0] + backward[:, 0], 1)
            likely = np.exp(forward + backward - total[:, None, None]) * held[..., None]
            gap = one - likely
            slope = np.stack([
                np.stack([np.bincount(shapes[:, i : i + length].ravel(), gap[..., j].ravel(), self.weights.shape[1]) for j in range(k)], 1)
                for i in range(2 * _AROUND + 1)
            ])
            both = forward[:, :-1, :, None] + self.pairs + (scores[:, 1:] + backward[:, 1:])[:, :, None] - total[:, None, None, None]
            pairs_slope = (pairs_right - (np.exp(both) * held[:, 1:, None, None]).sum((0, 1))) * allowed
            for w, g, (m, v) in zip((self.weights, self.pairs), (slope, pairs_slope), moments):
                g = g / n - decay * np.where(np.abs(w) < 1e3, w, 0)
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return self

    def decode(self, rows: list[list[int]]) -> list[np.ndarray]:
        """The likeliest tags of every row (Viterbi), rows of like length together."""
        found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(rows)
        by_length = sorted((i for i, r in enumerate(rows) if r), key=lambda i: len(rows[i]))
        lo = 0
        while lo < len(by_length):
            hi = lo + 1
            while hi < len(by_length) and (hi - lo) * len(rows[by_length[hi]]) < 50_000:
                hi += 1
            part = by_length[lo:hi]
            shapes, held = _padded([rows[i] for i in part])
            scores = self.scores(shapes)
            best, back = scores[:, 0] + self.pairs[0], np.zeros(scores.shape, np.int8)
            back[:] = np.arange(len(TAGS))
            for t in range(1, held.shape[1]):
                paths = best[:, :, None] + self.pairs
                on = held[:, t, None]
                back[:, t] = np.where(on, paths.argmax(1), back[:, t])
                best = np.where(on, paths.max(1) + scores[:, t], best)
            tag, tags = best.argmax(1), np.zeros(held.shape, np.int64)
            for t in range(held.shape[1] - 1, -1, -1):
                tags[:, t] = tag
                tag = back[np.arange(len(part)), t, tag]
            for i, row, on in zip(part, tags, held):
                found[i] = row[on]
            lo = hi
        return found


def train_field(labelled: DataFrame) -> Field:
    """A field that marks what the rows of ``labelled`` (``text, spans``) mark;
    at most ``MOST_EXAMPLES`` of them are used."""
    rows, tags = [], []
    for text, spans in labelled.select("text", "spans").limit(MOST_EXAMPLES).collect():
        places, shapes = _tokens(text or "")
        if not places:
            continue
        own = [0] * len(places)
        for kind, start, end in spans or []:
            inside = [i for i, (a, b) in enumerate(places) if a >= start and b <= end]
            for i in inside:
                own[i] = TAGS.index(("B" if i == inside[0] else "I") + kind)
        rows.append(shapes)
        tags.append(own)
    field = Field(sorted({s for r in rows for s in r}))
    return field.fit([[field.number[s] for s in r] for r in rows], tags) if rows else field


# --------------------------------------------------------------------------
# both together
# --------------------------------------------------------------------------


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Parts of ``text`` around digits and other cues, each within a line;
    close ones are one."""
    start, end = 0, -1
    for m in _CUES.finditer(text):
        if m.start() > end:
            if end >= 0:
                yield start, end
            start = max(end, m.start() - _CONTEXT, text.rfind("\n", max(0, m.start() - _CONTEXT), m.start()) + 1, 0)
        line_end = text.find("\n", m.end(), m.end() + _CONTEXT)
        end = min(m.end() + _CONTEXT, len(text)) if line_end < 0 else line_end
    if end >= 0:
        yield start, end


def is_possible(kind: str, text: str) -> bool:
    """Whether a marked text can be data of its kind at all."""
    digits = digits_of(text)
    if kind == "email":
        if len(text) > _LONGEST_ADDRESS:
            return False
        plain = re.sub(r"\s?\W?\bat\b\W?\s?", "@", re.sub(r"\s?\W?\bdot\b\W?\s?", ".", text, flags=re.I), flags=re.I)
        plain = re.sub(r"\s([@.])\s", r"\1", plain)
        return [(0, len(plain))] == list(_emails(plain))
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and _is_ip(".".join(parts))
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return 8 <= len(digits) <= 15


def mark_texts(texts: list[str], field: Field) -> list[list[tuple[str, int, int, bool]]]:
    """Spans of each text by kind and start: those of the plain patterns, and
    those of the field that overlap none of them."""
    found, where, rows = [], [], []
    taken: dict[int, np.ndarray] = {}
    for i, text in enumerate(texts):
        found.append([(*s, True) for s in base_spans(text)])
        for start, end in stretches(text):
            places, shapes = _tokens(text[start:end])
            where.append((i, start, places))
            rows.append([field.number.get(s, 0) for s in shapes])
    for (i, start, places), tags in zip(where, field.decode(rows)):
        marked: list[list] = []
        for at in np.flatnonzero(tags).tolist():
            tag, (a, b) = TAGS[tags[at]], places[at]
            if tag[0] == "B":
                marked.append([tag[1:], start + a, start + b])
            else:
                marked[-1][2] = start + b
        if marked and i not in taken:
            taken[i] = np.zeros(len(texts[i]), bool)
            for _, a, b, _ in found[i]:
                taken[i][a:b] = True
        for kind, a, b in marked:
            if not taken[i][a:b].any() and is_possible(kind, texts[i][a:b]):
                found[i].append((kind, a, b, False))
    return [sorted(f, key=lambda s: (KINDS.index(s[0]), s[1])) for f in found]


def find_personal_data(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id, spans`` of every row of ``docs`` (``doc_id, text``).

    Spans count characters from 0, the end excluded, and come by kind (in the
    order of ``KINDS``) and start; ``base`` marks those of the plain patterns."""
    field = train_field(labelled)
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                spans = mark_texts([t or "" for t in part.column("text").to_pylist()], field)
                rows = [[dict(zip(("kind", "start", "end", "base"), s)) for s in row] for row in spans]
                yield pa.record_batch([part.column("doc_id"), pa.array(rows, pa.list_(item))], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(mark, f"doc_id long, spans {SPANS_TYPE}")
