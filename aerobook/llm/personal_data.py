"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Every span gets a score: what its pattern is worth, more if a checksum confirms it, more or less for
words shortly before it. A span below ``LIMIT`` is dropped. The plain forms of an e-mail address, an IP
address, a card number and a phone number with its country code reach the limit by themselves. All steps
are DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIMIT = 0.5
# What a confirmed checksum and a word before the span add to or take from the score.
CHECKSUM, WORD = 0.3, 0.25
# How many characters before a span are searched for such words.
NEARBY = 40
KINDS = ["email", "ip", "card", "phone", "iban"]
# Words before a span that speak for its kind, or against it.
FOR = {"card": "card|visa|mastercard|amex|karte|carte|tarjeta", "phone": "phone|tel|call|mobile|fax|tél|móvil",
       "iban": "iban|bank|account|konto|compte|cuenta"}
AGAINST = {"card": "order|invoice|isbn|serial|tracking", "phone": "order|invoice|isbn|serial|tracking"}


@dataclass(frozen=True)
class Pattern:
    """A form of personal data.

    Quantifiers are possessive and starts are anchored to the border of a run, so a text without matches
    takes time in proportion to its length. ``certain`` patterns need no score.
    """
    kind: str
    regex: str
    worth: float
    certain: bool = False


PATTERNS = [
    Pattern("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 1, True),
    Pattern("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 1, True),
    # A whole run of digits with single blanks or hyphens between them.
    Pattern("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])", 1, True),
    Pattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", 1, True),
    # A card number inside a longer run, such as a list of numbers.
    Pattern("card", r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])", 0.3),
    Pattern("phone", r"(?<![0-9+(])(?<![0-9+][ .(-])\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}(?![0-9])", 0.3),
    Pattern("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", 0.3),
]

# Matches are placed in blocks of this size, so that a text with very many takes no quadratic time.
BLOCK = 256


def once(value, use) -> Column:
    """``use(value)`` with the value worked out a single time, also where ``use`` reads it in a loop."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def located(text, regex: str) -> Column:
    """All matches in order: array of (begin, end, hit, before); positions count characters."""
    span, none = "struct<begin:int,end:int,hit:string,before:string>", F.array()
    items = F.filter(F.zip_with(
        F.split(text, regex, -1), F.regexp_extract_all(text, F.lit(regex), 0), lambda gap, hit: F.struct(
            hit.alias("hit"), F.char_length(gap).alias("skip"), F.right(gap, F.lit(NEARBY)).alias("before"))),
        lambda item: item["hit"].isNotNull())

    def place(state, item):
        begin = state["at"] + item["skip"]
        end = begin + F.char_length(item["hit"])
        found = F.struct(begin.alias("begin"), end.alias("end"), item["hit"].alias("hit"), item["before"].alias("before"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

    def chain(state, block):
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["found"], F.array(
            F.struct(state["at"].alias("from"), block["found"].alias("found")))).alias("found"))

    def placed(items):
        starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))
        blocks = F.transform(starts, lambda s: F.aggregate(
            F.slice(items, s, F.lit(BLOCK)), F.struct(F.lit(0).alias("at"), none.cast(f"array<{span}>").alias("found")), place))
        return F.aggregate(blocks, F.struct(
            F.lit(0).alias("at"), none.cast(f"array<struct<from:int,found:array<{span}>>>").alias("found")), chain)["found"]

    return F.flatten(F.transform(once(items, placed), lambda b: F.transform(b["found"], lambda s: F.struct(
        (b["from"] + s["begin"]).alias("begin"), (b["from"] + s["end"]).alias("end"), s["hit"].alias("hit"), s["before"].alias("before")))))


def digits(text) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def mod_97(iban) -> Column:
    """Remainder of an IBAN's number: country and check digits last, letters as 10 to 35."""
    plain = F.translate(iban, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    signs = F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, sign: F.when(sign == "", rest).otherwise(
        (rest * F.when(F.position(sign, signs) > 10, 100).otherwise(10) + F.position(sign, signs) - 1) % 97))


def is_valid(kind: str, hit) -> Column:
    """What every span of a kind must fulfil, checksums included."""
    if kind == "ip":
        return hit.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.length(digits(hit)).between(13, 19) & F.call_function("luhn_check", digits(hit))
    if kind == "phone":
        return F.length(digits(hit)).between(9, 15)
    return mod_97(hit) == 1 if kind == "iban" else F.lit(True)


def score(pattern: Pattern, before) -> Column:
    """Worth of a valid span, between 0 and 1."""
    total = F.lit(pattern.worth + (CHECKSUM if pattern.kind in ("card", "iban") else 0))
    for words, change in ((FOR, WORD), (AGAINST, -WORD)):
        if pattern.kind in words and not pattern.certain:
            total = total + F.when(before.rlike(rf"(?i)\b(?:{words[pattern.kind]})"), change).otherwise(0)
    return F.least(F.greatest(total, F.lit(0)), F.lit(1)).cast("double")


def valid_spans(text, pattern: Pattern) -> Column:
    """Matches of a pattern that its checks confirm, with their scores."""
    confirmed = F.filter(located(text, pattern.regex), lambda s: is_valid(pattern.kind, s["hit"]))
    return F.transform(confirmed, lambda s: F.struct(
        F.lit(pattern.kind).alias("kind"), s["begin"].alias("begin"), s["end"].alias("end"),
        score(pattern, s["before"]).alias("score"), F.lit(pattern.certain).alias("certain")))


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``spans``: array of (kind, begin, end, score, certain), in the order of KINDS and of begin.

    Positions count characters from 0; ``end`` is exclusive. Spans of one kind never overlap: certain ones
    come first. A null or empty text has none. Rows stay as they are, repeated ones included; a column
    ``spans`` of the input is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    names = [f"found_{i}" for i in range(len(PATTERNS))]
    row = F.struct(*[c for c in docs.columns if c != "spans"]).alias("row")
    found = docs.select(row, *[valid_spans(text, pattern).alias(name) for name, pattern in zip(names, PATTERNS)])
    by_kind = []
    for kind in KINDS:
        own = [(name, p) for name, p in zip(names, PATTERNS) if p.kind == kind]
        sure = [F.col(name) for name, p in own if p.certain]
        likely = [F.filter(name, lambda s: s["score"] >= LIMIT) for name, p in own if not p.certain]
        if sure:
            likely = [F.filter(spans, lambda s: ~F.exists(sure[0], lambda t: (s["begin"] < t["end"]) & (t["begin"] < s["end"])))
                      for spans in likely]
        by_kind.append(F.array_sort(F.concat(*sure, *likely)))
    return found.select("row.*", F.concat(*by_kind).alias("spans"))


def listed(spans) -> Column:
    """Spans as text: ``kind:begin:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")
