"""Find and mask personal data with regular expressions, checksums and context words.

A pattern proposes spans, a validator (ranges, digit counts, Luhn, mod 97)
confirms them, and words just before a span raise its score. Kinds that their
form proves need no context; looser ones, such as a telephone number without
a country code, count only near a fitting word. Everything is built from
Spark's own column functions.

Patterns begin where a run of their characters begins, or where the last
match ended, and repeat possessively. They find what the plain patterns find,
but in time linear in the text, however long its runs are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellflow.llm.words import free_name

SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"
CONTEXT_CHARS = 40
THRESHOLD = 0.5
CONTEXT_BOOST = 0.4
# Spans worked through at once, and code points in a piece of a text that is masked.
BLOCK = 256
PIECE = 1024


@dataclass(frozen=True)
class Kind:
    """``hint``: a string every text with such a span contains; ``valid``: SQL over the match ``m``."""

    name: str
    pattern: str
    valid: str
    score: float
    context: str = ""
    hint: str = ""


def _digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


# Whether an IBAN's digits, with letters as 10 to 35, leave 1 modulo 97. The remainder is
# carried from character to character, as the whole number can have over 60 digits.
_MOD97 = ("exists(array(regexp_replace(m, ' ', '')), c -> 1 = aggregate("
          "split(concat(substring(c, 5), substring(c, 1, 4)), ''), 0, (r, x) -> "
          "if(x between 'A' and 'Z', 100 * r + ascii(x) - 55, 10 * r + ascii(x) - 48) % 97))")

BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "true", 0.9, hint="@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         "m rlike '^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\\\\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$'",
         0.6, hint="."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         f"length({_digits('m')}) between 13 and 19 and luhn_check({_digits('m')})", 0.8),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         f"length({_digits('m')}) between 9 and 15", 0.7, hint="+"),
)
MORE_KINDS = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,4})?(?![A-Za-z0-9])",
         f"length(regexp_replace(m, ' ', '')) between 15 and 34 and {_MOD97}", 0.9),
    Kind("social_security", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         "m not rlike '^(000|666|9)|-00-|-0000$'", 0.3, r"(?i)\b(ssn|social security)\b", "-"),
    Kind("local_phone", r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
         "true", 0.3, r"(?i)\b(phone|tel|call|mobile|fax|telefon|téléphone|teléfono)\b"),
    Kind("secret", r"(?<![A-Za-z0-9])[A-Za-z0-9_-]{32,}+",
         "m rlike '[0-9]' and m rlike '[A-Za-z]'", 0.3,
         r"(?i)(token|secret|password|api.?key)\W{1,6}$"),
)


def _spans(kind: Kind, text: str) -> Column:
    """The confirmed spans of one kind, in order, with code point offsets.

    The pieces between the matches give the offsets, so the text is read only
    from front to back. Matches are worked through in blocks of bounded size,
    as an array that grows is copied with each new element.
    """
    pattern = kind.pattern.replace("\\", "\\\\").replace("'", "\\'")
    context = kind.context.replace("\\", "\\\\")
    before = f"right(concat(s.tail, p.gap), {CONTEXT_CHARS})" if context else "''"
    boost = f"if({before} rlike '{context}', {CONTEXT_BOOST}D, 0D)" if context else "0D"
    tail = f"right(concat(s.tail, p.gap, p.m), {CONTEXT_CHARS})" if context else "''"
    block = f"""
        aggregate(block, struct(o.at as at, o.tail as tail, cast(array() as {SPAN}) as spans),
          (s, p) -> struct(
            s.at + length(p.gap) + length(p.m) as at, {tail} as tail,
            if(exists(array(p.m), m -> {kind.valid}) and {kind.score}D + {boost} >= {THRESHOLD}D,
               array_append(s.spans, named_struct('kind', '{kind.name}', 'start', s.at + length(p.gap),
                 'end', s.at + length(p.gap) + length(p.m), 'score', {kind.score}D + {boost})),
               s.spans) as spans))"""
    found = f"""
        aggregate(
          {_blocks(f"zip_with(slice(split({text}, '{pattern}', -1), 1, size(matches)), matches, "
                   "(gap, m) -> named_struct('gap', gap, 'm', m))")},
          struct(0 as at, '' as tail, cast(array() as array<{SPAN}>) as done),
          (o, block) -> element_at(transform(array({block}), r -> struct(
            r.at as at, r.tail as tail, array_append(o.done, r.spans) as done)), 1),
          o -> flatten(o.done))"""
    # Few texts have candidates; only those are split.
    matches = f"regexp_extract_all({text}, '{pattern}', 0)"
    some = f"{text} like '%{kind.hint}%'" if kind.hint else "true"
    return F.expr(f"""
        if({some}, element_at(transform(array({matches}), matches ->
             if(size(matches) > 0, {found}, cast(array() as {SPAN}))), 1),
           cast(array() as {SPAN}))""")


def _blocks(array: str) -> str:
    """SQL for a non-empty array's elements in arrays of up to BLOCK elements."""
    return (f"element_at(transform(array({array}), whole -> transform(sequence(0, (size(whole) - 1) div {BLOCK}), "
            f"i -> slice(whole, i * {BLOCK} + 1, {BLOCK}))), 1)")


def _cut(start: str, end: str) -> str:
    """SQL for the text from one offset to another, taken from its pieces of PIECE code points."""
    first, last = f"({start}) div {PIECE}", f"({end}) div {PIECE}"
    skipped = f"if(i = 0, ({start}) % {PIECE}, 0)"
    return (f"array_join(transform(slice(pieces, {first} + 1, {last} - {first} + 1), (piece, i) -> substring("
            f"piece, {skipped} + 1, if(i = {last} - {first}, ({end}) % {PIECE}, {PIECE}) - {skipped})), '')")


def find_personal_data(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Add the personal data in each whole text as an array of (kind, start, end, score).

    Offsets count code points and ``end`` is exclusive. Spans come by kind,
    then by start; spans of different kinds may overlap. A null or empty text
    has none. A column that is already called ``spans`` is replaced.
    """
    source = f"coalesce(`{text}`, '')"
    found = [_spans(kind, source) for kind in (*BASE_KINDS, *MORE_KINDS)]
    return docs.withColumn(spans, F.concat(*found))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Put the kind in brackets, such as [EMAIL], in place of each piece of personal data.

    Overlapping spans become one, named after the first. ``n_chars`` follows
    the new text where there is such a column. Texts without personal data,
    null texts and all other columns stay as they are.
    """
    spans = free_name(docs.columns, "spans")
    ordered = (f"array_sort(transform({spans}, s -> struct(s.start as start, -s.end as back, s.kind as kind)))")
    masked = F.expr(f"""
        element_at(transform(array(regexp_extract_all(text, '(?s).{{1,{PIECE}}}', 0)), pieces ->
          aggregate({_blocks(ordered)}, struct(0 as at, cast(array() as array<string>) as done),
            (o, block) -> element_at(transform(array(
              aggregate(block, struct(o.at as at, cast(array() as array<string>) as parts),
                (s, x) -> struct(
                  greatest(s.at, -x.back) as at,
                  if(x.start < s.at, s.parts,
                     concat(s.parts, array({_cut("s.at", "x.start")}, concat('[', upper(x.kind), ']')))) as parts))),
              r -> struct(r.at as at, array_append(o.done, array_join(r.parts, '')) as done)), 1),
            o -> concat(array_join(o.done, ''), {_cut("o.at", "length(text)")}))), 1)""")
    found = find_personal_data(docs, spans=spans)
    clean = found.withColumn("text", F.when(F.size(spans) > 0, masked).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.size(spans) > 0, F.length("text").cast("long"))
                                 .otherwise(F.col("n_chars")))
    return clean.select(*docs.columns)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: how many spans of each basic kind there are, and all spans as text."""
    found = find_personal_data(docs.select("doc_id", "text")).select("doc_id", "spans")
    names = [kind.name for kind in BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(names))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(name: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    return found.select("doc_id", *map(count, names), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
