"""Find personal data in texts: addresses, and numbers that belong to a person.

Regular expressions propose spans. What a checksum can confirm must pass it:
payment cards the Luhn test, bank accounts (IBAN) the remainder of 97, and an
IP address or telephone number its plain limits. Words near a span then move its
score: a number that could be anything counts as a social security number or a
date of birth only where the text around it says so.

Patterns take each stretch of a text once, also where it is one endless
string. Spans count code points, the end excluded. Defined cases: null and empty
texts have no spans; spans of different kinds may overlap; repeated rows are
scanned alike; other columns pass through, but for one named like the result,
which is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise.llm.spans import match_spans

#: Points from which on a span counts.
ENOUGH = 0.5
#: Characters before and after a span where its context words are looked for, as far as the next span of its kind.
NEARBY = 40


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(match: Column) -> Column:
    """Whether every second digit, doubled, and the others add up to a multiple of ten."""
    return F.call_function("luhn_check", digits(match))


def remainder_97(match: Column) -> Column:
    """Whether an account number, with its first four characters moved to the end and letters as 10 to 35, leaves 1 of 97."""
    plain = F.regexp_replace(match, " ", "")
    moved = F.split(F.concat(F.substring(plain, 5, 100), F.substring(plain, 1, 4)), "")
    value = lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
    step = lambda rest, c: ((rest * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97).cast("int")
    return F.aggregate(moved, F.lit(0), step) == 1


def real_ssn(match: Column) -> Column:
    """Whether none of the three groups is one that is never given out."""
    return ~match.rlike("^(000|666|9)|-00-|0000$")


@dataclass(frozen=True)
class Kind:
    """``pattern`` proposes spans, ``valid`` confirms them, ``context`` words nearby add to the points they start with."""

    name: str
    pattern: str
    valid: object = None
    context: str = ""
    points: float = 0.6


#: Kinds in the order in which their spans are listed. The first four need no context.
KINDS = (
    # \G lets a match begin where the last one ended; elsewhere it begins where a stretch of such characters does.
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", context="e-?mail|contact|write to|@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: ~F.exists(F.split(m, r"\."), lambda p: ~p.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2}|)$")), "ip|address|host|server|login"),
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}(?![\x20-]?[0-9])", luhn, "card|visa|credit|payment|debit"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(digits(m)).between(9, 15), "phone|tel|call|mobile|fax"),
    # In one piece, or in groups of four; from the second group on with a digit, since capitalised words may follow.
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|\x20[A-Z0-9]{4}(?:\x20(?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,6}"
                 r"(?:\x20[0-9]{1,3})?)(?![A-Za-z0-9])", remainder_97, "iban|account|bank|konto"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", real_ssn, "ssn|social security|tax", 0.3),
    Kind("birth", r"(?<![0-9])(?:[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}|[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{4})(?![0-9])", None,
         "born|birth|dob|geboren|nacid|née?", 0.3),
)
CONTEXT_POINTS = 0.3


def spans_of(text: Column, number: int) -> Column:
    """Valid spans of one kind with their points: ``array<struct<kind,start,end,score>>``."""
    kind = KINDS[number]
    found = match_spans(text, kind.pattern, NEARBY)
    if kind.valid:
        found = F.filter(found, lambda s: kind.valid(s["match"]))

    def scored(s: Column) -> Column:
        told = s["around"].rlike(rf"(?i)(?<!\p{{L}})(?:{kind.context})")
        score = F.lit(kind.points) + F.when(told, CONTEXT_POINTS).otherwise(0.0)
        return F.struct(F.lit(number).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), score.alias("score"))

    return F.filter(F.transform(found, scored), lambda s: s["score"] >= ENOUGH)


def find_personal_data(docs: DataFrame, text_col: str = "text", into: str = "spans") -> DataFrame:
    """Append ``into``: ``array<struct<kind,start,end,score>>`` by kind, then start; ``kind`` is a position in ``KINDS``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumn(into, F.concat(*[spans_of(text, k) for k in range(len(KINDS))]))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
