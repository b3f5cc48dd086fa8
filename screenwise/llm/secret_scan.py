"""Find credentials in texts: known formats, and strings too random to be language.

Three patterns give the base spans. Beyond them, every long unbroken string is
put through a battery of tests on its symbols, in the encoding its characters
imply (digits, hexadecimal, letters of one case, or base 32 to 64):

- chi-squared: are symbols more evenly spread than in ordinary text of that encoding?
- runs: do digits, small and capital letters alternate more often? Letters of
  one case have no such classes; there, do vowels and consonants alternate less?
- serial correlation: does a symbol say less about the next one? Letters of
  one case are also asked how many of their pairs are common in language.

Each test gives a standard score against ordinary text; their combined tail
probability says how often ordinary text looks as random. Which strings count
as secrets is decided for the whole corpus at once by the Benjamini-Hochberg
rule, separately per length class, because short strings are many and tell
little. Only the counts per score bin are gathered for that.

Spans count code points, the end excluded. Defined cases: null and empty texts
have no spans; a random string that touches a base span is left to the base
span; repeated rows are scanned alike; other columns pass through.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise.llm.spans import bound, match_spans

#: Kinds of spans in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Strings that the battery looks at, and the order of its symbols.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
SYMBOLS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
#: Ordinary text: share of equal symbol pairs, of steps to another character class, and lag-1 correlation.
EQUAL_PAIRS, CLASS_STEPS, CORRELATION = 0.06, 0.15, 0.4
#: Equal pairs where there are few symbols: ordinary numbers repeat some digits.
EQUAL_DIGITS, EQUAL_HEX = 0.18, 0.11
#: Ordinary words: share of steps between vowel and consonant, and of neighbours that are a common pair.
VOWEL_STEPS, COMMON_STEPS = 0.58, 0.5
VOWELS = "aeiouy"
COMMON_PAIRS = (
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea ra ce "
    "li ch ll be ma si om ur ei ie un ge sc la qu el os ue ai ta us do ad ac ca tr pr ec so no lo mi ss di il et em ol na rt ow ck "
    "ui um ov br fo mp az og ke wh pe po pa").split()
#: Shortest string of each length class.
LENGTHS = (20, 28, 40, 64)
#: Scores are counted in tenths, up to a top one that ordinary text never reaches.
BINS, TOP_SCORE = 10, 30


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def randomness(string: Column) -> Column:
    """Combined standard score of the battery: 0 for ordinary text, higher for more random strings."""
    plain = F.regexp_replace(string, "[^A-Za-z0-9]", "")
    codes = F.transform(F.split(plain, ""), lambda c: F.instr(F.lit(SYMBOLS), c).cast("double"))
    encoding = F.when(plain.rlike("^[0-9]*$"), "digits").when(plain.rlike("^([a-z]*|[A-Z]*)$"), "letters").when(
        plain.rlike("^([0-9a-f]*|[0-9A-F]*)$"), "hex").otherwise("mixed")
    given = F.transform(F.array(F.struct(codes.alias("codes"), encoding.alias("encoding"))), lambda s: F.struct(
        s["codes"].alias("codes"), s["encoding"].alias("encoding"), F.size(s["codes"]).alias("n"),
        (_total(s["codes"]) / F.size(s["codes"])).alias("mean")))

    def kind(code: Column) -> Column:
        return F.when(code <= 10, 0).when(code <= 36, 1).otherwise(2)

    def letter(code: Column) -> Column:
        return ((code - 11) % 26).cast("int")

    def vowel(code: Column) -> Column:
        return letter(code).isin([ord(v) - 97 for v in VOWELS])

    def common(a: Column, b: Column) -> Column:
        return (letter(a) * 26 + letter(b)).isin([(ord(p[0]) - 97) * 26 + ord(p[1]) - 97 for p in COMMON_PAIRS])

    def score(s: Column) -> Column:
        n = s["n"]
        counts = F.transform(F.sequence(F.lit(1), F.lit(len(SYMBOLS))), lambda k: F.size(F.filter(s["codes"], lambda c: c == k)))
        equal = _total(F.transform(counts, lambda c: c * (c - 1) / 2))
        share = F.when(s["encoding"] == "digits", EQUAL_DIGITS).when(s["encoding"] == "hex", EQUAL_HEX).otherwise(EQUAL_PAIRS)
        expected = n * (n - 1) / 2 * share
        spread = (expected - equal) / F.sqrt(1.5 * expected)
        ahead, after = F.slice(s["codes"], 1, n - 1), F.slice(s["codes"], 2, n - 1)

        def above(test, ordinary: float) -> Column:
            """Standard score of the steps that pass a test, where ordinary text has this share of them."""
            steps = _total(F.zip_with(ahead, after, lambda a, b: test(a, b).cast("double")))
            return (steps - ordinary * (n - 1)) / F.sqrt(ordinary * (1 - ordinary) * (n - 1))

        around = _total(F.transform(s["codes"], lambda c: (c - s["mean"]) * (c - s["mean"])))
        together = _total(F.zip_with(ahead, after, lambda a, b: (a - s["mean"]) * (b - s["mean"])))
        correlation = F.when(s["encoding"] == "letters", 0.0).otherwise(CORRELATION)
        serial = F.when(around > 0, (correlation - together / around) * F.sqrt(n)).otherwise(-F.sqrt(n))
        words = above(lambda a, b: vowel(a) != vowel(b), VOWEL_STEPS) + above(common, COMMON_STEPS)
        tested = F.when(s["encoding"] == "digits", (spread + serial) / math.sqrt(2)).when(
            s["encoding"] == "letters", (spread + serial - words) / math.sqrt(4)).otherwise(
            (spread + serial + above(lambda a, b: kind(a) != kind(b), CLASS_STEPS)) / math.sqrt(3))
        return F.when(n >= 3, tested).otherwise(0.0)

    return F.element_at(F.transform(given, score), 1)


def length_class(string: Column) -> Column:
    return F.size(F.filter(F.array(*[F.lit(n) for n in LENGTHS]), lambda n: n <= F.length(string)))


def discovery_limits(docs: DataFrame, text_col: str = "text", rate: float = 0.01) -> dict[int, float]:
    """Lowest score that counts as random in each length class, at this rate of false discoveries."""
    found = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(CANDIDATE), F.lit(0))).alias("s"))
    score = F.least(F.floor(randomness(F.col("s")) * BINS), F.lit(TOP_SCORE * BINS))
    per_class: dict[int, dict[int, int]] = {}
    for row in found.groupBy(length_class(F.col("s")).alias("length"), score.alias("bin")).count().collect():
        per_class.setdefault(row["length"], {})[row["bin"]] = row["count"]
    limits = {}
    for length, counts in per_class.items():
        total, above = sum(counts.values()), 0
        for b in sorted(counts, reverse=True):
            above += counts[b]
            if 0.5 * math.erfc(b / BINS / math.sqrt(2)) * total <= rate * above:
                limits[length] = b / BINS
    return limits


def find_secrets(docs: DataFrame, text_col: str = "text", into: str = "spans", rate: float = 0.01) -> DataFrame:
    """Append ``into``: ``array<struct<start,kind,end>>`` in text order; ``kind`` is a position in ``KINDS``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    limits = discovery_limits(docs, text_col, rate)

    def of_kind(spans: Column, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))

    assigned = F.filter(match_spans(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["match"], ASSIGN, 1)) >= 12)
    base = F.concat(of_kind(assigned, "assign"), of_kind(match_spans(text, ACCESS), "access"),
                    of_kind(match_spans(text, HEX), "hex"))
    with_base = docs.withColumn(into, F.array_sort(base))
    if not limits:
        return with_base
    per_class = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
    enough = lambda s: randomness(s["match"]) >= F.coalesce(F.element_at(per_class, length_class(s["match"])), F.lit(math.inf))
    known = F.col(f"`{into}`")
    # A string has all of a hexadecimal or access key in it or none, so only assignments are compared by their place.
    plain = F.filter(match_spans(text, CANDIDATE), lambda s: ~s["match"].rlike(f"{HEX}|{ACCESS}"))
    free = lambda s, assigned: ~F.exists(assigned, lambda b: (s["start"] < b["end"]) & (b["start"] < s["end"]))
    random = bound(F.filter(known, lambda b: b["kind"] == KINDS.index("assign")),
                   lambda assigned: F.filter(plain, lambda s: free(s, assigned) & enough(s)))
    return with_base.withColumn(into, F.array_sort(F.concat(known, of_kind(random, "random"))))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span (or group of overlapping spans) replaced by ``mark``."""
    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        out = F.when(s["start"] >= done["at"], F.concat(done["out"], gap, F.lit(mark))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), out.alias("out"))

    done = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step)
    rest = F.transform(F.array(done), lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, F.element_at(rest, 1)).otherwise(text)
