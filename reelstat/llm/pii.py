"""Personal data in texts: patterns propose spans, checks confirm them, nearby words set a score.

Everything is a Spark column expression. A pattern's matches come from
``regexp_extract_all``, and the text between them from ``split`` with the same
pattern, so their lengths add up to each match's place. Texts without the one
character that a pattern can't do without skip it.

Kinds: e-mail addresses, IPv4 addresses, payment cards (Luhn checksum), phone
numbers in international form, and bank account numbers (IBAN, mod-97 checksum).
Positions count code points, the end is exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Four numbers up to 255, leading zeros allowed.
_IP_PARTS = r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$"
# Characters on either side of a span in which context words are looked for.
CONTEXT = 40
BASE_SCORE, CONTEXT_BONUS = 0.6, 0.4


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``needs`` is a pattern that every text with a match has; ``context`` names words nearby that
    make a true find likelier.
    """

    name: str
    pattern: str
    needs: str
    context: str


# A match may start only where none that begins earlier could go on: at the start of a run of its
# characters, or where the last match ended (\G). Runs are possessive. Neither changes what is
# found, but long runs that lead nowhere are read once, not once for every character. A card's
# pattern passes over numbers that are too short; what it finds otherwise is a whole run of digits.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         r"mail|contact|write to|kontakt|correo|courriel"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]",
         r"\bip\b|address|server|host|login|adresse"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){11,}+", "[0-9]", r"card|visa|credit|payment|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", r"phone|tel|call|mobile|fax|anruf"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}",
         r"iban|account|bank|konto|compte|cuenta"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum: from the right, every second one counts double."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: _luhn_part(d.cast("int"), i))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def _luhn_part(digit: Column, i: Column) -> Column:
    return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))


def _mod97(account: Column) -> Column:
    """Whether an account number leaves 1 modulo 97, its first four characters moved to the end and
    letters counted from A = 10."""
    moved = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))
    value = F.transform(F.split(moved, ""), lambda c: F.conv(c, 36, 10).cast("int"))
    rest = F.aggregate(value, F.lit(0), lambda a, v: (a * F.when(v > 9, 100).otherwise(10) + v) % 97)
    return rest == 1


def _confirmed(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(_IP_PARTS)
    if kind == "card":
        return F.length(digits).between(12, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return _mod97(F.replace(match, F.lit(" "), F.lit("")))
    return F.lit(True)


def _spans(kind: Kind, text: Column) -> Column:
    """The kind's confirmed spans as an array of structs (start, end, kind, score)."""
    pattern = F.lit(kind.pattern)
    matches, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, kind.pattern, -1)
    # Running length of the gaps and matches so far; each match is added with its start.
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,match:string>>").alias("found"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    pairs = F.zip_with(matches, F.slice(gaps, F.lit(1), F.size(matches)),
                       lambda m, g: F.struct(g.alias("gap"), m.alias("match")))
    placed = F.aggregate(pairs, start, add, lambda state: state["found"])
    kept = F.filter(placed, lambda s: _confirmed(kind.name, s["match"]))

    def scored(span: Column) -> Column:
        begin = F.greatest(span["start"] - CONTEXT, F.lit(0))
        around = F.concat(F.substr(text, begin + 1, span["start"] - begin), F.lit(" "),
                          F.substr(text, span["end"] + 1, F.lit(CONTEXT)))
        score = BASE_SCORE + F.when(around.rlike(f"(?i){kind.context}"), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), F.lit(kind.name).alias("kind"),
                        score.alias("score"))

    none = F.array().cast("array<struct<start:int,end:int,kind:string,score:double>>")
    return F.when(text.rlike(kind.needs), F.transform(kept, scored)).otherwise(none)


def _all_spans(text: str) -> Column:
    column = F.coalesce(F.col(text), F.lit(""))
    return F.concat(*[_spans(kind, column) for kind in KINDS])


def with_spans(docs: DataFrame, text: str = "text", into: str = "pii") -> DataFrame:
    """``docs`` with a column ``into``: an array of (start, end, kind, score), kind by kind.

    Spans of one kind don't overlap; those of different kinds may. The score is 0.6, or 1.0 with a
    word nearby that speaks for the kind. A null text has no spans.
    """
    return docs.withColumn(into, _all_spans(text))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets, such as <email>.

    Of overlapping spans, the one that starts first names the place; both are covered. A null text
    stays null, and all other columns stay as they are.
    """
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cover(s: Column, span: Column) -> Column:
        fresh = F.concat(F.substr(F.col(text), s["at"] + 1, span["start"] - s["at"]), F.lit("<"), span["kind"], F.lit(">"))
        parts = F.when(span["start"] < s["at"], s["parts"]).otherwise(F.concat(s["parts"], F.array(fresh)))
        return F.struct(F.greatest(s["at"], span["end"]).alias("at"), parts.alias("parts"))

    def covered(spans: Column) -> Column:
        hidden = F.aggregate(spans, state, cover, lambda s: F.concat(F.array_join(s["parts"], ""),
                                                                     F.substr(F.col(text), s["at"] + 1)))
        return F.when(F.size(spans) > 0, hidden).otherwise(F.col(text))

    # An array of one element gives the spans a name without adding a column.
    return docs.withColumn(text, F.transform(F.array(F.array_sort(_all_spans(text))), covered)[0])
