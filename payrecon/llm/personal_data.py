"""Finding personal data: patterns propose, checksums confirm, context decides.

Patterns propose spans.  Card numbers must pass the Luhn check and bank account
numbers (IBAN) the mod-97 check; addresses and international phone numbers must
have sound parts.  Spans that no checksum can confirm, phone numbers written
without a country code, start from a low score and count only when words close
by, such as "call" or "tel", raise it.  Everything runs as built-in expressions
on the row that holds the text.

Quantifiers are possessive and starts are anchored, so that a long run of digits
or letters is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.llm.spans import matches
from payrecon.llm.tables import read_table

PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])",
    "local_phone": r"(?<![0-9A-Za-z+.-])\(?0?[0-9]{2,4}+\)?[ /.-][0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9A-Za-z])",
}
#: Kinds that are reported whenever their check passes.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Score of a checked proposal before its surroundings are read.
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.8, "iban": 0.9, "local_phone": 0.3}
THRESHOLD = 0.6

_HINTS = {"email": "@", "phone": "+"}
_FOR = r"(?i)\b(?:phone|tel|mobile|cell|call|fax|whatsapp|contact|card|visa|iban|account|e-?mail|mail|address)\b"
_AGAINST = r"(?i)\b(?:order|invoice|isbn|version|serial|part|ref|page|lines?)\b"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod97(value: Column) -> Column:
    """Whether an account number leaves 1 modulo 97, letters counting from 10."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 1000), F.substring(plain, 1, 4))
    return F.aggregate(
        F.split(turned, ""), F.lit(0),
        lambda rest, c: F.when(c == "", rest).when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97)
        .otherwise((rest * 100 + F.ascii(c) - 55) % 97)) == 1


def _confirmed(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
            F.split(value, r"\."), lambda part: F.coalesce(F.substring(F.concat(F.lit("000"), part), -3, 3).cast("int"), F.lit(999)) <= 255)
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), F.call_function("luhn_check", digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "local_phone":
        return F.length(digits).between(9, 11)
    return _mod97(value) if kind == "iban" else F.lit(True)


def _score(kind: str, match: Column) -> Column:
    near = F.concat(match["before"], F.lit(" "), match["after"])
    return (F.lit(SCORES[kind]) + F.when(near.rlike(_FOR), 0.4).otherwise(0.0)
            - F.when(near.rlike(_AGAINST), 0.3).otherwise(0.0))


def _found(text: Column, kind: str) -> Column:
    """Accepted spans of one kind."""
    order = list(PATTERNS).index(kind)

    def span(match: Column) -> Column:
        return F.struct(match["start"].alias("start"), F.lit(order).alias("order"), match["end"].alias("end"),
                        F.lit(kind).alias("kind"), _score(kind, match).alias("score"))

    checked = F.filter(matches(text, PATTERNS[kind]), lambda match: _confirmed(kind, match["value"]))
    spans = F.transform(checked, span)
    if kind not in BASE_KINDS:
        spans = F.filter(spans, lambda s: s["score"] >= THRESHOLD)
    hint = text.contains(_HINTS[kind]) if kind in _HINTS else text.rlike("[0-9]")
    nothing = F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string,score:double>>")
    return F.when(hint, spans).otherwise(nothing)


def personal_data(text: Column) -> Column:
    """All personal data of a text, by start and then by kind.

    An array of structs ``start``, ``order``, ``end`` (characters, end
    exclusive), ``kind`` and ``score``.  A null or empty text has none.
    """
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_found(text, kind) for kind in PATTERNS]))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts by kind and all spans."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", personal_data(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(kind) for kind in BASE_KINDS], F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))
