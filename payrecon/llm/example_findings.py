"""Made-up credentials and look-alikes, set into texts of the corpus.

Reviewed findings are rarely at hand, and real credentials should not be kept for
training.  So examples are made: each takes a piece of a real text, puts a random
value into it the way people write keys and passwords, or the way they write
checksums, numbers, paths and placeholders, and remembers which of the two it was.
The label thus comes from how an example was made, not from how it looks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrecon.llm.tables import stored

#: Examples to make, at about this number however large the corpus.
EXAMPLES = 8_000
#: Tasks that share the work on the examples.
TASKS = 16
#: Characters of real text before and after each example.
BEFORE, AFTER = 40, 20
#: Words for passwords and paths where the corpus has none.
FALLBACK_WORDS = ("river", "paper", "window", "garden")

KEY_NAMES = ("api_key", "apikey", "API_KEY", "api-key", "access_key", "token", "auth_token", "TOKEN", "credential", "private_key", "secret_key")
PASSWORD_NAMES = ("password", "PASSWORD", "passwd", "pwd", "passphrase", "secret", "client_secret", "DB_PASSWORD")
PLAIN_NAMES = ("sha256", "sha1", "md5", "checksum", "digest", "commit", "revision", "uuid", "order", "invoice", "card")
STAND_INS = ("${API_KEY_1}", "$(cat key1)", "{{ token_1 }}", "<SECRET>", "<your key>", "%TOKEN%", "xxxxxxxx", "********", "none", "null",
             "true", "undefined", "required", "optional", "string", "changeme", "your_key_123")
#: Ways to write a value V under a name N.
QUOTED = ('N = "V"', "N: 'V'", '"N": "V"', "N='V'", 'N="V"')
BARE = ("N=V", "N: V", "N = V", "export N=V")


def _pieces(docs: DataFrame, text_column: str) -> DataFrame:
    """Pieces of texts drawn by the hash of the text, so copies of one text give one piece."""
    text, draw = F.col(text_column), F.xxhash64(text_column)
    share = min(1.0, EXAMPLES / max(1, docs.count()))
    at = (F.pmod(draw, F.greatest(F.char_length(text) - BEFORE, F.lit(1))) + 1).cast("int")
    drawn = docs.where(text.isNotNull() & (F.pmod(F.shiftright(draw, 20), F.lit(1_000_000)) < share * 1_000_000))
    drawn = drawn.select(F.substring(text, at, F.lit(BEFORE)).alias("left"), F.substring(text, at + BEFORE, F.lit(AFTER)).alias("right"))
    empty = docs.sparkSession.range(1).select(F.lit("").alias("left"), F.lit("").alias("right"))
    return stored(drawn.union(empty).distinct(), "text-pieces")


def example_texts(docs: DataFrame, words: Sequence[str], text_column: str = "text") -> DataFrame:
    """Texts with one example each: ``text``, its ``value``, ``from`` and ``to`` (characters) and ``label``.

    ``words`` are common words of the corpus.  ``label`` is 1.0 for a credential.  Documents
    without text give no pieces; an empty corpus still gives examples without surroundings.
    """
    pieces = _pieces(docs, text_column)
    copies = -(-EXAMPLES // pieces.count())
    rows = pieces.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))) \
        .withColumn("seed", F.sha2(F.concat_ws("|", "left", "right", "copy"), 512)).repartition(TASKS, "seed")

    def pick(salt: int, options: Sequence) -> Column:
        choices = F.array(*[o if isinstance(o, Column) else F.lit(o) for o in options])
        return F.get(choices, F.pmod(F.xxhash64("seed", F.lit(salt)), F.lit(len(options))).cast("int"))

    common = list(words) or list(FALLBACK_WORDS)
    word = lambda i: F.get(F.lit(common), F.pmod(F.xxhash64("seed", F.lit(i)), F.lit(len(common))).cast("int"))
    left = lambda column, n: F.substring(column, 1, n)
    # Each step uses the columns of those before it, so that Spark works every value out once.
    rows = rows.withColumns({
        "hexes": F.substring("seed", 1, 64), "digits": F.translate(F.substring("seed", 30, 20), "abcdef", "273849"),
        "letters": F.regexp_replace(F.base64(F.unhex(F.substring("seed", 65, 60))), "[+/=]", ""),
        "one": word(101), "two": word(102), "three": word(103), "kind": F.pmod(F.xxhash64("seed"), F.lit(9)).cast("int"),
    }).withColumns({
        "uuid": F.concat_ws("-", *[F.substring("hexes", at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]),
        "key": pick(1, [left("hexes", 32), left("hexes", 40), F.col("hexes"), F.upper(left("hexes", 40)), F.col("letters"),
                        left("letters", 24), F.concat(left("letters", 9), left("digits", 1))]),
    })
    numbered = pick(2, [F.concat("one", left("digits", 1)), F.concat(F.initcap("one"), pick(3, "&!#@"), left("digits", 3)),
                        F.concat(left("letters", 8), pick(4, "&!#$"), left("digits", 1))])
    wordy = pick(5, [F.col("one"), F.concat("one", "two", "three"), F.concat("one", "two")])
    known = pick(6, [F.concat(F.lit("AKIA"), F.upper(F.translate(left("hexes", 16), "0123456789", "GHJKLMNPQR"))),
                     F.concat(F.lit("ghp_"), "letters"), F.concat(F.lit("glpat-"), left("letters", 20))])
    path = pick(7, [F.concat_ws("/", F.lit(""), "one", left("digits", 4), F.concat_ws("-", "two", "three")),
                    F.concat_ws("-", "one", "two", "three", left("digits", 4)), F.concat_ws("_", "one", left("digits", 8), "two"),
                    F.concat_ws("/", F.lit(""), "one", left("hexes", 32))])

    # Label, ways of writing, names and value of each kind.
    kinds = [
        (1.0, QUOTED + BARE, KEY_NAMES + PASSWORD_NAMES, F.col("key")),
        (1.0, QUOTED + BARE, PASSWORD_NAMES, numbered),
        (1.0, QUOTED, PASSWORD_NAMES, wordy),
        (1.0, ("V",), ("",), known),
        (0.0, (*QUOTED, *BARE, "N V"), PLAIN_NAMES, pick(8, [F.col(c) for c in ("key", "hexes", "uuid", "digits")])),
        (0.0, ("V",), ("",), pick(9, [F.col("digits"), left("digits", 16), F.col("uuid"), left("hexes", 40), path])),
        (0.0, QUOTED + BARE, KEY_NAMES + PASSWORD_NAMES, pick(10, STAND_INS)),
        (0.0, QUOTED + BARE, ("token", "auth", "TOKEN", "max_tokens"), pick(11, [F.col("one"), left("digits", 4), F.concat_ws(".", "one", "two")])),
        (0.0, BARE, PASSWORD_NAMES, F.col("one")),
    ]
    of_kind = lambda values: F.get(F.array(*values), F.col("kind"))
    made = rows.select("left", "right", *[of_kind(values).alias(name) for name, values in {
        "label": [F.lit(label) for label, *_ in kinds], "value": [value for *_, value in kinds],
        "frame": [pick(20 + i, frames) for i, (_, frames, _, _) in enumerate(kinds)],
        "name": [pick(40 + i, names) for i, (_, _, names, _) in enumerate(kinds)]}.items()])
    # The value goes in last, as it may hold an N.
    around = F.split("frame", "V")
    written = F.concat(F.replace(F.get(around, F.lit(0)), F.lit("N"), F.col("name")), "value", F.get(around, F.lit(1)))
    made = made.withColumn("written", written).withColumn("from", F.char_length("left") + 1)
    return made.select(F.concat_ws(" ", "left", "written", "right").alias("text"), "value", "from",
                       (F.col("from") + F.char_length("written")).alias("to"), "label")
