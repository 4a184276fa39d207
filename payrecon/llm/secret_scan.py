"""Finding credentials in texts, with a random forest against false positives.

A pattern proposes long strings with digits: keys and tokens, but also card
numbers, identifiers and checksums.  It also proposes what is assigned to a name
such as ``password``, however short, and keys with a known prefix.  A random forest
decides on every proposal by its length, changes between kinds of characters, how
much of it consists of common words of the corpus, whether it is part of a path,
and the words around it.

The forest learns from labelled findings.  Where no reviewed ones are given, made-up
credentials and look-alikes are set into texts of the corpus
(:mod:`.example_findings`).  The fitted trees are turned into one expression, so
scanning stays on the row that holds the text: nothing is exploded, joined or shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.llm.example_findings import example_texts
from payrecon.llm.spans import let, matches
from payrecon.llm.tables import read_table, stored

#: Labelled findings that the forest is fitted on, at most.
MAX_LABELLED = 20_000
TREES, DEPTH = 24, 8
PLACEHOLDER = "<SECRET>"
#: Common words of the corpus that count for the coverage of a finding.
VOCABULARY = 1000

_PASSWORD_NAME = r"(?i:secret(?:[_-]?key)?|passw(?:or)?d|passphrase|pwd)s?"
_SECRET_NAME = rf"(?:{_PASSWORD_NAME}|(?i:token|api[_-]?key|access[_-]?key|auth|credential|private[_-]?key)s?)"
_PLAIN_NAME = r"(?i)\b(?:sha-?[0-9]+|md5|checksum|digest|commit|revision|uuid|isbn|order|invoice|card|iban)\b"
_ASSIGNMENT = r"[\"']?\s{0,3}[=:]{1,2}>?\s{0,3}"
_ASSIGNED = _ASSIGNMENT + "[\"']?$"
_KNOWN_KEY = (r"(?:A[KS]IA[A-Z0-9]{16}(?![A-Za-z0-9])"
              r"|(?:gh[opsur]_|github_pat_|glpat-|xox[abp]-|[sr]k_live_)[A-Za-z0-9_-]{10,}+)")
#: Stand-ins for a value: variables, markers, masks and words such as ``none``.
_STAND_IN = (r"^(?:\$[{(].*|\{\{.*|<.*>|%\w+%|[xX*.]+|(?i:none|null|true|false|undefined|string|required|optional"
             r"|bearer|basic|oauth2?|changeme|your[_-].*))$")
#: Ordinary words, attributes of objects, and amounts.
_ORDINARY = r"^(?:[A-Za-z_.-]{1,15}|(?!eyJ)[A-Za-z_]\w*(?:\.[A-Za-z_]\w*){1,5}|[0-9][0-9.,:/-]*[A-Za-z%]{0,3})$"

#: Values in either kind of quotes and bare ones after a secret-like name, known keys, and long
#: strings with a digit.  The short lookbehinds come first, as they rule out most places cheaply.
CANDIDATE = "(?<![A-Za-z0-9])(?:" + "|".join((
    rf"""(?<=")(?<={_SECRET_NAME}{_ASSIGNMENT}")[^\s"]{{4,}}+(?=")""",
    rf"""(?<=')(?<={_SECRET_NAME}{_ASSIGNMENT}')[^\s']{{4,}}+(?=')""",
    rf"""(?<=[=:> \t])(?<=[=:>]\s{{0,3}})(?<={_SECRET_NAME}{_ASSIGNMENT})(?![\w.]*+[(\[])[^\s"'<>,;&(){{}}\[\]=:][^\s"'<>,;&(){{}}\[\]]{{3,}}(?<![.:!?])""",
    _KNOWN_KEY,
    rf"(?<![+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{{16,}}+(?!(?<={_SECRET_NAME}){_ASSIGNMENT})=*+",
)) + ")"

FEATURES = ("length", "changes", "digits", "words", "path", "secret_name", "plain_name", "key_assigned", "password_assigned",
            "quoted", "known_key", "stand_in", "ordinary")


def common_words(docs: DataFrame, text_column: str = "text", n: int = VOCABULARY) -> list[str]:
    """The ``n`` most frequent words of 4 to 12 letters a-z over all texts.

    Words that could be hexadecimal digits are left out.  Ties go by the word.
    """
    words = docs.select(F.explode(F.split(F.lower(text_column), "[^a-z]+")).alias("word"))
    counts = words.where("length(word) between 4 and 12").groupBy("word").count().where(F.col("word").rlike("[g-z]"))
    return [r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(n).collect()]


def features(found: Column, words: Sequence[str]) -> Column:
    """The measures of :data:`FEATURES` for one match, as a struct of doubles.

    ``words`` are the common words whose share of the match is measured.
    """
    value, before = found["value"], found["before"]
    length = F.length(value).cast("double")
    runs = F.size(F.regexp_extract_all(value, F.lit("[A-Z]+|[a-z]+|[0-9]+|[^A-Za-z0-9]+"), F.lit(0)))
    # Longer words first, as the first alternative that fits is taken.
    wordy = "|".join(sorted(words, key=lambda w: (-len(w), w))) or "(?!)"
    flag = lambda condition: condition.cast("double")
    measures = {
        "length": length, "changes": (runs - 1) / length,
        "digits": F.length(F.regexp_replace(value, "[^0-9]", "")) / length,
        "words": 1 - F.length(F.regexp_replace(F.lower(value), wordy, "")) / length,
        "path": flag(before.rlike(r"[/\\.]$") | found["after"].rlike(r"^[/\\.][A-Za-z0-9]")),
        "secret_name": flag(before.rlike(_SECRET_NAME)), "plain_name": flag(before.rlike(_PLAIN_NAME)),
        "key_assigned": flag(before.rlike(_SECRET_NAME + _ASSIGNED)), "password_assigned": flag(before.rlike(_PASSWORD_NAME + _ASSIGNED)),
        "quoted": flag(before.rlike("[\"']$")), "known_key": flag(value.rlike("^" + _KNOWN_KEY)),
        "stand_in": flag(value.rlike(_STAND_IN)), "ordinary": flag(value.rlike(_ORDINARY)),
    }
    return F.struct(*[measures[name].alias(name) for name in FEATURES])


def example_findings(docs: DataFrame, words: Sequence[str], text_column: str = "text") -> DataFrame:
    """Findings in texts with made-up examples: :data:`FEATURES` and ``label``."""
    # Stored, as a filter on what is found in a text would otherwise make the text again.
    texts = stored(example_texts(docs, words, text_column), "example-texts")
    found = texts.select("value", "from", "to", "label", F.explode(matches(F.col("text"), CANDIDATE)).alias("found"))
    planted = found.where((F.col("found.start") >= F.col("from")) & (F.col("found.end") <= F.col("to")))
    # Only the credential itself is one, not what else the pattern finds beside it.
    planted = planted.where((F.col("label") == 0.0) | (F.col("found.value") == F.col("value")))
    return planted.select(features(F.col("found"), words).alias("f"), "label").select("f.*", "label")


def fit_forest(labelled: DataFrame, max_rows: int = MAX_LABELLED, seed: int = 7):
    """A random forest over :data:`FEATURES`.

    Findings with equal measures and label become one row that weighs as much.  At most
    about ``max_rows`` such rows are used, drawn by hash, and both labels weigh the same in
    total.  Raises ValueError unless both labels occur.
    """
    rows = stored(labelled.groupBy(*FEATURES, "label").agg(F.count("*").cast("double").alias("weight")), "labelled-findings")
    totals = {r["label"]: r["weight"] for r in rows.groupBy("label").agg(F.sum("weight").alias("weight")).collect()}
    if set(totals) != {0.0, 1.0}:
        raise ValueError("The forest needs findings that are secrets and findings that are not")
    share = min(1.0, max_rows / rows.count())
    drawn = rows.where(F.pmod(F.xxhash64(*FEATURES, "label"), F.lit(1_000_000)) < share * 1_000_000)
    weight = F.col("weight") / F.when(F.col("label") == 1.0, totals[1.0]).otherwise(totals[0.0]) * max_rows
    # One sorted part, so that the trees do not depend on how the rows were spread.
    rows = drawn.withColumn("weight", weight).repartition(1).sortWithinPartitions(*FEATURES, "label")
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).select("features", "label", "weight")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, weightCol="weight", featureSubsetStrategy="0.5")
    return forest.fit(rows)


def forest_score(model, measures: Column) -> Column:
    """The forest's chance of a secret, as an expression over a struct of measures."""

    def branch(node) -> Column:
        if node.subtreeDepth() == 0:
            stats = list(node.impurityStats().stats())
            return F.lit(float(stats[1] / sum(stats)))
        split = node.split()
        return F.when(measures[FEATURES[split.featureIndex()]] <= split.threshold(), branch(node.leftChild())) \
            .otherwise(branch(node.rightChild()))

    total = F.lit(0.0)
    for tree in model.trees:
        total += branch(tree._java_obj.rootNode())
    return total / len(model.trees)


def secret_test(docs: DataFrame, labelled: DataFrame | None = None, text_column: str = "text"):
    """A function from a match to whether it is a secret, as the forest judges.

    ``labelled`` holds reviewed findings (:data:`FEATURES` and ``label``); without it, the
    forest learns from made-up examples in texts of ``docs``.
    """
    words = common_words(docs, text_column)
    model = fit_forest(example_findings(docs, words, text_column) if labelled is None else labelled)
    return lambda found: let(features(found, words), lambda f: forest_score(model, f)) >= 0.5


def find_secrets(text: Column, is_secret) -> Column:
    """Secrets of a text: structs of ``value``, ``start``, ``end`` and surroundings."""
    return F.filter(matches(F.coalesce(text, F.lit("")), CANDIDATE), is_secret)


def redact(text: Column, is_secret, placeholder: str = PLACEHOLDER) -> Column:
    """The text with every secret replaced; a text without candidates, or null, is unchanged."""

    def joined(found: Column, gaps: Column) -> Column:
        parts = F.transform(found, lambda m, i: F.concat(
            F.get(gaps, i), F.when(is_secret(m), F.lit(placeholder)).otherwise(m["value"])))
        return F.concat(F.array_join(parts, ""), F.element_at(gaps, -1))

    return F.when(text.rlike(CANDIDATE), matches(text, CANDIDATE, joined)).otherwise(text)


def redact_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with secrets replaced in the text and ``n_chars``, if present, brought up to date."""
    changed = docs.withColumn(text_column, redact(F.col(text_column), secret_test(docs, text_column=text_column)))
    if "n_chars" not in docs.columns:
        return changed
    size = F.when(F.col(text_column).rlike(PLACEHOLDER), F.char_length(text_column)).otherwise(F.col("n_chars"))
    return changed.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of candidates and the spans that are secrets."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    is_secret = secret_test(docs)
    found = docs.select("doc_id", matches(F.coalesce("text", F.lit("")), CANDIDATE).alias("found"))
    judged = found.select("doc_id", F.size("found").cast("long").alias("n_candidates"), F.filter("found", is_secret).alias("secrets"))
    return judged.select("doc_id", "n_candidates", F.size("secrets").cast("long").alias("n_secrets"),
                         F.transform("secrets", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
