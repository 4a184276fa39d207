"""Rejecting low-quality documents by thresholds learnt per language and source.

Fixed cutoffs for symbol shares, repeated lines or word lengths fit one kind
of text and misjudge another.  Here each (language, source) pair sets its own
limits: a mergeable quantile sketch of every measure gives the pair's median
and upper quartile, and a document is rejected when a measure lies far above
them.  Quartiles hold even where a tenth or more of a source is junk, which
would carry higher quantiles along.  The limits of a pair are blended with those
of its language, which weigh more the fewer documents the pair has, so that a
small source does not judge itself by a handful of rows.

A document below the base rules (too few words, or too many words in repeated
windows) is rejected whatever its source.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrecon.llm.tables import per_text, read_table, stored
from payrecon.llm.words import SPACED, Texts, covered, find_words, mix, text_runs, windows
from payrecon.llm.workers import release_kept

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
#: Number of documents at which a source's own limits weigh as much as its language's.
EVEN_ROWS = 50
#: Distance above the upper quartile, in steps from the median to it, at which a measure is an outlier.
FENCE = 12.0

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
_CAPITALS = np.zeros(256, dtype=bool)
_CAPITALS[65:91] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines",
          "n_same_words")

#: Each measure with its noise: what two symbols, capitals or repeated words add to a text of
#: ``MIN_WORDS`` words, one repeated line to a text of three, and chance to its mean word length.
#: It only decides in groups whose own spread is smaller.
MEASURES: dict[str, float] = {"symbols": 0.02, "capitals": 0.02, "dup_lines": 0.34, "same_words": 0.1, "word_length": 1.0}


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.isin(keys, twice) if len(twice) else np.zeros(len(keys), dtype=bool)


def _lines(texts: Texts, word_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many lines with words each text has, and how many of them repeat an earlier one."""
    breaks = np.flatnonzero(texts.data == 10)
    start = np.sort(np.concatenate((texts.offsets[:-1], breaks + 1)))
    end = np.sort(np.concatenate((breaks, texts.offsets[1:])))
    worded = np.searchsorted(word_starts, start) < np.searchsorted(word_starts, end)
    start, end = start[worded], end[worded]
    owner = np.searchsorted(texts.offsets, start, "right") - 1
    keys = texts.range_hashes(start, end) ^ mix(owner.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(keys, return_index=True)
    lines = np.bincount(owner, minlength=len(texts))
    return lines, lines - np.bincount(owner[first], minlength=len(texts))


def count_text(texts: Texts) -> dict[str, np.ndarray]:
    """The counts of :data:`COUNTS` for each text of a run."""
    words = find_words(texts, SPACED)
    first, hashes = windows(words, REPEAT_WINDOW)
    again = first[_repeated(hashes ^ mix(words.text[first].astype(np.uint64) + np.uint64(1)))]
    repeats = words.text[covered(len(words.text), again, REPEAT_WINDOW)]
    same = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    lines, dup_lines = _lines(texts, words.start)
    characters = (texts.data & 0xC0) != 0x80
    return {
        "n_words": np.bincount(words.text, minlength=len(texts)),
        "word_chars": texts.per_text(SPACED[texts.data] & characters),
        "n_symbols": texts.per_text(_SYMBOLS[texts.data]),
        "n_dup_lines": dup_lines,
        "n_repeat_words": np.bincount(repeats, minlength=len(texts)),
        "n_capitals": texts.per_text(_CAPITALS[texts.data]),
        "n_lines": lines,
        "n_same_words": np.bincount(words.text[1:][same], minlength=len(texts)),
    }


_COUNTS_TYPE = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])


def _count_column(column: pa.Array) -> pa.Array:
    release_kept()
    runs = [count_text(texts) for texts in text_runs(column)]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([r[c] for r in runs]) if runs else [], pa.int64()) for c in COUNTS], names=list(COUNTS))


def text_counts(text: Column) -> Column:
    """A struct of :data:`COUNTS` for each text; a null text counts as empty."""
    return per_text(_count_column, _COUNTS_TYPE)(text)


def with_counts(docs: DataFrame, text_column: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with a column ``_counts`` of :func:`text_counts`.

    With ``keep_text=False`` the text column is left out of the result.
    """
    kept = [F.col(c) for c in docs.columns if keep_text or c != text_column]
    return docs.select(*kept, text_counts(F.col(text_column)).alias("_counts"))


def measures(counts: str = "_counts") -> dict[str, Column]:
    """Each measure of a document as a share or mean, 0 where there are no words."""
    c = {name: F.col(f"{counts}.{name}").cast("double") for name in COUNTS}
    per = lambda top, bottom: F.coalesce(F.try_divide(c[top], c[bottom]), F.lit(0.0))
    return {
        "symbols": per("n_symbols", "word_chars"), "capitals": per("n_capitals", "word_chars"),
        "dup_lines": per("n_dup_lines", "n_lines"), "same_words": per("n_same_words", "n_words"),
        "word_length": per("word_chars", "n_words"),
    }


def base_failed(counts: str = "_counts") -> Column:
    """Too few words, or too many of them in windows that repeat."""
    words, repeats = F.col(f"{counts}.n_words"), F.col(f"{counts}.n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)


def learn_limits(counted: DataFrame, lang: str = "lang", source: str = "source",
                 even_rows: int = EVEN_ROWS, fence: float = FENCE) -> DataFrame:
    """Upper limits of every measure for each (language, source).

    One pass builds a quantile sketch per pair, partly in each task, so a
    source with a third of all documents moves no more rows than a small one.
    The language's sketches are merged from those of its sources.  Documents
    below the base rules teach nothing.  Returns ``_lang``, ``_source`` and one
    ``limit_<measure>`` each.
    """
    values = counted.where(~base_failed()).select(
        F.col(lang).alias("_lang"), F.col(source).alias("_source"),
        *[m.alias(name) for name, m in measures().items()])
    sketches = stored(values.groupBy("_lang", "_source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]), "quality-sketches")
    languages = sketches.groupBy(F.col("_lang").alias("_of")).agg(
        *[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES])
    both = sketches.join(languages, F.col("_lang").eqNullSafe(F.col("_of")))

    def limit(m: str, sketch: str) -> Column:
        middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.75))
        return high + F.greatest(fence * (high - middle), F.lit(MEASURES[m]))

    # Blended by ratio: a language of very different sources has wide limits, which would swamp a sum.
    own = F.col("n") / (F.col("n") + even_rows)
    return both.select("_lang", "_source", *[
        (F.pow(limit(m, m), own) * F.pow(limit(m, f"all_{m}"), 1 - own)).alias(f"limit_{m}") for m in MEASURES])


def judge(counted: DataFrame, limits: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """``counted`` with ``base_failed``, ``kept`` and the ``outlier`` measures.

    A document of a pair without limits is judged by the base rules alone.
    """
    limits = stored(limits, "quality-limits")
    joined = counted.join(limits, counted[lang].eqNullSafe(limits["_lang"]) & counted[source].eqNullSafe(limits["_source"]),
                          "left")
    outliers = F.array_compact(F.array(*[
        F.when(m > F.col(f"limit_{name}"), F.lit(name)) for name, m in measures().items()]))
    return (joined.withColumns({"base_failed": base_failed(), "outliers": outliers})
            .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
            .drop(*limits.columns))


def keep_good_documents(docs: DataFrame, text_column: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The documents that pass, with all their columns, whatever these are named.

    A null or empty text has too few words and goes.  Limits come from a first
    pass that stores only counts; the second pass counts again next to the text
    instead of moving texts between tasks.
    """
    keys = [F.col(lang).alias("lang"), F.col(source).alias("source")]
    counts = text_counts(F.col(text_column)).alias("_counts")
    limits = learn_limits(docs.select(*keys, counts))
    return judge(docs.select(F.struct("*").alias("document"), *keys, counts), limits).where("kept").select("document.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and verdict."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    counted = stored(with_counts(docs, keep_text=False), "quality-counts")
    judged = judge(counted, learn_limits(counted))
    return judged.select("doc_id", *[f"_counts.{c}" for c in COUNTS[:5]], "base_failed", "kept", "outliers", "lang", "source")
