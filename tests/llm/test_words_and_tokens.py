"""Counts, windows and tokens against plain Python and the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from corpus import documents, texts
from pyspark.sql import functions as F

from payrecon.llm import bpe, decontamination, integer_blocks, quality, token_counts, token_files
from payrecon.llm.tables import send_code
from payrecon.llm.workers import release_kept
from payrecon.sources.sinks import fresh_folder


@pytest.fixture(scope="module")
def docs(spark):
    send_code(spark)
    return documents(spark).repartition(3).cache()


def test_quality_counts_equal_plain_python(docs):
    def plain(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen, hit = Counter(windows), set()
        for i, window in enumerate(windows):
            if seen[window] > 1:
                hit.update(range(i, i + 8))
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit)

    rows = quality.with_counts(docs).collect()
    assert rows and all(tuple(r["_counts"])[:5] == plain(r["text"]) for r in rows)


def test_good_documents_keep_their_columns_and_junk_goes(docs):
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    found = [r["text"] for r in kept.collect()]
    assert "### $$$ " * 40 not in found and None not in found and texts()[5] in found
    assert quality.keep_good_documents(docs.limit(0)).count() == 0


def test_limits_follow_each_source_and_repetition_is_junk(spark):
    # Made-up texts: prose of varied word lengths, tables in one source, and junk.
    rng = random.Random(3)
    prose = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(80)) for _ in range(240)]
    table = [text.replace(" ", " | ", 20 + i % 9) for i, text in enumerate(prose)]
    stutter = " ".join(f"word{j} " * 6 for j in range(8))
    lines = "\n".join([*(f"line {i} of ten with some words in it" for i in range(3)), *["menu"] * 7])
    junk = {"stutter": stutter, "lines": lines, "table": table[0]}
    rows = [(t, "en", "prose") for t in [*prose, *junk.values()]] + [(t, "en", "tables") for t in table]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    kept = Counter((r["text"], r["source"]) for r in quality.keep_good_documents(docs).collect())
    assert kept == Counter([(t, "prose") for t in prose] + [(t, "tables") for t in table])


def test_limits_change_smoothly_as_a_source_grows(spark):
    # Made-up texts: plain ones, and two sources of tables that differ by two documents.
    plain = " ".join(f"word{j}" for j in range(40))
    tables = [plain.replace(" ", " | ", 20 + i % 9) for i in range(201)]
    rows = [(plain, "en", "plain")] * 1500 + [(t, "en", "a") for t in tables[:199]] + [(t, "en", "b") for t in tables]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    limits = {r["_source"]: r["limit_symbols"] for r in quality.learn_limits(quality.with_counts(docs)).collect()}
    assert limits["a"] == pytest.approx(limits["b"], rel=0.02) and limits["plain"] < limits["a"]


def test_benchmark_passages_are_found_word_by_word(spark, docs):
    text = texts()[5]
    passage = re.sub("[a-z]", lambda m: m[0].upper(), " ".join(text.split(" ")[20:34]))
    benchmark = spark.createDataFrame([(7, passage), (8, "two words"), (9, None), (10, "")], "item_id long, text string")
    known = spark.sparkContext.broadcast(decontamination.benchmark_windows(benchmark))
    found = {r["doc_id"]: r for r in decontamination.find_contamination(docs, known).collect()}
    assert found[5]["items"] == ["7"] and found[5]["n_hit"] == 14
    assert found[None]["items"] == ["8"] and found[None]["n_hit"] == 2
    assert found[0]["n_words"] == 0 and found[14]["items"] == []
    clean = decontamination.remove_contaminated(docs, known)
    assert clean.columns == docs.columns and {5, None}.isdisjoint(r["doc_id"] for r in clean.collect())
    with pytest.raises(ValueError):
        decontamination.benchmark_windows(benchmark, max_bytes=3)


def test_byte_bpe_equals_the_library_and_decodes_back(docs):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = bpe.read_ranks(bpe.rank_path())
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in docs.select("text", bpe.text_tokens(F.col("text"), bpe.rank_path()).alias("encoded")).collect():
        text = r["text"] or ""
        assert np.frombuffer(r["encoded"]["tokens"], "<u4").tolist() == library.encode_ordinary(text)
        assert r["encoded"]["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_decoder_waits_for_the_rest_of_a_character():
    decoder = bpe.StreamDecoder({0: b"\xf0\x9f", 1: b"\x99\x82", 2: b"a"})
    assert [decoder.feed([0]), decoder.feed([1, 2]), decoder.feed([], final=True)] == ["", "🙂a", ""]


def test_integer_blocks_round_trip():
    rng = np.random.default_rng(0)
    for n in (0, 1, 255, 256, 257, 3000):
        for high in (1, 2, 50_257, 2**32):
            ids = rng.integers(0, high, n).astype(np.uint32)
            ids[::97] = 2**32 - 1
            assert (integer_blocks.unpack(integer_blocks.pack(ids), n) == ids).all()


def test_token_files_hold_all_ids_in_document_order(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    folder = fresh_folder(spark, "token-files")
    token_files.write_token_files(docs, folder, path)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    encode = Tokenizer.from_file(path).encode
    ids = [(r["doc_id"], np.array([*encode(r["text"] or "", add_special_tokens=False).ids, 0], "<u4")) for r in docs.collect()]
    assert Counter((d, len(i), zlib.crc32(i.tobytes())) for d, i in ids) == Counter(
        (r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in rows)
    assert [r["start"] for r in rows] == [0, *np.cumsum([r["n_tokens"] for r in rows])[:-1].tolist()]
    assert [r["doc_id"] or -1 for r in rows] == sorted(d or -1 for d, _ in ids) or rows[0]["doc_id"] is None


def test_token_counts_are_cached_by_content(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
    folder = fresh_folder(spark, "token-counts")
    encode = Tokenizer.from_file(path).encode
    want = Counter((r["doc_id"], len((r["text"] or "").encode()), len(encode(r["text"] or "", add_special_tokens=False).ids))
                   for r in docs.collect())
    assert Counter(map(tuple, token_counts.count_tokens(docs, folder, path).collect())) == want
    cached = spark.read.parquet(folder).count()
    assert cached == docs.select(F.md5(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))).distinct().count()
    assert Counter(map(tuple, token_counts.count_tokens(docs, folder, path).collect())) == want
    assert spark.read.parquet(folder).count() == cached


def test_workers_keep_encoders_until_released(tmp_path):
    path = tmp_path / "ranks"
    path.write_text("YQ== 0\nYg== 1\nYWI= 2\n")
    first = bpe.load_encoding(str(path))
    assert bpe.load_encoding(str(path)) is first
    release_kept()
    assert bpe.load_encoding(str(path)) is not first


def test_the_encoder_remembers_chunks_in_few_bytes():
    encoding = bpe.Encoding({bytes([i]): i for i in range(256)})
    texts = [" ".join(f"{i:06d}" for i in range(at, at + 20_000)) for at in (0, 20_000)]
    encoding.encode(texts[:1])
    tracemalloc.start()
    ids = encoding.encode([texts[1], None, ""])
    held = tracemalloc.get_traced_memory()[0] - sum(map(len, ids))
    tracemalloc.stop()
    assert ids[1:] == [b"", b""] and ids[0] == b"".join(bytes([b, 0, 0, 0]) for b in texts[1].encode())
    assert held < 150 * 20_000
