"""Filter orders, linked embeddings and aligned tokens against plain Python over all rows and pairs."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from corpus import documents, texts
from pyspark.sql import functions as F

from payrecon.llm import filter_audit, similar_vectors, token_alignment
from payrecon.llm.tables import send_code


def _failed(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
    }


def test_every_filter_order_equals_running_the_filters(spark):
    send_code(spark)
    rng = np.random.default_rng(2)
    bodies = [*(t or "" for t in texts()), *(" ".join(rng.choice(["ab", "Cd", "e$", "fg", "hi"], n)) for n in (30, 250)),
              " ".join(f"w{i}" for i in range(230)), " ".join(f"W{i}" for i in range(230)), "# " + " ".join(f"w{i}" for i in range(230))]
    rows = [(i * 7 % 101, bodies[int(rng.integers(len(bodies)))] or None, [None, "", "a", "b"][i % 4]) for i in range(101)]
    labels = [(i, i % 3 == 0, i % 5 == 0) for i in range(0, 101, 2)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, mask int").repartition(3)
    marks = spark.createDataFrame(labels, "doc_id long, quality boolean, toxic boolean").selectExpr(
        "doc_id", "int(quality) quality", "int(toxic) toxic")
    found = filter_audit.filter_steps(filter_audit.mask_counts(docs, marks)).collect()

    first, good, toxic = {}, {d for d, q, _ in labels if q}, {d for d, _, t in labels if t}
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(text or "", doc_id)
    expected, shapley = {}, Counter()
    for part in ("", "a", "b"):
        mine = {d: _failed(t or "") | {"E": first[t or ""] < d} for d, t, s in rows if (s or "") == part}
        for order in map("".join, itertools.permutations("ABCDE")):
            left = set(mine)
            for step, f in enumerate(order, 1):
                gone = {d for d in left if mine[d][f]}
                left -= gone
                fails = [d for d in mine if mine[d][f]]
                expected[part, order, step] = (len(left), len(gone), len(fails) - len(gone), sum(sum(mine[d].values()) == 1 for d in fails),
                                               len(gone & good), len(gone & toxic))
                shapley[part, f] += len(gone)
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:9] for r in found} == expected
    assert len(found) == 3 * 600 and all(r["shapley"] == shapley[r["part"], r["filter_order"][r["step"] - 1]] for r in found)


def test_audit_of_empty_tables_and_repeated_rows(spark):
    send_code(spark)
    labels = spark.createDataFrame([(1, None, 1), (1, 1, None)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "a b", "s"), (1, "a b", "s"), (None, "a b", "s")], "doc_id long, text string, source string")
    assert filter_audit.filter_steps(filter_audit.mask_counts(docs.limit(0), labels)).count() == 0
    last = [r for r in filter_audit.filter_steps(filter_audit.mask_counts(docs, labels)).collect() if r["filter_order"] == "EABCD"]
    assert [(r["kept"], r["removed"]) for r in sorted(last, key=lambda r: r["step"])][:2] == [(1, 2), (0, 1)]


def _vectors(seed=4):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 24))
    rows = []
    for i in range(420):
        near = centres[i % 12] + rng.normal(size=24) * [0.05, 0.25, 0.29, 0.35, 1.0][i % 5]
        rows.append((i, near.astype(np.float32).tolist(), int(i // 12 % 3)))
    rows += [(500 + i, rows[7][1], rows[7][2]) for i in range(40)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 24, [nan] + [1.0] * 23, [inf] * 24, [None] + [1.0] * 23, rows[0][1][:23]]
    return rows + [(600 + i, v, 0) for i, v in enumerate(odd)] + [(700, rows[0][1], None), (701, (np.array(rows[0][1]) * 3e-20).tolist(), 0)]


@pytest.mark.parametrize("tile_rows", [16, 150, 4096])
def test_vector_links_equal_comparing_all_pairs(spark, tile_rows):
    send_code(spark)
    rows = _vectors()
    fine = {i: (label, np.array(v, np.float64)) for i, v, label in rows
            if v and label is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    links, root = Counter(), {i: i for i, _, _ in rows}
    for i, j in itertools.combinations(fine, 2):
        (a, x), (b, y) = fine[i], fine[j]
        if a == b and len(x) == len(y) and x @ y / math.sqrt(x @ x) / math.sqrt(y @ y) >= 0.93:
            links.update((i, j))
            old, new = sorted((root[i], root[j]), reverse=True)
            root = {k: new if r == old else r for k, r in root.items()}
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, node string").repartition(3)
    found = similar_vectors.link_vectors(table, tile_rows=tile_rows).collect()
    assert sorted(map(tuple, found)) == sorted((i, links[i], root[i]) for i, _, _ in rows)
    assert 40 < len(set(root.values())) < len(rows) - 100
    assert similar_vectors.link_vectors(table.limit(0)).count() == 0


def test_quantised_products_stay_within_their_bound():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 40)) * rng.choice([1, 1e-3, 50], size=(300, 40))
    q = similar_vectors.Quantised(vectors)
    cosine, error = q.products(slice(0, 300), q)
    assert (np.abs(q.unit @ q.unit.T - cosine) <= error).all() and error.mean() < 0.05


def _aligned(a, b):
    """Groups and overlapping pairs of two lists of ``(id, bytes)``, by walking through both texts."""
    spans = [[(i, sum(len(t) for _, t in side[:k]), sum(len(t) for _, t in side[: k + 1])) for k, (i, _) in enumerate(side)] for side in (a, b)]
    links = [(x, y) for x, s, e in spans[0] for y, t, f in spans[1] if s < f and t < e]
    ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
    groups, start = [], 0
    for end in ends:
        groups.append("|".join(",".join(str(i) for i, _, e in side if start < e <= end) for side in spans))
        start = end
    return links, groups


def test_alignment_equals_walking_through_both_token_lists(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    send_code(spark)
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in (token_alignment.BYTE_TOKENIZER, token_alignment.PIECE_TOKENIZER)]
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    byte = token_alignment.byte_characters()
    odd = ["<|endoftext|> and </s> <s>", " two  spaces   here ", "▁ mark", "日本語 text　wide", "a b \t c\n\n d", "x" * 300, "\x00 nul"]
    rows = [(i, t) for i, t in enumerate([*(t if t is None else t[:900] for t in texts()), *odd])]
    links, expected = {}, {}
    for doc_id, text in rows:
        a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i, p in ((i, second.id_to_piece(i)) for i in second.encode(text or ""))]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            a = b = []
        links[doc_id], groups = _aligned(a, b)
        expected[doc_id] = [len(a), len(b), len(groups), len(links[doc_id]), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""]
    count = Counter(pair for found in links.values() for pair in set(found))
    best = {}
    for (a, _), n in count.items():
        best[a] = max(best.get(a, 0), n)
    for doc_id, found in links.items():
        expected[doc_id][4:4] = [sum(count[p] == best[p[0]] for p in found), sum(count[p] for p in found)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, block int").repartition(3)
    got = {r["doc_id"]: list(r)[1:] for r in token_alignment.align_documents(docs, *paths).collect()}
    assert got == expected and sum(e[0] == 0 for e in expected.values()) in range(3, 8)
    assert token_alignment.align_documents(docs.limit(0), *paths).count() == 0
    assert documents(spark).transform(lambda d: token_alignment.align_documents(d, *paths)).where(F.col("n_a") > 0).count() > 10
