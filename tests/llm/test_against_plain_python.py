"""URL rules, personal data and benchmark passages on random texts, against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from payrecon.llm import decontamination, personal_data, url_filter
from payrecon.llm.tables import send_code


def test_url_rules_equal_trying_every_rule(spark):
    rng = random.Random(11)
    rules = [("block", "b.c/"), ("allow", "a.b.c/x/"), ("block", "a.b.c/x/y/"), ("allow", "c/y/"), ("block", "a/"), ("allow", "d.a/")]
    hosts = ["d", "x.d", "a.c"]
    label, folder = (lambda: rng.choice("abcdX")), (lambda: rng.choice(["x", "y", "z", "x y", ""]))
    urls = [rng.choice(["http://", "HTTPS://", "://", "", "//"]) + ".".join(label() for _ in range(rng.randint(0, 4)))
            + "".join("/" + folder() for _ in range(rng.randint(0, 4))) + rng.choice(["", "/", "?/x/", "#/y", "://a/"]) for _ in range(1500)]

    def judge(url):
        rest = url.split("://", 1)[1] if "://" in url else ""
        host = re.split("[/?#]", rest, maxsplit=1)[0]
        path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
        host = host.lower()
        under = lambda domain: host == domain or host.endswith("." + domain)
        fits = [(len(rule), rule, action) for action, rule in rules
                if under(rule.split("/")[0]) and path.startswith(rule[rule.index("/"):])]
        if fits:
            _, rule, verdict = max(fits)
            return host, path, rule, verdict
        return host, path, None, "block" if any(under(h) for h in hosts) else "allow"

    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    table = spark.createDataFrame([(h,) for h in [*hosts, *hosts, None, "b/"]], "host string")
    found = url_filter.judge_urls(pages, rules, table).select("url", "host", "path", "rule", "verdict").collect()
    assert len(found) == len(urls)
    assert {r["url"]: tuple(r)[1:] for r in found} == {u: judge(u) for u in urls}


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data_equals_plain_patterns_and_checks(spark):
    # Random pieces of made-up addresses and numbers.
    rng = random.Random(12)
    pieces = ["a", "b.c", "@", "@x.yz", ".", "-", "+", "%", " ", "  ", "é", "🙂", "(", ")", "\n", "1", "25", "256", "0.0", "1.2.3.4", "4111 1111",
              "1111-1111", "4111111111111111", "+1 (389) ", "555-50", "0007"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 14))) for _ in range(3000)]
    digits = lambda value: re.sub("[^0-9]", "", value)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(part) <= 255 for part in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(digits(v)) <= 19 and _luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    }
    expected = {t: sorted((m.start(), i, m.end(), kind) for i, (kind, (pattern, sound)) in enumerate(kinds.items())
                          for m in re.finditer(pattern, t) if sound(m.group())) for t in texts}
    assert all(sum(s[3] == kind for spans in expected.values() for s in spans) > 20 for kind in kinds)
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", personal_data.personal_data(F.col("text")).alias("found"))
    found = {r["text"]: [tuple(s)[:4] for s in r["found"] if s["kind"] in kinds] for r in rows.collect()}
    assert found == expected


def test_benchmark_hits_equal_trying_every_window(spark):
    send_code(spark)
    rng = random.Random(13)
    body = lambda n: "".join(rng.choice(["a", "B", "b", "é", "1"]) + rng.choice([" ", ", ", "\n", "_"]) for _ in range(n))
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    items = [(f"i{i}", body(rng.choice([0, 2, 3, 4, 5, 9]))) for i in range(12)] + [("none", None)]
    docs = [(i, body(rng.randint(0, 60))) for i in range(200)] + [(200, None), (201, "")]

    def scan(text):
        text, hit, owners = words(text), set(), set()
        for name, item in items:
            item = words(item)
            size = min(4, len(item))
            known = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
            for i in range(len(text) - size + 1):
                if tuple(text[i : i + size]) in known:
                    hit.update(range(i, i + size))
                    owners.add(name)
        return len(text), len(hit), tuple(sorted(owners))

    known = decontamination.benchmark_windows(spark.createDataFrame(items, "item_id string, text string"), window=4)
    found = decontamination.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.sparkContext.broadcast(known))
    expected = {i: scan(text) for i, text in docs}
    assert len(Counter(bool(hits) for _, hits, _ in expected.values())) == 2
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], tuple(r["items"])) for r in found.collect()} == expected
