"""Benchmark overlap, conversation trees and fill-in-the-middle against brute force, on small rows made up here."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from termgrid.llm import benchmark_overlap, conversation_trie, fill_in_middle

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_benchmark_overlap_matches_brute_force(spark):
    rng = random.Random(1)
    pool = ["red", "Blue", "é", "7th", "sky", "日本", "x"]
    prose = lambda n: "".join(rng.choice(pool) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, prose(n)) for i, n in enumerate((12, 25, 10, 4, 1, 40))]
    items += [(6, ""), (7, None), (8, "!?"), (9, items[0][1]), (1, prose(11)), (None, "lonely item")]
    texts = [prose(60), "", None, "lonely  ITEM!", *(prose(9) + t.upper() + prose(30) for _, t in items if t), prose(3000)]
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], "doc_id long, text string, items string, hit long")
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = []
    for item, text in items:
        w = words(text)
        windows += [(item, w[i : i + 10]) for i in range(max(1, len(w) - 9))] if w else []
    one = {r.doc_id: r for r in benchmark_overlap.benchmark_overlap(docs, bench).collect()}
    more = {r.doc_id: r for r in benchmark_overlap.benchmark_overlap(docs, bench, block=200).collect()}
    assert one == more and len(one) == len(texts)
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for item, window in windows:
            for at in range(len(w) - len(window) + 1):
                if w[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(item)
        assert (one[i].n_words, one[i].n_hit) == (len(w), len(hit)), i
        assert one[i]["items"] == sorted(str(f) for f in found if f is not None)
        assert [x for s in one[i].spans for x in words(text[s.start : s.end])] == [w[k] for k in sorted(hit)]
    assert not benchmark_overlap.benchmark_overlap(docs, bench.limit(0)).where("n_hit > 0").count()
    assert not benchmark_overlap.benchmark_overlap(docs.limit(0), bench).count()


def tree(conversations):
    """Every beginning with its figures, counted one by one."""
    members: dict = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        ends = sorted(c for c in own if len(conversations[c]) == len(node))
        rows.add((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
            sum(len(n) == len(node) + 1 for n in below), len(leaves),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return rows


def test_conversation_trie_matches_brute_force(spark):
    rng = random.Random(2)  # Turns made up for this test.
    conversations = {c: [(rng.choice("ua"), rng.choice(["hi", "où ?", ""])) for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))] for c in range(150)}
    conversations |= {c: conversations[3] for c in range(200, 260)}
    conversations |= {c: [("u", "again")] * n for c, n in zip(range(300, 306), (15, 16, 17, 33, 33, 40))}
    rows = [(c, t, r or None, x or None, "clash") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rows += [(None, 0, "u", "no conversation", "clash")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    want = tree(conversations)
    for shard in (10**6, 20):
        got = conversation_trie.conversation_trie(turns, ids, shard).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want
    with_turns = conversation_trie.conversation_trie(turns).where("depth = 0").first()
    assert with_turns.n_convs == sum(bool(t) for t in conversations.values())
    assert not conversation_trie.conversation_trie(turns.limit(0)).count()


def test_fill_in_middle_matches_single_steps(spark):
    texts = ["", None, "hello, world é x\n", "a<P>b", "ab 12 " * 50, "日本語\x00 text", "x" * 70_000 + "\n." * 150_000]
    texts += [f"some short text {i}" for i in range(80)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", "clash")], "doc_id long, text string, n string")
    made = fill_in_middle.fill_in_middle(docs)
    rows = made.withColumn("restored", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts) + 1 and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        assert r.restored == text
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        assert r.n == len(units)
        draw = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(draw[i : i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
        if not text or "<P>" in text or h[2] % 100 >= 90:
            assert (r.form, r.output, r.prefix_chars, r.middle_chars) == ("plain", text, None, None)
            continue
        assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(middle))
        want = f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}"
        assert r.output == want
    assert not fill_in_middle.fill_in_middle(docs.limit(0)).count()
