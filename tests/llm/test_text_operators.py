"""Text operators against brute-force versions and exact round trips, on small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termgrid.llm import byte_bpe, fingerprints, hilbert_shards, jaccard_join, language_id, packing
from termgrid.llm import personal_data, repeated_passages, token_counts

SCHEMA = "doc_id long, text string, lang string, score string"
ODD = ["", " \t\n", "a", "it's  two\n\n lines ", "x<|endoftext|>y", "日本語 ½ é\x1c", "one " * 3000]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, "clash") for i, t in enumerate(texts)], SCHEMA)


def prose(rng, n):
    return " ".join(rng.choice("alpha beta gamma delta river stone light under over green".split()) + str(rng.randrange(40)) for _ in range(n))


def texts_with_copies():
    rng = random.Random(1)
    base = [prose(rng, n) for n in (3, 49, 50, 120, 400)]
    near = [" ".join(w if i % 97 else "new" for i, w in enumerate(t.split(), 1)) for t in base]
    shared = base[3] + " " + prose(rng, 80)
    return [*base, None, *base[:4], *near, shared, *ODD, None]


def test_passages_match_brute_force(spark):
    texts = texts_with_copies()
    got = {r.doc_id: r for r in repeated_passages.remove_repeated(table(spark, texts), one_space=True).collect()}
    seen: dict[tuple, int] = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - 49):
            if seen.setdefault(tuple(words[at : at + 50]), i) != i:
                gone |= set(range(at, at + 50))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(words), len(gone), kept)


def test_copies_with_other_white_space_are_removed(spark):
    text = prose(random.Random(2), 60)
    texts = [text, text + "\n", text.replace(" ", "\r\n"), "\t" + text.replace(" ", "  "), text.replace(" ", "\x0b\x0c")]
    rows = repeated_passages.remove_repeated(table(spark, texts)).collect()
    assert {r.doc_id: r.n_removed for r in rows} == {0: 0, 1: 60, 2: 60, 3: 60, 4: 60}


def test_near_duplicates_match_brute_force(spark):
    texts = texts_with_copies()
    got = {r.doc_id: r for r in jaccard_join.near_duplicates(table(spark, texts)).collect()}

    def shingled(text):
        w = (text or "").split()
        n = min(5, len(w))
        return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set()

    sets = [shingled(t.replace("\x1c", "_") if t else t) for t in texts]
    for i, a in enumerate(sets):
        near = [j for j, b in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)]
        assert got[i].n_links == len(near), i
        assert all(got[j].class_id == got[i].class_id for j in near)
        assert near or got[i].class_id == i


def test_near_copies_without_spaces_are_found(spark):
    rng = random.Random(6)
    chinese = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(120))
    thai = "".join(chr(rng.randrange(0x0E01, 0x0E2F)) for _ in range(120))
    texts = [chinese, chinese[:60] + "水" + chinese[61:], thai, thai[:60] + "-" + thai[61:], chinese[::-1]]
    got = sorted(jaccard_join.near_duplicates(table(spark, texts)).collect())
    assert [(r.class_id, r.n_links) for r in got] == [(0, 1), (0, 1), (2, 1), (2, 1), (4, 0)]
    marks = [fingerprints.fingerprint(t) for t in texts]
    assert fingerprints.likeness(marks[0], marks[1]) > 0.7 > 0.2 > fingerprints.likeness(marks[0], marks[4])


def test_prefixes_are_shortened_until_the_recall_is_met():
    assert jaccard_join.prefix_lengths(1.0, 0.999) == [jaccard_join.DEPTH] * jaccard_join.TREES
    for similarity, recall in ((0.8, 0.999), (0.8, 0.99), (0.6, 0.9)):
        lengths = jaccard_join.prefix_lengths(similarity, recall)
        longer = [n + (i == lengths.index(min(lengths))) for i, n in enumerate(lengths)]

        def met(prefixes):
            missed = 1.0
            for n in prefixes:
                missed *= 1 - similarity**n
            return 1 - missed

        assert met(lengths) >= recall > met(longer) and max(lengths) - min(lengths) <= 1


def test_most_pairs_at_the_threshold_are_linked(spark):
    """Pairs of made-up texts that share 80 of 100 shingles."""
    rng = random.Random(7)
    texts = []
    for _ in range(400):
        words = [f"w{rng.randrange(10**9)}" for _ in range(94)]
        texts += [" ".join(words), " ".join("x" if i in (30, 60) else w for i, w in enumerate(words))]
    rows = jaccard_join.near_duplicates(table(spark, texts)).collect()
    assert sum(r.n_links for r in rows) >= 0.98 * len(rows)
    assert all(r.class_id in (r.doc_id, r.doc_id - r.doc_id % 2) for r in rows)


def test_long_near_copies_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MOST_SHINGLES", 2000)
    words = prose(random.Random(8), 900).split()
    texts = [" ".join([*words[:i], "new", *words[i + 1 :]]) for i in range(0, 900, 60)]
    rows = jaccard_join.near_duplicates(table(spark, texts)).collect()
    assert {(r.class_id, r.n_links) for r in rows} == {(0, len(texts) - 1)}


def test_repeated_ids_are_one_document(spark):
    text, other = prose(random.Random(3), 60), prose(random.Random(4), 60)
    rows = [(1, text), (1, text), (1, text), (1, None), (2, text), (3, other), (3, other), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(r) for r in jaccard_join.near_duplicates(docs).collect())
    assert got == [(1, 1, 1, 1)] * 4 + [(2, 1, 1, 1)] + [(3, 3, 0, 3)] * 2


def test_tokens_match_the_library_at_every_prefix(spark):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    texts = [*ODD[:-1], None, "don't we're  'l 're\n x"]
    rows = token_counts.prefix_token_counts(table(spark, texts), vocabulary("byte_bpe_50k.json")).select(
        "*", token_counts.longest_prefix(F.col("prefix_tokens"), 3).alias("fits")
    )
    for r in rows.collect():
        text = texts[r.doc_id] or ""
        want = [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(1, len(text) + 1)]
        assert r.prefix_tokens == want
        assert r.fits == max((n for n, c in enumerate(want, 1) if c <= 3), default=0)


def test_bpe_round_trip(spark):
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    texts = texts_with_copies()
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    rows = byte_bpe.decode(byte_bpe.encode(table(spark, texts), ranks), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert bytes(r.decoded).decode() == text
        assert r.ids_text == " ".join(map(str, library.encode(text, add_special_tokens=False).ids))


def test_packing_keeps_every_token_in_place(spark):
    rows = packing.pack_documents(table(spark, texts_with_copies()), vocabulary("byte_bpe_50k.json"), 512).collect()
    total = sum(r.length for r in rows)
    by_sequence: dict = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 512
    assert len(by_sequence) <= -(-total // 512) + 1


@pytest.mark.parametrize("text, found", [
    # Identifiers made up for this test.
    ("mail a.b@c.org, or 10.0.0.1", ["email:5:14:False", "ip:19:27:False"]),
    ("ip 999.1.1.1 and a@b", []),
    ("john at mail dot org", ["email:0:20:True"]),
    ("jоhn@mаil.com", ["email:0:13:True"]),
    ("+1 (555) 010-9999", ["phone:0:17:False"]),
    ("jane at example.com", ["email:0:19:True"]),
    ("My e-mail: jane at example.com, thanks", ["email:11:30:True"]),
    ("Please write to jane.doe at mail.example.com soon", ["email:16:44:True"]),
    ("Visit us at example.com for details.", []),
    ("Contact us at example.com today", []),
    ("He works at amazon.com and lives in Rome.", []),
    ("host 10 dot 0 dot 0 dot 1 is up", ["ip:5:25:True"]),
    ("one dot two dot three dot 4", ["ip:0:27:True"]),
    ("we met at 5.30pm, at 10.0 or at U.S. ports", []),
])
def test_personal_data(text, found):
    assert [":".join(map(str, s)) for s in personal_data.find_spans(text)] == found


def test_redaction():
    for clean in ("Visit us at example.com for details.", "He works at amazon.com and lives in Rome."):
        assert personal_data.redact(clean) == clean
    assert personal_data.redact("to a@b.org now") == "to <EMAIL> now"
    assert personal_data.redact(None) is None


def test_fingerprints(spark):
    texts = texts_with_copies()
    rows = {r.doc_id: r for r in fingerprints.fingerprints(table(spark, texts)).collect()}
    assert len(rows) == len(texts) and rows[4].fingerprint != rows[3].fingerprint
    assert rows[3].fingerprint == rows[9].fingerprint
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        want = text[: len(text) - half] + following[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(want.encode()).hexdigest()


def test_shards_are_even_and_gapless(spark):
    items = spark.createDataFrame([(i, i % 3 or None) for i in range(103)], "doc_id long, kind int")
    rows = hilbert_shards.hilbert_shards(items, {"kind": F.col("kind"), "id": F.col("doc_id")}, 8).collect()
    slots: dict = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [12] + [13] * 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_language_of_held_out_texts(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.col("doc_id") % 4 == 2
    model = language_id.train(documents.where(~held_out))
    rows = language_id.identify(documents.where(held_out), model, (F.col("lang"),)).collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    assert model.identify(None) == model.identify("12 !") == ("und", 0.0)


def test_copies_do_not_starve_a_language(spark):
    rng = random.Random(5)
    texts = [prose(rng, 30) for _ in range(60)]
    model = language_id.train(table(spark, texts + texts[:1] * 20000), documents_per_language=40)
    assert model.identify(texts[1])[1] > 0.5


def test_empty_tables(spark):
    empty = table(spark, ["x"]).limit(0)
    words, ranks = vocabulary("byte_bpe_50k.json"), vocabulary("byte_bpe_50k.tiktoken")
    assert not repeated_passages.remove_repeated(empty).count()
    assert not jaccard_join.near_duplicates(empty).count()
    assert not token_counts.prefix_token_counts(empty, words).count()
    assert not byte_bpe.encode(empty, ranks).count()
    assert not packing.pack_documents(empty, words).count()
    assert not personal_data.personal_spans(empty).count()
    assert not fingerprints.fingerprints(empty).count()
    assert not language_id.identify(empty, language_id.train(empty)).count()
