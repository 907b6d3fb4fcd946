"""Join near-duplicate texts on the Jaccard similarity of their shingles.

Candidates come from a forest of prefix tries over MinHash signatures. Each tree
is the sorted list of all texts' values in its own stretch of the signature, so
texts that share a prefix of any length stand together in it. The prefixes that
texts must share start at full length and are shortened, tree by tree, until two
texts at the threshold meet in some tree with the wanted probability. Signatures
thin the candidates, and every link is then decided on the full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.llm.batches import arrow_schema, slices
from termgrid.llm.groups import PART, in_parts, spanning_links, whole_groups
from termgrid.llm.repeated_ids import one_row_per_id
from termgrid.llm.words import SHINGLE, mix, random_words, shingles
from termgrid.operators.components import connected_components
from termgrid.session import stored

SIMILARITY = 0.8
RECALL = 0.999
TREES = 16
DEPTH = 8
# Shingles hashed at a time: bounds the memory of a long text's signature.
CHUNK = 1 << 14
# Estimates from the signature may fall short of the truth by this much (over four standard errors).
MARGIN = 0.15
# Shingles of a part of a class: bounds the memory of the task that compares two parts.
MOST_SHINGLES = 1 << 20


def prefix_lengths(similarity: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> list[int]:
    """How many values texts must share in each tree, for those of this similarity to meet often enough."""
    lengths = [depth] * trees
    while max(lengths) > 1 and 1 - np.prod([1 - similarity**n for n in lengths]) < recall:
        lengths[lengths.index(max(lengths))] -= 1
    return lengths


def signature(hashes: np.ndarray) -> np.ndarray:
    """16 bits of the smallest value that each of TREES * DEPTH functions gives a set of shingles."""
    n = TREES * DEPTH
    factor, shift = (random_words(n, 7) | np.uint64(1))[:, None], random_words(n, 8)[:, None]
    lowest = np.full(n, ~np.uint64(0))
    for at in range(0, len(hashes), CHUNK):
        values = (hashes[at : at + CHUNK] * factor) ^ shift
        lowest = np.minimum(lowest, (values ^ (values >> np.uint64(32))).min(axis=1))
    return (mix(lowest) >> np.uint64(48)).astype(np.uint16)


def _signatures(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, a 128-bit code of its shingle set, the set's size and signature; texts without words are left out."""
    schema = "doc_id long, one long, two long, shingles long, signature binary"
    out = arrow_schema(schema)

    def run(batches):
        for part in slices(batches):
            rows = []
            for doc, text in zip(*(c.to_pylist() for c in part.columns)):
                found = shingles(text, size)
                if len(found):
                    one = mix(found).sum().view(np.int64)
                    two = mix(found ^ np.uint64(len(found))).sum().view(np.int64)
                    rows.append((doc, int(one), int(two), len(found), signature(found).tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), out)], schema=out)

    return documents.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(run, schema)


def _tries(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Rows (node, doc_id) for the texts that share a prefix of its tree's length with another.

    The order ends with doc_id, so however many texts share a prefix, they are spread
    over as many tasks as their number asks for. Only neighbours in it are compared.
    The first and last text of a task may have their match in the next one and stay.
    """
    schema = "tree int, prefix binary, doc_id long"
    out = arrow_schema(schema)

    def leaves(batches):
        for part in slices(batches, 4096):
            values = b"".join(part.column("signature").to_pylist())
            prefixes = pa.Array.from_buffers(pa.binary(2 * DEPTH), part.num_rows * TREES, [None, pa.py_buffer(values)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(np.arange(TREES, dtype=np.int32), part.num_rows)), prefixes.cast(pa.binary()),
                 pa.array(np.repeat(part.column("doc_id").to_numpy(), TREES))], schema=out
            )

    def matched(batches):
        last, before = None, True
        for part in batches:
            if not part.num_rows:
                continue
            rows = pa.Table.from_batches([last, part] if last else [part]).combine_chunks()
            tree = rows["tree"].to_numpy()
            values = np.frombuffer(b"".join(rows["prefix"].to_pylist()), np.uint16).reshape(-1, DEPTH)
            common = np.logical_and.accumulate(values[1:] == values[:-1], axis=1).sum(axis=1)
            after = (tree[1:] == tree[:-1]) & (common >= np.array(lengths)[tree[1:]])
            known = np.append(before, after)
            yield from rows.slice(0, len(after)).filter(pa.array(known[:-1] | after)).to_batches()
            last, before = rows.slice(len(after)).to_batches()[0], known[-1]
        if last:
            yield last

    order = ["tree", "prefix", "doc_id"]
    leaf = texts.select("doc_id", "signature").mapInArrow(leaves, schema)
    tries = leaf.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(matched, schema)
    length = F.array(*map(F.lit, lengths))[F.col("tree")]
    return tries.select(F.xxhash64("tree", F.substring("prefix", F.lit(1), 2 * length)).alias("node"), "doc_id")


def _candidates(texts: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Links (a, b) that connect all texts which may be similar enough, from the prefix tries."""
    least = similarity - MARGIN
    edge = arrow_schema("a long, b long")

    def links(batches):
        for group in whole_groups(batches, ["node", "low", "high"]):
            docs = group["doc_id"].to_numpy()
            values = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint16).reshape(len(docs), -1)

            def linked(i, others):
                return (values[others] == values[i]).mean(axis=1) >= least

            found = spanning_links(len(docs), linked)
            yield pa.RecordBatch.from_arrays(
                [pa.array([docs[a] for a, _ in found], pa.int64()), pa.array([docs[b] for _, b in found], pa.int64())],
                schema=edge,
            )

    members = stored(_tries(texts, prefix_lengths(similarity, recall)), "tries")
    placed = in_parts(members, "node", "doc_id").join(texts.select("doc_id", "signature"), "doc_id")
    ordered = placed.repartition("node", "low", "high").sortWithinPartitions("node", "low", "high", "doc_id")
    return ordered.mapInArrow(links, "a long, b long").distinct()


def _verified(documents: DataFrame, classes: DataFrame, similarity: float, size: int) -> DataFrame:
    """(doc_id, root, links) for each text and task: exact links among a class's members."""
    out = arrow_schema("doc_id long, root long, links long")

    def sets(batches):
        for part in slices(batches):
            *keys, texts = part.columns
            found = [shingles(t, size).tobytes() for t in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(found, pa.binary())], names=[*part.schema.names[:-1], "shingles"])

    def compare(batches):
        for group in whole_groups(batches, ["component", "low", "high"]):
            docs, copies, part = (group[c].to_numpy() for c in ("doc_id", "copies", "part"))
            crossing = group["low"][0].as_py() != group["high"][0].as_py()
            found = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
            sizes = np.array([len(s) for s in found])
            owner = np.repeat(np.arange(len(docs)), sizes)
            _, number = np.unique(np.concatenate(found), return_inverse=True)
            order = np.argsort(number, kind="stable")
            holders, ends = owner[order], np.cumsum(np.bincount(number))
            starts, at = np.concatenate(([0], ends[:-1])), np.concatenate(([0], np.cumsum(sizes)))
            links, root = np.zeros(len(docs), np.int64), np.arange(len(docs))
            for i in range(len(docs)):
                mine = number[at[i] : at[i + 1]]
                common = np.bincount(np.concatenate([holders[starts[k] : ends[k]] for k in mine]), minlength=len(docs))
                near = common >= similarity * (sizes + sizes[i] - common) - 1e-9
                near[i] = False
                if crossing:
                    near &= part != part[i]
                others = np.flatnonzero(near)
                links[i] = copies[others].sum()
                joined = np.unique(root[np.append(others, i)])
                if len(joined) > 1:
                    root[np.isin(root, joined)] = joined[0]
            yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(docs[root]), pa.array(links)], schema=out)

    load = F.greatest(F.lit(1 / PART), F.col("shingles") / MOST_SHINGLES)
    placed = in_parts(classes, "component", "doc_id", load).join(classes.select("doc_id", "copies"), "doc_id")
    keys = ["component", "low", "high"]
    texts = documents.select("doc_id", "text").join(placed, "doc_id")
    given = texts.select(*keys, "part", "doc_id", "copies", "text")
    schema = "component long, low int, high int, part int, doc_id long, copies long, shingles binary"
    return (
        given.mapInArrow(sets, schema).repartition(*keys).sortWithinPartitions(*keys, "doc_id")
        .mapInArrow(compare, "doc_id long, root long, links long")
    )


def near_duplicates(
    documents: DataFrame, similarity: float = SIMILARITY, size: int = SHINGLE, recall: float = RECALL
) -> DataFrame:
    """One row per document: doc_id, class_id, n_links and copy_of.

    Documents are linked when the Jaccard similarity of their shingle sets is at
    least ``similarity``. ``n_links`` counts the other documents linked directly,
    ``class_id`` is the smallest doc_id that links lead to, and ``copy_of`` the
    smallest doc_id with the same shingles. In scripts written without spaces each
    character counts as a word. A text shorter than a shingle is one shingle. A null text, or one without words, is linked to none. Rows that share
    a doc_id are one document, with the greatest of their texts: each of them gets
    the same result, and they are not counted as links. Rows without a doc_id are
    left out.
    """
    rows = documents.select("doc_id").where("doc_id IS NOT NULL")
    documents = one_row_per_id(documents.select("doc_id", "text"), "doc_id", "text")
    signed = stored(_signatures(documents, size), "signatures")
    same = signed.groupBy("one", "two").agg(F.min("doc_id").alias("copy_of"), F.count(F.lit(1)).alias("copies"))
    same = stored(same, "shingle-sets")
    known = stored(signed.select("doc_id", "one", "two", "shingles").join(same, ["one", "two"]).drop("one", "two"), "copies")
    firsts = known.where("doc_id = copy_of").select("doc_id", "copies", "shingles")
    texts = signed.join(firsts, "doc_id", "left_semi").select("doc_id", "signature")

    classes = connected_components(_candidates(texts, similarity, recall))
    classes = stored(classes.withColumnRenamed("node", "doc_id").join(firsts, "doc_id"), "classes")
    checked = stored(_verified(documents, classes, similarity, size), "links")
    roots = connected_components(checked.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    links = checked.groupBy("doc_id").agg(F.sum("links").alias("links"))
    found = roots.join(links, roots["node"] == links["doc_id"]).select(
        F.col("node").alias("copy_of"), "component", "links"
    )
    return rows.join(known, "doc_id", "left").join(found, "copy_of", "left").select(
        "doc_id",
        F.coalesce("component", "copy_of", "doc_id").alias("class_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("copy_of", "doc_id").alias("copy_of"),
    )
