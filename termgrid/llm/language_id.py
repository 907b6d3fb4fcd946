"""Language identification with bit-sliced Bloom filters over character n-grams.

One filter serves all languages: a cell holds a bit for each language, and the
conjunction of an n-gram's cells is the set of languages that know it. A text
is given to the language that knows most of its n-grams, after taking off what
the filter's own false positives account for.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrid.llm.batches import arrow_schema, slices
from termgrid.llm.words import mix, random_words

NGRAM = 4
CELLS = 1 << 20
PROBES = 3
# Languages per 64-bit cell; more languages take more cells side by side.
WIDTH = 64
# Characters looked at together: bounds the memory that a long text takes.
CHUNK = 1 << 20
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])


def ngrams(text: str) -> np.ndarray:
    """Hashes of the character n-grams of lower-case words, each word edge being one space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = np.concatenate(([False], _letters()[codes], [False]))
    codes = np.where(letter, np.concatenate(([32], codes, [32])), 32)
    kept = codes[letter | np.concatenate(([True], letter[:-1]))].astype(np.uint64)
    if len(kept) < 2:
        return np.zeros(0, np.uint64)
    kept = np.concatenate((kept, np.full(max(0, NGRAM - len(kept)), 32, np.uint64)))
    n = len(kept) - NGRAM + 1
    weights = random_words(NGRAM) | np.uint64(1)
    return mix(sum(kept[i : i + n] * weights[i] for i in range(NGRAM)))


def probes(hashes: np.ndarray) -> list[np.ndarray]:
    return [((hashes >> np.uint64(21 * i)) & np.uint64(CELLS - 1)).astype(np.int64) for i in range(PROBES)]


@dataclass
class LanguageFilter:
    """Languages in order of name, and the filter cells: one row per 64 languages."""

    languages: list[str]
    cells: np.ndarray

    def __post_init__(self):
        bits = [(self.cells[i // WIDTH] >> np.uint64(i % WIDTH)) & np.uint64(1) for i in range(len(self.languages))]
        self.chance = np.array([b.mean() ** PROBES for b in bits])

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language and the share of n-grams it knows, 0 to 1. Ties go to the first name."""
        total, known = 0, np.zeros(len(self.languages))
        for at in range(0, len(text or ""), CHUNK):
            hashes = ngrams(text[at : at + CHUNK])
            total += len(hashes)
            first, *rest = probes(hashes)
            for row, cells in enumerate(self.cells):
                sets = cells[first]
                for p in rest:
                    sets = sets & cells[p]
                for i in range(row * WIDTH, min(len(known), (row + 1) * WIDTH)):
                    known[i] += np.count_nonzero(sets & np.uint64(1 << i % WIDTH))
        if not total or not len(known):
            return UNKNOWN, 0.0
        share = (known / total - self.chance) / (1 - self.chance)
        best = int(np.argmax(share))
        return self.languages[best], float(min(1.0, max(0.0, share[best])))


def train(labelled: DataFrame, documents_per_language: int = 500, least_documents: int = 2) -> LanguageFilter:
    """Fit the filter to rows with text and lang (rows without either are left out).

    About ``documents_per_language`` different texts of each language are taken, chosen
    by a hash of their text and each text once, so the model and what reaches the
    driver stay the same size for any input. N-grams found in fewer than ``least_documents`` of them are noise.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = {r[0]: r[1] for r in labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text"))).collect()}
    languages = sorted(counts)
    cells = np.zeros((max(1, -(-len(languages) // WIDTH)), CELLS), np.uint64)
    if not languages:
        return LanguageFilter(languages, cells)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, documents_per_language / counts[k]))])
    number = F.create_map(*[F.lit(x) for i, k in enumerate(languages) for x in (k, i)])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(1 << 30)
    sample = labelled.where(draw < share[F.col("lang")]).select("text", number[F.col("lang")].alias("language")).distinct()
    out = arrow_schema("language int, ngram long")

    def grams(batches):
        for part in slices(batches, 64):
            for text, language in zip(*(c.to_pylist() for c in part.columns)):
                found = np.unique(ngrams(text)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), language, np.int32)), pa.array(found)], schema=out
                )

    known = (
        sample.mapInArrow(grams, "language int, ngram long")
        .groupBy("language", "ngram").count().where(F.col("count") >= least_documents)
    )
    places = F.array(*[F.shiftrightunsigned("ngram", 21 * i).bitwiseAND(F.lit(CELLS - 1)) for i in range(PROBES)])
    bit = F.expr(f"shiftleft(1L, language % {WIDTH})")
    filled = (
        known.select((F.col("language") / WIDTH).cast("int").alias("row"), F.explode(places).alias("cell"), bit.alias("bit"))
        .groupBy("row", "cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    )
    row, cell, bits = (filled[c].to_numpy() for c in ("row", "cell", "bits"))
    cells[row, cell] = bits.view(np.uint64)
    return LanguageFilter(languages, cells)


def identify(
    documents: DataFrame, model: LanguageFilter, extra: tuple[Column, ...] = (), keep_text: bool = False
) -> DataFrame:
    """doc_id, any ``extra`` columns, lang_pred and score for every text, which follows with ``keep_text``.

    The language is ``und`` with score 0 for a null text and one without a letter.
    The model that is broadcast has a fixed size per 64 languages.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.languages, model.cells))
    given = documents.select("doc_id", *extra, "text")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema[:-1]),
                        "lang_pred string, score double", *["text string"] * keep_text])
    out = arrow_schema(schema)

    def run(batches):
        fitted = LanguageFilter(*shared.value)
        for part in slices(batches):
            found = [fitted.identify(t) for t in part.columns[-1].to_pylist()]
            names, scores = zip(*found)
            columns = [*part.columns[:-1], pa.array(names), pa.array(scores), *part.columns[-1:] * keep_text]
            yield pa.RecordBatch.from_arrays(columns, schema=out)

    return given.mapInArrow(run, schema)
