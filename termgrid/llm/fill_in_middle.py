"""Rearrange texts for fill-in-the-middle training, and put them back.

One match of a repeated group covers the whole text. The group keeps the end of
each of its repetitions, which gives the number of units and every place where
the text may be cut. A text is cut twice, between units, and its middle is moved
to the end behind markers, so that a model learns to write what is missing.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrid.llm.batches import arrow_schema, slices

# A run of ASCII letters or one other character. Repetitions are kept in memory, so a match takes
# this many at most; a longer text goes on where the last match ended.
UNITS = regex.compile(r"([A-Za-z]++|[^A-Za-z]){0,100000}+")
PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")


def unit_ends(text: str) -> list[int]:
    """Where each unit of the text ends, in code points."""
    ends: list[int] = []
    while not ends or ends[-1] < len(text):
        found = UNITS.match(text, ends[-1] if ends else 0).ends(1)
        if not found:
            break
        ends += found
    return ends


def rearrange(
    text: str, key: str, plain_percent: int = 10, suffix_first_percent: int = 20
) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, length of prefix and middle, and the new text.

    ``key`` decides the cuts and the form: ``psm`` puts the prefix first, ``spm``
    the suffix. A text that is empty or holds a marker stays ``plain``, as do
    ``plain_percent`` of the others.
    """
    draw = hashlib.sha256(key.encode()).digest()
    one, two, keep, order = (int.from_bytes(draw[i : i + 4]) for i in (0, 4, 8, 12))
    ends = unit_ends(text)
    n = len(ends)
    if not text or keep % 100 >= 100 - plain_percent or any(m in text for m in MARKERS):
        return n, "plain", None, None, text
    a, b = (ends[k - 1] if k else 0 for k in sorted((one % (n + 1), two % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first_percent:
        return n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(documents: DataFrame, seed: int = 1) -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars and output for every whole text.

    The seed and the doc_id alone decide where a text is cut, so repeated runs agree.
    A null text is empty; rows without a doc_id share one key; other columns are
    ignored. Lengths are in code points, and null for plain texts.
    """
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    out = arrow_schema(schema)

    def run(batches):
        for part in slices(batches):
            docs, texts = (c.to_pylist() for c in part.columns)
            rows = [rearrange(t or "", f"{seed}:{'' if d is None else d}") for d, t in zip(docs, texts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip((docs, *zip(*rows)), out)], schema=out
            )

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def restored(output: Column, form: Column) -> Column:
    """The original text, from the rearranged text and its form."""
    parts = F.split(output, "|".join(MARKERS))
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (
        F.when(form == "psm", F.concat(first, middle, second))
        .when(form == "spm", F.concat(second, middle, first))
        .otherwise(output)
    )
