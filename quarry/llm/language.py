"""Language identification by cross-parsing.

For each language a suffix automaton holds some labelled text.  A document is
read against it as a sequence of phrases, each the longest piece that occurs in
that text; the better the language fits, the longer the pieces and the fewer
the phrases.  The language with the fewest phrases, normalised by the size of
its text, wins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from quarry.llm.arrowtext import LOWER, text_bytes, text_slices

SAMPLE_TEXTS = 200
SAMPLE_CHARS = 30_000
BLOCK = 512
UNKNOWN = "und"


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of each state; a string can be read from state 0 if it occurs in ``symbols``."""
    step, link, length, last = [{}], [-1], [0], 0
    for c in symbols:
        new, p = len(step), last
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return step


def parse_table(symbols: np.ndarray, width: int) -> np.ndarray:
    """The automaton as an array read by (state, symbol).

    An entry is twice the row of the next state, plus one if a new phrase begins
    there because the old one could not go on.  The last symbol is padding and
    stays in its state.
    """
    step = suffix_automaton(symbols.tolist())
    next_state = np.full((len(step), width), -1, np.int64)
    for state, to in enumerate(step):
        next_state[state, list(to)] = list(to.values())
    restart = np.maximum(next_state[0], 0)
    table = np.where(next_state >= 0, next_state * width * 2, restart * width * 2 + 1)
    table[:, -1] = np.arange(len(step)) * width * 2
    return table.astype(np.int32).ravel()


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z and the accented capitals of Latin-1 in lower case."""
    data = LOWER[data]
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    data[accented[(data[accented] >= 0x80) & (data[accented] <= 0x9E)]] += 32
    return data


@dataclass
class LanguageModel:
    """Some text of each language; the automata are built once in each Python worker."""

    texts: dict[str, bytes]

    @cached_property
    def _classes(self) -> tuple[np.ndarray, int]:
        """The symbol of each byte: 0 for what is no letter, one for each byte seen, one for the rest."""
        seen = np.unique(lower_bytes(np.frombuffer(b"".join(self.texts.values()), np.uint8)))
        seen = seen[(seen >= 128) | ((seen >= 97) & (seen <= 122))]
        symbol = np.zeros(256, np.uint8)
        symbol[128:] = symbol[97:123] = len(seen) + 1
        symbol[seen] = np.arange(1, len(seen) + 1)
        return symbol, len(seen) + 3

    def _symbols(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of the bytes with every run of non-letters cut to one, and which bytes were kept."""
        symbols = self._classes[0][lower_bytes(data)]
        kept = symbols != 0
        kept[1:] |= symbols[:-1] != 0
        return symbols[kept], kept

    @cached_property
    def _tables(self) -> list[tuple[str, np.ndarray, float]]:
        parts = [(lang, self._symbols(np.frombuffer(text, np.uint8))[0]) for lang, text in sorted(self.texts.items())]
        return [(lang, parse_table(part, self._classes[1]), np.log2(len(part) + 2)) for lang, part in parts]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Best language and its lead, (second - best) / second, of each text."""
        data, offsets = text_bytes(texts)
        symbols, kept = self._symbols(data)
        at = np.concatenate(([0], np.cumsum(kept)))[offsets]
        blocks = -(-np.diff(at) // BLOCK)
        first = np.concatenate(([0], np.cumsum(blocks)))
        doc = np.repeat(np.arange(len(texts)), blocks)
        # Texts are read side by side in blocks, so a very long one takes no more steps than others.
        grid = np.full(first[-1] * BLOCK, self._classes[1] - 1, np.uint8)
        grid[np.arange(len(symbols)) + np.repeat(first[:-1] * BLOCK - at[:-1], np.diff(at))] = symbols
        grid = np.ascontiguousarray(grid.reshape(-1, BLOCK).T).astype(np.int32)
        cost = []
        for _, table, size in self._tables:
            state, phrases = np.zeros(first[-1], np.int32), np.ones(first[-1], np.int32)
            for column in grid:
                state += column
                entry = table.take(state)
                phrases += entry & 1
                state = entry >> 1
            cost.append(np.bincount(doc, phrases, len(texts)) * size)
        cost = np.array(cost)
        best = cost.argmin(axis=0)
        second = np.sort(cost, axis=0)[min(1, len(cost) - 1)] if len(cost) > 1 else np.full(len(texts), np.inf)
        lead = np.where(second > 0, 1 - cost.min(axis=0) / np.where(second > 0, second, 1), 0.0)
        langs = [lang for lang, _, _ in self._tables]
        return [langs[i] for i in best], np.clip(lead, 0, 1)

    def __getstate__(self) -> dict:
        return {"texts": self.texts}


def fit_languages(labelled: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Gather whole texts of ``labelled`` (doc_id, text, lang) for each language.

    About ``texts`` documents of each language are picked by a hash of their id,
    and of these as many are learnt, whole, as it takes to reach ``chars``
    characters.  Texts longer than that come last, so they are learnt only where
    a language has too little else.  A language with less text is learnt from all
    it has and leaves the others as they are.  Rows without a language or a
    letter don't count.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    count = labelled.where("lang is not null").groupBy("lang").count().collect()
    if not count:
        return LanguageModel({})
    share = F.create_map(*[F.lit(x) for r in count for x in (r["lang"], min(1.0, texts / r["count"]))])
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    length = F.length("text")
    earlier = Window.partitionBy("lang").orderBy(length > chars, F.xxhash64("doc_id"), "doc_id", "text").rowsBetween(Window.unboundedPreceding, -1)
    found = chosen.select("lang", "doc_id", "text", F.coalesce(F.sum(length).over(earlier), F.lit(0)).alias("before")).where(F.col("before") < chars).collect()
    parts: dict[str, list[str]] = {}
    for row in sorted(found, key=lambda r: (r["lang"], str(r["doc_id"]), r["text"])):
        parts.setdefault(row["lang"], []).append(row["text"])
    return LanguageModel({lang: " ".join(p).encode() for lang, p in parts.items()})


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (with a column text) and the columns ``lang_pred`` and ``lang_score``.

    A null text, or one without a letter, is ``und`` with score 0, and so is
    every text if no language was learnt.  The score is the winner's lead.
    Columns of these names that ``docs`` has already are replaced.
    """
    def identify(batches):
        for batch in text_slices(batches):
            known = batch.column("lang_score").to_numpy(zero_copy_only=False) & bool(model.texts)
            lang, lead = model.predict(batch.column("text")) if model.texts else ([UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows))
            new = [pa.array([a if k else UNKNOWN for a, k in zip(lang, known, strict=True)], pa.string()), pa.array(np.where(known, lead, 0.0))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], names=[*batch.schema.names[:-1], "lang_pred", "lang_score"])

    docs = docs.drop("lang_pred", "lang_score")
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())])
    return docs.withColumn("lang_score", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).mapInArrow(identify, schema)
