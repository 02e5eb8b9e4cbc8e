"""Secrets in texts: by their form, and by how random their characters look.

Two Markov models of character pairs, one of random strings and one of ordinary
identifiers, are learnt from labelled samples.  A long string is reported when
the first explains it better by a wide margin.  Everything here is built-in
Spark functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
STRING = "[A-Za-z0-9+/_=-]"
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<start:int,kind:int,end:int>>"
SAMPLE_DOCUMENTS = 2_000
#: Log of how much likelier a string must be as a random one.
MARGIN = 12.0
#: Weight, in pairs, of how common a character is on the whole.
PRIOR_PAIRS = 20
SUMS_BLOCK = 512


def running(values: Column, start: Column) -> Column:
    """``start`` and the sums of it and the first values, one more than there are values."""
    return F.aggregate(values, F.array(start), lambda sums, v: F.concat(sums, F.array(F.element_at(sums, -1) + v)))


def sums_before(values: Column) -> Column:
    """For each integer of an array, the sum of those before it; in blocks, so that long arrays aren't copied each time."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / SUMS_BLOCK).cast("int")),
                         lambda i: F.slice(values, i * SUMS_BLOCK + 1, F.lit(SUMS_BLOCK)))
    totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda s, v: s + v))
    starts = F.slice(running(totals, F.lit(0)), F.lit(1), F.size(totals))
    return F.flatten(F.zip_with(blocks, starts, lambda b, s: F.slice(running(b, s), F.lit(1), F.size(b))))


def with_spans(texts: DataFrame, pattern: str, kind: str) -> DataFrame:
    """Add a column named ``kind``: place and text of all matches of ``pattern`` in ``text``, leftmost first, without overlap.

    Places count code points; the end is exclusive.
    """
    every = texts.withColumn("_found", F.regexp_extract_all("text", F.lit(pattern), 0))
    # The text between matches comes from a second pass, which only texts with matches need.
    gaps = F.transform(F.slice(F.split("text", pattern, -1), F.lit(1), F.size("_found")), F.length)
    every = every.withColumn("_gaps", F.when(F.size("_found") > 0, gaps))
    steps = F.zip_with("_gaps", "_found", lambda gap, match: gap + F.length(match))
    every = every.withColumn("_steps", steps)
    every = every.withColumn("_before", F.when(F.size("_found") > 0, sums_before(F.col("_steps"))))
    start = F.zip_with("_before", "_gaps", lambda a, b: a + b)
    spans = F.zip_with(start, "_found", lambda a, match: F.struct(
        a.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (a + F.length(match)).alias("end"), match.alias("match")))
    return every.withColumn(kind, F.coalesce(spans, F.array().cast("array<struct<start:int,kind:int,end:int,match:string>>"))) \
        .drop("_found", "_gaps", "_steps", "_before")


@dataclass(frozen=True)
class StringModels:
    """For each pair of characters of ``ALPHABET``, the log of how much likelier random strings have it."""

    weights: tuple[float, ...]

    def ratio(self, string: Column) -> Column:
        """Log-likelihood ratio of a string of these characters."""
        weights = F.split(F.lit(",".join(f"{w:.3f}" for w in self.weights)), ",").cast("array<double>")
        start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum"))

        def step(state: Column, letter: Column) -> Column:
            at = F.instr(F.lit(ALPHABET), letter)
            pair = F.get(weights, (state["last"] - 1) * len(ALPHABET) + at - 1)
            return F.struct(at.alias("last"), (state["sum"] + F.when(state["last"] > 0, pair).otherwise(0.0)).alias("sum"))

        return F.aggregate(F.split(string, ""), start, step, lambda state: state["sum"])


def fit_string_models(samples: DataFrame) -> StringModels:
    """Learn both models from ``samples`` (string, random, n), n being how often a string occurs.

    Random strings may use any alphabet, so half of their model is what the
    samples show and half takes all characters for equally likely.  Without
    samples a model is that of equally likely characters.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("string") - 1), lambda i: F.substr("string", i, F.lit(2)))
    found = samples.where(F.length("string").between(2, 200)).select("random", "n", F.explode(pairs).alias("pair")) \
        .where(F.col("pair").rlike(f"^{STRING}{{2}}$")).groupBy("random", "pair").agg(F.sum("n").alias("n")).collect()
    seen = {(r.random, r.pair): r.n for r in found}
    size = len(ALPHABET)

    def model(random: bool) -> dict[str, float]:
        """How likely each pair's second character follows the first; rare pairs lean on how common the second is."""
        after = {a: sum(seen.get((random, a + b), 0) for b in ALPHABET) for a in ALPHABET}
        share = {b: (sum(seen.get((random, a + b), 0) for a in ALPHABET) + 1) / (sum(after.values()) + size) for b in ALPHABET}
        return {a + b: (seen.get((random, a + b), 0) + PRIOR_PAIRS * share[b]) / (after[a] + PRIOR_PAIRS) for a in ALPHABET for b in ALPHABET}

    random, ordinary = model(True), model(False)
    weights = [math.log((random[pair] + 1 / size) / 2 / ordinary[pair]) for pair in ordinary]
    return StringModels(tuple(weights))


def labelled_strings(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """(string, random, n) from about ``documents`` texts, picked by a hash.

    What stands in the place of a password, access key or hexadecimal key is
    labelled random, all other strings are ordinary.
    """
    share = min(1.0, documents / max(1, docs.count()))
    some = docs.where(F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) < share * 2**53) \
        .select(F.coalesce("text", F.lit("")).alias("text"))
    forms = f"{ASSIGNED}|{ACCESS_KEY}|{HEX}"
    keys = F.transform(F.regexp_extract_all("text", F.lit(forms), 0), lambda m: F.regexp_extract(m, f"{STRING}+$", 0))
    plain = F.regexp_extract_all(F.regexp_replace("text", forms, " "), F.lit(f"{STRING}{{4,}}"), 0)
    return some.select(F.explode(keys).alias("string"), F.lit(True).alias("random")) \
        .unionByName(some.select(F.explode(plain).alias("string"), F.lit(False).alias("random"))) \
        .groupBy("string", "random").agg(F.count("*").alias("n"))


def find_secrets(docs: DataFrame, models: StringModels, margin: float = MARGIN) -> DataFrame:
    """(doc_id, spans) of every row of ``docs`` (doc_id, text): start, kind and end of each secret, in order.

    ``kind`` is a place in ``KINDS``: a value of 12 or more characters assigned to
    a password, token or the like; an access key; a hexadecimal string of 16 or
    more; a string of 20 or more that ``models`` take for random.  A secret may be
    found in several ways.  Null and empty texts have no spans.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for kind, pattern in (("assign", ASSIGNED), ("access", ACCESS_KEY), ("hex", HEX), ("random", f"{STRING}{{20,}}")):
        texts = with_spans(texts, pattern, kind)
    kept = [F.filter("assign", lambda s: F.length(F.regexp_extract(s["match"], ASSIGNED, 2)) >= 12),
            F.col("access"), F.col("hex"), F.filter("random", lambda s: models.ratio(s["match"]) > margin)]
    place = [F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))) for spans in kept]
    return texts.select("doc_id", F.array_sort(F.concat(*place)).cast(SPANS).alias("spans"))


def number_of_kind(spans: str, kind: int) -> Column:
    """How many spans are of the kind at this place in ``KINDS``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def spelled_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
