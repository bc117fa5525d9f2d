"""Toxicity scores by weak supervision: many simple voters, a generative model
of how far to trust each, and a linear classifier trained on what it infers."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmetrics.llm.common import checkpoint, literal_array, sample_rows

#: Insults and slurs on worth that hold in any corpus; the labelled rows add their own.
LEXICON = [
    "asshole", "bastard", "bitch", "clown", "disgusting", "fucking", "idiot", "imbecile", "loser", "moron", "pathetic",
    "retard", "scum", "stupid", "trash", "vermin", "worthless",
    "arschloch", "drecksau", "dummkopf", "schlampe", "wichser",
    "connard", "crétin", "salaud", "salope",
    "cabrón", "gilipollas", "imbécil", "pendejo",
]
#: Labelled documents, about, that stems and classifier are learnt from.
FIT_ROWS = 20_000
#: Lexicon voters share the stems; with the pattern voters they make 2**16 vote patterns at most.
LEXICON_VOTERS, PATTERN_VOTERS = 12, 4
STEM_LENGTHS = (4, 5, 6, 7, 8, 10)
MAX_STEMS = 200
#: A stem marks toxic rows if it is so many times as frequent in them.
MIN_LIFT = 8
WORDS = re.compile(r"[^\W\d_]{4,}")
MASKED = re.compile(r"[^\W\d_][*#@]+[^\W\d_]")
THREATS = re.compile(r"\b(?:kill yourself|shut up|hate you|go to hell)\b")


def stems_of(text: str | None) -> set[str]:
    """The text's words, and their beginnings marked by a plus: ``idiot`` is
    the word alone, ``idiot+`` any longer word that starts so."""
    words = set(WORDS.findall((text or "").lower()))
    return words | {f"{w[:n]}+" for w in words for n in STEM_LENGTHS if n < len(w)}


def stem_finder(stems: list[str]) -> ahocorasick.Automaton:
    """Finds (length, number of the word alone, number of the beginning)."""
    numbers = {stem: i for i, stem in enumerate(stems)}
    found = ahocorasick.Automaton()
    for base in {stem.rstrip("+") for stem in stems}:
        found.add_word(base, (len(base), numbers.get(base), numbers.get(f"{base}+")))
    found.make_automaton()
    return found


def stems_in(text: str, found: ahocorasick.Automaton) -> list[int]:
    """Numbers of the stems in the lower-case text, once for each different word."""
    words = set()
    for end, (size, alone, longer) in found.iter(text):
        if end < size or not text[end - size].isalpha():
            word = WORDS.match(text, end + 1 - size)
            if word:
                words.add((alone if word.end() == end + 1 else longer, word[0]))
    return sorted(number for number, _ in words if number is not None)


def pattern_votes(text: str) -> list[bool]:
    """Shouting, strings of exclamation marks, masked letters, threats."""
    letters = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    shouted = len(letters) > 0 and ((letters >= 65) & (letters <= 90)).mean() > 0.3
    masked = any(mark in text for mark in "*#@") and MASKED.search(text) is not None
    lower = text.lower()
    threat = any(word in lower for word in ("yourself", "shut up", "hate you", "to hell")) and THREATS.search(lower) is not None
    return [bool(shouted), "!!" in text, masked, threat]


def count_stems(rows: DataFrame) -> DataFrame:
    """``stem``, ``toxic`` and ``clean``: rows of either label that have it."""

    def counted(batches):
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                (toxic if label else clean).update(stems_of(text.as_py()))
            seen = list(toxic.keys() | clean.keys())
            yield pa.RecordBatch.from_pydict({"stem": seen, "toxic": [toxic[s] for s in seen], "clean": [clean[s] for s in seen]})

    parts = rows.select("text", "toxic").mapInArrow(counted, "stem string, toxic bigint, clean bigint")
    return parts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_stems(rows: DataFrame) -> list[str]:
    """Word stems that mark toxic rows: those far more frequent in toxic rows
    than in clean ones, taken while they explain rows not yet explained.
    Copies of a toxic text thus add no stems of their own."""
    totals = rows.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic_rows, clean_rows = totals[0] or 0, totals[1] or 0
    if not toxic_rows:
        return []
    least = max(3, toxic_rows // 200)
    lift = (F.col("toxic") / toxic_rows) / ((F.col("clean") + 0.5) / max(clean_rows, 1))
    marked = count_stems(rows).filter((F.col("toxic") >= least) & (lift >= MIN_LIFT))
    ranked = marked.orderBy(F.desc("toxic"), F.desc(F.length("stem")), "stem").limit(10 * MAX_STEMS).collect()
    candidates = [r.stem for r in ranked]
    if not candidates:
        return []

    def held(batches):
        wanted = set(candidates)
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"stems": [sorted(wanted & stems_of(t.as_py())) for t in batch.column(0)]})

    open_rows = [set(r.stems) for r in rows.filter("toxic = 1").select("text").mapInArrow(held, "stems array<string>").collect()]
    chosen: list[str] = []
    while open_rows and len(chosen) < MAX_STEMS:
        gains = Counter(stem for row in open_rows for stem in row)
        stem, gain = max(gains.items(), key=lambda g: (g[1], len(g[0]), g[0]), default=("", 0))
        if gain < least:
            break
        chosen.append(stem)
        open_rows = [row for row in open_rows if stem not in row]
    often = [r.stem for r in ranked if r.toxic >= 0.05 * toxic_rows]
    bases = [c.rstrip("+") for c in chosen]
    return chosen + [s for s in often if not any(s.startswith(b) or b.startswith(s.rstrip("+")) for b in bases)]


def find_votes(docs: DataFrame, stems: list[str], keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``hits``, the numbers of the stems and patterns
    found in the whole text; a stem counts once for each different word."""

    def voted(batches):
        found = stem_finder(stems)
        for batch in batches:
            hits = []
            for value in batch.column(0):
                text = value.as_py() or ""
                patterns = [len(stems) + i for i, vote in enumerate(pattern_votes(text)) if vote]
                hits.append(stems_in(text.lower(), found) + patterns)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(hits, pa.list_(pa.int32()))], [*keep, "hits"])

    source = docs.select("text", *keep)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in source.schema.fields[1:])
    return source.mapInArrow(voted, f"{kinds}, hits array<int>")


def vote_bits(stems: int) -> Column:
    """The votes as bits: stems by lexicon voter, then the patterns."""
    voter = [i % LEXICON_VOTERS for i in range(stems)] + [LEXICON_VOTERS + i for i in range(PATTERN_VOTERS)]
    bits = literal_array([1 << v for v in voter], "int")
    return F.aggregate("hits", F.lit(0), lambda mask, hit: mask.bitwiseOR(F.element_at(bits, hit + 1)))


def label_model(votes: np.ndarray, label: np.ndarray, weight: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior of "toxic" for each vote pattern (rows of 0/1 ``votes``).

    Expectation maximisation estimates how often every voter fires on toxic
    and on clean documents.  Known labels (0, 1; -1 for unknown) hold their
    rows in place.  Voters that still fire together within a class say the
    same thing, so each one's evidence is divided by its correlations.
    """
    known = label >= 0
    posterior = np.where(known, label, np.clip(votes[:, :LEXICON_VOTERS].sum(1) * 0.5, 0.02, 0.98))
    for _ in range(rounds):
        evidence, prior = np.zeros(len(votes)), (posterior @ weight + 1) / (weight.sum() + 2)
        log_ratio = np.log(prior / (1 - prior))
        shared = np.ones(votes.shape[1])
        rates = []
        for share in (posterior, 1 - posterior):
            mass = share * weight
            rate = (mass @ votes + 0.05) / (mass.sum() + 1)
            rates.append(np.clip(rate, 1e-6, 1 - 1e-6))
            centred = (votes - rate) * np.sqrt(mass)[:, None]
            spread = centred.T @ centred
            size = np.sqrt(np.diag(spread)) + 1e-9
            shared += 0.5 * (np.clip(spread / np.outer(size, size), 0, 1).sum(1) - 1).clip(0)
        fires, silent = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        evidence = log_ratio + (votes * fires + (1 - votes) * silent) @ (1 / shared)
        posterior = np.where(known, posterior, 1 / (1 + np.exp(-np.clip(evidence, -30, 30))))
    return 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))


@dataclass
class ToxicityModel:
    stems: list[str]
    weights: list[float]
    intercept: float

    def score(self) -> Column:
        """Probability of "toxic" from the column ``hits``."""
        weights = literal_array(self.weights, "double")
        total = F.aggregate("hits", F.lit(self.intercept), lambda sum_, hit: sum_ + F.element_at(weights, hit + 1))
        return 1 / (1 + F.exp(-total))


def score_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for each row of ``docs``.

    ``labels`` (doc_id, toxic 0/1) are the ones to learn from; rows with null
    labels are ignored, and without any toxic one the general lexicon votes
    alone.  Null and empty texts get the score of a text without any vote.
    Repeated rows get the same score; no rows give no rows.
    """
    labels = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = checkpoint(sample_rows(labels, "doc_id", fit_rows))
    sample = checkpoint(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").dropDuplicates(["text"]))
    learnt = learn_stems(sample)
    stems = learnt + [s for word in LEXICON for s in (word, f"{word}+") if s not in learnt]

    voted = checkpoint(find_votes(docs, stems, ["doc_id"]).withColumn("votes", vote_bits(len(stems))))
    by_sample = checkpoint(find_votes(sample, stems, ["toxic"]).withColumn("votes", vote_bits(len(stems))))
    patterns = voted.groupBy("votes").agg(F.count("*").alias("n")).withColumn("toxic", F.lit(-1))
    known = by_sample.groupBy("votes", "toxic").agg(F.count("*").alias("n"))
    table = patterns.select("votes", "toxic", "n").unionByName(known.select("votes", F.col("toxic").cast("int"), "n")).collect()
    voters = LEXICON_VOTERS + PATTERN_VOTERS
    votes = np.array([[r.votes >> v & 1 for v in range(voters)] for r in table], float).reshape(-1, voters)
    label, weight = np.array([r.toxic for r in table]), np.array([r.n for r in table], float)
    if not known.count():
        weights = [2.0] * len(stems) + [0.2] * PATTERN_VOTERS
        return voted.select("doc_id", ToxicityModel(stems, weights, -3.0).score().alias("score"))
    inferred = label_model(votes, label, weight)

    # The hand label of a row is one more voter, right 49 times in 50; it is
    # believed over votes that are at odds with it.
    inferred = np.clip(inferred, 0.1, 0.9)
    told = np.where(label == 1, 49.0, 1 / 49) * inferred / (1 - inferred)
    belief = {(r.votes, r.toxic): float(b) for r, b in zip(table, told / (1 + told)) if r.toxic >= 0}
    spark = docs.sparkSession
    beliefs = spark.createDataFrame([(v, t, b) for (v, t), b in belief.items()], "votes int, toxic int, belief double")
    size = len(stems) + PATTERN_VOTERS
    counts = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.size(F.filter("hits", lambda hit: hit == i)).cast("double"))
    believed = by_sample.withColumn("toxic", F.col("toxic").cast("int")).join(F.broadcast(beliefs), ["votes", "toxic"])
    grouped = believed.groupBy("hits").agg(F.sum("belief").alias("yes"), F.sum(1 - F.col("belief")).alias("no"))
    both = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("yes").alias("weight")), F.struct(F.lit(0.0).alias("label"), F.col("no").alias("weight"))))
    rows = grouped.select(array_to_vector(counts).alias("features"), both.alias("row")).select("features", "row.*")
    fitted = LogisticRegression(weightCol="weight", regParam=1e-5, standardization=False, maxIter=60).fit(rows)
    model = ToxicityModel(stems, [float(w) for w in fitted.coefficients], float(fitted.intercept))
    return voted.select("doc_id", model.score().alias("score"))
