"""Find personal data, and the terms around it that give it away."""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import Counter

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from panelmetrics.llm.common import checkpoint, stored

KINDS = ["email", "ip", "card", "phone", "term"]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Where numbers of any kind can lie: all their characters, from a digit or plus on.
NUMERIC = re.compile(r"[0-9+][0-9+ ().-]{6,}")
#: A failed start inside a run of digits fails at each later one, so only the first is tried.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[^\W\d_]{3,}")
#: Characters on either side of an entity that count as its context.
CONTEXT = 200
#: Documents without the entity that a term is taken to have beyond those counted.
UNSEEN = 0.5
#: Share of an entity's information that a term may disclose.
MAX_DISCLOSURE = 0.85
#: Sets of texts whose decoys, places to compare the surroundings of entities with, are counted apart.
DECOY_SETS = 8
DECOYS = [f"decoy{i}" for i in range(DECOY_SETS)]
#: Share of a class of terms near entities that may stand there by chance.
MAX_CHANCE = 0.5
#: Terms sent to every task; more are joined with the texts' words.
MAX_SENT = 200_000


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_entities(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of emails, addresses, cards and phone numbers, sorted."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, 0, free))
        at = text.find("@", max(at + 1, free))
    for zone in NUMERIC.finditer(text):
        span = zone.span()
        for match in IP.finditer(text, *span):
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
                found.append((match.start(), 1, match.end()))
        for match in CARD.finditer(text, *span):
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((match.start(), 2, match.end()))
        for match in PHONE.finditer(text, *span):
            if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


def terms_of(text: str | None) -> set[str]:
    return {term.lower() for term in set(TERM.findall(text or ""))}


def terms_outside(text: str, spans: list[tuple[int, int, int]]):
    """The text's terms that overlap none of the sorted ``spans``."""
    free, at = 0, 0
    for match in TERM.finditer(text):
        while at < len(spans) and spans[at][0] < match.end():
            free, at = max(free, spans[at][2]), at + 1
        if match.start() >= free:
            yield match


def context_terms(text: str) -> set[tuple[str, str | None]]:
    """Every entity of the text by itself, and with each term near it."""
    spans, pairs = find_entities(text), set()
    terms = [(match.start(), match[0].lower()) for match in terms_outside(text, spans)] if spans else []
    places = [place for place, _ in terms]
    for start, kind, end in spans:
        entity = f"{KINDS[kind]}:{text[start:end].lower()}"
        near = terms[bisect_left(places, start - CONTEXT) : bisect_left(places, end + CONTEXT)]
        pairs.update([(entity, None), *((entity, term) for _, term in near)])
    return pairs


def decoy_terms(text: str) -> tuple[int, set[str]]:
    """Set of the text, and the terms around a place in it that is picked
    without regard to entities.  Copies of a text have the same set and place."""
    draw = zlib.crc32(text[:64].encode("utf-8", "replace"))
    place = len(text) * draw >> 32
    return draw % DECOY_SETS, terms_of(text[max(0, place - CONTEXT) : place + CONTEXT])


def count_terms(docs: DataFrame) -> DataFrame:
    """How many documents have each ``entity``, each ``term`` and both near each
    other (``n``).  Rows of a term alone also tell in how many it stands near
    any entity (``near``) and near a decoy of each set (``DECOYS``)."""

    def counted(batches):
        for batch in batches:
            alone, near, pairs, decoys = Counter(), Counter(), Counter(), [Counter() for _ in DECOYS]
            for value in batch.column(0):
                text = value.as_py() or ""
                found = context_terms(text)
                alone.update(terms_of(text))
                near.update({term for _, term in found if term})
                own, around = decoy_terms(text)
                decoys[own].update(around)
                pairs.update(found)
            terms = list(alone.keys() | set().union(*decoys))
            none = [0] * len(pairs)
            yield pa.RecordBatch.from_pydict(
                {
                    "entity": pa.array([None] * len(terms) + [entity for entity, _ in pairs], pa.string()),
                    "term": pa.array(terms + [term for _, term in pairs], pa.string()),
                    "n": pa.array([alone[t] for t in terms] + list(pairs.values()), pa.int64()),
                    "near": pa.array([near[t] for t in terms] + none, pa.int64()),
                }
                | {name: pa.array([own[t] for t in terms] + none, pa.int64()) for name, own in zip(DECOYS, decoys)}
            )

    sums = ["n", "near", *DECOYS]
    parts = docs.select("text").mapInArrow(counted, ", ".join(["entity string, term string", *(f"{name} bigint" for name in sums)]))
    return parts.groupBy("entity", "term").agg(*(F.sum(name).alias(name) for name in sums))


def likeness(near: str) -> Column:
    """Class of terms about as frequent, and as often ``near`` something; the
    last digit is 0 for those that never are."""
    return (10 * F.floor(F.log2("n")) + F.ceil(4 * F.col(near) / F.col("n"))).cast("int")


def telling_classes(terms: DataFrame, max_chance: float = MAX_CHANCE) -> list[int]:
    """Classes of terms that stand near entities more often than by chance.

    Rare words stand everywhere, so one beside an entity need not belong to it.
    Decoys tell how many terms of a class to expect near any place; a class
    counts if these explain at most the share ``max_chance`` of those found.
    Every text has a decoy.  Entities are in few texts, so each set of decoys is
    classed by itself: with all at once, common terms would seem to be near one
    far more often than they can be near entities.
    """
    none = F.lit(0).cast("long")
    sides = [F.struct(likeness("near").alias("kind"), F.col("near").alias("near"), none.alias("decoy"))]
    sides += [F.struct(likeness(own).alias("kind"), none.alias("near"), F.col(own).alias("decoy")) for own in DECOYS]
    table = terms.select(F.explode(F.filter(F.array(*sides), lambda side: side["near"] + side["decoy"] > 0)).alias("row")).select("row.*")
    found = table.groupBy("kind").agg(F.sum("near").alias("near"), F.sum("decoy").alias("decoy")).collect()
    scale = sum(r.near for r in found) / max(1, sum(r.decoy for r in found))
    return [r.kind for r in found if r.near and scale * r.decoy <= max_chance * r.near]


def disclosing_terms(docs: DataFrame, max_disclosure: float = MAX_DISCLOSURE) -> DataFrame:
    """``term`` for terms that reveal an entity, measured over all documents.

    A term discloses the share PMI(term, entity) / IC(entity) of an entity's
    information.  It nears 1 when the term occurs only with the entity.  The
    share of a term's documents that have the entity is smoothed towards the
    entity's share of all documents, so a term seen once counts, but for less
    than one seen often.  Terms as common near any other place are left out.
    """
    counts = stored(count_terms(docs))
    terms = counts.filter("entity is null").drop("entity")
    telling = terms.filter(likeness("near").isin(telling_classes(terms))).select("term", F.col("n").alias("with_term"))
    with_entity = counts.filter("entity is not null and term is null").select("entity", F.col("n").alias("with_entity"))
    together = counts.filter("entity is not null and term is not null").select("entity", "term", F.col("n").alias("together"))
    share = F.col("with_entity") / F.lit(docs.count() + 1)
    expected = (F.col("together") + UNSEEN * share) / (F.col("with_term") + UNSEEN)
    disclosed = 1 - F.log(expected) / F.log(share)
    pairs = together.join(telling, "term").join(with_entity, "entity")
    return checkpoint(pairs.filter(disclosed >= max_disclosure).select("term").distinct())


def hold_terms(docs: DataFrame, terms: DataFrame, max_sent: int = MAX_SENT) -> DataFrame:
    """``docs`` with ``_held``, those of the ``terms`` that each whole text has."""
    if terms.count() <= max_sent:
        wanted = frozenset(row.term for row in terms.collect())

        @F.pandas_udf(ArrayType(StringType()))
        def held(texts: pd.Series) -> pd.Series:
            return pd.Series([sorted(wanted & terms_of(text)) for text in texts], dtype=object)

        return docs.withColumn("_held", held("text"))

    @F.pandas_udf(ArrayType(StringType()))
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(terms_of(text)) for text in texts], dtype=object)

    every = docs.select(F.col("doc_id").alias("_id"), F.explode(words("text")).alias("term"))
    found = every.join(terms, "term", "left_semi").groupBy("_id").agg(F.collect_set("term").alias("_held"))
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id")


def all_spans(text: str, held) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the entities and of every place of the terms ``held``."""
    spans = find_entities(text)
    if held is None or not len(held):
        return spans
    wanted, term = set(held), KINDS.index("term")
    added = [(match.start(), term, match.end()) for match in terms_outside(text, spans) if match[0].lower() in wanted]
    return sorted(spans + added)


@F.pandas_udf(ArrayType(StructType().add("start", LongType()).add("kind", IntegerType()).add("end", LongType())))
def mark(texts: pd.Series, held: pd.Series) -> pd.Series:
    """The spans of ``all_spans`` in each text."""
    names = ("start", "kind", "end")
    return pd.Series([[dict(zip(names, span)) for span in all_spans(text or "", own)] for text, own in zip(texts, held)], dtype=object)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of each row: emails, IP addresses, payment
    cards, phone numbers, and terms that reveal one of them, by position.

    Such a term counts wherever it stands, also in documents without the
    entity.  Null and empty texts have no spans; repeated rows are each reported.
    """
    return hold_terms(docs.select("doc_id", "text"), disclosing_terms(docs)).select("doc_id", mark("text", "_held").alias("spans"))


@F.pandas_udf(StringType())
def redact(texts: pd.Series, held: pd.Series) -> pd.Series:
    """The texts with entities and the terms ``held`` replaced by their kinds."""

    def redacted(text, own):
        if text is None:
            return None
        parts, free = [], 0
        for start, kind, end in all_spans(text, own):
            if start >= free:
                parts += [text[free:start], f"[{KINDS[kind].upper()}]"]
            free = max(free, end)
        return "".join(parts) + text[free:]

    return pd.Series([redacted(*row) for row in zip(texts, held)], dtype=object)


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced by its kind, such as ``[EMAIL]``,
    and terms that reveal it by ``[TERM]``; all other columns and all rows stay."""
    return hold_terms(docs, disclosing_terms(docs)).withColumn("text", redact("text", "_held")).select(docs.columns)
