"""Find passages that documents share, small changes included, by chaining seeds."""

from __future__ import annotations

from bisect import bisect_left
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmetrics.llm.common import checkpoint, stored
from panelmetrics.llm.grams import BASE, CHUNK, folded, folded_text, gram_hashes, minimizers

#: Characters of a seed, and neighbouring grams of which one is a seed.
SEED, WINDOW = 24, 64
#: What each character without a seed takes from a chain's score.
GAP_COST = 0.05
#: Words of a passage, and edits allowed per character.
MIN_WORDS, EDIT_RATE = 40, 0.2
#: Seeds in a row, at most, that are looked for together: about as many as the
#: shortest passage has.  Two of them lie at most ``APART`` characters apart.
RUN, APART = 7, 3 * WINDOW
#: Seed matches chained in one call, about.
BATCH = 50_000
#: Characters beside a chain in which its passage may go on.
MARGIN = 400
#: Edits in a row after which a passage is over.
MAX_BURST = 15
#: A diagonal that is given up.
NOWHERE = -(1 << 40)
#: What stands after the ends of two texts: surrogates, which no text has.
ENDS = "\ud800", "\ud801"
#: Characters compared at a time where texts are alike.
STRIDE = 16
#: Chains whose alignment a task remembers: copies of a document have equal ones.
REMEMBERED = 1024
#: Characters beside a chain that are compared first, to tell passages from phrases.
BESIDE = 60


def seed_places(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and place of each seed, by place, and whether its hash is new there.

    In a stretch that repeats itself within ``WINDOW`` characters, a seed
    counts once in so many: its copies there belong to one passage.
    """
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for start in range(0, len(codes), CHUNK):
        part = gram_hashes(codes[start : start + CHUNK + SEED + WINDOW], SEED)
        if len(part) >= WINDOW:
            chosen = pd.unique(minimizers(part, WINDOW))
            hashes.append(part[chosen])
            places.append(chosen + start)
    every, order = np.unique(np.concatenate(places), return_index=True)
    own = np.concatenate(hashes)[order]
    last: dict[int, int] = {}
    keep, new = np.zeros(len(every), bool), np.zeros(len(every), bool)
    for i, (seed, place) in enumerate(zip(own.tolist(), every.tolist())):
        before = last.get(seed)
        if before is None or place - before >= WINDOW:
            keep[i], new[i], last[seed] = True, before is None, place
    return own[keep], every[keep], new[keep]


def find_seeds(docs: DataFrame) -> DataFrame:
    """``seed``, ``doc_id``, ``place`` of the grams that stand for their
    surroundings, and ``new`` where a seed comes first in its document."""

    def seeded(batches):
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                hashes, places, new = seed_places(folded(text.as_py() or ""))
                if len(places):
                    ids = pa.array([doc_id.as_py()] * len(places), batch.schema.field(0).type)
                    yield pa.RecordBatch.from_arrays([pa.array(hashes.view("i8")), ids, pa.array(places), pa.array(new)], ["seed", "doc_id", "place", "new"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(seeded, f"seed bigint, doc_id {kind}, place bigint, new boolean")


def match_seeds(seeds: DataFrame) -> DataFrame:
    """Each seed's place in a document and the first place of all that has it,
    in the same document or an earlier one.

    Matches grow with the seeds, not with the pairs: copies of a passage are
    all compared with its first one.
    """
    first = seeds.groupBy("seed").agg(F.min("doc_id").alias("other"), F.min_by("place", F.when(F.col("new"), F.col("doc_id"))).alias("other_place"), F.count("*").alias("places"))
    shared = first.filter("places > 1").drop("places")
    return seeds.join(shared, "seed").filter("doc_id != other or place != other_place").select("doc_id", "place", "other", "other_place", "seed")


def seed_runs(rows: pd.DataFrame) -> pd.DataFrame:
    """Hash (``run``), document, first place and number of seeds of all runs of
    two to ``RUN`` seeds whose first places lie in different texts or far apart."""
    rows = rows[rows["doc_id"] != rows["other"]].sort_values(["doc_id", "place"])
    docs, others, places, there = (rows[c].to_numpy() for c in ("doc_id", "other", "place", "other_place"))
    steps = np.diff(places)
    near = (docs[1:] == docs[:-1]) & (steps <= APART)
    turns = np.concatenate([[0], np.cumsum((others[1:] != others[:-1]) | (np.abs(np.diff(there) - steps) > WINDOW))])
    gaps = np.concatenate([[0], np.cumsum(~near)])
    seeds = rows["seed"].to_numpy().view(np.uint64)
    run, found = seeds, []
    for size in range(2, min(RUN, len(rows)) + 1):
        mixed = run[:-1] * np.uint64(BASE) + seeds[size - 1 :]
        run = mixed ^ mixed >> np.uint64(29)
        at = np.flatnonzero((gaps[size - 1 :] == gaps[: 1 - size]) & (turns[size - 1 :] != turns[: 1 - size]))
        found.append(pd.DataFrame({"run": run[at].view(np.int64), "doc_id": docs[at], "place": places[at], "size": size}))
    return pd.concat(found) if found else pd.DataFrame(columns=["run", "doc_id", "place", "size"])


def match_runs(matches: DataFrame) -> DataFrame:
    """Further matches, for passages whose seeds came first in several other texts.

    None of those texts need hold the passage.  So where the first places of
    neighbouring seeds don't lie together, a document is also compared with the
    first one that has the same seeds in a row, as many as possible.
    """
    kind = matches.schema["doc_id"].dataType.simpleString()
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, matches.count() // BATCH))).alias("batch")
    runs = stored(matches.groupBy(batch).applyInPandas(seed_runs, f"run bigint, doc_id {kind}, place bigint, size int"))
    first = runs.groupBy("run").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("places")).filter("places > 1")
    found = runs.join(first.drop("places"), "run").filter("doc_id != first.doc_id")
    longest = found.groupBy("doc_id", "place").agg(F.max_by("first", "size").alias("first"))
    return longest.select("doc_id", "place", F.col("first.doc_id").alias("other"), F.col("first.place").alias("other_place"))


def best_chains(places: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Chains of matches in order in both documents, best first, each match in one.

    A chain scores its seeds less its gaps.  With gap costs linear in both
    documents, the best chain to go on from is the greatest adjusted score
    among matches that end earlier, which a Fenwick tree over the second
    document's places keeps as a running maximum.
    """
    places = sorted(set(places))
    columns = sorted({b for _, b in places})
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(columns) + 1)
    score, before, waiting = [0.0] * len(places), [-1] * len(places), 0
    for i, (a, b) in enumerate(places):
        while places[waiting][0] < a:
            entry = (score[waiting] + GAP_COST * sum(places[waiting]), waiting)
            at = bisect_left(columns, places[waiting][1]) + 1
            while at < len(tree):
                tree[at] = max(tree[at], entry)
                at += at & -at
            waiting += 1
        best, at = (float("-inf"), -1), bisect_left(columns, b)
        while at:
            best = max(best, tree[at])
            at -= at & -at
        joined = best[0] - GAP_COST * (a + b)
        score[i] = SEED + max(joined, 0.0)
        before[i] = best[1] if joined > 0 else -1
    chains, used = [], set()
    for i in sorted(range(len(places)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(places[i])
            i = before[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def chain_seeds(matches: DataFrame) -> DataFrame:
    """``doc_id``, ``other`` and the places in both of every chain."""
    kind = matches.schema["doc_id"].dataType.simpleString()
    batches = max(1, matches.count() // BATCH)

    def chained(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (doc_id, other), own in rows.groupby(["doc_id", "other"]).indices.items():
            pairs = list(zip(rows["place"].to_numpy()[own].tolist(), rows["other_place"].to_numpy()[own].tolist()))
            for chain in best_chains(pairs):
                found.append((doc_id, other, [a for a, _ in chain], [b for _, b in chain]))
        return pd.DataFrame(found, columns=["doc_id", "other", "places", "other_places"])

    batch = F.pmod(F.xxhash64("doc_id", "other"), F.lit(batches)).alias("batch")
    return matches.groupBy(batch).applyInPandas(chained, f"doc_id {kind}, other {kind}, places array<bigint>, other_places array<bigint>")


def alike(a: str, b: str) -> int:
    """How many characters two texts have in common at their starts."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def edit_distance(a: str, b: str, begins: bool = False) -> int:
    """Levenshtein distance, a column of the table at a time in the bits of two
    numbers; with ``begins`` the least one between ``a`` and a beginning of ``b``.
    What both texts have at their starts, or at their ends, needs no edits."""
    if a != b and not begins:
        same = alike(a, b)
        a, b = a[same:][::-1], b[same:][::-1]
        same = alike(a, b)
        a, b = a[same:], b[same:]
    if a == b or not a or not b:
        return 0 if a == b or begins and not a else max(len(a), len(b))
    where: dict[str, int] = {}
    for i, letter in enumerate(a):
        where[letter] = where.get(letter, 0) | 1 << i
    every, top, distance = (1 << len(a)) - 1, 1 << len(a) - 1, len(a)
    least = distance
    up, down = every, 0  # where the column rises or falls from row to row
    for letter in b:
        equal = where.get(letter, 0)
        level = equal | down
        across = ((equal & up) + up ^ up) | equal
        rise, fall = (down | ~(across | up)) & every, up & across
        distance += bool(rise & top) - bool(fall & top)
        least = min(least, distance)
        rise, fall = (rise << 1 | 1) & every, fall << 1 & every
        up, down = (fall | ~(level | rise)) & every, rise & level
    return least if begins else distance


def extend(text: str, other: str) -> tuple[int, int, int]:
    """How far two texts go on alike from their starts, edits included: the
    length in both, and the edits.

    For each number of edits, the furthest place on every diagonal follows
    from those with one edit less.  The end is where the length less its edits,
    each worth 1 / ``EDIT_RATE`` characters, is greatest; a diagonal that
    falls ``MAX_BURST`` edits behind it is given up.
    """
    cost, size, other_size = 1 / EDIT_RATE, len(text), len(other)
    text, other = text + ENDS[0], other + ENDS[1]
    best, best_score, edits = (0, 0, 0), 0.0, 0
    low, reach = 0, [0]  # the least diagonal, and the places on it and those after it
    while True:
        for i in [i for i, at in enumerate(reach) if at >= 0 and text[at] == other[at + low + i]]:
            at = reach[i] + 1
            there = at + low + i
            while text[at : at + STRIDE] == other[there : there + STRIDE]:
                at, there = at + STRIDE, there + STRIDE
            while text[at] == other[there]:
                at, there = at + 1, there + 1
            reach[i] = at
        furthest = max(reach)
        if furthest > best_score + cost * edits:
            best, best_score = (furthest, furthest + low + reach.index(furthest), edits), furthest - cost * edits
        edits += 1
        if min(size, other_size + edits) <= best_score + cost * edits:
            break  # too near the end of the texts for a greater score
        behind = best_score + cost * (edits - MAX_BURST)
        if furthest < behind:
            break
        if min(reach) < max(behind, 0):
            reach = [at if at >= behind else NOWHERE for at in reach]
            while reach and reach[-1] < 0:
                reach.pop()
            ahead = next((i for i, at in enumerate(reach) if at >= 0), 0)
            low, reach = low + ahead, reach[ahead:]
            if not reach:
                break
        low, around = low - 1, [NOWHERE, NOWHERE, *reach, NOWHERE, NOWHERE]
        further = [at + 1 for at in around]
        reach = list(map(max, around, further[1:], further[2:]))
        if max(reach) > min(size, other_size - low - len(reach) + 1):
            steps = zip(range(low, low + len(reach)), around, around[1:], around[2:])
            reach = [max((at for at in (a, b + 1, c + 1) if at <= size and at + i <= other_size), default=NOWHERE) for i, a, b, c in steps]
    return best


def codes(texts: list[str], width: int) -> np.ndarray:
    """The first ``width`` characters of each text as numbers, -1 after its end."""
    sizes = np.array([len(text) for text in texts], np.int64)
    table = np.array([text[:width] for text in texts], f"<U{width}").view("<i4").reshape(len(texts), width)
    return np.where(np.arange(width) < sizes[:, None], table, -1)


def go_on(texts: list[str], others: list[str]) -> np.ndarray:
    """For each pair of texts, false if ``extend`` cannot get as far as
    ``BESIDE`` characters.  It is ``edit_distance`` with ``begins``, of all pairs
    at once: a column of the table fits the bits of one number."""
    most = int(EDIT_RATE * BESIDE) + MAX_BURST
    a, b = codes(texts, BESIDE), codes(others, BESIDE + most)
    one, every = np.uint64(1), np.uint64((1 << BESIDE) - 1)
    up, down, distance = np.full(len(a), every), np.zeros(len(a), np.uint64), np.full(len(a), BESIDE)
    least = distance.copy()
    for letter in b.T:
        bits = np.zeros((len(a), 64), bool)
        bits[:, :BESIDE] = a == letter[:, None]
        equal = np.packbits(bits, axis=1, bitorder="little").view("<u8")[:, 0]
        level = equal | down
        across = ((equal & up) + up ^ up) | equal
        rise, fall = (down | ~(across | up)) & every, up & across
        distance += (rise >> np.uint64(BESIDE - 1) & one).astype(int) - (fall >> np.uint64(BESIDE - 1) & one).astype(int)
        least = np.minimum(least, distance)
        rise, fall = (rise << one | one) & every, fall << one & every
        up, down = (fall | ~(level | rise)) & every, rise & level
    return (a[:, -1] >= 0) & (least <= most)


def promising(chains: list[tuple[str, str, tuple[int, ...], tuple[int, ...]]]) -> np.ndarray:
    """Which chains, given as for ``align_chain``, can belong to a passage: there
    are enough words near by, or the texts go on alike on a side."""
    near = [len(text[max(0, places[0] - BESIDE) : places[-1] + SEED + BESIDE].split()) >= MIN_WORDS for text, _, places, _ in chains]
    found = np.array(near, bool)
    few = [chain for chain, enough in zip(chains, near) if not enough]
    if few:
        width = BESIDE + int(EDIT_RATE * BESIDE) + MAX_BURST
        left = [[text[max(0, at[0] - width) : at[0]][::-1] for text, at in pairs] for pairs in (((t, p) for t, _, p, _ in few), ((o, q) for _, o, _, q in few))]
        right = [[text[at[-1] + SEED : at[-1] + SEED + width] for text, at in pairs] for pairs in (((t, p) for t, _, p, _ in few), ((o, q) for _, o, _, q in few))]
        found[~found] = go_on(*left) | go_on(*right)
    return found


@lru_cache(REMEMBERED)
def align_chain(text: str, other: str, places: tuple[int, ...], other_places: tuple[int, ...]) -> tuple[int, int, int, int, int] | None:
    """Start and end in both texts, and edits, of the passage around a chain."""
    left, other_left = text[: places[0]][::-1], other[: other_places[0]][::-1]
    right, other_right = text[places[-1] :], other[other_places[-1] :]
    before, other_before, edits = extend(left, other_left)
    for a, b, after, other_after in zip(places, other_places, places[1:], other_places[1:]):
        edits += edit_distance(text[a:after], other[b:other_after])
    after, other_after, more = extend(right, other_right)
    start, end, edits = places[0] - before, places[-1] + after, edits + more
    long_enough = len(text[start:end].split()) >= MIN_WORDS
    return (start, end, other_places[0] - other_before, other_places[-1] + other_after, edits) if long_enough and edits <= EDIT_RATE * (end - start) else None


def keep_longest(passages: DataFrame) -> DataFrame:
    """``passages`` without those that a longer one of the same document covers,
    but for a margin of ``EDIT_RATE``: they are the same passage, reached from
    other seeds or in a further document."""
    passages = checkpoint(passages)
    batches = max(1, passages.count() // BATCH)

    def kept(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(size=rows["end"] - rows["start"]).sort_values(["doc_id", "size", "other_id", "start", "other_start"], ascending=[True, False, True, True, True])
        starts, ends, stay = rows["start"].to_numpy(), rows["end"].to_numpy(), np.zeros(len(rows), bool)
        for own in rows.reset_index(drop=True).groupby("doc_id").indices.values():
            for i, at in enumerate(own):
                longer = own[:i][stay[own[:i]]]
                covered = np.minimum(ends[longer], ends[at]) - np.maximum(starts[longer], starts[at])
                stay[at] = not (covered >= (1 - EDIT_RATE) * (ends[at] - starts[at])).any()
        return rows[stay].drop(columns="size")

    return passages.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch")).applyInPandas(kept, passages.schema)


def shared_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``end``, ``other_id``, ``other_start``, ``other_end``
    and ``edits`` of each passage that a document shares with an earlier one or
    repeats from an earlier place of its own.

    A passage has at least ``MIN_WORDS`` words, at most one edit in five
    characters, and somewhere a stretch without edits that holds a seed; case and kind of white space don't matter.  Documents are
    compared with the first one that has a seed, or several in a row, so a passage
    in many places gives a row for each but the first.  Null and short texts share nothing;
    rows without doc_id are left out.
    """
    docs = docs.filter("doc_id is not null")
    matches = checkpoint(match_seeds(stored(find_seeds(docs))))
    chains = checkpoint(chain_seeds(checkpoint(matches.drop("seed").unionByName(match_runs(matches)))))
    texts = docs.select("doc_id", "text")

    def cut(place: str) -> list:
        low = F.greatest(F.element_at(place, 1) - MARGIN, F.lit(0))
        return [low, F.substring("text", (low + 1).cast("int"), (F.element_at(place, -1) - low + MARGIN + SEED).cast("int"))]

    low, part = cut("places")
    own = chains.join(texts, "doc_id").select("doc_id", "other", "places", "other_places", low.alias("low"), part.alias("part"))
    low, part = cut("other_places")
    both = own.alias("own").join(texts.alias("first"), F.col("other") == F.col("first.doc_id")).select("own.doc_id", "other", "places", "other_places", "low", "part", low.alias("other_low"), part.alias("other_part"))

    kind = docs.schema["doc_id"].dataType.simpleString()

    def aligned(batches):
        for rows in batches:
            chains = [
                (folded_text(row.part), folded_text(row.other_part),
                 tuple((row.places - row.low).tolist()), tuple((row.other_places - row.other_low).tolist()))
                for row in rows.itertuples(index=False)
            ]
            hopeful, found = promising(chains), []
            for row, chain in zip(rows[hopeful].itertuples(index=False), (chains[i] for i in np.flatnonzero(hopeful))):
                match = align_chain(*chain)
                if match:
                    start, end, other_start, other_end, edits = match
                    found.append((row.doc_id, start + row.low, end + row.low, row.other, other_start + row.other_low, other_end + row.other_low, edits))
            yield pd.DataFrame(found, columns=["doc_id", "start", "end", "other_id", "other_start", "other_end", "edits"])

    return keep_longest(both.mapInPandas(aligned, f"doc_id {kind}, start bigint, end bigint, other_id {kind}, other_start bigint, other_end bigint, edits bigint"))
