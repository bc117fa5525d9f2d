"""Corpus operators against brute force on small rows made up for the tests."""

import os
import random
import re
import time

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from panelmetrics.llm import decontamination, grams, mixing, neighbours, passages, pii, repeats, simhash, tokens, toxicity, urls
from panelmetrics.llm.common import components

RANDOM = random.Random(5)
SYLLABLES = ["ba", "do", "ki", "lu", "me", "no", "ra", "si", "tu", "ve"]


def words(count, rng=RANDOM):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count))


LONG = words(4000)
TEXTS = [None, "", " \n", "one", LONG, LONG, words(80), LONG[:3000] + words(50), words(120) + LONG[500:1500], "é" * 300, "é" * 301]


def test_mix_meets_every_target(make_docs):
    sources = ["a", None, "b", "a", "b", "c", None, "a", "b", "c", "c"]
    rows = mixing.mix_to_weights(make_docs(TEXTS, sources)).collect()
    assert len(rows) == len(TEXTS)
    assert sum(r.size for r in rows) == pytest.approx(sum({r.source: r.target for r in rows}.values()))
    for r in rows:
        assert r.size == len((TEXTS[r.doc_id] or "").split()) and r.taken <= 3 * r.size and r.target <= 3 * r.source_size
    assert mixing.mix_to_weights(make_docs([])).count() == 0


def test_counts_fit_the_budget_exactly():
    sizes, counts = [3, 50, 700, 9000], [400, 90, 30, 5]
    for budget in (0, 1, 3, 5001, 40_000, 10**9):
        taken = mixing.fit_counts(sizes, counts, budget)
        assert all(0 <= k <= n for k, n in zip(taken, counts))
        total, most = sum(s * k for s, k in zip(sizes, taken)), sum(s * n for s, n in zip(sizes, counts))
        assert total == (min(budget, most) if budget > 5 or budget == 3 else 0)


def test_near_duplicates_by_all_pairs(make_docs):
    base = words(400)
    texts = TEXTS + [base, base.upper(), base + " end", base[:-30], base]
    rows = simhash.near_duplicate_groups(make_docs(texts)).collect()
    prints = {r.doc_id: simhash.simhash(texts[r.doc_id], 3) & (1 << 64) - 1 for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in rows} == group
    assert simhash.drop_near_duplicates(make_docs(texts)).count() == len(set(group.values()))


def test_documents_without_id_are_no_duplicates(spark):
    docs = spark.createDataFrame([(None, words(90)), (1, LONG), (2, LONG), (None, words(90))], "doc_id long, text string")
    assert sorted(r.doc_id or 0 for r in simhash.drop_near_duplicates(docs).collect()) == [0, 0, 1]


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in components(edges).collect()}
    assert {roots[i] for i in range(61)} == {roots[0]} and roots[100] == roots[101] != roots[0]


def test_repeats_by_all_strings(make_docs):
    rows = repeats.remove_repeats(make_docs(TEXTS)).collect()
    data = [(t or "").encode() for t in TEXTS]
    seen = {}
    for text in data:
        for i in range(len(text) - 199):
            seen[text[i : i + 200]] = seen.get(text[i : i + 200], 0) + 1
    for r in rows:
        text, gone = data[r.doc_id], np.zeros(len(data[r.doc_id]), bool)
        for i in range(len(text) - 199):
            gone[i : i + 200] |= seen[text[i : i + 200]] > 1
        assert r.kept == bytes(b for b, g in zip(text, gone) if not g) and r.n_removed == gone.sum()


def test_ranks_equal_those_of_a_plain_sort():
    rng = np.random.default_rng(2)
    for most in (1, 1 << 16, 1 << 40, 1 << 62):
        numbers = rng.integers(0, most, 500).repeat(2)
        assert (repeats.ascending(numbers) == np.argsort(numbers, kind="stable")).all()
        assert (repeats.dense(numbers) == np.unique(numbers, return_inverse=True)[1]).all()


def test_personal_data(make_docs):
    # All of these are made up.
    texts = [None, "", "ann@mail.example.com, 10.0.0.1 and 300.1.1.1", "card 4539 1488 0343 6467 or +1 (555) 010-9999", "a@b a@@b.c " + "1" * 50_000]
    rows = {r.doc_id: [pii.KINDS[s.kind] for s in r.spans] for r in pii.find_personal_data(make_docs(texts)).collect()}
    assert rows == {0: [], 1: [], 2: ["email", "ip"], 3: ["card", "phone"], 4: []}
    clean = {r.doc_id: r.text for r in pii.sanitise(make_docs(texts)).collect()}
    assert clean[0] is None and clean[2] == "[EMAIL], [IP] and 300.1.1.1"


def plain_spans(text):
    """The spans of the plain patterns, kind by kind."""
    found = []
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip, card, phone = (re.compile(p, re.ASCII) for p in (r"[0-9]+(\.[0-9]+){3}", r"[0-9]([ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]"))
    for kind, pattern in enumerate((email, ip, card, phone)):
        for match in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", match[0])
            fits = {0: True, 1: all(int(p) <= 255 for p in match[0].split(".")) if kind == 1 else False, 3: 9 <= len(digits) <= 15}
            if fits[kind] if kind != 2 else 12 <= len(digits) <= 19 and pii.luhn(digits):
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def test_entities_equal_the_plain_patterns():
    # Random strings of the characters that the patterns are made of.
    rng = random.Random(4)
    pieces = ["@", ".", "-", "+", " ", "(", ")", "a.b", "x@y.zz", "10.0.0.", "255", "256", "4539 1488 0343 6467", "0", "7", "é", "%", "\n", "555-010"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 25)))
        assert pii.find_entities(text) == plain_spans(text), text


def test_many_addresses_in_one_text():
    # Made-up addresses; work in proportion to their number takes well under a second.
    text = " ".join(f"user{i}@mail{i}.example.com word" for i in range(20_000))
    began = time.process_time()
    assert len(pii.context_terms(text)) == 40_000 and time.process_time() - began < 20


def test_rare_words_near_entities_are_no_disclosure_by_themselves(make_docs):
    # Every text has words of its own, with a made-up address or without one.
    rng = random.Random(6)
    texts = [f"{words(60, rng)} {f'user{i}@mail.example.com' if i % 10 == 0 else ''} {words(60, rng)}" for i in range(600)]
    texts = [re.sub(r"\b\w{6}\b", lambda m: m[0] + "".join(rng.choices("qwxz", k=6)), t) for t in texts]
    assert pii.disclosing_terms(make_docs(texts)).count() == 0
    assert pii.find_personal_data(make_docs([])).count() == 0


def test_terms_that_reveal_an_entity(make_docs):
    # The nickname is made up; it occurs only near one made-up address.
    texts = [f"{words(9)} zorblax {words(2)} bob@mail.example.com {words(9)}" for _ in range(6)] + [words(40) for _ in range(40)]
    rows = pii.find_personal_data(make_docs(texts)).collect()
    terms = {texts[r.doc_id][s.start : s.end] for r in rows for s in r.spans if pii.KINDS[s.kind] == "term"}
    assert "zorblax" in terms and len(terms) < 5


def test_every_text_has_a_place_to_compare_with(make_docs):
    texts = [f"{SYLLABLES[i // 10]}{SYLLABLES[i % 10]}" for i in range(100)]
    rows = pii.count_terms(make_docs([*texts, None])).collect()
    assert {r.term: sum(r[name] for name in pii.DECOYS) for r in rows} == dict.fromkeys(texts, 1)
    assert all(sum(r[name] for r in rows) for name in pii.DECOYS)


def test_rare_terms_are_hidden_everywhere(make_docs):
    # The name and the address are made up; they stand together in one text only.
    common = words(40).split()
    filler = [" ".join(RANDOM.choices(common, k=60)) for _ in range(1000)]
    texts = [f"{filler[0]} quimbleton bob@mail.example.com {filler[1]} Quimbleton", f"{filler[2]} quimbleton {filler[3]}", *filler]
    docs = make_docs(texts)
    spans = {r.doc_id: [pii.KINDS[s.kind] for s in r.spans] for r in pii.find_personal_data(docs).collect()}
    assert spans[0] == ["term", "email", "term"] and spans[1] == ["term"] and not any(spans[i] for i in range(2, len(texts)))
    assert not any("quimbleton" in r.text.lower() for r in pii.sanitise(docs).collect())
    terms = pii.disclosing_terms(docs)
    sent, joined = ({r.doc_id: r._held or [] for r in pii.hold_terms(docs, terms, most).collect()} for most in (10, 0))
    assert sent == joined


def test_toxicity_learns_from_labels(spark, make_docs):
    # Insults and the made-up word "grumfel" mark the toxic documents.
    marked = [i % 4 == 0 for i in range(400)]
    texts = [f"{words(20)} {RANDOM.choice(['idiot', 'grumfelo', 'grumfela'])} {words(20)}" if m else words(40) for m in marked] + [None, ""]
    labels = spark.createDataFrame([(i, int(m)) for i, m in enumerate(marked[:300])], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(make_docs(texts), labels).collect()}
    right = sum((scores[i] >= 0.3) == marked[i] for i in range(300, 400))
    assert right >= 95 and len(scores) == 402 and scores[400] == scores[401] < 0.3


def test_benchmark_passages(spark, make_docs):
    item = words(30)
    edited = item[:40] + "x" + item[41:90] + item[93:]
    texts = [None, "", words(500), f"{words(50)} {item.upper()} {words(9)}", f"{words(50)}\n{edited} {words(9)}", item[:60]]
    items = spark.createDataFrame([(1, item), (2, None), (3, "short"), (1, item)], "item_id long, text string")
    rows = decontamination.find_benchmark_passages(make_docs(texts), items).collect()
    assert {(r.doc_id, r.item_id, r.edits > 0) for r in rows} == {(3, 1, False), (4, 1, True)}
    assert decontamination.drop_contaminated(make_docs(texts), items).count() == 4


def test_shared_passages(make_docs):
    passage = words(70)
    edited = passage[:150] + "??" + passage[150:]
    texts = [None, "", words(300) + " " + passage, f"{passage} {words(200)}", f"{words(80)} {edited} {words(80)}", words(300)]
    rows = passages.shared_passages(make_docs(texts)).collect()
    assert {(r.doc_id, r.other_id) for r in rows} == {(3, 2), (4, 2)}
    assert all(r.end - r.start >= len(passage) - 60 for r in rows)


def test_shared_passages_whose_parts_came_first_in_other_texts(make_docs):
    rng = random.Random(5)
    texts = []
    for _ in range(20):
        begin, end = words(26, rng), words(26, rng)
        texts += [f"{begin} {words(60, rng)}", f"{words(60, rng)} {end}"]
        texts += [f"{words(50, rng)} {begin} {end} {words(30, rng)}" for _ in range(2)]
    rows = passages.shared_passages(make_docs(texts)).collect()
    assert {(r.doc_id, r.other_id) for r in rows} == {(i + 3, i + 2) for i in range(0, 80, 4)}


def test_short_shared_passages_with_edits(make_docs):
    rng = random.Random(8)
    texts = []
    for _ in range(60):
        passage = words(55, rng).split()
        edited = [words(1, rng) if i % 15 == 7 else word for i, word in enumerate(passage)]
        texts += [f"{words(60, rng)} {' '.join(part)} {words(60, rng)}" for part in (passage, edited)]
    rows = passages.shared_passages(make_docs(texts)).collect()
    assert {(r.doc_id, r.other_id) for r in rows} <= {(i + 1, i) for i in range(0, 120, 2)} and len({r.doc_id for r in rows}) >= 58


def test_edits_between_texts_with_equal_ends():
    distance = [("abcabc", "abc", 3), ("xaay", "xay", 1), ("kitten", "sitting", 3), ("aXbYc", "aYbXc", 2), ("", "ab", 2), ("ab", "ab", 0)]
    assert [passages.edit_distance(a, b) for a, b, _ in distance] == [edits for *_, edits in distance]
    # Equal texts longer than a stride, then one changed and one added letter.
    same = "the quick brown fox jumps over the lazy dog " * 3
    assert passages.extend(same, same) == (len(same), len(same), 0)
    assert passages.extend(same + "a" + same + same, same + "b" + same + "x" + same) == (3 * len(same) + 1, 3 * len(same) + 2, 2)


def test_folded_text_equals_folded_codes():
    every = "".join(map(chr, range(0x700)))
    for text in (every, every[:256], "", "\U0001f600 ÀÉ"):
        assert grams.folded_text(text) == grams.folded(text).tobytes().decode("utf-32-le")


def test_passages_repeated_in_one_document(make_docs):
    rng = random.Random(9)
    passage, own = words(70, rng), words(70, rng)
    texts = [f"{passage} {words(90, rng)}", f"{passage} {words(90, rng)} {passage}", f"{own} {words(90, rng)} {own} {words(90, rng)}", "-" * 5000]
    rows = passages.shared_passages(make_docs(texts)).collect()
    found = sorted((r.doc_id, r.other_id, r.start > 80, r.other_start > 80) for r in rows)
    assert found == [(1, 0, False, False), (1, 0, True, False), (2, 2, True, False)]


def test_token_counts_equal_the_unigram_model(make_docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(model, "rb") as file:
        pieces = tokens.PieceCounter(file.read()).model
    vocabulary = [(pieces.id_to_piece(i), pieces.get_score(i)) for i in range(pieces.get_piece_size()) if not pieces.is_control(i)]
    unigram = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    texts = ["the theme, there", "Über 12 naïve\n cafés  ☃☃ end ", words(200), "a"]
    rows = {r.doc_id: r.n_tokens for r in tokens.count_tokens(make_docs([*texts, None, ""]), model).collect()}
    assert rows == {i: len(unigram.encode("▁" + t.replace(" ", "▁")).tokens) for i, t in enumerate(texts)} | {4: 0, 5: 0}


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 16)).astype("f4")
    vectors[200:500] = vectors[200]  # a heap of copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2100, [0.0] * 16), (2200, [float("nan")] * 16), (2300, [None] * 16)]
    from pyspark.sql import functions as F

    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest_vectors(table, F.col("vec_id") % 100 == 0).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    hits = 0
    for query in range(0, 1500, 100):
        lengths = np.sqrt(((vectors.astype(float) - vectors[query]) ** 2).sum(1))
        lengths[query] = np.inf
        hits += len({v for _, v in found[query]} & set(np.lexsort((np.arange(1500), lengths))[:10].tolist()))
    assert set(found) == set(range(0, 1500, 100)) and hits >= 0.9 * 150


def test_url_verdicts(spark):
    addresses = [None, "", "no scheme", "HTTP://M.Example.ORG/es/1?x#y", "http://org", "https://a.com/de/2", "http://b.net/q"]
    addresses += [f"http://s{i}.com/{'fr' if i % 2 else 'de'}/{i}" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string")
    rows = {r.page_id: r for r in urls.judge_urls(pages).collect()}
    assert len(rows) == len(addresses) and all(r.verdict in ("allow", "block") for r in rows.values())
    assert (rows[3].host, rows[3].path, rows[3].rule, rows[3].verdict) == ("m.example.org", "/es/1", "example.org/es/", "block")
    assert (rows[4].host, rows[4].path, rows[4].rule) == ("org", "", None) and rows[5].rule == "com/de/"
    assert (rows[2].host, rows[2].path) == ("", "")
    assert urls.judge_urls(pages.limit(0)).count() == 0
