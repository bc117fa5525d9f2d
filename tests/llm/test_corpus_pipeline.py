"""The corpus pipeline on documents made up for the test, one for each stage."""

import random

import corpus_pipeline

RNG = random.Random(12)
WORDS = ["".join(RNG.choices("abdegiklmnoprstu", k=RNG.randint(3, 8))) for _ in range(300)]


def prose(count=60):
    return " ".join(RNG.choices(WORDS, k=count))


def test_each_stage_does_its_part(spark, tmp_path):
    item, copied = prose(30), prose()
    # The insults and the address are made up.
    marked = {
        0: copied,
        1: copied.upper(),
        2: f"{prose()} {item} {prose()}",
        3: f"{prose()} ann@mail.example.com {prose()}",
        4: f"{prose(20)} you worthless idiot {prose(20)}",
        5: None,
    }
    texts = marked | {i: f"{prose(20)} you worthless idiot {prose(20)}" if i % 5 == 0 else prose() for i in range(10, 210)}
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in texts.items()]
    rows.append(rows[3])
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(10, 210)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    mix = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id: r for r in mix}
    assert len(mix) == len(kept) and set(kept) == {0, 3, 5} | {i for i in range(10, 210) if i % 5}
    assert "[EMAIL]" in kept[3].text and "@" not in kept[3].text and kept[5].text is None
    assert all(kept[i].text == texts[i] for i in kept if i != 3)
    for source in "ab":
        own = [r for r in mix if r.source == source]
        assert all(r.taken == r.size * r.repeats and r.size == len((r.text or "").split()) for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) < 60
