"""Text operators against plain Python on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm import components, mixing, packing, personal_data, quality, repeated_passages, text_duplicates, toxicity

SCHEMA = "doc_id long, text string, source string, size string"


def texts() -> list[str | None]:
    """Made-up documents: copies, near copies, shared passages, odd ones."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choice(["ba", "do", "ki", "lu", "me", "É"]) for _ in range(draw.randint(1, 4)))
    base = [" ".join(word() for _ in range(draw.choice([1, 4, 6, 30, 90, 400]))) for _ in range(40)]
    near = [re.sub(r"\S+", "new", t, count=1) for t in base] + [t + " tail" for t in base[:20]]
    shared = [f"{word()} {base[3]} {base[7][:200]} {word()}" for _ in range(10)]
    return [*base, *near, *shared, *base[:8], None, "", " \n\t ", "a", "A", "x" * 3000, "\0\0 \0", "one two three four five"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["a", "b", None][i % 3], "clash") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_text_links_equal_all_pairs(docs, empty):
    sets = [shingles(t) for t in texts()]
    group = list(range(len(sets)))
    for _ in range(len(sets)):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in text_duplicates.link_texts(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert text_duplicates.link_texts(empty).count() == 0


def test_repeated_passages_equal_brute_force(docs, empty):
    seen, want = set(), {}
    for i, text in enumerate(texts()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        own = [data[p:p + 50] for p in range(len(data) - 49)]
        for p, part in enumerate(own):
            gone[p:p + 50] |= part in seen
        seen.update(own)
        want[i] = bytes(np.frombuffer(data, np.uint8)[~gone])
    found = repeated_passages.remove_repeats(docs, block_bytes=2000, buckets=3).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == want
    assert all(r.n_bytes == len(r.kept) + sum(s.end - s.start for s in r.removed) for r in found)
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_larger_corpora_have_more_buckets(docs, monkeypatch):
    def merged_at_once(**limits) -> int:
        """Most distinct repeated anchors that a bucket holds."""
        tables = {}
        monkeypatch.setattr(repeated_passages, "written", lambda frame, name: tables.setdefault(name, written(frame, name)))
        kept.append({r.doc_id: bytes(r.kept) for r in repeated_passages.remove_repeats(docs, block_bytes=20_000, **limits).collect()})
        held = {}
        for row in tables["anchors"].collect():
            for bucket, values, _ in map(repeated_passages.thawed, row.anchors):
                held.setdefault(bucket, set()).update(values.tolist())
        return max(map(len, held.values()))

    written, kept = repeated_passages.written, []
    few, many = merged_at_once(buckets=2), merged_at_once(buckets=2, bucket_bytes=5000)
    assert many < few / 10 and kept[0] == kept[1]


def test_long_chains_form_one_component(spark):
    edges = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    other = spark.createDataFrame([(100, 102), (101, 102), (103, 103)], "a long, b long")
    found = {r.node: r.component for r in components.connected(edges.union(other)).collect()}
    assert found == {i: 0 for i in range(60)} | {100: 100, 101: 100, 102: 100}


def test_pieces_hold_the_tokenizers_ids_without_gaps(docs, empty):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    exact = Tokenizer.from_file(path)
    odd = docs.union(docs.sparkSession.createDataFrame([(900, "a  b<|endoftext|> c\n\n d 　e", None, None)], SCHEMA))
    rows = packing.pack(packing.token_pieces(odd, path, length=64), length=64, open_sequences=4).collect()
    want = {r.doc_id: exact.encode(r.text or "", add_special_tokens=False).ids + [2] for r in odd.collect()}
    got, places = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(got.setdefault(r.doc_id, [])) and 0 < r.length == len(r.ids) <= 64
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        got[r.doc_id] += r.ids
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert got == want
    for own in places.values():
        own.sort()
        assert [a for a, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 64
    assert packing.pack(packing.token_pieces(empty, path)).count() == 0


def test_targets_share_all_words_within_limits(spark, docs, empty):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 0), (None, 500)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a is full at 30; the rest goes to b and null by 2 to 1
    assert found == pytest.approx({"a": 30, "c": 0, "b": 1480 * 2 / 3, None: 1480 / 3})
    mixed = mixing.mix_sources(docs).collect()
    assert len(mixed) == docs.count() and all(0 <= r.copies <= 3 for r in mixed)
    assert {r.doc_id: r.copies for r in mixed} == {r.doc_id: r.copies for r in mixing.mix_sources(docs).collect()}
    assert mixing.repeated(mixing.mix_sources(docs)).count() == sum(r.copies for r in mixed)
    assert mixing.mix_sources(empty).count() == 0


def test_personal_data_spans_and_masks(spark, empty):
    # Made up for the test: none of these belongs to anybody.
    token = hashlib.sha1(b"made up").hexdigest()
    cases = {
        "é a.b@c.example.org, x@y": "email:2:19", "10.0.0.255 and 10.0.0.256": "ip:0:10",
        "4111 1111 1111 1111!": "card:0:19", "call +1 (212) 555-0100.": "phone:5:22",
        "a@b.c_d@e.f": "email:0:5,email:5:11", "1.2.3.4.5.6.7.8": "ip:0:7,ip:8:15", None: "", "": "", "+1": ""}
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(cases)], "text string, spans int")
    found = personal_data.find_personal_data(rows).select(
        "text", personal_data.listed(F.filter("spans", lambda s: s["base"])).alias("base")).collect()
    assert {r.text: r.base for r in found} == cases
    secrets = spark.createDataFrame([(f'token = "{token}" mail me@here.example.com',)] * 3, "text string")
    assert personal_data.mask_personal_data(secrets).first().text == 'token = "[SECRET]" mail [EMAIL]'
    assert personal_data.mask_personal_data(empty).count() == 0


def test_long_text_full_of_addresses(spark):
    # Made up for the test: none of these belongs to anybody.
    words = [f"é{i % 7} u{i}@host{i}.example.org" for i in range(3000)]
    text, places = " ".join(words), []
    for found in re.finditer(r"u[0-9]+@[a-z0-9.]+", text):
        places.append(f"email:{found.start()}:{found.end()}")
    rows = spark.createDataFrame([(text,)], "text string")
    assert personal_data.find_personal_data(rows).select(personal_data.listed(F.col("spans"))).first()[0] == ",".join(places)
    assert personal_data.mask_personal_data(rows).first().text == re.sub(r"u[0-9]+@[a-z0-9.]+", "[EMAIL]", text)


def test_long_keys_are_secrets(spark):
    # Made up for the test: digests of numbers, not anybody's key.
    key = "".join(hashlib.sha256(bytes([i])).hexdigest() for i in range(16))
    rows = spark.createDataFrame([(f'key = "{key}" and more',)] * 3, "text string")
    assert personal_data.mask_personal_data(rows).first().text == 'key = "[SECRET]" and more'


def test_copies_train_the_scorer_once(spark, monkeypatch):
    trained = []
    monkeypatch.setattr(quality, "train_scorer", trained.extend)
    quality.fit_quality(spark.createDataFrame([("the same text in all of these rows",)] * 200 + [("and another one",)], "text string"))
    assert len(trained) == 2


def test_classifiers_on_held_out_rows(spark, data_root, empty):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    scored = quality.score_quality(docs, quality.fit_quality(docs)).join(labels, "doc_id")
    good = F.col("quality_score") >= 0.5
    assert scored.where(good == (F.col("quality") == 1)).count() >= 0.95 * scored.count()
    toxic = toxicity.toxicity_scores(spark, f"{data_root}/sf0.01").where("held_out").join(labels, "doc_id")
    assert toxic.where("predicted = toxic").count() >= 0.9 * toxic.count()
    odd = spark.createDataFrame([(None,), ("",), ("a " * 50_000,)], "text string")
    weights, network = quality.fit_quality(odd), toxicity.fit_toxicity(docs.limit(0), labels)
    assert [r.quality_score for r in quality.score_quality(odd, weights).take(2)] == [0, 0]
    assert all(0 <= r.toxicity <= 1 for r in toxicity.score_toxicity(odd, network).collect())
    assert quality.score_quality(empty, quality.fit_quality(empty)).count() == 0


def test_every_labelled_document_teaches_toxicity(spark):
    """Each rare insult is in ten of many toxic documents. All words are made up for the test."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("bcdfghjklmnpqrstvwxz") + draw.choice("aeiou") for _ in range(4))
    common, rare = [word() for _ in range(50)], [[word() for _ in range(600)] for _ in range(2)]
    text = lambda own: " ".join([*draw.choices(common, k=6), own, *draw.choices(common, k=6)])
    rows = [(toxic, text(own)) for toxic in (0, 1) for own in rare[toxic] * 10]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, (toxic, _) in enumerate(rows)], "doc_id int, toxic int")
    new = spark.createDataFrame([(toxic, text(own)) for toxic in (0, 1) for own in rare[toxic]], "toxic int, text string")
    scored = toxicity.score_toxicity(new, toxicity.fit_toxicity(docs, labels))
    right = {r.toxic: r.n for r in scored.where((F.col("toxicity") >= 0.7) == (F.col("toxic") == 1)).groupBy("toxic").agg(
        F.count("*").alias("n")).collect()}
    assert min(right.get(0, 0), right.get(1, 0)) >= 0.97 * 600, right
