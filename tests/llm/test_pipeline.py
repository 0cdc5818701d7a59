"""Every stage of the corpus pipeline on small tables with odd rows."""

from __future__ import annotations

import os

import corpus_pipeline
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratus.llm.packing import TextTokenizer

PROSE = ("The river was low that year, and the boats lay on the sand until the rain came in from the hills. "
         "People said that it had been worse before, but nobody could tell when, and so they waited.")
#: Names that operators use for their own columns.
CLASHES = ("quality_score", "row_number", "spans", "size", "seed", "copy", "copies", "rate", "target", "component_id", "n")


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: prose, copies, repeated rows, nulls and contact data."""
    texts = [f"{PROSE} Number {i} of the {i * 7} letters in the {i % 5}th box was lost." * (1 + i % 3) for i in range(12)]
    texts += [texts[0], texts[1] + " Again.", "write to jo@example.org or call +49 30 1234567 now. " + PROSE[::-1], None, "", "??"]
    rows = [(i, t, ["a", "b", None][i % 3], len(t or "")) for i, t in enumerate(texts)] + [(None, texts[2], "a", 5), (3, texts[3], "b", 5)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    return frame.withColumns({name: F.lit(7) for name in CLASHES}).repartition(3).cache()


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_any_columns_and_no_rows(spark, docs, name, stage):
    rows = stage(spark, docs, "").collect()
    assert stage(spark, docs.limit(0), "").count() == 0
    if name == "best-fit packing":
        assert sum(r.piece == 0 for r in rows) == docs.count()
        return
    assert [*rows[0].asDict()] == docs.columns
    assert {r[c] for r in rows for c in CLASHES} == {7}


def test_one_row_of_each_group_stays(spark, docs):
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    texts = [r.text for r in kept]
    assert len([t for t in texts if t]) == len({t for t in texts if t})
    assert None in texts and "" in texts


def test_masking_updates_the_length(spark, docs):
    for row in corpus_pipeline.mask_people(spark, docs, "").collect():
        assert "example.org" not in (row.text or "")
        assert row.text is None or row.n_chars == len(row.text)


def test_long_texts_reach_workers_in_small_batches(spark, monkeypatch):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    monkeypatch.setattr(corpus_pipeline, "packed_ids", lambda docs, path: docs.mapInArrow(sizes, "size long"))
    docs = spark.range(0, 600, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 10_000).alias("text"))
    found = [r["size"] for r in corpus_pipeline.pack_sequences(spark, docs, "").collect()]
    assert sum(found) >= 600 * 50_000 and max(found) < 5_000_000


def test_second_tokenizer_is_loaded_for_special_tokens_only():
    words = TextTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert words.ids("plain words") and "exact" not in vars(words)
    assert words.ids("<|endoftext|>") and "exact" in vars(words)


def test_run_returns_packed_sequences(spark, data_root):
    rows = corpus_pipeline.run(spark, f"{data_root}/sf0.001").collect()
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for (a, start, size), (b, then, _) in zip(places, places[1:]):
        assert then == (start + size if a == b else 0)
    assert corpus_pipeline.working_tables == []
