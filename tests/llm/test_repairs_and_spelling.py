"""Token counts, conversation repair and spelling variants against plain Python."""

from __future__ import annotations

import collections
import heapq
import os
import random

import pytest

from stratus.llm import conversations, spelling, token_counts
from stratus.llm.conversations import MAY_END, START, Costs, cheapest_edits, edits

# Made-up texts: repeated, empty, null, with special strings and odd white space.
TEXTS = ["The cat sat.", "The cat sat.", None, "", " \n\t x  y", "<|endoftext|> end", "é" * 900, "a b c " * 300, "naïve 東京 😀"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(spark, scratch, monkeypatch, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".json"):
        from tokenizers import Tokenizer
        library = Tokenizer.from_file(path)
        count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    else:
        import sentencepiece
        count = lambda text: len(sentencepiece.SentencePieceProcessor(model_file=path).encode(text))
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")
    want = {i: (len((t or "").encode()), count(t or ""), count(t or "") > 512) for i, t in enumerate(TEXTS)}
    encoded = []
    encode = token_counts.encode
    monkeypatch.setattr(token_counts, "encode", lambda texts, path: encoded.append(texts.count()) or encode(texts, path))
    for _ in range(2):
        found = token_counts.count_tokens(docs, path, f"{scratch}/cache").collect()
        assert {r.doc_id: tuple(r)[1:] for r in found} == want
    assert encoded == [len({t or "" for t in TEXTS}), 0]
    assert token_counts.count_tokens(docs.limit(0), path, f"{scratch}/cache").count() == 0


def shortest(turns: str, costs: Costs) -> tuple[int, str]:
    """The least (cost, edits) by visiting all places in that order."""
    ahead, seen = [(0, "", 0, START)], set()
    while True:
        cost, audit, at, before = heapq.heappop(ahead)
        if at == len(turns) and MAY_END[before]:
            return cost, audit
        if (at, before) not in seen:
            seen.add((at, before))
            for letter, price, on, then in edits(turns, at, before, costs):
                heapq.heappush(ahead, (cost + price, audit + letter, on, then))


def test_cheapest_edits_are_optimal():
    draw = random.Random(1)
    for number in range(4000):
        turns = "".join(draw.choice("uuuaaasx ") + draw.choice("     bdt") for _ in range(draw.randint(0, 9)))
        costs = Costs(draw.randint(0, 4), draw.randint(0, 4), draw.randint(1, 4), draw.randint(0, 4)) if number % 2 else Costs()
        assert cheapest_edits(turns, costs) == shortest(turns, costs), (turns, costs)


def test_conversations_are_repaired(spark):
    """Made-up turns: a repeated one, a cut-off one, nulls, gaps."""
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 2, "assistant", "Hello!"),
            (2, 0, "user", "Why?"), (2, 3, "user", "Because."), (3, 0, "assistant", " \n"), (4, None, None, None),
            (None, 0, "user", "A?"), (None, 1, "assistant", "B.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, None)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:8] for r in conversations.repair_report(turns, ids).collect()}
    assert found == {1: (0, 0, 1, 0, 1, 2, "KKKD"), 2: (2, 0, 0, 0, 1, 1, "KR"), 3: (0, 1, 0, 0, 0, 2, "D"),
                     4: (0, 1, 0, 0, 0, 2, "D"), 5: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 0, "KK")}
    plans = conversations.repair_plans(turns)
    repaired = conversations.repaired_turns(turns, plans).where("conv_id = 2").orderBy("position").collect()
    assert [(r.role, r.text) for r in repaired] == [("user", "Why?"), ("assistant", "Because.")]
    assert conversations.repair_report(turns.limit(0)).count() == 0


def near(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_forms_equal_all_pairs(spark):
    draw = random.Random(2)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(7, 9))) for _ in range(300)}
    words |= {"a" * n for n in range(7, 20)} | {"x" * 3000 + "y", "x" * 3000 + "z", "x" * 3001}
    counts = {w: draw.choice([2, 3, 30, 400]) for w in words}
    found = spelling.spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long"), 7)
    form, others = {}, {w: [v for v in words if near(w, v)] for w in words}
    for w in words:
        best = min(others[w], key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * counts[w]:
            form[w] = best
    want = collections.Counter()
    for w in words:
        root = w
        while root in form:
            root = form[root]
        want[w, form.get(w), root, counts[w], len(others[w]), counts.get(form.get(w))] += 1
    assert collections.Counter(map(tuple, found.collect())) == want


def test_words_are_runs_of_letters(spark):
    texts = ["Straßen-Bahnhof ÉCOLIERS straßen", None, "", "abcdefg1ABCDEFG×", "日本abcdefg"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == {
        "straßen": 2, "bahnhof": 1, "École"[:1] + "coliers": 1, "abcdefg": 2, "abcdefg×": 1}
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
