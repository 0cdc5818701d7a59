"""Group the spelling variants of a corpus's words around their usual forms.

Two words are near if one inserted, deleted or replaced letter leads from one to
the other. Near words are found by walking a trie of all words with all words at
once: a frontier of (word, position, node, edits) states is joined with the
table of the trie's edges, level by level. Unbranched paths are single edges, so
the number of levels follows the branching of the trie, not the longest word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.tables import slices, written
from stratus.llm.words import LOWER, text_bytes

LATIN = 0xC3  # first byte of U+00C0 to U+00FF in UTF-8
#: Byte classes: 1 for ASCII letters, 2 for the first byte of the others.
LETTERS = bytes(1 if chr(b).isascii() and chr(b).isalpha() else 2 if b == LATIN else 0 for b in range(256))


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF in all texts:
    all bytes with A-Z in lower case, the texts' limits, and the runs' starts
    and ends."""
    raw, limits = text_bytes(texts)
    text = raw.tobytes()
    classes = np.frombuffer(text.translate(LETTERS), np.uint8)
    inside = classes > 0
    inside[1:] |= classes[:-1] == 2
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    borders = limits[(limits > 0) & (limits < len(raw))]
    opens[borders] = inside[borders]
    closes[borders - 1] = inside[borders - 1]
    return np.frombuffer(text.translate(LOWER.tobytes()), np.uint8), limits, np.flatnonzero(opens), np.flatnonzero(closes) + 1


def gathered(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given byte ranges, which are in order and apart, as strings."""
    change = np.zeros(len(data) + 1, np.int8)
    change[starts] += 1
    change[ends] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8).view(bool)
    limits = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(limits), pa.py_buffer(data[inside]))


def count_words(docs: DataFrame, letters: int = 7) -> DataFrame:
    """``word, n`` for words of at least ``letters`` letters in the texts of
    ``docs``; a null text has none. Each batch is counted before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, _, starts, ends = letter_runs(batch.column("text"))
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            long = characters[ends] - characters[starts] >= letters
            counts = gathered(data, starts[long], ends[long]).value_counts()
            yield pa.RecordBatch.from_arrays(counts.flatten(), names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def shared_letters(a: str, b: str) -> int:
    """Length of the longest common prefix."""
    n = min(len(a), len(b))
    return next((i for i in range(n) if a[i] != b[i]), n)


def letter_bit(letter: str) -> int:
    """A letter's place in a 64-bit set; letters may share one."""
    bit = 1 << ord(letter) % 64
    return bit - (1 << 64) if bit >> 63 else bit


def trie_edges(words: DataFrame) -> DataFrame:
    """Edges of the tries below the roots of ``words`` (``root, word, n``).

    One row per edge: ``parent, label, child``, the letters that follow the
    child as a bit set, and the word that ends there with its ``n``, if any. A
    root's node is called like the root. Words are read in order, so a task
    holds the path of one word only.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        task, nodes, last_root, last = TaskContext.get().partitionId(), 0, None, ""
        path: list[list] = []  # nodes of the last word: depth, name, next letters, n if a word ends there
        edges: list[tuple] = []

        def leave(depth: int) -> None:
            """Finish the nodes of the last word below ``depth``."""
            nonlocal nodes
            while path[-1][0] > depth:
                below, child, following, n = path.pop()
                if path[-1][0] < depth:
                    nodes += 1
                    path.append([depth, f"{task}.{nodes}", 0, None])
                label = last[path[-1][0]:below]
                path[-1][2] |= letter_bit(label[0])
                edges.append((path[-1][1], label, child, following, None if n is None else last[:below], n))

        for batch in batches:
            for root, word, n in zip(*(column.to_pylist() for column in batch.columns)):
                if root != last_root:
                    if path:
                        leave(path[0][0])
                    path, last_root = [[len(root) - 1, root, 0, None]], root
                else:
                    leave(shared_letters(last, word))
                nodes, last = nodes + 1, word
                path.append([len(word), f"{task}.{nodes}", 0, n])
            yield table(edges)
            edges.clear()
        if path:
            leave(path[0][0])
            yield table(edges)

    def table(edges: list[tuple]) -> pa.RecordBatch:
        types = [pa.string()] * 3 + [pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*edges) if edges else [()] * 6, types)],
                                          names=["parent", "label", "child", "following", "end", "end_n"])

    return words.select("root", "word", "n").repartition("root").sortWithinPartitions("root", "word").mapInArrow(
        build, "parent string, label string, child string, following long, end string, end_n long")


def moves(rest: Column, label: Column, edits: Column) -> Column:
    """How the rest of a word can follow an edge: an array of letters used up and
    edits made by then.

    The edit is where the two words first differ. There the other word has a
    greater letter or an added one, so each pair is met from one side.
    """
    size = F.length(label)
    way = lambda used, made: F.struct(used.alias("used"), made.alias("edits"))
    replaced, added, nothing = way(size, F.lit(1)), way(size - 1, F.lit(1)), F.lit(None)
    same, shorter = F.left(rest, size), F.left(rest, size - 1)
    one_off = lambda part: F.levenshtein(part, label, 1) == 1
    return (F.when(F.startswith(rest, label), F.array(way(size, edits)))
            .when(size == 1, F.array(F.when((rest != "") & (rest < label), replaced).otherwise(nothing), added))
            .otherwise(F.array(
                F.when((F.length(same) == size) & (same < label) & one_off(same), replaced).otherwise(nothing),
                F.when((F.length(shorter) == size - 1) & one_off(shorter), added).otherwise(nothing))))


def near_words(words: DataFrame, letters: int) -> DataFrame:
    """All ordered pairs of near words in ``words`` (``word, n``, each word
    once, of at least ``letters`` letters): ``word, n, near, near_n``.

    Two near words share their first half or their last half. So words are
    walked from both ends, and edits come in the second half of a walk only,
    where few branches are left. Walks start below the first ``letters // 2``
    letters, which spreads them over many roots.
    """
    walks = words.select(F.lit(">").alias("way"), "word", "n").unionByName(
        words.select(F.lit("<").alias("way"), F.reverse("word").alias("word"), "n"))
    walks = written(walks.withColumn("root", F.concat("way", F.left("word", F.lit(letters // 2)))), "words-both-ways")
    edges = written(trie_edges(walks), "trie-edges")
    frontier = walks.select(
        "way", "word", "n", F.lit(letters // 2).alias("position"), F.expr(f"substring(word, {letters // 2 + 1})").alias("rest"),
        F.col("root").alias("node"), F.lit(0).alias("edits"))
    edited_here = F.col("position") + F.length("label") > F.expr("length(word) div 2")
    can_follow = F.startswith("rest", "label") | ((F.col("edits") == 0) & edited_here)
    goes_on = F.when(F.col("rest") == "", F.col("end").isNotNull()).otherwise(
        F.col("following").bitwiseAND(F.expr("shiftleft(1L, ascii(rest) % 64)")) != 0)
    found = None
    while found is None or not frontier.isEmpty():
        onward = frontier.join(edges, (F.col("node") == F.col("parent")) & can_follow).select(
            "*", F.explode(moves(F.col("rest"), F.col("label"), F.col("edits"))).alias("move")).filter("move is not null")
        reached = onward.select(
            "way", "word", "n", (F.col("position") + F.col("move.used")).alias("position"),
            F.expr("substring(rest, move.used + 1)").alias("rest"), F.col("child").alias("node"),
            F.col("move.edits").alias("edits"), "following", "end", "end_n").filter((F.col("edits") == 0) | goes_on)
        reached = written(reached.drop("following"), "trie-frontier")
        done = reached.filter("edits = 1 and rest = ''")
        found = done if found is None else found.unionByName(done)
        frontier = reached.filter("edits = 0 or rest != ''").drop("end", "end_n")
    forward = lambda name: F.when(F.col("way") == ">", F.col(name)).otherwise(F.reverse(name))
    pairs = found.select(forward("word").alias("word"), "n", forward("end").alias("near"), F.col("end_n").alias("near_n")).distinct()
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                          F.col("word").alias("near"), F.col("n").alias("near_n")))


def spelling_forms(words: DataFrame, letters: int, dominance: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words``
    (``word, n``, each word once, of at least ``letters`` letters).

    A word's form is its most frequent near word (of equals, the first in code
    point order), if that occurs ``dominance`` times as often. ``root`` is where
    following forms ends, the word itself if it has no form.
    """
    words = written(words.select("word", "n"), "counted-words")
    first = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("word"), F.col("near_n").alias("n")))
    near = near_words(words, letters).groupBy("word").agg(F.count("*").alias("n_near"), first.alias("best"))
    usual = F.col("best.n") >= dominance * F.col("n")
    forms = written(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.n")).alias("form_n")), "spelling-forms")
    # each step goes to a word at least ``dominance`` times as frequent, so few steps lead to the end
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    onward = roots.select(F.col("word").alias("at"), F.col("root").alias("next"))
    more = True
    while more:
        roots = written(roots.join(onward, F.col("root") == F.col("at"), "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        more = not roots.filter("moved").isEmpty()
        roots = roots.drop("moved")
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, letters: int = 7, occurrences: int = 2) -> DataFrame:
    """``spelling_forms`` of the words in ``docs`` (``text``) that have at least
    so many letters and occur at least so often."""
    return spelling_forms(count_words(docs, letters).filter(F.col("n") >= occurrences), letters)
