"""Find and mask personal data in texts, with DataFrame functions only.

Patterns propose candidate spans. Strict e-mail addresses, IPv4 addresses, card
numbers and phone numbers always count. Secrets (long hexadecimal strings) and
account numbers (card-like numbers without a valid check digit) are doubtful,
so several weak labelers vote on every candidate: a strict pattern, a gazetteer
of known prefixes and endings, the words before the span, and its surroundings.
Expectation-maximisation over the counts of all vote patterns estimates how
reliable each labeler is; the posteriors train a logistic span classifier,
which then decides on the doubtful spans.

The vote patterns of a corpus are at most a few hundred whatever its size, so
only their counts reach the driver. Texts never move between executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.tables import written

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "secret", "account")

# A run of name characters is tried from its start only, or from the end of
# the previous match, so long runs take linear time.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
         r"(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
DIGITS = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
SECRET = r"(?<![0-9A-Za-z])[0-9A-Fa-f]{24,}+(?![0-9A-Za-z])"

#: Common endings of domains, issuer digits of cards, calling codes.
DOMAIN_ENDINGS = ("com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu")
CARD_ISSUERS = r"^(?:3[0-9]|4|5[1-5]|2[2-7]|6)"
CALLING_CODES = r"^\+(?:1|7|2[07]|3[0-469]|4[0-13-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
#: Words that announce personal data, by kind.
CUES = {
    "email": r"(?i)mail|contact|write|kontakt|correo|courriel",
    "ip": r"(?i)\bip\b|host|server|address|adresse",
    "card": r"(?i)card|visa|credit|karte|carte|tarjeta",
    "phone": r"(?i)phone|tel|call|fax|mobil",
    "secret": r"(?i)token|key|secret|passw|credential|auth",
    "account": r"(?i)account|iban|konto|compte|cuenta|card|customer",
}
CONTEXT = 24  # characters before a span in which a cue counts
BLOCK = 128  # long texts and lists are handled in pieces of this size
LABELERS = ("pattern", "gazetteer", "context", "surroundings")
FEATURES = ("kind", *LABELERS, "size")


def let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), then)[0]


def before_each(numbers: Column, join) -> Column:
    """For each of ``numbers``, all before it joined by ``join`` (a sum or the
    greatest), 0 for the first. Whole blocks are joined once, so the time follows
    the length of the array."""
    def all_of(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), join)

    def walk(values: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int")),
                             lambda b: all_of(F.slice(values, b * BLOCK + 1, F.lit(BLOCK))))
        starts = let(blocks, lambda done: F.transform(done, lambda _, b: all_of(F.slice(done, F.lit(1), b))))
        return let(starts, lambda first: F.transform(values, lambda _, i: join(
            F.get(first, F.floor(i / BLOCK).cast("int")), all_of(F.slice(values, i - i % BLOCK + 1, i % BLOCK)))))

    return let(numbers, walk)


def blocks_of(text: Column) -> Column:
    """The text in pieces of ``BLOCK`` code points, for ``cut``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), 0)


def cut(blocks: Column, start: Column, end: Column) -> Column:
    """Code points ``start`` to ``end`` of a text in blocks. Only the blocks that
    hold them are read, where ``substring`` counts from the start of the text."""
    first = F.floor(start / BLOCK).cast("int")
    held = F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
    return F.substring(F.array_join(held, ""), start - first * BLOCK + 1, end - start)


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right: array of ``(start, end, value)``, in
    code points, the end exclusive. The gaps between matches give their places."""
    def places(found: Column, gaps: Column) -> Column:
        steps = F.transform(found, lambda value, i: F.get(gaps, i) + F.length(value))
        return let(before_each(steps, lambda a, b: a + b), lambda before: F.transform(found, lambda value, i: F.struct(
            (F.get(before, i) + F.get(gaps, i)).alias("start"),
            (F.get(before, i) + F.get(gaps, i) + F.length(value)).alias("end"), value.alias("value"))))

    # found and gaps are bound once, not once a match
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), 0), F.transform(F.split(text, pattern, -1), F.length)
    return F.when(text.rlike(pattern), let(found, lambda f: let(gaps, lambda g: places(f, g)))).otherwise(
        F.array().cast("array<struct<start:int,end:int,value:string>>"))


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of those before it."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def vote(yes: Column, no: Column | None = None) -> Column:
    """1, -1 or 0 (no opinion)."""
    chosen = F.when(yes, 1)
    return (chosen.when(no, -1).otherwise(0) if no is not None else chosen.otherwise(-1)).cast("tinyint")


def candidates(text: Column) -> Column:
    """Candidate spans of one text with the labelers' votes."""
    return let(blocks_of(text), lambda blocks: judged_spans(text, blocks))


def judged_spans(text: Column, blocks: Column) -> Column:
    def spans(pattern: str, describe) -> Column:
        return F.transform(matches(text, pattern), describe)

    def span(m: Column, kind: str | Column, base: Column, strict: Column, known: Column) -> Column:
        before = cut(blocks, F.greatest(m["start"] - CONTEXT, F.lit(0)), m["start"])
        around = F.concat(cut(blocks, F.greatest(m["start"] - 1, F.lit(0)), m["start"]), cut(blocks, m["end"], m["end"] + 1))
        cue = F.lit(False)
        for name, words in CUES.items():
            cue = cue | ((F.lit(kind) if isinstance(kind, str) else kind) == name) & before.rlike(words)
        return F.struct(
            (F.lit(kind) if isinstance(kind, str) else kind).alias("kind"),
            m["start"].alias("start"), m["end"].alias("end"), base.alias("base"),
            vote(strict).alias("pattern"), vote(known).alias("gazetteer"),
            vote(cue, before.rlike(r"(?i)version|licen|isbn|page")).alias("context"),
            vote(~around.rlike(r"[0-9A-Za-z_/=]")).alias("surroundings"),
            F.least(F.floor((m["end"] - m["start"]) / 8), F.lit(5)).cast("tinyint").alias("size"))

    def email(m: Column) -> Column:
        return span(m, "email", F.lit(True), m["value"].rlike(r"^[^.].*\.[A-Za-z]{2,}$"),
                    F.substring_index(m["value"], ".", -1).isin(*DOMAIN_ENDINGS))

    def ip(m: Column) -> Column:
        fits = F.forall(F.split(m["value"], r"\."), lambda part: part.cast("double") <= 255)
        return span(m, "ip", fits, fits, ~m["value"].rlike(r"^(?:0|127|255)\."))

    def number(m: Column) -> Column:
        digits = F.regexp_replace(m["value"], r"[\x20-]", "")
        fits = F.length(digits).between(12, 19)
        valid = F.when(fits, passes_luhn(digits)).otherwise(False)
        return F.when(fits, span(m, F.when(valid, "card").otherwise("account"), valid, valid,
                                 digits.rlike(CARD_ISSUERS)))

    def phone(m: Column) -> Column:
        fits = F.length(F.regexp_replace(m["value"], r"[^0-9]", "")).between(9, 15)
        return span(m, "phone", fits, m["value"].rlike(r"^\+[0-9]{1,3}[\x20.(-]"), m["value"].rlike(CALLING_CODES))

    def secret(m: Column) -> Column:
        size = F.length(m["value"])
        return span(m, "secret", F.lit(False), size.isin(32, 40, 48, 64, 96, 128, 256, 512, 1024),
                    m["value"].rlike(r"[0-9]") & m["value"].rlike(r"[A-Fa-f]"))

    found = F.concat(spans(EMAIL, email), spans(IP, ip), spans(DIGITS, number), spans(PHONE, phone),
                     spans(SECRET, secret))
    # A failed strict check drops e-mails, IPs and phones; secrets and accounts stay doubtful.
    return F.filter(found, lambda s: s.isNotNull() & (s["base"] | s["kind"].isin("secret", "account")))


def reliabilities(patterns: list[tuple[tuple, int]], rounds: int = 50) -> list[float]:
    """Posterior of each vote pattern by expectation-maximisation.

    ``patterns`` holds (features, count). Each labeler has, for personal data
    and for other spans, a probability of each of its votes; labelers are
    independent given the truth. The start takes votes at face value.
    """
    n = len(LABELERS)
    posterior = [1 / (1 + math.exp(-sum(f[1:1 + n]))) for f, _ in patterns]
    for _ in range(rounds):
        prior, votes = {}, [[{v: 1.0 for v in (-1, 0, 1)} for _ in range(n)] for _ in range(2)]
        for (features, count), p in zip(patterns, posterior):
            yes, all_ = prior.get(features[0], (1.0, 2.0))
            prior[features[0]] = (yes + p * count, all_ + count)
            for i in range(n):
                votes[1][i][features[1 + i]] += p * count
                votes[0][i][features[1 + i]] += (1 - p) * count
        posterior = []
        for features, _ in patterns:
            yes, all_ = prior[features[0]]
            odds = math.log(yes / (all_ - yes))
            for i in range(n):
                a, b = votes[1][i], votes[0][i]
                odds += math.log(a[features[1 + i]] / sum(a.values()) * sum(b.values()) / b[features[1 + i]])
            posterior.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
    return posterior


def span_classifier(patterns: list[tuple[tuple, int]], steps: int = 300) -> dict[tuple, float]:
    """Weights of (feature, value) of a logistic classifier trained on the
    posteriors, each pattern counting by the logarithm of its frequency."""
    targets = reliabilities(patterns)
    weights: dict[tuple, float] = {}
    scale = sum(math.log1p(count) for _, count in patterns) or 1.0
    for _ in range(steps):
        slope: dict[tuple, float] = {}
        for (features, count), target in zip(patterns, targets):
            z = sum(weights.get(x, 0.0) for x in zip(FEATURES, features))
            miss = (target - 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))) * math.log1p(count) / scale
            for x in zip(FEATURES, features):
                slope[x] = slope.get(x, 0.0) + miss
        for x, s in slope.items():
            weights[x] = weights.get(x, 0.0) * 0.999 + 2.0 * s
    return weights


def find_personal_data(docs: DataFrame, threshold: float = 0.5, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (only its columns ``keep``, if given) with ``spans``: array of
    ``(kind, start, end, base, score)``.

    Spans are sorted by start, then by KINDS; start and end count code points.
    ``base`` marks the strict kinds, which stay whatever their score. A null
    or empty text has no spans. An existing column ``spans`` is replaced.

    Texts are searched once: their candidates are stored, then counted to train
    the classifier and read again to be scored.
    """
    found = candidates(F.coalesce("text", F.lit(""))).alias("spans")
    kept_columns = [F.col(f"`{name}`") for name in keep or docs.columns if name != "spans"]
    stored = written(docs.select(*kept_columns, found), "personal-data-candidates")
    votes = (stored.select(F.explode("spans").alias("c"))
             .groupBy(*[F.col("c")[f].alias(f) for f in FEATURES]).count().collect())
    weights = span_classifier(sorted((tuple(row[f] for f in FEATURES), row["count"]) for row in votes))

    def score(c: Column) -> Column:
        total = F.lit(0.0)
        for (feature, value), weight in sorted(weights.items(), key=str):
            total = total + F.when(c[feature] == F.lit(value), F.lit(weight)).otherwise(0.0)
        return F.struct(
            c["start"].alias("start"),
            F.array_position(F.array(*map(F.lit, KINDS)), c["kind"]).cast("int").alias("rank"),
            c["end"].alias("end"), c["kind"].alias("kind"), c["base"].alias("base"),
            (1 / (1 + F.exp(-total))).alias("score"))

    scored = F.transform("spans", score)
    kept = F.array_sort(F.filter(scored, lambda s: s["base"] | (s["score"] >= threshold)))
    return stored.withColumn("spans", F.transform(kept, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        s["base"].alias("base"), s["score"].alias("score"))))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of
    overlapping spans the first names the kind."""
    def replaced(blocks: Column, ends: Column, done: Column) -> Column:
        parts = F.transform(spans, lambda s, i: F.when(s["start"] >= F.get(done, i), F.concat(
            cut(blocks, F.get(done, i), s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(""))
        return F.concat(F.array_join(parts, ""), cut(blocks, F.array_max(ends), F.length(text)))

    ends = F.transform(spans, lambda s: s["end"])
    before = before_each(ends, lambda a, b: F.greatest(a, b))
    whole = let(blocks_of(text), lambda blocks: let(before, lambda done: replaced(blocks, ends, done)))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def mask_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; null texts stay null."""
    return find_personal_data(docs, threshold).withColumn("text", masked(F.col("text"), F.col("spans"))).drop("spans")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by strict kind, the places, and
    a digest of the strict spans to compare runs."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"), keep=["doc_id"])
    # exploding a one-element array keeps the optimiser from repeating the search per column
    once = found.select("doc_id", F.explode(F.array("spans")).alias("spans"))
    base = F.filter("spans", lambda s: s["base"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")

    return once.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:4]],
                       F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
