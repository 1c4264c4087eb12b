"""Toxicity of documents by a weighted grammar of abusive clauses.

Small transducers read the words of a clause and pass their marks on: one finds
insults (stems with learned weights), one threats, one the person addressed,
one negation and one reported speech. Composed, they turn each clause with an
insult or threat into one match of a kind: addressed, plain, reported or
negated. A document's score is the chance that at least one match is meant,
so its length and its harmless words don't count.

Stems are learned from labelled documents: beginnings of words that occur in
toxic documents and hardly in others, cut where a longer beginning would
explain as many documents. So inflected and compound forms that no label has
seen are matched too. How much each kind of match means is learned from the
same documents, starting from ``PRIOR``.

Defined results: a null or empty text matches nothing and gets the rate of toxic
documents without matches; documents without labels or with null labels are
scored but not learned from; without any toxic label only threats match.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chillcast.llm.tables import table

WORD = re.compile(r"\w+|[.!?;:\n]")
ENDS = frozenset(".!?;:\n")
#: The person addressed, in English, French, German and Spanish.
TARGETS = frozenset("you your yours yourself u tu toi ton ta tes vous votre du dich dir dein deine "
                    "ihr euch tú ti usted ustedes vosotros".split())
NEGATIONS = frozenset("not never no isn aren wasn don doesn ne pas jamais nicht kein keine nie "
                      "nunca jamás".split())
REPORTS = frozenset("said says called calls wrote writes quoted quote reported reports alleged "
                    "claimed dit appelé écrit sagte nannte schrieb dijo llamó escribió".split())
#: Stems of threatening verbs; they match only if someone is addressed.
THREATS = ("kill", "murder", "strangle", "stab", "tuer", "égorger", "umbringen", "erschieß",
           "matar", "asesin")
#: Chance that a match of each kind is meant, and how many documents that belief is worth.
PRIOR = {"addressed": 0.95, "plain": 0.85, "threat": 0.9, "reported": 0.4, "negated": 0.3}
PRIOR_DOCS = 2.0
#: How many words on a negation or a reporting verb reaches.
REACH = {"negated": 3, "reported": 12}
SHORTEST, LONGEST = 4, 12


@dataclass(frozen=True)
class Grammar:
    """``stems``: weight (share of toxic documents) of each beginning; ``$`` ends a word."""

    stems: dict[str, float]
    kinds: dict[str, float]
    base: float

    @cached_property
    def starts(self) -> frozenset[str]:
        """First letters of everything that can match."""
        return frozenset(s[:SHORTEST] for s in (*self.stems, *THREATS))

    def insult(self, word: str) -> float:
        """The weight of the longest learned beginning of the word, or 0."""
        ended = word + "$"
        for n in range(min(len(ended), LONGEST), SHORTEST - 1, -1):
            if weight := self.stems.get(ended[:n]):
                return weight
        return 0.0

    def matches(self, text: str) -> list[tuple[str, float]]:
        """The kind and weight of every clause with an insult or a threat."""
        text = text.lower()
        words = WORD.findall(text)
        starts = self.starts
        hits = [i for i, w in enumerate(words)
                if w[:SHORTEST] in starts or len(w) < SHORTEST and (w + "$")[:SHORTEST] in starts]
        found, done = [], -1
        for i in hits:
            if i < done:
                continue
            first = i
            while first and words[first - 1] not in ENDS:
                first -= 1
            done = i
            while done < len(words) and words[done] not in ENDS:
                done += 1
            if match := self.clause(words[first:done]):
                found.append(match)
        return found

    def clause(self, words: list[str]) -> tuple[str, float] | None:
        """Runs the composed transducers over one clause; its weightiest match."""
        negated = reported = -99
        addressed = not TARGETS.isdisjoint(words)
        best = None
        for i, word in enumerate(words):
            if word in NEGATIONS:
                negated = i
            elif word in REPORTS:
                reported = i
            weight, kind = self.insult(word), "addressed" if addressed else "plain"
            if not weight and addressed and word.startswith(THREATS):
                weight, kind = 1.0, "threat"
            if not weight:
                continue
            if i - negated <= REACH["negated"]:
                kind = "negated"
            elif i - reported <= REACH["reported"]:
                kind = "reported"
            if best is None or weight * self.kinds[kind] > best[1] * self.kinds[best[0]]:
                best = kind, weight
        return best

    def score(self, text: str) -> float:
        """Chance that some match is meant, at least the rate of documents without one."""
        innocent = 1.0
        for kind, weight in self.matches(text):
            innocent *= 1 - weight * self.kinds[kind]
        return max(self.base, 1 - innocent)


def beginnings(text: str) -> set[str]:
    """All beginnings of the text's words, the whole words marked by a final ``$``."""
    words = {w + "$" for w in WORD.findall(text.lower())}
    return {w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)}


def choose_stems(counts: dict[str, tuple[int, int]], least_docs: int = 4,
                 least_share: float = 0.9) -> dict[str, float]:
    """Beginnings that mark toxic documents. ``counts``: toxic and other documents of each.

    A beginning is passed over if one letter more explains nearly as many
    documents, and if a shorter one has been taken.
    """
    longer = Counter()
    for stem, (toxic, _) in counts.items():
        longer[stem[:-1]] = max(longer[stem[:-1]], toxic)
    taken: dict[str, float] = {}
    for stem in sorted(counts, key=lambda s: (len(s), s)):
        toxic, other = counts[stem]
        share = toxic / (toxic + other)
        if (toxic >= least_docs and share >= least_share and longer[stem] < 0.98 * toxic
                and not any(stem[:n] in taken for n in range(SHORTEST, len(stem)))):
            taken[stem] = share
    return taken


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_docs: int = 20_000) -> Grammar:
    """The grammar that the labelled documents teach.

    Learns from about ``max_docs`` labelled documents, chosen by a hash of the
    id. Counts are gathered by partition and summed by Spark; the driver gets
    only beginnings seen in several toxic documents and in few others.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(
        F.max(label_col).alias("toxic"))
    share = min(1.0, max_docs / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20))))
    sample = F.broadcast(chosen) if share < 1 or max_docs <= 100_000 else chosen
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        sample, "id").select("text", F.col("toxic").cast("int").alias("toxic"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                seen[toxic].update(beginnings(text or ""))
                seen[toxic][""] += 1
        stems = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_pydict({
            "stem": pa.array(stems, pa.string()),
            "toxic": pa.array([seen[1][s] for s in stems], pa.int64()),
            "other": pa.array([seen[0][s] for s in stems], pa.int64())})

    summed = texts.mapInArrow(count, "stem string, toxic long, other long").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    counts = {r.stem: (r.toxic, r.other) for r in summed.where(
        "stem = '' or toxic >= 4 and toxic >= 4 * other").collect()}
    toxic, other = counts.pop("", (0, 0))
    first = Grammar(choose_stems(counts), PRIOR, 0.0)

    def kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                found = {kind for kind, _ in first.matches(text or "")}
                seen[found.pop() if len(found) == 1 else "several" if found else "none", label] += 1
        yield pa.RecordBatch.from_pydict({
            "kind": pa.array([k for k, _ in seen], pa.string()),
            "toxic": pa.array([t for _, t in seen], pa.int64()),
            "n": pa.array(list(seen.values()), pa.int64())})

    found = Counter()
    for r in texts.mapInArrow(kinds, "kind string, toxic long, n long").groupBy(
            "kind", "toxic").agg(F.sum("n").alias("n")).collect():
        found[r.kind, r.toxic] = r.n
    meant = {k: (found[k, 1] + PRIOR_DOCS * p) / (found[k, 0] + found[k, 1] + PRIOR_DOCS)
             for k, p in PRIOR.items()}
    none = found["none", 0] + found["none", 1]
    return Grammar(first.stems, meant, found["none", 1] / none if none else 0.0)


def score(docs: DataFrame, grammar: Grammar, id_col: str = "doc_id", text_col: str = "text"
          ) -> DataFrame:
    """The id and ``score`` of every document."""
    key = docs.schema[id_col].dataType.simpleString()

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([grammar.score(t) for t in texts], pa.float64())],
                names=[id_col, "score"])

    return docs.select(id_col, text_col).mapInArrow(rate, f"`{id_col}` {key}, score double")


def below(docs: DataFrame, grammar: Grammar, limit: float, text_col: str = "text") -> DataFrame:
    """The documents that score less than ``limit``, with all their columns."""
    @F.pandas_udf("double")
    def rate(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: grammar.score(t or ""))

    return docs.where(rate(F.coalesce(F.col(text_col), F.lit(""))) < limit)


def held_out(id_col: str = "doc_id") -> Column:
    """A third of all documents, by their ids' checksums, is never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document; ``predicted`` is 1 from a score of 0.7 on."""
    docs = table(spark, root, "documents")
    grammar = learn(docs, table(spark, root, "labels").where(~held_out()))
    return score(docs, grammar).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
