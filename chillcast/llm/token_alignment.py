"""Which tokens of two tokenizers cover the same text, and how often they do so in a corpus.

Both tokenizers say where in the text their tokens lie. Those places are exact
between characters, so they give coarse cuts; tokens that end inside a
character, such as single bytes, are placed by the bytes that they stand for.
Places where tokens of both end at once cut the tokens into groups, and two
tokens are linked wherever their bytes overlap. No token of either reaches over
the end of a word into the space after it, so each different word is aligned
once and then looked up.

How many documents hold a linked pair of ids is counted over the corpus, then
looked up for each document. Documents are dealt into chunks of bounded size,
and each chunk looks up its different pairs once, so common pairs are few rows
however many documents hold them, and a task holds one chunk.

Defined results: texts that are null or empty, and those that one of the
tokenizers doesn't give back byte by byte, have no tokens and no links; the
strings of special tokens are ordinary text; equal texts and repeated ids count
as a document each; other columns are ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chillcast.llm.packing import _byte_of_symbol
from chillcast.llm.tables import table
from chillcast.session import work_path

#: Between a word and the space before the next one.
WORD_END = re.compile(r"(?<=\S)(?= \s*\S)")
#: Characters of text that are aligned at a time, and of words that are remembered.
AT_ONCE, REMEMBERED = 2_000_000, 4_000_000


class Aligned(NamedTuple):
    """A word: its groups as ``a1,a2|b1;a3|b2``, its linked ids, and its numbers of tokens.

    A link is the first tokenizer's id times 2^32 plus the second's.
    """

    groups: str
    links: bytes
    n_a: int
    n_b: int


def token_ends(text: str, lead: int, ids: list[int], spans: list[tuple[int, int]],
               tokens: list[bytes]) -> list[int]:
    """The byte at which each token ends, in ``text`` after ``lead`` further bytes.

    ``spans``: the characters that each token covers. The end of a span is exact unless the span
    is empty, or the next one is empty or begins before that end: then both tokens share a
    character, and the bytes that the token stands for tell its end.
    """
    places: Sequence[int] = range(len(text) + 1)
    if not text.isascii():
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        widths = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        places = [0, *np.cumsum(widths).tolist()]
    ends, end = [], 0
    for i, (first, last), (after, until) in zip(ids, spans, [*spans[1:], (len(text), len(text) + 1)]):
        exact = first < last <= after < until
        end = places[last] + lead if exact else end + len(tokens[i])
        ends.append(end)
    return ends


class WordAligner:
    """Aligns the tokens of a byte-level tokenizer with those of a SentencePiece model."""

    def __init__(self, byte_tokenizer: str, sentence_model: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(byte_tokenizer), SentencePieceProcessor(
            model_file=sentence_model)
        self.a.encode_special_tokens = True
        to_byte = _byte_of_symbol()
        named = {i: t for t, i in self.a.get_vocab(with_added_tokens=True).items()}
        self.a_tokens = [bytes(to_byte.get(c, 0) for c in named.get(i, ""))
                         for i in range(max(named) + 1)]
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError(f"{sentence_model} has tokens that reach over the end of a word")
        self.b_tokens = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else
                         p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        # an id and what follows it: another id of its side, the other side, or the next group
        self.labels = [f"{i}{end}" for i in range(max(len(named), len(pieces))) for end in ",|;"]
        self.known: dict[str, Aligned | None] = {}

    def align(self, words: list[str]) -> list[Aligned | None]:
        """The words' alignments; None where a tokenizer doesn't give back the word's bytes.

        Every word starts with a space, and none but the last may end in white space.
        """
        text = "".join(words)
        found_a = self.a.encode(text, add_special_tokens=False)
        found_b = self.b.encode(text[1:], return_type="offset_mapping")
        data = text.encode()
        if any(b"".join(map(tokens.__getitem__, ids)) != data for tokens, ids in (
                (self.a_tokens, found_a.ids), (self.b_tokens, found_b["ids"]))):
            half = len(words) // 2
            return self.align(words[:half]) + self.align(words[half:]) if half else [None]
        a, b = (np.array(ids, dtype=np.int64) for ids in (found_a.ids, found_b["ids"]))
        a_end = np.array(token_ends(text, 0, found_a.ids, found_a.offsets, self.a_tokens))
        b_end = np.array(token_ends(text[1:], 1, found_b["ids"], found_b["offsets"], self.b_tokens))
        cuts = np.sort(np.concatenate([a_end, b_end]), kind="stable")
        twice = np.append(cuts[1:] == cuts[:-1], False)
        both, cuts = cuts[twice], cuts[~twice]  # each stretch between two cuts is one link
        links = a[np.searchsorted(a_end, cuts)] << 32 | b[np.searchsorted(b_end, cuts)]
        side = np.concatenate([2 * np.searchsorted(both, a_end), 2 * np.searchsorted(both, b_end) + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        follows = np.where(np.append(side[1:] != side[:-1], True), 1 + side % 2, 0)
        groups = "".join(map(self.labels.__getitem__, (
            3 * np.concatenate([a, b])[order] + follows).tolist())).split(";")
        ends = np.cumsum([len(w.encode()) for w in words])
        at = [[0, *np.searchsorted(x, ends, side="right").tolist()] for x in (both, cuts, a_end, b_end)]
        return [Aligned(";".join(groups[g:g2]), links[k:k2].tobytes(), i2 - i, j2 - j)
                for g, g2, k, k2, i, i2, j, j2 in zip(*(y for x in at for y in (x, x[1:])))]

    def look_up(self, texts: list[list[str]]) -> list[list[Aligned | None]]:
        """The alignments of all words of the texts."""
        fresh = list(set().union(*texts) - self.known.keys())
        whole = [word for word in fresh if not word[-1].isspace()]
        self.known |= zip(whole, self.align(whole) if whole else [])
        self.known |= {word: self.align([word])[0] for word in fresh if word[-1].isspace()}
        found = [list(map(self.known.__getitem__, words)) for words in texts]
        if sum(map(len, self.known)) > REMEMBERED:
            self.known.clear()
        return found


@lru_cache(maxsize=2)
def load_aligner(byte_tokenizer: str, sentence_model: str) -> WordAligner:
    """Kept by the worker, with the words it knows."""
    return WordAligner(byte_tokenizer, sentence_model)


def align_tokens(docs: DataFrame, byte_tokenizer: str, sentence_model: str, id_col: str = "doc_id",
                 text_col: str = "text", chunk_pairs: int = 250_000) -> DataFrame:
    """How the tokens of both tokenizers cover each text, with a space before it.

    ``byte_tokenizer`` keeps spaces with the word after them; ``sentence_model`` adds the first
    space itself. Columns: the id, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``groups`` (as text,
    see ``Aligned``), ``pairs`` (different linked ids), ``times`` (links of each) and ``chunk`` (a
    number that documents with about ``chunk_pairs`` pairs in all have in common).
    """
    def counted(words: list[Aligned | None]) -> tuple[int, int, int, str, np.ndarray, np.ndarray]:
        if not words or None in words:
            return 0, 0, 0, "", np.array([], np.int64), np.array([], np.int64)
        groups, links, n_a, n_b = zip(*words)
        text = ";".join(groups)
        return (sum(n_a), sum(n_b), text.count("|"), text,
                *np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(byte_tokenizer, sentence_model)
        chunk, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy())
            borders = np.flatnonzero(np.diff(sizes // AT_ONCE, prepend=-1))
            for first, end in zip(borders, [*borders[1:], len(batch)]):
                part = batch.slice(first, end - first)
                rows, chunks = [], []
                for words in aligner.look_up([WORD_END.split(f" {text}") if text else []
                                              for text in part.column(1).to_pylist()]):
                    rows.append(counted(words))
                    chunks.append(chunk)
                    held += len(rows[-1][4])
                    if held >= chunk_pairs:
                        chunk, held = chunk + 1, 0
                n_a, n_b, n_groups, groups, pairs, times = zip(*rows)
                at = pa.array(np.append(0, np.cumsum([len(p) for p in pairs])), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups)),
                     pa.array(groups, pa.string()),
                     pa.ListArray.from_arrays(at, pa.array(np.concatenate(pairs), pa.int64())),
                     pa.ListArray.from_arrays(at, pa.array(np.concatenate(times), pa.int64())),
                     pa.array(chunks, pa.int64())],
                    names=[id_col, "n_a", "n_b", "n_groups", "groups", "pairs", "times", "chunk"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        align, f"`{id_col}` {kind}, n_a long, n_b long, n_groups long, groups string, "
               "pairs array<long>, times array<long>, chunk long")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(part, pair, docs, best) of the pairs in each chunk, here named ``part``.

    ``docs``: how many documents hold the pair linked; ``best``: no other pair with the same first
    id is in more.
    """
    held = aligned.select(F.col("chunk").alias("part"), F.explode("pairs").alias("pair")).groupBy(
        "part", "pair").agg(F.count("*").alias("docs"))
    same_first = Window.partitionBy(F.shiftright("pair", 32))  # at most one row for each second id
    total = held.groupBy("pair").agg(F.sum("docs").alias("docs")).select(
        "pair", "docs", (F.col("docs") == F.max("docs").over(same_first)).alias("best"))
    return held.select("part", "pair").join(total, "pair")


def link_counts(aligned: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Of each document its links, those that are the best of their first id, and their counts.

    ``aligned``: stored rows of ``align_tokens``. Other columns than ``pairs``, ``times`` and
    ``chunk`` are kept; ``n_links``, ``n_best`` and ``count_sum`` come on top.
    """
    kept = [c for c in aligned.columns if c not in ("pairs", "times", "chunk")]

    def look_up(docs: pa.Table, counts: pa.Table) -> pa.Table:
        docs, counts = docs.combine_chunks(), counts.sort_by("pair")
        times = docs["times"].combine_chunks()
        sizes = times.value_lengths().to_numpy()
        at = np.searchsorted(counts["pair"].to_numpy(),
                             docs["pairs"].combine_chunks().flatten().to_numpy())
        times = times.flatten().to_numpy()
        rows = np.repeat(np.arange(len(sizes)), sizes)
        found = docs.select(kept)
        for name, weight in (("n_links", 1), ("n_best", counts["best"].to_numpy()[at] if len(at) else 1),
                             ("count_sum", counts["docs"].to_numpy()[at] if len(at) else 1)):
            sums = np.zeros(len(sizes), dtype=np.int64)
            np.add.at(sums, rows, times * weight)
            found = found.append_column(name, pa.array(sums))
        return found

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema.fields
                       if f.name in kept) + ", n_links long, n_best long, count_sum long"
    return aligned.groupBy("chunk").cogroup(pair_counts(aligned).groupBy("part")).applyInArrow(
        look_up, schema)


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Tokens, groups and links of every document, and how common its links are in the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    found = align_tokens(table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                         os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    stored = work_path(spark, "aligned")
    found.withColumn("groups_sha256", digest).drop("groups").write.parquet(stored)
    return link_counts(spark.read.parquet(stored)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
