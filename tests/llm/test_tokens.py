"""Encoding, alignment of tokenizers and hard negatives, against plain versions on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chillcast.llm import byte_pairs, hard_negatives, token_alignment
from chillcast.llm.packing import SPLIT_PATTERN

DOCS = "doc_id long, text string, ids string, pairs int"
#: Made-up texts with characters of all widths, white space of all kinds and special tokens' strings.
TEXTS = [None, "", " ", "\n", "a", "Hello  world\n\n  it's 12,345 o'clock ", "naïve 日本語 \U0001F9FF!\t x",
         "<|endoftext|> and <s> </s>", "Hello world", "Hello world", "a▁b and more", "x\0y \r\n z",
         "aaaaaaaa" * 40, "ab " * 300, "été ́́ ﬁn  ", "   wide", "\x1c \x1d z"]


def folder():
    return os.environ["TOKENIZER_DIR"]


def random_texts(n, seed):
    """Made-up texts of few different parts, so that many tokens overlap."""
    rng = random.Random(seed)
    parts = ["a", "b", "e", "the", " ", "  ", "\n", "é", "日", "\U0001F9FF", "1", "'s", "!", "ing", "xxxxx"]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(n)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "other", 1) for i, t in enumerate(texts)], DOCS)


def test_encoding_equals_library_and_decodes_to_the_text(spark):
    texts = TEXTS + random_texts(400, 1)
    ranks = os.path.join(folder(), "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=byte_pairs.load_pieces(ranks).ranks)
    encoded = byte_pairs.encode_texts(documents(spark, texts), ranks)
    rows = byte_pairs.decode_ids(encoded, ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text), text
        assert row.decoded.decode() == text


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_equals_plain_merging(seed):
    """Random merges of few letters, so the longest tokens are often wrong."""
    rng = random.Random(seed)
    ranks = {bytes([c]): i for i, c in enumerate(b"abc")}
    while len(ranks) < 40:
        pair = rng.choices(list(ranks), k=2)
        if byte_pairs.merged(b"".join(pair), ranks) == pair:
            ranks[b"".join(pair)] = len(ranks)
    pieces = byte_pairs.PieceIds(ranks)
    for _ in range(200):
        data = bytes(rng.choices(b"abc", k=rng.randrange(1, 40)))
        expected = [ranks[data]] if data in ranks else [ranks[t] for t in byte_pairs.merged(data, ranks)]
        assert pieces.encode(data) == expected


def test_bytes_without_token_are_an_error():
    with pytest.raises(ValueError, match="no token for byte"):
        byte_pairs.PieceIds({b"a": 0, b"b": 1}).encode(b"axb")


def plain_alignment(text, a, b):
    """Groups and links of one text, token by token."""
    to_byte = token_alignment._byte_of_symbol()
    a_ids, b_ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text or "")
    a_bytes = [bytes(to_byte[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else
               b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return None
    owner = [[i for i, t in enumerate(side) for _ in t] for side in (a_bytes, b_bytes)]
    links = [(a_ids[i], b_ids[j]) for i, j in dict.fromkeys(zip(*owner))]
    groups, at = [([], [])], [0, 0]
    for i, j in dict.fromkeys(zip(*owner)):
        if i == at[0] and j == at[1]:
            groups.append(([], []))
        at = [max(at[0], i + 1), max(at[1], j + 1)]
        for ids, n, side in ((a_ids, i, 0), (b_ids, j, 1)):
            if not groups[-1][side] or groups[-1][side][-1] != n:
                groups[-1][side].append(n)
    text_of = ";".join("|".join(",".join(str(ids[n]) for n in side) for ids, side in
                                zip((a_ids, b_ids), g)) for g in groups[1:])
    return len(a_ids), len(b_ids), text_of, links


def test_alignment_equals_plain_version(spark, tmp_path):
    texts = TEXTS + random_texts(150, 2)
    files = [os.path.join(folder(), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = token_alignment.align_tokens(documents(spark, texts), *files, chunk_pairs=300)
    found.write.parquet(str(tmp_path / "aligned"))
    stored = spark.read.parquet(str(tmp_path / "aligned"))
    assert stored.select("chunk").distinct().count() > 10
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    plain = [plain_alignment(t, a, b) for t in texts]
    docs = Counter(link for p in plain if p for link in set(p[3]))
    best = {}
    for (i, _), n in docs.items():
        best[i] = max(n, best.get(i, 0))
    rows = {r.doc_id: r for r in token_alignment.link_counts(stored).collect()}
    assert len(rows) == len(texts)
    assert sum(p is None for p in plain) >= 3  # null, empty, and a text with the mark for spaces
    for i, p in enumerate(plain):
        n_a, n_b, groups, links = p or (0, 0, "", [])
        assert (rows[i].n_a, rows[i].n_b, rows[i].groups) == (n_a, n_b, groups), texts[i]
        assert rows[i].n_groups == groups.count("|")
        assert (rows[i].n_links, rows[i].n_best, rows[i].count_sum) == (
            len(links), sum(docs[x] == best[x[0]] for x in links), sum(docs[x] for x in links))


def test_alignment_of_an_empty_table(spark, tmp_path):
    files = [os.path.join(folder(), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    token_alignment.align_tokens(documents(spark, []), *files).write.parquet(str(tmp_path / "none"))
    assert token_alignment.link_counts(spark.read.parquet(str(tmp_path / "none"))).count() == 0


def test_digest_of_a_document_is_that_of_its_groups(spark):
    files = [os.path.join(folder(), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    row = token_alignment.align_tokens(documents(spark, ["Hello world"]), *files).select(
        "groups", F.sha2("groups", 256).alias("digest")).first()
    assert row.groups.count("|") == 2
    assert row.digest == hashlib.sha256(row.groups.encode()).hexdigest()


@pytest.mark.parametrize("spread, chunk_rows", [(0.05, 1 << 19), (0.05, 40), (3.0, 40)])
def test_hard_negatives_equal_brute_force(spark, spread, chunk_rows):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] * (1 + i % 3) + spread * rng.normal(size=6)).tolist(), i % 5 % 4)
            for i in range(400)]
    rows += [(i + 1000, rows[i][1], rows[i][2]) for i in range(0, 100, 7)]  # ties
    odd = [(5000, None, 1), (5010, [1.0, None] + [0.0] * 4, 1), (5020, [float("nan")] * 6, 1),
           (5030, [float("inf")] + [0.0] * 5, 1), (5040, [1.0] * 6, None), (5050, [], 1),
           (None, [1.0] * 6, 1), (5060, [0.0] * 6, 2), rows[0]]
    vectors = spark.createDataFrame([(*r, 0) for r in rows + odd],
                                    "vec_id long, embedding array<double>, label int, score int")
    got = hard_negatives.hard_negatives(hard_negatives.whole_vectors(vectors), lambda i: i % 10 == 0,
                                        positives=3, negatives=4, chunk_rows=chunk_rows)
    whole = {i: (label, np.floor(256 * np.array(v))) for i, v, label in rows + [odd[-2]]}
    expected = set()
    for i, (label, v) in whole.items():
        if i % 10:
            continue
        scores = sorted((-int(w @ v), j, other) for j, (other, w) in whole.items() if j != i)
        for p, positive, _ in [s for s in scores if s[2] == label][:3]:
            fitting = [s for s in scores if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:4]
            expected |= {(i, positive, r + 1, j, -p, -s) for r, (s, j, _) in enumerate(fitting)}
    assert {tuple(r) for r in got.collect()} == expected and expected


def test_components_beyond_the_scores_are_an_error():
    with pytest.raises(OverflowError):
        hard_negatives.product(np.full((1, 2), 2.0 ** 40), np.full(2, 2.0 ** 40))
    big = hard_negatives.product(np.array([[2.0 ** 30, 1.0]]), np.array([2.0 ** 30, 1.0]))
    assert big.tolist() == [2 ** 60 + 1]
