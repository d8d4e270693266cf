"""Aligned tokens of two tokenizers against their libraries' own output. All texts are made up for the test."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from pitwall.llm import cross_tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
pytestmark = pytest.mark.skipif(not all(map(os.path.exists, FILES)), reason="TOKENIZER_DIR is not set")

ODD = [
    None, "", " ", "\n", "a", "a  b", " a b ", "one\ntwo", "one\n\ntwo\n", "tab\tand\rmore\r\nlines", "a▁b", "<s> </s> <|endoftext|> <unk> <0x41>",
    "it's \"quoted\", isn't it?", "été größe ñandú", "日本語 ok", "😀 smile", "x\x00y", "no break 　 wide", "é mark", "1,234.5 %", "aaa aaaa aaaaa",
]


def token_bytes():
    """The bytes of each id by the two formats' own rules."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    chars = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    a = lambda k: bytes(chars[c] for c in first.id_to_token(k))
    b = lambda k: bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode()
    return first, second, a, b


def expected(rows):
    first, second, a_of, b_of = token_bytes()
    links, groups, sizes = [], [], []
    for _, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if b"".join(map(a_of, a)) != b"".join(map(b_of, b)) or text and b"".join(map(a_of, a)) != (" " + text).encode():
            a, b = [], []
        spans = []
        for ids, of in ((a, a_of), (b, b_of)):
            at, found = 0, []
            for k in ids:
                found.append((at, at + len(of(k)), k))
                at += len(of(k))
            spans.append(found)
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        inside = lambda found, x, y: ",".join(str(k) for s, e, k in found if x <= s and e <= y)
        groups.append(";".join(f"{inside(spans[0], x, y)}|{inside(spans[1], x, y)}" for x, y in zip([0, *cuts], cuts)))
        links.append([(i, j) for s, e, i in spans[0] for x, y, j in spans[1] if s < y and x < e])
        sizes.append((len(a), len(b), len(cuts)))
    held = Counter(pair for each in links for pair in set(each))
    most = defaultdict(int)
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    out = Counter()
    for (doc_id, _), each, text, size in zip(rows, links, groups, sizes):
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        out[doc_id, *size, len(each), sum(held[p] == most[p[0]] for p in each), sum(held[p] for p in each), digest] += 1
    return out, held


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = [w for t in ODD if t for w in t.split(" ")] + "the river sings under thirty lanterns, quietly. Straßenbahnhof l'été copper-bound".split()
    texts = [*ODD, *(" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)), " ".join(rng.choices(words[-9:], k=1200))]
    found = list(enumerate(texts))
    return [*found, found[30], found[30], (None, "no id")]


def test_links_against_all_token_pairs(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, row int, same string").repartition(4)
    aligned = cross_tokens.align(docs, *FILES)
    documents, held = expected(rows)
    assert Counter(map(tuple, cross_tokens.score_links(aligned).collect())) == documents
    counted = cross_tokens.link_counts(aligned, *FILES).collect()
    assert {(r["a"], r["b"]): r["n"] for r in counted} == dict(held) and len(counted) == len(held)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert cross_tokens.score_links(cross_tokens.align(empty, *FILES)).count() == 0


def test_words_are_forgotten_in_generations(monkeypatch, rows):
    monkeypatch.setattr(cross_tokens, "MAX_WORDS", 20)
    texts = [text for _, text in rows]
    aligner = cross_tokens.Aligner(*FILES)
    whole = [aligner.align(aligner.a.tokenizer.encode(" " + t, add_special_tokens=False).ids, aligner.b.encode(t), b" " + t.encode()) if t else None for t in texts]
    assert [found for t in texts for found in aligner.texts([t])] == whole
    assert aligner.older
    assert list(aligner.texts(texts)) == whole
