"""Encoding against an independent tokenizer library, and exact round trips."""

import base64
import hashlib
import random

import pytest
import tiktoken

from subscope.llm.byte_bpe import ByteBpe, encode_documents, ranks_file, token_digests
from tests.llm.helpers import docs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def other():
    with open(ranks_file(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("other", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def texts():
    draw = random.Random(11)
    # Made-up text that mixes the characters on which the cuts depend.
    parts = ["'", "'s", "'re", "'ll", "r", "e", "s", "S", " ", "  ", "\n", "\t", " ", "　", "\x1c",
             "7", "½", "é", "日本", "!", "?!", "😀", "é", "word", " the", "<|endoftext|>", "\x00", "\r\n"]
    made = ["".join(draw.choices(parts, k=draw.randrange(1, 60))) for _ in range(3000)]
    return made + ["", "a" * 5000, "ab" * 300 + "!" * 999, " " * 700, "'" * 300, "it's " * 20_000]


def test_ids_equal_the_other_library(other):
    bpe, made = ByteBpe(ranks_file()), texts()
    for text, (ids, ends) in zip(made, bpe.encode(made), strict=True):
        assert ids == other.encode_ordinary(text), repr(text[:80])
        assert bpe.decode(ids) == text.encode()
        assert (ends[-1] if ends else 0) == len(ids)


def test_documents_with_odd_rows(spark, other):
    rows = [(1, "it's here"), (1, "it's here"), (2, None), (3, ""), (None, "no id")]
    found = {(r.doc_id, bytes(r.decoded)): r.ids for r in encode_documents(docs(spark, rows), ranks_file()).collect()}
    assert found == {(i, (t or "").encode()): other.encode_ordinary(t or "") for i, t in rows}
    digests = sorted(map(tuple, token_digests(docs(spark, rows), ranks_file()).collect()), key=str)
    sha = lambda data: hashlib.sha256(data).hexdigest()
    want = []
    for i, t in rows:
        ids = other.encode_ordinary(t or "")
        want.append((i, len(ids), sha(" ".join(map(str, ids)).encode()), sha((t or "").encode())))
    assert digests == sorted(want, key=str)
    assert token_digests(docs(spark, []), ranks_file()).count() == 0


def test_every_character_has_the_library_s_class(other):
    """A contraction and a blank tell letters, numbers, white space and the rest apart."""
    every = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    bpe = ByteBpe(ranks_file())
    for at in range(0, len(every), 20_000):
        text = "".join(f" {c}a1!" for c in every[at : at + 20_000])
        assert next(iter(bpe.encode([text])))[0] == other.encode_ordinary(text)
