"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

A text is cut before merging, as this pattern would cut it::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

No regular expression runs.  Every character becomes a symbol, every symbol a
transition function over the few states a cut can be in, and an associative scan
composes the functions of a whole batch of texts at once.  The slices between
cuts go through pair merging, which remembers the pieces it has seen.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from subscope.llm.characters import code_points
from subscope.llm.scratch import documents

#: Symbols of characters.  BLANK is U+0020, SPACE other white space.  An apostrophe
#: that a contraction ending follows is SHORT ('s) or LONG ('re); END parts texts.
LETTER, NUMBER, OTHER, BLANK, SPACE, SHORT, LONG, END = range(8)
#: States, beside the first five: awaiting one or two letters of a contraction, and
#: behind a contraction or a text's end, where a new piece always starts.
ONE_MORE, TWO_MORE, FRESH = 5, 6, 7

#: Characters with the property White_Space.
WHITE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: What can follow an apostrophe as one piece with it.
ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]
#: A lone surrogate parts texts: no valid text holds one.
PART = "\ud800"
#: Characters scanned at once, columns of the scan, and pieces remembered per task.
BATCH, WIDTH, REMEMBERED = 2_000_000, 64, 100_000


def matching(pattern: str) -> np.ndarray:
    """Code points that the tokenizer library matches with ``pattern``.

    Its Unicode tables may be newer than Python's.  It only encodes what matches, here
    into single bytes."""
    single = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding("classes", pat_str=pattern, mergeable_ranks=single, special_tokens={})
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    return code_points(bytes(matcher.encode_ordinary(every)).decode())


@lru_cache(maxsize=1)
def symbols() -> np.ndarray:
    """The symbol of every code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    table[matching(r"\p{L}+")] = LETTER
    table[matching(r"\p{N}+")] = NUMBER
    table[WHITE] = SPACE
    table[0x20] = BLANK
    table[ord(PART)] = END
    return table


def transitions() -> np.ndarray:
    """State after a symbol (row) from every state (column)."""
    after = np.tile(np.array([LETTER, NUMBER, OTHER, BLANK, SPACE, OTHER, OTHER, FRESH], np.uint8)[:, None], 8)
    after[LETTER, ONE_MORE] = FRESH
    after[LETTER, TWO_MORE] = ONE_MORE
    # An apostrophe opens a contraction unless it continues an open piece.
    opens = [state for state in range(8) if state not in (OTHER, BLANK)]
    after[SHORT, opens] = ONE_MORE
    after[LONG, opens] = TWO_MORE
    return after


@lru_cache(maxsize=1)
def compositions() -> tuple[np.ndarray, np.ndarray]:
    """The functions that sequences of symbols compose to, and how they go on.

    Few functions exist, so each has a number; 0 is the identity.  Returns the state
    after a function (row) from a state (column), and the number of the function that
    follows a function (row) and a symbol (column).
    """
    table = transitions()
    functions, numbers, following = [tuple(range(8))], {tuple(range(8)): 0}, []
    for function in functions:  # grows until no composition is new
        row = []
        for symbol in range(8):
            composed = tuple(int(table[symbol, state]) for state in function)
            if composed not in numbers:
                numbers[composed] = len(functions)
                functions.append(composed)
            row.append(numbers[composed])
        following.append(row)
    return np.array(functions, np.uint8), np.array(following, np.uint8)


def scan(marks: np.ndarray, start: int) -> np.ndarray:
    """State after each symbol, by composing transition functions associatively.

    The symbols are laid out in rows of WIDTH.  Every row's composed function is found
    for all rows at once, those functions give each row its first state, and all rows
    replay together.
    """
    functions, following = compositions()
    table = transitions()
    rows = -(-len(marks) // WIDTH)
    grid = np.zeros(rows * WIDTH, np.uint8)
    grid[: len(marks)] = marks
    grid = np.ascontiguousarray(grid.reshape(rows, WIDTH).T)
    composed = np.zeros(rows, np.uint8)
    for column in grid:
        composed = following[composed, column]
    first = [start]
    for function in functions[composed[:-1]].tolist():
        first.append(function[first[-1]])
    state = np.array(first, np.uint8)
    states = np.empty((WIDTH, rows), np.uint8)
    for k, column in enumerate(grid):
        states[k] = state = table[column, state]
    return states.T.ravel()[: len(marks)]


@lru_cache(maxsize=1)
def openings() -> np.ndarray:
    """Whether a symbol (column) starts a piece behind a state (row)."""
    white = (BLANK, SPACE)
    starts = np.zeros((8, 8), bool)
    for state in range(8):
        for symbol in range(8):
            kind = OTHER if symbol in (SHORT, LONG) else symbol
            if symbol == END or state == FRESH:
                starts[state, symbol] = True
            elif state in (ONE_MORE, TWO_MORE):
                starts[state, symbol] = False
            elif symbol in white:
                starts[state, symbol] = state not in white
            else:  # a blank before a word belongs to it
                starts[state, symbol] = state != kind and state != BLANK
    return starts


def cuts(joined: str) -> np.ndarray:
    """Ascending offsets at which pieces start in texts that each end with PART."""
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    marks = symbols()[codes]
    spaces = (marks == BLANK) | (marks == SPACE)
    quotes = np.flatnonzero(codes == ord("'"))
    for ending in ENDINGS:
        at = quotes[quotes + len(ending) < len(codes)]
        for k, letter in enumerate(ending, 1):
            at = at[codes[at + k] == ord(letter)]
        marks[at] = SHORT if len(ending) == 1 else LONG
    before = np.empty_like(marks)
    before[0], before[1:] = FRESH, scan(marks, FRESH)[:-1]
    starts = openings()[before, marks]
    # The last white space before a word parts from the run before it.
    starts[:-1] |= spaces[:-1] & ~spaces[1:] & (marks[1:] != END)
    return np.flatnonzero(starts)


class ByteBpe:
    """Encoder and decoder for one file of merge ranks (base64 token, rank)."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in ranks.items()}
        # The pattern takes any text as one piece: only pair merging is left to do.
        merger = tiktoken.Encoding("pairs", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.merge_pairs = merger.encode_ordinary
        self.seen: dict[str, list[int]] = {}

    def merge(self, piece: str) -> list[int]:
        """Token ids of one piece, remembered for the next time."""
        ids = self.seen.get(piece)
        if ids is None:
            ids = self.merge_pairs(piece)
            if len(self.seen) >= REMEMBERED:
                self.seen.clear()
            if len(piece) <= 100:
                self.seen[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Token ids of each text, and for each piece the count of ids up to its end."""
        joined = PART.join(texts) + PART
        at = cuts(joined).tolist()
        merge, ids, ends = self.merge, [], []
        for start, end in zip(at, [*at[1:], len(joined)]):
            piece = joined[start:end]
            if piece == PART:
                yield ids, ends
                ids, ends = [], []
            else:
                ids += merge(piece)
                ends.append(len(ids))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def tokenizer(name: str) -> ByteBpe:
    """One tokenizer per worker process, from a file shipped with the job."""
    return ByteBpe(SparkFiles.get(name))


def batches_of(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of about BATCH characters; a longer text is a run of its own."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > BATCH:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text of ``docs(doc_id, text)`` and decode the ids again.

    Returns ``(doc_id, ids, piece_ends, decoded)``, one row per row of ``docs``:
    the token ids, for each piece of the text how many ids lead up to its end,
    and the decoded bytes.  A null or empty text has no ids and decodes to no
    bytes.  Repeated rows and null doc_ids pass through; other columns are
    ignored.  Special tokens in a text are ordinary text.
    """
    return _encoded(
        docs, ranks_path, "ids array<int>, piece_ends array<int>, decoded binary",
        lambda bpe, ids, ends: (ids, ends, bpe.decode(ids)),
    )


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Digests of what ``encode_documents`` returns, for audits that need no ids.

    Returns ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``; the first digest is
    of the decimal ids joined by one space.
    """
    names: dict[int, str] = {}

    def digests(bpe, ids, _):
        if not names:
            names.update((i, str(i)) for i in bpe.tokens)
        text = " ".join(map(names.__getitem__, ids)).encode()
        return len(ids), hashlib.sha256(text).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()

    return _encoded(docs, ranks_path, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _encoded(docs: DataFrame, ranks_path: str, columns: str, output) -> DataFrame:
    docs.sparkSession.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)
    labels = ["doc_id", *(column.split()[0] for column in columns.split(", "))]

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = tokenizer(name)
        for frame in frames:
            at, doc_ids = 0, frame["doc_id"].astype("Int64")
            for texts in batches_of(frame["text"].fillna("").tolist()):
                rows = [output(bpe, *encoded) for encoded in bpe.encode(texts)]
                part = pd.DataFrame(rows, columns=labels[1:])
                part.insert(0, "doc_id", doc_ids.iloc[at : at + len(rows)].array)
                at += len(rows)
                yield part

    return docs.select("doc_id", "text").mapInPandas(encode, f"doc_id long, {columns}")


def ranks_file() -> str:
    """The default ranks, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return token_digests(documents(spark, folder), ranks_file())
