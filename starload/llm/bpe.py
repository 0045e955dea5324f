"""Byte-pair encoding and decoding with a public vocabulary file.

The distinct words of a batch are laid out as one symbol list with an index from each mergeable pair
to all its positions. Pairs are merged in ascending rank, each at all its positions at once, and the
neighbouring pairs that a merge creates join the index. Words are remembered between batches.

The vocabulary must be a BPE file of the ``tokenizers`` library whose normaliser composes characters,
folds white space and lower-cases, and whose words end in a suffix. Null texts count as empty and
encode to no token.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterable

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starload.llm.texts import with_text_columns

#: Words remembered by a task before it starts anew; only memory depends on it.
REMEMBERED = 300_000
NO_RANK = 1 << 30


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """Merge ranks, token ids and token texts of one vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        ids = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.tokens = {i: t for t, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens.update({i: t for t, i in self.special.items()})
        letters = byte_letters()
        if len(ids) > 1 << 16:
            raise ValueError(f"{path}: more than 65,536 tokens")
        self.inner = np.array([ids[c] for c in letters], dtype=np.int32)
        self.last = np.array([ids[c + self.suffix] for c in letters], dtype=np.int32)
        #: By rank: the two ids that merge, and the id they become.
        self.pairs = [(ids[a], ids[b]) for a, b in model["merges"]]
        self.merged = np.array([ids[a + b] for a, b in model["merges"]])
        self.rank_of = {a << 16 | b: rank for rank, (a, b) in enumerate(self.pairs)}
        self.keys = np.array(sorted(self.rank_of))
        self.key_ranks = np.array([self.rank_of[k] for k in self.keys.tolist()])
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.splits = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        #: Normalises and splits the rare texts with characters on which Unicode versions disagree.
        self.reference = Tokenizer.from_str(json.dumps(spec))
        self.letter_bytes = {c: b for b, c in enumerate(letters)}
        self.agreed: set[str] = set()
        self.disputed: set[str] = set()

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids, ``NO_RANK`` for pairs that never merge."""
        keys = left.astype(np.int64) << 16 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.key_ranks[at], NO_RANK)

    def read(self, packed: Iterable[bytes | None]) -> list[str | None]:
        """Token texts joined by spaces, which is how a vocabulary file without a decoder reads back."""
        name = self.tokens.__getitem__
        return [None if p is None else " ".join(map(name, np.frombuffer(p, dtype="<u4").tolist())) for p in packed]

    def words_of(self, text: str) -> list[str]:
        """Lower-cased words in order; special tokens stay as they are."""
        parts = self.splits.split(text) if self.splits and "<|" in text else [text]
        out: list[str] = []
        for part in parts:
            if part in self.special:
                out.append(part)
            elif part.isascii() or self._is_agreed(part):
                out += self._split(part)
            else:
                out += self._split_by_reference(part)
        return out

    def _split(self, text: str) -> list[str]:
        # Lower-casing letter by letter never makes a final sigma.
        return self.words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def _split_by_reference(self, text: str) -> list[str]:
        pieces = self.reference.pre_tokenizer.pre_tokenize_str(self.reference.normalizer.normalize_str(text))
        return [bytes(map(self.letter_bytes.__getitem__, piece)).decode() for piece, _ in pieces]

    def _is_agreed(self, text: str) -> bool:
        for ch in set(text) - self.agreed - self.disputed:
            probes = f"a{ch}b", f".{ch}.", f"1{ch}1"
            same = all(self._split(p) == self._split_by_reference(p) for p in probes)
            (self.agreed if same else self.disputed).add(ch)
        return self.disputed.isdisjoint(text)


def merge_word(symbols: list[int], vocabulary: Vocabulary) -> list[int]:
    """Ids of one word: the lowest-ranked pair first, the leftmost of equals."""
    while True:
        ranks = [(vocabulary.rank_of.get(left << 16 | right, NO_RANK), at)
                 for at, (left, right) in enumerate(zip(symbols, symbols[1:]))]
        rank, at = min(ranks, default=(NO_RANK, 0))
        if rank == NO_RANK:
            return symbols
        symbols = [*symbols[:at], int(vocabulary.merged[rank]), *symbols[at + 2:]]


def merge_words(words: list[str], vocabulary: Vocabulary) -> list[bytes]:
    """Packed ids of each word, all words merged together through one pair index.

    Applying a rank everywhere at once is right as long as it does not make a pair of lower rank
    possible. Words in which that happens are merged again on their own.
    """
    data = [word.encode("utf-8", "replace") for word in words]
    ends = np.cumsum([len(d) for d in data])
    letters = np.frombuffer(b"".join(data), dtype=np.uint8)
    symbols = vocabulary.inner[letters]
    symbols[ends - 1] = vocabulary.last[letters[ends - 1]]
    after = np.arange(1, len(symbols) + 1, dtype=np.int32)
    after[ends - 1] = -1
    before = np.arange(-1, len(symbols) - 1, dtype=np.int32)
    before[ends[:-1]] = -1
    before[0] = -1
    index: dict[int, list[np.ndarray]] = {}
    active: list[int] = []
    again: list[np.ndarray] = []

    def note(spots: np.ndarray, least: int) -> None:
        """Add the pairs that start at ``spots`` to the index."""
        ranks = vocabulary.ranks(symbols[spots], symbols[after[spots]])
        known = np.flatnonzero(ranks < NO_RANK)
        if not len(known):
            return
        known = known[np.argsort(ranks[known], kind="stable")]
        ranks, spots = ranks[known], spots[known]
        if ranks[0] < least:
            again.append(spots[ranks < least])
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for start, end in zip(cuts, cuts[1:]):
            rank = int(ranks[start])
            if rank not in index:
                index[rank] = []
                heapq.heappush(active, rank)
            index[rank].append(spots[start:end])

    note(np.flatnonzero(after >= 0), 0)
    while active:
        rank = heapq.heappop(active)
        left, right = vocabulary.pairs[rank]
        spots = np.concatenate(index.pop(rank))
        spots = spots[(symbols[spots] == left) & (after[spots] >= 0)]
        spots = spots[symbols[after[spots]] == right]
        if left == right and len(spots):
            # In a run of one symbol every other position starts a pair.
            spots = np.unique(spots)
            place = np.arange(len(spots))
            starts = np.append(True, after[spots[:-1]] != spots[1:])
            spots = spots[(place - np.maximum.accumulate(np.where(starts, place, 0))) % 2 == 0]
        gone = after[spots]
        beyond = after[gone]
        symbols[spots] = vocabulary.merged[rank]
        symbols[gone] = -1
        after[spots] = beyond
        followed = beyond >= 0
        before[beyond[followed]] = spots[followed]
        previous = before[spots]
        changed = np.concatenate([spots[followed], previous[previous >= 0]])
        if len(changed):
            note(changed, rank)
    kept = symbols >= 0
    packed = symbols[kept].astype("<u4").tobytes()
    cuts = [0, *(4 * np.cumsum(kept)[ends - 1]).tolist()]
    out = [packed[a:b] for a, b in zip(cuts, cuts[1:])]
    for word in {int(w) for spots in again for w in np.searchsorted(ends, spots, side="right")}:
        *first, final = data[word]
        ids = [*(int(vocabulary.inner[b]) for b in first), int(vocabulary.last[final])]
        out[word] = np.array(merge_word(ids, vocabulary), dtype="<u4").tobytes()
    return out


class Encoder:
    """Encodes batches of texts to packed little-endian unsigned 32-bit ids."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self._reset()

    def _reset(self) -> None:
        self.known = {t: np.array([i], dtype="<u4").tobytes() for t, i in self.vocabulary.special.items()}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        return self._encode_group([self.vocabulary.words_of(text or "") for text in texts])

    def _encode_group(self, group: list[list[str]]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self._reset()
        new = list(set().union(*group).difference(self.known)) if group else []
        if new:
            self.known.update(zip(new, merge_words(new, self.vocabulary)))
        return [b"".join(map(self.known.__getitem__, words)) for words in group]


def encode(docs: DataFrame, vocabulary_path: str, column: str = "text", into: str = "tokens",
           read_back: str | None = None) -> DataFrame:
    """Add ``into``: the ids of ``column`` packed as little-endian unsigned 32-bit integers, as training loaders map them.

    ``read_back`` names a further column for the text that the tokens decode to.
    """
    vocabulary = Vocabulary(vocabulary_path)

    def start():
        encoder = Encoder(vocabulary)

        def work(texts):
            packed = encoder.encode(texts)
            return [packed, vocabulary.read(packed)] if read_back else [packed]

        return work

    return with_text_columns(docs, column, f"{into} binary" + (f", {read_back} string" if read_back else ""), start)


def token_count(tokens: Column) -> Column:
    return F.floor(F.octet_length(tokens) / 4).cast("long")


def decode(tokens: Column, vocabulary_path: str) -> Column:
    """The text of packed tokens; null for null."""
    vocabulary = Vocabulary(vocabulary_path)

    @F.pandas_udf("string")
    def read(packed: pd.Series) -> pd.Series:
        return pd.Series(vocabulary.read(packed), dtype=object)

    return read(tokens)
