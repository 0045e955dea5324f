"""Pack documents into as few token sequences of one fixed size as possible.

Lengths are whole numbers up to the sequence size, so one count per length describes a corpus of any size. The plan
is made from these counts alone:

1. large lengths are split into groups of about equal cardinality, and each is rounded up to the longest of its
   group;
2. for these few sizes, a linear program finds which combinations to use how often (a combination that
   would save sequences is added until there is none);
3. actual documents take the places, which leaves gaps where they are shorter than their group's size;
4. what is left over, and all small documents, go where they fit best, the longest first.

Rounding costs room where there are too few small documents to fill it. The plan is therefore made with several borders
between small and large, and the one with the fewest sequences is used.

Documents of one length can stand in for each other. A document therefore finds its place from its number among those
of its length, and no task sees more than its own documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.bpe import Encoder, Vocabulary
from starload.llm.texts import bound_batches, pieces
from starload.session import work_dir

#: Chunks remembered by a worker before it starts anew; only memory and speed depend on it.
REMEMBERED = 800_000
#: Python also splits texts at these separators, the vocabulary's white space does not hold them.
SEPARATORS = "\x1c\x1d\x1e\x1f"


class ChunkEncoder:
    """Encodes texts by chunks between white space, which no token crosses, and remembers every chunk it has seen."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.encoder = Encoder(vocabulary)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        chunks = [[text] if text and any(c in text for c in SEPARATORS) else (text or "").split() for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list(set().union(*chunks).difference(self.known))
        self.known.update(zip(new, self.encoder.encode(new)))
        return [b"".join(map(self.known.__getitem__, parts)) for parts in chunks]


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int = 2048, end_id: int = 0, id_column: str = "doc_id",
                 column: str = "text") -> DataFrame:
    """Encode every text, close it with ``end_id`` and cut it into pieces of ``capacity`` tokens; the last may be shorter.

    Gives the id column, ``piece`` (from 0), ``start`` (tokens of the document before it), ``length`` and ``ids``
    (packed little-endian unsigned 32-bit integers). A null or empty text is one piece with the end token only.
    Rows with a null or repeated id are documents of their own. Other columns are left out.
    """
    bound_batches(docs.sparkSession)
    # The broadcast value stays in a worker process, and what it remembers serves the next tasks.
    shared = docs.sparkSession.sparkContext.broadcast(ChunkEncoder(Vocabulary(vocabulary_path)))
    end = np.array([end_id], dtype="<u4").tobytes()
    size = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", 2_000_000):
                coded = [ids + end for ids in shared.value.encode(part.column("text").to_pylist())]
                spots = [(row, at) for row, ids in enumerate(coded) for at in range(0, len(ids), size)]
                ids = [coded[row][at:at + size] for row, at in spots]
                starts = np.array([at for _, at in spots], dtype=np.int64) // 4
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array([row for row, _ in spots], pa.int64())), pa.array(starts // capacity, pa.int32()),
                     pa.array(starts), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    [id_column, "piece", "start", "length", "ids"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(column).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    return texts.mapInArrow(cut, f"`{id_column}` {kind}, piece int, start bigint, length bigint, ids binary")


def fullest(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each size so that they fit together and their values add up to the most."""
    most = capacity // int(sizes.min())
    best, chosen = [np.zeros(capacity + 1)], []
    room = np.arange(capacity + 1)[None, :] - sizes[:, None]
    for _ in range(most):
        gained = np.where(room >= 0, best[-1][np.maximum(room, 0)] + values[:, None], -1.0)
        pick = gained.argmax(axis=0)
        top = gained[pick, np.arange(capacity + 1)]
        chosen.append(np.where(top > best[-1], pick, -1))
        best.append(np.maximum(top, best[-1]))
    counts, left = np.zeros(len(sizes)), capacity
    for picks in reversed(chosen):
        if picks[left] >= 0:
            counts[picks[left]] += 1
            left -= int(sizes[picks[left]])
    return counts


def combinations(sizes: np.ndarray, demand: np.ndarray, capacity: int, rounds: int = 2000) -> Iterator[tuple[np.ndarray, int]]:
    """Combinations of sizes, each with the whole number of sequences to fill with it, that use the fewest sequences.

    Every basis met on the way is a valid plan; ``rounds`` only ends the search for better ones. Amounts are
    rounded down, so a few documents of each size can stay without a place.
    """
    basis = np.diag((capacity // sizes).astype(float))
    for _ in range(rounds):
        worth = np.linalg.solve(basis.T, np.ones(len(sizes)))
        found = fullest(sizes, worth, capacity)
        if worth @ found <= 1 + 1e-9:
            break
        amounts, change = np.linalg.solve(basis, np.column_stack([demand, found])).T
        with np.errstate(divide="ignore", invalid="ignore"):
            basis[:, np.where(change > 1e-9, np.maximum(amounts, 0) / change, np.inf).argmin()] = found
    for column, amount in zip(basis.T, np.linalg.solve(basis, demand)):
        if amount >= 1:
            yield column.astype(int), int(amount + 1e-6)


class Plan:
    """Where the documents of each length go, from the number of documents of each length.

    Sequences with the same content are kept as one kind: how many there are, their free room, and for each length
    the number of documents in a sequence. ``runs`` then has a row for each length and kind.
    """

    def __init__(self, counts: dict[int, int], capacity: int, groups: int = 128, border: float = 1 / 3) -> None:
        self.capacity = capacity
        self.left = {length: n for length, n in sorted(counts.items(), reverse=True) if n}
        self.given = dict.fromkeys(self.left, 0)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []
        #: Free room, first sequence, number of sequences.
        self.open: list[tuple[int, int, int]] = []
        self._fill_combinations([n for n in self.left if capacity * border < n < capacity], groups)
        for length in self.left:
            self._fit_best(length)

    def _put(self, length: int, per_sequence: int, first: int, sequences: int, room: int) -> None:
        """Put the next documents of a length into ``sequences`` sequences that have ``room``."""
        self.runs.append((length, self.given[length], first, per_sequence, self.capacity - room))
        self.given[length] += per_sequence * sequences
        self.left[length] -= per_sequence * sequences

    def _new(self, sequences: int) -> int:
        self.sequences += sequences
        return self.sequences - sequences

    def _fill_combinations(self, lengths: list[int], groups: int) -> None:
        if not lengths:
            return
        amounts = np.array([self.left[n] for n in lengths])
        before = np.cumsum(amounts) - amounts
        group = np.unique(before * groups // amounts.sum(), return_inverse=True)[1]
        members = [[n for n, g in zip(lengths, group) if g == k] for k in range(group.max() + 1)]
        sizes = np.array([m[0] for m in members])
        demand = np.array([sum(self.left[n] for n in m) for m in members], dtype=float)
        for column, total in combinations(sizes, demand, self.capacity):
            places = [(members[k], int(column[k])) for k in np.flatnonzero(column)]
            while total:
                # As many sequences as the next documents can fill alike; where a length runs out, one with two lengths.
                taken = [(next((n for n in m if self.left[n]), None), wanted) for m, wanted in places]
                if any(n is None for n, _ in taken):
                    break
                alike = min([total, *(self.left[n] // wanted for n, wanted in taken)])
                first, room = self._new(max(alike, 1)), self.capacity
                for (length, wanted), (m, _) in zip(taken, places):
                    if alike:
                        self._put(length, wanted, first, alike, room)
                        room -= length * wanted
                    for _ in range(0 if alike else wanted):
                        if length := next((n for n in m if self.left[n]), None):
                            self._put(length, 1, first, 1, room)
                            room -= length
                insort(self.open, (room, first, max(alike, 1)))
                total -= max(alike, 1)

    def _fit_best(self, length: int) -> None:
        """Give the documents of a length that have no place yet to the sequences with the least sufficient room."""
        while n := self.left[length]:
            at = bisect_left(self.open, (length,))
            if at < len(self.open):
                room, first, sequences = self.open.pop(at)
            else:
                room, sequences = self.capacity, -(-n // (self.capacity // length))
                first = self._new(sequences)
            each = min(room // length, n)
            filled = min(sequences, n // each)
            self._put(length, each, first, filled, room)
            insort(self.open, (room - each * length, first, filled))
            if filled < sequences:
                insort(self.open, (room, first + filled, sequences - filled))


def best_plan(counts: dict[int, int], capacity: int, groups: int = 128, borders: tuple[float, ...] = (1 / 3, 2 / 5, 1 / 2)) -> Plan:
    return min((Plan(counts, capacity, groups, border) for border in borders), key=lambda plan: plan.sequences)


def pack(items: DataFrame, capacity: int = 2048, groups: int = 128) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to items with a ``length`` of 1 to ``capacity``; a sequence has no gaps from offset 0.

    All columns are kept; ``sequence_id`` and ``offset`` are replaced if present. Repeated rows each get a place. An
    item without a valid length gets null for both. An empty table stays empty.
    """
    spark = items.sparkSession
    target = work_dir(spark, "packing")
    own = [c for c in items.columns if c.lower() not in ("sequence_id", "offset")]
    # Stored once: items are numbered by the part they lie in, so a part must never be dealt out anew.
    items.select(F.struct(*own).alias("item"), F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"),
                 F.when(F.col("length").between(1, capacity), F.col("length").cast("int")).alias("size")).write.parquet(f"{target}/items")
    stored = spark.read.parquet(f"{target}/items")
    by_part = stored.filter("size is not null").groupBy("size", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_part.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).write.parquet(f"{target}/parts")
    parts = spark.read.parquet(f"{target}/parts")
    # At most one row for each length.
    plan = best_plan({r["size"]: r["n"] for r in parts.groupBy("size").agg(F.sum("n").alias("n")).collect()}, capacity, groups)
    runs = np.array(sorted(plan.runs), dtype=np.int64).reshape(-1, 5)
    if not len(runs):
        return items.select(*own, F.lit(None).cast("bigint").alias("sequence_id"), F.lit(None).cast("int").alias("offset"))
    shared = spark.sparkContext.broadcast((runs[:, 0] << 48 | runs[:, 1], runs))

    @F.pandas_udf("sequence_id bigint, offset int")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        keys, runs = shared.value
        found = runs[np.searchsorted(keys, size.to_numpy(np.int64) << 48 | number.to_numpy(np.int64), side="right") - 1]
        nth, each = number.to_numpy() - found[:, 1], found[:, 3]
        return pd.DataFrame({"sequence_id": found[:, 2] + nth // each, "offset": (found[:, 4] + nth % each * size).astype("int32")})

    in_part = Window.partitionBy("size", "part").orderBy("row")
    numbered = (stored.filter("size is not null").withColumn("nth", F.row_number().over(in_part) - 1)
                .join(parts.select("size", "part", "before"), ["size", "part"]))
    placed = numbered.select("item.*", place("size", F.col("before") + F.col("nth")).alias("_place")).select(*own, "_place.*")
    odd = stored.filter("size is null").select("item.*", F.lit(None).cast("bigint").alias("sequence_id"), F.lit(None).cast("int").alias("offset"))
    return placed.unionByName(odd)
