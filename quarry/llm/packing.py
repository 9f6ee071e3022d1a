"""Packing documents into training sequences with a grouping genetic algorithm.

A solution is a grouping of pieces into sequences. Crossover injects whole
well-filled sequences of one parent into another, breaks up those that now
hold a piece twice, and puts the displaced pieces where they fit best.

Pieces are dealt into blocks of bounded size. Several islands evolve each
block in tasks of their own and hand their best grouping to the next island
between epochs. The worst-filled sequences of all blocks are then opened and
packed again together, until one block is left.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.expressions import read_documents, staged
from quarry.llm.hashing import slices, text_bytes
from quarry.llm.tokens import SharedTokenizer, shared_tokenizer
from quarry.session import arrow_tasks

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_TOKEN = 1

BLOCK_PIECES = 4000
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 8
POPULATION = 4
#: Percent of a block's sequences, the worst-filled ones, that are packed again.
REOPENED = 3

#: Words whose tokens a task keeps for reuse; beyond that it starts afresh.
KEPT_WORDS = 300_000
#: Text that is tokenized at once; a task holds about ten times as much in arrays.
SLICE_BYTES = 4 << 20
#: Words are encoded in rows of so many, with this mark between them.
ROW_WORDS, MARK = 1000, "\x01"
_CLOSING_MARKS = r"([a-z])([,.;:!?#$%&*]+)(\s|$)"


class WordTokens:
    """Token ids of words between blanks, encoded once per distinct word.

    The tokenizer never joins characters across a blank, so a text's ids are
    those of its words in a row.
    """

    def __init__(self, tokenizer):
        self._tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self.ids = np.array([END_TOKEN], dtype=np.uint32)
        self.ends = np.array([0, 1])  # word n has the ids from ends[n] to ends[n + 1]

    def numbers(self, words: list[str]) -> np.ndarray:
        """A number for each word, counted from 1; number 0 stands for the closing token."""
        if len(self._numbers) > KEPT_WORDS:
            self._forget()
        known = self._numbers
        missing = [w for w in words if w not in known]
        if missing:
            self._learn(missing)
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def _learn(self, words: list[str]) -> None:
        """Encode words in long rows, set apart by a mark that has a token of its own."""
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        # Words that hold the mark themselves, or the name of a special token, go alone.
        alone = [w for w in words if MARK in w or "<|" in w]
        if alone:
            apart = set(alone)
            words = [w for w in words if w not in apart]
        rows = [words[i : i + ROW_WORDS] for i in range(0, len(words), ROW_WORDS)]
        mark = encode([MARK])[0].ids
        if len(mark) != 1:
            raise ValueError("the tokenizer has no single token for the mark between words")
        found = [np.array(e.ids, np.uint32) for e in encode([f" {MARK} ".join([*row, ""]) for row in rows])]
        marked = np.concatenate([np.zeros(0, np.uint32), *found])
        closes = np.flatnonzero(marked == mark[0])
        sizes = np.diff(closes, prepend=-1) - 1
        single = [e.ids for e in encode(alone)]
        sizes = np.concatenate([sizes, np.fromiter(map(len, single), np.int64, len(single))])
        first = len(self.ends) - 1
        self.ids = np.concatenate(
            [self.ids, np.delete(marked, closes), np.fromiter(chain.from_iterable(single), np.uint32)]
        )
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self._numbers.update(zip(chain(words, alone), range(first, first + len(sizes))))


def _separate(texts: pa.Array) -> pa.Array:
    """Lower-case the texts and set off marks that end a word, which changes no token.

    Fewer distinct words are left to encode. Texts that may name a special token
    stay as they are, since those names are matched with their case.
    """
    if pc.any(pc.match_substring(texts, "<|")).as_py():
        return texts
    return pc.replace_substring_regex(pc.ascii_lower(texts), _CLOSING_MARKS, r"\1 \2\3")


def text_tokens(texts: pa.Array, words: WordTokens) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts in a row, each text closed by ``END_TOKEN``, and their bounds."""
    # take() copies, because lower-casing a slice reads from the wrong place.
    whole = texts.take(pa.array(np.arange(len(texts)))).cast(pa.large_string()).fill_null("")
    lists = pc.ascii_split_whitespace(_separate(whole))
    per_text = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    numbers = words.numbers(coded.dictionary.to_pylist())
    closes = np.cumsum(per_text)
    codes = np.insert(numbers[coded.indices.to_numpy(zero_copy_only=False)], closes, 0)
    begins, lengths = words.ends[codes], np.diff(words.ends)[codes]
    ends = np.cumsum(lengths)
    ids = words.ids[np.repeat(begins - (ends - lengths), lengths) + np.arange(ends[-1])]
    bounds = np.concatenate([[0], ends[closes + np.arange(len(closes))]])
    return ids, bounds


def token_pieces(docs: DataFrame, tokenizer_path: str, with_tokens: bool = False) -> DataFrame:
    """Cut documents into pieces of at most ``SEQUENCE_TOKENS`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` and,
    if asked for, the ``tokens``. A null text is empty and has one closing token.
    """
    tokenizer: SharedTokenizer = shared_tokenizer(docs.sparkSession, tokenizer_path, plain_text=False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _task_words(tokenizer)
        for batch in batches:
            for begin, end in slices(text_bytes(batch.column("text"))[1], SLICE_BYTES):
                part = batch.slice(begin, end - begin)
                ids, bounds = text_tokens(part.column("text"), words)
                rows, piece, first, stop = [], [], [], []
                for row in range(part.num_rows):
                    for k, at in enumerate(range(bounds[row], bounds[row + 1], SEQUENCE_TOKENS)):
                        rows.append(row)
                        piece.append(k)
                        first.append(at)
                        stop.append(min(at + SEQUENCE_TOKENS, bounds[row + 1]))
                data = memoryview(ids.astype("<u4").tobytes())
                columns = [
                    part.column("doc_id").take(pa.array(rows)),
                    pa.array(piece, pa.int32()),
                    pa.array([k * SEQUENCE_TOKENS for k in piece], pa.int64()),
                    pa.array([b - a for a, b in zip(first, stop)], pa.int64()),
                    pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(first, stop)], pa.int64()),
                ]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_tokens:
                    columns.append(pa.array([ids[a:b].astype(np.int32) for a, b in zip(first, stop)]))
                    names.append("tokens")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length long, ids_crc32 long"
    return (
        arrow_tasks(docs)
        .select("doc_id", "text")
        .mapInArrow(cut, schema + (", tokens array<int>" if with_tokens else ""))
    )


_WORDS: dict[int, WordTokens] = {}


def _task_words(tokenizer: SharedTokenizer) -> WordTokens:
    """The words known to this Python worker, which outlives single tasks."""
    parsed = tokenizer.value
    if id(parsed) not in _WORDS:
        _WORDS.clear()
        _WORDS[id(parsed)] = WordTokens(parsed)
    return _WORDS[id(parsed)]


def best_fit(lengths: np.ndarray, plan: np.ndarray, loose: np.ndarray) -> np.ndarray:
    """Put the pieces ``loose``, in that order, into the fullest sequence with room.

    ``plan`` holds each piece's sequence, and -1 for the loose ones. New
    sequences are opened where none has room; numbers come back dense.
    """
    placed = plan >= 0
    used, dense = np.unique(plan[placed], return_inverse=True)
    plan = plan.copy()
    plan[placed] = dense
    free = (SEQUENCE_TOKENS - np.bincount(dense, lengths[placed], len(used))).astype(int).tolist()
    with_room: list[list[int]] = [[] for _ in range(SEQUENCE_TOKENS + 1)]
    rooms = 0  # bit r: some sequence has exactly r tokens of room
    for number, room in enumerate(free):
        with_room[room].append(number)
        rooms |= 1 << room
    for piece, length in zip(loose.tolist(), lengths[loose].tolist()):
        enough = rooms >> length
        if enough:
            room = length + (enough & -enough).bit_length() - 1
            number = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, number = SEQUENCE_TOKENS, len(free)
            free.append(room)
        plan[piece] = number
        with_room[room - length].append(number)
        rooms |= 1 << (room - length)
    return plan


def _fitness(lengths: np.ndarray, plan: np.ndarray) -> tuple[int, float]:
    """Fewer sequences first, then fuller ones; smaller is better."""
    filled = np.bincount(plan, lengths) / SEQUENCE_TOKENS
    return len(filled), -float((filled**2).sum())


def crossover(
    lengths: np.ndarray, mother: np.ndarray, father: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """The mother's grouping with some of the father's best-filled sequences in it."""
    filled = np.bincount(father, lengths)
    best = np.argsort(-filled, kind="stable")[: max(1, len(filled) // 2)]
    given = np.zeros(len(filled), dtype=bool)
    given[rng.choice(best, max(1, len(best) // 3), replace=False)] = True
    moved = given[father]
    broken = np.zeros(mother.max() + 1, dtype=bool)
    broken[mother[moved]] = True
    child = np.where(broken[mother], -1, mother)
    child[moved] = father[moved] + len(broken)
    loose = np.flatnonzero(child < 0)
    return best_fit(lengths, child, loose[np.argsort(-lengths[loose], kind="stable")])


def evolve(lengths: np.ndarray, given: list[np.ndarray], seed: int) -> np.ndarray:
    """The best grouping after ``GENERATIONS``, starting from ``given`` and fresh ones."""
    rng = np.random.default_rng(seed)
    nothing = np.full(len(lengths), -1)
    population = list(given)
    while len(population) < POPULATION:
        # Longest first; beyond the first grouping, in a slightly shaken order.
        shake = 1 + 0.1 * len(population) * (rng.random(len(lengths)) - 0.5)
        population.append(best_fit(lengths, nothing, np.argsort(-lengths * shake, kind="stable")))
    population.sort(key=lambda p: _fitness(lengths, p))
    least = -(-int(lengths.sum()) // SEQUENCE_TOKENS)
    for _ in range(GENERATIONS):
        if population[0].max() + 1 <= least:
            break
        a, b = rng.choice(len(population), 2, replace=False)
        population.append(crossover(lengths, population[a], population[b], rng))
        population = sorted(population, key=lambda p: _fitness(lengths, p))[:POPULATION]
    return population[0]


def _evolve_rows(epoch: int) -> callable:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            plans = []
            for row in frame.itertuples():
                given = [np.asarray(p, dtype=np.int64) for p in (row.own, row.guest) if p is not None]
                seed = (row.block * ISLANDS + row.island) * EPOCHS + epoch
                plans.append(evolve(np.asarray(row.lengths, dtype=np.int64), given, seed))
            yield pd.DataFrame(
                {
                    "block": frame["block"],
                    "island": frame["island"],
                    "sequences": [int(p.max()) + 1 for p in plans],
                    "plan": plans,
                }
            )

    return run


def _lay_out(reopen: bool) -> callable:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                lengths, plan = np.asarray(row.lengths, dtype=np.int64), np.asarray(row.plan)
                order = np.argsort(plan, kind="stable")
                ends = np.cumsum(lengths[order])
                filled = np.bincount(plan, lengths).astype(np.int64)
                offsets = ends - lengths[order] - (np.cumsum(filled) - filled)[plan[order]]
                worst = np.zeros(len(filled), dtype=bool)
                if reopen:
                    worst[np.argsort(filled, kind="stable")[: 1 + len(filled) * REOPENED // 100]] = True
                yield pd.DataFrame(
                    {
                        "item": np.asarray(row.items)[order],
                        "length": lengths[order],
                        "sequence_id": (row.block << 24) + plan[order],
                        "offset": offsets,
                        "again": worst[plan[order]],
                    }
                )

    return run


def _pack_blocks(items: DataFrame, blocks: int) -> DataFrame:
    """Pack (``item``, ``length``) within blocks; ``again`` marks what to pack once more."""
    spark = items.sparkSession
    block = F.pmod(F.xxhash64("item"), F.lit(blocks))
    dealt = staged(
        items.groupBy(block.alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("length", "item")), asc=False).alias("of"))
        .select("block", F.col("of.length").alias("lengths"), F.col("of.item").alias("items")),
        "packing-blocks",
    )
    tasks = max(1, min(blocks * ISLANDS, 4 * spark.sparkContext.defaultParallelism, 10_000))
    islands = dealt.select(
        "block", F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island"), "lengths"
    )
    none = F.lit(None).cast("array<long>")
    state = islands.withColumns({"own": none, "guest": none})
    for epoch in range(EPOCHS):
        elites = staged(
            arrow_tasks(state)
            .repartition(tasks, "block", "island")
            .mapInPandas(
                _evolve_rows(epoch), "block long, island int, sequences int, plan array<long>"
            ),
            "packing-elites",
        )
        own = elites.select("block", "island", F.col("plan").alias("own"))
        guest = elites.select(
            "block", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("plan").alias("guest")
        )
        state = islands.join(own, ["block", "island"]).join(guest, ["block", "island"])
    best = elites.groupBy("block").agg(F.min_by("plan", F.struct("sequences", "island")).alias("plan"))
    return dealt.join(best, "block").mapInPandas(
        _lay_out(blocks > 1), "item long, length long, sequence_id long, offset long, again boolean"
    )


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``SEQUENCE_TOKENS``.

    Returns the columns of ``token_pieces`` with ``sequence_id`` and ``offset``.
    Offsets start at 0 and leave no gaps. Repeated rows are packed as rows of
    their own. An empty table gives an empty result.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = staged(
        token_pieces(docs, path).withColumn("item", F.monotonically_increasing_id()), "packing-pieces"
    )
    full = F.col("length") == SEQUENCE_TOKENS
    items, rounds, placed = pieces.where(~full).select("item", "length"), 0, []
    count = items.count()
    while count:
        blocks = -(-count // BLOCK_PIECES)
        packed = staged(_pack_blocks(items, blocks), "packing-round")
        number = (F.lit(rounds).cast("long") * F.lit(1 << 56)) + F.col("sequence_id")
        placed.append(packed.where(~F.col("again")).select("item", number.alias("sequence_id"), "offset"))
        items, rounds = packed.where("again").select("item", "length"), rounds + 1
        count = items.count()
    alone = pieces.where(full).withColumns(
        {"sequence_id": -1 - F.col("item"), "offset": F.lit(0).cast("long")}
    )
    for part in placed:
        alone = alone.unionByName(pieces.join(part, "item"))
    return alone.drop("item")


def packed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return pack_documents(read_documents(spark, data_dir))
