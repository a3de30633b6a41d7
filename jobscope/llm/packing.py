"""Packing tokenized documents into as few sequences of fixed length as possible.

Documents are tokenized once; only lengths and checksums take part in the
packing. The pieces are dealt evenly to groups of bounded size, and each group
is packed by itself: a best-fit packing is the first solution, and where it
may use a sequence too many, bin completion looks for a better one.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.session import saved
from jobscope.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
GROUP_PIECES = 50_000      # pieces that are packed together
SEARCH_STEPS = 50_000      # fillings that the search tries before it settles for the best so far
REMEMBERED = 400_000       # words whose ids a worker keeps

_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Token ids of words, as 32-bit numbers.

    The tokenizer drops white space and joins nothing across it, so the ids of
    a text are those of its words in a row. Nor does it join letters with
    the full stop or comma after them. A word of Latin letters is all one unit
    to it, which its BPE model takes directly; other words take the long way.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}

    def ids(self, words: list[str]) -> list[bytes]:
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        other = []
        for word in words:
            if word in known:
                continue
            letters = word.rstrip(",.")
            if not latin(letters):
                other.append(word)
                continue
            found = known.get(letters)
            if found is None:
                text = letters.lower() if letters.isascii() else self.as_bytes(letters.lower())[0][0]
                found = known[letters] = array("I", [t.id for t in self.model.tokenize(text)]).tobytes()
            if letters != word:
                known[word] = found + self.whole([word[len(letters):]])[0]
        for at in range(0, len(other), 5000):
            self.whole(other[at:at + 5000])
        return [known[w] for w in words]

    def whole(self, words: list[str]) -> list[bytes]:
        """Ids of any words, by way of the whole tokenizer; single signs are remembered."""
        if len(words) == 1 and words[0] in self.known:
            return [self.known[words[0]]]
        found = [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        self.known.update(zip(words, found))
        return found


def latin(word: str) -> bool:
    """Letters only, all of Latin-1, whose lower case and normal form leave no choice."""
    return word.isalpha() and (word.isascii() or max(word) < "\u0100")


def text_ids(texts: pa.Array, encoder: WordEncoder) -> Iterator[bytes]:
    """The token ids of each text."""
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    ids = encoder.ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
    length = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    start = np.cumsum(length) - length
    index = coded.indices.to_numpy()
    upto = np.concatenate([[0], np.cumsum(length[index])])
    place = np.arange(upto[-1]) + np.repeat(start[index] - upto[:-1], length[index])
    tokens = np.frombuffer(b"".join(ids), np.uint32)[place]
    ends = upto[words.offsets.to_numpy() - words.offsets[0].as_py()].tolist()
    for low, high in zip(ends, ends[1:]):
        yield tokens[low:high].tobytes()


def token_pieces(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Tokenize documents, end each with ``end_id`` and cut those longer than a sequence.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, if asked for, the
    ``ids`` themselves. Null text counts as empty and gives the end id alone.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    end = np.array([end_id], "<u4").tobytes()
    width = 4 * sequence_tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _encoders:
            _encoders[tokenizer_path] = WordEncoder(tokenizer_path)
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                rows = []
                for row, ids in enumerate(text_ids(batch["text"], _encoders[tokenizer_path])):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), width)):
                        own = ids[start:start + width]
                        rows.append((row, piece, start // 4, len(own) // 4, zlib.crc32(own),
                                     np.frombuffer(own, "<u4") if with_ids else None))
                row, piece, start, length, crc, own = zip(*rows)
                columns = [batch["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()),
                           pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
                columns += [pa.array(own, pa.list_(pa.int32()))] * with_ids
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
                           + ", ids array<int>" * with_ids)


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Put each size, largest first, where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: some bin has room r
    for size in sorted(sizes, reverse=True):
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(size)
        by_room[room - size].append(at)
        rooms |= 1 << (room - size)
    return bins


class Stock:
    """Sizes still to pack, with bit sets that find the ones that add up to a sum."""

    def __init__(self, sizes: list[int], capacity: int):
        self.capacity = capacity
        self.count = np.bincount(sizes, minlength=capacity + 1).tolist()
        self.there = sum(1 << s for s, n in enumerate(self.count) if n)
        self.mirror = sum(1 << (capacity - s) for s, n in enumerate(self.count) if n)

    def take(self, sizes: tuple[int, ...], back: bool = False) -> None:
        for s in sizes:
            was = self.count[s]
            self.count[s] += 1 if back else -1
            if not was or not self.count[s]:
                self.there ^= 1 << s
                self.mirror ^= 1 << (self.capacity - s)

    def sums(self, total: int, below: int, most: int) -> Iterator[tuple[int, ...]]:
        """Up to ``most`` sizes, none over ``below``, that add up to ``total``; few and large ones first."""
        if total == 0:
            yield ()
            return
        if total <= below and self.count[total]:
            yield (total,)
        if most >= 2:
            pairs = self.there & (self.mirror >> (self.capacity - total)) & ((1 << (min(below, total - 1) + 1)) - 1)
            while pairs:
                a = pairs.bit_length() - 1
                if 2 * a < total:
                    break
                if 2 * a > total or self.count[a] > 1:
                    yield (a, total - a)
                pairs ^= 1 << a
        if most >= 3:
            firsts = self.there & ((1 << (min(below, total - 1) + 1)) - 1)
            while firsts:
                a = firsts.bit_length() - 1
                if 3 * a < total:
                    break
                self.take((a,))
                found = [(a, *rest) for rest in self.sums(total - a, min(a, total - a), most - 1) if len(rest) > 1]
                self.take((a,), back=True)
                yield from found
                firsts ^= 1 << a


def completed(sizes: list[int], capacity: int, steps: int = SEARCH_STEPS) -> list[list[int]]:
    """Pack sizes into as few bins as the search finds.

    Bin completion: fill the bin of the largest size left, trying fillings in
    order of the room they waste. Of fillings with equal waste those of few,
    large sizes come first, as they leave the small ones that fit anywhere. A
    branch ends when its waste rules out a better packing than the best known.
    """
    best = best_fit(sizes, capacity)
    total = sum(sizes)
    while len(best) > -(-total // capacity):
        spare = (len(best) - 1) * capacity - total
        stock, path, wasted = Stock(sizes, capacity), [], 0

        def fillings(spare: int) -> Iterator[tuple[tuple[int, ...], int]]:
            largest = stock.there.bit_length() - 1
            stock.take((largest,))
            room = capacity - largest
            smallest = (stock.there & -stock.there).bit_length() - 1
            for waste in range(min(spare, room) + 1):
                if room - waste and room - waste < smallest:
                    continue
                for rest in stock.sums(room - waste, room - waste, 3):
                    stock.take((largest,), back=True)  # the search has put all back when it asks for the next
                    yield (largest, *rest), waste
                    stock.take((largest,))
            stock.take((largest,), back=True)

        open_ = [fillings(spare)]
        while open_ and stock.there and steps > 0:
            steps -= 1
            filling, waste = next(open_[-1], (None, 0))
            if filling is None:
                open_.pop()
                if path:
                    last, lost = path.pop()
                    stock.take(last, back=True)
                    wasted -= lost
                continue
            stock.take(filling)
            path.append((filling, waste))
            wasted += waste
            open_.append(fillings(spare - wasted) if stock.there else iter(()))
        if stock.there:
            break
        best = [list(filling) for filling, _ in path]
    return best


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a written table of pieces with a ``length``.

    The pieces are dealt out evenly, whatever their ids, so that a group holds
    about ``GROUP_PIECES`` at any size of the table.
    """
    columns = pieces.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        waiting: dict[int, list[int]] = {}
        for at, length in enumerate(rows["length"].tolist()):
            waiting.setdefault(length, []).append(at)
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        first = TaskContext.get().partitionId() << 40
        for number, filling in enumerate(completed(rows["length"].tolist(), sequence_tokens)):
            place = 0
            for length in filling:
                at = waiting[length].pop()
                sequence[at], offset[at] = first + number, place
                place += length
        yield rows.assign(sequence_id=sequence, offset=offset)[[*columns, "sequence_id", "offset"]]

    groups = -(-pieces.count() // GROUP_PIECES) or 1
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.repartition(groups).mapInPandas(run, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, **options) -> DataFrame:
    """Pack every document: one row per piece, with its place in a sequence.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``
    (and ``ids`` with ``with_ids=True``). Repeated rows are packed each by
    itself; other columns are ignored; an empty table gives no rows.
    """
    return pack_pieces(saved(token_pieces(docs, tokenizer_path, **options), "token-pieces"),
                       options.get("sequence_tokens", SEQUENCE_TOKENS))


def training_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids`` from pieces that were packed with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole documents table into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
