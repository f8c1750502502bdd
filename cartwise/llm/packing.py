"""Packing of tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.stored import stored
from cartwise.llm.words import hash_words, slices

SEQUENCE = 4096
END_OF_DOCUMENT = 1
GROUP_PIECES = 100_000
REMEMBERED_WORDS = 1_000_000


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: itself if it prints, else one from 256 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    return {b: chr(b) for b in printed} | {b: chr(256 + i) for i, b in enumerate(others)} | {32: " "}


_BYTE_CHARACTERS = _byte_characters()


class _WordIds:
    """Token ids of white-space delimited words, remembered per worker process.

    The vocabulary never joins characters across white space, so a text's ids
    are its words' ids in a row, and each distinct word is encoded once.  It
    ignores case and ends a token between a letter and a comma or full stop,
    so "Word," costs no more than a look at "word".  Words are looked up by their
    64-bit hash, all words of a slice of documents at once.
    """

    _by_file: dict[str, "_WordIds"] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # For words of lower-case Latin letters, which need no rewriting and are one piece each.
        plain = json.loads(self.tokenizer.to_str()) | {"normalizer": None, "pre_tokenizer": {"type": "CharDelimiterSplit", "delimiter": " "}, "added_tokens": []}
        self.plain = Tokenizer.from_str(json.dumps(plain))
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # of known words, in order
        self.start, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)  # of their ids
        self.ids = np.zeros(0, "<u4")

    @classmethod
    def of(cls, path: str) -> "_WordIds":
        if path not in cls._by_file:
            cls._by_file[path] = cls(path)
        return cls._by_file[path]

    @staticmethod
    def _stem(word: bytes) -> bytes:
        """The word without its last comma or full stop, if that follows a Latin letter.

        A letter whose lower case ends in a combining mark, like the dotted
        capital I, does not count: the mark shares a token with what follows.
        """
        if word[-1:] in (b",", b".") and len(word) > 1:
            last = word[:-1].decode()[-1]
            if last < "\u0250" and last.lower().isalpha():
                return word[:-1]
        return word

    @staticmethod
    def _encode(tokenizer, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of each word, as bytes.

        Words of letters alone end with their only word-final token, so they
        are encoded many at a time, as one text, and cut apart there.
        """
        texts = [word.decode() for word in words]
        plain = [i for i, text in enumerate(texts) if text.isalpha() and text.islower() and max(text) < "\u0250"]
        joined = [b" ".join([words[i] for i in plain[at : at + 100]]).decode("latin-1").translate(_BYTE_CHARACTERS) for at in range(0, len(plain), 100)]
        ids = np.concatenate([np.zeros(0, "<u4"), *self._encode(self.plain, joined)])
        ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
        found = {}
        if len(ends) == len(plain):
            raw, start = ids.tobytes(), 0
            for i, end in zip(plain, ends.tolist()):
                found[words[i]] = raw[start:end]
                start = end
        rest = [i for i, word in enumerate(words) if word not in found]
        for i, own in zip(rest, self._encode(self.tokenizer, [texts[i] for i in rest])):
            found[words[i]] = own.tobytes()
        return found

    def _ids_of(self, words: list[bytes]) -> dict[bytes, bytes]:
        """As :meth:`_encode_words`, looking up those that are known."""
        hashes = hash_words(pa.array([b" ".join(words).decode()])).hashes
        known = np.isin(hashes, self.hashes)
        at = np.searchsorted(self.hashes, hashes[known])
        start, end = self.start[at].tolist(), (self.start[at] + self.count[at]).tolist()
        found = {words[i]: self.ids[a:b].tobytes() for i, a, b in zip(np.flatnonzero(known).tolist(), start, end)}
        return found | self._encode_words([words[i] for i in np.flatnonzero(~known).tolist()])

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        stems = [self._stem(word) for word in words]
        ids = self._ids_of(list({*stems, b",", b"."}))
        found = [ids[stem] if stem == word else ids[stem] + ids[word[-1:]] for word, stem in zip(words, stems)]
        count = np.array([len(ids) for ids in found], np.int64) // 4
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.start = np.insert(self.start, at, len(self.ids) + np.cumsum(count) - count)
        self.count = np.insert(self.count, at, count)
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), "<u4")])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        words = hash_words(texts, lower=True)
        distinct, which = np.unique(words.hashes, return_inverse=True)
        if len(self.hashes) > REMEMBERED_WORDS:
            self._forget()
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        if new.any():
            example = np.zeros(len(distinct), np.int64)
            example[which] = np.arange(len(which))
            raw, example = words.data.tobytes(), example[new]
            self._learn(distinct[new], [raw[a:b].lower() for a, b in zip(words.start[example].tolist(), words.end[example].tolist())])
        at = np.searchsorted(self.hashes, distinct)
        count = self.count[at][which]
        ends = np.cumsum(count)
        places = np.repeat(self.start[at][which] - (ends - count), count) + np.arange(count.sum())
        return self.ids[places], np.diff(np.concatenate([[0], ends])[words.first])

    def encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`encode`, for texts whose words can't be taken one by one."""
        found = self._encode(self.tokenizer, texts.to_pylist())
        return np.concatenate([np.zeros(0, "<u4"), *found]), np.array([len(ids) for ids in found], np.int64)


def _cut(batches: Iterator[pa.RecordBatch], path: str, length: int, end: int) -> Iterator[pa.RecordBatch]:
    known = _WordIds.of(path)
    for batch in batches:
        for rows in slices(batch, "text"):
            rows = rows.set_column(1, "text", rows.column("text").fill_null(""))
            # A combining mark may change the letter before it, and a special token may hold a space.
            whole = pc.match_substring_regex(rows.column("text"), "<\\||[\u0300-\u033f]")
            for part, encode in ((rows.filter(pc.invert(whole)), known.encode), (rows.filter(whole), known.encode_whole)):
                ids, count = encode(part.column("text"))
                ids = np.insert(ids, np.cumsum(count), end)
                count = count + 1
                pieces = -(-count // length)
                piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                starts = np.repeat(np.cumsum(count) - count, pieces) + piece * length
                edges = 4 * np.append(starts, len(ids))
                yield pa.RecordBatch.from_arrays([
                    part.column("id").take(pa.array(np.repeat(np.arange(len(count)), pieces))),
                    pa.array(piece, pa.int32()),
                    pa.array(piece * length, pa.int64()),
                    pa.Array.from_buffers(pa.binary(), len(piece), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]),
                ], ["id", "piece", "start", "ids"])


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = SEQUENCE,
    end: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenise whole texts, append the end id, and cut only what exceeds ``length``.

    ``tokenizer_file`` is a file of the ``tokenizers`` library whose pattern
    never spans white space; every executor must be able to open it.  Returns
    one row per piece: the id column, ``piece`` (from 0), ``start`` (the
    document's ids before it) and ``ids`` (little-endian unsigned 32-bit).  A
    null or empty text gives one piece that holds the end id alone.
    """
    rows = docs.select(F.col(id_column).alias(id_column), F.col(text_column).cast("string").alias("text")).toDF("id", "text")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        lambda batches: _cut(batches, tokenizer_file, length, end), f"id {kind}, piece int, start long, ids binary"
    ).withColumnRenamed("id", id_column)


def _best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Longest piece first, each into the open sequence that it fills best."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set while some sequence has exactly r free places
    for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        need = lengths[piece]
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, own = size, len(bins)
            bins.append([])
        bins[own].append(piece)
        if room > need:
            by_room[room - need].append(own)
            rooms |= 1 << (room - need)
    return bins


class _Underfull:
    """Sequences with room left, found by the lengths of their pieces.

    A sequence that holds a piece of length z and has room r can take any amount
    up to z + r if it gives that piece away.  ``reach`` has the most that this
    allows for every z, over all sequences; at 0 nothing is given away.
    """

    def __init__(self, sequences: list[list[int]], lengths: list[int], size: int):
        self.pieces: list[dict[int, list[int]]] = []  # of each sequence, by length
        for own in sequences:
            self.pieces.append({})
            for piece in own:
                self.pieces[-1].setdefault(lengths[piece], []).append(piece)
        self.room = [size - sum(lengths[p] for p in own) for own in sequences]
        self.version = [0] * len(sequences)
        self.reach = np.full(size + 1, -1)
        self.roomiest: list[list[tuple[int, int, int]]] = [[] for _ in range(size + 1)]

    def enter(self, sequence: int) -> None:
        room = self.room[sequence]
        if room:
            for length in (0, *self.pieces[sequence]):
                heappush(self.roomiest[length], (-room, sequence, self.version[sequence]))
                self.reach[length] = max(self.reach[length], length + room)

    def leave(self, sequence: int) -> None:
        self.version[sequence] += 1
        for length in (0, *self.pieces[sequence]):
            heap = self.roomiest[length]
            while heap and heap[0][2] != self.version[heap[0][1]]:
                heappop(heap)
            self.reach[length] = length - heap[0][0] if heap else -1

    def move(self, source: int, target: int, length: int) -> None:
        own = self.pieces[source][length]
        self.pieces[target].setdefault(length, []).append(own.pop())
        if not own:
            del self.pieces[source][length]
        self.room[source] += length
        self.room[target] -= length

    def exchange(self, source: int) -> int | None:
        """Make the exchange that takes most from ``source``; return the sequence that it went to.

        One piece moves, or one or two pieces change places with a smaller one.
        """
        own = self.pieces[source]
        single = np.fromiter(own, np.int64, len(own))
        a, b = np.triu_indices(len(single))
        twice = (a != b) | np.array([len(pieces) > 1 for pieces in own.values()])[a]
        first, second = np.concatenate([single, single[a[twice]]]), np.concatenate([0 * single, single[b[twice]]])
        offer = first + second
        back = np.searchsorted(np.maximum.accumulate(self.reach), offer)  # shortest piece to take in return
        best = int(np.argmax(offer - back))
        if back[best] >= offer[best]:
            return None
        back = int(back[best])
        target = self.roomiest[back][0][1]
        self.leave(target)
        for length in (int(first[best]), int(second[best])):
            if length:
                self.move(source, target, length)
        if back:
            self.move(target, source, back)
        self.enter(target)
        return target


def pack(lengths: list[int], size: int) -> list[list[int]]:
    """Place pieces into few sequences of ``size`` tokens; returns the pieces of each.

    Best fit gives the start.  Then the emptiest sequence hands pieces to fuller
    ones, by moves and by exchanges for smaller pieces, until it is empty or no
    exchange is left; then the next emptiest does.  Every exchange raises the sum of squared fills, so the search
    ends: when the tokens need all sequences that are left, or when no sequence
    can hand anything to a fuller one.
    """
    sequences = _best_fit(lengths, size)
    least = -(-sum(lengths) // size)
    found = _Underfull(sequences, lengths, size)
    used, moved = len(sequences), True
    while moved and used > least:
        moved = False
        for i in range(len(sequences)):
            found.leave(i)
        waiting = [(-found.room[i], i) for i in range(len(sequences)) if 0 < found.room[i] < size]
        heapify(waiting)
        for _, i in waiting:
            found.enter(i)
        while waiting and used > least:
            room, source = heappop(waiting)
            if -room != found.room[source]:  # it has taken something in since
                continue
            found.leave(source)
            while found.pieces[source] and (target := found.exchange(source)) is not None:
                moved = True
                if found.room[target]:
                    heappush(waiting, (-found.room[target], target))
            used -= not found.pieces[source]
    return [sorted(piece for own in pieces.values() for piece in own) for pieces in found.pieces if pieces]


def _place(pieces: pa.Table, size: int) -> pa.Table:
    pieces = pieces.sort_by([("order", "ascending"), ("id", "ascending"), ("piece", "ascending"), ("length", "ascending")])
    lengths = pieces.column("length").to_pylist()
    group = pieces.column("group")[0].as_py() << 32
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, own in enumerate(sorted(pack(lengths, size))):
        at = 0
        for piece in own:
            sequence[piece], offset[piece] = group + i, at
            at += lengths[piece]
    return pieces.drop_columns(["group"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))


def pack_pieces(
    pieces: DataFrame,
    id_column: str = "doc_id",
    size: int = SEQUENCE,
    group_pieces: int = GROUP_PIECES,
    order_column: str | None = None,
) -> DataFrame:
    """Assign every piece a sequence and its place there.

    ``pieces`` has the id column, ``piece`` and ``length`` (1 to ``size``);
    further columns are kept.  Adds ``sequence_id`` and ``offset``; the pieces
    of a sequence follow each other without gaps from 0.

    Pieces are packed in groups of about ``group_pieces``: no group grows with
    the corpus, and each can waste one sequence at most beyond its own packing.
    With an ``order_column``, a group is a range of it, and sequence numbers rise
    from group to group.  Otherwise a hash deals the pieces, as only lengths matter.
    """
    order = F.col(order_column) if order_column else F.lit(0)
    pieces = stored(pieces.withColumn("order", order).withColumnRenamed(id_column, "id"))
    groups = pieces.count() // group_pieces + 1
    if order_column:
        dealt = pieces.repartitionByRange(groups, "order").withColumn("group", F.spark_partition_id().cast("long"))
    else:
        dealt = pieces.withColumn("group", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    packed = dealt.groupBy("group").applyInArrow(lambda t: _place(t, size), f"{fields}, sequence_id long, offset long")
    return packed.drop("order").withColumnRenamed("id", id_column)
