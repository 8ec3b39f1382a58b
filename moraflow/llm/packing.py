"""Cut documents into token pieces and pack these into as few sequences of fixed length as possible."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moraflow.llm import textarrays
from moraflow.llm.remembered import remembered
from moraflow.session import checkpoint_dir

#: Words whose tokens a worker remembers; bounds the worker's memory.
KNOWN_WORDS = 1_000_000
#: Pieces packed together by one task, on average.
GROUP_PIECES = 40_000
#: Stands between words that are tokenized in one call; words that hold it are tokenized alone.
MARK = b"|"
#: Normalization that equals lower-casing for text in Latin letters between white space.
FOLDING = {
    "type": "Sequence",
    "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
}


class WordTokens:
    """Token ids of texts under a tokenizer that never joins words across white space.

    Texts repeat words, so each word is tokenized once and then looked up.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's own core only
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        self.folds = parts.get("normalizer") == FOLDING
        self.folded = Tokenizer.from_str(json.dumps(parts | {"normalizer": None})) if self.folds else self.tokenizer
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}  # words known before; those met again move over
        self.mark = self._ids([MARK])[0]

    def _ids(self, words: list[bytes]) -> np.ndarray:
        """Ids of some words, one after the other; folding them here is faster where it is simple."""
        text = b" ".join(words).decode()
        simple = self.folds and max(text, default=" ") < "\u0250"
        tokenizer = self.folded if simple else self.tokenizer
        found = tokenizer.encode_batch_fast([text.lower() if simple else text], add_special_tokens=False)
        return np.array(found[0].ids, dtype="<u4")

    def learn(self, words: set[bytes]) -> None:
        if len(self.known) + len(words) > KNOWN_WORDS // 2:
            self.known, self.older = {}, self.known
        new = []
        for word in words:
            if word not in self.known:
                if word in self.older:
                    self.known[word] = self.older[word]
                else:
                    new.append(word)
        plain = [w for w in new if MARK not in w and len(w) < textarrays.LONG_WORD]
        for start in range(0, len(plain), 2000):
            part = plain[start : start + 2000]
            ids = self._ids([x for word in part for x in (word, MARK)])
            stops = np.flatnonzero(ids == self.mark).tolist()
            content, begin = ids.tobytes(), 0
            for word, stop in zip(part, stops, strict=True):
                self.known[word] = content[begin : 4 * stop]
                begin = 4 * stop + 4
        for word in new:
            if word not in self.known:
                ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
                self.known[word] = np.array(ids, dtype="<u4").tobytes()

    def words(self, text: bytes) -> list[bytes]:
        """The words of a text, in lower case if the tokenizer does not tell the cases apart."""
        return (text.lower() if self.folds and MARK not in text else text).split()

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each UTF-8 text."""
        split = [self.words(text) for text in texts]
        self.learn(set().union(*split))
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))


def _word_tokens(definition: str) -> WordTokens:
    """The worker's tokenizer, which keeps its known words from task to task."""
    return remembered(("words", zlib.crc32(definition.encode())), lambda: WordTokens(definition))


def token_pieces(docs: DataFrame, definition: str, length: int = 2048, end: int = 0) -> DataFrame:
    """The pieces of each document: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    ``definition`` is the JSON text of a tokenizer of the tokenizers library
    that splits at white space.  A document is its text's ids, without special
    tokens, and the id ``end``; a null text is empty.  A document over
    ``length`` ids is cut into pieces of that length, the last may be shorter.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(definition)
        last = np.array([end], dtype="<u4").tobytes()
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for texts in textarrays.slices(batch.column("text")):
                content, bounds = texts.data.tobytes(), texts.offsets.tolist()
                own = [content[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                rows = []
                for doc_id, found in zip(ids[texts.first : texts.first + len(texts)], tokens.encode(own), strict=True):
                    found += last
                    for piece, at in enumerate(range(0, len(found), 4 * length)):
                        part = found[at : at + 4 * length]
                        rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fewest(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins below which no packing of these lengths can go."""
    count = np.bincount(lengths, minlength=capacity + 1)
    many, total = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    half = capacity // 2
    least = -(-int(total[-1]) // capacity)
    for small in range(1, half + 1):
        alone = many[capacity] - many[capacity - small]
        large = many[capacity - small] - many[half]
        room = large * capacity - (total[capacity - small] - total[half])
        rest = total[half] - total[small - 1]
        least = max(least, int(alone + large + max(0, -(-(rest - room) // capacity))))
    return least


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Put each piece, longest first, into the fullest bin that has room for it."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has r places left
    bins: list[list[int]] = []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[piece])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
            bins[chosen].append(piece)
        else:
            room, chosen = capacity, len(bins)
            bins.append([piece])
        open_bins[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return bins


def empty_bins(bins: list[list[int]], lengths: np.ndarray, capacity: int, least: int) -> list[list[int]]:
    """Exchange pieces between underfull bins until bins become empty.

    The emptiest bin gives.  A piece of it moves to another bin, or changes
    places with one or two shorter ones there, whichever fills the other bin
    most.  Every step adds to the sum of squared fills, so the search ends.  It
    stops at ``least`` bins, or when no bin can give any more.
    """
    fill = np.array([int(lengths[b].sum()) for b in bins])
    used = len(bins)
    stuck = np.zeros(len(bins), dtype=bool)
    home = np.empty(len(lengths), dtype=np.int64)
    for number, members in enumerate(bins):
        home[members] = number
    while used > least:
        ready = np.flatnonzero((fill > 0) & (fill < capacity) & ~stuck)
        if not len(ready):
            break
        giver = int(ready[np.argmin(fill[ready])])
        step = _best_step(bins, lengths, capacity, fill, home, giver)
        if step is None:
            stuck[giver] = True
            continue
        taker, gives, takes = step
        for piece in gives:
            bins[giver].remove(piece)
            bins[taker].append(piece)
            home[piece] = taker
        for piece in takes:
            bins[taker].remove(piece)
            bins[giver].append(piece)
            home[piece] = giver
        moved = int(lengths[gives].sum() - lengths[takes].sum())
        fill[giver] -= moved
        fill[taker] += moved
        used -= not fill[giver]
    return [b for b in bins if b]


def _best_step(bins, lengths, capacity, fill, home, giver):
    room = capacity - fill
    room[giver] = 0
    room[fill < fill[giver]] = 0
    others = np.flatnonzero(room[home] > 0)
    best, found = 0, None
    for piece in bins[giver]:
        size = int(lengths[piece])
        fits = np.flatnonzero(room >= size)
        if len(fits):
            taker = int(fits[np.argmin(room[fits])])
            return taker, [piece], []
        gain = size - lengths[others]
        gain[(gain <= 0) | (gain > room[home[others]])] = 0
        if len(gain) and gain.max() > best:
            best = int(gain.max())
            other = int(others[np.argmax(gain)])
            found = int(home[other]), [piece], [other]
        for taker in np.argsort(-room)[:8].tolist():
            members = sorted(bins[taker], key=lambda p: lengths[p])[:2]
            if len(members) == 2 and best < size - int(lengths[members].sum()) <= room[taker]:
                best = size - int(lengths[members].sum())
                found = taker, [piece], members
    return found


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece a sequence and its place there: adds ``sequence_id`` and ``offset``.

    Pieces are dealt by hash into groups of about 40,000, each packed by one
    task: best fit first, then exchanges between underfull sequences.  A group
    ends with at most a few sequences that another group could have filled.
    """
    checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    groups = pieces.count() // GROUP_PIECES + 1

    def fill(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table["length"].to_numpy()
        bins = empty_bins(best_fit(lengths, capacity), lengths, capacity, fewest(lengths, capacity))
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for number, members in enumerate(bins):
            sequence[members] = number
            offset[members] = np.cumsum(lengths[members]) - lengths[members]
        sequence = sequence * groups + key[0].as_py()
        return table.drop_columns(["dealt"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    fields = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    dealt = pieces.withColumn("dealt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("dealt").applyInArrow(fill, f"{fields}, sequence_id long, offset long")
