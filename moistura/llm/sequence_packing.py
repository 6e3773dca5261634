"""Pack tokenized documents into training sequences of one length with little padding.

Documents longer than a sequence are cut into full sequences and a rest. The
rests are dealt into bounded groups, and each group is spread over as many
sequences as its tokens need by Karmarkar-Karp multiway differencing: partial
partitions are merged with opposing imbalances until one is left, which fills
all sequences almost equally. If one overflows, the group gets more sequences.
"""

from __future__ import annotations

import heapq
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moistura.llm.tables import in_small_batches, read_corpus

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "word_bpe_49k.json"
#: Documents packed together: enough to fill sequences evenly, few enough for one task.
GROUP_DOCUMENTS = 2000
#: Distinct words whose token ids a task remembers, at about 200 bytes each; as many again stay from before while they recur.
REMEMBERED_WORDS = 200_000


#: Lower-cased words of printable ASCII and Latin letters, and how the tokenizer parts them.
_LATIN = "a-zß-öø-\u024f"
_PLAIN_WORD = re.compile(f"[!-~{_LATIN}]+")
_PARTS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LATIN}]+|[0-9]|[^0-9{_LATIN}]+")
#: Byte-level vocabularies write a byte as the Latin-1 character if that is visible, else as the next one from U+0100 on.
_HIDDEN = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE)]
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate(_HIDDEN)}


class WordIds(dict):
    """Token ids of white-space separated words, as little-endian 32-bit numbers.

    For the ``word_bpe_49k`` tokenizer, which lower-cases, drops white space and
    never joins words across it: a text's ids are those of its words in a row.
    Words in Latin letters go straight to its merge table, any others through
    the whole tokenizer. Special tokens' names are ordinary text.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenize = self.tokenizer.model.tokenize
        self.before: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.before = dict(self)
            self.clear()
        found = self[word] = self.before.get(word) or self._ids(word)
        return found

    def _ids(self, word: bytes) -> bytes:
        text = word.decode()
        lowered = text.lower()
        if _PLAIN_WORD.fullmatch(lowered):
            parts = _PARTS.findall(lowered)
            if not lowered.isascii():  # visible ASCII characters stand for themselves
                parts = [part.encode().decode("latin-1").translate(_BYTE_SIGNS) for part in parts]
            ids = [token.id for part in parts for token in self.tokenize(part)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        # Bytes are parted at ASCII white space only.
        return b"".join(map(self.__getitem__, text.encode().split())) if isinstance(text, str) else b""


def difference_partition(sizes: list[int], parts: int) -> list[list[int]]:
    """Spread items over ``parts`` lists with near-equal sums (Karmarkar-Karp); lists hold item numbers."""
    left, right, n = [], [], len(sizes)  # bundle n + i joins what left[i] and right[i] name: items or bundles
    heap = []
    for i, size in enumerate(sizes):
        sums, names = np.zeros(parts, dtype=np.int64), np.full(parts, -1)
        sums[0], names[0] = size, i
        heap.append((-size if parts > 1 else 0, i, sums, names))
    heapq.heapify(heap)
    while len(heap) > 1:
        # The two most uneven partial partitions; the fullest list of one meets the emptiest of the other.
        _, first, high, a = heapq.heappop(heap)
        _, _, low, b = heapq.heappop(heap)
        sums, b = high + low[::-1], b[::-1]
        both = np.flatnonzero((a >= 0) & (b >= 0))
        names = np.maximum(a, b)
        names[both] = np.arange(n + len(left), n + len(left) + len(both))
        left += a[both].tolist()
        right += b[both].tolist()
        order = np.argsort(-sums, kind="stable")
        heapq.heappush(heap, (int(sums[order[-1]] - sums[order[0]]), first, sums[order], names[order]))
    windows = []
    for name in heap[0][3].tolist() if heap else []:
        window, open_names = [], [name]
        while open_names:
            name = open_names.pop()
            if name >= n:
                open_names += [right[name - n], left[name - n]]
            elif name >= 0:
                window.append(name)
        windows.append(window)
    return windows


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Spread items over lists with sums within ``capacity``; their number rises in proportion to any excess."""
    parts = -(-sum(sizes) // capacity)
    while True:
        windows = difference_partition(sizes, parts)
        fullest = max((sum(sizes[i] for i in window) for window in windows), default=0)
        if fullest <= capacity:
            return [window for window in windows if window]
        parts = -(-parts * fullest // capacity)


def _pieces(docs: DataFrame, tokenizer_json: str, capacity: int, keep_ids: bool) -> DataFrame:
    """Cut every document's ids into pieces of ``capacity``, the last one shorter."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = WordIds(shared.value), np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                ids = encoder.encode(text) + end
                for start in range(0, len(ids), 4 * capacity):
                    piece = ids[start:start + 4 * capacity]
                    rows.append((doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece if keep_ids else None))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    return in_small_batches(docs).select("doc_id", "text").mapInPandas(
        tokenize, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary")


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = True) -> DataFrame:
    """Return (doc_id, start, length, ids_crc32, doc_tokens, ids, sequence_id, offset), one row per piece.

    Each document's ids end with the end-of-document id and lie in exactly one
    piece each; ``start`` counts the ids before the piece in its document and
    ``offset`` those before it in its sequence. ``ids`` are little-endian
    32-bit numbers (null unless ``keep_ids``). An empty or null text is one end
    id. Rows without doc_id and repeated rows are packed like all others; other
    columns are ignored.
    """
    groups = max(1, round(docs.count() / GROUP_DOCUMENTS))

    def fill(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        # Sorted, so that a task that runs again after a loss numbers its sequences alike.
        pieces = pieces.sort_values(["doc_id", "start", "length", "ids_crc32"], ignore_index=True)
        lengths = pieces["length"].to_numpy()
        rests = np.flatnonzero(lengths < capacity)
        windows = [[i] for i in np.flatnonzero(lengths == capacity)] + [
            rests[window].tolist() for window in pack(lengths[rests].tolist(), capacity)]
        order, counts = np.concatenate(windows), [len(window) for window in windows]
        before = np.cumsum(lengths[order]) - lengths[order]
        sequence, offset = np.empty((2, len(pieces)), dtype=np.int64)
        sequence[order] = key[0] + groups * np.repeat(np.arange(len(windows)), counts)
        offset[order] = before - np.repeat(before[np.cumsum([0, *counts[:-1]])], counts)
        pieces["sequence_id"], pieces["offset"] = sequence, offset
        return pieces.drop(columns="pack_group")

    pieces = _pieces(docs, tokenizer_json, capacity, keep_ids)
    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups))
    return pieces.withColumn("pack_group", group).groupBy("pack_group").applyInPandas(
        fill, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary, sequence_id long, offset long")


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer's definition from ``folder``, by default that of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return pack_documents(read_corpus(spark, data_dir, "documents"), read_tokenizer(), keep_ids=False).drop("ids")
