"""Find credentials in texts by known patterns and by a trained tagger.

Patterns find assignments to telling names, access key ids and long hex runs.
A linear-chain conditional random field finds more: it tags every token as
outside, beginning or inside a secret from the token's shape, its neighbours
and the look of the file. It is trained on a bounded sample of the corpus into
which made-up secrets are planted, and decoded by Viterbi.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moistura.llm.tables import in_small_batches, read_corpus
from moistura.llm.words import slices, word_hashes

#: Patterns by kind, in order of precedence, and the least length of the group that must hold the secret.
PATTERNS = {
    "assign": (re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]{32,}"), 0, 32),
}
#: What a text must contain, lower-cased, before a pattern is tried.
NEEDED = {"assign": ("passw", "secret", "token", "apikey", "api_key"), "access": ("akia",), "hex": ("",)}
TAGGED = "tagged"
#: Documents that the tagger learns from.
TRAINING_DOCUMENTS = 120
TRAINING_STEPS = 60
#: Tokens in one training sequence.
TRAINING_WINDOW = 16

OUTSIDE, BEGIN, INSIDE = range(3)
_TOKEN_CHARS = (string.ascii_letters + string.digits + "+/_-").encode()
BREAKS = np.array([b < 128 and b not in _TOKEN_CHARS for b in range(256)])
_DIGIT = np.isin(np.arange(256), list(string.digits.encode()))
_UPPER = np.isin(np.arange(256), list(string.ascii_uppercase.encode()))
_LOWER = np.isin(np.arange(256), [*string.ascii_lowercase.encode(), *range(128, 256)])
_HEX = np.isin(np.arange(256), list(b"0123456789abcdef"))
_KIND = _DIGIT + 2 * _UPPER + 3 * _LOWER
#: Characters beside a token that count as features of their own.
_BESIDE = np.array([1 + b" \n=:\"'.,@".index(b) if b in b" \n=:\"'.,@" else 0 for b in range(256)])
_WORD_SLOTS = 1024
_WIDTHS = [12, 20, 10, 4, 10, 10, _WORD_SLOTS, _WORD_SLOTS, 4, 1]
_OFFSETS = np.concatenate([[0], np.cumsum(_WIDTHS)])


def token_features(part: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of all tokens of some texts: (rows of feature numbers, text number, start and end byte in the text)."""
    data = np.frombuffer(b"\n" + b"\n".join(part) + b"\n", dtype=np.uint8)
    inside = ~BREAKS[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    text_starts = np.cumsum([1] + [len(x) + 1 for x in part])
    text = np.searchsorted(text_starts, starts, side="right") - 1
    count = lambda flags: np.concatenate([[0], np.cumsum(flags, dtype=np.int32)])
    among = lambda sums: sums[ends] - sums[starts]
    length = ends - starts
    kind = _KIND[data]
    changes = count(np.concatenate([[False], kind[1:] != kind[:-1]]))
    digits, upper, lower = (among(count(table[data])) for table in (_DIGIT, _UPPER, _LOWER))
    words = word_hashes([x.lower() for x in part], BREAKS)[0] % np.uint64(_WORD_SLOTS - 1)
    words = np.where(digits == 0, words, _WORD_SLOTS - 1).astype(np.int64)
    marks = count(np.isin(data, list(b"={};:")))
    sizes = np.array([len(x) + 1 for x in part])
    code_like = np.minimum(3, 50 * (marks[text_starts[1:] - 1] - marks[text_starts[:-1]]) // sizes)
    features = np.stack([
        np.digitize(length, [2, 4, 6, 8, 10, 13, 16, 20, 24, 32, 40]),
        np.minimum(4, 5 * digits // length) * 4 + (upper > 0) * 2 + (lower > 0),
        np.minimum(9, changes[ends] - changes[starts + 1]),
        (among(count(_HEX[data])) == length) * 2 + (length >= 16),
        _BESIDE[data[starts - 1]], _BESIDE[data[ends]],
        np.roll(words, 1), np.roll(words, -1), code_like[text], np.zeros_like(length)], axis=1) + _OFFSETS[:-1]
    return features, text, starts - text_starts[text], ends - text_starts[text]


def _label(spans: list[tuple[int, int]], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    labels = np.zeros(len(starts), dtype=np.int64)
    for start, end in spans:
        within = np.flatnonzero((starts >= start) & (ends <= end))
        labels[within] = INSIDE
        labels[within[:1]] = BEGIN
    return labels


def _plant(text: str, rnd: random.Random) -> tuple[str, list[tuple[int, int]]]:
    """Put made-up secrets between the words of a text; return it with their byte spans."""
    def secret() -> str:
        letters = rnd.choice([string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/",
                              "0123456789abcdef", string.ascii_uppercase + string.digits, string.ascii_lowercase + string.digits])
        return rnd.choice(["", "", "sk_", "key-", "AKIA", "ghp_"]) + "".join(rnd.choices(letters, k=rnd.randrange(16, 48)))

    words, out, spans = text.split(" "), b"", []
    places = set(rnd.sample(range(len(words)), min(len(words), 1 + len(words) // 60)))
    for i, word in enumerate(words):
        if i in places:
            before, after = rnd.choice([("", ""), ("password=", ""), ('token = "', '"'), ("key: ", ""), ("auth=", ""), ("'", "'")])
            value = secret().encode()
            spans.append((len(out) + len(before), len(out) + len(before) + len(value)))
            out += before.encode() + value + after.encode() + b" "
        out += word.encode() + b" "
    return out.decode(), spans


def _paths(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Posterior of every tag and summed posterior of every move, for sequences (n, length, 3)."""
    n, length, _ = scores.shape
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    total = lambda x, axis: np.logaddexp.reduce(x, axis=axis)
    ahead[:, 0] = scores[:, 0] + moves[OUTSIDE]
    for t in range(1, length):
        ahead[:, t] = total(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
    for t in range(length - 2, -1, -1):
        behind[:, t] = total(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
    whole = total(ahead[:, -1], 1)
    tags = np.exp(ahead + behind - whole[:, None, None])
    pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores[:, 1:] + behind[:, 1:])[:, :, None, :] - whole[:, None, None, None])
    return tags, pairs.sum((0, 1)), tags[:, 0].sum(0)


def fit_tagger(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Train on texts by gradient ascent on the likelihood; return weights by feature and tag, and moves between tags."""
    rnd = random.Random(7)
    features, labels = [], []
    for text in texts:
        known = [(len(text[:start].encode()), len(text[:end].encode())) for _, start, end in pattern_spans(text, secrets_only=True)]
        for version, spans in ((text, known), _plant(re.sub(r"[^\s]{24,}", "", text), rnd)):
            rows, _, starts, ends = token_features([version.encode()])
            whole = len(rows) // TRAINING_WINDOW * TRAINING_WINDOW
            features.append(rows[:whole])
            labels.append(_label(spans, starts, ends)[:whole])
    features, labels = np.concatenate(features), np.concatenate(labels).reshape(-1, TRAINING_WINDOW)
    weights, moves = np.zeros((_OFFSETS[-1], 3)), np.zeros((3, 3))
    forbidden = np.zeros((3, 3))
    forbidden[OUTSIDE, INSIDE] = -1e6
    truth = np.eye(3)[labels]
    # A window that starts within a secret counts as starting outside, so its first tag is a beginning.
    truth[:, 0, BEGIN] += truth[:, 0, INSIDE]
    truth[:, 0, INSIDE] = 0
    true_moves = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
    true_moves[OUTSIDE] += truth[:, 0].sum(0)
    seen_w, seen_m = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    for _ in range(TRAINING_STEPS):
        scores = weights[features].sum(1).reshape(*labels.shape, 3)
        tags, pairs, first = _paths(scores, moves + forbidden)
        pairs[OUTSIDE] += first
        miss = (truth - tags).reshape(-1, 3)
        step_w = np.stack([np.bincount(features.ravel(), np.repeat(miss[:, k], features.shape[1]), minlength=len(weights))
                           for k in range(3)], axis=1) - 0.01 * weights
        step_m = true_moves - pairs - 0.01 * moves
        seen_w += step_w ** 2
        seen_m += step_m ** 2
        weights += 0.5 * step_w / np.sqrt(seen_w)
        moves += 0.5 * step_m / np.sqrt(seen_m)
    return weights, moves + forbidden


def _viterbi(scores: np.ndarray, moves: np.ndarray) -> list[int]:
    """The best tags of one run of tokens between tokens that are outside."""
    best, came = moves[OUTSIDE] + scores[0], []
    for row in scores[1:]:
        ways = best[:, None] + moves
        came.append(ways.argmax(0))
        best = ways.max(0) + row
    tags = [int((best + moves[:, OUTSIDE]).argmax())]
    for step in reversed(came):
        tags.append(int(step[tags[-1]]))
    return tags[::-1]


def tag_texts(texts: list[str | None], model: tuple[np.ndarray, np.ndarray]) -> Iterator[list[tuple[int, int]]]:
    """For every text, the (start, end) bytes of tagged secrets.

    The best path is exact. A token is left out of the search only where no
    path that tags it can be best: making it outside, and its successor a
    beginning, gains more than all moves between tags could lose.
    """
    weights, moves = model
    allowed = moves[moves > -1e5]
    most = 3 * (allowed.max() - allowed.min())
    for part in slices(texts, lower=False):
        features, text, starts, ends = token_features(part)
        scores = np.zeros((len(features), 3))
        for column in features.T:
            scores += weights[column]
        as_begin = np.append(np.maximum(0, scores[1:, INSIDE] - scores[1:, BEGIN]), 0)
        open_ = np.flatnonzero(scores[:, OUTSIDE] - scores[:, 1:].max(axis=1) <= most + as_begin) if len(scores) else np.empty(0, int)
        breaks = np.flatnonzero((np.diff(open_) > 1) | (np.diff(text[open_]) > 0)) + 1
        found: list[list[tuple[int, int]]] = [[] for _ in part]
        for run in np.split(open_, breaks) if len(open_) else []:
            spans = found[text[run[0]]]
            for place, tag in zip(run, _viterbi(scores[run], moves)):
                if tag == BEGIN:
                    spans.append((int(starts[place]), int(ends[place])))
                elif tag == INSIDE:
                    spans[-1] = (spans[-1][0], int(ends[place]))
        yield from found


def pattern_spans(text: str, secrets_only: bool = False) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all pattern matches by start, then kind; ``secrets_only`` leaves out the name of an assignment."""
    lowered, spans = text.lower(), []
    for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        if any(needed in lowered for needed in NEEDED[kind]):
            spans += [(m.start(group if secrets_only else 0), order, kind, m.end())
                      for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def in_characters(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of UTF-8 bytes as spans of characters."""
    if not spans or text.isascii():
        return spans
    # A character begins at every byte that does not continue one.
    begins = (np.frombuffer(text.encode(), dtype=np.uint8) & 0xC0) != 0x80
    before = np.concatenate([[0], np.cumsum(begins)])
    return [(int(before[start]), int(before[end])) for start, end in spans]


def outside_of(known: list[tuple[str, int, int]], spans: list[tuple[int, int]]) -> list[tuple[str, int, int]]:
    """The tagged ``spans`` that no ``known`` one (sorted by start) contains."""
    starts, ends = [start for _, start, _ in known], list(accumulate((end for *_, end in known), max))
    covered = lambda start, end: (i := bisect_right(starts, start)) and ends[i - 1] >= end
    return [(TAGGED, start, end) for start, end in spans if not covered(start, end)]


def train_on_corpus(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Train the tagger on ``TRAINING_DOCUMENTS`` documents, the first by a hash of their ids."""
    ids = [r[0] for r in docs.where("doc_id is not null and text is not null").select("doc_id").distinct()
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS).collect()]
    # One text for each id, however many rows have it.
    texts = docs.where(F.col("doc_id").isin(ids)).groupBy("doc_id").agg(F.min("text")).select("min(text)").collect() if ids else []
    return fit_tagger(sorted(r[0] for r in texts)[:TRAINING_DOCUMENTS] + ["The key is kept in a safe place by the owner of the house. " * 4])


def find_secrets(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], carry: tuple[str, ...] = ("doc_id",),
                 redact: str | None = None) -> DataFrame:
    """Return the ``carry`` columns of ``docs`` with ``spans``, an array of (kind, start, end).

    Offsets count characters of the text, the end is exclusive, and spans are
    ordered by start, then kind. Kinds are those of ``PATTERNS`` and ``tagged``
    for secrets that only the tagger finds. A null text has none. With
    ``redact``, a ``clean_text`` column holds the text with every secret
    replaced by that string. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, rows, clean = batch["_text"].tolist(), [], []
            for text, tagged in zip(texts, tag_texts(texts, shared.value)):
                spans = pattern_spans(text) if isinstance(text, str) else []
                spans += outside_of(spans, in_characters(text, tagged))
                order = [*PATTERNS, TAGGED]
                spans.sort(key=lambda s: (s[1], order.index(s[0])))
                rows.append([{"kind": kind, "start": start, "end": end} for kind, start, end in spans])
                if redact is not None:
                    clean.append(redacted(text, spans, redact))
            out = batch.drop(columns="_text")
            out["spans"] = rows
            if redact is not None:
                out["clean_text"] = clean
            yield out

    given = in_small_batches(docs).select(*carry, F.col("text").alias("_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema[:-1])
    return given.mapInPandas(search, f"{fields}, spans array<struct<kind: string, start: int, end: int>>"
                             + (", clean_text string" if redact is not None else ""))


def redacted(text: str | None, spans: list[tuple[str, int, int]], mark: str) -> str | None:
    """The text with every span replaced; spans that overlap become one mark."""
    if not spans:
        return text
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of the pattern matches, and all spans."""
    docs = read_corpus(spark, data_dir, "documents")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(docs, train_on_corpus(docs)).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != TAGGED)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))
