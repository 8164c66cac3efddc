"""Score texts with a byte-level language model by context-tree weighting.

Every byte is eight binary decisions. Each decision has one estimator for
every context length from none to DEPTH preceding bytes. A context's
Krichevsky-Trofimov estimate of all its decisions competes with the product
of its longer contexts, half and half, from the longest contexts upwards; on
the way down the same proportions mix the estimates of all depths into one
probability. The code length of a text is the sum over its bytes.

The model is as large as the corpus makes it, so it is never gathered in one
place: its nodes are rows, each depth is one aggregation and one join. Texts
are scored in slices. A slice asks only for the byte strings and words that it
holds, and gets one value for each.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.storage import stored

DEPTH = 5  # preceding bytes, from 2 to 6: a byte and its context are kept in one integer
SLICE_BYTES = 64_000_000
BUCKET_STRINGS = 500_000  # worked off together
COUNTED_BYTES = 1_000_000  # of texts, counted together: every byte takes about 50 while it is counted
SCORED_TEXTS = 100
BATCH_ROWS = 50_000
END = b"\n"


def normalised(text: bytes | None) -> bytes:
    """The words of a text in lower case, one space between them, and an end mark."""
    return b" ".join((text or b"").lower().split()) + END


def byte_strings(texts: list[bytes], depth: int = DEPTH) -> np.ndarray:
    """Every byte of the texts together with the `depth` bytes before it, as one integer.

    The nearest byte comes first and the byte itself last, so that shifting the
    context right by a byte shortens it. End marks stand before each text.
    """
    start = END * depth
    data = np.frombuffer(start + start.join(texts), np.uint8).astype(np.int64)
    strings = np.zeros(len(data) - depth, np.int64)
    for back in range(1, depth + 1):
        strings = strings << 8 | data[depth - back:len(data) - back]
    strings = strings << 8 | data[depth:]
    lengths = np.array([len(text) for text in texts])
    inner = np.cumsum(lengths[:-1] + depth) - depth  # where the end marks between two texts begin
    wanted = np.ones(len(strings), bool)
    wanted[(inner[:, None] + np.arange(depth)).ravel()] = False
    return strings[wanted]


def _sliced(docs: DataFrame, slice_bytes: int) -> DataFrame:
    """The normalised texts, in slices of up to about `slice_bytes`."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    docs = docs.coalesce(max(1 + size // slice_bytes, docs.sparkSession.sparkContext.defaultParallelism))

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa

        number, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            slices, texts = [], []
            for text in batch["text"]:
                texts.append(normalised(text.as_py()))
                if size and size + len(texts[-1]) > slice_bytes:
                    number, size = number + 1, 0
                size += len(texts[-1])
                slices.append(number)
            yield pa.RecordBatch.from_arrays([pa.array(slices, pa.int64()), batch["doc_id"], batch["learn"],
                                              pa.array(texts, pa.binary())], ["slice", "doc_id", "learn", "text"])

    return docs.mapInArrow(cut, "slice bigint, doc_id bigint, learn boolean, text binary")


class _Uses:
    """The words and byte strings of one slice with their uses, added up from few texts at a time."""

    def __init__(self, depth: int):
        self.depth, self.words = depth, Counter()
        self.strings, self.uses = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, texts: list[bytes], learn: bool) -> None:
        words = (word for text in texts for word in text.split())
        new, times = np.unique(byte_strings(texts, self.depth), return_counts=True)
        if learn:
            self.words.update(words)
            self.words[b""] += len(texts)  # the end of a text counts as a word
        else:
            times[:] = 0
            for word in (b"", *words):
                self.words.setdefault(word, 0)
        place = np.searchsorted(self.strings, new)
        known = place < len(self.strings)
        known[known] = self.strings[place[known]] == new[known]
        self.uses[place[known]] += times[known]
        self.strings = np.insert(self.strings, place[~known], new[~known])
        self.uses = np.insert(self.uses, place[~known], times[~known])

    def rows(self, number: int) -> Iterator:
        """(slice, word, string, uses) in small batches."""
        import pyarrow as pa

        def batch(words, strings, uses):
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(uses), number, np.int64)), words, strings, pa.array(uses, pa.int64())],
                                              ["slice", "word", "string", "uses"])

        words = iter(self.words.items())
        while some := list(islice(words, BATCH_ROWS)):
            yield batch(pa.array([word for word, _ in some], pa.binary()), pa.nulls(len(some), pa.int64()), [uses for _, uses in some])
        for low in range(0, len(self.strings), BATCH_ROWS):
            some = self.strings[low:low + BATCH_ROWS]
            yield batch(pa.nulls(len(some), pa.binary()), pa.array(some), self.uses[low:low + BATCH_ROWS])


def _parts(slices: DataFrame, depth: int) -> DataFrame:
    """The words and byte strings of every slice, with their uses in texts to learn from.

    A task holds these of one slice, and the texts of a small part of it.
    """

    def scan(batches: Iterator) -> Iterator:
        number, found = None, None
        waiting, size = {True: [], False: []}, 0

        def count():
            for learn, texts in waiting.items():
                if texts:
                    found.add(texts, learn)
                    texts.clear()

        for batch in batches:
            for low in range(0, len(batch), SCORED_TEXTS):
                for own, learn, text in zip(*(column.to_pylist() for column in batch.slice(low, SCORED_TEXTS).columns)):
                    if own != number:
                        if found:
                            count()
                            yield from found.rows(number)
                        number, found, size = own, _Uses(depth), 0
                    waiting[learn].append(text)
                    size += len(text)
                    if size > COUNTED_BYTES:
                        count()
                        size = 0
        if found:
            count()
            yield from found.rows(number)

    return slices.select("slice", "learn", "text").mapInArrow(scan, "slice bigint, word binary, string bigint, uses bigint")


def _log_gamma(x, log=np.log):
    """The logarithm of the gamma function of x > 0: Stirling's series from x + 8 on."""
    y = x + 8
    series = (y - 0.5) * log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5)
    steps = x
    for i in range(1, 8):
        steps = steps * (x + i)
    return series - log(steps)


def _estimate(zeros, ones, log=np.log):
    """Log probability that the Krichevsky-Trofimov estimator gives a sequence with these counts."""
    return (_log_gamma(zeros + 0.5, log) + _log_gamma(ones + 0.5, log) - _log_gamma(zeros + ones + 1.0, log)
            - math.log(math.pi))


class _Branch:
    """The decisions of the longest contexts that share all but their farthest two bytes.

    `levels` goes from the longest contexts to the shared ones: the decisions,
    their counts, the log probability of the longer contexts, and each
    decision's place in the next level.
    """

    def __init__(self, strings: np.ndarray, uses: np.ndarray):
        at = np.arange(8)
        self.bits = strings[:, None] >> 7 - at & 1
        decisions = (strings >> 8 << 8)[:, None] | 1 << at | (strings[:, None] & 255) >> 8 - at
        ids, place = np.unique(decisions.ravel(), return_inverse=True)
        self.place = place.reshape(-1, 8)
        ones = np.bincount(place, (self.bits * uses[:, None]).ravel(), len(ids))
        zeros, longer = np.bincount(place, np.repeat(uses, 8), len(ids)) - ones, None
        self.levels = []
        for _ in range(2):
            own = _estimate(zeros, ones)
            weight = own if longer is None else np.logaddexp(own, longer) - math.log(2)
            shorter, up = np.unique(ids >> 16 << 8 | ids & 255, return_inverse=True)
            self.levels.append((ids, zeros, ones, longer, up))
            zeros, ones, longer = (np.bincount(up, values, len(shorter)) for values in (zeros, ones, weight))
            ids = shorter
        self.levels.append((ids, zeros, ones, longer, None))

    def log_p(self, ids: np.ndarray, total: np.ndarray, left: np.ndarray, last: np.ndarray) -> np.ndarray:
        """log10 probability of every string's byte, from what the shared contexts give for each decision."""
        order = np.argsort(ids)
        total, left, last = total[order], left[order], last[order]
        for _, zeros, ones, longer, up in self.levels[1::-1]:
            total, left, last, seen = total[up], left[up], last[up], zeros + ones
            last = np.where(seen > 0, (ones + 0.5) / (seen + 1), last)
            share = 1.0 if longer is None else 1 / (1 + np.exp(np.minimum(longer - _estimate(zeros, ones), 700)))
            total, left = total + left * share * last, left * (1 - share)
        one = total[self.place]
        return np.log10(np.where(self.bits, one, 1 - one)).sum(axis=1)


def byte_probabilities(strings: DataFrame, depth: int = DEPTH) -> DataFrame:
    """(string, log_p): log10 probability of each byte after its context.

    `strings` holds each distinct string and its uses in training; a decision
    that was never met in a context is estimated from the next shorter one.
    The longest contexts are worked off in branches of at most 2^24 strings,
    whatever the size of the corpus, and the shorter ones as tables.
    """
    buckets = 1 + strings.count() // BUCKET_STRINGS
    strings = strings.withColumn("bucket", F.pmod(F.xxhash64(F.shiftright("string", 24)), F.lit(buckets)))

    def up(found):
        import pyarrow as pa

        ids, zeros, ones, longer, _ = _Branch(found["string"].to_numpy(), found["uses"].to_numpy()).levels[-1]
        return pa.Table.from_arrays([*map(pa.array, (ids, zeros, ones, longer))], ["id", "zeros", "ones", "longer"])

    levels = [stored(strings.groupBy("bucket").applyInArrow(up, "id bigint, zeros double, ones double, longer double").select(
        F.shiftright("id", 8).alias("context"), F.col("id").bitwiseAND(255).alias("node"), "zeros", "ones", "longer"), "contexts")]
    own, longer = _estimate(F.col("zeros"), F.col("ones"), F.log), F.col("longer")
    mixed = F.greatest(own, longer) + F.log1p(F.exp(-F.abs(own - longer))) - math.log(2)
    for _ in range(depth - 2):
        levels.append(stored(levels[-1].groupBy(F.shiftright("context", 8).alias("context"), "node").agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum(mixed).alias("longer")), "contexts"))

    # From the empty context down: what the shorter contexts add, the share left for longer ones, the latest estimate.
    share, seen, above = 1 / (1 + F.exp(longer - own)), F.col("zeros") + F.col("ones"), None
    for level in reversed(levels):
        nodes = level.select("context", "node", share.alias("share"),
                             F.when(seen > 0, (F.col("ones") + 0.5) / (seen + 1)).alias("estimate"))
        if above is None:
            nodes = nodes.withColumns({"total": F.lit(0.0), "left": F.lit(1.0), "last": F.lit(0.5)})
        else:
            nodes = nodes.withColumn("shorter", F.shiftright("context", 8)).join(
                above.withColumnRenamed("context", "shorter"), ["shorter", "node"])
        estimate = F.coalesce("estimate", "last")
        above = nodes.select("context", "node", (F.col("total") + F.col("left") * F.col("share") * estimate).alias("total"),
                             (F.col("left") * (1 - F.col("share"))).alias("left"), estimate.alias("last"))

    def down(found, shared):
        import pyarrow as pa

        strings = found["string"].to_numpy()
        known = [shared[name].to_numpy() for name in ("id", "total", "left", "last")]
        log_p = _Branch(strings, found["uses"].to_numpy()).log_p(*known) if len(strings) else np.zeros(0)
        return pa.Table.from_arrays([pa.array(strings), pa.array(log_p)], ["string", "log_p"])

    above = above.select(F.pmod(F.xxhash64("context"), F.lit(buckets)).alias("bucket"),
                         (F.shiftleft("context", 8) + F.col("node")).alias("id"), "total", "left", "last")
    return strings.groupBy("bucket").cogroup(above.groupBy("bucket")).applyInArrow(down, "string bigint, log_p double")


def score_texts(docs: DataFrame, depth: int = DEPTH, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Score every row of (doc_id, text, learn); the model learns from rows where `learn` is true.

    A text is its words, A-Z in lower case, and one end; words are what white
    space in the ASCII range separates. Returns doc_id, n_tokens (words and end),
    n_known (those that occur in training), train_tokens (all of training),
    base_score (log10 probability under smoothed word frequencies) and score
    (log10 probability under the context trees, of the words with one space
    between them and the end). Null and empty texts are an end alone; a null
    `learn` counts as false; repeated rows are learned from and scored each;
    other columns are ignored; an empty table gives no rows. Without training
    texts every byte has probability 1/256.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("learn", F.lit(False)).alias("learn"),
                       F.col("text").cast("string").cast("binary").alias("text"))
    slices = stored(_sliced(rows, slice_bytes), "text-slices")
    parts = stored(_parts(slices, depth), "text-parts")
    words = parts.where("word is not null").groupBy("word").agg(F.sum("uses").alias("uses"))
    strings = stored(parts.where("string is not null").groupBy("string").agg(F.sum("uses").alias("uses")), "byte-strings")
    total, distinct = words.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count_if(F.col("uses") > 0)).first()
    wanted = parts.where("word is not null").select("slice", "word").join(words, "word").select(
        "slice", "word", F.lit(None).cast("long").alias("string"), F.col("uses").cast("double").alias("value")).unionByName(
        parts.where("string is not null").select("slice", "string").join(byte_probabilities(strings, depth), "string").select(
            "slice", F.lit(None).cast("binary").alias("word"), "string", F.col("log_p").alias("value")))

    def score(texts, values):
        import pyarrow as pa
        import pyarrow.compute as pc

        if not len(texts):
            return pa.Table.from_arrays([pa.array([], kind) for kind in kinds], names)
        logs, strings, log_p = {}, [], []
        smoothed = total + 0.1 * (distinct + 1)
        for batch in values.to_batches():
            words = batch.filter(pc.is_valid(batch["word"]))
            logs.update((word, math.log10((uses + 0.1) / smoothed)) for word, uses in
                        zip(words["word"].to_pylist(), words["value"].to_pylist()))
            others = batch.filter(pc.is_valid(batch["string"]))
            strings.append(others["string"].to_numpy())
            log_p.append(others["value"].to_numpy())
        unknown = math.log10(0.1 / smoothed)
        strings, log_p = np.concatenate(strings), np.concatenate(log_p)
        order = np.argsort(strings)
        strings, log_p = strings[order], log_p[order]
        results = []
        for low in range(0, len(texts), SCORED_TEXTS):
            part = texts["text"][low:low + SCORED_TEXTS].to_pylist()
            needed, place = np.unique(byte_strings(part, depth), return_inverse=True)  # a search in order is much faster
            found = log_p[np.searchsorted(strings, needed)][place]
            starts = np.cumsum([0] + [len(text) for text in part[:-1]])
            for text, log_text in zip(part, np.add.reduceat(found, starts).tolist()):
                tokens = [*map(logs.__getitem__, text.split()), logs[b""]]
                results.append((len(tokens), len(tokens) - tokens.count(unknown), total, math.fsum(tokens), log_text))
        return pa.Table.from_arrays([texts["doc_id"], texts["learn"], *(pa.array(x, kind) for x, kind in
                                                                        zip(zip(*results), kinds[2:]))], names)

    import pyarrow as pa

    names = ["doc_id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kinds = [pa.int64(), pa.bool_(), *[pa.int64()] * 3, *[pa.float64()] * 2]
    return slices.select("slice", "doc_id", "learn", "text").groupBy("slice").cogroup(wanted.groupBy("slice")).applyInArrow(
        score, "doc_id bigint, learn boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
