"""Context-tree scores against a plain recursion. All texts are made up for the tests."""

import math
import random
import tracemalloc
from collections import Counter

import pytest

from epiframe.llm.context_trees import _parts, byte_probabilities, score_texts

SCHEMA = "doc_id long, text string, learn boolean, word string, slice int"


class Trees:
    """The same model as nested sums over a counter of (context, decision, bit)."""

    def __init__(self, texts, depth):
        self.depth, self.uses, self.longer = depth, Counter(), {}
        for text in texts:
            for context, node, bit in self.decisions(text):
                for size in range(depth + 1):
                    own = context[depth - size:]
                    self.uses[own, node, bit] += 1
                    self.longer.setdefault((own[1:], node), set()).add(own) if size else None

    def decisions(self, text):
        text = b"\n" * self.depth + text
        for at in range(self.depth, len(text)):
            for shift in range(7, -1, -1):
                yield text[at - self.depth:at], (256 | text[at]) >> shift + 1, text[at] >> shift & 1

    def estimate(self, context, node):
        zeros, ones = self.uses[context, node, 0], self.uses[context, node, 1]
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    def below(self, context, node):
        return sum(self.weight(longer, node) for longer in self.longer.get((context, node), ()))

    def weight(self, context, node):
        own = self.estimate(context, node)
        if len(context) == self.depth:
            return own
        below = self.below(context, node)
        return max(own, below) + math.log1p(math.exp(-abs(own - below))) - math.log(2)

    def one(self, context, node, size=0, last=0.5):
        own = context[self.depth - size:]
        zeros, ones = self.uses[own, node, 0], self.uses[own, node, 1]
        last = (ones + 0.5) / (zeros + ones + 1) if zeros + ones else last
        if size == self.depth:
            return last
        share = 1 / (1 + math.exp(self.below(own, node) - self.estimate(own, node)))
        return share * last + (1 - share) * self.one(context, node, size + 1, last)

    def score(self, text):
        return sum(math.log10(one if bit else 1 - one) for one, bit in
                   ((self.one(context, node), bit) for context, node, bit in self.decisions(text)))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    prose = [" ".join("".join(rng.choices("abé", k=rng.randint(1, 4))) for _ in range(rng.randint(1, 30))) for _ in range(25)]
    return [*prose, None, "", " \t\n ", "Ab AB\x0bab", prose[0], prose[0], "日本 \x1cab", "a" * 3000]


@pytest.mark.parametrize("slice_bytes", [100, 10 ** 6])
def test_scores_equal_plain_recursion(spark, texts, slice_bytes):
    rows = [(i // 2, text, [True, True, False, None][i % 4], "clash", 5) for i, text in enumerate(texts)]
    found = score_texts(spark.createDataFrame(rows, SCHEMA).repartition(2), depth=2, slice_bytes=slice_bytes).collect()
    plain = [(i, (text or "").encode().lower().split(), bool(learn)) for i, text, learn, *_ in rows]
    trees = Trees([b" ".join(words) + b"\n" for _, words, learn in plain if learn], 2)
    uses = Counter(word for _, words, learn in plain if learn for word in [*words, None])
    total, distinct = sum(uses.values()), len(uses)
    expected = sorted((i, learn, len(words) + 1, sum(uses[word] > 0 for word in [*words, None]), total,
                       sum(math.log10((uses[word] + 0.1) / (total + 0.1 * (distinct + 1))) for word in [*words, None]),
                       trees.score(b" ".join(words) + b"\n")) for i, words, learn in plain)
    assert len(found) == len(expected)
    for row, wanted in zip(sorted(map(tuple, found)), expected):
        assert row[:5] == wanted[:5] and row[5:] == pytest.approx(wanted[5:], rel=1e-9)


def test_next_bytes_are_a_distribution(spark):
    seen = [(ord("a") << 16 | ord("b") << 8 | byte, uses) for byte, uses in ((97, 30), (98, 4), (0, 1))]
    strings = dict.fromkeys(context << 8 | byte for context in (ord("a") << 8 | ord("b"), 7) for byte in range(256)) | dict(seen)
    table = spark.createDataFrame([(string, uses or 0) for string, uses in strings.items()], "string long, uses long")
    sums = Counter()
    for string, log_p in byte_probabilities(table, 2).collect():
        sums[string >> 8] += 10 ** log_p
    assert len(sums) == 2 and all(total == pytest.approx(1, abs=1e-12) for total in sums.values())


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert score_texts(empty).collect() == []
    row, = score_texts(spark.createDataFrame([(1, "ab", False, "", 0)], SCHEMA)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (2, 0, 0, 0)
    assert row.score == pytest.approx(-3 * math.log10(256))


def test_counting_a_slice_holds_few_texts_at_a_time():
    import pyarrow as pa

    class Rows:
        """Runs the function given to mapInArrow in this process, where its memory can be traced."""
        def select(self, *names):
            return self

        def mapInArrow(self, scan, schema):
            return scan

    text = b" ".join(b"%d" % (i % 997) for i in range(1000)) + b"\n"
    batches = (pa.RecordBatch.from_pydict({"slice": [0] * 500, "learn": [True] * 500, "text": [text] * 500}) for _ in range(8))
    tracemalloc.start()
    found = pa.Table.from_batches(_parts(Rows(), 5)(batches)).to_pylist()
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(row["uses"] for row in found if row["word"] is not None) == 4000 * 1001
    assert sum(row["uses"] for row in found if row["string"] is not None) == 4000 * len(text)
    assert most < 100_000_000
