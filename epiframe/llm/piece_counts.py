"""Token counts under a unigram piece vocabulary, without tokenizing every word.

The distinct words of a slice of documents form a trie. Walking it depth
first, each node's forward score (the best sum of piece scores that spells
the text up to there) and its number of pieces are computed once for all
words that share the prefix; the count at a word's end is stored and added up
for the documents.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from epiframe.llm.byte_pairs import slices

WORD_START = "▁"
MAX_STORED_WORDS = 1_000_000
MAX_STORED_LENGTH = 60
_counters: dict[str, "PieceCounter"] = {}


class PieceCounter:
    """Counts the pieces of the best segmentation of words; of equal scores, the fewest pieces."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._longest = max(map(len, scores), default=1)
        self._unknown = min(scores.values(), default=0.0) - 10
        self.counts: dict[str, int] = {}

    def learn(self, words: Iterable[str]) -> None:
        """Store the counts of new words. Sorted words are their trie in depth-first order."""
        scores, longest = self._scores, self._longest
        path: list[tuple[float, int]] = [(0.0, 0)]  # (score, less the pieces) of each prefix
        last = ""
        for word in sorted(words):
            text = WORD_START + word
            shared = len(os.path.commonprefix((last, text)))
            del path[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                score, pieces = path[end - 1]
                best = (score + self._unknown, pieces - len(text[end - 1].encode("utf-8", "replace")))
                for start in range(max(0, end - longest), end):
                    found = scores.get(text[start:end])
                    if found is not None:
                        best = max(best, (path[start][0] + found, path[start][1] - 1))
                path.append(best)
            last = text
            self.counts[word] = -path[-1][1]

    def count(self, texts: list[str | None]) -> list[tuple[int, int]]:
        """(words, pieces) of each text."""
        split = [(text or "").split() for text in texts]
        new = set().union(*split).difference(self.counts)
        if len(self.counts) > MAX_STORED_WORDS:
            self.counts.clear()
            new = set().union(*split)
        self.learn(new)
        found = [(len(words), sum(map(self.counts.__getitem__, words))) for words in split]
        for word in new:
            if len(word) > MAX_STORED_LENGTH:
                del self.counts[word]
        return found


def ranked_pieces(model_path: str) -> dict[str, float]:
    """The pieces of a sentencepiece model, scored by Zipf's law over their rank."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    usable = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    usable.sort(key=lambda i: (-model.get_score(i), i))
    norm = math.log(sum(1 / rank for rank in range(1, len(usable) + 1)))
    return {model.id_to_piece(i): -math.log(rank) - norm for rank, i in enumerate(usable, 1)}


def count_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """n_words and n_tokens of every row of (doc_id, text).

    Words are separated by white space. A character that no piece covers
    counts as one token per byte. Null and empty texts have no tokens;
    repeated rows are counted each; other columns are ignored. Without a
    path, the piece vocabulary in TOKENIZER_DIR is used.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        if path not in _counters:
            _counters[path] = PieceCounter(ranked_pieces(path))
        for batch in batches:
            texts = batch.columns[1].to_pylist()
            found = [x for low, high in slices(texts) for x in _counters[path].count(texts[low:high])]
            yield pa.RecordBatch.from_arrays([batch.columns[0], *(pa.array(x, pa.int64()) for x in zip(*found))],
                                             ["doc_id", "n_words", "n_tokens"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(
        count, "doc_id bigint, n_words bigint, n_tokens bigint")
