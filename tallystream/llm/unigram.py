"""Count unigram tokens of whole texts; words that share a prefix share its scores."""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MOST_NODES = 2_000_000  # some 400 MB with the words


class PieceTrie(dict):
    """The number of tokens in the best segmentation of each word, by word.

    Words are inserted in a trie.  Each node holds the best score of the text up
    to it and that path's token count, so a prefix is scored when it first
    appears and never again.  The count at a word's last node is its answer.
    Of equal scores, the path with the longer last piece wins.
    """

    def __init__(self, scores: dict[str, float], start: str = "▁"):
        self.scores, self.start = scores, start
        self.longest = max(map(len, scores), default=1)
        # Every piece's last letter and lengths, so that only lengths that exist are tried.
        lengths: dict[str, set[int]] = {}
        for piece in scores:
            lengths.setdefault(piece[-1], set()).add(len(piece))
        self.lengths = {letter: sorted(n, reverse=True) for letter, n in lengths.items()}
        self.unknown = min(scores.values(), default=0.0) - 10
        self._plant()

    def _plant(self) -> None:
        """Start an empty trie: nodes are numbers, and an edge is a node with the letter that follows."""
        self.edges: dict[int, int] = {}
        self.score, self.tokens = array("d", [0.0]), array("q", [0])

    def __missing__(self, word: str) -> int:
        if len(self.score) > _MOST_NODES:
            self.clear()
            self._plant()
        text, path = self.start + word, [0]
        for end, letter in enumerate(text, 1):
            edge = path[-1] << 21 | ord(letter)
            node = self.edges.get(edge)
            if node is None:
                # A letter outside the vocabulary is written as its bytes.
                size = len(letter.encode("utf-8", "surrogatepass"))
                score, tokens = self.score[path[-1]] + self.unknown * size, self.tokens[path[-1]] + size
                for n in self.lengths.get(letter, ()):
                    if n <= end and (own := self.scores.get(text[end - n: end])) is not None and self.score[path[end - n]] + own > score:
                        score, tokens = self.score[path[end - n]] + own, self.tokens[path[end - n]] + 1
                node = self.edges[edge] = len(self.score)
                self.score.append(score)
                self.tokens.append(tokens)
            path.append(node)
        self[word] = self.tokens[path[-1]]
        return self[word]


def zipf_scores(pieces: list[str]) -> dict[str, float]:
    """Log-probabilities for a vocabulary in order of frequency, by Zipf's law."""
    total = math.log(sum(1 / (rank + 1) for rank in range(len(pieces))) or 1)
    return {piece: -math.log(rank + 1) - total for rank, piece in reversed(list(enumerate(pieces))) if piece}


def model_pieces(model_file: str) -> list[str]:
    """The pieces of a SentencePiece file in their order, without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def count_tokens(documents: DataFrame, scores: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_words`` (between white space) and ``n_tokens`` of each whole text, both 0 for a null or empty one.

    Each task builds a trie of the words it meets and starts anew when that has
    two million nodes, so memory stays bounded and no rows are shuffled.
    Returns the id and both counts for every input row; other columns are ignored.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PieceTrie(scores)
        for batch in batches:
            words, tokens = [], []
            for text in batch["text"]:
                own = (text.as_py() or "").split()
                words.append(len(own))
                tokens.append(sum(map(trie.__getitem__, own)))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["id", "n_words", "n_tokens"])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(counted, f"id {kind}, n_words long, n_tokens long").withColumnRenamed("id", id_col)
