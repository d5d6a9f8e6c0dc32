"""How many tokens each document has under a unigram tokenizer.

A word's tokens are its most probable split into vocabulary pieces. The distinct
words of a batch of documents form a trie, in which the best score of a prefix is
worked out once for all words that begin with it; the count at a word's last node
is its number of tokens. Words are taken in order, which is the trie's depth-first
order, so only the path to the current word is held in memory.

Each batch adds up the counts of its own documents. Nothing is shuffled.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.text import pack, read_table

MODEL_FILE = "piece_bpe_32k.model"
WORD_START = "▁"


def load_pieces(path: str) -> dict[str, float]:
    """Pieces of a sentencepiece model with log probabilities.

    The file orders pieces by how common they are but holds no probabilities, so
    the r-th piece gets one in proportion to 1 / r, as word frequencies fall.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = (model.is_control, model.is_unknown, model.is_byte)
    usual = [i for i in range(model.get_piece_size()) if not any(is_kind(i) for is_kind in special)]
    total = sum(1 / r for r in range(1, len(usual) + 1))
    return {model.id_to_piece(i): -math.log(r * total) for r, i in enumerate(usual, 1)}


class TokenCounter:
    """Counts the tokens of words, given the pieces and their log probabilities."""

    def __init__(self, pieces: dict[str, float]):
        # Every ending of a piece, with the score of those that are pieces.
        self.endings: dict[str, float | None] = {}
        for piece in pieces:
            for begin in range(len(piece)):
                self.endings.setdefault(piece[begin:])
        self.endings.update(pieces)
        # A character without a piece of its own costs one token per UTF-8 byte.
        self.byte_score = min(pieces.values(), default=0.0) - 10

    def count(self, words: set[bytes]) -> dict[bytes, int]:
        """Tokens of each word: those of the best-scored split, of equal scores the fewest.

        ``path`` holds, for each prefix of the current word, its best score and
        number of tokens; the next word in order keeps the part they share.
        """
        endings, counts = self.endings, {}
        last, path = "", [(0.0, 0)]
        for word in sorted(words):
            text = WORD_START + word.decode("utf-8", "replace")
            shared, most = 0, min(len(last), len(text))
            while shared < most and last[shared] == text[shared]:
                shared += 1
            del path[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                score, tokens = None, 0
                for begin in range(end - 1, -1, -1):
                    ending = text[begin:end]
                    if ending not in endings:
                        break
                    piece = endings[ending]
                    if piece is not None:
                        before, n = path[begin]
                        if score is None or before + piece > score or before + piece == score and n + 1 < tokens:
                            score, tokens = before + piece, n + 1
                if score is None:
                    before, n = path[end - 1]
                    size = len(text[end - 1].encode())
                    score, tokens = before + size * self.byte_score, n + size
                path.append((score, tokens))
            counts[word] = path[-1][1]
            last = text
        return counts


def with_token_counts(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """``row`` (the input row), ``n_words`` and ``n_tokens`` of its whole text; 0 for null or empty texts."""

    @F.pandas_udf("n_words bigint, n_tokens bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(pieces)
        for texts in batches:
            # Without an argument, bytes.split() splits on ASCII white space.
            words = [(t or "").encode().split() for t in texts]
            tokens = counter.count({w for own in words for w in own})
            yield pd.DataFrame(
                {"n_words": [len(w) for w in words], "n_tokens": [sum(map(tokens.__getitem__, w)) for w in words]},
                dtype="int64",
            )

    rows = docs.select(pack(docs).alias("row"))
    return rows.withColumn("counts", count("row.text")).select("row", "counts.*")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and tokens of every document; the model file is in ``tokenizer_dir`` or TOKENIZER_DIR."""
    pieces = load_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, pieces).select("row.doc_id", "n_words", "n_tokens")
