"""Token counts under a unigram model, computed once per shared prefix of words.

Each batch's distinct words are walked in sorted order, which is the depth-first order
of a trie: the forward scores of a word's prefix are those of the node it shares with
the word before, and only the rest of the word is scored. The count at a word's last
node is kept, and documents add up their words' counts.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame

from tallystream.llm.words import id_and_text

_SPACE = "▁"


def read_pieces(path: str) -> dict[str, float]:
    """Log-probability of each piece of a sentencepiece model file.

    The file ranks its pieces; the probabilities follow Zipf's law over these ranks.
    Control, unknown and single-byte pieces are left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usual = [
        i
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    usual.sort(key=lambda i: (-model.get_score(i), i))
    total = log(sum(1 / (rank + 2.7) for rank in range(len(usual))))
    return {model.id_to_piece(i): -log(rank + 2.7) - total for rank, i in enumerate(usual)}


def count_pieces(words: Iterable[str], pieces: dict[str, float]) -> Iterator[int]:
    """Pieces in the best-scoring split of each of the sorted ``words``.

    A character without a piece counts as its UTF-8 bytes, each less likely than any piece.
    """
    # Endings of pieces, with None for those that are no piece themselves: a stretch of a
    # word that is no ending can't become one by starting earlier.
    endings = {piece[i:]: None for piece in pieces for i in range(1, len(piece))} | pieces
    byte_score = 2 * min(pieces.values(), default=-1.0)
    score, count, before = [0.0], [0], ""
    for word in words:
        shared, most = 0, min(len(word), len(before))
        while shared < most and word[shared] == before[shared]:
            shared += 1
        del score[shared + 1 :], count[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            n = len(word[end - 1].encode("utf-8", "replace"))
            best, pieces_so_far = score[end - 1] + n * byte_score, count[end - 1] + n
            for start in range(end - 1, -1, -1):
                own = endings.get(word[start:end], 0)
                if own == 0:
                    break
                if own is not None and score[start] + own > best:
                    best, pieces_so_far = score[start] + own, count[start] + 1
            score.append(best)
            count.append(pieces_so_far)
        before = word
        yield count[-1]


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id, n_words, n_tokens`` per input row.

    Words are split at ASCII white space and counted with the space before them. Null
    and empty texts have no words and no tokens. ``model_path`` defaults to
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names; it is read on the
    driver, and its pieces (tens of thousands) are sent to the tasks. Other columns of
    ``docs`` are not read.
    """
    if model_path is None:
        model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(model_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: set[bytes] = set()
            for text in batch.column(1):
                words.update((text.as_py() or b"").split())
            ordered = sorted(words)
            marked = (_SPACE + word.decode("utf-8", "replace") for word in ordered)
            counts = dict(zip(ordered, count_pieces(marked, pieces.value), strict=True))
            n_words, n_tokens = [], []
            for text in batch.column(1):
                own = (text.as_py() or b"").split()
                n_words.append(len(own))
                n_tokens.append(sum(map(counts.__getitem__, own)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    return id_and_text(docs).mapInArrow(count, "doc_id long, n_words long, n_tokens long")
