"""Language of whole texts, from a recurrent network over the bytes of their words.

The network is trained on the driver from a bounded sample of labelled documents and
sent to the tasks. A task labels every byte of each distinct word of a batch once; a
document's probabilities are the means over all its bytes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm.byte_gru import ByteGru
from tallystream.llm.words import id_and_text, rows

UNKNOWN = "und"
# Longer words are read in pieces of so many bytes.
_LONGEST = 24


def _pieces(word: bytes) -> list[bytes]:
    return [word[i : i + _LONGEST] for i in range(0, len(word), _LONGEST)]


def _by_length(words: Iterable[bytes]) -> dict[int, list[int]]:
    places = defaultdict(list)
    for i, word in enumerate(words):
        places[len(word)].append(i)
    return places


def _bytes(words: list[bytes], places) -> np.ndarray:
    return np.frombuffer(b"".join(words[i] for i in places), np.uint8).reshape(len(places), -1)


def train_language_model(
    labelled: DataFrame,
    docs_per_language: int = 500,
    words_per_language: int = 40_000,
    batch: int = 1024,
    epochs: int = 4,
) -> tuple[ByteGru, list[str]]:
    """A network and its languages, learnt from ``doc_id, text, lang``.

    About ``docs_per_language`` documents of each language are taken by a hash of their
    id, and at most ``words_per_language`` of their words, drawn from whole texts.
    """
    labelled = labelled.where("lang is not null and text is not null and doc_id is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return ByteGru(1), [UNKNOWN]
    languages = sorted(sizes)
    share = F.create_map(
        *(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, docs_per_language / n)))
    )
    taken = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")]
    words, wanted, rng = [], [], np.random.default_rng(11)
    found = defaultdict(list)
    for row in labelled.where(taken).select("doc_id", "text", "lang").orderBy("doc_id").collect():
        found[row.lang] += [p for w in row.text.encode().split() for p in _pieces(w)]
    for number, language in enumerate(languages):
        own = found[language]
        most = min(len(own), words_per_language)
        words += [own[i] for i in rng.choice(len(own), most, replace=False)] if own else []
        wanted += [number] * most
    labels, batches = np.array(wanted), []
    for _ in range(epochs):
        for places in _by_length(words).values():
            places = rng.permutation(places)
            batches += [places[i : i + batch] for i in range(0, len(places), batch)]
    order = rng.permutation(len(batches))
    model = ByteGru(len(languages))
    model.train((_bytes(words, batches[i]), labels[batches[i]]) for i in order)
    return model, languages


def _word_sums(model: ByteGru, words: list[bytes]) -> np.ndarray:
    """Sum of the class probabilities over each word's bytes."""
    pieces, owner = [], []
    for i, word in enumerate(words):
        for piece in _pieces(word):
            pieces.append(piece)
            owner.append(i)
    owners = np.array(owner)
    sums = np.zeros((len(words), len(model.params["bias"])), np.float64)
    for places in _by_length(pieces).values():
        for i in range(0, len(places), 4096):
            part = places[i : i + 4096]
            np.add.at(sums, owners[part], model.label(_bytes(pieces, part)).sum(axis=0))
    return sums


def predict_language(docs: DataFrame, model: ByteGru, languages: list[str]) -> DataFrame:
    """``doc_id, lang_pred, score`` per input row, from the text alone.

    ``score`` is the mean probability of the predicted language over all bytes of words.
    Texts that are null or have no letter are ``und`` with score 0. Ties go to the first
    language in alphabetical order. Other columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, languages))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, names = shared.value
        for batch in batches:
            words: set[bytes] = set()
            for _, text in rows(iter([batch])):
                words.update((text or b"").split())
            distinct = sorted(words)
            place = {word: i for i, word in enumerate(distinct)}
            sums = _word_sums(network, distinct)
            names_out, scores = [], []
            for _, text in rows(iter([batch])):
                own = (text or b"").split()
                if any(map(str.isalpha, (text or b"").decode("utf-8", "replace"))):
                    total = sums[np.fromiter(map(place.__getitem__, own), np.int64)].sum(axis=0)
                    best = int(total.argmax())
                    names_out.append(names[best])
                    scores.append(min(1.0, float(total[best] / total.sum())))
                else:
                    names_out.append(UNKNOWN)
                    scores.append(0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names_out, pa.string()), pa.array(scores)],
                ["doc_id", "lang_pred", "score"],
            )

    return id_and_text(docs).mapInArrow(predict, "doc_id long, lang_pred string, score double")
