"""Language identification: known words first, then ever shorter letter groups.

The model holds, per language, log frequencies of words and of character
n-grams. A word seen in training is scored by its frequency in each language;
an unseen one by its longest n-grams that were seen. The scores of all words of
a text add up.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystar.llm.sampling import bounded_sample
from paystar.llm.tokens import slices_by_bytes

UNKNOWN = "und"
LONGEST_GRAM = 5


@dataclass
class LanguageModel:
    """Log frequencies: one row per word or n-gram, one column per language."""

    languages: list[str]
    words: dict[str, int]
    word_rows: np.ndarray
    grams: dict[str, int]
    gram_rows: np.ndarray

    def _unseen(self, word: str) -> np.ndarray:
        closed = f"<{word}>"
        for n in range(LONGEST_GRAM, 0, -1):
            found = [g for i in range(len(closed) - n + 1) if (g := self.grams.get(closed[i : i + n])) is not None]
            if found:
                return self.gram_rows[found].sum(axis=0) / len(found)
        return np.zeros(len(self.languages), np.float32)

    def scores(self, words: list[str]) -> np.ndarray:
        """One row per word, one column per language; high is likely."""
        place = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        result = self.word_rows[place]
        for i in np.flatnonzero(place < 0).tolist():
            result[i] = self._unseen(words[i])
        return result


def _log_shares(counts: np.ndarray) -> np.ndarray:
    return np.log((counts + 0.1) / (counts.sum(axis=0) + 0.1 * len(counts))).astype(np.float32)


def _count_grams(words: list[str], counts: np.ndarray, n: int) -> tuple[list[str], np.ndarray]:
    """The n-grams of all words, with the words' counts per language added up."""
    places: dict[str, int] = {}
    gram, word = array("q"), array("q")
    for i, text in enumerate(words):
        closed = f"<{text}>"
        for k in range(len(closed) - n + 1):
            gram.append(places.setdefault(closed[k : k + n], len(places)))
            word.append(i)
    table = np.zeros((len(places), counts.shape[1]))
    np.add.at(table, np.frombuffer(gram, np.int64), counts[np.frombuffer(word, np.int64)])
    return list(places), table


def learn_languages(
    docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
    max_documents: int = 20_000, max_words: int = 100_000,
) -> LanguageModel:
    """Fit on the rows with a text and a language.

    ``max_documents`` bounds the labelled sample and ``max_words`` the word
    table (most frequent first), so the model's size does not grow with the
    corpus. Rows without a label are left out; no labelled row gives a model
    that answers ``und`` for every text.
    """
    labelled = bounded_sample(docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(key, lang, text), key, max_documents)
    words = labelled.select(F.col(lang).alias("lang"), F.explode(F.split(F.lower(text), r"[^\p{L}]+")).alias("word"))
    counts = words.where(F.col("word") != "").groupBy("word", "lang").count()
    top = counts.orderBy(F.desc("count"), "word", "lang").limit(max_words).toPandas()
    languages, known = sorted(top["lang"].unique()), sorted(top["word"].unique())
    table = np.zeros((len(known), len(languages)))
    table[np.searchsorted(known, top["word"]), np.searchsorted(languages, top["lang"])] = top["count"]
    grams: list[str] = []
    rows = [np.zeros((0, len(languages)), np.float32)]
    for n in range(1, LONGEST_GRAM + 1) if known else ():
        found, counted = _count_grams(known, table, n)
        grams += found
        rows.append(_log_shares(counted))
    word_rows = _log_shares(table) if known else rows[0]
    return LanguageModel(
        list(languages), {w: i for i, w in enumerate(known)}, word_rows, {g: i for i, g in enumerate(grams)}, np.concatenate(rows)
    )


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (the language's share of the
    likelihood, 0 to 1) in place of columns of these names.

    A NULL text, or one without a letter, is ``und`` with score 0. Ties go to
    the language first in alphabetical order. Whole texts are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by max_words
    rest = docs.drop("lang_pred", "score")
    at = rest.columns.index(text)

    def predict(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
        words = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}]+")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        table = model.scores(distinct)
        real = np.array([word != "" for word in distinct], bool)
        table[~real] = 0
        places = coded.indices.to_numpy()
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        n_words = np.add.reduceat(np.append(real[places], 0).astype(np.int64), bounds[:-1])
        total = np.add.reduceat(np.vstack([table[places], np.zeros((1, table.shape[1]))]), bounds[:-1], axis=0)
        best = total.argmax(axis=1)
        shares = np.exp(total - total.max(axis=1, keepdims=True))
        score = 1 / shares.sum(axis=1)
        names = [model.languages[b] if n else UNKNOWN for b, n in zip(best, n_words, strict=True)]
        return names, np.where(n_words > 0, score, 0.0)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for start, stop in slices_by_bytes(batch.column(at), 4 << 20):
                part = batch.slice(start, stop - start)
                if model.languages:
                    names, score = predict(part.column(at), model)
                else:
                    names, score = [UNKNOWN] * len(part), np.zeros(len(part))
                yield part.append_column("lang_pred", pa.array(names, pa.string())).append_column("score", pa.array(score))

    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return rest.mapInArrow(identify, T.StructType(rest.schema.fields + added))
