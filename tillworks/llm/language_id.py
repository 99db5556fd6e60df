"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram vector is the element-wise product of its letter vectors,
each rotated by its position. A text vector is the weighted sum of its trigram vectors, and is compared with each
language by cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.frames import map_batches, apply_text_udf
from tillworks.llm.ragged import Ragged, code_points, concat_ranges, mix64

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_SPACE = ord(" ")
_LETTER_BITS = 21
_TRIGRAM_BATCH_SIZE = 256


@dataclass(frozen=True)
class LanguageProfiles:
    """Language names in ascending order, each with a unit-length prototype vector."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def identify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return the closest language and its cosine similarity for each text."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        rows, trigrams = _extract_trigrams(texts)
        unique_trigrams, counts = _build_count_matrix(rows, trigrams, len(texts))
        similarities = (
            _l2_normalize(
                _sum_trigram_vectors(unique_trigrams, counts, self.prototypes.shape[1])
            )
            @ self.prototypes.T
        ).round(9)
        best_indices = np.where(counts.any(axis=1), similarities.argmax(axis=1), -1)
        labels = (*self.languages, UNDETERMINED)
        return [labels[index] for index in best_indices], similarities.max(axis=1).clip(
            0, 1
        )


def learn_profiles(docs: DataFrame, dimensions: int = 2048) -> LanguageProfiles:
    """Build one prototype vector per `lang` from the trigrams in `text`, ignoring rows where either is null.

    Texts are reduced to trigram counts before shuffling. Only the prototypes, at most `MAX_LANGUAGES`, are collected.
    """
    if dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64")

    def sum_vectors_by_language(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                vector = _sum_trigram_vectors(
                    group["trigram"].to_numpy(),
                    group["uses"].to_numpy()[None],
                    dimensions,
                )[0]
                yield pd.DataFrame(
                    {"lang": lang, "axis": np.arange(dimensions), "value": vector}
                )

    labeled_docs = docs.select("lang", F.make_valid_utf8("text").alias("text")).dropna(
        subset="lang"
    )
    prototypes = (
        map_batches(
            labeled_docs,
            _count_trigrams,
            "lang string, trigram long, uses long",
            "text",
        )
        .groupBy("lang", "trigram")
        .agg(F.sum("uses").alias("uses"))
        .mapInPandas(sum_vectors_by_language, "lang string, axis long, value double")
        .groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("axis", "value")))["value"])
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(prototypes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    vectors = np.array([vector for _, vector in prototypes]).reshape(-1, dimensions)
    return LanguageProfiles(
        tuple(lang for lang, _ in prototypes), _l2_normalize(vectors)
    )


def with_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred`, the closest language to the whole `text`, and `score`, its cosine similarity clipped to [0, 1].

    Null texts and texts without letters get 'und' with score 0, as do all texts if `profiles` is empty. Ties resolve
    to the first language by name. Rows are scored independently, and existing columns with these names are replaced.
    """
    prediction = _predict_language(profiles)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_identified_languages(
    docs: DataFrame, profiles: LanguageProfiles, noise_multiple: float = 3.0
) -> DataFrame:
    """Keep rows whose text matches a learned language, preserving all columns.

    Unrelated vectors have a cosine similarity of about 1/sqrt(dimensions); a text must score at least
    `noise_multiple` times that. Texts without letters never do. If `profiles` is empty, all rows are kept.
    """
    if not profiles.languages:
        return docs
    return docs.where(
        _predict_language(profiles)["score"]
        >= noise_multiple / profiles.prototypes.shape[1] ** 0.5
    )


def _predict_language(profiles: LanguageProfiles) -> Column:
    return apply_text_udf(
        profiles.identify,
        F.make_valid_utf8("text"),
        "lang string, score double",
        max_rows=96,
    )


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each trigram's row index and code, after normalizing to lowercase words padded with single spaces."""
    points = code_points(Ragged.of_texts(texts))
    char_indices, alphabet = pd.factorize(points.values)
    normalized = [
        ord(letter.lower()[0]) if letter.isalpha() else _SPACE
        for letter in map(chr, alphabet)
    ]
    padded = np.insert(
        np.array(normalized, np.int64)[char_indices],
        np.repeat(points.offsets, 2)[1:-1],
        _SPACE,
    )
    letters = Ragged(padded, points.offsets + 2 * np.arange(len(texts) + 1))
    letters = letters.where((letters.values != _SPACE) | letters.changes())
    codes = (
        letters.values[:-2] << 2 * _LETTER_BITS
        | letters.values[1:-1] << _LETTER_BITS
        | letters.values[2:]
    )
    counts = np.maximum(letters.lengths - 2, 0)
    return (
        np.repeat(np.arange(len(texts)), counts),
        codes[concat_ranges(letters.offsets[:-1], counts)],
    )


def _build_count_matrix(
    groups: np.ndarray, trigrams: np.ndarray, group_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams and a group-by-trigram count matrix."""
    trigram_ids, unique_trigrams = pd.factorize(trigrams, size_hint=1 << 14)
    counts = np.bincount(
        groups * len(unique_trigrams) + trigram_ids,
        minlength=group_count * len(unique_trigrams),
    )
    return unique_trigrams, counts.reshape(group_count, len(unique_trigrams))


def _count_trigrams(batch: pa.RecordBatch) -> list:
    """Count only observed (language, trigram) pairs; a dense matrix would grow as languages * trigrams."""
    langs = batch["lang"].dictionary_encode()
    rows, trigrams = _extract_trigrams(batch["text"])
    trigram_ids, unique_trigrams = pd.factorize(trigrams, size_hint=1 << 14)
    pair_ids, pairs = pd.factorize(
        langs.indices.to_numpy().astype(np.int64)[rows] << 32 | trigram_ids,
        size_hint=1 << 14,
    )
    return [
        langs.dictionary.take(pairs >> 32),
        unique_trigrams[pairs & 0xFFFFFFFF],
        np.bincount(pair_ids),
    ]


def _sum_trigram_vectors(
    trigrams: np.ndarray, counts: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return the weighted sum of trigram vectors for each row of `counts`.

    Each weight is the rounded square root of the trigram's count. The square root keeps one repeated word from
    dominating a text, and rounding makes the result independent of summation order.
    """
    shifts = _LETTER_BITS * np.arange(3)[:, None]
    alphabet, letters = np.unique(
        trigrams >> shifts & 2**_LETTER_BITS - 1, return_inverse=True
    )
    vectors = _letter_vectors(alphabet, dimensions)
    last, middle, first = (np.roll(vectors, rotation, axis=1) for rotation in range(3))
    weights = np.sqrt(counts.astype(np.float32)).round()
    total = np.zeros((len(counts), dimensions))
    for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
        chunk = slice(start, start + _TRIGRAM_BATCH_SIZE)
        trigram_vectors = (
            last[letters[0, chunk]]
            * middle[letters[1, chunk]]
            * first[letters[2, chunk]]
        )
        total += weights[:, chunk] @ trigram_vectors.astype(np.float32)
    return total


def _letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """Hash code points into vectors, so every task derives the same vectors for any script."""
    hashes_per_vector = dimensions // 64
    bits = mix64(
        mix64(
            (
                letters[:, None] * hashes_per_vector + np.arange(hashes_per_vector)
            ).astype(np.uint64)
        )
    )
    return np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8) * 2 - 1


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
