"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) on hashed byte n-grams. A
classifier that only has to separate two related languages can concentrate its weights on the few
features that distinguish them.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    isnotnull,
    lit,
    row_number,
    xxhash64,
)

from contrail.llm.common import values_of
from contrail.sources.scratch import materialized

UNDETERMINED = "und"

# ISO 639-1 codes by family. Any other label is treated as its own family.
LANGUAGE_FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ps", "ur"),
    "austronesian": ("id", "jv", "ms", "su", "tl"),
}

FEATURE_BITS = 12
NGRAM_PROFILE_BITS = 20
# The model is sent to every executor. It takes 16 kB per classifier plus 128 kB per language.
MAX_CLASSIFIERS = 4000

_MAX_NGRAM_LENGTH = 4
_BLOCK_BYTES = 1 << 20
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_LETTER_TRANSLATION_TABLE = bytes(
    b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)
)
# Maps the SVM's target margin of 1 to a confidence of 0.98.
_MARGIN_SLOPE = 4.0
_FAMILY_CLASSIFIER_KEY = ""


def _normalize_text(text: str) -> np.ndarray:
    """Return the text's lowercased words as bytes, separated and padded by single spaces."""
    words = text.lower().encode().translate(_LETTER_TRANSLATION_TABLE).split()
    return np.frombuffer(b" %b " % b" ".join(words), np.uint8)


def features(text: str) -> np.ndarray:
    """Return a unit vector of the square roots of the full text's hashed n-gram frequencies."""
    text_bytes = _normalize_text(text)
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    for start in range(0, len(text_bytes), _BLOCK_BYTES):
        block = text_bytes[start : start + _BLOCK_BYTES + _MAX_NGRAM_LENGTH - 1]
        ngrams = block.astype(np.uint32)
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            buckets = (ngrams[:_BLOCK_BYTES] * _GOLDEN_RATIO) >> (32 - FEATURE_BITS)
            counts += np.bincount(buckets, minlength=len(counts))
            ngrams = (ngrams[:-1] << 8) | block[length:]
    return np.sqrt(counts / counts.sum(), dtype=np.float32)


def _hash_ngrams(text_bytes: np.ndarray) -> np.ndarray:
    """Hash each byte 4-gram to its bucket in an n-gram profile."""
    padded = np.append(text_bytes, np.uint8(32))
    ngrams = np.ndarray(max(len(text_bytes) - 3, 1), "<u4", padded, strides=(1,))
    return (ngrams * _GOLDEN_RATIO) >> (32 - NGRAM_PROFILE_BITS)


@dataclass(frozen=True)
class Repertoire:
    """A language's n-gram profile, used to detect out-of-distribution text.

    `seen` is a bitmap of the 4-grams observed in training, and `usual` is the median fraction of a
    held-out text's 4-grams that it covers. The classifiers can only choose among known languages,
    so the profile checks whether a text resembles the predicted language at all.
    """

    seen: bytes
    usual: float

    @classmethod
    def learn(cls, examples: Sequence[np.ndarray]) -> "Repertoire":
        """Build a profile from each example's distinct buckets, with leave-one-out coverage."""
        doc_freq = np.zeros(1 << NGRAM_PROFILE_BITS, np.int32)
        for buckets in examples:
            doc_freq[buckets] += 1
        coverage = np.median([np.mean(doc_freq[buckets] > 1) for buckets in examples])
        return cls(
            np.packbits(doc_freq > 0, bitorder="little").tobytes(), float(coverage)
        )

    def likeness(self, text: str) -> float:
        """Return a similarity in [0, 1]: 4-gram coverage relative to `usual` times letter ratio."""
        text_bytes = _normalize_text(text)
        buckets = _hash_ngrams(text_bytes)
        coverage = np.mean(
            np.frombuffer(self.seen, np.uint8)[buckets >> 3] >> (buckets & 7) & 1
        )
        visible_count = np.count_nonzero(np.frombuffer(text.encode(), np.uint8) > 32)
        letter_ratio = min(np.count_nonzero(text_bytes > 32) / visible_count, 1.0)
        return (
            float(letter_ratio * coverage / max(self.usual, coverage))
            if coverage
            else 0.0
        )


def fit_linear_svm(
    vectors: Sequence[np.ndarray], labels: np.ndarray, cost: float, epochs: int = 12
) -> np.ndarray:
    """Return the weights of a squared-hinge linear SVM fitted on unit vectors and +1/-1 labels.

    Uses the dual coordinate descent of Hsieh et al. (2008). N-grams common to all texts act as the
    bias term, and both classes are weighted equally regardless of their number of examples.
    """
    class_sizes = np.where(labels > 0, (labels > 0).sum(), (labels < 0).sum())
    diagonal = class_sizes / (cost * len(labels))
    weights = np.zeros(len(vectors[0]), np.float32)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(labels)):
            vector = vectors[i].astype(np.float32)
            gradient = labels[i] * (vector @ weights) - 1 + diagonal[i] * duals[i]
            step = max(-gradient / (1 + diagonal[i]), -duals[i])
            if step:
                duals[i] += step
                weights += np.float32(step * labels[i]) * vector
    return weights


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A multiclass model with one `weights` row per pair of `labels`, in `combinations` order."""

    labels: list[str]
    weights: np.ndarray

    def winner(self, vector: np.ndarray) -> tuple[str, float]:
        """Return the top label and its confidence, by votes, minimum margin, then label order."""
        if len(self.labels) == 1:
            return self.labels[0], 1.0
        by_label = [[] for _ in self.labels]
        pairs = combinations(by_label, 2)
        for (first, second), margin in zip(pairs, (self.weights @ vector).tolist()):
            first.append(margin)
            second.append(-margin)
        scores = [
            (sum(margin > 0 for margin in margins), min(margins))
            for margins in by_label
        ]
        best = scores.index(max(scores))
        return self.labels[best], 0.5 + 0.5 * float(
            np.tanh(_MARGIN_SLOPE * scores[best][1] / 2)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier, a language classifier per family, and an n-gram profile per language."""

    tournaments: dict[str, OneVsOneClassifier]
    repertoires: dict[str, Repertoire]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the language and a score in [0, 1], the product of both stages' confidences."""
        if not self.tournaments or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        vector = features(text)
        family, family_confidence = self.tournaments[_FAMILY_CLASSIFIER_KEY].winner(
            vector
        )
        language, confidence = self.tournaments[family].winner(vector)
        return language, family_confidence * confidence


def train_language_model(
    labelled: DataFrame,
    examples_per_language: int = 1000,
    families: Mapping[str, Iterable[str]] = LANGUAGE_FAMILIES,
    cost: float = 10.0,
) -> LanguageModel:
    """Train on `text` and `lang`, using at most `examples_per_language` distinct texts per label.

    Texts are sampled by hash, so the sample does not depend on ids or row order. Rows with no
    label or no letters are ignored. Each pairwise SVM is fitted in its own task.
    """
    valid = labelled.where(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    text_hash = xxhash64("text").alias("draw")
    valid = valid.select(col("lang").cast("string").alias("lang"), "text", text_hash)
    counts = valid.groupBy("lang").agg(approx_count_distinct("draw"))
    # Any more labels would exceed MAX_CLASSIFIERS however they are grouped, which raises below.
    counts = dict(counts.limit(MAX_CLASSIFIERS + 2).collect())
    lang_to_family = {
        lang: name for name, members in families.items() for lang in members
    }
    members = defaultdict(list)
    for language in sorted(counts):
        members[lang_to_family.get(language, f"only {language}")].append(language)
    if not members:
        return LanguageModel({}, {})

    # Each SVM separates two classes, where a class is a list of languages.
    classes = {_FAMILY_CLASSIFIER_KEY: dict(members)}
    classes |= {
        name: {lang: [lang] for lang in languages}
        for name, languages in members.items()
    }
    if (
        sum(len(labels) * (len(labels) - 1) // 2 for labels in classes.values())
        > MAX_CLASSIFIERS
    ):
        raise ValueError(
            f"these labels need over {MAX_CLASSIFIERS} machines; group them in families"
        )
    pairs = [
        (name, pair)
        for name in classes
        for pair in combinations(classes[name].values(), 2)
    ]
    with materialized(
        _sample_per_language(valid, counts, examples_per_language)
    ) as sample:
        weights = _fit_pairwise_svms(sample, [pair for _, pair in pairs], cost)
        profiles = _build_ngram_profiles(sample)
    classifiers = {
        name: OneVsOneClassifier(
            list(labels), weights[[i for i, p in enumerate(pairs) if p[0] == name]]
        )
        for name, labels in classes.items()
    }
    return LanguageModel(classifiers, profiles)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` columns, computed solely from the full `text`.

    Texts that are null or have no letters get `und` with score 0, as does every text if the model
    had no training data. No rows are dropped, and existing columns with these names are replaced.
    """
    prediction = predict_language(col("text"), model)
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Iterable[str] | None = None,
    min_score: float = 0.3,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Keep rows whose full `text` is classified as one of `languages` (default: any in the model).

    A row is dropped if its text is null or has no letters, if its score is below `min_score` (0.5
    confidence at both stages gives 0.25), or if its `Repertoire.likeness` to the predicted language
    is below `min_similarity`, as with junk and unseen scripts. Rows are evaluated independently and
    keep all their columns.

    Raises ValueError if the model is empty or lacks a requested language, rather than silently
    dropping those rows.
    """
    allowed = set(model.repertoires if languages is None else languages)
    if not allowed or not allowed <= set(model.repertoires):
        raise ValueError(
            f"can't keep {sorted(allowed)} with a model of {sorted(model.repertoires)}"
        )

    def should_keep(text: str | None) -> bool:
        language, score = model.predict(text)
        if language not in allowed or not score or score < min_score:
            return False
        return model.repertoires[language].likeness(text) >= min_similarity

    @arrow_udf("boolean")
    def should_keep_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(map(should_keep, values_of(batch)), pa.bool_())

    return documents.where(should_keep_udf(col("text").cast("string")))


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Predict the language of `text` as a struct column of `lang_pred` and `score`."""

    @arrow_udf("lang_pred string, score double")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
        for batch in batches:
            yield pa.array(
                [model.predict(text) for text in values_of(batch)], result_type
            )

    return predict_udf(text.cast("string"))


def _fit_pairwise_svms(
    sample: DataFrame, class_pairs: list[tuple], cost: float
) -> np.ndarray:
    """Return one row of SVM weights per class pair, where each class is a list of languages."""
    if not class_pairs:
        return np.zeros((0, 1 << FEATURE_BITS), np.float32)

    @arrow_udf("binary")
    def vectorize_udf(texts: pa.Array) -> pa.Array:
        packed = [
            features(text).astype(np.float16).tobytes() for text in values_of(texts)
        ]
        return pa.array(packed, pa.binary())

    def fit_pair(key: tuple[pa.Scalar, ...], examples: pa.Table) -> pa.Table:
        # Use zero-copy views of the Arrow buffers. Sorting or upcasting would copy every vector.
        views = [
            np.frombuffer(cell.as_buffer(), np.float16) for cell in examples["vector"]
        ]
        labels = examples["sign"].to_numpy()
        order = np.lexsort((labels, examples["draw"].to_numpy()))
        weights = fit_linear_svm([views[i] for i in order], labels[order], cost)
        return pa.table({"duel": [key[0].as_py()], "weights": [weights.tobytes()]})

    label_rows = [
        (language, pair_id, label)
        for pair_id, pair in enumerate(class_pairs)
        for languages, label in zip(pair, (1, -1))
        for language in languages
    ]
    columns = dict(zip(("lang", "duel", "sign"), zip(*label_rows)))
    pair_labels = sample.sparkSession.createDataFrame(pa.table(columns))
    examples = sample.select("lang", "draw", vectorize_udf("text").alias("vector"))
    by_pair = examples.join(pair_labels, "lang").groupBy("duel")
    fitted = by_pair.applyInArrow(fit_pair, "duel long, weights binary")
    return np.stack(
        [np.frombuffer(row.weights, np.float32) for row in sorted(fitted.collect())]
    )


def _build_ngram_profiles(sample: DataFrame) -> dict[str, Repertoire]:
    @arrow_udf("binary")
    def buckets_udf(texts: pa.Array) -> pa.Array:
        distinct = (
            np.unique(_hash_ngrams(_normalize_text(text))) for text in values_of(texts)
        )
        return pa.array([buckets.tobytes() for buckets in distinct], pa.binary())

    def fit_profile(key: tuple[pa.Scalar, ...], examples: pa.Table) -> pa.Table:
        views = [
            np.frombuffer(cell.as_buffer(), np.uint32) for cell in examples["slots"]
        ]
        return pa.Table.from_pylist(
            [{"lang": key[0].as_py(), **vars(Repertoire.learn(views))}]
        )

    by_language = sample.select("lang", buckets_udf("text").alias("slots")).groupBy(
        "lang"
    )
    rows = by_language.applyInArrow(
        fit_profile, "lang string, seen binary, usual double"
    ).collect()
    return {
        language: Repertoire(bytes(bitmap), coverage)
        for language, bitmap, coverage in rows
    }


def _sample_per_language(
    df: DataFrame, counts: dict[str, int], limit: int
) -> DataFrame:
    """Return the `limit` distinct texts with the lowest hash (`draw`) for each language.

    Each language's approximate count gives a hash threshold that passes about twice `limit` texts.
    That filter runs before the shuffle, so the data shuffled and ranked does not grow with the
    corpus.
    """
    rates = (
        lit(x)
        for name, count in counts.items()
        for x in (name, (2 * limit + 50) / count)
    )
    is_sampled = col("draw") / 2.0**64 + 0.5 <= create_map(*rates)[col("lang")]
    distinct = (
        df.where(is_sampled).groupBy("lang", "draw").agg(F.min("text").alias("text"))
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return distinct.withColumn("rank", rank).where(col("rank") <= limit)
