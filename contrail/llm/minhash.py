"""Finding short passages inside long documents with MinHash, in built-in functions only.

A passage and a whole document have next to no Jaccard similarity, so documents are compared in
windows. Passages are partitioned into sizes that double, as in Zhu et al., "LSH Ensemble" (2016),
and each partition gets a window width and as many bands as its least likely match needs.

A phrase that many passages share would make each of them a candidate wherever it occurs. So such
shingles are left out of a passage's signature, as long as every match still holds one of the rest.

A band is one MinHash value. Unrelated texts share no shingles of several words, so more values in
a band would only lose matches. Let a document hold `s` of a signature's `t` shingles. Each of them
lies in some window of `w` shingles, and is the least of that window and the signature together with
a chance of at least `1 / (t + w - 1)`. These events exclude each other, so a band collides with a
chance of at least `s / (t + w - 1)`, however the shingles are scattered over the document.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from contrail.llm.common import select_id_and_text, store
from contrail.operators.marks import filter_by_bitmap

# Every shingle of a window is a term in generated code, which has to stay small to be compiled.
# Long passages lose nothing by that: the narrower the window, the fewer bands they need.
MAX_WIDTH = 16
# A table with more band values or shingle hashes than this is joined by a shuffle.
MAX_BROADCAST_ENTRIES = 1_000_000
# A shingle is common if more passages than this have it.
COMMON_PASSAGES = 8

# The Unicode blocks of scripts without spaces: Thai and Lao, Myanmar, Khmer, Kana, and Han.
UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{323AF}"
)

# A match is between one text of a document id and one text of a passage id.
MATCH_KEY = ["doc_id", "version", "passage"]


@dataclass(frozen=True)
class Partition:
    """Passages with `length` words per shingle, whose signatures have about 2**`size_class`."""

    length: int
    size_class: int
    width: int
    bands: int
    passages: int
    shingles: int


def compute_num_bands(collision: float, miss: float) -> int:
    """The fewest bands that all fail with a chance of at most `miss`."""
    return 1 if collision >= 1 else math.ceil(math.log(miss) / math.log1p(-collision))


def split_words(text: Column) -> Column:
    """The runs of letters, marks and digits in lower case. Without spaces, each one is a word."""
    spaced = regexp_replace(
        lower(text), rf"[[^\x00-\xFF]&&[{UNSPACED_SCRIPT_RANGES}]]", " $0 "
    )
    return array_remove(F.split(spaced, r"[^\p{L}\p{M}\p{N}]+"), "")


def _shingles(words: Column, length: Column) -> Column:
    firsts = F.slice(words, 1, greatest(F.size(words) - length + 1, lit(0)))
    return transform(
        firsts, lambda _, i: array_join(F.slice(words, i + 1, length), " ")
    )


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _hash_shingles(word_hashes: Column, length: int) -> Column:
    """The same values as hashing slices of this length, in less than half the time."""
    count = greatest(F.size(word_hashes) - length + 1, lit(0))
    shifted = (F.slice(word_hashes, skip + 1, count) for skip in range(length))
    return transform(arrays_zip(*shifted), lambda shingle: xxhash64(shingle))


def _permute_hash(shingle_hash: Column) -> Column:
    return xxhash64(shingle_hash.bitwiseXOR(col("salt")))


def _band_salts(part: Partition) -> Column:
    """A constant array with a salt for each band, which stands for the band's permutation."""
    salts = (
        f"xxhash64({part.length}, {part.width}, {band + 1})"
        for band in range(part.bands)
    )
    return expr(f"array({', '.join(salts)})")


def _broadcast_if_small(table: DataFrame, entries: int) -> DataFrame:
    return broadcast(table) if entries <= MAX_BROADCAST_ENTRIES else table


class PassageIndex:
    """The band values of passages with a `passage_id` and a `text`.

    A document matches a passage if it holds at least `threshold` of its distinct shingles of
    `shingle_words` words. A shorter passage is one shingle, and one without words matches nothing.
    A match is overlooked with a chance of at most `miss`, taken over the choice of permutations.
    """

    def __init__(
        self, passages: DataFrame, shingle_words: int, threshold: float, miss: float
    ):
        if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < miss < 1:
            raise ValueError(
                "need a word per shingle, a threshold in (0, 1] and a miss in (0, 1)"
            )
        self.threshold = threshold
        words = col("words")
        length = col("length")
        shingles = col("shingles")
        texts = select_id_and_text(passages, "passage_id").distinct()
        split = texts.withColumn("words", split_words(col("text")))
        split = split.withColumn("length", F.least(F.size(words), lit(shingle_words)))
        shingled = split.where(length > 0).select(
            monotonically_increasing_id().alias("passage"),
            "passage_id",
            "text",
            "length",
            array_distinct(_shingles(words, length)).alias("shingles"),
        )
        self.passages = store(shingled).withColumn("size", F.size(shingles))
        self._shingles = self.passages.withColumn(
            "shingle", explode(shingles)
        ).withColumn("hash", xxhash64(_hash_words(F.split("shingle", " "))))
        self._signatures = store(self._sign())
        summary = self._signatures.groupBy("length", "size_class", "width").agg(
            F.min("collision"), F.count("*"), F.sum("size")
        )
        self.partitions = [
            Partition(*shape, compute_num_bands(chance, miss), passages, shingles)
            for *shape, chance, passages, shingles in sorted(summary.collect())
        ]

    def search(self, documents: DataFrame) -> DataFrame:
        """The `doc_id`, `passage_id` and highest exact `containment` of every match."""
        pairs = self.matches(self.evidence(documents)).groupBy("doc_id", "passage_id")
        return pairs.agg(F.max("containment").alias("containment"))

    def evidence(self, documents: DataFrame, overlap: float = 0.0) -> DataFrame:
        """For each candidate `MATCH`, every `shingle` of the passage that the document holds.

        Texts are never shuffled. Those that are suspected send on just the shingles of passages.
        """
        texts = select_id_and_text(documents)
        candidates = store(self.candidates(texts, overlap))
        id_hash = xxhash64("doc_id")
        held = self._known_shingles(
            filter_by_bitmap(texts, id_hash, candidates.select(id_hash))
        )
        wanted = candidates.join(self._shingles.select("passage", "shingle"), "passage")
        return wanted.join(held.hint("merge"), ["doc_id", "shingle"]).select(
            *MATCH_KEY, "shingle"
        )

    def matches(self, evidence: DataFrame) -> DataFrame:
        """Each `MATCH` whose `shared` shingles give enough `containment`, with its `passage_id`."""
        counted = evidence.groupBy(MATCH_KEY).agg(F.count("*").alias("shared"))
        sized = counted.join(
            self.passages.select("passage", "passage_id", "size"), "passage"
        )
        scored = sized.withColumn("containment", col("shared") / col("size"))
        return scored.where(col("containment") >= self.threshold)

    def candidates(self, texts: DataFrame, overlap: float) -> DataFrame:
        """Each `doc_id` and `passage` for which a window and the signature share a band.

        Neighbouring windows share `overlap` of their shingles.
        """
        if not self.partitions:
            return texts.select(
                "doc_id", lit(None).cast("long").alias("passage")
            ).limit(0)
        entries = sum(part.bands * part.passages for part in self.partitions)
        values = _broadcast_if_small(self._passage_values(), entries)
        collisions = self._window_values(texts, overlap).join(values, "value")
        return collisions.select("doc_id", "passage").distinct()

    def _sign(self) -> DataFrame:
        """Each passage's rarest `hashes`, and the least chance of a band's `collision` on them."""
        frequencies = self._shingles.groupBy("hash").count()
        ranked = self._shingles.join(frequencies, "hash").groupBy(
            "passage", "length", "size"
        )
        ranked = ranked.agg(
            sort_array(collect_list(struct("count", "hash")))["hash"].alias("hashes"),
            count_if(col("count") <= COMMON_PASSAGES).alias("rare"),
        )
        size = col("size")
        may_lack = size - greatest(ceil(size * self.threshold - 1e-9), lit(1))
        signed = greatest("rare", may_lack + 1).cast("int")
        width = (
            when(signed == 1, 1)
            .when(signed < MAX_WIDTH, MAX_WIDTH // 2)
            .otherwise(MAX_WIDTH)
        )
        return ranked.withColumns(
            {
                "hashes": F.slice("hashes", 1, signed),
                "size_class": F.length(F.bin(signed)) - 1,
                "width": width,
                "collision": (signed - may_lack) / (signed + width - 1),
            }
        )

    def _passage_values(self) -> DataFrame:
        def is_in(part: Partition) -> Column:
            return (col("length") == part.length) & (
                col("size_class") == part.size_class
            )

        salts = coalesce(
            *(when(is_in(part), _band_salts(part)) for part in self.partitions)
        )
        least = array_min(transform("hashes", _permute_hash)).alias("value")
        return self._signatures.withColumn("salt", explode(salts)).select(
            "passage", least
        )

    def _hashed(self, texts: DataFrame) -> DataFrame:
        """The texts with their `words`, and as `of_<n>` the hashes of their shingles of n words."""
        split = texts.withColumn("words", split_words(col("text")))
        hashed = split.withColumn("word_hashes", _hash_words(col("words")))
        return hashed.withColumns(
            {f"of_{n}": _hash_shingles(col("word_hashes"), n) for n in self._lengths()}
        )

    def _lengths(self) -> list[int]:
        return sorted({part.length for part in self.partitions}) or [1]

    def _known_shingles(self, texts: DataFrame) -> DataFrame:
        """Each distinct `shingle` of a text that has the hash of a passage's."""
        views = [
            struct(col(f"of_{n}").alias("hashes"), lit(n).alias("length"))
            for n in self._lengths()
        ]
        version = xxhash64("text").alias("version")
        hashes = self._hashed(texts).select(
            "doc_id", version, "words", inline(array(*views))
        )
        hashes = hashes.select("*", posexplode_outer("hashes").alias("place", "hash"))
        shingle = array_join(F.slice("words", col("place") + 1, col("length")), " ")
        shingles = hashes.select("doc_id", "version", "hash", shingle.alias("shingle"))
        entries = sum(part.shingles for part in self.partitions)
        known = _broadcast_if_small(self._shingles.select("hash"), entries)
        return shingles.join(known, "hash", "semi").drop("hash").distinct()

    def _window_values(self, texts: DataFrame, overlap: float) -> DataFrame:
        """A row for each window and band. They stream from the scan into the join, unstored.

        Partitions with the same windows use the same permutations, each as many as it needs. A
        window of one shingle is hashed from its words in generated code, because an array of the
        shingles of its length would take a slow pass of its own.
        """
        ascending = sorted(self.partitions, key=lambda part: part.bands)
        most_bands = {(part.length, part.width): part for part in ascending}
        views = [
            struct(
                col(f"of_{length}" if width > 1 else "word_hashes").alias("hashes"),
                lit(length).alias("length"),
                lit(width).alias("width"),
                _band_salts(part).alias("salts"),
                lit(max(1, round(width * (1 - overlap)))).alias("stride"),
            )
            for (length, width), part in most_bands.items()
        ]
        start = col("start")
        is_single = col("width") == 1
        single = array(xxhash64(F.slice("hashes", start, col("length"))))
        window = when(is_single, single).otherwise(
            F.slice("hashes", start, col("width"))
        )
        size = F.size("hashes") - when(is_single, col("length") - 1).otherwise(0)
        starts = when(size > 0, sequence(lit(1), size, "stride"))
        windows = (
            self._hashed(texts)
            .select("doc_id", inline(array(*views)))
            .withColumn("start", explode(starts))
            .withColumn("window", window)
        )
        terms = [
            when(F.size("window") > i, _permute_hash(get("window", i)))
            for i in range(max(part.width for part in self.partitions))
        ]
        # With a last term that is never null, the join adds no null test that computes all twice.
        least = F.least(*terms, lit(2**63 - 1)).alias("value")
        return windows.withColumn("salt", explode("salts")).select("doc_id", least)
