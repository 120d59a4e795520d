"""Detect license notices in documents."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat,
    count_distinct,
    desc,
    explode_outer,
    from_json,
    inline,
    lit,
    regexp_extract_all,
    size,
    transform,
)

from contrail.llm.common import store
from contrail.llm.license_notices import NOTICES
from contrail.llm.minhash import MATCH_KEY, PassageIndex, split_words


def scan_licenses(
    documents: DataFrame,
    notices: Mapping[str, Sequence[str]] | DataFrame = NOTICES,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Return `doc_id`, `license` and `containment` for each license detected in a document.

    `notices` maps each license to its templates, or is a DataFrame of `license` and `text`.
    Candidates are retrieved by MinHash LSH over windows with 50% overlap, using enough bands to
    keep the false negative probability at or below `miss_rate`. Containment is then computed as the
    exact fraction of a template's distinct shingles found in the document, and must be at least
    `threshold`. Case, punctuation and spacing are ignored, and a template shorter than one shingle
    must appear in full.

    Related licenses can differ by only a word or two, so two more rules apply. Each required phrase
    (marked with braces, at most `shingle_words` words) must appear within a matched shingle. A
    match is also discarded if all its shingles are covered by higher-ranked matches, ranked by
    shared shingle count and then containment. Tied matches are all kept.

    A document can match several licenses, each reported with its best template's containment. Null
    and empty texts match nothing, and texts of any length are scanned in full. Rows with the same
    id are merged in the result, rows with a null id are dropped, and other columns are ignored.
    """
    if not isinstance(notices, DataFrame):
        notices = _notices_to_df(documents.sparkSession, notices)
    templates = notices.select(col("license").alias("passage_id"), "text")
    index = PassageIndex(templates, shingle_words, threshold, miss_rate)
    shared_shingles = store(index.evidence(documents, overlap=0.5))
    matches = _filter_by_required_phrases(
        index.matches(shared_shingles), shared_shingles, index.passages
    )

    shingle_window = Window.partitionBy("doc_id", "version", "shingle")
    rank = F.rank().over(shingle_window.orderBy(desc("shared"), desc("containment")))
    ranked = shared_shingles.join(matches.hint("merge"), MATCH_KEY).withColumn(
        "place", rank
    )
    by_license = ranked.where("place = 1").groupBy(
        "doc_id", col("passage_id").alias("license")
    )
    return by_license.agg(F.max("containment").alias("containment"))


def _notices_to_df(
    spark: SparkSession, notices: Mapping[str, Sequence[str]]
) -> DataFrame:
    rows = [
        {"license": name, "text": text}
        for name, texts in notices.items()
        for text in texts
    ]
    row_array = from_json(
        lit(json.dumps(rows)), "array<struct<license string, text string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(row_array))


def _filter_by_required_phrases(
    matches: DataFrame, shingles: DataFrame, notices: DataFrame
) -> DataFrame:
    """Keep matches whose shared shingles contain every phrase their template marks with braces."""

    def pad(words: Column) -> Column:
        return concat(lit(" "), words, lit(" "))

    raw_phrases = regexp_extract_all("text", lit(r"\{([^{}]+)\}"))
    phrases = transform(
        raw_phrases, lambda phrase: pad(array_join(split_words(phrase), " "))
    )
    required = notices.select("passage", array_distinct(phrases).alias("phrases"))
    matched = F.filter("phrases", lambda phrase: pad(col("shingle")).contains(phrase))
    phrase_hits = shingles.join(required, "passage").withColumn(
        "held", explode_outer(matched)
    )
    missing_count = (F.max(size("phrases")) - count_distinct("held")).alias("lacking")
    valid_keys = phrase_hits.groupBy(MATCH_KEY).agg(missing_count).where("lacking = 0")
    return matches.join(valid_keys.hint("merge"), MATCH_KEY, "semi")
