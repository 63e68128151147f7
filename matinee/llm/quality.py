"""Quality filters using only Spark SQL functions: length, repetition, and distance from a per-language reference.

Every metric is computed per row, so the texts are not shuffled. Lambdas over the words must not
reference another large array: the optimiser may inline that array and recompute it for every word.
"""

import math
import string
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee import limits
from matinee.llm.frames import unnest_doc_columns, sanitize_text, nest_doc_columns
from matinee.operators.skew import join_lookup, top_k
from matinee.sources.scratch import materialize

# Character histogram bins, excluding the first (whitespace) and the last (all other characters).
CHARACTER_CLASSES = {
    "small": r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "capital": r"\p{Lu}\p{Lt}",
    "symbol": r"#*$%&|<>",
    "outcry": r"!?",
    "punctuation": r"\p{P}",
    "digit": r"\p{N}",
}
CHARACTER_BINS = ("space", *CHARACTER_CLASSES, "other")
# Hash buckets for prefiltering: a word is compared with the common words only if it shares a bucket with one.
NUM_WORD_BUCKETS = 4096


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    A distance threshold applies only to documents with at least ``min_counted`` characters or words,
    and is relaxed by the expected sampling noise for that sample size.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.18
    max_word_distance: float = 0.26
    min_counted: int = 50


def _total(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normalize_counts(counts: Column) -> Column:
    return F.zip_with(
        counts, F.array_repeat(_total(counts), F.size(counts)), F.try_divide
    )


def _append_remainder_bin(counts: Column, total: Column) -> Column:
    return F.concat(counts, F.array(total - _total(counts)))


def _with_words(df: DataFrame) -> DataFrame:
    """Add ``words``, ``n_words`` and ``n_spaces``. Splits on a single literal character, which is fastest."""
    df = df.withColumn(
        "parts", F.split(F.regexp_replace("text", r"[\x09-\x0D]", " "), " ")
    )
    df = df.withColumns(
        {"words": F.array_remove("parts", ""), "n_spaces": F.size("parts") - 1}
    )
    return df.withColumn("n_words", F.size("words").cast("bigint")).drop("parts")


def _with_character_histogram(df: DataFrame) -> DataFrame:
    """Add the ``characters`` histogram by stripping each character class from the text in turn.

    Unicode classes are slow to match, so the most frequent characters are stripped first with a literal set.
    """
    remaining_text = F.regexp_replace("text", f"[ {string.ascii_lowercase}]+", "")
    df = df.withColumns(
        {"rest": remaining_text, "after_space": F.length("text") - F.col("n_spaces")}
    )
    for name, pattern in CHARACTER_CLASSES.items():
        df = df.withColumn(
            "rest", F.regexp_replace("rest", rf"[ {pattern}\x09-\x0D]+", "")
        )
        df = df.withColumn(f"after_{name}", F.length("rest"))
    length_cols = [f"after_{name}" for name in CHARACTER_BINS[:-1]]
    counts = F.array(
        *(
            before - after
            for before, after in pairwise(
                [F.length("text"), *map(F.col, length_cols), 0]
            )
        )
    )
    return df.withColumn("characters", counts.cast("array<bigint>")).drop(
        "rest", *length_cols
    )


def _with_repetition_counts(df: DataFrame) -> DataFrame:
    """Add ``n_dup_lines`` and ``n_repeat_words``. Word trigrams are sorted so that duplicates are adjacent."""

    def get_duplicate_positions(left: Column, right: Column) -> Column:
        is_duplicate = (
            (left["c"] == right["c"])
            & (left["b"] == right["b"])
            & (left["a"] == right["a"])
        )
        return F.when(
            is_duplicate,
            F.array(
                *(
                    trigram["at"] + offset
                    for trigram in (left, right)
                    for offset in range(3)
                )
            ),
        )

    n_trigrams = F.greatest(F.size("words") - 2, F.lit(0))
    shifted_words = (
        F.slice("words", start, n_trigrams).alias(name)
        for start, name in enumerate("abc", 1)
    )
    trigrams = F.sort_array(
        F.arrays_zip(*shifted_words, F.sequence(F.lit(0), n_trigrams).alias("at"))
    )
    duplicate_positions = F.zip_with(
        "triples", F.slice("triples", 2, F.size("triples")), get_duplicate_positions
    )
    lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    repetition_cols = {
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast(
            "bigint"
        ),
        "n_repeat_words": F.size(
            F.array_distinct(F.flatten(F.array_compact(duplicate_positions)))
        ).cast("bigint"),
    }
    return (
        df.withColumns({"lines": lines, "triples": trigrams})
        .withColumns(repetition_cols)
        .drop("lines", "triples")
    )


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Return the distance (0 to 1) between a histogram and a probability distribution, or null if either is empty."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        _normalize_counts(counts),
        reference,
        lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2,
    )
    return F.sqrt(F.abs(_total(terms)))


def build_language_references(docs: DataFrame, n_common_words: int = 16) -> DataFrame:
    """Compute ``n_words``, the ``common`` alphabetic words, and the word and character distributions per ``lang``.

    All rows are counted, including duplicates. Each character class uses its median proportion per document,
    rounded to three decimals, so that a minority of junk documents cannot distort the reference. A null
    ``lang`` forms its own group. Languages with no alphabetic words get no reference.
    """
    lang = F.struct(F.col("lang").cast("string").alias("name")).alias("lang")
    df = _with_words(docs.select(lang, sanitize_text().alias("text")))
    proportions = (
        F.try_divide(F.col("characters")[i], F.length("text"))
        for i in range(len(CHARACTER_BINS))
    )
    medians = F.array(
        *(F.median(F.rint(1000 * proportion)) + 0.001 for proportion in proportions)
    )
    char_medians_df = (
        _with_character_histogram(df).groupBy("lang").agg(medians.alias("medians"))
    )
    words_df = df.select("lang.name", F.explode_outer("words").alias("word"))
    word_counts_df = materialize(
        words_df.groupBy("name", "word").agg(F.count("word").alias("count"))
    )
    word_counts_df = word_counts_df.withColumn("lang", F.struct("name"))
    alphabetic_df = word_counts_df.filter(F.col("word").rlike(r"\A[\p{L}\p{M}]+\z"))
    return (
        top_k(alphabetic_df, ["lang"], [F.desc("count"), "word"], n_common_words)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("top")
        )
        .join(
            word_counts_df.groupBy("lang").agg(F.sum("count").alias("n_words")), "lang"
        )
        .join(char_medians_df, "lang")
        .select(
            F.col("lang.name").alias("lang"),
            "n_words",
            F.col("top.word").alias("common"),
            _normalize_counts(
                _append_remainder_bin(F.col("top.count"), F.col("n_words"))
            ).alias("word_shares"),
            _normalize_counts(F.col("medians")).alias("character_shares"),
        )
    )


def _with_references(df: DataFrame, references: DataFrame) -> DataFrame:
    """Add ``references``: the reference for the row's language, falling back to those of all languages."""
    reference = F.struct("common", "word_shares", "character_shares")
    lookup_df = references.select("lang", F.array(reference).alias("references"))
    row_bytes = F.octet_length(F.to_json(F.struct("*")))
    if (lookup_df.agg(F.sum(row_bytes)).first()[0] or 0) > limits.max_local_bytes(
        df.sparkSession
    ) / 4:
        raise ValueError(
            "the references are too many to hold in every task; does lang name languages?"
        )
    (fallback,) = references.agg(F.to_json(F.collect_list(reference))).first()
    fallback = F.from_json(F.lit(fallback), lookup_df.schema["references"].dataType)
    joined_df = join_lookup(df, lookup_df, "lang", "left", row_bytes)
    return joined_df.withColumn("references", F.coalesce("references", fallback))


def _with_distances(df: DataFrame, references: DataFrame) -> DataFrame:
    """Add the character and word distances from the ``reference`` whose common words overlap most with the text."""

    def score_reference(reference: Column) -> Column:
        return F.struct(
            F.size(F.array_intersect("words", reference["common"])),
            reference.alias("reference"),
        )

    def hash_to_bucket(word: Column) -> Column:
        return F.hash(word).bitwiseAND(NUM_WORD_BUCKETS - 1)

    def remove_word(acc: Column, word: Column) -> Column:
        return F.struct(
            F.array_remove(acc.rest, word).alias("rest"),
            append_remaining_size(acc).alias("sizes"),
        )

    def append_remaining_size(acc: Column) -> Column:
        return F.array_append(acc.sizes, F.size(acc.rest))

    best_reference = F.array_max(F.transform("references", score_reference))[
        "reference"
    ]
    df = df.withColumn(
        "reference",
        F.when(F.size("references") == 1, F.col("references")[0]).otherwise(
            best_reference
        ),
    )
    (buckets,) = (
        references.select(F.explode("common").alias("word"))
        .agg(F.collect_set(hash_to_bucket(F.col("word"))))
        .first()
    )
    candidate_words = F.filter("words", lambda word: hash_to_bucket(word).isin(buckets))
    initial_acc = F.struct(
        candidate_words.alias("rest"), F.array().cast("array<int>").alias("sizes")
    )
    df = df.withColumn(
        "sizes",
        F.aggregate(
            "reference.common", initial_acc, remove_word, append_remaining_size
        ),
    )
    df = df.withColumn(
        "seen",
        F.expr("transform(reference.common, (word, i) -> sizes[i] - sizes[i + 1])"),
    )
    distances = {
        "character_distance": jensen_shannon_distance(
            F.col("characters"), F.col("reference.character_shares")
        ),
        "word_distance": jensen_shannon_distance(
            _append_remainder_bin(F.col("seen"), F.col("n_words")),
            F.col("reference.word_shares"),
        ),
    }
    return df.withColumns(distances)


def evaluate_quality(
    docs: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for each ``text`` and the pass/fail flag ``kept``. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words inside any trigram that occurs more than once.
    - ``base_failed``: too few words, or too many repeated words.
    - ``character_distance`` and ``word_distance``: Jensen-Shannon distances from the reference for ``lang``.

    A null text is treated as empty: it has zero counts and null distances, and fails. A null or unknown
    language uses the best-matching reference. If there are no references, only the base rules apply. Long
    texts are not truncated. All rows are preserved, including duplicates, and empty input gives empty
    output. Existing columns with the same names as the output columns are overwritten.
    """

    def exceeds_threshold(
        distance_col: str, threshold: float, sample_size: Column, n_bins: Column | int
    ) -> Column:
        # A sample of size n drawn from the reference itself has an expected divergence of (bins - 1) / (8 n ln 2).
        sampling_noise = F.try_divide(F.lit(n_bins) - 1, 8 * math.log(2) * sample_size)
        return (
            (sample_size >= rules.min_counted)
            & (F.col(distance_col) ** 2 > threshold**2 + sampling_noise)
        ).eqNullSafe(True)

    references = materialize(references)
    df = _with_references(
        nest_doc_columns(docs, lang=F.col("lang").cast("string"), text=sanitize_text()),
        references,
    )
    df = _with_distances(
        _with_repetition_counts(_with_character_histogram(_with_words(df))), references
    )
    n_words = F.col("n_words")
    n_characters = F.length("text").cast("bigint")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_char_outlier = exceeds_threshold(
        "character_distance",
        rules.max_character_distance,
        n_characters,
        len(CHARACTER_BINS),
    )
    is_word_outlier = exceeds_threshold(
        "word_distance", rules.max_word_distance, n_words, F.size("seen") + 1
    )
    output_cols = {
        "n_words": n_words,
        "word_chars": n_characters - F.col("n_spaces"),
        "n_symbols": F.col("characters")[CHARACTER_BINS.index("symbol")],
        **{name: F.col(name) for name in ("n_dup_lines", "n_repeat_words")},
        "base_failed": base_failed,
        "kept": ~(base_failed | is_char_outlier | is_word_outlier),
        **{name: F.col(name) for name in ("character_distance", "word_distance")},
    }
    # The generator blocks predicate pushdown of a downstream filter on `kept`, which would recompute every metric.
    metrics = F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in output_cols.items())))
    )
    return unnest_doc_columns(
        df.select("doc", metrics), {name: name for name in output_cols}
    )
