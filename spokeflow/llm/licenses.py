"""Detect license notices with MinHash LSH, using only built-in DataFrame functions.

Texts are split into short overlapping windows. A template becomes a candidate when it has the same
MinHash as a window in any band. Candidates are then verified with an exact count, and match if the
text contains enough of the template's shingles.

A notice is a small part of a text, and may be longer or shorter than a window, so its Jaccard
similarity with any one window is low. Bands therefore have one row each, and the band count is
derived from a bound on the false negative rate. Consider a template of m shingles, s of which occur
in a text, and windows of w shingles. In each band, each of the s shingles has the minimum hash in
both the template and an enclosing window with probability at least 1 / (m + w - 1), and these
events are mutually exclusive. With b bands, the false negative probability is therefore at most
(1 - s / (m + w - 1)) ** b. Each template uses the b that brings this below `miss_probability`:
about ten for a long template, which keeps false positive candidates rare.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.columns import with_columns_no_pushdown
from spokeflow.llm.texts import sanitize_text
from spokeflow.scaling.joins import Lookup, join_lookup

# Match runs of letters and digits, keeping a version number such as 2.0 as one token.
_WORD_PATTERN = r"[\p{L}\p{N}]++(?:\.[0-9]++)*+"


@dataclass(frozen=True)
class LicenseScanConfig:
    """Match threshold and sliding window settings for license scanning.

    A match requires `percent` percent of a template's distinct shingles of `shingle_words` words.
    Windows of `window_words` start every `stride_words`, so every shingle is fully contained in at
    least one window.
    """

    percent: int = 80
    shingle_words: int = 3
    window_words: int = 8
    stride_words: int = 6
    miss_probability: float = 1e-6

    def __post_init__(self):
        covers_all_shingles = (
            1 <= self.stride_words <= self.window_shingles and self.shingle_words >= 1
        )
        if not (
            covers_all_shingles
            and 0 < self.percent <= 100
            and 0 < self.miss_probability < 1
        ):
            raise ValueError(f"not a usable scan: {self}")

    @property
    def window_shingles(self) -> int:
        """The number of shingles in a window."""
        return self.window_words - self.shingle_words + 1

    def bands_for(self, num_shingles: Column) -> Column:
        """Return the number of LSH bands required for a template with `num_shingles` shingles."""
        hit_probability = F.ceil(num_shingles * self.percent / 100) / (
            num_shingles + self.window_shingles - 1
        )
        num_bands = F.ceil(
            F.log(F.lit(self.miss_probability)) / F.log(1 - hit_probability)
        )
        return F.coalesce(num_bands, F.lit(1)).cast("int")


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame,
    config: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """Return one row per document row and matching template (`template`, `license`, `text`).

    Output columns are `doc_id`, `license`, `template`, `n_shingles` (shingles in the template),
    `n_found` (those found in the document) and their ratio, `containment`.

    Matching ignores case, punctuation and line breaks, and the threshold is inclusive. Texts are
    never truncated. Null or empty texts and templates shorter than one shingle never match. Null
    and duplicate ids are reported like any other, templates are deduplicated, and other columns
    are ignored.
    """
    templates = (
        templates.select(
            "template", "license", F.array_join(_tokenize("text"), " ").alias("wording")
        )
        .distinct()
        .withColumn("template_key", F.xxhash64(F.to_json(F.struct("*"))))
    )
    template_lookup = Lookup.of(templates)
    bucket_lookup = Lookup.of(_template_buckets(template_lookup.rows, config))
    if not bucket_lookup.small:
        raise ValueError(
            "the templates exceed the broadcast limit; scan for fewer at a time"
        )
    num_bands = bucket_lookup.rows.agg(F.max("band")).first()[0] or 1

    # Identical texts share a join key, so their candidates are deduplicated together.
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    collisions = bucket_lookup.join(
        _window_buckets(texts, config, num_bands), ["bucket"]
    )
    candidate_keys = collisions.select("text_key", "template_key").distinct()
    candidates = join_lookup(texts, candidate_keys, ["text_key"])

    pairs = with_columns_no_pushdown(
        template_lookup.join(candidates, ["template_key"]),
        {"words": _tokenize("text"), "wording": F.split("wording", " ")},
    )
    template_shingles, text_shingles = (
        _shingles(F.col(name), config) for name in ("wording", "words")
    )
    counts = {
        "n_shingles": F.size(template_shingles),
        "n_found": F.size(F.array_intersect(text_shingles, template_shingles)),
    }
    return (
        with_columns_no_pushdown(pairs, counts)
        .filter(f"100 * n_found >= {config.percent} * n_shingles")
        .selectExpr(
            "doc_id",
            "license",
            "template",
            *counts,
            "n_found / n_shingles AS containment",
        )
    )


def _tokenize(text_col: str) -> Column:
    return F.regexp_extract_all(
        F.lower(sanitize_text(text_col)), F.lit(_WORD_PATTERN), 0
    )


def _shingles(words: Column, config: LicenseScanConfig) -> Column:
    """Return the distinct shingles of a word array as space-separated strings."""
    num_shingles = F.greatest(F.size(words) - config.shingle_words + 1, F.lit(0))
    start_words = F.slice(words, 1, num_shingles)
    return F.array_distinct(
        F.transform(
            start_words,
            lambda _, start: F.concat_ws(
                " ", *(words[start + i] for i in range(config.shingle_words))
            ),
        )
    )


def _shingle_hash(word_hashes: list[Column]) -> Column:
    """Combine word hashes into a 32-bit shingle hash."""
    return F.shiftrightunsigned(F.xxhash64(*word_hashes), 32)


def _explode_bands(rows: DataFrame, count: Column) -> DataFrame:
    """Explode rows by 1-based `band`, adding the odd `factor` that permutes the band's hashes."""
    rows = rows.withColumn("band", F.explode(F.sequence(F.lit(1).cast("long"), count)))
    return rows.withColumn(
        "factor", F.shiftrightunsigned(F.xxhash64("band"), 33).bitwiseOR(1)
    )


def _permute_hash(shingle_hash: Column) -> Column:
    return (shingle_hash * F.col("factor")).bitwiseAND(0xFFFFFFFF)


def _lsh_bucket(min_hash: Column) -> Column:
    return (F.shiftleft(F.col("band"), 32) + min_hash).alias("bucket")


def _template_buckets(templates: DataFrame, config: LicenseScanConfig) -> DataFrame:
    """Compute the LSH `bucket` for each template and band."""
    words = F.split("shingle", " ")
    shingle_hash = _shingle_hash(
        [F.xxhash64(words[i]) for i in range(config.shingle_words)]
    )
    return (
        templates.select("template_key", F.split("wording", " ").alias("words"))
        .filter("words[0] != ''")
        .select("template_key", _shingles(F.col("words"), config).alias("shingles"))
        .select("*", F.explode("shingles").alias("shingle"))
        .select(
            "template_key",
            shingle_hash.alias("hash"),
            F.size("shingles").alias("n_shingles"),
        )
        .transform(_explode_bands, config.bands_for(F.col("n_shingles")))
        .groupBy("template_key", "band")
        .agg(_lsh_bucket(F.min(_permute_hash(F.col("hash")))))
    )


def _window_buckets(
    texts: DataFrame, config: LicenseScanConfig, num_bands: int
) -> DataFrame:
    """Compute the LSH `bucket` for each text, window and band.

    A window's words and shingles are columns rather than arrays, so whole-stage codegen produces
    a single loop that feeds the join, and windows are never materialized or shuffled.
    """
    last_start = F.greatest(F.size("words") - config.shingle_words, F.lit(0))
    starts = F.explode(F.sequence(F.lit(0), last_start, F.lit(config.stride_words)))
    word_cols = [f"word_{i}" for i in range(config.window_words)]
    shingle_cols = [f"shingle_{i}" for i in range(config.window_shingles)]
    word_hashes = [
        F.xxhash64(F.get("words", F.col("start") + i)) for i in range(len(word_cols))
    ]
    shingle_hashes = [
        _shingle_hash(word_cols[i:][: config.shingle_words])
        for i in range(len(shingle_cols))
    ]
    min_hash = F.least(
        F.lit(0xFFFFFFFF), *(_permute_hash(F.col(name)) for name in shingle_cols)
    )
    return (
        with_columns_no_pushdown(texts, {"words": _tokenize("text")})
        .select("text_key", "words", starts.alias("start"))
        .withColumns(dict(zip(word_cols, word_hashes)))
        .withColumns(dict(zip(shingle_cols, shingle_hashes)))
        .select("text_key", *shingle_cols)
        .transform(_explode_bands, F.lit(num_bands))
        .select("text_key", _lsh_bucket(min_hash))
    )
