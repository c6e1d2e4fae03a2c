"""Detect license notices: generate candidates with MinHash LSH and verify by shingle containment.

Uses only built-in Spark expressions. Full texts are scanned once and never shuffled; only the short
passages around band collisions are shuffled.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.columns import text_or_empty
from tillbook.llm.license_templates import TEMPLATES, LicenseTemplate

SHINGLE_WORDS = 3

_MINHASH_PRIME = (1 << 31) - 1


@dataclass(frozen=True)
class LshConfig:
    """Sliding-window settings and target collision probability for MinHash LSH.

    Windows hold ``window`` shingles and start ``stride`` apart. Templates are split into chunks no
    longer than the overlap plus one, so any occurrence of a chunk fits entirely within a window.

    The number of bands is derived from the lowest Jaccard similarity of a matching window and
    chunk. This is low for a three-word notice, so the default is one row per band. If all templates
    are long, more rows per band would produce fewer candidate passages.
    """

    window: int = 8
    stride: int = 4
    rows_per_band: int = 1
    collision_probability: float = 0.999
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride < self.window:
            raise ValueError("windows must overlap: 0 < stride < window")
        if not 0 < self.collision_probability < 1:
            raise ValueError("collision_probability must lie between 0 and 1")

    @property
    def piece(self) -> int:
        return self.window - self.stride + 1

    def bands(self, template_shingles: int, containment: float) -> int:
        """Return the band count needed to detect a template chunk at the given ``containment``."""
        chunk_size = min(self.piece, template_shingles)
        num_shared = math.ceil(containment * chunk_size - 1e-9)
        similarity = num_shared / (self.window + chunk_size - num_shared)
        miss_probability = 1 - similarity**self.rows_per_band
        return math.ceil(math.log(1 - self.collision_probability, miss_probability))


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    min_containment: float = 0.8,
    banding: LshConfig = LshConfig(),
) -> DataFrame:
    """Return the licenses detected in each document, one row per ``doc_id`` and ``license``.

    ``containment`` is the fraction of a template's three-word shingles found in one ``passage`` of
    the text, and ``shared_shingles`` is their count. The best match per license is reported. Case,
    punctuation and line breaks are ignored, and the passage is returned in normalized form.
    Licenses that differ by a word or two may all be reported; the one actually stated has the
    highest containment.

    Null texts, empty texts and empty input produce no rows. Texts are scanned without truncation.
    Rows with the same id, including null, count as one document. Other columns are ignored.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    if not templates:
        raise ValueError("there are no templates to look for")
    templates_df = _build_template_table(docs.sparkSession, templates)
    shingle_counts = {
        row[0] for row in templates_df.select(_last_shingle_index() + 1).collect()
    }
    if min(shingle_counts) < 1:
        raise ValueError(f"a template needs at least {SHINGLE_WORDS} words")
    num_bands = max(banding.bands(count, min_containment) for count in shingle_counts)
    candidates = _find_candidates(docs, templates_df, banding, num_bands)

    template_shingles = templates_df.select(
        "template", "license", _distinct_shingles(F.col("words")).alias("wanted")
    )
    num_shared = F.size(
        F.array_intersect("wanted", _distinct_shingles(F.col("passage")))
    )
    match = F.struct(
        (F.col("shared_shingles") / F.size("wanted")).alias("containment"),
        "shared_shingles",
        F.array_join("passage", " ").alias("passage"),
    )
    return (
        candidates.join(F.broadcast(template_shingles), "template")
        .withColumn("shared_shingles", num_shared)
        .groupBy("doc_id", "license")
        .agg(F.max(match).alias("match"))
        .select("doc_id", "license", "match.*")
        .filter(F.col("containment") >= min_containment)
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Build the template DataFrame. It and its derived tables scale only with ``templates``."""
    licenses, texts = (F.lit(list(values)) for values in zip(*templates, strict=True))
    indexed = spark.range(1, numPartitions=1).select(
        F.posexplode(texts).alias("template", "text")
    )
    return indexed.select(
        "template", licenses[F.col("template")].alias("license"), _words()
    )


def _find_candidates(
    docs: DataFrame, templates_df: DataFrame, banding: LshConfig, num_bands: int
) -> DataFrame:
    """Return the ``passage`` around each window sharing a band key with a ``template`` chunk."""
    # Allow for inserted words making a notice up to 50% longer than its template.
    radius = (F.size("words") * 1.5).cast("int") + banding.window
    template_chunks = _compute_band_keys(
        templates_df, banding.piece, banding.piece, banding, num_bands
    )
    band_index = template_chunks.select(
        "band_key", "template", radius.alias("reach")
    ).distinct()

    tokenized = docs.select("doc_id", _words())
    windows = _compute_band_keys(
        tokenized, banding.window, banding.stride, banding, num_bands
    )
    # Align passages to a grid so a notice's many collisions deduplicate to a few candidates.
    start, radius = F.col("start"), F.col("reach")
    passage_start = F.greatest(start - start % radius - radius, F.lit(0))
    return (
        windows.join(F.broadcast(band_index), "band_key")
        .select(
            "doc_id",
            "template",
            F.slice("words", passage_start + 1, 3 * radius).alias("passage"),
        )
        .distinct()
    )


def _compute_band_keys(
    df: DataFrame, width: int, stride: int, banding: LshConfig, num_bands: int
) -> DataFrame:
    """Return one row per band and window of ``width`` shingles, with ``start`` and ``band_key``.

    Windows and bands are exploded because Spark interprets higher-order functions. Exploding lets
    codegen produce two nested loops without materializing the intermediate rows.
    """
    last_index = _last_shingle_index()
    starts = F.when(last_index >= 0, F.sequence(F.lit(0), last_index, F.lit(stride)))
    hashes = {
        f"hash_{i}": _shingle_hash(F.least(F.col("start") + i, last_index))
        for i in range(width)
    }
    minhashes = [
        F.least(
            *(
                (F.col(name) * F.col(f"factor_{row}")) % _MINHASH_PRIME
                for name in hashes
            )
        )
        for row in range(banding.rows_per_band)
    ]
    return (
        df.withColumn("start", F.explode(starts))
        .withColumns(hashes)
        .select("*", F.inline(_minhash_coefficients(banding, num_bands)))
        .select(*df.columns, "start", F.xxhash64("band", *minhashes).alias("band_key"))
    )


def _minhash_coefficients(banding: LshConfig, num_bands: int) -> Column:
    """Return each band's coefficients for permuting the shingle hashes modulo a prime."""
    rng = random.Random(banding.seed)
    coefficients = (
        F.lit(rng.sample(range(1, _MINHASH_PRIME), num_bands)).alias(f"factor_{row}")
        for row in range(banding.rows_per_band)
    )
    return F.arrays_zip(F.lit(list(range(num_bands))).alias("band"), *coefficients)


def _words() -> Column:
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(r"[\p{L}\p{N}]+"), 0)
    return words.alias("words")


def _last_shingle_index() -> Column:
    return F.size("words") - SHINGLE_WORDS


def _shingle_hash(position: Column) -> Column:
    words = (F.get("words", position + i) for i in range(SHINGLE_WORDS))
    return F.hash(*words).bitwiseAND(_MINHASH_PRIME).cast("long")


def _distinct_shingles(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - SHINGLE_WORDS + 1)
    return F.array_distinct(
        F.transform(
            starts,
            lambda start: F.array_join(F.slice(words, start, SHINGLE_WORDS), " "),
        )
    )
