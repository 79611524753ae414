"""Filter documents using count-based heuristics and per-language perplexity outlier detection."""

from __future__ import annotations

from collections import Counter
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.functions import struct_of
from ringside.llm.kneser_ney import KneserNeyModel
from ringside.llm.tasks import apply_bytes_udf
from ringside.sources.scratch import stage

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

BAND_DEVIATIONS = 5.0
SHORT_TEXT_SYMBOLS = 1000

_SYMBOLS = b"#*$%&|<>"
_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_IQR_PER_STDDEV = 1.349
_UNITS = ("byte", "word")
# Histogram bin widths, in bits.
_BYTE_STEP, _WORD_STEP = 0.001, 0.01
# Number of bytes counted as one word in scripts written without spaces.
_MAX_MEAN_WORD_LENGTH = 24


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Count words, code points in words, symbols, duplicate lines, and words covered by repeated n-grams."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    num_chars = len(b"".join(words).decode(errors="replace"))
    num_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    return (
        len(words),
        num_chars,
        num_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    def iter_ngrams() -> zip:
        return zip(
            *(islice(words, offset, None) for offset in range(REPEAT_WINDOW)),
            strict=False,
        )

    ngram_counts = Counter(iter_ngrams())
    if len(ngram_counts) >= len(words) - REPEAT_WINDOW + 1:
        return 0
    is_repeated = (
        np.fromiter(map(ngram_counts.__getitem__, iter_ngrams()), np.int64) > 1
    )
    return int(np.convolve(is_repeated, np.ones(REPEAT_WINDOW, bool)).sum())


def apply_quality_rules(
    docs: DataFrame,
    model: KneserNeyModel | None = None,
    bands: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return each row's `id_col`, `text_counts`, `base_failed`, `kept`, perplexities and violated band (`unusual`).

    `base_failed` flags texts with too few words or too many words in repeated n-grams. Other texts are `kept` if
    their per-byte and per-word perplexities are within their language's bands. High perplexity indicates noise,
    clutter or the wrong language; low perplexity indicates templated text. Perplexities are reported as log2 (bits).

    By default, `model` and `bands` (see `perplexity_bands`) are fitted on all of `docs`. Such a model also learns
    any low-quality patterns common in the corpus; pass a model fitted on trusted texts to reject those too.

    Languages without a band skip the perplexity check, and a null language is its own group. Null and empty texts
    have no words and fail the base rules. Returns one row per input row, even for null or duplicate ids.
    """
    model = model or KneserNeyModel.fit(docs, text_col, lang_col)
    counts = apply_bytes_udf(docs, text_col, text_counts, _COUNTS_SCHEMA)
    passthrough = F.struct(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), counts.alias("counts")
    )
    scores = model.score(docs, passthrough, text_col, lang_col)
    base_failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    flattened = scores.select(
        "carried.id", "carried.lang", "carried.counts.*", "symbols", "bits"
    )
    num_words = F.greatest("n_words", F.col("symbols") / _MAX_MEAN_WORD_LENGTH)
    metrics = {
        "bits_per_byte": F.col("bits"),
        "bits_per_word": F.col("bits") * F.col("symbols") / num_words,
    }
    scored = stage(
        flattened.withColumns({"base_failed": F.expr(base_failed_expr), **metrics})
    )

    bands = (
        stage(perplexity_bands(scored.filter("NOT base_failed")))
        if bands is None
        else bands
    )
    with_bands = scored.join(
        bands.withColumnRenamed("lang", "band_lang"),
        F.expr("lang <=> band_lang"),
        "left",
    )
    return with_bands.select(
        F.col("id").alias(id_col),
        *scores.select("carried.counts.*").columns,
        "base_failed",
        (~F.col("base_failed") & _most_violated_band().isNull()).alias("kept"),
        *metrics,
        _most_violated_band().alias("unusual"),
    )


def _band_widening_factor() -> Column:
    """Return the sampling noise of a text's perplexity relative to that of a very long text."""
    return F.sqrt(1 + SHORT_TEXT_SYMBOLS / F.col("symbols"))


def _most_violated_band() -> Column:
    """Return the band with the largest violation (in band widths) after widening for text length, or null if none."""
    violations = []
    for unit in _UNITS:
        bits = F.col(f"bits_per_{unit}")
        lower = F.col(f"{unit}.lower")
        upper = F.col(f"{unit}.upper")
        tolerance = (upper - lower) / 2 * (_band_widening_factor() - 1)
        for side, excess in {
            "high": bits - upper - tolerance,
            "low": lower - tolerance - bits,
        }.items():
            violation = struct_of(
                widths=F.try_divide(excess, upper - lower),
                name=F.lit(f"{side} per {unit}"),
            )
            violations.append(F.when(excess > 0, violation))
    return F.greatest(*violations)["name"]


def perplexity_bands(
    scored: DataFrame, num_stddevs: float = BAND_DEVIATIONS
) -> DataFrame:
    """Compute per-`lang` `byte` and `word` bands (`lower`, `upper`, in bits) from `scored`, scaled for long texts.

    Each band is the language's median plus or minus `num_stddevs` robust standard deviations, so unlike percentile
    cutoffs it does not reject a fixed fraction of texts. Deviations from the median are first normalized for text
    length; otherwise short texts would widen the band twice. Duplicates are counted once, since they add no
    information about the spread and would collapse the band in large numbers.
    """
    metrics = (F.round(f"bits_per_{unit}", 6).alias(unit) for unit in _UNITS)
    deduplicated = stage(scored.select("lang", "symbols", *metrics).distinct())
    scores = deduplicated.unpivot(["lang", "symbols"], None, "unit", "bits")
    medians = stage(
        _histogram_quartiles(scores, F.col("bits")).selectExpr(
            "lang AS of_lang", "unit AS of_unit", "mid AS median"
        )
    )
    with_median = scores.join(medians, F.expr("lang <=> of_lang AND unit = of_unit"))
    median = F.col("median")
    quartiles = _histogram_quartiles(
        with_median, (F.col("bits") - median) / _band_widening_factor(), "median"
    )
    half_width = (
        num_stddevs
        * F.greatest(F.col("high") - F.col("low"), _histogram_bin_width())
        / _IQR_PER_STDDEV
    )
    bands = quartiles.withColumn(
        "band", struct_of(lower=median - half_width, upper=median + half_width)
    )
    return bands.groupBy("lang").agg(
        *(
            F.max(F.expr(f"IF(unit = '{unit}', band, NULL)")).alias(unit)
            for unit in _UNITS
        )
    )


def _histogram_bin_width() -> Column:
    return F.when(F.col("unit") == "byte", _BYTE_STEP).otherwise(_WORD_STEP)


def _histogram_quartiles(df: DataFrame, value: Column, *extra_keys: str) -> DataFrame:
    """Compute quartiles `low`, `mid` and `high` per language and unit from a histogram (a few thousand bins at most)."""
    keys = ["lang", "unit", *extra_keys]
    histogram = df.groupBy(
        *keys,
        (F.round(value / _histogram_bin_width()) * _histogram_bin_width()).alias(
            "value"
        ),
    ).count()
    quantiles = {"low": 0.25, "mid": 0.5, "high": 0.75}
    quartile_cols = (
        F.percentile("value", q, F.col("count")).alias(name)
        for name, q in quantiles.items()
    )
    return histogram.groupBy(*keys).agg(*quartile_cols)
