"""Heuristic encoding detection across all character sets, for files from unfamiliar sources.

Letter frequencies from prose cannot distinguish cp1252 from cp1250 or cp850 on lists of names, turning ``Ã`` into ``Ă``.
Common character sets are therefore scored by matching the decoded words against per-alphabet patterns.

Files with a byte order mark (BOM) or valid UTF-8 are resolved in the task that reads them. Other files are exploded
into one row per *candidate* codec, then one row per decoded word. A candidate's *fit* is its fraction of plausible
words, and the highest fit is selected. Python is only used to decode, because Spark supports few character sets, and
to fall back on the optional ``charset_normalizer`` package when no candidate fits well.
"""

import codecs
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.operators.joins import lookup_join
from tallymap.sources.encodings import SAMPLE_BYTES
from tallymap.sources.files import FileSet

try:
    import charset_normalizer
except ImportError:
    charset_normalizer = None

# UTF-32 must be checked first because the UTF-32 LE BOM starts with the UTF-16 LE BOM.
_BOM_CODECS = {
    codecs.BOM_UTF32_LE: "utf-32-le",
    codecs.BOM_UTF32_BE: "utf-32-be",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
    codecs.BOM_UTF8: "utf-8",
}
_WIDE_CODECS = ("utf-16-le", "utf-16-be", "utf-32-le", "utf-32-be")
_ESCAPE_CODECS = ("iso-2022-jp", "iso-2022-jp-2", "iso-2022-jp-2004")
# Lowercase word patterns for the languages of each common character set. Ties go to the earliest entry,
# so when two character sets use the same bytes, the stricter pattern comes first.
_LATIN_TEMPLATE = "(?!.*[^a-z]{4})[a-z%s]+"
_PORTUGUESE = _LATIN_TEMPLATE % "áàâãçéêíóôõúüñºª"
_CENTRAL_EUROPEAN = _LATIN_TEMPLATE % "áąčćďéęěíłńňóôřśšťúůýźżžäöüőű"
_WESTERN_EUROPEAN = "|".join(
    _LATIN_TEMPLATE % letters
    for letters in ("àâçèéêëîïôœùûü", "äöüß", "àèéìòù", "åäæöøé")
)
_CYRILLIC = "(?=.*[аеёиоуыэюяіїє]|.{1,2}$)[а-яёіїєґў]+"
_GREEK = "(?=.*[αεηιουωάέήίόύώ])[α-ρσ-ωάέήίόύώϊϋ]+ς?"
_JAPANESE = "[a-z]*(?=.*[ぁ-ヺ]|.{1,4}$)[ぁ-ヺー一-鿿々]+[a-z]*"
_HEBREW = "(?!.*[ךםןףץ].)[א-ת]+(?<![כמנצ])"
_CHINESE = "[a-z]*[一-鿿]+[a-z]*"
_CODEC_WORD_PATTERNS = (
    ("cp1252", _PORTUGUESE),
    ("cp850", _PORTUGUESE),
    ("cp1250", _CENTRAL_EUROPEAN),
    ("cp1252", _WESTERN_EUROPEAN),
    ("cp850", _WESTERN_EUROPEAN),
    ("cp860", _PORTUGUESE),
    ("macintosh", _PORTUGUESE),
    ("iso-8859-2", _CENTRAL_EUROPEAN),
    ("cp852", _CENTRAL_EUROPEAN),
    ("cp1254", _LATIN_TEMPLATE % "âçğıîöşûü\u0307"),
    ("cp1257", _LATIN_TEMPLATE % "āąčēėęģīįķļņšūųž"),
    ("cp1255", _HEBREW),
    ("cp1251", _CYRILLIC),
    ("shift_jis", _JAPANESE),
    ("cp932", _JAPANESE),
    ("koi8-r", _CYRILLIC),
    ("cp866", _CYRILLIC),
    ("cp1253", _GREEK),
    ("cp1256", "(?!.*[ةى].)[ء-ي]+"),
    ("euc_kr", "[가-힣]+"),
    ("euc_jp", "(?=.*[ぁ-ヺ])" + _JAPANESE),
    ("gbk", _CHINESE),
    ("big5", _CHINESE),
)
_WORD_PATTERN = r"[^\x00-@\[-`{-\x7f\xa0°«»–—‘’“”…€、。・「」（）\u3000]+"
_CONTROL = r"[\x00-\x08\x0e-\x19\x1c-\x1f]"
_SPECIAL = r"[^\x00-\x7f]"
_GOOD_FIT, _POOR_FIT = 0.8, 0.5


def guess_encodings(files: FileSet) -> DataFrame:
    """Return ``(file_path, encoding, confidence, method)``, detected from the first 512 KiB of each file.

    The detection method is ``mark`` (BOM), ``zero_bytes`` (null byte pattern), ``escapes``, ``valid_utf8`` (fully or
    mostly valid), ``alphabet`` or ``statistics``. For ``alphabet``, confidence is the best fit minus half the fit of
    the next candidate that decodes to different text. Non-text files have a null encoding.
    """
    return _detect_codecs(files.heads(SAMPLE_BYTES)).drop("codec")


def with_guess(files: DataFrame) -> DataFrame:
    """Add the detected encoding to ``files(file_path, data, ...)``, with a ``codec`` that can decode any block."""
    detections = _detect_codecs(files).drop("method").withColumn("n_rows", F.lit(1))
    return lookup_join(files, detections, ["file_path"], row_counts="n_rows")


def _detect_codecs(files: DataFrame) -> DataFrame:
    samples = files.select(
        "file_path", F.substring("data", 1, SAMPLE_BYTES).alias("sample")
    )
    method, fit = F.col("method"), F.col("fit")
    sort_keys = (method == "alphabet", method == "valid_utf8", -fit, "number")
    candidate = F.when(
        fit.isNotNull(), F.struct(*sort_keys, "fit", "codec", "method", "digest")
    )
    ranked_candidates = (
        _score_codec_candidates(_build_codec_candidates(samples))
        .groupBy("file_path")
        .agg(
            F.sort_array(F.collect_list(candidate)).alias("readings"),
            F.max("fields").alias("fields"),
        )
    )

    best = F.get("readings", 0)
    alternatives = F.filter(
        "readings",
        lambda other: (best["method"] == "alphabet")
        & (other["digest"] != best["digest"]),
    )
    confidence = F.greatest(
        best["fit"] - F.zeroifnull(F.get(alternatives, 0)["fit"]) / 2, F.lit(0.0)
    )
    primary = F.struct(
        best["codec"].alias("codec"),
        confidence.alias("confidence"),
        best["method"].alias("method"),
    )
    fallback = _detect_by_statistics(
        F.when(
            (best["method"] == "alphabet") & (best["fit"] < _GOOD_FIT), F.col("fields")
        )
    )
    detection = (
        F.when(fallback["confidence"] > best["fit"], fallback)
        .otherwise(primary)
        .alias("guess")
    )
    encoding = F.when(
        method == "mark", F.regexp_replace("codec", "-[lb]e$", "")
    ).otherwise(F.col("codec"))
    detections = ranked_candidates.select("file_path", detection).select(
        "file_path", "guess.*"
    )
    return detections.select(
        "file_path", "codec", encoding.alias("encoding"), "confidence", "method"
    )


def _build_codec_candidates(samples: DataFrame) -> DataFrame:
    """Return ``(file_path, number, method, codec, evidence)`` for each file and candidate codec.

    For ``alphabet`` candidates, ``evidence`` holds only the distinct non-ASCII fields. It is null for resolved files.
    """

    def make_candidates(**codecs_by_method: Sequence[Column | str]) -> Column:
        pairs = (
            (F.lit(method), F.lit(codec))
            for method, names in codecs_by_method.items()
            for codec in names
        )
        return F.array(
            *(
                F.struct(method.alias("method"), codec.alias("codec"))
                for method, codec in pairs
            )
        )

    sample = F.col("sample")
    latin1_text = F.decode("sample", "ISO-8859-1")
    bom_codec = F.coalesce(
        *(
            F.when(F.substring(sample, 1, len(bom)) == F.lit(bom), codec)
            for bom, codec in _BOM_CODECS.items()
        )
    )
    is_plain_utf8 = F.is_valid_utf8(sample.cast("string")) & ~latin1_text.rlike(
        r"[\x00\x1b]"
    )
    narrow_codecs = {
        "alphabet": [codec for codec, _ in _CODEC_WORD_PATTERNS],
        "valid_utf8": ["utf-8"],
    }
    candidates = (
        F.when(bom_codec.isNotNull(), make_candidates(mark=[bom_codec]))
        .when(
            F.contains(sample, F.lit(b"\0")), make_candidates(zero_bytes=_WIDE_CODECS)
        )
        .when(
            F.regexp_count(latin1_text, F.lit(_CONTROL)) > 1 + F.length(sample) / 25,
            None,
        )
        .when(is_plain_utf8, make_candidates(valid_utf8=["utf-8"]))
        .when(
            F.contains(sample, F.lit(b"\x1b$")),
            make_candidates(**narrow_codecs, escapes=_ESCAPE_CODECS),
        )
        .otherwise(make_candidates(**narrow_codecs))
    )
    is_unresolved = bom_codec.isNull() & ~is_plain_utf8
    non_ascii_fields = F.filter(
        F.array_distinct(F.split(latin1_text, r"[\x00-/]+")),
        lambda field: field.rlike(_SPECIAL),
    )
    evidence_columns = {
        "sample": sample,
        "fields": F.encode(F.array_join(non_ascii_fields, " "), "ISO-8859-1"),
    }
    file_features = F.struct(
        candidates.alias("trials"),
        *(
            F.when(is_unresolved, column).alias(name)
            for name, column in evidence_columns.items()
        ),
    )
    # Use a separate generator so that these expressions are evaluated once per file instead of once per candidate.
    files = samples.select("file_path", F.inline(F.array(file_features)))
    evidence = (
        F.when(F.col("trial.method") == "alphabet", F.col("fields"))
        .otherwise(sample)
        .alias("evidence")
    )
    exploded = files.select("*", F.posexplode_outer("trials").alias("number", "trial"))
    return exploded.select("file_path", "number", "trial.*", evidence)


def _score_codec_candidates(candidates: DataFrame) -> DataFrame:
    """Compute each candidate's ``fit`` (null if rejected) and text ``digest``. Only a file's first has ``fields``."""

    @F.pandas_udf("string")
    def decode(samples: pd.Series, codec_names: pd.Series) -> pd.Series:
        """Decode each sample, dropping a truncated trailing character."""
        pairs = zip(samples, codec_names)
        return pd.Series(
            codecs.getincrementaldecoder(codec)("replace").decode(data) if data else ""
            for data, codec in pairs
        )

    method = F.col("method")
    text = F.col("text")
    word = F.col("word")
    text_features = {
        "validity": F.when(method != "alphabet", _score_partial_decode(method, text)),
        "digest": F.xxhash64(text),
        "words": F.when(
            method == "alphabet", F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
        ),
    }
    inlined_features = F.inline(
        F.array(
            F.struct(*(column.alias(name) for name, column in text_features.items()))
        )
    )
    decoded = candidates.withColumn("text", decode("evidence", "codec")).select(
        *candidates.columns, inlined_features
    )
    words = decoded.select("*", F.posexplode_outer("words").alias("index", "word"))

    has_non_ascii = word.rlike(_SPECIAL)
    has_consistent_case = word.rlike(r"^(\P{Ll}*|.\P{Lu}*)$")
    word_patterns = enumerate(f"^(?:{pattern})$" for _, pattern in _CODEC_WORD_PATTERNS)
    matches_pattern = F.coalesce(
        *(
            F.when(F.col("number") == n, F.lower(word).rlike(pattern))
            for n, pattern in word_patterns
        )
    )
    match_ratio = F.try_divide(
        F.count_if(has_non_ascii & has_consistent_case & matches_pattern),
        F.count_if(has_non_ascii),
    )
    is_first_row = (
        (F.col("number") == 0) & (method == "alphabet") & (F.col("index") == 0)
    )
    return words.groupBy(
        "file_path", "number", "method", "codec", "digest", "validity"
    ).agg(
        F.when(method == "alphabet", F.coalesce(match_ratio, F.lit(1.0)))
        .otherwise(F.col("validity"))
        .alias("fit"),
        F.get(F.collect_list(F.when(is_first_row, F.col("evidence"))), 0).alias(
            "fields"
        ),
    )


def _score_partial_decode(method: Column, text: Column) -> Column:
    """Compute the fit for codecs that reject some byte sequences, where other encodings are valid only by chance.

    The correct code unit width and byte order produce text with ASCII separators and digits and no control characters.
    """
    n_non_ascii, n_invalid, n_controls = (
        F.regexp_count(text, F.lit(pattern))
        for pattern in (_SPECIAL, "\ufffd", _CONTROL)
    )
    valid_ratio = 1 - n_invalid / F.greatest(n_non_ascii, F.lit(1))
    ascii_ratio = 1 - F.try_divide(n_non_ascii, F.length(text))
    is_wide_encoding = (
        (F.length(text) > 1)
        & (n_invalid + n_controls <= F.length(text) / 500)
        & (ascii_ratio >= 0.1)
    )
    return (
        F.when(method == "zero_bytes", F.when(is_wide_encoding, (1 + ascii_ratio) / 2))
        .when(method == "escapes", F.when(valid_ratio >= _GOOD_FIT, valid_ratio))
        .when(
            valid_ratio >= _POOR_FIT,
            valid_ratio * F.when(text.contains("\x1b"), _POOR_FIT).otherwise(1),
        )
    )


def _detect_by_statistics(fields: Column) -> Column:
    """Detect ``(codec, confidence, method)`` with ``charset_normalizer``. Values are null if ``fields`` is missing."""

    def detect_encoding(data: bytes | None) -> tuple:
        if (
            data
            and charset_normalizer
            and (match := charset_normalizer.from_bytes(data).best())
        ):
            return (
                codecs.lookup(match.encoding).name,
                (1 - match.chaos + match.coherence) / 2,
                "statistics",
            )
        return None, None, None

    @F.pandas_udf("codec string, confidence double, method string")
    def detect_encoding_udf(samples: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(detect_encoding, samples), columns=["codec", "confidence", "method"]
        )

    return detect_encoding_udf(fields)
