"""Fuzzy name matching that uses blocking to avoid all-pairs comparisons.

The searches take distinct ``queries(scope, query)`` and ``options(scope, option)``, and only match names within the
same scope.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.operators.joins import lookup_join
from tallymap.operators.scratch import materialize, materialize_with_metric

BLOCK_PAIRS = 4096
# A phrase shared by more than this many options in a scope, such as ``ESCOLA ESTADUAL``, is not selective.
SELECTIVE_OPTIONS = 32
# A word or number. An ordinal indicator ends the token and, like a dot, marks an abbreviation: ``Nº``, ``PROFª``.
_WORD = r"[\p{L}\p{N}&&[^ºª]]+"
_ABBREVIATION_MARK = "[.ºª]"


def within_edit_distance(
    queries: DataFrame,
    options: DataFrame,
    max_edits: int,
    block_pairs: int = BLOCK_PAIRS,
) -> DataFrame:
    """Return ``(scope, query, option, distance)`` for every pair within ``max_edits``, with no false negatives.

    Names are first blocked by scope and option length. A block with more than ``block_pairs`` pairs is refined with
    the pigeonhole rule of Pass-Join (Li et al., VLDB 2012): if an option is split into ``max_edits + 1`` segments,
    one of them appears unchanged in any matching query. The remainders of both names are still within the threshold,
    so the rule is reapplied until the blocks are small, even when the names share a long prefix.
    """
    length = F.length("text")
    candidate_lengths = F.sequence(
        F.greatest(length - max_edits, F.lit(0)), length + max_edits
    )
    names = (
        queries.select(
            "scope", F.col("query").alias("text"), F.lit(True).alias("is_query")
        )
        .unionByName(
            options.select(
                "scope", F.col("option").alias("text"), F.lit(False).alias("is_query")
            )
        )
        .withColumn(
            "width",
            F.explode(
                F.when(F.col("is_query"), candidate_lengths).otherwise(F.array(length))
            ),
        )
        .withColumns({"rest": F.col("text"), "block": F.xxhash64("scope", "width")})
    )
    final_blocks = []
    while True:
        names = materialize(names)
        n_pairs = F.count_if("is_query") * F.count_if(~F.col("is_query"))
        is_large = (n_pairs > block_pairs) & (F.min("width") > max_edits)
        blocks = names.groupBy("block").agg(
            n_pairs.alias("n_pairs"), is_large.alias("is_large")
        )
        blocks, any_large = materialize_with_metric(
            blocks.where(F.col("n_pairs") > 0), F.bool_or("is_large")
        )
        if not any_large:
            final_blocks.append(names)
            break
        flagged = lookup_join(names, blocks.drop("n_pairs"), ["block"])
        final_blocks.append(flagged.where(~F.col("is_large")).drop("is_large"))
        names = (
            _refine_blocks(flagged.where("is_large"), max_edits)
            .select(*names.columns)
            .distinct()
        )

    names = reduce(DataFrame.unionByName, final_blocks)
    query_blocks = names.where("is_query").select(
        "scope", "block", F.col("text").alias("query")
    )
    option_blocks = names.where(~F.col("is_query")).select(
        "scope", "block", F.col("text").alias("option")
    )
    pairs = query_blocks.join(option_blocks.hint("merge"), ["scope", "block"]).drop(
        "block"
    )
    return (
        pairs.withColumn("distance", F.levenshtein("query", "option", max_edits))
        .where("distance >= 0")
        .distinct()
    )


def candidates_by_phrase(queries: DataFrame, options: DataFrame) -> DataFrame:
    """Return ``(scope, query, option)`` for every option that shares a selective phrase with the query.

    Abbreviating a name, misspelling a word or dropping common words leaves such a phrase intact. Phrases are a
    name's unabbreviated words and their bigrams, with its initials as a fallback; those in no option are ignored.
    A query with no selective word or bigram, or whose words all occur in the options, is also matched on its rarest
    phrase, regardless of frequency.
    """

    def explode_phrases(names: DataFrame, name_col: str, tokens: Column) -> DataFrame:
        bigrams = F.transform(
            "words",
            lambda word, index: F.concat(word, F.lit(" "), F.get("words", index + 1)),
        )
        phrases = F.array_append(
            F.array_compact(F.array_union("words", bigrams)), _initials(words(name_col))
        )
        return names.withColumn("words", tokens).select(
            "scope", name_col, F.explode(phrases).alias("phrase")
        )

    query_phrases = explode_phrases(queries, "query", _unabbreviated_words("query"))
    option_phrases = explode_phrases(options, "option", words("option"))
    counts = lookup_join(
        query_phrases,
        option_phrases.groupBy("scope", "phrase").count(),
        ["scope", "phrase"],
        "left",
    )

    query_window = Window.partitionBy("scope", "query")
    frequency = F.col("count")
    has_unknown_word = F.bool_or(
        F.isnull(frequency) & ~F.col("phrase").rlike("[ .]")
    ).over(query_window)
    is_selective = frequency <= SELECTIVE_OPTIONS
    is_initials = F.col("phrase").endswith(".")
    needs_initials = F.count_if(is_selective & ~is_initials).over(query_window) == 0
    is_rarest = frequency == F.min(frequency).over(query_window)
    # Initials can be rare by chance, so the fallback also keeps the rarest words.
    is_fallback = needs_initials & (
        is_rarest
        | (frequency == F.min(F.when(~is_initials, frequency)).over(query_window))
    )
    is_used = is_selective & ~is_initials | is_rarest & ~has_unknown_word | is_fallback
    blocking_keys = (
        counts.withColumn("is_used", is_used)
        .where("is_used")
        .select("scope", "query", "phrase")
    )
    return (
        lookup_join(option_phrases, blocking_keys, ["scope", "phrase"])
        .select("scope", "query", "option")
        .distinct()
    )


def candidates_by_all_words(queries: DataFrame, options: DataFrame) -> DataFrame:
    """Find a superset of the options that contain every unabbreviated query word, allowing one typo per word.

    Returns ``(scope, query, option)``. Words with no close match in any option are ignored, and words under four
    letters must match exactly. A matching option also contains the query's rarest word, so only that word is joined
    on, regardless of frequency. Matching uses deletion variants: two words that are one typo apart become equal once
    a letter is deleted from either or both.
    """

    def explode_variants(names: DataFrame, name_col: str, tokens: Column) -> DataFrame:
        word = F.col("word")
        positions = F.sequence(F.lit(1), F.length(word) + 1)
        deletions = F.array_distinct(
            F.transform(positions, lambda pos: F.overlay(word, F.lit(""), pos, 1))
        )
        variant = F.explode(
            F.when(F.length(word) >= 4, deletions).otherwise(F.array(word))
        ).alias("variant")
        return names.withColumn("word", F.explode(F.array_compact(tokens))).select(
            "scope", name_col, "word", variant
        )

    join_keys = ["scope", "variant"]
    option_variants = explode_variants(options, "option", words("option"))
    counts = lookup_join(
        explode_variants(queries, "query", _unabbreviated_words("query")),
        option_variants.groupBy(*join_keys).count(),
        join_keys,
    )
    rarity = F.struct(
        F.max("count").over(Window.partitionBy("scope", "query", "word")), "word"
    )
    rank = F.rank().over(Window.partitionBy("scope", "query").orderBy("rarity"))
    rarest = (
        counts.withColumn("rarity", rarity)
        .withColumn("rank", rank)
        .where("rank = 1")
        .select(*join_keys, "query")
    )
    return (
        lookup_join(option_variants, rarest, join_keys)
        .select("scope", "query", "option")
        .distinct()
    )


def words(key: Column | str) -> Column:
    """Tokenize a match key into words and numbers."""
    return F.regexp_extract_all(key, F.lit(_WORD), 0)


def _unabbreviated_words(name_col: str) -> Column:
    """Tokenize a name, replacing tokens marked as abbreviations with null."""
    tokens = F.regexp_extract_all(name_col, F.lit(f"{_WORD}{_ABBREVIATION_MARK}?"), 0)
    return F.transform(
        tokens, lambda word: F.when(~word.rlike(_ABBREVIATION_MARK), word)
    )


def _initials(tokens: Column) -> Column:
    return F.concat(
        F.array_join(F.transform(tokens, lambda word: F.substring(word, 1, 1)), "."),
        F.lit("."),
    )


def _refine_blocks(names: DataFrame, max_edits: int) -> DataFrame:
    """Assign each name to one sub-block per segment, and remove that segment from its ``rest`` column.

    ``width`` is the length of the options' ``rest``. Some segment i is unchanged, with at most i edits before it
    and the remaining edits after it, which bounds how far it can shift in a query.
    """
    segment = F.col("segment")
    width = F.col("width")
    length_diff = F.length("rest") - F.col("width")
    start, end = (
        F.floor(width * (segment + step) / (max_edits + 1)).cast("int")
        for step in (0, 1)
    )
    min_shift = F.greatest(-segment, length_diff - (max_edits - segment), -start)
    max_shift = F.least(
        segment, length_diff + (max_edits - segment), F.length("rest") - end
    )
    shifts = F.when(~F.col("is_query"), F.array(F.lit(0))).when(
        min_shift <= max_shift, F.sequence(min_shift, max_shift)
    )
    exploded = names.withColumn(
        "segment", F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    )
    exploded = exploded.withColumn("shift", F.explode(shifts))
    segment_text = F.substring("rest", start + F.col("shift") + 1, end - start)
    return exploded.withColumns(
        {
            "block": F.xxhash64("block", "segment", segment_text),
            "rest": F.overlay(
                "rest", F.lit(""), start + F.col("shift") + 1, end - start
            ),
            "width": width - (end - start),
        }
    )
