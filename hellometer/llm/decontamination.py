"""Detect benchmark contamination with a prefix-filtered set join, using only DataFrame operations.

Each window of a benchmark item is a set of word shingles. A document that contains the window contains all of
them, so with shingles ordered by ascending corpus frequency, the prefix filter needs only the first one. Only
these prefix tokens are joined (Chaudhuri, Ganti and Kaushik, 2006). Candidates whose window would extend past
either end of the document are dropped, and the rest are verified word by word.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from hellometer.llm.batches import row_key, temp_column_name, text_or_empty
from hellometer.operators.joins import join_lookup
from hellometer.session import cached, collect_bounded, materialize

# All non-alphanumeric ASCII. Listed individually, the characters compile to a lookup table, which is faster than ranges.
_SEPARATOR_PATTERN = (
    "["
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, shingle: int = 5
) -> DataFrame:
    """Flag document words that match ``window`` consecutive words of a benchmark item (item_id, text).

    A shorter item forms a single window, and an item without words has none. A word is a run of letters, digits
    and non-ASCII characters, with A-Z lowercased. Adds ``n_words``, ``n_hit`` (words in any match), ``matches``
    (half-open word ranges), ``items`` (distinct matched item ids, as sorted strings) and ``contaminated``.

    A null text has no words. Each row's result depends on its text, not its id, so duplicate rows get the same
    result. Duplicate items count once. An item with a null id still flags words but is omitted from ``items``.
    """
    if min(window, shingle) < 1:
        raise ValueError("window and shingle must be positive")
    key_col, candidates_col, words_col, matches_col = (
        temp_column_name() for _ in range(4)
    )
    with cached(_build_benchmark_windows(benchmark, window)) as windows:
        candidates_df = _find_candidate_matches(docs, windows, shingle).toDF(
            key_col, candidates_col
        )
    # Only texts with candidates are shuffled and tokenized again. The explode avoids tokenizing once per candidate.
    keyed_df = docs.withColumn(key_col, row_key())
    matched_df, unmatched_df = (
        join_lookup(
            keyed_df, candidates_df.select(key_col), key_col, how, spread_by=None
        )
        for how in ("semi", "anti")
    )
    df = matched_df.join(candidates_df.hint("merge"), key_col).union(
        unmatched_df.withColumn(candidates_col, lit(None))
    )
    df = df.withColumn(
        words_col, explode(array(when(isnotnull(candidates_col), _tokenize_text())))
    )

    def is_exact_match(candidate: Column) -> Column:
        return (
            F.slice(words_col, candidate["start"] + 1, size(candidate["words"]))
            == candidate["words"]
        )

    df = df.withColumn(
        matches_col, F.filter(coalesce(candidates_col, array()), is_exact_match)
    )
    spans = expr(
        f"array_sort(transform({matches_col}, m -> struct(m.start, m.start + size(m.words) AS end)))"
    )
    hit_positions = expr(
        f"array_distinct(flatten(transform({matches_col}, m -> sequence(m.start + 1, m.start + size(m.words)))))"
    )
    result_columns = {
        "n_words": size(_split(text_or_empty())).cast("long"),
        "n_hit": size(hit_positions).cast("long"),
        "matches": spans,
        "items": sort_array(array_distinct(flatten(col(matches_col)["items"]))),
        "contaminated": size(matches_col) > 0,
    }
    return df.withColumns(result_columns).drop(
        key_col, candidates_col, words_col, matches_col
    )


def _tokenize_text() -> Column:
    return _split(translate(text_or_empty(), ascii_uppercase, ascii_lowercase))


def _split(text: Column) -> Column:
    return array_remove(split(text, _SEPARATOR_PATTERN), "")


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct benchmark windows, each with the ids of the items that contain it."""
    items = benchmark.select(
        col("item_id").cast("string"), _tokenize_text().alias("words")
    ).filter("size(words) > 0")
    starts = f"sequence(1, greatest(size(words) - {window} + 1, 1))"
    exploded_df = items.selectExpr(
        "item_id",
        f"explode(transform({starts}, start -> slice(words, start, {window}))) AS words",
    )
    distinct_df = exploded_df.groupBy("words").agg(
        collect_set("item_id").alias("items")
    )
    return distinct_df.withColumn(
        "window_id", expr("unhex(left(sha2(array_join(words, ' '), 256), 32))")
    )


def _build_window_shingles(windows: DataFrame, shingle: int) -> DataFrame:
    """Return each window's shingle hashes and offsets. A window shorter than a shingle is hashed whole."""
    sized_df = windows.selectExpr(
        "*", "size(words) AS length", f"least(size(words), {shingle}) AS width"
    )
    exploded_df = sized_df.withColumn(
        "offset", expr("explode(sequence(0, length - width))")
    )
    return exploded_df.withColumn(
        "token", expr("xxhash64(slice(words, offset + 1, width))")
    ).drop("words", "items")


def _build_document_shingles(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Hash a shingle of each width at each document position. Hashing words in sequence equals hashing their array."""
    shifted = [
        F.slice("words", offset + 1, size("words")).alias(f"word_{offset}")
        for offset in range(max(widths))
    ]
    tokenized_df = docs.select(
        row_key().alias("key"), _tokenize_text().alias("words")
    ).withColumn("n_words", size("words"))
    ngrams_df = tokenized_df.select(
        "key", "n_words", posexplode(arrays_zip(*shifted)).alias("place", "run")
    )
    tokens = [
        xxhash64(*(f"run.word_{offset}" for offset in range(width))) for width in widths
    ]
    token = tokens[0] if len(tokens) == 1 else explode(array(*tokens))
    return ngrams_df.select("key", "n_words", "place", token.alias("token"))


def _find_candidate_matches(
    docs: DataFrame, windows: DataFrame, shingle: int
) -> DataFrame:
    """Return, per row key, the windows whose prefix token occurs in the document and their implied start positions."""
    window_shingles = _build_window_shingles(windows, shingle)
    widths = [
        row.width
        for row in collect_bounded(
            window_shingles.select("width").distinct(), shingle, "the list of widths"
        )
    ]
    doc_shingles = _build_document_shingles(docs, widths or [shingle])
    doc_shingles = materialize(
        join_lookup(
            doc_shingles,
            window_shingles.select("token").distinct(),
            "token",
            spread_by="place",
        ),
        "places",
    )
    with cached(
        _select_prefix_tokens(window_shingles, doc_shingles)
        .join(windows, "window_id")
        .drop("window_id")
    ) as prefixes:
        candidates = (
            join_lookup(doc_shingles, prefixes, "token", spread_by="key")
            .withColumn("start", col("place") - col("offset"))
            .filter("start >= 0 AND start + length <= n_words")
            .groupBy("key")
            .agg(collect_set(struct("start", "words", "items")).alias("candidates"))
        )
        return materialize(candidates, "candidates")


def _select_prefix_tokens(
    window_shingles: DataFrame, doc_shingles: DataFrame
) -> DataFrame:
    """Select each window's rarest token in the corpus, dropping windows with a token that occurs in no document."""
    frequencies = doc_shingles.groupBy("token").agg(count("*").alias("frequency"))
    return (
        window_shingles.join(frequencies, "token", "left")
        .groupBy("window_id", "length")
        .agg(
            expr(
                "min(struct(coalesce(frequency, 0) AS frequency, token, offset)) AS prefix"
            )
        )
        .filter("prefix.frequency > 0")
        .select("window_id", "length", "prefix.token", "prefix.offset")
    )
