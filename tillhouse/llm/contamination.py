"""Benchmark decontamination as a prefix-filtered set join, in pure Spark SQL.

Each window of a benchmark item is a set of short shingles, and a document can contain the window
only if it contains all of them. With shingles ordered by ascending corpus frequency, the prefix
filter needs only the rarest one, which becomes the join key. A candidate must then fall within a
contiguous run of benchmark shingles that extends far enough on both sides of the match. Remaining
candidates are verified word by word. The corpus is scanned once and its texts are never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import Workspace, terms
from tillhouse.operators.skew import salted_left_join

# Broadcast up to this many 8-byte shingle hashes; larger benchmarks fall back to a shuffle join.
MAX_BROADCAST_SHINGLES = 5_000_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    percent: int = 5,
    shingle_words: int = 5,
    broadcast_shingles: int = MAX_BROADCAST_SHINGLES,
) -> DataFrame:
    """Count the words in each document that are covered by a matching benchmark window.

    `benchmark` has `item_id` and `text`; an item shorter than `window_words` is a single window.
    Text is tokenized with `frames.terms`. Returns `doc_id`, `n_words`, `n_hit`, `item_ids` (sorted)
    and `contaminated`, which is true if there is a match and at least `percent` percent of the
    words are covered. `shingle_words` and `broadcast_shingles` affect only performance.

    Null or empty text yields no words or windows. Texts are never truncated. Each row is evaluated
    independently, even if its id is null or duplicated. Items that share an id count once; an item
    with a null id still matches but is omitted from `item_ids`. An empty benchmark matches nothing,
    and empty `docs` returns an empty DataFrame.
    """
    scratch = Workspace(docs.sparkSession)
    windows, metrics = scratch.stage_measured(
        _build_benchmark_windows(benchmark, window_words, shingle_words),
        lengths="collect_set(length)",
    )
    shingle_keys = windows.select(F.explode("shingles").alias("shingle"))
    shingle_keys, num_keys = scratch.stage_counted(
        shingle_keys.selectExpr("xxhash64(shingle) AS key").distinct()
    )
    shingle_keys = (
        F.broadcast(shingle_keys) if num_keys <= broadcast_shingles else shingle_keys
    )
    scanned_df = scratch.stage(
        _find_shingle_matches(
            docs, shingle_keys, sorted(metrics["lengths"]) or [shingle_words]
        )
    )

    matches = scanned_df.filter("shingle IS NOT NULL").select(
        "row_no", "length", "at", "shingle"
    )
    prefix_index = scratch.stage(_build_prefix_index(windows, matches))
    hits = (
        _find_window_occurrences(matches, prefix_index, window_words)
        .groupBy("row_no")
        .agg(
            _count_covered_positions(F.collect_set(F.struct("start", "end"))).alias(
                "n_hit"
            ),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    docs_with_hits = scanned_df.filter("is_first").join(hits, "row_no", "left")
    return docs_with_hits.selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        f"coalesce(100 * n_hit >= {percent:d}L * n_words, false) AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Filter out contaminated rows, preserving all columns.

    The anti join is keyed on `doc_id` and a hash of the text, so a clean row is kept even if it
    shares its id (including a null id) with a contaminated row.
    """
    join_key = F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("digest"))
    texts_df = docs.select(join_key.alias("doc_id"), "text")
    contaminated_keys = (
        find_contamination(texts_df, benchmark, **options)
        .filter("contaminated")
        .select("doc_id")
    )
    contaminated_keys = Workspace(docs.sparkSession).stage(contaminated_keys.distinct())
    return docs.join(
        contaminated_keys, join_key == contaminated_keys["doc_id"], "left_anti"
    )


def _word_ngrams(words_col: str, length: str | int) -> Column:
    """Return all n-grams of `length` words, or a single shorter one if there are too few words."""
    starts = f"sequence(1, greatest(size({words_col}) - {length} + 1, 1))"
    return F.expr(f"transform({starts}, i -> slice({words_col}, i, {length}))")


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return distinct windows: `words`, `item_ids`, `window_no`, `shingles` and shingle `length`."""
    items = benchmark.select("item_id", terms("text").alias("words")).filter(
        "size(words) > 0"
    )
    windows = items.select(
        "item_id", F.explode(_word_ngrams("words", window_words)).alias("words")
    )
    return (
        windows.groupBy("words")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("length", F.least(F.size("words"), F.lit(shingle_words)))
        .withColumn("window_no", F.monotonically_increasing_id())
        .withColumn("shingles", _word_ngrams("words", "length"))
    )


def _find_shingle_matches(
    docs: DataFrame, shingle_keys: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return the positions of benchmark shingles, always keeping each document's `is_first` row."""
    tokenized_docs = docs.select(
        F.monotonically_increasing_id().alias("row_no"),
        "doc_id",
        terms("text").alias("words"),
    )
    positions = tokenized_docs.selectExpr(
        "*", "explode(sequence(0, greatest(size(words) - 1, 0))) AS at"
    )
    shingles = positions.withColumn("length", F.explode(F.lit(lengths))).selectExpr(
        "row_no",
        "doc_id",
        "size(words) AS n_words",
        "length",
        "at",
        f"at = 0 AND length = {lengths[0]} AS is_first",
        "slice(words, at + 1, length) AS shingle",
    )
    joined_df = shingles.join(shingle_keys, F.expr("xxhash64(shingle) = key"), "left")
    is_match = F.expr("key IS NOT NULL AND size(shingle) = length")
    joined_df = joined_df.filter(is_match | F.col("is_first"))
    return joined_df.withColumn("shingle", F.when(is_match, F.col("shingle"))).drop(
        "key"
    )


def _build_prefix_index(windows: DataFrame, matches: DataFrame) -> DataFrame:
    """Index `windows` by their rarest `shingle`, skipping any with a shingle not in the corpus."""
    shingle_counts = matches.groupBy("shingle").count()
    window_shingles = windows.select(
        "window_no", F.posexplode("shingles").alias("offset", "shingle")
    )
    frequencies = window_shingles.join(shingle_counts, "shingle", "left").fillna(
        {"count": 0}
    )
    rarest_shingles = frequencies.groupBy("window_no").agg(
        F.min(F.struct("count", "offset")).alias("rarest")
    )
    candidate_windows = rarest_shingles.filter("rarest.count > 0").select(
        "window_no", "rarest.offset"
    )
    window_struct = F.struct(
        "offset", F.size("shingles").alias("size"), "words", "item_ids"
    )
    return (
        windows.join(candidate_windows, "window_no")
        .groupBy(F.expr("shingles[offset] AS shingle"))
        .agg(F.collect_list(window_struct).alias("windows"))
    )


def _find_window_occurrences(
    matches: DataFrame, prefix_index: DataFrame, window_words: int
) -> DataFrame:
    """Return verified window matches: `row_no`, `start`, `end` (exclusive) and `item_ids`."""
    doc_spec = Window.partitionBy("row_no", "length").orderBy("at")
    run_spec = Window.partitionBy("row_no", "length", "run").orderBy("at")
    nearby_shingles = F.collect_list("shingle").over(
        run_spec.rowsBetween(1 - window_words, window_words - 1)
    )
    candidates = (
        salted_left_join(matches, prefix_index, "shingle", spread_by="row_no")
        .withColumn("run", F.col("at") - F.row_number().over(doc_spec))
        .withColumn(
            "before", F.least(F.row_number().over(run_spec), F.lit(window_words)) - 1
        )
        .withColumn("nearby", nearby_shingles)
        .select("row_no", "at", "before", "nearby", F.inline("windows"))
    )
    # Reconstruct the document's words from the first shingle and the last word of each later one.
    shingles_expr = "slice(nearby, greatest(before - offset, 0) + 1, size)"
    words_expr = f"flatten(transform({shingles_expr}, (one, no) -> if(no = 0, one, slice(one, -1, 1))))"
    return (
        candidates.filter("size(nearby) >= size")
        .filter("before >= offset AND size(nearby) - before >= size - offset")
        .filter(f"{words_expr} = words")
        .selectExpr(
            "row_no", "at - offset AS start", "start + size(words) AS end", "item_ids"
        )
    )


def _count_covered_positions(intervals: Column) -> Column:
    """Count the positions covered by the union of the intervals."""

    def merge_interval(acc: Column, interval: Column) -> Column:
        end = F.greatest(acc["end"], interval["end"])
        newly_covered = end - F.greatest(acc["end"], interval["start"])
        return F.struct((acc["total"] + newly_covered).alias("total"), end.alias("end"))

    initial = F.expr("named_struct('total', 0L, 'end', 0)")
    return F.aggregate(F.sort_array(intervals), initial, merge_interval)["total"]
