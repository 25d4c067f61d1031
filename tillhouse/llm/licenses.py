"""Licence detection using a positional index of rare words, implemented entirely in Spark SQL.

A single pass reduces each text to the positions of its licence words. Each notice's anchors are its
key-phrase words with the highest inverse document frequency (IDF). Word positions are joined to the
anchor postings, and a notice is a candidate where all of its anchors imply the same start position.
The other words are checked only for candidates: all key phrases must match, and optional words
raise the score.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import TERM_PATTERN, Workspace, literal_table, terms

_MAX_ANCHORS = 2
_POSTING_SCHEMA = "notice int, label string, offset int, word string, key boolean, idf double, anchors int"


@dataclass(frozen=True)
class Notice:
    """A licence's standard wording, in lowercase, with required key phrases in square brackets."""

    label: str
    wording: str

    def words(self) -> list[tuple[str, bool]]:
        """Return each word with a flag indicating whether it belongs to a key phrase."""
        segments = enumerate(re.split(r"[\[\]]", self.wording))
        words = [
            (word, i % 2 == 1)
            for i, segment in segments
            for word in re.findall(TERM_PATTERN, segment)
        ]
        if re.search("[A-Z]", self.wording) or not any(is_key for _, is_key in words):
            raise ValueError(
                f"the notice of {self.label} needs lower case and a [key phrase]"
            )
        return words


# The standard headers, grants and short names of common licences.
NOTICES = (
    Notice("agpl-3", "licensed under the [gnu affero general public license]"),
    Notice("all-rights-reserved", "[all rights reserved]"),
    Notice("apache-2", "licensed under the [apache license, version 2].0"),
    Notice("apache-2", "http://www.[apache.org/licenses/license-2].0"),
    Notice("apache-2", "[spdx-license-identifier: apache-2].0"),
    Notice(
        "bsd",
        "[redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    Notice("bsd", "[spdx-license-identifier: bsd]"),
    Notice("cc-by", "licensed under [cc by 4.0]"),
    Notice("cc-by", "[creative commons attribution] 4[.0] international license"),
    Notice("cc-by-nc", "licensed under [cc by-nc] 4.0"),
    Notice(
        "cc-by-nc",
        "[creative commons attribution-noncommercial] 4.0 international license",
    ),
    Notice("cc-by-nd", "licensed under [cc by-nd] 4.0"),
    Notice("cc-by-sa", "licensed under [cc by-sa] 4.0"),
    Notice(
        "cc-by-sa",
        "[creative commons attribution-sharealike] 4.0 international license",
    ),
    Notice("cc0", "[cc0 1.0] universal public domain dedication"),
    Notice("gpl-2", "licensed under the [gnu general public license, version 2]"),
    Notice(
        "gpl-2",
        "under the terms of the [gnu general public license] as published by the free software "
        "foundation; either [version 2] of the license",
    ),
    Notice("gpl-2", "[spdx-license-identifier: gpl-2].0"),
    Notice("gpl-3", "licensed under the [gnu general public license, version 3]"),
    Notice(
        "gpl-3",
        "under the terms of the [gnu general public license] as published by the free software "
        "foundation, either [version 3] of the license",
    ),
    Notice("gpl-3", "[spdx-license-identifier: gpl-3].0"),
    Notice(
        "isc",
        "[permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    Notice("lgpl", "under the terms of the [gnu lesser general public license]"),
    Notice("mit", "released [under the mit license]"),
    Notice(
        "mit",
        "[permission is hereby granted, free of charge], to any [person obtaining a copy] of this "
        "software and associated documentation files",
    ),
    Notice("mit", "[spdx-license-identifier: mit]"),
    Notice("mpl-2", "subject to the terms of the [mozilla public license], v. [2.0]"),
    Notice(
        "unlicense",
        "[free and unencumbered] software released into the [public domain]",
    ),
)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Find every position where a text has all of a notice's key phrases at the expected offsets.

    Texts are tokenized with `frames.terms`. The result contains `doc_id`, `n_words`, `labels`
    (distinct and sorted), `score` (the highest match score, or 0) and `matches`. Each match has
    `notice` (an index into `notices`), `label`, `start` (the zero-based word position of the first
    key phrase) and `score` (the matched fraction of the notice's IDF weight). Only the scores depend
    on the corpus.

    A null or empty text has no words and no labels. Texts are never truncated, and matches may
    overlap. Rows are matched independently, even if ids are null or duplicated. Empty input produces
    an empty result.
    """
    vocabulary = sorted({word for notice in notices for word, _ in notice.words()})
    index, n_docs = Workspace(docs.sparkSession).stage_counted(
        _build_positional_index(docs, vocabulary)
    )
    # Safe to collect: at most one row per vocabulary word.
    grouped_by_word = index.selectExpr(
        "explode(array_distinct(places.word)) AS word"
    ).groupBy("word")
    postings = _build_postings(notices, dict(grouped_by_word.count().collect()), n_docs)
    matches = (
        _match_notices(index, postings)
        .groupBy("row_no")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", "notice", "label", "score"))
            ).alias("matches")
        )
    )
    result = index.join(matches, "row_no", "left").withColumn(
        "matches", F.coalesce("matches", F.array())
    )
    return result.selectExpr(
        "doc_id",
        "n_words",
        "sort_array(array_distinct(matches.label)) AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
        "matches",
    )


def _build_positional_index(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Return `row_no`, `doc_id`, `n_words` and `places` (vocabulary word positions) for each row."""
    tokenized_docs = docs.select(
        F.monotonically_increasing_id().alias("row_no"),
        "doc_id",
        terms("text").alias("words"),
    )

    def to_index_entry(word: Column, position: Column) -> Column:
        return F.when(
            word.isin(vocabulary), F.struct(position.alias("at"), word.alias("word"))
        )

    positions = F.array_compact(F.transform("words", to_index_entry)).alias("places")
    return tokenized_docs.select(
        "row_no", "doc_id", F.size("words").cast("long").alias("n_words"), positions
    )


def _build_postings(
    notices: Sequence[Notice], doc_freqs: dict[str, int], n_docs: int
) -> list[dict]:
    """Build one posting per word of each notice, with the rarest key-phrase words first.

    Only anchor postings set `anchors`, which holds the notice's anchor count.
    """
    postings = []
    for notice_idx, notice in enumerate(notices):
        notice_postings = [
            {
                "notice": notice_idx,
                "label": notice.label,
                "offset": offset,
                "word": word,
                "key": is_key,
            }
            | {"idf": math.log((n_docs + 1) / (doc_freqs.get(word, 0) + 0.5))}
            for offset, (word, is_key) in enumerate(notice.words())
        ]
        notice_postings.sort(key=lambda posting: (not posting["key"], -posting["idf"]))
        n_anchors = min(
            _MAX_ANCHORS, sum(posting["key"] for posting in notice_postings)
        )
        postings += [
            posting | {"anchors": n_anchors} for posting in notice_postings[:n_anchors]
        ] + notice_postings[n_anchors:]
    return postings


def _match_notices(index: DataFrame, postings: list[dict]) -> DataFrame:
    postings_df = literal_table(index.sparkSession, postings, _POSTING_SCHEMA)
    rarest_anchors = {
        posting["notice"]: posting["word"] for posting in reversed(postings)
    }
    candidate_docs = index.filter(
        F.exists("places.word", lambda word: word.isin(*rarest_anchors.values()))
    )
    positions = candidate_docs.select("row_no", F.inline("places"))

    anchor_hits = positions.join(
        F.broadcast(postings_df.filter("anchors IS NOT NULL")), "word"
    )
    hit_counts = anchor_hits.groupBy(
        "row_no", "notice", "anchors", F.expr("at - offset AS origin")
    ).count()
    candidates = hit_counts.filter("count = anchors").select(
        "row_no", "notice", "origin"
    )

    candidate_postings = candidates.join(F.broadcast(postings_df), "notice")
    expected_words = candidate_postings.selectExpr("*", "origin + offset AS at")
    word_matches = expected_words.join(
        positions.selectExpr("*", "true AS stands"), positions.columns, "left"
    )
    scored_candidates = word_matches.groupBy("row_no", "notice", "label", "origin").agg(
        F.expr("count_if(key AND stands IS NULL) AS missing"),
        F.expr("bigint(min(at) FILTER (WHERE key)) AS start"),
        F.expr("round(sum(idf) FILTER (WHERE stands) / sum(idf), 6) AS score"),
    )
    return scored_candidates.filter("missing = 0")
