"""Train a PII detector and use it to find or redact personal data in a corpus."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import fill_null_texts, slice_texts
from tillhouse.llm.pii import boosting, candidates
from tillhouse.llm.pii.candidates import KINDS, PREFILTERS, Span

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, certain: boolean, chance: double>>"
_CANDIDATES_SCHEMA = (
    "kind string, features array<double>, label boolean, held_out boolean"
)
_SCORING_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class Detector:
    """A PII detector with boosted trees, Platt scaling and a probability threshold for each kind."""

    trees: boosting.BoostedTrees
    scale: float
    shift: float
    thresholds: dict[str, float]

    def scan(self, texts: pa.Array) -> Iterator[list[dict]]:
        """Yield the PII spans of each text, sorted by kind and then by start offset."""
        for batch_slice in slice_texts(texts):
            batch = fill_null_texts(texts[batch_slice])
            prefilter_mask = np.column_stack(
                [pc.match_substring_regex(batch, pattern) for pattern in PREFILTERS]
            )
            matched_prefilters = {
                i: frozenset(compress(PREFILTERS, row))
                for i, row in enumerate(prefilter_mask)
            }
            texts_to_scan = {
                i: batch[i].as_py() for i in matched_prefilters if matched_prefilters[i]
            }
            candidate_spans = {
                i: candidates.find_candidate_spans(text, matched_prefilters[i])
                for i, text in texts_to_scan.items()
            }
            probs = self._chances(
                [
                    (texts_to_scan[i], s)
                    for i in texts_to_scan
                    for s in candidate_spans[i]
                ]
            )
            for i in range(len(batch)):
                scored_spans = [
                    (span, next(probs)) for span in candidate_spans.get(i, ())
                ]
                text = texts_to_scan.get(i, "")
                yield self._select(
                    len(text),
                    candidates.find_rule_based_spans(text, matched_prefilters[i]),
                    scored_spans,
                )

    def _chances(self, spans: list[tuple[str, Span]]) -> Iterator[float]:
        for start in range(0, len(spans), _SCORING_BATCH_SIZE):
            features = [
                candidates.features(*pair)
                for pair in spans[start : start + _SCORING_BATCH_SIZE]
            ]
            margins = self.trees.margins(np.array(features, float))
            yield from boosting.sigmoid(self.scale * margins + self.shift).tolist()

    def _select(
        self,
        text_length: int,
        rule_spans: list[Span],
        scored_spans: list[tuple[Span, float]],
    ) -> list:
        """Keep all rule-based spans, then add accepted candidates that cover new text, longest first."""
        rule_matches = [(span, True, 1.0) for span in rule_spans]
        accepted = [
            (s, False, prob)
            for s, prob in scored_spans
            if prob >= self.thresholds[s.kind]
        ]
        accepted.sort(key=lambda item: (item[0].start - item[0].end, -item[2]))
        covered, selected = bytearray(text_length), []
        for span, is_rule_based, prob in rule_matches + accepted:
            if is_rule_based or 0 in covered[span.start : span.end]:
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                selected.append(
                    span._asdict() | {"certain": is_rule_based, "chance": prob}
                )
        return sorted(
            selected, key=lambda span: (KINDS.index(span["kind"]), span["start"])
        )


def train(
    labelled_docs: DataFrame, min_precision: float = 0.95, max_rows: int = 100_000
) -> Detector:
    """Train a detector on rows of `text` and `spans` (`kind`, `start`, `end`).

    Candidates are extracted on the executors, and a sample of at most `max_rows` is collected to the
    driver. Candidates from about 75% of the texts are used to fit the trees. The rest are held out
    for calibration and to choose each kind's threshold: the lowest probability, starting at 0.5, at
    which the accepted spans reach `min_precision`.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if examples := [
                example
                for row in batch.to_pylist()
                for example in _label_candidates(**row)
            ]:
                yield pa.RecordBatch.from_pylist(examples)

    texts = labelled_docs.selectExpr(
        "text", "spans", "pmod(xxhash64(text), 4) = 0 AS held_out"
    )
    labelled_candidates = texts.filter("text IS NOT NULL").mapInArrow(
        label_batches, _CANDIDATES_SCHEMA
    )
    sample = (
        labelled_candidates.orderBy(F.xxhash64(*labelled_candidates.columns))
        .limit(max_rows)
        .toArrow()
    )
    kinds, labels, held_out = (
        sample[name].to_numpy() for name in ("kind", "label", "held_out")
    )
    if held_out.all() or not held_out.any():
        raise ValueError(
            "the labelled texts hold too few candidates to fit and calibrate on"
        )
    features = np.stack(sample["features"].to_numpy())

    trees = boosting.fit_trees(features[~held_out], labels[~held_out])
    margins, kinds, labels = (
        trees.margins(features[held_out]),
        kinds[held_out],
        labels[held_out],
    )
    scale, shift = boosting.fit_platt(margins, labels)
    probs = boosting.sigmoid(scale * margins + shift)
    thresholds = {
        k: _select_threshold(probs[kinds == k], labels[kinds == k], min_precision)
        for k in KINDS
    }
    return Detector(trees, scale, shift, thresholds)


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Return `doc_id` and the detected PII `spans` for every row, without a shuffle.

    Each span has `kind`, `start` and `end` (in code points, end exclusive), `certain` (true for a
    rule-based match) and `chance` (its calibrated probability). A null or empty text has no spans.
    Texts are never truncated. Ids may be null or duplicated. Empty input produces an empty result.
    """
    fields = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
    arrow_type = pa.list_(
        pa.struct(fields | {"certain": pa.bool_(), "chance": pa.float64()})
    )

    @F.arrow_udf(_SPANS_TYPE)
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(detector.scan(texts), arrow_type)

    return docs.select("doc_id", detect_spans("text").alias("spans"))


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans share one placeholder. Null texts stay null, and other columns are unchanged.
    """

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        detections = zip(texts, detector.scan(texts))
        masked_texts = [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in detections
        ]
        return pc.coalesce(pa.array(masked_texts, texts.type), texts)

    return docs.withColumn("text", redact_texts("text"))


def _label_candidates(
    text: str, spans: list[dict] | None, held_out: bool
) -> Iterator[dict]:
    ground_truth = {
        Span(span["kind"], span["start"], span["end"]) for span in spans or ()
    }
    for span in candidates.find_candidate_spans(text):
        features = [float(value) for value in candidates.features(text, span)]
        yield {
            "kind": span.kind,
            "features": features,
            "label": span in ground_truth,
            "held_out": held_out,
        }


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold, starting at 0.5, that reaches `min_precision`.

    If none does, return infinity so that candidates of this kind are never accepted.
    """
    for threshold in np.arange(0.5, 1, 0.01).tolist():
        accepted_labels = labels[probs >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= min_precision:
            return threshold
    return float("inf")


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
