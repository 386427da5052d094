"""Language identification by Kneser-Ney models of the letters in words, one for each language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundgrid.llm.arrays import slices
from soundgrid.llm.letters import LetterModels, counted_letters, letter_models

SCORED_BYTES = 1 << 20


def train_language_models(documents: DataFrame, per_language: int = 4000) -> LetterModels | None:
    """Learn from the rows of ``documents`` (doc_id, text, lang) that have text and language.

    About ``per_language`` texts of each language are used, picked by a hash of doc_id: a fifth to set the bound of
    rejection, the rest to count n-grams. None if there is nothing to learn from.
    """
    labelled = documents.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    dealt = labelled.withColumn("deal", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20) / share[F.col("lang")])
    many = {lang for lang, n in sizes.items() if n >= 50}
    held = F.col("lang").isin(*many) & (F.col("deal") >= 0.8) if many else F.lit(False)
    counts = dealt.where((F.col("deal") < 1) & ~held).select("text", "lang").mapInArrow(counted_letters, "lang string, n int, gram long, count long")
    counts = counts.groupBy("lang", "n", "gram").agg(F.sum("count").alias("count")).toArrow().to_pandas()
    if counts.empty:
        return None
    model = letter_models(counts)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SCORED_BYTES):
                scores, letters, _ = model.text_scores(part["text"])
                yield pa.record_batch({"entropy": (-scores.max(axis=1) / np.maximum(letters, 1))[letters > 0]})

    spread = dealt.where((F.col("deal") < 1) & (held if many else F.lit(True))).select("text").mapInArrow(measured, "entropy double")
    row = spread.agg(F.avg("entropy").alias("mean"), F.stddev_pop("entropy").alias("sd")).first()
    model.bounds = np.array([row["mean"] or np.inf, max(row["sd"] or 0.0, 0.05)])
    return model


def identify_language(documents: DataFrame, model: LetterModels | None, strict: float = 12.0) -> DataFrame:
    """The language of every text of ``documents`` (doc_id, text): doc_id, lang_pred, score, accepted.

    The language is the one with the lowest cross-entropy a letter; score is its share of the likelihoods of an average
    word. Texts that are null or have no letter are ``und``, with score 0. A text is not accepted if it is ``und`` or its
    cross-entropy lies more than ``strict`` standard deviations above that of known texts; for short texts, whose
    entropy varies more, the bound is wider.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if model is None:
        return rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        names = np.array([*model.languages, "und"], object)
        mean, sd = model.bounds
        for batch in batches:
            for part in slices(batch, "text", SCORED_BYTES):
                scores, letters, words = model.text_scores(part["text"])
                known = part["letters"].to_numpy(zero_copy_only=False) & (letters > 0)
                best = scores.argmax(axis=1)
                top = scores[np.arange(len(best)), best]
                share = 1 / np.exp((scores - top[:, None]) / np.maximum(words, 1)[:, None]).sum(axis=1)
                bound = mean + strict * sd * (1 + 5 / np.sqrt(np.maximum(letters, 1)))
                yield pa.record_batch({
                    "doc_id": part["doc_id"], "lang_pred": pa.array(names[np.where(known, best, -1)], pa.string()),
                    "score": np.where(known, share, 0.0), "accepted": known & (-top / np.maximum(letters, 1) <= bound),
                })

    return rows.mapInArrow(identified, "doc_id long, lang_pred string, score double, accepted boolean")
