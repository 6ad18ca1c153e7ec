"""Language identification in two steps: first the language family, then the language within it.

Both steps are linear support vector machines over hashed byte trigrams, one for each pair of families and of
languages in a family, that vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakeferry.llm.rows import ROW, field, packed, unpacked
from lakeferry.session import materialize

# Families of ISO 639-1 codes; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "indic": "bn gu hi mr ne pa ur",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
FEATURES = 4096
FEATURE_ROWS = 128
UNKNOWN = "und"


def trigram_shares(text: bytes | None) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams, a vector of length one; zeros without any."""
    codes = np.frombuffer(b" " + (text or b"").lower() + b" ", np.uint8).astype(np.uint32)
    codes = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(2654435761) >> np.uint32(20)
    return np.sqrt(np.bincount(codes, minlength=FEATURES) / max(len(codes), 1))


def _features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Features in place of texts, few rows at a time: each row's take 32 KB."""
    for frame in frames:
        for i in range(0, len(frame), FEATURE_ROWS):
            some = frame.iloc[i:i + FEATURE_ROWS]
            yield some[["lang", "family"]].assign(features=[trigram_shares(t) for t in some["text"]])


@dataclass
class Vote:
    """Linear classifiers for every pair of some labels."""
    labels: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    offsets: np.ndarray

    def choose(self, x: np.ndarray) -> tuple[str, float]:
        """The label with most votes, ties to the larger margins, and the least certainty of its wins."""
        if len(self.labels) == 1:
            return self.labels[0], 1.0
        sure = 1 / (1 + np.exp(-np.clip(4 * (self.weights @ x + self.offsets), -500, 500)))
        votes = np.zeros(len(self.labels))
        for (a, b), p in zip(self.pairs, sure):
            votes[a] += (p < 0.5) + 1e-3 * (1 - p)
            votes[b] += (p >= 0.5) + 1e-3 * p
        best = int(votes.argmax())
        return self.labels[best], float(min(p if b == best else 1 - p for (a, b), p in zip(self.pairs, sure)
                                            if best in (a, b)))


def _fit_vote(sample: DataFrame, label: str, labels: list[str]) -> Vote:
    pairs, weights, offsets = list(combinations(range(len(labels)), 2)), [], []
    for a, b in pairs:
        rows = sample.where(F.col(label).isin(labels[a], labels[b])).select(
            "features", (F.col(label) == labels[b]).cast("double").alias("label"))
        model = LinearSVC(maxIter=30, regParam=1e-4, standardization=False).fit(rows)
        weights.append(model.coefficients.toArray())
        offsets.append(model.intercept)
    return Vote(labels, pairs, np.array(weights).reshape(len(pairs), FEATURES), np.array(offsets))


@dataclass
class LanguageModel:
    families: Vote | None
    languages: dict[str, Vote]

    def predict(self, text: Column) -> Column:
        """A struct of `lang` and `score` (0 to 1) for each text; `und` and 0 for null, for texts without a
        letter and if no language was learned."""
        model = self

        @F.pandas_udf("struct<lang:string, score:double>")
        def of(texts: pd.Series) -> pd.DataFrame:
            out = []
            for text in texts:
                if text is None or model.families is None:
                    out.append((UNKNOWN, 0.0))
                    continue
                x = trigram_shares(text)
                family, sure = model.families.choose(x)
                lang, within = model.languages[family].choose(x)
                out.append((lang, min(sure, within)))
            return pd.DataFrame(out, columns=["lang", "score"])

        of = of.asNondeterministic()  # or filters on the result would run it twice
        return of(F.when(text.rlike(r"\p{L}"), text).cast("binary"))


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  per_language: int = 1000) -> LanguageModel:
    """Learn languages from labelled texts.

    The model is fitted on about `per_language` different texts of each language, chosen by the texts' hashes
    and used whole; repeated texts count once. Rows without a language or a letter aren't used."""
    rows = labelled.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").cast("string").alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("hash", F.xxhash64("text"))
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()}
    if not sizes:
        return LanguageModel(None, {})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    chosen = rows.where(F.pmod("hash", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).dropDuplicates(["lang", "hash"])
    family = F.coalesce(F.create_map(*[F.lit(x) for pair in FAMILY_OF.items() for x in pair])[F.col("lang")], "lang")
    sample = chosen.select("lang", family.alias("family"), F.col("text").cast("binary").alias("text")).mapInPandas(
        _features, "lang string, family string, features array<double>")
    sample = materialize(sample.withColumn("features", array_to_vector("features")))
    found: dict[str, list[str]] = {}
    for r in sample.select("family", "lang").distinct().orderBy("family", "lang").collect():
        found.setdefault(r.family, []).append(r.lang)
    return LanguageModel(_fit_vote(sample, "family", list(found)),
                         {f: _fit_vote(sample, "lang", langs) for f, langs in found.items()})


def keep_known_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                         lang_col: str = "lang") -> DataFrame:
    """Documents with their predicted language in `lang_col`; those without a letter go."""
    rows = packed(docs).select(ROW, model.predict(field(text_col)).alias("found")).where(F.col("found.lang") != UNKNOWN)
    return unpacked(rows, {lang_col: F.col("found.lang")}).select(*[F.col(f"`{c}`") for c in docs.columns])


def predicted_languages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw a quarter of them (`held_out`)."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
