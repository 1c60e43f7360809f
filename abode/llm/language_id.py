"""Language identification in two steps.

Linear classifiers first choose a language family; within it, one linear
support vector machine per pair of languages votes for the language.  Close
relatives such as Spanish and Portuguese are thus told apart by classifiers
that never see anything else.  Features are hashed three-byte sequences of the
whole text.
"""

from __future__ import annotations

import pickle
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from abode.session import materialize

# Language codes by family; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk bg mk sr hr sl bs",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz",
    "indic": "hi mr ne bn gu pa ur",
    "sinitic": "zh yue",
}
UNDETERMINED = "und"
BUCKETS = 4096
# The classifiers are fitted on at most this many documents of each language.
SAMPLE = 500
_LETTER = regex.compile(r"\p{L}")
# Lower-case letters and all bytes of other scripts stand; the rest is a gap.
_BYTES = np.array([b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)], np.uint32)


def family(lang: str) -> str:
    return next((name for name, codes in FAMILIES.items() if lang in codes.split()), lang)


def features(text: str) -> np.ndarray:
    """Square roots of the shares of each hashed byte triple in a text."""
    b = _BYTES[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    triples = ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(21)
    counts = np.bincount(triples[(b[1:-1] != 0x20) | (b[2:] != 0x20)], minlength=BUCKETS)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def fit_svm(x: np.ndarray, y: np.ndarray, steps: int = 300, ridge: float = 1e-4) -> np.ndarray:
    """Weights of a linear support vector machine for labels -1 and 1, the
    last one being the bias.  Both classes weigh the same.  Minimizes the
    squared hinge loss by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum()).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - 0.25 * (ridge * ahead - 2 * x.T @ (share * y * slack))
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return w


class LanguageModel:
    """Fitted from feature rows and their languages; predicts in batches."""

    def __init__(self, x: np.ndarray, langs: list[str]):
        langs = np.array(langs, dtype=object)
        self.langs = sorted(set(langs))
        self.families = sorted({family(c) for c in self.langs})
        of = np.array([self.families.index(family(c)) for c in langs], int)
        weights = []
        if len(self.families) > 1:
            weights = [fit_svm(x, np.where(of == f, 1, -1).astype(np.float32))
                       for f in range(len(self.families))]
        self.pairs = [(a, b) for a, b in combinations(range(len(self.langs)), 2)
                      if family(self.langs[a]) == family(self.langs[b])]
        for a, b in self.pairs:
            rows = (langs == self.langs[a]) | (langs == self.langs[b])
            weights.append(fit_svm(x[rows], np.where(langs[rows] == self.langs[a], 1, -1).astype(np.float32)))
        self.weights = np.array(weights, np.float32).reshape(len(weights), BUCKETS + 1).T

    def predict(self, x: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Languages, and scores from 0 to 1 that grow with the smaller of the
        leads by which the family and the language won."""
        margins = x @ self.weights[:-1] + self.weights[-1]
        n = len(self.families) if len(self.families) > 1 else 0
        chosen, lead = np.zeros(len(x), int), np.full(len(x), np.inf)
        if n:
            ranked = np.sort(margins[:, :n], axis=1)
            chosen, lead = margins[:, :n].argmax(axis=1), (ranked[:, -1] - ranked[:, -2]) / 2
        # A pair's winner gets a vote; the margins only settle equal votes.
        votes = np.array([[0.0 if self.families.index(family(c)) == f else -np.inf for c in self.langs]
                          for f in range(len(self.families))])[chosen]
        for k, (a, b) in enumerate(self.pairs, n):
            m = margins[:, k]
            votes[:, a] += (m >= 0) + 0.01 * np.tanh(m)
            votes[:, b] += (m < 0) - 0.01 * np.tanh(m)
        best = votes.argmax(axis=1)
        for k, (a, b) in enumerate(self.pairs, n):
            won = np.where(best == a, margins[:, k], np.where(best == b, -margins[:, k], np.inf))
            lead = np.minimum(lead, won)
        return [self.langs[i] for i in best], 1 / (1 + np.exp(-3 * np.clip(lead, -9, 9)))


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
        sample: int = SAMPLE) -> LanguageModel | None:
    """Fit a model on labelled documents, at most ``sample`` per language.

    The documents taken are those whose hashed keys are smallest, so the same
    table always gives the same model.  Each gives two rows: its whole text
    and a short excerpt, since texts to predict may have a few words only.
    Rows without text or language are passed over; None if nothing is left.
    """
    labelled = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    first = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key"))
    taken = (labelled.select("key", "lang").withColumn("n", first).where(F.col("n") <= sample)
             .select("key").distinct())

    def rows(batches):
        for batch in batches:
            x, y = [], []
            for t, c in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                if _LETTER.search(t):
                    middle = len(t) // 2
                    for part in (t, t[middle:middle + 60]):
                        x.append(features(part).astype(np.float16).tobytes())
                        y.append(c)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()), pa.array(y, pa.string())], ["x", "lang"])

    def train(batches):
        table = pa.Table.from_batches(list(batches))
        x = np.frombuffer(b"".join(table.column("x").to_pylist()), np.float16).reshape(-1, BUCKETS)
        model = pickle.dumps(LanguageModel(x.astype(np.float32), table.column("lang").to_pylist()))
        yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], ["model"])

    # At most sample * languages keys: small enough to send to every task, and
    # their texts to train in one.  Only the model comes to the driver.
    table = materialize(labelled.join(F.broadcast(taken), "key").select("text", "lang").mapInArrow(rows, "x binary, lang string"))
    if table.isEmpty():
        return None
    return pickle.loads(table.coalesce(1).mapInArrow(train, "model binary").first().model)


def predict(docs: DataFrame, model: LanguageModel | None, text: str = "text",
            lang_pred: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the predicted language of every whole text and its score.

    A text that is null or has no letter, and any text under a model without
    languages, gets ``und`` and score 0.  Repeated rows get equal results, an
    empty table stays empty, and columns already named like the two new ones
    are replaced.  No shuffle.
    """
    kept = [c for c in docs.columns if c not in (lang_pred, score)]
    source = docs.select(*[docs[c].alias(f"c{i}") for i, c in enumerate(kept)], docs[text].alias("t"))
    fields = [f"c{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(kept)]
    names = [*(f"c{i}" for i in range(len(kept))), "lang_pred", "score"]
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = sent.value
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                texts = batch.column(batch.num_columns - 1).to_pylist()
                found = [i for i, t in enumerate(texts) if model and t and _LETTER.search(t)]
                langs, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
                if found:
                    result = model.predict(np.array([features(texts[i]) for i in found]))
                    for i, c, s in zip(found, *result):
                        langs[i], scores[i] = c, float(s)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names)

    schema = ", ".join([*fields, "lang_pred string", "score double"])
    return source.mapInArrow(run, schema).toDF(*kept, lang_pred, score)


def held_out(key: Column) -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document.  The labels of a held-out
    quarter are never learned from, so accuracy can be measured there."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    out = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return predict(out, model).drop("text")
