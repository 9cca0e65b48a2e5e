"""Language identification by prediction with partial matching over bytes.

For each language, labelled documents give a tree of byte contexts up to three
bytes long. A byte seen after a context costs its share of that context's
counts; one not seen costs an escape and is looked up after a shorter context,
down to eight bits for a byte never seen. With the counts frozen, the bits of a
byte depend only on it and its context, so they are worked out once for every
run of bytes in the trees, and a text's code length is a sum over its distinct
runs. The language with the shortest code is predicted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import text_function

ORDER = 3  # bytes of context
_LETTER = regex.compile(r"\p{L}")


def byte_runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of a lower-cased text with the three before it, as one number; with counts."""
    raw = np.frombuffer(b"\n" * ORDER + text.lower().encode(), np.uint8).astype(np.uint32)
    size = len(raw) - ORDER
    runs = sum((raw[i:i + size] << np.uint32(8 * (ORDER - i)) for i in range(ORDER + 1)),
               np.zeros(size, np.uint32))
    return np.unique(runs, return_counts=True)


class ContextTrees:
    """Bits of every run of bytes seen in training, one column per language."""

    def __init__(self, languages: list[str], runs: np.ndarray, counts: np.ndarray):
        """``runs`` are sorted; ``counts`` has a row for each of them and a column per language."""
        self.languages = languages
        self.runs, self.bits, self.contexts, self.escapes = [], [], [], []
        for order in range(ORDER + 1):
            # The runs of this order are the last bytes of the full ones.
            own, where = np.unique(runs & np.uint32((1 << 8 * (order + 1)) - 1), return_inverse=True)
            seen = np.zeros((len(own), len(languages)))
            np.add.at(seen, where, counts)
            contexts, inside = np.unique(own >> np.uint32(8), return_inverse=True)
            total, distinct = (np.zeros((len(contexts), len(languages))) for _ in range(2))
            np.add.at(total, inside, seen)
            np.add.at(distinct, inside, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escapes = np.where(total > 0, np.log2(1 + total / distinct), 0.0)
                known = np.log2((total + distinct)[inside] / seen)
            shorter = self.cost(own, order - 1)
            self.runs.append(own)
            self.contexts.append(contexts)
            self.escapes.append(escapes)
            self.bits.append(np.where(seen > 0, known, escapes[inside] + shorter))

    def cost(self, runs: np.ndarray, order: int = ORDER) -> np.ndarray:
        """The bits of the last byte of each run after up to ``order`` bytes of context."""
        if order < 0:
            return np.full((len(runs), len(self.languages)), 8.0)
        runs = runs & np.uint32((1 << 8 * (order + 1)) - 1)
        out = np.zeros((len(runs), len(self.languages)))
        if not len(self.runs[order]):
            return out + 8.0
        at = np.searchsorted(self.runs[order], runs).clip(max=len(self.runs[order]) - 1)
        hit = self.runs[order][at] == runs
        out[hit] = self.bits[order][at[hit]]
        if not hit.all():
            rest = runs[~hit]
            context = rest >> np.uint32(8)
            at = np.searchsorted(self.contexts[order], context).clip(max=len(self.contexts[order]) - 1)
            same = (self.contexts[order][at] == context)[:, None]
            out[~hit] = self.cost(rest, order - 1) + np.where(same, self.escapes[order][at], 0.0)
        return out

    def predict(self, text: str) -> dict[str, object]:
        """The language of the shortest code, and its share of the likelihood of all."""
        if not self.languages or not _LETTER.search(text):
            return {"lang": "und", "score": 0.0}
        runs, counts = byte_runs(text)
        bits = counts @ self.cost(runs)
        best = int(bits.argmin())
        return {"lang": self.languages[best],
                "score": float(1 / np.exp2(np.clip(bits[best] - bits, -1000, 0)).sum())}


def learn(labelled: DataFrame, lang: str = "lang", text: str = "text",
          most_documents: int = 2000, seed: int = 5) -> ContextTrees:
    """Context trees of each language from whole documents.

    Copies of a text count once. A language with more than ``most_documents``
    different texts is learnt from about that many of them, chosen by a seeded hash
    of the text; this bounds the trees, which the driver holds. Rows whose language or text is NULL teach nothing.
    """
    rows = labelled.select(labelled[lang].alias("lang"), labelled[text].alias("text")).dropna()
    sizes = rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("all"))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11) / float(1 << 53)
    chosen = (rows.join(F.broadcast(sizes), "lang").filter(chance * F.col("all") < most_documents)
              .select("lang", "text").distinct())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, whole in zip(*(column.to_pylist() for column in batch.columns)):
                runs, counts = byte_runs(whole)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([name] * len(runs), pa.string()),
                    "run": pa.array(runs.astype(np.int64)), "count": pa.array(counts, pa.int64())})

    seen = (chosen.mapInArrow(count, "lang string, run long, count long")
            .groupBy("run", "lang").agg(F.sum("count").alias("count")).toArrow())
    languages = sorted(seen["lang"].unique().to_pylist())
    runs, row = np.unique(seen["run"].to_numpy().astype(np.uint32), return_inverse=True)
    column = np.searchsorted(languages, seen["lang"].to_pylist()) if languages else row
    counts = np.zeros((len(runs), len(languages)))
    counts[row, column] = seen["count"].to_numpy()
    return ContextTrees(languages, runs, counts)


def predicted_language(docs: DataFrame, trees: ContextTrees, text: str = "text") -> Column:
    """A struct (lang, score) for each whole text; ``und`` and 0 for one without a letter or NULL."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    return text_function(lambda: lambda raw: shared.value.predict(raw.decode()),
                         pa.struct([("lang", pa.string()), ("score", pa.float64())]),
                         "struct<lang: string, score: double>")(docs[text])


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, decided by a checksum of its id (NULL: no)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))
