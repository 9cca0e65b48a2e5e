"""Quality rules under weak supervision.

Each rule votes "poor", votes "good" or abstains. No labels are needed:
expectation-maximisation over the counts of all vote patterns estimates how
often each rule gives each vote on good and on poor documents, and a document is
kept if good is the likelier explanation of its votes.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import covered, text_function, whole_row, window_hashes

FEATURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_top_word", "n_upper"]
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))


def _measure(text: bytes) -> dict[str, int]:
    words = text.split()
    count, joined = len(words), b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    keys = np.fromiter(map(hash, words), np.int64, count).view(np.uint64)
    triples = window_hashes(keys, 3)
    order = np.argsort(triples)
    same = np.flatnonzero(triples[order[1:]] == triples[order[:-1]])
    repeated = np.zeros(len(triples), bool)
    repeated[order[same]] = repeated[order[same + 1]] = True
    ordered = np.sort(keys)
    runs = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True]))) if count else []
    characters = len(joined.decode())
    upper = len(joined) - len(joined.translate(None, _UPPER))
    return dict(zip(FEATURES, (
        count, characters, len(joined) - len(joined.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)), int(covered(repeated, 3, count).sum()), len(lines),
        int(np.diff(runs).max(initial=0)), upper)))


def text_features() -> Callable[..., Column]:
    """A column function: the counts in ``FEATURES`` as a struct, over the whole text.

    Words are runs without white space; ``word_chars`` counts code points;
    ``n_dup_lines`` lines with a word that equal an earlier one;
    ``n_repeat_words`` words in three-word windows found twice or more;
    ``n_top_word`` the occurrences of the most frequent word; ``n_upper``
    the letters A-Z.
    """
    return text_function(lambda: _measure, pa.struct([(name, pa.int64()) for name in FEATURES]),
                         f"struct<{', '.join(f'{name}: long' for name in FEATURES)}>")


def base_failed(f: Column) -> Column:
    """Too short to judge, or more than half of the words repeat."""
    return (f["n_words"] < 50) | (100 * f["n_repeat_words"] > 50 * f["n_words"])


def votes(f: Column) -> Column:
    """One digit per rule: 0 poor, 1 good, 2 abstains."""
    def rule(poor: Column, good: Column) -> Column:
        return F.when(poor, "0").when(good, "1").otherwise("2")

    words, mean = f["n_words"], F.try_divide(f["word_chars"], f["n_words"])
    return F.concat(
        rule(10 * f["n_symbols"] > words, 50 * f["n_symbols"] <= words),
        rule(10 * f["n_repeat_words"] > 3 * words, 10 * f["n_repeat_words"] <= words),
        rule(10 * f["n_dup_lines"] > 3 * f["n_lines"], (f["n_dup_lines"] == 0) & (f["n_lines"] > 1)),
        rule((mean < 3) | (mean > 10), (mean >= 4) & (mean <= 7)),
        rule((words >= 100) & (5 * f["n_top_word"] > words), 8 * f["n_top_word"] <= words),
        rule(10 * f["n_upper"] > 4 * f["word_chars"], 10 * f["n_upper"] <= f["word_chars"]))


def estimate(patterns: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """The probability that a document with each vote pattern is good, by expectation-maximisation.

    It starts from the belief that documents without a "poor" vote are good.
    Every rate is smoothed, so a pattern seen once cannot have probability 0.
    """
    if not patterns:
        return {}
    seen = np.array([[int(v) for v in p] for p in patterns])
    count = np.array(list(patterns.values()), float)
    given = np.eye(3)[seen]                        # pattern, rule, vote
    good = np.where((seen == 0).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        classes = np.stack([1 - good, good]) * count          # class, pattern
        rates = np.einsum("cp,prv->crv", classes, given) + 0.1
        rates /= rates.sum(axis=2, keepdims=True)
        prior = (classes.sum(axis=1) + 1) / (count.sum() + 2)
        scores = np.log(prior)[:, None] + np.einsum("prv,crv->cp", given, np.log(rates))
        new = 1 / (1 + np.exp(np.clip(scores[0] - scores[1], -500, 500)))
        done = np.abs(new - good).max() < 1e-9
        good = new
        if done:
            break
    return dict(zip(patterns, good.tolist()))


def judged(counted: DataFrame, features: str = "features") -> DataFrame:
    """Add base_failed, good (the probability) and kept to rows with :func:`text_features`.

    Documents that fail the base rules are rejected and take no part in the
    estimate. NULL and blank texts have no words and fail. Repeated rows are
    judged alike. An empty table gives no rows.
    """
    f = F.col(features)
    voted = counted.withColumns({"base_failed": base_failed(f), "votes": votes(f)})
    # Counted by a condition: a filter would move below the votes and measure every text a second
    # time, in a second Python worker.
    counts = (voted.groupBy("votes").agg(F.count_if(~F.col("base_failed")).alias("count"))
              .filter("count > 0").collect())  # 3**6 rows at most
    good = estimate({row["votes"]: row["count"] for row in sorted(counts)})
    # An Arrow table reaches Spark without further Python workers.
    table = F.broadcast(counted.sparkSession.createDataFrame(pa.table(
        {"votes": pa.array(good.keys(), pa.string()), "good": pa.array(good.values(), pa.float64())})))
    return (voted.join(table, "votes", "left")
            .withColumn("good", F.when(~F.col("base_failed"), F.col("good")).otherwise(0.0))
            .withColumn("kept", F.col("good") >= 0.5).drop("votes"))


def without_poor(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that :func:`judged` keeps, all columns kept."""
    rows = docs.select(whole_row(docs).alias("row"), text_features()(docs[text]).alias("features"))
    return judged(rows).filter("kept").select("row.*")
